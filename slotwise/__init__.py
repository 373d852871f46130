"""Delivery analytics and inventory planning for seatback advertising, on Apache Spark."""

from slotwise.config import Config

__all__ = ["Config"]

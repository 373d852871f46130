"""Helpers for safe division, clipping and rounding report values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, rint, when


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``, passing an existing ``Column`` through unchanged."""
    return col(value) if isinstance(value, str) else value


def safe_divide(
    numerator: Column | str, denominator: Column | str, default: float | None
) -> Column:
    """Divide when the denominator is positive; otherwise return ``default``."""
    denominator = as_column(denominator)
    return when(denominator > 0, as_column(numerator) / denominator).otherwise(default)


def fill_null(value: Column | str, default: float | str) -> Column:
    """Replace nulls with ``default``."""
    return coalesce(value, lit(default))


def clip(
    value: Column | str, low: float | None = None, high: float | None = None
) -> Column:
    """Clip values to ``[low, high]``. Unlike ``least``, this preserves nulls."""
    clipped = value = as_column(value)
    if high is not None:
        clipped = when(value > high, high).otherwise(clipped)
    if low is not None:
        clipped = when(value < low, low).otherwise(clipped)
    return clipped


def round_half_even(value: Column | str, decimals: int) -> Column:
    """Round half to even, detecting ties after scaling the double by ``10**decimals``."""
    scale = 10.0**decimals
    return rint(as_column(value) * scale) / scale


def round_to_long(value: Column | str) -> Column:
    """Round half to even and cast to bigint, returning null on overflow."""
    return rint(value).try_cast("bigint")

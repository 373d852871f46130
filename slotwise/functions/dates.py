"""Helpers for the log's ``yyyyMMdd`` date strings, date differences and calendar features."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    datediff,
    expr,
    lit,
    month,
    substring,
    when,
)

from slotwise.functions.numeric import as_column, clip


def format_day(day: date) -> str:
    """Format a date as ``yyyyMMdd``."""
    return day.isoformat().replace("-", "")


def extract_event_day(timestamp: Column | str) -> Column:
    """Extract the ``yyyyMMdd`` prefix of an aircraft timestamp as a string."""
    return substring(timestamp, 1, 8)


def parse_day(day: Column | str) -> Column:
    """Parse a ``yyyyMMdd`` string as a date, returning null for invalid dates.

    Casting an ISO string is several times faster than parsing with a format pattern.
    """
    parts = substring(day, 1, 4), substring(day, 5, 2), substring(day, 7, 2)
    return concat_ws("-", *parts).try_cast("date")


def event_date(timestamp: Column | str) -> Column:
    """Parse an aircraft timestamp's date, returning null without a valid ``yyyyMMdd`` prefix."""
    return when(as_column(timestamp).rlike("^(?!0000)[0-9]{8}"), parse_day(timestamp))


def is_in_days(column: str, days: Iterable[date]) -> Column:
    """Check if a ``yyyyMMdd`` string column is in ``days``, using a hash lookup with no parsing."""
    literals = ", ".join(f"'{format_day(day)}'" for day in days)
    return expr(f"`{column}` IN ({literals})") if literals else lit(False)


def date_array(days: Iterable[date]) -> Column:
    """Build a sorted, deduplicated array literal from ``days``."""
    return array(*map(lit, sorted(set(days)))).cast("array<date>")


def days_between(
    start: Column | str, end: Column | str, at_least: int | None = None
) -> Column:
    """Return the number of days from ``start`` to ``end``, or null if either is null."""
    return clip(datediff(end, start), low=at_least)


def calendar_features(day: Column | str) -> dict[str, Column]:
    """Return day-of-week (Monday is 0), weekend flag and month columns."""
    weekday = F.weekday(day)
    return {
        "day_of_week": weekday,
        "is_weekend": (weekday >= 5).cast("int"),
        "month": month(day),
    }

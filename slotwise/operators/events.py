"""Filter the ad event log for a run and derive per-event flags and counters."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from slotwise.config import Config
from slotwise.functions.categories import is_clickable, is_video
from slotwise.functions.dates import (
    format_day,
    event_date,
    extract_event_day,
    is_in_days,
)

# Codes of event_type and watch_event_type in the log. They are case-sensitive.
IMPRESSION = "i"
CLICK = "c"
SKIPPED = "SKIPPED"
COMPLETED = "COMPLETED"

COUNTERS = (
    "served_impressions",
    "clickable_impressions",
    "clicks",
    "video_impressions",
    "skip_cnt",
    "complete_cnt",
)


def is_in_period(config: Config) -> Column:
    """Return whether ``dt`` is in the upload period. Compares strings for partition pruning."""
    return col("dt").between(format_day(config.first_upload), format_day(config.today))


def is_impression() -> Column:
    """Return whether a row is an impression. Never null."""
    return col("event_type").eqNullSafe(IMPRESSION)


def filter_non_test_traffic(event_log: DataFrame, config: Config) -> DataFrame:
    """Keep non-test advertisers' events uploaded in the run's period, for any carrier."""
    return event_log.where(is_in_period(config) & (col("advertiser_is_test") == 0))


def filter_carrier_events(event_log: DataFrame, config: Config) -> DataFrame:
    """Keep non-test events for the configured carrier."""
    return filter_non_test_traffic(event_log, config).where(
        col("icao_airline") == config.carrier
    )


def with_event_date_and_flags(events: DataFrame) -> DataFrame:
    """Add ``event_date`` (null for a malformed timestamp) and the video and clickable flags."""
    return _with_flags(events.withColumn("event_date", event_date("event_timestamp")))


def with_event_counters(events: DataFrame) -> DataFrame:
    """Add ``event_day`` as a string and the ``COUNTERS`` as 0 or 1, so every rollup is a sum."""
    impression = is_impression()
    watch_event_type = col("watch_event_type")
    conditions = {
        "served_impressions": impression,
        "clickable_impressions": impression & col("is_clickable"),
        "clicks": col("event_type").eqNullSafe(CLICK),
        "video_impressions": impression & col("is_video"),
        "skip_cnt": watch_event_type.eqNullSafe(SKIPPED),
        "complete_cnt": watch_event_type.eqNullSafe(COMPLETED),
    }
    counters = {
        name: condition.cast("bigint") for name, condition in conditions.items()
    }
    return _with_flags(events).withColumns(
        {"event_day": extract_event_day("event_timestamp"), **counters}
    )


def dated_events(
    event_log: DataFrame, config: Config, event_dates: Iterable[date] | None = None
) -> DataFrame:
    """Return the carrier's events, with counters, on ``event_dates`` (default: all valid dates)."""
    days = config.event_dates if event_dates is None else event_dates
    return with_event_counters(filter_carrier_events(event_log, config)).where(
        is_in_days("event_day", days)
    )


def get_valid_events_for_all_carriers(
    event_log: DataFrame, config: Config
) -> DataFrame:
    """Like :func:`dated_events`, but for every row with a non-null carrier."""
    traffic = filter_non_test_traffic(event_log, config).where(
        col("icao_airline").isNotNull()
    )
    return with_event_counters(traffic).where(
        is_in_days("event_day", config.event_dates)
    )


def invalid_date_reason(day: Column, config: Config) -> Column:
    """Return the reason an event date is invalid, or null if it is valid."""
    in_range = day.between(config.first_event_date, config.last_event_date)
    return when(day.isNull(), "bad_date").when(~in_range, "date_out_of_range")


def _with_flags(events: DataFrame) -> DataFrame:
    return events.withColumn("is_video", is_video("campaign_type")).withColumn(
        "is_clickable", is_clickable("is_video", "campaign_goal_type")
    )

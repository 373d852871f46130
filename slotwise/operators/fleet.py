"""Carrier-level baseline and trend metrics, computed from the daily fleet table.

That table has at most one row per carrier and date in the configured event date range, so a single
carrier's rows are safe to broadcast or sort in one window partition regardless of log size.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    lit,
    map_from_arrays,
    row_number,
    size,
    sort_array,
    stddev_samp,
    struct,
    transform,
    when,
)

from slotwise.config import Config, Thresholds
from slotwise.functions.dates import date_array
from slotwise.functions.messages import format_fleet_message
from slotwise.functions.numeric import fill_null, safe_divide

RECENT_DAYS = 7


def fleet_metrics(
    fleet_daily: DataFrame, thresholds: Thresholds, by: Sequence[str] = ()
) -> DataFrame:
    """Compute daily volume, click-through rate, video completion rate and trend.

    Returns exactly one row, or one row per carrier with ``by=["icao_airline"]``.
    """
    impressions = col("total_impression_cnt")
    completes = F.sum("total_complete_cnt")
    recency_window = Window.partitionBy("icao_airline").orderBy(desc("event_date"))
    recent_avg = avg(when(col("recency") <= RECENT_DAYS, impressions))
    trend_ratio = safe_divide(recent_avg, avg(impressions), 1.0)
    trend = (
        when(trend_ratio > thresholds.trend_up, "UP")
        .when(trend_ratio < thresholds.trend_down, "DOWN")
        .otherwise("STABLE")
    )
    return (
        fleet_daily.withColumn("recency", row_number().over(recency_window))
        .groupBy(*by)
        .agg(
            avg(impressions).alias("daily_avg_impressions"),
            stddev_samp(impressions).alias("daily_std_impressions"),
            safe_divide(
                F.sum("total_click_cnt"), F.sum("clickable_impression_cnt"), 0.0
            ).alias("ctr"),
            safe_divide(completes, completes + F.sum("total_skip_cnt"), 0.0).alias(
                "video_completion_rate"
            ),
            trend_ratio.alias("trend_ratio"),
            trend.alias("trend"),
            fill_null(F.sum(impressions), 0).alias("total_impressions"),
            fill_null(F.sum("total_click_cnt"), 0).alias("total_clicks"),
            count("*").alias("total_days"),
        )
    )


def fleet_alert(
    fleet_daily: DataFrame, metrics: DataFrame, config: Config
) -> DataFrame:
    """Return a one-row alert comparing recent volume, through today, to the long-run average."""
    recent_avg = _recent_mean(
        fleet_daily, "total_impression_cnt", before=config.tomorrow
    )
    level = (
        when(col("trend") < config.thresholds.fleet_alert, "ALERT")
        .when(col("trend") < config.thresholds.fleet_warning, "WARNING")
        .otherwise("OK")
    )
    return (
        metrics.select(
            recent_avg.alias("recent_avg"),
            col("daily_avg_impressions").alias("fleet_avg"),
        )
        .withColumn(
            "trend", fill_null(safe_divide("recent_avg", "fleet_avg", None), 1.0)
        )
        .withColumn("level", level)
        .withColumn("message", format_fleet_message("level", "trend"))
    )


def recent_flights(fleet_daily: DataFrame, target_date: date) -> Column:
    """Return the trailing mean aircraft count before ``target_date`` as a scalar (0 if no data)."""
    return fill_null(_recent_mean(fleet_daily, "active_tails", before=target_date), 0.0)


def recent_flights_by_day(fleet_daily: DataFrame, days: Sequence[date]) -> Column:
    """Return a scalar subquery mapping each of ``days`` to its :func:`recent_flights` value."""
    history = sort_array(collect_list(struct("event_date", "active_tails")), asc=False)

    def trailing_mean(day: Column) -> Column:
        latest = F.slice(
            F.filter("history", lambda row: row["event_date"] < day), 1, RECENT_DAYS
        )
        total = aggregate(latest, lit(0.0), lambda acc, row: acc + row["active_tails"])
        return safe_divide(total, size(latest), 0.0)

    means = map_from_arrays(
        date_array(days), transform(date_array(days), trailing_mean)
    )
    return fleet_daily.agg(history.alias("history")).select(means).scalar()


def with_active_tails(df: DataFrame, fleet_daily: DataFrame) -> DataFrame:
    """Add the carrier's aircraft count for each row's ``event_date``.

    The broadcast side has at most one row per date in the configured event date range.
    """
    return df.join(
        broadcast(fleet_daily.select("event_date", "active_tails")), "event_date"
    )


def _recent_mean(fleet_daily: DataFrame, column: str, before: date) -> Column:
    latest_first = fleet_daily.where(col("event_date") < before).orderBy(
        desc("event_date")
    )
    return latest_first.limit(RECENT_DAYS).agg(avg(column)).scalar()

"""Time series of impressions per flight for each zone, with lag and rolling-window features.

Lags and window frames count rows, not calendar days: a day without events has no row and is
skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    desc,
    desc_nulls_last,
    lag,
    row_number,
    stddev_samp,
    when,
)

from slotwise.functions.numeric import fill_null
from slotwise.operators.fleet import with_active_tails
from slotwise.operators.rollups import sums

SHORT_WINDOW_ROWS = 7
LONG_WINDOW_ROWS = 30
MIN_LONG_WINDOW_ROWS = 3

HISTORY_FEATURES = (
    "days_since_last",
    "lag_1d",
    "lag_7d",
    "rolling_mean_7d",
    "rolling_mean_30d",
    "rolling_std_7d",
)


def zone_rates(zone_daily: DataFrame, fleet_daily: DataFrame) -> DataFrame:
    """Divide each zone's daily impressions by active aircraft, dropping days with no aircraft."""
    active_days = fleet_daily.where(col("active_tails") > 0)
    return with_active_tails(zone_daily, active_days).select(
        *zone_daily.columns, "active_tails", _per_flight_rate()
    )


def aggregate_by_zone_name(rates: DataFrame) -> DataFrame:
    """Aggregate to one row per zone name and date.

    Aircraft counts are summed too, so the rate is the mean across zones that share a name.
    """
    return (
        _drop_null_zone_names(rates)
        .groupBy("zone_name", "event_date")
        .agg(
            count("*").alias("merged_rows"),
            *sums(["active_campaigns_in_zone", "total_impression_cnt", "active_tails"]),
        )
        .select("*", _per_flight_rate())
    )


def build_training_series(rates: DataFrame, min_days: int) -> DataFrame:
    """Build the daily time series for each zone name with at least ``min_days`` dates.

    Rows are aggregated by name first, so this window and those in :func:`with_lag_features` have
    one row per date and share one shuffle.
    """
    day_count = count("*").over(Window.partitionBy("zone_name"))
    series = aggregate_by_zone_name(rates).withColumn("days", day_count)
    return series.where(col("days") >= min_days).drop("days")


def with_lag_features(series: DataFrame) -> DataFrame:
    """Add the ``HISTORY_FEATURES`` to each row, using only the zone's preceding rows."""
    rate = col("imp_per_flight")
    window = Window.partitionBy("zone_name").orderBy("event_date")
    short_window = window.rowsBetween(-SHORT_WINDOW_ROWS, -1)
    long_window = window.rowsBetween(-LONG_WINDOW_ROWS, -1)
    gap_days = datediff("event_date", lag("event_date").over(window))
    return series.withColumns(
        {
            "days_since_last": fill_null(gap_days, 1),
            "lag_1d": lag(rate).over(window),
            "lag_7d": lag(rate, SHORT_WINDOW_ROWS).over(window),
            "rolling_mean_7d": avg(rate).over(short_window),
            "rolling_mean_30d": when(
                row_number().over(window) > MIN_LONG_WINDOW_ROWS,
                avg(rate).over(long_window),
            ),
            "rolling_std_7d": fill_null(stddev_samp(rate).over(short_window), 0.0),
        }
    )


def drop_warmup(features: DataFrame) -> DataFrame:
    """Drop rows with incomplete lag features and rename ``imp_per_flight`` to ``target``."""
    return features.where(col("lag_7d").isNotNull()).withColumnRenamed(
        "imp_per_flight", "target"
    )


def get_latest_zone_state(rates: DataFrame) -> DataFrame:
    """Return ``last_date``, lags and rolling statistics for zone names with a full short window.

    Zones that share a name are ranked as separate rows. Spark applies the per-name row limit
    before the shuffle, so a name shared by many zones does not cause skew.
    """
    recency = col("recency")
    recency_window = Window.partitionBy("zone_name").orderBy(
        desc("event_date"), desc_nulls_last("zone_id")
    )

    def value_at_rank(rank: int, column: str) -> Column:
        return F.max(when(recency == rank, col(column)))

    recent_rate = when(recency <= SHORT_WINDOW_ROWS, col("imp_per_flight"))
    return (
        _drop_null_zone_names(rates)
        .withColumn("recency", row_number().over(recency_window))
        .where(recency <= LONG_WINDOW_ROWS)
        .groupBy("zone_name")
        .agg(
            value_at_rank(1, "active_campaigns_in_zone").alias(
                "active_campaigns_in_zone"
            ),
            F.max("event_date").alias("last_date"),
            value_at_rank(1, "imp_per_flight").alias("lag_1d"),
            value_at_rank(SHORT_WINDOW_ROWS, "imp_per_flight").alias("lag_7d"),
            avg(recent_rate).alias("rolling_mean_7d"),
            avg("imp_per_flight").alias("rolling_mean_30d"),
            stddev_samp(recent_rate).alias("rolling_std_7d"),
        )
        .where(col("lag_7d").isNotNull())
    )


def _drop_null_zone_names(rates: DataFrame) -> DataFrame:
    return rates.where(col("zone_name").isNotNull())


def _per_flight_rate() -> Column:
    return (col("total_impression_cnt") / col("active_tails")).alias("imp_per_flight")

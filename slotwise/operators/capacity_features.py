"""Capacity model inputs: training features, serving features and a time-based train/test split."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, datediff, explode, lit, when

from slotwise.functions.categories import (
    CATEGORY_INDICATORS,
    category_indicators,
    highest_priority_zone_category,
    leftmost_zone_category,
)
from slotwise.functions.dates import calendar_features, date_array
from slotwise.operators.demand import attach_demand
from slotwise.operators.rollups import collect_event_dates
from slotwise.operators.zone_history import (
    HISTORY_FEATURES,
    drop_warmup,
    with_lag_features,
    get_latest_zone_state,
    build_training_series,
)

NUMERIC_FEATURES = (
    "active_campaigns_in_zone",
    *HISTORY_FEATURES,
    "total_planned_daily_demand",
    "paid_ratio",
    "day_of_week",
    "is_weekend",
    "month",
)


def build_history_features(rates: DataFrame, min_days: int) -> DataFrame:
    """Return the zone-days used for training, with their history features and ``target``."""
    return drop_warmup(with_lag_features(build_training_series(rates, min_days)))


def build_training_features(history: DataFrame, demand: DataFrame) -> DataFrame:
    """Add demand, calendar and category columns to the output of :func:`build_history_features`."""
    return (
        attach_demand(history, demand)
        .withColumn("zone_category", leftmost_zone_category("zone_name"))
        .withColumns(
            {**calendar_features("event_date"), **category_indicators("zone_category")}
        )
        .select(
            "zone_name",
            "event_date",
            "total_impression_cnt",
            *NUMERIC_FEATURES,
            *CATEGORY_INDICATORS,
            "target",
        )
    )


def serving_features(
    rates: DataFrame, demand: DataFrame, target_dates: Sequence[date]
) -> DataFrame:
    """Build one feature row per zone name and ``target_date``, given zone demand on those dates.

    All target dates use the same history. They have no observations yet, so a zone's campaign
    count comes from its bookings, falling back to the last observed count if it has none.
    """
    state = get_latest_zone_state(rates).withColumn(
        "event_date", explode(date_array(target_dates))
    )
    target_date_features = {
        "active_campaigns_in_zone": coalesce(
            "booked_campaigns", "active_campaigns_in_zone"
        ),
        "days_since_last": datediff("event_date", "last_date"),
        **calendar_features("event_date"),
    }
    return (
        attach_demand(state, demand)
        .withColumns(target_date_features)
        .select("zone_name", col("event_date").alias("target_date"), *NUMERIC_FEATURES)
        .withColumn("zone_category", highest_priority_zone_category("zone_name"))
    )


def with_time_split(df: DataFrame, train_fraction: float) -> DataFrame:
    """Add ``split_date`` and ``split``: 'train' for the earliest fraction of dates, else 'test'."""
    dates = collect_event_dates(df)
    split_date = lit(dates[int(len(dates) * train_fraction)] if dates else None).cast(
        "date"
    )
    split = when(col("event_date") < split_date, "train").otherwise("test")
    return df.withColumns({"split_date": split_date, "split": split})

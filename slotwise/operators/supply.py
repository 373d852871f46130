"""Zone capacity estimates, delivery against capacity, and the supply available to campaigns."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from slotwise.functions.numeric import fill_null, safe_divide
from slotwise.operators.fleet import recent_flights
from slotwise.operators.joins import splittable_join
from slotwise.operators.zone_history import get_latest_zone_state

PERFORMANCE_DAYS = 7
NEUTRAL_PERFORMANCE = 1.0


def with_daily_capacity(forecast: DataFrame, flights: Column) -> DataFrame:
    """Add daily capacity: ``predicted_imp_per_flight`` times the day's expected ``flights``."""
    capacity = col("predicted_imp_per_flight") * col("recent_flights")
    return forecast.withColumn("recent_flights", flights).withColumn(
        "daily_capacity", capacity
    )


def baseline_capacity(
    rates: DataFrame, fleet_daily: DataFrame, target_date: date
) -> DataFrame:
    """Estimate capacity from each zone's moving-average rate, without a model."""
    forecast = get_latest_zone_state(rates).select(
        "zone_name", col("rolling_mean_7d").alias("predicted_imp_per_flight")
    )
    return with_daily_capacity(forecast, recent_flights(fleet_daily, target_date))


def compute_zone_performance(
    delivery: DataFrame, capacity: DataFrame, today: date
) -> DataFrame:
    """Compute the zone performance ratio (ZPR) for zones with recent events.

    ZPR is daily delivery divided by capacity. Daily delivery sums all dates from seven days before
    ``today`` onward and divides by seven. A zone without capacity gets 0 for allocation, and 1 for
    monitoring so that it does not penalize campaigns.
    """
    outlook = build_zone_outlook(delivery, capacity, today)
    return outlook.where(col("daily_actual").isNotNull())


def build_zone_outlook(
    delivery: DataFrame, capacity: DataFrame, today: date
) -> DataFrame:
    """Compute ZPRs as described in :func:`compute_zone_performance`.

    Zones with capacity but no recent events are also included, with a ZPR of 1.
    """
    is_recent = col("event_date") >= today - timedelta(days=PERFORMANCE_DAYS)
    actuals = (
        delivery.where(is_recent & col("zone_name").isNotNull())
        .groupBy("zone_name")
        .agg((F.sum("served_impressions") / PERFORMANCE_DAYS).alias("daily_actual"))
    )
    ratios = {
        name: when(col("daily_actual").isNull(), NEUTRAL_PERFORMANCE).otherwise(
            safe_divide("daily_actual", "daily_capacity", no_capacity_zpr)
        )
        for name, no_capacity_zpr in [("allocation_zpr", 0.0), ("monitoring_zpr", 1.0)]
    }
    return (
        actuals.join(
            capacity.select("zone_name", "daily_capacity"), "zone_name", "full"
        )
        .withColumn("daily_capacity", fill_null("daily_capacity", 0.0))
        .withColumns(ratios)
    )


def build_placement_outlook(
    placements: DataFrame, zone_outlook: DataFrame
) -> DataFrame:
    """Join zone capacity and ZPRs onto placements; unmatched zones get capacity 0 and ZPR 1."""
    defaults = {
        "daily_capacity": 0.0,
        "allocation_zpr": NEUTRAL_PERFORMANCE,
        "monitoring_zpr": NEUTRAL_PERFORMANCE,
    }
    return splittable_join(placements, zone_outlook, "zone_name", "left").select(
        "campaign_id",
        "zone_name",
        *(fill_null(name, default).alias(name) for name, default in defaults.items()),
    )


def with_campaign_supply(
    campaigns: DataFrame, placement_outlook: DataFrame
) -> DataFrame:
    """Add the count, total capacity and mean ZPR of each campaign's zones.

    ``placement_outlook`` is the output of :func:`build_placement_outlook`. A zone's full capacity
    counts toward every campaign booked in it.
    """
    supply = placement_outlook.groupBy("campaign_id").agg(
        count("*").alias("booked_zones"),
        F.sum("daily_capacity").alias("available_daily"),
        avg("monitoring_zpr").alias("avg_zone_zpr"),
    )
    return campaigns.join(supply, "campaign_id", "left").fillna(
        {"booked_zones": 0, "available_daily": 0.0, "avg_zone_zpr": NEUTRAL_PERFORMANCE}
    )

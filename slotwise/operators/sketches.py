"""Approximate aggregations using mergeable sketches, whose size is independent of group size.

Distinct counts use theta sketches. A theta sketch retains the smallest hashes, so its estimate is
exact at low cardinality and is unaffected by row order or duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_date,
    when,
    xxhash64,
)

from slotwise.operators.delivery_reports import count_impressions_per_flight
from slotwise.operators.events import IMPRESSION
from slotwise.operators.rollups import BY_FLIGHT, aggregate_daily, sums

# 2^13 hashes give a relative standard error of 1.1%.
SKETCH_BITS = 13
TRAILING_DAYS = (1, 7, 30)
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_active_tails(events: DataFrame) -> DataFrame:
    """Estimate distinct aircraft per carrier over trailing 1-, 7- and 30-day windows.

    The windows merge daily sketches, which avoids processing each flight 30 times.
    """
    flights = aggregate_daily(events, BY_FLIGHT, *sums(["served_impressions"]))
    daily_sketches = aggregate_daily(
        flights,
        ["icao_airline"],
        F.sum("served_impressions").alias("impressions"),
        _sketch("tail_number").alias("tails"),
    )
    window = Window.partitionBy("icao_airline").orderBy(unix_date("event_date"))
    merged_sketch = theta_union_agg("tails", SKETCH_BITS)
    estimates = {
        f"tails_{days}d": theta_sketch_estimate(
            merged_sketch.over(window.rangeBetween(1 - days, 0))
        )
        for days in TRAILING_DAYS
    }
    return daily_sketches.withColumns(estimates).drop("tails")


def approx_campaign_reach(events: DataFrame) -> DataFrame:
    """Estimate the distinct zones, aircraft and flights reached per campaign, in one shuffle."""
    sketches = {
        "zones_reached": _sketch("zone_id"),
        "aircraft_reached": _sketch("tail_number"),
        "flights_reached": _sketch("tail_number", "event_day"),
    }
    return (
        events.where((col("event_type") == IMPRESSION) & col("campaign_id").isNotNull())
        .groupBy("campaign_id")
        .agg(
            count("*").alias("impressions"),
            *(
                theta_sketch_estimate(sketch).alias(name)
                for name, sketch in sketches.items()
            ),
        )
    )


def approx_zone_rate_quantiles(events: DataFrame) -> DataFrame:
    """Estimate quantiles of impressions per flight for each zone."""
    quantiles = percentile_approx(
        "impressions", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        count_impressions_per_flight(events, "zone_name")
        .groupBy("zone_name")
        .agg(
            count("*").alias("flights"),
            F.sum("impressions").alias("impressions"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def _sketch(column: str, *extra_columns: str) -> Column:
    """Build a theta sketch, hashing values first so empty strings are not skipped like nulls."""
    hashed = when(col(column).isNotNull(), xxhash64(column, *extra_columns))
    return theta_sketch_agg(hashed, SKETCH_BITS)

"""Compare a stored allocation plan with actual delivery on its target date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least, lit

from slotwise.functions.numeric import clip, fill_null, safe_divide
from slotwise.operators.joins import splittable_join
from slotwise.operators.pricing import EDGE_KEY


def join_plan_and_delivery(allocations: DataFrame, impressions: DataFrame) -> DataFrame:
    """Return one row per allocated or served campaign-zone pair; ``campaign_id`` may be null.

    ``impressions`` has one row per impression. These are partially aggregated before the shuffle.
    """
    combined = impressions.select(*EDGE_KEY, lit(1).alias("served")).unionByName(
        allocations.select(*EDGE_KEY, "allocated_impressions"), allowMissingColumns=True
    )
    return (
        combined.where("zone_name IS NOT NULL")
        .groupBy(EDGE_KEY)
        .agg(
            (count("allocated_impressions") > 0).alias("in_plan"),
            fill_null(F.sum("allocated_impressions"), 0.0).alias(
                "allocated_impressions"
            ),
            count("served").alias("served_impressions"),
        )
    )


def compare_plan_to_actual(pairs: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Distinguish inventory shortfalls from plan deviations for each campaign-zone pair.

    ``deliverable_impressions`` is what a pair would have received if its zone's actual impressions
    had been split as planned. ``fulfilled_impressions`` is the served part of its allocation.
    Impressions with a null campaign count towards zone totals but produce no output row.
    """
    capacities = forecasts.select("zone_name", "daily_capacity")
    zone_totals = (
        pairs.unionByName(capacities, allowMissingColumns=True)
        .groupBy("zone_name")
        .agg(
            fill_null(F.max("daily_capacity"), 0.0).alias("forecast_capacity"),
            F.sum("served_impressions").alias("zone_impressions"),
            F.sum("allocated_impressions").alias("zone_allocated"),
        )
    )
    allocated = F.col("allocated_impressions")
    coverage_ratio = clip(
        safe_divide("zone_impressions", "zone_allocated", 0.0), high=1.0
    )
    return splittable_join(
        pairs.where("campaign_id IS NOT NULL"), zone_totals, "zone_name"
    ).select(
        *EDGE_KEY,
        "in_plan",
        allocated,
        "forecast_capacity",
        "served_impressions",
        "zone_impressions",
        (allocated * coverage_ratio).alias("deliverable_impressions"),
        least(allocated, "served_impressions").alias("fulfilled_impressions"),
    )


def summarize_shortfall(comparison: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`compare_plan_to_actual` into a single summary row.

    Allocated impressions are split into ``fulfilled``, ``not_followed`` (available but served
    elsewhere) and ``missing_inventory`` (never available). ``unplanned`` counts impressions served
    in excess of the allocations.
    """
    allocated = F.col("allocated_impressions")
    fulfilled = F.col("fulfilled_impressions")
    achievable = greatest("deliverable_impressions", fulfilled)
    metrics = {
        "allocated": allocated,
        "fulfilled": fulfilled,
        "not_followed": achievable - fulfilled,
        "missing_inventory": allocated - achievable,
        "unplanned": F.col("served_impressions") - fulfilled,
    }
    return comparison.agg(
        *(fill_null(F.sum(col), 0.0).alias(name) for name, col in metrics.items())
    )

"""Allocate forecast inventory to active campaigns and report on the results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, when

from slotwise.config import Pricing, Thresholds
from slotwise.functions.numeric import clip, fill_null, safe_divide, round_half_even
from slotwise.operators.joins import splittable_join
from slotwise.operators.pricing import EDGE_KEY, solve
from slotwise.sources.scratch import materialize
from slotwise.sources.tables import create_literal_df

# Keep a small weight for zones with no delivery, so they are allocated last rather than never.
MIN_ZPR = 0.01

_QUALITY_SCHEMA = (
    "status string, value double, upper_bound double, gap double, sweeps int"
)


@dataclass(frozen=True)
class Allocation:
    """Allocation edges with their unrounded ``amount``, plus solution quality metrics.

    ``status`` is 'solved' within the target optimality gap, or 'fallback' for an equal split.
    ``quality`` is a single row with the objective value and its upper bound.
    """

    amounts: DataFrame
    status: str
    quality: DataFrame

    @property
    def report(self) -> DataFrame:
        """The output of :func:`build_allocation_report`, with a ``status`` column added."""
        return build_allocation_report(self.amounts).withColumn(
            "status", lit(self.status)
        )


def allocation_edges(placements: DataFrame, scores: DataFrame) -> DataFrame:
    """Return scored campaigns' placements with per-impression weight, capacity and daily plan.

    ``placements`` must include each zone's capacity and ZPR.
    """
    return splittable_join(placements, scores, "campaign_id").select(
        *EDGE_KEY,
        "priority_score",
        col("allocation_zpr").alias("zone_zpr"),
        (col("priority_score") * clip("allocation_zpr", low=MIN_ZPR)).alias("weight"),
        col("daily_capacity").alias("zone_capacity"),
        col("planned_daily_impressions").alias("planned_daily"),
    )


def allocate(edges: DataFrame, pricing: Pricing) -> Allocation:
    """Allocate impressions to maximize total weight, subject to zone capacities and daily plans.

    Any negative plan makes the problem infeasible, so all zones then fall back to an equal split.
    """
    edges = materialize(edges, "edges")
    if edges.where(col("planned_daily") < 0).isEmpty():
        solution = solve(edges, pricing)
        amounts = edges.join(solution.edges, EDGE_KEY, "left").fillna(0.0, "amount")
        status = "solved"
        metrics = (
            status,
            solution.value,
            solution.bound,
            solution.gap,
            solution.sweeps,
        )
    else:
        amounts = allocate_equally(edges)
        status = "fallback"
        metrics = (status, None, None, None, 0)
    quality = create_literal_df(edges.sparkSession, [metrics], _QUALITY_SCHEMA)
    return Allocation(amounts, status, quality)


def allocate_equally(edges: DataFrame) -> DataFrame:
    """Give each edge an equal ``amount`` of its zone's capacity, ignoring plans and weights."""
    edge_counts = edges.groupBy("zone_name").agg(count("*").alias("sharers"))
    joined = splittable_join(edges, edge_counts, "zone_name")
    return joined.withColumn("amount", col("zone_capacity") / col("sharers")).drop(
        "sharers"
    )


def compute_shadow_prices(edges: DataFrame, pricing: Pricing) -> DataFrame:
    """Compute the marginal value of one additional impression in each zone.

    This is the highest bid (weight minus margin) of any planned campaign, floored at zero.
    """
    edges = materialize(edges, "edges")
    margins = solve(edges, pricing).margins
    has_demand = col("planned_daily") > 0
    bid = when(has_demand, col("weight") - fill_null("margin", 0.0))
    return (
        splittable_join(edges, margins, "campaign_id", "left")
        .groupBy("zone_name")
        .agg(
            F.max("zone_capacity").alias("zone_capacity"),
            count_if(has_demand).alias("competing_campaigns"),
            greatest(F.max(bid), lit(0.0)).alias("price"),
        )
    )


def build_allocation_report(amounts: DataFrame) -> DataFrame:
    """Return rounded allocations with each campaign's total and each zone's share of it."""
    rounded = amounts.select(
        *EDGE_KEY,
        round_half_even("amount", 2).alias("allocated_impressions"),
        round_half_even("zone_zpr", 4).alias("zone_zpr"),
        round_half_even("zone_capacity", 2).alias("zone_capacity"),
    )
    totals = rounded.groupBy("campaign_id").agg(
        F.sum("allocated_impressions").alias("total_allocated")
    )
    return splittable_join(rounded, totals, "campaign_id").select(
        *rounded.columns,
        "total_allocated",
        safe_divide("allocated_impressions", "total_allocated", 0.0).alias(
            "allocation_weight"
        ),
    )


def compute_campaign_feasibility(
    amounts: DataFrame, campaigns: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Compute each campaign's daily plan fulfillment from rounded amounts; 100% without a plan."""
    totals = amounts.groupBy("campaign_id").agg(
        F.max("planned_daily").alias("plan"),
        F.sum(round_half_even("amount", 2)).alias("allocated"),
    )
    fulfillment_pct = safe_divide("allocated", "plan", 1.0) * 100
    confidence = (
        when(fulfillment_pct >= thresholds.high_confidence_pct, "High")
        .when(fulfillment_pct >= thresholds.medium_confidence_pct, "Medium")
        .otherwise("Low")
    )
    return totals.join(campaigns, "campaign_id").select(
        "campaign_id",
        "campaign_name",
        round_half_even("plan", 2).alias("planned_daily"),
        round_half_even("allocated", 2).alias("allocated_daily"),
        round_half_even(fulfillment_pct, 2).alias("fulfillment_pct"),
        confidence.alias("confidence"),
    )


def zone_utilization(amounts: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Compute each booked zone's utilization from rounded amounts and flag conflicts."""
    allocated = F.sum(round_half_even("amount", 2))
    capacity = F.max("zone_capacity")
    return (
        amounts.groupBy("zone_name")
        .agg(
            round_half_even(allocated, 2).alias("total_allocated"),
            round_half_even(capacity, 2).alias("capacity"),
            round_half_even(safe_divide(allocated, capacity, 0.0) * 100, 2).alias(
                "utilization_pct"
            ),
            round_half_even(F.max("zone_zpr"), 4).alias("zpr"),
        )
        .withColumn("is_conflict", col("utilization_pct") > thresholds.conflict_pct)
    )

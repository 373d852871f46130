"""Score each campaign's inventory priority from 0 to 100 using five equally weighted components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, least, lit, sqrt

from slotwise.config import Scoring
from slotwise.functions.categories import look_up
from slotwise.functions.numeric import clip, fill_null, safe_divide, round_half_even
from slotwise.operators.ranking import with_position


def compute_priority_scores(
    campaigns: DataFrame,
    supply: DataFrame,
    scoring: Scoring,
    pacing: DataFrame | None = None,
) -> DataFrame:
    """Score the active campaigns. If ``pacing`` is given, campaigns behind plan score higher.

    ``supply`` is ``campaigns`` enriched with zone capacity. Components are summed before rounding,
    so the rounded components may not add up to the rounded score.
    """
    active = supply.where("is_active")
    if pacing is None:
        shortfall = lit(0.0)
    else:
        active = active.join(
            pacing.select("campaign_id", "pacing_ratio"), "campaign_id", "left"
        )
        shortfall = fill_null(clip(1 - col("pacing_ratio"), low=0.0), 0.0)

    points = scoring.points_per_component
    urgency = 1 / sqrt("campaign_duration_days")
    max_urgency = campaigns.where("is_active").agg(F.max(urgency)).scalar()
    coverage_ratio = safe_divide("available_daily", "planned_daily_impressions", None)
    revenue_weights = {"paid": scoring.paid_weight, "partner": scoring.partner_weight}
    goal_weights = {"consideration": scoring.consideration_weight}
    components = {
        "pacing_gap": shortfall * points,
        "time_urgency": urgency / max_urgency * points,
        # F.least ignores nulls, so a campaign without a plan gets the maximum zone fit score.
        "zone_fit": least(
            coverage_ratio * scoring.points_per_plan_covered, lit(points)
        ),
        "contract_weight": _relative_weight("revenue_type", revenue_weights) * points,
        "goal_modifier": _relative_weight("goal_type", goal_weights) * points,
    }
    return active.withColumns(components).select(
        "campaign_id",
        "campaign_name",
        "revenue_type",
        "goal_type",
        "planned_daily_impressions",
        *(round_half_even(name, 2).alias(name) for name in components),
        round_half_even(sum(map(col, components)), 2).alias("priority_score"),
    )


def queue_order() -> list[Column]:
    """Return the queue sort keys: priority score descending, ties broken by campaign ID."""
    return [desc("priority_score"), asc("campaign_id")]


def with_queue_position(scores: DataFrame) -> DataFrame:
    """Add a 1-based ``queue_position``, ordered by :func:`queue_order`."""
    ranked, _ = with_position(scores, queue_order(), "queue_position")
    return ranked


def _relative_weight(column: str, weights: dict[str, float]) -> Column:
    return look_up(column, weights, 1.0) / max(1.0, *weights.values())

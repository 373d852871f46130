"""Completion model features for training (completed campaigns) and serving (live campaigns)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    floor,
    lit,
    log1p,
    xxhash64,
)

from slotwise.functions.categories import encode_goal_type, encode_revenue_type
from slotwise.functions.numeric import clip, fill_null, safe_divide
from slotwise.operators.fleet import with_active_tails
from slotwise.operators.joins import forward_fill, splittable_join, with_totals_as_of
from slotwise.operators.ranking import exact_median, with_position
from slotwise.operators.supply import NEUTRAL_PERFORMANCE
from slotwise.sources.scratch import materialize

# Fractions of a completed campaign's duration at which snapshots are taken.
SNAPSHOT_FRACTIONS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)
SNAPSHOT_KEY = ["campaign_id", "snapshot_frac"]

# Caps that keep outlier campaigns from dominating the fit.
MAX_DELIVERY_RATIO = 3.0
MAX_TRAINING_PACING = 10.0
MAX_NEEDED_VS_RUNWAY = 20.0

COMPLETION_FEATURES = (
    "pacing_ratio",
    "fraction_elapsed",
    "zones_per_campaign",
    "planned_daily_impressions",
    "impressions_per_flight",
    "needed_vs_runway",
    "avg_zone_zpr",
    "goal_type",
    "revenue_type",
)


def lifecycle_snapshots(
    completed: DataFrame, campaigns: DataFrame, campaign_daily: DataFrame
) -> DataFrame:
    """Snapshot completed campaigns at ``SNAPSHOT_FRACTIONS``, with delivery to date and outcome.

    Campaign columns are preserved. Campaigns with no validly dated events are excluded, as are
    snapshots within a campaign's first day.
    """
    duration = col("campaign_duration_days")
    elapsed = col("days_elapsed")
    outcomes = completed.select(
        "campaign_id", (col("delivery_pct") / 100).alias("target_raw")
    )
    snapshots = (
        campaigns.join(outcomes, "campaign_id")
        .withColumn("snapshot_frac", explode(lit(list(SNAPSHOT_FRACTIONS))))
        .withColumn("days_elapsed", floor(duration * col("snapshot_frac")).cast("int"))
        .where(elapsed >= 1)
        .withColumns(
            {
                "snapshot_date": date_add("start_date", elapsed),
                "remaining_days": clip(duration - elapsed, low=1),
                "target": log1p(clip("target_raw", high=MAX_DELIVERY_RATIO)),
            }
        )
        .join(
            campaign_daily.select("campaign_id").distinct(), "campaign_id", "left_semi"
        )
    )
    return _with_snapshot_totals(
        snapshots, campaign_daily, delivered="served_impressions"
    )


def with_snapshot_per_flight_rate(
    snapshots: DataFrame, campaign_daily: DataFrame, fleet_daily: DataFrame
) -> DataFrame:
    """Add impressions per flight to date, counting active aircraft once per day with delivery."""
    daily_metrics = with_active_tails(campaign_daily, fleet_daily)
    return _with_snapshot_totals(
        snapshots, daily_metrics, served="served_impressions", flights="active_tails"
    ).withColumn("impressions_per_flight", safe_divide("served", "flights", 0.0))


def with_holdout_zpr(holdout: DataFrame) -> DataFrame:
    """Add ZPR (actual / forecast) to each holdout zone-day; 0 unless the forecast is positive."""
    return holdout.withColumn(
        "zpr", safe_divide("actual_imp_per_flight", "forecasted_imp_per_flight", 0.0)
    )


def with_snapshot_zpr(
    snapshots: DataFrame, delivery: DataFrame, holdout: DataFrame
) -> DataFrame:
    """Add the mean holdout ZPR to date, across all zones in which the campaign ever delivers.

    Each zone's running sum and count are forward-filled to every day, so a snapshot joins to one
    row per zone instead of the zone's full history.
    """
    cumulative_window = Window.partitionBy("zone_name").orderBy("event_date")
    running_totals = with_holdout_zpr(holdout).select(
        "zone_name",
        col("event_date").alias("snapshot_date"),
        F.sum("zpr").over(cumulative_window).alias("zpr_sum"),
        count("*").over(cumulative_window).alias("zpr_rows"),
    )
    last_snapshot_date = snapshots.agg(F.max("snapshot_date")).scalar()
    filled_totals = forward_fill(
        running_totals, "zone_name", "snapshot_date", last_snapshot_date
    )
    zones = delivery.select("campaign_id", "zone_name").distinct()
    zpr_means = (
        splittable_join(
            zones, snapshots.select(*SNAPSHOT_KEY, "snapshot_date"), "campaign_id"
        )
        .join(filled_totals, ["zone_name", "snapshot_date"])
        .groupBy(SNAPSHOT_KEY)
        .agg(
            F.sum("zpr_rows").alias("zpr_rows"),
            (F.sum("zpr_sum") / F.sum("zpr_rows")).alias("avg_zone_zpr"),
        )
    )
    return snapshots.join(zpr_means, SNAPSHOT_KEY, "left").fillna(0, subset="zpr_rows")


def training_features(snapshots: DataFrame) -> DataFrame:
    """Build the training table from snapshots enriched with per-flight rate and ZPR."""
    pacing = safe_divide(
        "delivered", col("planned_impression") * col("snapshot_frac"), 0.0
    )
    features = snapshots.withColumns(
        {
            "pacing_ratio": clip(pacing, high=MAX_TRAINING_PACING),
            "fraction_elapsed": col("snapshot_frac"),
            **_shared_feature_columns(),
        }
    ).select(*SNAPSHOT_KEY, *COMPLETION_FEATURES, "target", "target_raw")
    return impute_zpr(materialize(features, "snapshot-features"))


def impute_zpr(features: DataFrame) -> DataFrame:
    """Impute missing ZPR values with the median, or with the neutral value if all are null."""
    median = exact_median(features, "avg_zone_zpr", SNAPSHOT_KEY)
    return features.withColumn(
        "avg_zone_zpr", coalesce("avg_zone_zpr", median, lit(NEUTRAL_PERFORMANCE))
    )


def compute_campaign_per_flight_rate(
    delivery: DataFrame, fleet_daily: DataFrame, today: date
) -> DataFrame:
    """Compute each campaign's impressions per flight through ``today``.

    Active aircraft are counted once per input row, which is once per zone and day for the delivery
    table. Pass one row per campaign and day to match :func:`with_snapshot_per_flight_rate`.
    """
    rate = safe_divide(F.sum("served_impressions"), F.sum("active_tails"), 0.0)
    return (
        with_active_tails(delivery.where(col("event_date") <= today), fleet_daily)
        .groupBy("campaign_id")
        .agg(rate.alias("impressions_per_flight"))
    )


def live_features(
    monitored_campaigns: DataFrame, per_flight_rates: DataFrame
) -> DataFrame:
    """Build serving features for monitored campaigns. Unlike in training, pacing is not capped."""
    return (
        monitored_campaigns.join(per_flight_rates, "campaign_id", "left")
        .withColumns(
            {
                "fraction_elapsed": col("days_elapsed") / col("campaign_duration_days"),
                "impressions_per_flight": fill_null("impressions_per_flight", 0.0),
                **_shared_feature_columns(),
            }
        )
        .select("campaign_id", *COMPLETION_FEATURES)
    )


def assign_group_folds(
    snapshots: DataFrame, max_folds: int, seed: int
) -> tuple[DataFrame, int]:
    """Add ``n_folds`` and ``fold``, keeping each campaign in one fold. Also returns ``n_folds``.

    Campaigns are assigned round-robin in seeded hash order, so the folds are balanced and do not
    depend on input order or partitioning.
    """
    sort_keys = [xxhash64(lit(seed), "campaign_id"), "campaign_id"]
    ranked, n_campaigns = with_position(
        snapshots.select("campaign_id").distinct(), sort_keys, "turn"
    )
    n_folds = min(max_folds, n_campaigns)
    fold_assignments = ranked.select(
        "campaign_id",
        lit(n_folds).alias("n_folds"),
        ((col("turn") - 1) % max_folds).cast("int").alias("fold"),
    )
    return snapshots.join(fold_assignments, "campaign_id"), n_folds


def _with_snapshot_totals(
    snapshots: DataFrame, daily_metrics: DataFrame, **totals: str
) -> DataFrame:
    facts = daily_metrics.withColumnRenamed("event_date", "snapshot_date")
    return with_totals_as_of(snapshots, facts, "campaign_id", "snapshot_date", totals)


def _shared_feature_columns() -> dict[str, Column]:
    """Return the feature expressions shared by training and serving."""
    delivered = col("delivered")
    required_rate = clip(col("planned_impression") - delivered, low=0.0) / col(
        "remaining_days"
    )
    actual_rate = clip(delivered / col("days_elapsed"), low=1.0)
    return {
        "needed_vs_runway": clip(
            required_rate / actual_rate, high=MAX_NEEDED_VS_RUNWAY
        ),
        "goal_type": encode_goal_type("goal_type"),
        "revenue_type": encode_revenue_type("revenue_type"),
    }

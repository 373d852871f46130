"""Queries for campaign lifecycles and completion model features, predictions and error metrics.

Zone performance is measured against the moving average here, so no capacity model is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotwise.config import Config
from slotwise.models import completion
from slotwise.models.trees import TreeModel
from slotwise.operators import completion_features as lifecycle
from slotwise.operators import evaluation
from slotwise.operators.completion_features import SNAPSHOT_KEY
from slotwise.operators.rollups import BY_CAMPAIGN, BY_DELIVERY, BY_PLACEMENT
from slotwise.plans.facts import Facts
from slotwise.plans.planner import Planner
from slotwise.plans.training import COMPLETION_MODEL, COMPLETION_PREDICTIONS
from slotwise.queries import DEFAULT_CONFIG
from slotwise.sources.scratch import materialize, new_scratch_path, new_scratch_tables


def lifecycle_snapshots(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return delivery to date and final outcome at every 10% of a completed campaign's duration."""
    snapshots = Facts.from_raw(spark, source, config, BY_CAMPAIGN).snapshots()
    return snapshots.select(
        *SNAPSHOT_KEY,
        "days_elapsed",
        "snapshot_date",
        "remaining_days",
        "delivered",
        "target_raw",
        "target",
    )


def snapshot_per_flight(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return each campaign's impressions per flight as of each snapshot."""
    snapshots = Facts.from_raw(
        spark, source, config, BY_CAMPAIGN
    ).snapshots_per_flight()
    return snapshots.select(
        *SNAPSHOT_KEY, "snapshot_date", "served", "flights", "impressions_per_flight"
    )


def snapshot_zpr(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return the mean actual-to-forecast ratio in zones a campaign used, as of each snapshot."""
    facts = Facts.from_raw(spark, source, config, BY_PLACEMENT)
    snapshots = materialize(
        facts.snapshots().select(*SNAPSHOT_KEY, "snapshot_date"), "snapshots"
    )
    delivery = facts.traffic.delivery(BY_PLACEMENT)
    return lifecycle.with_snapshot_zpr(
        snapshots, delivery, facts.traffic.baseline_holdout()
    )


def completion_features(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Build the completion model's training table: nine features and the target per snapshot."""
    return _build_training_features(Facts.from_raw(spark, source, config, BY_PLACEMENT))


def campaign_folds(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Assign snapshots to balanced random folds, grouped by campaign to prevent leakage."""
    snapshots = (
        Facts.from_raw(spark, source, config, BY_CAMPAIGN)
        .snapshots()
        .select(SNAPSHOT_KEY)
    )
    fold_assignments, _ = lifecycle.assign_group_folds(
        materialize(snapshots, "snapshots"), config.folds, config.completion_model.seed
    )
    return fold_assignments


def live_completion_features(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Build the completion model's nine features for every campaign monitored today."""
    return _build_live_features(Facts.from_raw(spark, source, config, BY_DELIVERY))


def predict_completion(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Predict each live campaign's final delivery as a share of its plan."""
    facts = Facts.from_raw(spark, source, config, BY_DELIVERY)
    predictions = completion.predict_completion(
        _load_model(spark, facts), _build_live_features(facts)
    )
    return predictions.select(
        "campaign_id",
        "pacing_ratio",
        "fraction_elapsed",
        "predicted_final_delivery_pct",
    )


def completion_cv_metrics(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the completion model's cross-validation errors, overall and per fold."""
    return evaluation.compute_cross_validation_metrics(
        *_load_predictions(spark, source, config)
    )


def completion_learning_curves(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return each fold's absolute validation loss after each tree, and its selected tree count."""
    return completion.cross_validate(
        completion_features(spark, source, config), config
    ).curves


def error_by_outcome(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Compute prediction error grouped by whether the campaign met or missed its plan."""
    _, predictions = _load_predictions(spark, source, config)
    return evaluation.error_by_outcome(predictions)


def completion_trajectories(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return predictions across the lifecycle for a sample of completed campaigns."""
    _, predictions = _load_predictions(spark, source, config)
    return evaluation.sample_trajectories(predictions)


def completion_feature_importance(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Rank the saved completion model's features by their share of total gain."""
    facts = Facts.from_raw(spark, source, config, BY_PLACEMENT)
    return _load_model(spark, facts).importances(spark)


def _build_training_features(facts: Facts) -> DataFrame:
    return facts.baseline_completion_features()


def _build_live_features(facts: Facts) -> DataFrame:
    planner = Planner.without_model(facts)
    return planner.live_features(planner.monitored())


def _load_model(spark: SparkSession, facts: Facts) -> TreeModel:
    model_path = new_scratch_path(spark, COMPLETION_MODEL)
    completion.fit_completion_model(_build_training_features(facts), facts.config).save(
        spark, model_path
    )
    return TreeModel.load(spark, model_path)


def _load_predictions(
    spark: SparkSession, source: str, config: Config
) -> tuple[DataFrame, DataFrame]:
    """Cross-validate; return the snapshots with their folds and stored out-of-fold predictions."""
    cv_result = completion.cross_validate(
        completion_features(spark, source, config), config
    )
    folder = new_scratch_tables(spark, "models")
    return cv_result.folded, folder.write(COMPLETION_PREDICTIONS, cv_result.predictions)

"""Completion model: predicts a campaign's final delivery as a ratio of its planned delivery.

The model is trained on ``log1p`` of that ratio so that extreme overdeliveries do not dominate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expm1, lit

from slotwise.config import Config
from slotwise.functions.numeric import clip, round_half_even
from slotwise.models.boosting import Booster
from slotwise.models.trees import TreeModel
from slotwise.operators.completion_features import (
    COMPLETION_FEATURES,
    MAX_DELIVERY_RATIO,
    SNAPSHOT_KEY,
    assign_group_folds,
)
from slotwise.operators.joins import union_all
from slotwise.sources.scratch import materialize

MAX_PREDICTED_RATIO = 5.0


@dataclass(frozen=True)
class CrossValidation:
    """Snapshots with fold assignments, their out-of-fold predictions, and the best tree count.

    ``curves`` holds each fold's learning curve. ``final`` is the model trained on all snapshots
    with the best tree count, if it was fitted concurrently with the folds.
    """

    folded: DataFrame
    predictions: DataFrame
    curves: DataFrame
    trees: int
    final: TreeModel | None = None


def cross_validate(
    features: DataFrame, config: Config, likely_size: int = 0, with_final: bool = False
) -> CrossValidation:
    """Score each fold of campaigns with an early-stopped model trained on the other folds.

    Input with a single campaign has no other folds to train on, so it gets no predictions. For
    large tables, ``with_final`` also fits the final model concurrently.
    """
    folds_df, splits = _build_fold_splits(features, config)
    booster = _booster(config)
    if with_final:
        fold_models, final_model = booster.run_trials_beside(
            folds_df, splits, likely_size
        )
    else:
        fold_models, final_model = booster.run_trials(splits, likely_size), None
    fold_predictions = [
        fold_model.predict(validation_df)
        for fold_model, (_, validation_df) in zip(fold_models, splits, strict=True)
    ]
    predicted_ratio = expm1("prediction")
    predictions_df = union_all(
        fold_predictions or [TreeModel().predict(folds_df)]
    ).select(
        *SNAPSHOT_KEY,
        "fold",
        clip("target_raw", high=MAX_DELIVERY_RATIO).alias("actual_ratio"),
        clip(predicted_ratio, 0.0, MAX_PREDICTED_RATIO).alias("predicted_ratio"),
        predicted_ratio.alias("unlimited_ratio"),
    )
    curves_df = union_all(
        model.learning_curve(folds_df.sparkSession).select(lit(fold).alias("fold"), "*")
        for fold, model in enumerate(fold_models or [TreeModel()])
    )
    return CrossValidation(
        folds_df,
        predictions_df,
        curves_df,
        booster.size_after(fold_models),
        final_model,
    )


def fit_completion_model(
    features: DataFrame, config: Config, trees: int | None = None
) -> TreeModel:
    """Fit on all snapshots, tuning the tree count by cross-validation unless ``trees`` is given."""
    booster = _booster(config)
    if trees is not None:
        return booster.fit(features, trees)
    folds_df, splits = _build_fold_splits(features, config)
    fold_models, final_model = booster.run_trials_beside(folds_df, splits)
    return final_model or booster.fit(folds_df, booster.size_after(fold_models))


def predict_completion(model: TreeModel, live_df: DataFrame) -> DataFrame:
    """Add each campaign's predicted final delivery as an unclipped percentage of its plan."""
    percentage = round_half_even(expm1("prediction") * 100, 1)
    predictions_df = model.predict(live_df).withColumn(
        "predicted_final_delivery_pct", percentage
    )
    return predictions_df.drop("prediction")


def _booster(config: Config) -> Booster:
    return Booster(COMPLETION_FEATURES, SNAPSHOT_KEY, config.completion_model)


def _build_fold_splits(
    features: DataFrame, config: Config
) -> tuple[DataFrame, list[tuple[DataFrame, DataFrame]]]:
    folds_df, num_folds = assign_group_folds(
        features, config.folds, config.completion_model.seed
    )
    folds_df = materialize(folds_df, "folds")
    fold = col("fold")
    return folds_df, [
        (folds_df.where(fold != k), folds_df.where(fold == k)) for k in range(num_folds)
    ]

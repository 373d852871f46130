"""Training jobs. Each reads the curated tables and writes its artifacts to the model folder."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expm1, lit

from slotwise.config import Config
from slotwise.models.capacity import fit_capacity_model, holdout_forecasts
from slotwise.models.completion import cross_validate, fit_completion_model
from slotwise.models.trees import TreeModel, is_model_saved
from slotwise.operators import evaluation
from slotwise.operators.audits import count_zone_exclusions
from slotwise.operators.completion_features import SNAPSHOT_KEY
from slotwise.plans.facts import Facts
from slotwise.plans.reporting import logger, publish_reports
from slotwise.session import run_concurrently
from slotwise.sources.files import join_path
from slotwise.sources.schemas import HOLDOUT_SCHEMA
from slotwise.sources.scratch import leaves_no_scratch, materialize
from slotwise.sources.tables import TableFolder

CAPACITY_MODEL = "capacity_model"
COMPLETION_MODEL = "completion_model"
CAPACITY_HOLDOUT = "capacity_holdout"
COMPLETION_PREDICTIONS = "completion_predictions"
CAPACITY_CURVE = "capacity_learning_curve"
COMPLETION_CURVES = "completion_learning_curves"
NUM_REPORTED_FEATURES = 10


@leaves_no_scratch
def train_capacity(
    spark: SparkSession,
    curated: str,
    models: str,
    config: Config,
    table_format: str = "parquet",
) -> DataFrame:
    """Fit, evaluate and save the capacity model, and return its stored holdout forecasts."""
    facts = Facts.from_curated(TableFolder(spark, curated, table_format), config)
    folder = TableFolder(spark, models)
    features = facts.split_capacity_features()
    model_path = join_path(models, CAPACITY_MODEL)
    previous_num_trees = (
        TreeModel.load(spark, model_path).size
        if is_model_saved(spark, model_path)
        else 0
    )
    model = fit_capacity_model(features, config, likely_size=previous_num_trees)
    logger.info("the capacity model has %d trees", model.size)

    def evaluate() -> DataFrame:
        holdout = folder.write(CAPACITY_HOLDOUT, holdout_forecasts(model, features))
        top_features = model.importances(spark).where(
            f"importance_rank <= {NUM_REPORTED_FEATURES}"
        )
        reports = {
            "zone_exclusions": count_zone_exclusions(facts.traffic.rates, config),
            "capacity_errors": evaluation.compute_forecast_errors_with_baselines(
                holdout, features
            ),
            "capacity_errors_by_zone_size": evaluation.compute_error_by_zone_size(
                holdout, features
            ),
            "capacity_importances": top_features,
        }
        publish_reports(folder, reports)
        return holdout

    test_features = features.where("split = 'test'")
    save_model = partial(model.save, spark, model_path, check_on=test_features)
    write_curve = partial(folder.write, CAPACITY_CURVE, model.learning_curve(spark))
    holdout, *_ = run_concurrently(spark, evaluate, save_model, write_curve)
    return holdout


@leaves_no_scratch
def train_completion(
    spark: SparkSession,
    curated: str,
    models: str,
    config: Config,
    table_format: str = "parquet",
) -> DataFrame:
    """Cross-validate, fit and save the completion model, and return its out-of-fold predictions.

    Zone performance comes from the holdout written by :func:`train_capacity`, which may be empty.
    """
    facts = Facts.from_curated(TableFolder(spark, curated, table_format), config)
    folder = TableFolder(spark, models)
    features = facts.completion_features(folder.read(CAPACITY_HOLDOUT, HOLDOUT_SCHEMA))
    cv_result = cross_validate(
        features, config, likely_size=_read_max_fold_trees(folder), with_final=True
    )

    def evaluate() -> DataFrame:
        predictions = folder.write(COMPLETION_PREDICTIONS, cv_result.predictions)
        reports = {
            "completion_errors": evaluation.compute_cross_validation_metrics(
                cv_result.folded, predictions
            ),
            "completion_errors_by_outcome": evaluation.error_by_outcome(predictions),
            "completion_samples": evaluation.sample_trajectories(predictions),
        }
        publish_reports(folder, reports)
        return predictions

    fit_and_save = partial(
        _fit_and_save,
        cv_result.folded,
        config,
        cv_result.trees,
        folder,
        cv_result.final,
    )
    write_curves = partial(folder.write, COMPLETION_CURVES, cv_result.curves)
    predictions, *_ = run_concurrently(spark, evaluate, fit_and_save, write_curves)
    return predictions


@leaves_no_scratch
def train_final_completion(
    spark: SparkSession,
    curated: str,
    models: str,
    config: Config,
    table_format: str = "parquet",
    trees: int | None = None,
) -> DataFrame:
    """Fit and save a completion model with exactly ``trees`` trees; return in-sample predictions.

    ``trees`` defaults to the configured ``max_trees``. There is no holdout set, and zone
    performance is measured against the moving average, so no capacity model is needed. The daily
    plan uses this model in place of the one from :func:`train_completion`.
    """
    trees = config.completion_model.max_trees if trees is None else trees
    if trees < 1:
        raise ValueError("trees must be positive")
    facts = Facts.from_curated(TableFolder(spark, curated, table_format), config)
    folder = TableFolder(spark, models)
    features = materialize(facts.baseline_completion_features(), "features")
    model = _fit_and_save(features, config, trees, folder)
    fitted_values = model.predict(features).select(
        *SNAPSHOT_KEY,
        "target",
        lit(model.size).alias("trees"),
        col("prediction").alias("fitted_target"),
        expm1("prediction").alias("fitted_ratio"),
    )
    return folder.write("completion_fit", fitted_values)


def _read_max_fold_trees(folder: TableFolder) -> int:
    """Return the largest tree count selected by any fold in the previous run, or 0 if none."""
    if not folder.has(COMPLETION_CURVES):
        return 0
    return (
        folder.read(COMPLETION_CURVES).where("is_kept").agg(F.max("trees")).first()[0]
        or 0
    )


def _fit_and_save(
    rows: DataFrame,
    config: Config,
    trees: int,
    folder: TableFolder,
    grown: TreeModel | None = None,
) -> TreeModel:
    model = grown or fit_completion_model(rows, config, trees)
    logger.info("the completion model has %d trees", model.size)
    model.save(folder.spark, join_path(folder.path, COMPLETION_MODEL), check_on=rows)
    publish_reports(folder, {"completion_importances": model.importances(folder.spark)})
    return model

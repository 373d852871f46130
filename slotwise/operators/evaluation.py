"""Error metrics for capacity forecasts and completion predictions, overall and by slice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count_distinct,
    sort_array,
    sqrt,
    struct,
    var_pop,
    when,
)

from slotwise.functions.numeric import clip, fill_null, safe_divide
from slotwise.operators.completion_features import MAX_DELIVERY_RATIO, SNAPSHOT_KEY
from slotwise.operators.ranking import exact_median

ZONE_DAY_KEY = ["zone_name", "event_date"]

# In impressions per flight. Percentage errors are only meaningful above the floor; the two
# thresholds define the zone size tiers.
PERCENTAGE_FLOOR = 1.0
MEDIUM_ZONE_THRESHOLD = 1.0
LARGE_ZONE_THRESHOLD = 50.0


def regression_metrics(actual: Column, predicted: Column) -> list[Column]:
    """Return ``mae``, ``rmse`` and ``r2`` aggregates. ``r2`` is null if all actuals are equal."""
    error = actual - predicted
    mse = avg(error * error)
    r2 = 1 - safe_divide(mse, var_pop(actual), None)
    return [
        avg(F.abs(error)).alias("mae"),
        sqrt(mse).alias("rmse"),
        when(F.min(actual) < F.max(actual), r2).alias("r2"),
    ]


def build_holdout_table(features: DataFrame, forecast: Column) -> DataFrame:
    """Build a holdout table with the forecast and actual value for each zone-day."""
    return features.select(
        *ZONE_DAY_KEY,
        "total_impression_cnt",
        forecast.alias("forecasted_imp_per_flight"),
        col("target").alias("actual_imp_per_flight"),
    )


def baseline_holdout(split_features: DataFrame) -> DataFrame:
    """Build the holdout table for the 7-day moving average baseline."""
    return build_holdout_table(
        split_features.where("split = 'test'"), col("rolling_mean_7d")
    )


def compute_forecast_errors(holdout: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Return one row of absolute and percentage error metrics. ``holdout`` is read twice."""
    actual = col("actual_imp_per_flight")
    forecast = col("forecasted_imp_per_flight")
    pct_error = when(actual > PERCENTAGE_FLOOR, F.abs(actual - forecast) / actual * 100)
    return holdout.agg(
        F.count("*").alias("test_rows"),
        *regression_metrics(actual, forecast),
        F.count(pct_error).alias("pct_rows"),
        avg(pct_error).alias("mape"),
        exact_median(holdout, pct_error, ZONE_DAY_KEY).alias("mdape"),
        *extra_aggregates,
    )


def compute_forecast_errors_with_baselines(
    holdout: DataFrame, split_features: DataFrame
) -> DataFrame:
    """Extend :func:`compute_forecast_errors` with moving average and training mean MAEs."""
    training_mean = split_features.where("split = 'train'").agg(avg("target")).scalar()
    holdout_with_baselines = _with_moving_average(holdout, split_features).withColumn(
        "training_mean", training_mean
    )
    return compute_forecast_errors(
        holdout_with_baselines,
        avg(_absolute_error("rolling_mean_7d")).alias("moving_average_mae"),
        avg(_absolute_error("training_mean")).alias("constant_mae"),
    )


def compute_error_by_zone_size(
    holdout: DataFrame, split_features: DataFrame
) -> DataFrame:
    """Compute the model and moving average MAE for small, medium and large zones.

    A zone's size is its median actual value in the holdout, where it has at most one row per date.
    """
    zone_stats = (
        _with_moving_average(holdout, split_features)
        .groupBy("zone_name")
        .agg(
            F.median("actual_imp_per_flight").alias("size"),
            F.count("*").alias("days"),
            F.sum(_absolute_error("forecasted_imp_per_flight")).alias("model_miss"),
            F.sum(_absolute_error("rolling_mean_7d")).alias("average_miss"),
        )
    )
    size = col("size")
    tier = (
        when(size < MEDIUM_ZONE_THRESHOLD, "small")
        .when(size < LARGE_ZONE_THRESHOLD, "medium")
        .otherwise("large")
    )
    return zone_stats.groupBy(tier.alias("tier")).agg(
        F.count("*").alias("zone_count"),
        F.sum("days").alias("test_rows"),
        (F.sum("model_miss") / F.sum("days")).alias("mae"),
        (F.sum("average_miss") / F.sum("days")).alias("moving_average_mae"),
    )


def compute_cross_validation_metrics(
    snapshots_with_folds: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Return one row of campaign, snapshot and fold counts, with overall and per-fold errors.

    The baseline always predicts the median outcome. Without predictions only the counts are set.
    """
    actual = col("actual_ratio")
    median = exact_median(predictions, actual, SNAPSHOT_KEY)
    overall = predictions.withColumn("median", median).agg(
        avg(F.abs(actual - col("median"))).alias("baseline_mae"),
        *regression_metrics(actual, col("predicted_ratio")),
    )
    counts = snapshots_with_folds.agg(
        struct(
            count_distinct("campaign_id").alias("campaigns"),
            F.count("*").alias("snapshots"),
            fill_null(F.max("n_folds"), 0).alias("n_folds"),
        )
    )
    per_fold = predictions.groupBy("fold").agg(
        avg(F.abs(actual - col("unlimited_ratio"))).alias("mae")
    )
    ordered_maes = sort_array(collect_list(struct("fold", "mae")))["mae"]
    fold_mae = per_fold.agg(when(F.count("*") > 0, ordered_maes))
    return overall.withColumns(
        {"counts": counts.scalar(), "fold_mae": fold_mae.scalar()}
    ).select("counts.*", *overall.columns, "fold_mae")


def error_by_outcome(predictions: DataFrame) -> DataFrame:
    """Compute MAE for under-delivered campaigns and for the rest, plus under-delivery recall."""
    actual = col("actual_ratio")
    predicted = col("predicted_ratio")
    true_positive = when(actual < 1, (predicted < 1).cast("bigint"))
    return predictions.groupBy(_outcome()).agg(
        F.count("*").alias("snapshots"),
        count_distinct("campaign_id").alias("campaigns"),
        avg(actual).alias("mean_actual"),
        avg(F.abs(actual - clip(predicted, high=MAX_DELIVERY_RATIO))).alias("mae"),
        F.sum(true_positive).alias("caught"),
        avg(true_positive).alias("caught_share"),
    )


def sample_trajectories(
    predictions: DataFrame, n_under: int = 10, n_over: int = 5
) -> DataFrame:
    """Return all snapshots of a few under-delivered campaigns and the midpoint of a few others."""

    def take_campaigns(outcome: str, count: int) -> DataFrame:
        ids = predictions.where(_outcome() == outcome).select("campaign_id").distinct()
        return predictions.join(
            ids.orderBy("campaign_id").limit(count), "campaign_id", "left_semi"
        )

    midpoints = take_campaigns("over", n_over).where(col("snapshot_frac") == 0.5)
    sample = take_campaigns("under", n_under).unionByName(midpoints)
    return sample.select(*SNAPSHOT_KEY, _outcome(), "actual_ratio", "predicted_ratio")


def _outcome() -> Column:
    return when(col("actual_ratio") < 1, "under").otherwise("over").alias("outcome")


def _absolute_error(forecast_col: str) -> Column:
    return F.abs(col("actual_imp_per_flight") - col(forecast_col))


def _with_moving_average(holdout: DataFrame, split_features: DataFrame) -> DataFrame:
    averages = split_features.where("split = 'test'").select(
        *ZONE_DAY_KEY, "rolling_mean_7d"
    )
    return holdout.join(averages, ZONE_DAY_KEY)

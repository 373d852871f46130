"""Measure feature drift between a model's training and serving data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from slotwise.functions.numeric import fill_null, safe_divide, round_half_even
from slotwise.operators.joins import union_all
from slotwise.operators.ranking import with_running_totals
from slotwise.sources.scratch import materialize
from slotwise.sources.tables import create_literal_df

_FEATURE_KEY = ["model", "feature"]
_DATASETS = ("train", "serving")
# Values that agree to this many decimals differ only by floating-point summation error.
_DECIMALS = 6


class ModelInputs(NamedTuple):
    """A model's numeric feature names and its training and serving datasets."""

    features: Sequence[str]
    train: DataFrame
    serving: DataFrame


def compute_feature_drift(models: Mapping[str, ModelInputs]) -> DataFrame:
    """Compute each dataset's count and mean, plus two drift metrics, per model and feature.

    ``distance`` is the exact Kolmogorov-Smirnov statistic, and ``outside_share`` the fraction of
    serving values outside the training range. Both are null if either dataset has no values.
    """
    values = union_all(
        _unpivot_features(model, dataset, getattr(inputs, dataset), inputs.features)
        for model, inputs in models.items()
        for dataset in _DATASETS
    )
    dataset_values = {
        dataset: when(col("side") == dataset, col("value")) for dataset in _DATASETS
    }
    histogram = values.groupBy(
        *_FEATURE_KEY, round_half_even("value", _DECIMALS).alias("level")
    ).agg(
        *(count(value).alias(dataset) for dataset, value in dataset_values.items()),
        *(
            F.sum(value).alias(f"{dataset}_sum")
            for dataset, value in dataset_values.items()
        ),
    )
    cumulative_counts = with_running_totals(
        materialize(histogram, "levels"), _FEATURE_KEY, "level", _DATASETS
    )

    train_cdf, serving_cdf = (
        safe_divide(f"{dataset}_so_far", f"{dataset}_total", None)
        for dataset in _DATASETS
    )
    is_out_of_range = expr("train = 0 AND train_so_far IN (0, train_total)")
    outside_share = safe_divide(
        F.sum(col("serving") * is_out_of_range.cast("int")), F.sum("serving"), None
    )
    metrics = cumulative_counts.groupBy(_FEATURE_KEY).agg(
        *(F.sum(dataset).alias(f"{dataset}_rows") for dataset in _DATASETS),
        *(
            safe_divide(F.sum(f"{dataset}_sum"), F.sum(dataset), None).alias(
                f"{dataset}_mean"
            )
            for dataset in _DATASETS
        ),
        F.max(F.abs(train_cdf - serving_cdf)).alias("distance"),
        when(F.sum("train") > 0, outside_share).alias("outside_share"),
    )
    feature_keys = [
        (model, feature)
        for model, inputs in models.items()
        for feature in inputs.features
    ]
    all_features = create_literal_df(
        values.sparkSession, feature_keys, "model string, feature string"
    )
    counts = {
        f"{dataset}_rows": fill_null(f"{dataset}_rows", 0) for dataset in _DATASETS
    }
    return all_features.join(metrics, _FEATURE_KEY, "left").withColumns(counts)


def _unpivot_features(
    model: str, dataset: str, df: DataFrame, features: Sequence[str]
) -> DataFrame:
    numeric_features = df.select(*(col(name).cast("double") for name in features))
    unpivoted = numeric_features.unpivot(
        [], list(features), "feature", "value"
    ).dropna()
    return unpivoted.withColumns({"model": lit(model), "side": lit(dataset)})

"""Queries that train a model: which rows they return, and the laws that hold for any model.

Accuracy on held-out data is tested in ``test_refresh``.
"""

from __future__ import annotations

import math
import statistics
from collections import Counter
from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql.functions import col, expm1

from slotwise.models.boosting import Booster
from slotwise.models.completion import cross_validate, fit_completion_model
from slotwise.operators.completion_features import COMPLETION_FEATURES, SNAPSHOT_KEY
from slotwise.operators.evaluation import ZONE_DAY_KEY, compute_cross_validation_metrics
from slotwise.queries import completion
from tests.building import SMALL_MODEL_CONFIG, index_by_key, run_named_actions
from tests.comparing import assert_same_rows, fetch_sql_rows

QUERIES = [
    completion.predict_completion,
    completion.completion_cv_metrics,
    completion.completion_learning_curves,
    completion.error_by_outcome,
    completion.completion_trajectories,
    completion.completion_feature_importance,
]


def run_all(spark, source: str) -> dict[str, list]:
    def rows(query) -> list:
        return query(spark, source, SMALL_MODEL_CONFIG).collect()

    return run_named_actions(
        spark, {query.__name__: partial(rows, query) for query in QUERIES}
    )


@pytest.fixture(scope="module")
def results(spark, odd_source):
    return run_all(spark, odd_source)


@pytest.fixture(scope="module")
def zone_days(odd_source):
    return index_by_key(fetch_sql_rows(odd_source, "capacity_features"), *ZONE_DAY_KEY)


@pytest.fixture(scope="module")
def snapshots(odd_source):
    return fetch_sql_rows(odd_source, "completion_features")


def test_five_fits_predict_the_folds_as_refits_at_their_best_sizes_do(
    spark, odd_source, fit_lengths
):
    settings = replace(
        SMALL_MODEL_CONFIG.completion_model, max_trees=6, patience=2, learning_rate=0.5
    )
    features = completion.completion_features(spark, odd_source)
    outcome = cross_validate(
        features, replace(SMALL_MODEL_CONFIG, completion_model=settings)
    )
    assert fit_lengths == [6] * 5
    sizes = Counter(row.fold for row in outcome.curves.where("is_kept").collect())
    assert min(sizes.values()) < 6

    def refitted(fold: int) -> list:
        booster = Booster(COMPLETION_FEATURES, SNAPSHOT_KEY, settings)
        is_own = col("fold") == fold
        model = booster.fit(outcome.folded.where(~is_own), sizes[fold])
        predicted = model.predict(outcome.folded.where(is_own))
        return predicted.select(*SNAPSHOT_KEY, expm1("prediction")).collect()

    expected = run_named_actions(
        spark, {fold: partial(refitted, fold) for fold in sizes}
    )
    assert_same_rows(
        outcome.predictions.select(*SNAPSHOT_KEY, "unlimited_ratio").collect(),
        [row for rows in expected.values() for row in rows],
    )


def test_every_monitored_campaign_gets_a_prediction(results, odd_source):
    predicted = index_by_key(results["predict_completion"], "campaign_id")
    live = index_by_key(
        fetch_sql_rows(odd_source, "live_completion_features"), "campaign_id"
    )
    assert {n: row.pacing_ratio for n, row in predicted.items()} == pytest.approx(
        {n: row["pacing_ratio"] for n, row in live.items()}
    )
    assert all(
        math.isfinite(row.predicted_final_delivery_pct) for row in predicted.values()
    )


def test_cross_validation_counts_and_baseline(results, snapshots):
    (metrics,) = results["completion_cv_metrics"]
    actuals = [min(row["target_raw"], 3) for row in snapshots]
    median = statistics.median(actuals)
    assert metrics[:3] == (
        len({row["campaign_id"] for row in snapshots}),
        len(snapshots),
        5,
    )
    assert metrics.baseline_mae == pytest.approx(
        statistics.mean(abs(a - median) for a in actuals)
    )
    assert len(metrics.fold_mae) == 5
    assert min(metrics.fold_mae) <= metrics.mae <= metrics.rmse


def test_only_misses_can_be_caught(results, snapshots):
    sides = index_by_key(results["error_by_outcome"], "outcome")
    counts = Counter("under" if row["target_raw"] < 1 else "over" for row in snapshots)
    assert {outcome: row.snapshots for outcome, row in sides.items()} == counts
    assert sides["under"].caught_share == pytest.approx(
        sides["under"].caught / counts["under"]
    )
    assert (sides["over"].caught, sides["over"].caught_share) == (None, None)


def test_trajectories_sample_the_least_ids_of_each_outcome(results, snapshots):
    missed = sorted({row["campaign_id"] for row in snapshots if row["target_raw"] < 1})[
        :10
    ]
    met = sorted({row["campaign_id"] for row in snapshots if row["target_raw"] >= 1})[
        :5
    ]
    assert index_by_key(results["completion_trajectories"], *SNAPSHOT_KEY).keys() == {
        (number, frac)
        for number, frac in index_by_key(snapshots, *SNAPSHOT_KEY)
        if number in missed or (number in met and frac == 0.5)
    }


def test_no_campaign_is_predicted_by_a_model_that_saw_it(spark, odd_source, snapshots):
    first, second = sorted({row["campaign_id"] for row in snapshots})[:2]
    features = completion.completion_features(spark, odd_source).withColumn(
        "target", (col("campaign_id") == first).cast("double")
    )
    pair = cross_validate(
        features.where(col("campaign_id").isin(first, second)), SMALL_MODEL_CONFIG
    )
    predicted = {
        row.campaign_id: row.predicted_ratio for row in pair.predictions.collect()
    }
    assert predicted == pytest.approx({first: 0, second: math.e - 1}, abs=0.15)

    alone = cross_validate(
        features.where(col("campaign_id") == first), SMALL_MODEL_CONFIG
    )
    metrics = compute_cross_validation_metrics(alone.folded, alone.predictions).first()
    assert (metrics.campaigns, metrics.n_folds, *metrics[3:]) == (1, 1, *[None] * 5)
    assert fit_completion_model(alone.folded, SMALL_MODEL_CONFIG, alone.trees).size > 0

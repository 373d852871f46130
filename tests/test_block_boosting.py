"""Tests for block-based gradient boosting of large tables, with MLlib as the reference."""

from __future__ import annotations

import gc
import math
import pickle
import threading
from dataclasses import replace
from itertools import takewhile
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql import functions as F
from pyspark.sql.functions import expm1, lit, pmod, when, xxhash64

from slotwise.config import Boosting
from slotwise.models import completion, histograms
from slotwise.models.binning import Block, BinLayout, build_binned_blocks
from slotwise.models.boosting import Booster
from slotwise.models.draws import iter_sampled_indices
from slotwise.models.trees import TreeModel
from slotwise.queries import DEFAULT_CONFIG

SETTINGS = Boosting(
    loss="squared", max_trees=18, depth=3, min_leaf_rows=50, patience=2, bins=32
)
BOOSTER = Booster(("signal", "weekday", "flag", "constant", "noise"), ["id"], SETTINGS)
BLOCK_BOOSTER = replace(BOOSTER, least_rows_in_blocks=1)


def make_synthetic_df(spark, num_rows: int, first: int = 0):
    def uniform(seed: int):
        return pmod(xxhash64("id", lit(seed)), lit(10_000)) / 10_000

    columns = {
        "signal": uniform(1) - 0.5,
        "weekday": F.col("id") % 7,
        "flag": (uniform(2) < 0.3).cast("int"),
        "constant": lit(1),
        "noise": uniform(3),
    }
    linear_target = (
        F.col("signal") + F.col("weekday") / 9 + F.col("flag") / 2 + uniform(4)
    )
    target = when(F.col("signal") < -0.3, 0.0).otherwise(linear_target)
    return (
        spark.range(first, first + num_rows)
        .withColumns(columns)
        .withColumn("target", target)
    )


def max_prediction_difference(model: TreeModel, reference: TreeModel, df) -> float:
    predictions_df = model.predict(
        reference.predict(df).withColumnRenamed("prediction", "expected")
    )
    return predictions_df.agg(
        F.max(F.abs(F.col("prediction") - F.col("expected")))
    ).first()[0]


def get_cached_rdd_ids(spark) -> set[int]:
    return set(spark.sparkContext._jsc.getPersistentRDDs())


@pytest.mark.parametrize(("loss", "rows"), [("squared", 30_000), ("absolute", 15_000)])
def test_block_boosting_matches_mllib_model_and_losses(spark, tmp_path, loss, rows):
    settings = replace(SETTINGS, loss=loss, patience=6)
    train_df = make_synthetic_df(spark, rows)
    validation_df = make_synthetic_df(spark, 2000, first=rows)
    model, expected = (
        replace(booster, settings=settings).fit_until_no_gain(train_df, validation_df)
        for booster in (BLOCK_BOOSTER, BOOSTER)
    )
    model.save(spark, str(tmp_path), check_on=validation_df)
    loaded = TreeModel.load(spark, str(tmp_path))
    assert (loaded.size, len(model.losses)) == (expected.size, 18)
    assert model.losses == pytest.approx(expected.losses, rel=1e-12)
    assert max_prediction_difference(loaded, expected, validation_df) < 1e-12
    assert loaded.ensemble.featureImportances.toArray() == pytest.approx(
        expected.ensemble.featureImportances.toArray(), rel=1e-9
    )
    assert (
        max_prediction_difference(
            model.first(spark, 3), expected.first(spark, 3), validation_df
        )
        < 1e-12
    )


def test_early_stopping_limits_trees_grown_on_large_table(
    spark, fit_lengths, monkeypatch
):
    tree_indices, original_grow = [], histograms._grow

    def spy_grow(blocks, tree_index, *args):
        tree_indices.append(tree_index)
        return original_grow(blocks, tree_index, *args)

    booster = replace(BOOSTER, settings=replace(SETTINGS, max_trees=100, depth=2))
    train_df = make_synthetic_df(spark, 100_000)
    cached_before = get_cached_rdd_ids(spark)
    best_model = booster.fit(train_df, 3)
    validation_df = (
        best_model.predict(train_df)
        .drop("target")
        .withColumnRenamed("prediction", "target")
    )
    monkeypatch.setattr(histograms, "_grow", spy_grow)
    model = booster.fit_until_no_gain(train_df, validation_df)
    assert (model.size, len(model.losses)) == (3, 5)
    assert (fit_lengths, tree_indices) == ([], list(range(16)))
    assert max_prediction_difference(model, best_model, train_df) == 0
    assert get_cached_rdd_ids(spark) <= cached_before


def test_block_boosting_is_independent_of_row_order_and_merge_strategy(
    spark, monkeypatch
):
    df = make_synthetic_df(spark, 2000)
    model = BLOCK_BOOSTER.fit(df, 2)
    assert (
        max_prediction_difference(
            model, BLOCK_BOOSTER.fit(df.repartition(3, "noise"), 2), df
        )
        == 0
    )
    monkeypatch.setattr(histograms, "_MERGED_AT_ONCE", 1.5)
    assert max_prediction_difference(model, BLOCK_BOOSTER.fit(df, 2), df) < 1e-12


def test_handles_empty_partitions_and_trees_without_splits(spark):
    df = make_synthetic_df(spark, 20).withColumns({"id": lit(1), "target": lit(2.5)})
    model = BLOCK_BOOSTER.fit_until_no_gain(df, df)
    assert (model.size, model.losses) == (1, (0, 0, 0))
    assert {row.prediction for row in model.predict(df).collect()} == {2.5}


@pytest.mark.parametrize(("column", "value"), [("signal", None), ("target", math.inf)])
def test_rejects_null_and_non_finite_values(spark, column, value):
    invalid_col = when(F.col("id") == 7, value).otherwise(F.col(column))
    with pytest.raises(Exception, match="must be finite"):
        BLOCK_BOOSTER.fit(
            make_synthetic_df(spark, 50).withColumn(column, invalid_col), 1
        )


def test_packed_features_are_counted_and_split_independently():
    bins_per_feature = [1, 257, 7, 2, 6, 2, 1, 2, 256, 3]
    rng = np.random.default_rng(1)
    bins = [rng.integers(num_bins, size=5000) for num_bins in bins_per_feature]
    layout = BinLayout([np.arange(num_bins - 1) for num_bins in bins_per_feature])
    columns = layout.pack(bins)
    assert len(columns) == 6
    packed_counts = [
        np.bincount(col, minlength=size)
        for col, size in zip(columns, layout.sizes, strict=True)
    ]
    counts = layout.by_feature(np.concatenate(packed_counts))
    for feature, bin_indices in enumerate(bins):
        assert (counts[feature] == np.bincount(bin_indices, minlength=257)).all()
        for split_bin in range(bins_per_feature[feature] - 1):
            column, mask, threshold = layout.beyond(feature, split_bin)
            assert (
                (columns[column] & mask > threshold) == (bin_indices > split_bin)
            ).all()


@pytest.mark.parametrize("share", [0.05, 0.6, 1.0])
def test_split_point_sample_matches_requested_fraction(share):
    indices = list(
        takewhile(
            lambda index: index < 100_000, iter_sampled_indices(3, share, seed=42)
        )
    )
    assert indices == sorted(set(indices))
    assert len(indices) == pytest.approx(100_000 * share, rel=0.05)


def test_concurrent_fold_fits_match_sequential_fits(spark, fit_lengths):
    booster = replace(
        BLOCK_BOOSTER, settings=replace(SETTINGS, loss="absolute", max_trees=2)
    )
    df = make_synthetic_df(spark, 2000)
    fold = F.col("id") % 2
    trials = [
        (df.where(fold != fold_id), df.where(fold == fold_id)) for fold_id in range(2)
    ]
    sequential_losses = [booster.fit_until_no_gain(*trial).losses for trial in trials]
    assert [model.losses for model in booster.run_trials(trials)] == sequential_losses
    assert sequential_losses[0] != sequential_losses[1] and not fit_lengths


def test_fit_without_validation_set_keeps_all_trees(spark, fit_lengths):
    booster = replace(
        BLOCK_BOOSTER, settings=replace(SETTINGS, loss="absolute", depth=1)
    )
    model = booster.fit(make_synthetic_df(spark, 500), 500)
    assert model.ensemble.treeWeights == [1.0] + [SETTINGS.learning_rate] * 499
    assert not fit_lengths


@pytest.mark.parametrize("batch_rows", [999, 2**16, 200_000])
def test_rows_are_transferred_to_python_as_whole_blocks(
    spark, sql_settings, monkeypatch, batch_rows
):
    sql_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)})
    df = spark.range(0, 140_000, 1, 1).withColumn("weekday", F.col("id") % 7)
    transferred_counts = []
    original_rdd_property = type(df).rdd

    def spy_rdd(source_df):
        transferred_counts.append(source_df.count())
        return original_rdd_property.__get__(source_df)

    monkeypatch.setattr(type(df), "rdd", property(spy_rdd))
    blocks = build_binned_blocks(
        df, ["weekday"], "id", [np.arange(6) + 0.5], [F.col("id") % 11]
    ).collect()
    ids = np.arange(140_000)
    assert [len(block.targets) for block in blocks] == [65_536, 65_536, 8928]
    assert (np.hstack([block.targets for block in blocks]) == ids).all()
    assert (np.hstack([block.columns[0] for block in blocks]) == ids % 7).all()
    assert (np.hstack([block.draws[0] for block in blocks]) == ids % 11).all()
    assert transferred_counts == [3]


def test_histogram_tasks_exclude_loaded_modules_from_garbage_collection(spark):
    cache = histograms._BlockCache()
    cache.keep(spark.sparkContext.parallelize(range(3), 3))
    assert cache.total(lambda _: gc.get_freeze_count() > 10_000) == 3
    cache.close()


@pytest.mark.parametrize("best", [3, 17])
def test_final_model_trains_concurrently_with_trials_and_uses_their_tree_count(
    spark, monkeypatch, best
):
    booster = replace(BLOCK_BOOSTER, settings=replace(SETTINGS, max_trees=40, depth=1))
    full_df = make_synthetic_df(spark, 2000)
    train_df = make_synthetic_df(spark, 1500)
    predictions_df = booster.fit(train_df, best).predict(train_df)
    trial = train_df, predictions_df.drop("target").withColumnRenamed(
        "prediction", "target"
    )
    expected = booster.fit(full_df, best)
    original_grow = histograms._grow
    barrier = threading.Barrier(2)

    def grow_with_barrier(blocks, tree_index, *args):
        if not tree_index:
            barrier.wait(timeout=120)
        return original_grow(blocks, tree_index, *args)

    monkeypatch.setattr(histograms, "_grow", grow_with_barrier)
    (fold_model,), final_model = booster.run_trials_beside(full_df, [trial])
    assert (fold_model.size, final_model.size) == (best, best)
    assert max_prediction_difference(final_model, expected, full_df) == 0


def test_failed_trial_aborts_concurrent_final_fit(spark):
    booster = replace(BLOCK_BOOSTER, settings=replace(SETTINGS, max_trees=2, depth=1))
    df = make_synthetic_df(spark, 200)
    cached_before = get_cached_rdd_ids(spark)
    with pytest.raises(Exception, match="must be finite"):
        booster.run_trials_beside(df, [(df.withColumn("signal", lit(math.nan)), df)])
    assert get_cached_rdd_ids(spark) <= cached_before


def test_residual_signs_are_counted_in_one_pass_per_column(monkeypatch):
    bins = np.uint8([0, 0, 0, 1, 1, 1])
    targets = np.array([3.0, 1.0, 0.5, 0.0, 0.9, 7.0])
    block = Block([bins], targets, np.ones(6), np.uint16([[2, 2, 2, 2, 2, 1]]))
    monkeypatch.setattr(np, "bincount", Mock(wraps=np.bincount))
    moments = histograms._compute_histograms(
        [], [1], [2], 1, replace(SETTINGS, loss="absolute"), block
    )
    assert moments.tolist() == [[[3, 2], [1, -2], [3, 2]]]
    assert np.bincount.call_count == 1


def test_completion_model_needs_no_refit_after_cross_validation(spark, monkeypatch):
    booster = replace(
        BLOCK_BOOSTER, settings=replace(SETTINGS, loss="absolute", max_trees=3)
    )
    monkeypatch.setattr(completion, "_booster", lambda config: booster)
    keys = {"campaign_id": F.col("id") % 100, "snapshot_frac": F.col("id") / 1000}
    df = make_synthetic_df(spark, 1000).withColumns(
        {**keys, "target_raw": expm1("target")}
    )
    config = replace(DEFAULT_CONFIG, folds=2)
    cv_result = completion.cross_validate(df, config, with_final=True)
    expected = booster.fit(df, cv_result.trees)
    monkeypatch.setattr(
        Booster, "fit", Mock(side_effect=AssertionError("fitted afterwards"))
    )
    for model in (cv_result.final, completion.fit_completion_model(df, config)):
        assert model.size == expected.size
        assert max_prediction_difference(model, expected, df) == 0


def test_blocks_are_not_recached_for_every_tree(spark, monkeypatch):
    df = make_synthetic_df(spark, 2000)
    persisted_rdds = []
    original_persist = RDD.persist

    def spy_persist(rdd, storage_level):
        persisted_rdds.append(rdd)
        return original_persist(rdd, storage_level)

    monkeypatch.setattr(RDD, "persist", spy_persist)
    model = BLOCK_BOOSTER.fit(df, 10)
    # The stored blocks are persisted before and after the batch of trees; the working blocks
    # are persisted initially and after one rewrite.
    assert len(persisted_rdds) == 4
    monkeypatch.setattr(histograms, "_SPLITS_PER_REWRITE", 0)
    assert max_prediction_difference(model, BLOCK_BOOSTER.fit(df, 10), df) == 0


def test_sparse_histograms_are_collected_with_lossless_compression(spark, monkeypatch):
    histogram = np.zeros((16, 3, 2000))
    payload_sizes = []
    original_collect = RDD.collect
    histogram[3, :, ::50] = np.random.default_rng(1).normal(size=(3, 40))

    def spy_collect(rdd):
        results = original_collect(rdd)
        payload_sizes.append(len(pickle.dumps(results)))
        return results

    monkeypatch.setattr(RDD, "collect", spy_collect)
    cache = histograms._BlockCache()
    cache.keep(spark.sparkContext.parallelize(range(2), 2))
    assert (cache.total(lambda _: histogram) == 2 * histogram).all()
    assert 0 < sum(payload_sizes) < histogram.nbytes / 100
    cache.close()

"""Train gradient-boosted trees with early stopping on a validation set.

Small tables are trained with MLlib. Because MLlib processes one row at a time, large tables are
trained on columnar blocks by :mod:`slotwise.models.histograms`, with the same samples and
algorithm.

Row sampling, both per tree and for split candidates, depends on a row's partition and its position
within it. Here both are determined only by the row keys and the row count. Models are therefore
independent of input partitioning, session configuration and cluster, while the number of tasks
still scales with table size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import Future
from contextlib import closing
from dataclasses import dataclass, replace
from functools import partial
from statistics import mean

from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame

from slotwise.config import Boosting
from slotwise.models.export import to_mllib_ensemble
from slotwise.models.histograms import MAX_BINS, MAX_DEPTH, boost
from slotwise.models.trees import LABEL_COL, FEATURES_COL, TreeModel, assemble_features
from slotwise.session import run_concurrently
from slotwise.sources.scratch import ensure_checkpoint_folder

# If an ensemble is still improving at its last tree, refit with this many times as many trees.
_TREE_COUNT_GROWTH_FACTOR = 3
# Skip speculative short fits once there are this many rows for each of the max_trees trees.
_SUFFICIENT_ROWS_PER_TREE = 1000

# Merging one task's histograms costs about as much as aggregating this many rows.
_ROWS_PER_MERGE = 5000
_MAX_ROWS_PER_TASK = 1_000_000
_MIN_TASKS = 4

# Row count at which the speedup from block training outweighs its Python task overhead.
_MIN_ROWS_FOR_BLOCK_TRAINING = 100_000


@dataclass(frozen=True)
class Booster:
    """Trains models to predict ``target`` from ``features``. ``key`` uniquely identifies a row."""

    features: tuple[str, ...]
    key: Sequence[str]
    settings: Boosting
    least_rows_in_blocks: int = _MIN_ROWS_FOR_BLOCK_TRAINING

    def fit(self, df: DataFrame, num_trees: int) -> TreeModel:
        """Fit exactly ``num_trees`` trees, or return an untrained model if ``df`` is empty."""
        if not (num_rows := df.count()):
            return TreeModel()
        if self._suits_blocks(num_rows):
            return self._fit_in_blocks(df, num_rows, num_trees)
        # With a checkpoint directory set, MLlib truncates its lineage every few trees.
        ensure_checkpoint_folder(df.sparkSession)
        estimator = self._estimator(num_trees)
        return TreeModel(self.features, estimator.fit(self._in_key_order(df, num_rows)))

    def fit_until_no_gain(
        self, train_df: DataFrame, validation_df: DataFrame, num_trees_hint: int = 0
    ) -> TreeModel:
        """Fit with early stopping on ``validation_df`` and truncate to the best iteration.

        Block training validates as trees are added. MLlib cannot resume training, so its ensemble
        is refitted with more trees only if early stopping did not trigger. Fits of any length
        start with the same trees, so ``num_trees_hint`` and :func:`get_tree_count_schedule` only
        save work; they never change the result.
        """
        settings = self.settings
        num_rows = train_df.count()
        num_validation_rows = validation_df.count()
        eval_df = self._in_key_order(validation_df, num_validation_rows)
        if num_validation_rows and self._suits_blocks(num_rows):
            return self._fit_in_blocks(train_df, num_rows, settings.max_trees, eval_df)
        for num_trees in get_tree_count_schedule(settings, num_rows, num_trees_hint):
            model = self.fit(train_df, num_trees)
            if model.ensemble is None:
                return model
            losses = model.ensemble.evaluateEachIteration(eval_df, settings.loss)
            best_num_trees, should_stop = find_best_num_trees(losses, settings.patience)
            if should_stop:
                break
        loss_history = tuple(losses[: best_num_trees + settings.patience])
        return replace(
            model.first(train_df.sparkSession, best_num_trees), losses=loss_history
        )

    def run_trials(
        self, splits: Sequence[tuple[DataFrame, DataFrame]], num_trees_hint: int = 0
    ) -> list[TreeModel]:
        """Run :meth:`fit_until_no_gain` concurrently on each (train, validation) split."""
        fit_fns = [
            partial(self.fit_until_no_gain, *split, num_trees_hint) for split in splits
        ]
        return run_concurrently(splits[0][0].sparkSession, *fit_fns) if splits else []

    def run_trials_beside(
        self,
        df: DataFrame,
        splits: Sequence[tuple[DataFrame, DataFrame]],
        num_trees_hint: int = 0,
    ) -> tuple[list[TreeModel], TreeModel | None]:
        """Run :meth:`run_trials` while concurrently fitting a final model on all of ``df``.

        The final model is truncated to the tree count selected by the trials. It is None when
        block training does not apply, because MLlib needs the tree count up front.
        """
        if not self._suits_blocks(num_rows := df.count()):
            return self.run_trials(splits, num_trees_hint), None
        num_trees_future: Future[int] = Future()

        def tune_num_trees() -> list[TreeModel]:
            try:
                trial_models = self.run_trials(splits, num_trees_hint)
                num_trees_future.set_result(self.size_after(trial_models))
                return trial_models
            finally:
                # If a trial fails, do not leave the final fit blocked on the tree count.
                num_trees_future.cancel()

        fit_final = partial(
            self._fit_in_blocks,
            df,
            num_rows,
            self.settings.max_trees,
            chosen=num_trees_future,
        )
        trial_models, final_model = run_concurrently(
            df.sparkSession, tune_num_trees, fit_final
        )
        return trial_models, final_model

    def size_after(self, trial_models: Sequence[TreeModel]) -> int:
        """Return the tree count for the final fit: the trials' mean best count, rounded up.

        Falls back to ``max_trees`` if no trial could hold out validation data.
        """
        tree_counts = [model.size for model in trial_models if model.size]
        return math.ceil(mean(tree_counts)) if tree_counts else self.settings.max_trees

    def _estimator(self, num_trees: int) -> GBTRegressor:
        settings = self.settings
        return GBTRegressor(
            featuresCol=FEATURES_COL,
            labelCol=LABEL_COL,
            lossType=settings.loss,
            maxIter=num_trees,
            maxDepth=settings.depth,
            stepSize=settings.learning_rate,
            subsamplingRate=settings.row_share,
            featureSubsetStrategy=str(float(settings.feature_share)),
            minInstancesPerNode=settings.min_leaf_rows,
            maxBins=settings.bins,
            seed=settings.seed,
        )

    def _suits_blocks(self, num_rows: int) -> bool:
        fits_in_byte = (
            0 < self.settings.depth <= MAX_DEPTH and self.settings.bins <= MAX_BINS
        )
        return fits_in_byte and num_rows >= self.least_rows_in_blocks

    def _fit_in_blocks(
        self,
        df: DataFrame,
        num_rows: int,
        max_trees: int,
        eval_df: DataFrame | None = None,
        chosen: Future[int] | None = None,
    ) -> TreeModel:
        settings = replace(self.settings, max_trees=max_trees)
        num_tasks = estimate_num_block_tasks(num_rows)
        train_df = self._in_key_order(df, num_rows)
        trees, losses, num_trees = [], [], max_trees
        with closing(
            boost(
                train_df,
                eval_df,
                self.features,
                LABEL_COL,
                settings,
                num_rows,
                num_tasks,
            )
        ) as steps:
            for new_trees, new_losses in steps:
                trees += new_trees
                losses += new_losses
                if losses:
                    num_trees, should_stop = find_best_num_trees(
                        losses, settings.patience
                    )
                    if should_stop:
                        break
                if (
                    chosen is not None
                    and chosen.done()
                    and len(trees) >= chosen.result()
                ):
                    break
        if chosen is not None:
            num_trees = chosen.result()
        ensemble = to_mllib_ensemble(
            df.sparkSession,
            trees[:num_trees],
            len(self.features),
            self._estimator(num_trees),
            settings,
        )
        return TreeModel(
            self.features, ensemble, tuple(losses[: num_trees + settings.patience])
        )

    def _in_key_order(self, df: DataFrame, num_rows: int) -> DataFrame:
        """Assemble feature vectors in an order stable across reruns and partition recomputation."""
        sorted_df = df.repartition(
            estimate_num_tasks(num_rows), *self.key
        ).sortWithinPartitions(*self.key)
        return assemble_features(sorted_df, self.features)


def get_tree_count_schedule(
    settings: Boosting, num_rows: int, num_trees_hint: int = 0
) -> list[int]:
    """Return the tree counts to try until early stopping triggers, ending with ``max_trees``.

    A fit with too few trees is wasted work. Large tables tend to keep improving for longer and cost
    more per tree, so their only short fit is the one based on ``num_trees_hint``, if given.
    """
    is_large = num_rows >= _SUFFICIENT_ROWS_PER_TREE * settings.max_trees
    num_trees = (num_trees_hint or settings.patience) + 2 * settings.patience
    schedule = []
    while num_trees < settings.max_trees:
        schedule.append(num_trees)
        num_trees *= _TREE_COUNT_GROWTH_FACTOR
    if is_large:
        schedule = schedule[:1] if num_trees_hint else []
    return [*schedule, settings.max_trees]


def estimate_num_tasks(num_rows: int) -> int:
    """Return a task count that balances histogram build and merge costs and caps rows per task."""
    balanced_tasks = math.isqrt(num_rows // _ROWS_PER_MERGE) + 1
    return max(balanced_tasks, math.ceil(num_rows / _MAX_ROWS_PER_TASK), _MIN_TASKS)


def estimate_num_block_tasks(num_rows: int) -> int:
    """Scale down :func:`estimate_num_tasks` for block training, which aggregates rows faster."""
    return max(
        round(estimate_num_tasks(num_rows) / 4),
        math.ceil(num_rows / _MAX_ROWS_PER_TASK),
        2,
    )


def find_best_num_trees(losses: Sequence[float], patience: int) -> tuple[int, bool]:
    """Return the best tree count for per-iteration losses, and whether early stopping triggered."""
    best_idx = 0
    for idx, loss in enumerate(losses):
        if loss < losses[best_idx]:
            best_idx = idx
        if idx - best_idx >= patience:
            return best_idx + 1, True
    return best_idx + 1, False

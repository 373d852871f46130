"""Gradient boosting for large tables, using one aggregation over cached blocks per tree level.

Tasks aggregate residuals by node, feature and bin. The driver collects only these histograms,
whose size is independent of the row count. Only the smaller of two sibling nodes is aggregated;
the other's histogram is derived by subtraction from the parent's.
"""

from __future__ import annotations

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, closing
from functools import cache, partial
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame

from slotwise.config import Boosting
from slotwise.models.binning import (
    Block,
    BinLayout,
    build_binned_blocks,
    compute_bin_edges,
)
from slotwise.models.draws import build_subsample_mask, iter_feature_subsets
from slotwise.sources.scratch import ensure_checkpoint_folder
from slotwise.sources.shipping import ship_library

# These limits keep node IDs within one byte and each level's histograms small.
MAX_BINS = 256
MAX_DEPTH = 7

# Trees are trained in batches; row subsampling and validation run once per batch.
_TREES_PER_BATCH = 16
_MERGED_AT_ONCE = 64
# Re-caching the blocks costs about as much as evaluating this many splits on their rows.
_SPLITS_PER_REWRITE = 400


class Node(NamedTuple):
    """A tree node's residual moments (count, sum, sum of squares) and optional split."""

    moments: tuple[float, float, float]
    feature: int = -1
    last_left_bin: int = -1
    threshold: float = math.nan
    gain: float = -1.0

    @property
    def value(self) -> float:
        """The mean residual."""
        return self.moments[1] / self.moments[0]


# Nodes by ID, parents before children. The root is 1, and the children of n are 2n and 2n + 1.
Tree = dict[int, Node]
# A node ID, followed by the column, mask and limit that route a row to its right child.
_Split = tuple[int, int, int, int]


class _TreeUpdate(NamedTuple):
    """A compact tree sent to tasks: its splits and each node's prediction increment."""

    splits: list[_Split]
    increments: np.ndarray


class _BlockCache:
    """Versioned cache of blocks. Older versions are unpersisted once a newer one is materialized.

    Each job reapplies the pending tree updates to the predictions, until the cumulative cost
    matches that of re-caching the blocks.
    """

    def __init__(self) -> None:
        self._states: list[RDD[Block]] = []
        self._latest: list[_TreeUpdate] = []
        self._replayed = 0

    @property
    def blocks(self) -> RDD[Block]:
        return self._states[-1]

    def keep(self, blocks: RDD[Block]) -> None:
        self._states.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
        self._latest, self._replayed = [], 0

    def advance(self, update: _TreeUpdate, num_jobs: int) -> None:
        self._latest = [*self._latest, update]
        self._replayed += num_jobs * sum(
            len(pending.splits) + 1 for pending in self._latest
        )
        if self._replayed > _SPLITS_PER_REWRITE:
            self.keep(self.blocks.map(partial(_apply_tree_updates, self._latest)))

    def total(self, measure: Callable[[Block], np.ndarray]) -> np.ndarray:
        partial_sums = self.blocks.mapPartitions(
            partial(_sum_over_blocks, self._latest, measure)
        )
        depth = math.ceil(math.log(partial_sums.getNumPartitions(), _MERGED_AT_ONCE))
        if depth > 1:
            return partial_sums.treeReduce(add, depth)
        return sum(map(_decompress_sums, partial_sums.map(_compress_sums).collect()))

    def release_earlier(self) -> None:
        while len(self._states) > 1:
            self._states.pop(0).unpersist()

    def close(self) -> None:
        while self._states:
            self._states.pop().unpersist()


def boost(
    train_df: DataFrame,
    validation_df: DataFrame | None,
    features: Sequence[str],
    label: str,
    settings: Boosting,
    num_rows: int,
    num_partitions: int,
) -> Iterator[tuple[list[Tree], list[float]]]:
    """Yield up to ``max_trees`` trees in batches, with the validation loss after each tree.

    ``train_df`` must have ``num_rows`` rows in a deterministic order.
    """
    ensure_checkpoint_folder(train_df.sparkSession)
    ship_library(train_df.sparkSession)
    indices = range(settings.max_trees)
    batches = [
        indices[start : start + _TREES_PER_BATCH]
        for start in indices[::_TREES_PER_BATCH]
    ]
    edges = compute_bin_edges(train_df, num_rows, features, settings)
    layout = BinLayout(edges)
    with ExitStack() as stack:
        # The batch cache is read at every level, so it holds only one batch's subsample mask.
        train_cache, batch_cache, validation_cache = (
            stack.enter_context(closing(_BlockCache())) for _ in range(3)
        )
        masks = [build_subsample_mask(batch, settings) for batch in batches]
        train_cache.keep(
            build_binned_blocks(train_df, features, label, edges, masks).coalesce(
                num_partitions
            )
        )
        train_cache.blocks.checkpoint()
        train_cache.blocks.count()
        if validation_df is not None:
            validation_cache.keep(
                build_binned_blocks(validation_df, features, label, edges).coalesce(
                    num_partitions
                )
            )
        for batch in batches:
            trees, updates = [], []
            batch_cache.keep(
                train_cache.blocks.map(
                    lambda block: block._replace(draws=block.draws[:1])
                )
            )
            for tree_index in batch:
                if updates:
                    batch_cache.advance(updates[-1], settings.depth)
                trees.append(_grow(batch_cache, tree_index, edges, settings))
                updates.append(
                    _build_tree_update(
                        trees[-1], layout, get_tree_weight(tree_index, settings)
                    )
                )
                batch_cache.release_earlier()
                train_cache.release_earlier()
            # Broadcast the trees, since this lineage is serialized with every later task.
            broadcast_updates = train_df.sparkSession.sparkContext.broadcast(updates)
            train_cache.keep(
                train_cache.blocks.map(partial(_apply_tree_batch, broadcast_updates))
            )
            losses = []
            if validation_df is not None:
                sums = validation_cache.total(
                    partial(_sum_losses, updates, settings.loss)
                )
                losses = (sums[1:] / sums[0]).tolist()
                validation_cache.release_earlier()
                validation_cache.keep(
                    validation_cache.blocks.map(partial(_apply_tree_updates, updates))
                )
            yield trees, losses


def get_tree_weight(number: int, settings: Boosting) -> float:
    """Return the learning rate, or 1.0 for the first tree, which fits the targets directly."""
    return settings.learning_rate if number else 1.0


def variance(moments: Sequence[float] | np.ndarray) -> float | np.ndarray:
    """Compute the variance from a count, sum and sum of squares."""
    count, total, sum_squares = moments
    return (sum_squares - total * total / count) / count


def _grow(
    rows: _BlockCache, number: int, edges: Sequence[np.ndarray], settings: Boosting
) -> Tree:
    layout = BinLayout(edges)
    subsets = iter_feature_subsets(number, len(edges), settings)
    tree, histograms, level = {}, {}, [1]
    while level:
        # Skip histogram subtraction for the first tree: its floating-point error would give a
        # sign to residuals that should be exactly zero.
        aggregated_nodes = _select_smaller_siblings(tree, level) if number else level
        splits = _encode_splits(tree, layout)
        sums = rows.total(
            partial(
                _compute_histograms,
                splits,
                aggregated_nodes,
                layout.sizes,
                number,
                settings,
            )
        )
        histograms.update(zip(aggregated_nodes, layout.by_feature(sums), strict=True))
        children = []
        for node_id in level:
            if node_id not in aggregated_nodes:
                difference = histograms[node_id // 2] - histograms[node_id ^ 1]
                histograms[node_id] = difference * (difference[0] > 0)
            tree[node_id], child_nodes = _find_best_split(
                histograms[node_id], next(subsets), edges, settings
            )
            for child_id, child in enumerate(child_nodes, start=2 * node_id):
                tree[child_id] = child
                if child_id < 2 ** settings.depth and abs(
                    variance(child.moments)
                ) >= math.ulp(1):
                    children.append(child_id)
        # Nodes sample their feature subsets in LIFO order.
        level = children[::-1]
    return tree


def _select_smaller_siblings(tree: Tree, level: Sequence[int]) -> list[int]:
    def size_key(node: int) -> tuple[float, int]:
        return tree[node].moments[0], node

    return [
        node
        for node in level
        if node ^ 1 not in level or size_key(node) < size_key(node ^ 1)
    ]


def _find_best_split(
    histogram: np.ndarray,
    subset: list[int],
    edges: Sequence[np.ndarray],
    settings: Boosting,
) -> tuple[Node, list[Node]]:
    """Return the node split for maximum variance reduction, and its children (none for a leaf)."""
    left = histogram[:, subset].cumsum(axis=2)
    right = left[:, :, -1:] - left
    parent = left[:, 0, -1]
    with np.errstate(divide="ignore", invalid="ignore"):
        weighted_variances = [
            side[0] / parent[0] * variance(side) for side in (left, right)
        ]
    is_valid = np.minimum(left[0], right[0]) >= settings.min_leaf_rows
    gains = np.where(
        is_valid, variance(parent) - weighted_variances[0] - weighted_variances[1], 0
    )
    subset_index, split_bin = divmod(int(gains.argmax()), gains.shape[1])
    moments = tuple(parent.tolist())
    feature = subset[subset_index]
    gain = float(gains[subset_index, split_bin])
    if gain <= 0:
        return Node(moments), []
    children = [
        Node(tuple(side[:, subset_index, split_bin].tolist())) for side in (left, right)
    ]
    return (
        Node(moments, feature, split_bin, float(edges[feature][split_bin]), gain),
        children,
    )


def _encode_splits(tree: Tree, layout: BinLayout) -> list[_Split]:
    return [
        (node_id, *layout.beyond(node.feature, node.last_left_bin))
        for node_id, node in tree.items()
        if node.feature >= 0
    ]


def _build_tree_update(tree: Tree, layout: BinLayout, weight: float) -> _TreeUpdate:
    increments = np.zeros(max(tree) + 1)
    increments[list(tree)] = [node.value * weight for node in tree.values()]
    return _TreeUpdate(_encode_splits(tree, layout), increments)


def _sum_over_blocks(
    steps: Sequence[_TreeUpdate],
    measure: Callable[[Block], np.ndarray],
    blocks: Iterable[Block],
) -> list[np.ndarray]:
    _freeze_gc()
    return [
        sum(
            measure(_apply_tree_updates(steps, block) if steps else block)
            for block in blocks
        )
    ]


def _compress_sums(sums: np.ndarray) -> tuple[bytes, int]:
    """Compress histograms (mostly zeros and small counts), as large task results delay the job."""
    serialized = pickle.dumps(sums)
    return pa.compress(serialized, "zstd", asbytes=True), len(serialized)


def _decompress_sums(reply: tuple[bytes, int]) -> np.ndarray:
    return pickle.loads(pa.decompress(*reply, "zstd"))


@cache
def _freeze_gc() -> None:
    """Exclude a worker's already loaded objects from the garbage collection after each task.

    Traversing those objects takes longer than computing one level's histograms.
    """
    gc.collect()
    gc.freeze()


def _assign_nodes(splits: Iterable[_Split], block: Block) -> np.ndarray:
    """Return the leaf node ID for each row."""
    node_ids = np.ones(len(block.targets), np.uint8)
    for node_id, column, mask, limit in splits:
        goes_right = (block.columns[column] & mask > limit).view(np.uint8)
        node_ids += (node_ids == node_id).view(np.uint8) * (goes_right + node_id)
    return node_ids


def _compute_histograms(
    splits: Iterable[_Split],
    counted: list[int],
    sizes: Sequence[int],
    number: int,
    settings: Boosting,
    block: Block,
) -> np.ndarray:
    """Compute the sampled rows' residual moments by column value for each node in ``counted``."""
    group_indices = np.full(2**MAX_DEPTH, -1, np.int8)
    group_indices[counted] = range(len(counted))
    group_indices = group_indices.take(_assign_nodes(splits, block))
    rows = np.flatnonzero(
        (group_indices >= 0) & (block.draws[0] & (1 << number % _TREES_PER_BATCH) > 0)
    )
    groups = group_indices.take(rows).astype(np.intp)
    residuals = block.targets.take(rows)
    columns = (column.take(rows) for column in block.columns)
    if number:
        residuals = 2 * (residuals - block.predictions.take(rows))
    if not number or settings.loss == "squared":
        moment_weights = None, residuals, residuals * residuals
        return _sum_by_group(columns, sizes, groups, len(counted), moment_weights)
    # Absolute loss fits only the residual signs, so the count per sign gives all three moments.
    sign_counts = _sum_by_group(
        columns, sizes, 2 * groups + (residuals < 0), 2 * len(counted), [None]
    )
    positive = sign_counts[::2]
    negative = sign_counts[1::2]
    return np.concatenate(
        [positive + negative, positive - negative, positive + negative], axis=1
    )


def _sum_by_group(
    columns: Iterable[np.ndarray],
    sizes: Sequence[int],
    groups: np.ndarray,
    num_groups: int,
    weights: Sequence[np.ndarray | None],
) -> np.ndarray:
    """Sum each of ``weights`` by group and column value. A weight of None counts rows."""
    max_size, histograms = max(sizes), []
    offsets = groups * max_size
    for column, size in zip(columns, sizes, strict=True):
        flat_indices = offsets + column
        sums = (
            np.bincount(flat_indices, weight, num_groups * max_size)
            for weight in weights
        )
        histograms.append(
            np.stack(
                [totals.reshape(-1, max_size)[:, :size] for totals in sums], axis=1
            )
        )
    return np.concatenate(histograms, axis=2, dtype=float)


def _apply_tree_updates(steps: Iterable[_TreeUpdate], block: Block) -> Block:
    predictions = block.predictions
    for splits, increments in steps:
        predictions = predictions + increments.take(_assign_nodes(splits, block))
    return block._replace(predictions=predictions)


def _apply_tree_batch(steps: Broadcast[list[_TreeUpdate]], block: Block) -> Block:
    return _apply_tree_updates(steps.value, block)._replace(draws=block.draws[1:])


def _sum_losses(steps: Iterable[_TreeUpdate], loss: str, block: Block) -> np.ndarray:
    """Return the row count, followed by the total loss after each tree update."""
    sums = [len(block.targets)]
    for update in steps:
        block = _apply_tree_updates([update], block)
        errors = block.targets - block.predictions
        sums.append((errors * errors if loss == "squared" else np.abs(errors)).sum())
    return np.array(sums)

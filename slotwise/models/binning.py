"""Convert a large DataFrame to an RDD of columnar blocks with features encoded as bin indices."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.config import Boosting
from slotwise.models.draws import iter_sampled_indices
from slotwise.session import bind_to_session, clone_session

# Keep blocks small enough for their derived arrays to fit in the CPU cache.
_BLOCK_ROWS = 1 << 16
_MIN_SAMPLE_ROWS = 10_000

# Hundreds of rand() calls make a single generated method too large for the JVM to compile.
_NO_WHOLE_STAGE_CODEGEN_CONF = {"spark.sql.codegen.wholeStage": "false"}
# With artifact isolation, each fit's session would leave its own Python workers on the executors.
_NO_ARTIFACT_ISOLATION_CONF = {"spark.sql.artifact.isolation.enabled": "false"}

Result = TypeVar("Result")


class Block(NamedTuple):
    """A columnar batch of rows from one partition. The last axis of each array indexes rows."""

    columns: list[np.ndarray]
    targets: np.ndarray
    predictions: np.ndarray
    draws: np.ndarray


class BinLayout:
    """Maps each feature to the block column and bit field that store its bin index.

    Features with few bins are bit-packed into one byte so they can be read and aggregated together.
    ``sizes`` holds the number of possible values in each packed column.
    """

    def __init__(self, edges: Sequence[np.ndarray]) -> None:
        self.widths = [len(feature_edges) + 1 for feature_edges in edges]
        self.sizes: list[int] = []
        self._fields: list[tuple[int, int, int]] = []
        shift = 0
        for num_bins in self.widths:
            num_bits = (num_bins - 1).bit_length()
            if not self.sizes or shift + max(num_bits, 1) > 8:
                shift = 0
                self.sizes.append(0)
            self.sizes[-1] = num_bins << shift
            self._fields.append((len(self.sizes) - 1, shift, num_bits))
            shift += num_bits

    def pack(self, bins: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Bit-pack per-feature bin indices into block columns."""
        columns = [
            np.zeros(len(bins[0]), np.min_scalar_type(size - 1)) for size in self.sizes
        ]
        for (col_idx, shift, _), bin_indices in zip(self._fields, bins, strict=True):
            columns[col_idx] |= (bin_indices << shift).astype(columns[col_idx].dtype)
        return columns

    def beyond(self, feature_idx: int, split_bin: int) -> tuple[int, int, int]:
        """Return the column index, mask and limit that select bins above ``split_bin``.

        A row matches when ``column & mask > limit``.
        """
        col_idx, shift, num_bits = self._fields[feature_idx]
        return col_idx, (2**num_bits - 1) << shift, split_bin << shift

    def by_feature(self, sums: np.ndarray) -> np.ndarray:
        """Unpack the last histogram axis from packed column values into (feature, bin) axes."""
        batch_shape = sums.shape[:-1]
        column_sums = np.split(sums, np.cumsum(self.sizes), axis=-1)
        result = np.zeros((*batch_shape, len(self.widths), max(self.widths)))
        for feature_idx, (col_idx, shift, num_bits) in enumerate(self._fields):
            num_bins = self.widths[feature_idx]
            span = min(2**num_bits, self.sizes[col_idx] >> shift)
            cells = column_sums[col_idx].reshape(*batch_shape, -1, span, 2**shift)
            result[..., feature_idx, :num_bins] = cells.sum(axis=(-3, -1))[
                ..., :num_bins
            ]
        return result


def compute_bin_edges(
    df: DataFrame, num_rows: int, feature_cols: Sequence[str], settings: Boosting
) -> list[np.ndarray]:
    """Compute quantile bin edges per feature, sampling ``bins`` squared rows as MLlib does."""
    fraction = min(max(settings.bins**2, _MIN_SAMPLE_ROWS) / num_rows, 1.0)

    def sample_partition(matrices: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
        indices = iter_sampled_indices(
            TaskContext.get().partitionId(), fraction, settings.seed
        )
        row_idx, offset = next(indices), 0
        for matrix in matrices:
            local_indices = []
            while row_idx < offset + len(matrix):
                local_indices.append(row_idx - offset)
                row_idx = next(indices)
            offset += len(matrix)
            yield matrix[local_indices]

    sample = np.concatenate(_map_matrices(sample_partition, df, feature_cols).collect())
    return [
        _compute_feature_edges(
            values, fraction * num_rows, min(settings.bins, num_rows)
        )
        for values in sample.T
    ]


def build_binned_blocks(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    edges: Sequence[np.ndarray],
    subsample_masks: Sequence[Column] = (),
) -> RDD[Block]:
    """Bin all rows into blocks with predictions set to 0. Each subsample mask holds 16 bits."""
    layout = BinLayout(edges)

    def build_blocks(matrices: Iterator[np.ndarray]) -> Iterator[Block]:
        for matrix in matrices:
            values, (targets,), masks = np.split(matrix.T, [len(edges), len(edges) + 1])
            bins = layout.pack(list(map(np.searchsorted, edges, values)))
            yield Block(
                bins,
                targets.copy(),
                np.zeros(len(targets)),
                masks.astype(np.uint16, "C"),
            )

    if subsample_masks:
        session = clone_session(
            df.sparkSession, _NO_WHOLE_STAGE_CODEGEN_CONF | _NO_ARTIFACT_ISOLATION_CONF
        )
        df = bind_to_session(session, df)
    return _map_matrices(build_blocks, df, [*feature_cols, label_col], subsample_masks)


def _map_matrices(
    func: Callable[[Iterator[np.ndarray]], Iterator[Result]],
    df: DataFrame,
    col_names: Sequence[str],
    extra_cols: Sequence[Column] = (),
) -> RDD[Result]:
    """Apply ``func`` to each partition, passed as NumPy matrices built from Arrow columns."""

    def apply_and_pickle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in func(_iter_matrices(batches)):
            yield pa.record_batch([[pickle.dumps(result)]], ["result"])

    columns = [*map(F.col, col_names), *extra_cols]
    cast_df = df.select(
        [col.cast("double").alias(f"_{i}") for i, col in enumerate(columns)]
    )
    return cast_df.mapInArrow(apply_and_pickle, "result binary").rdd.map(
        lambda row: pickle.loads(row[0])
    )


def _iter_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch rows into block-sized matrices so sums do not depend on the Arrow batch size."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(
            np.stack([col.to_numpy(zero_copy_only=False) for col in batch.columns])
        )
        if not np.isfinite(buffer[-1]).all():
            raise ValueError("features and targets must be finite and not null")
        buffered_rows += batch.num_rows
        while buffered_rows >= _BLOCK_ROWS:
            matrix, *buffer = np.hsplit(np.hstack(buffer), [_BLOCK_ROWS])
            buffered_rows -= _BLOCK_ROWS
            yield matrix.T
    if buffered_rows:
        yield np.hstack(buffer).T


def _compute_feature_edges(
    sample: np.ndarray, expected_size: float, num_bins: int
) -> np.ndarray:
    """Return the midpoints between values that split the sample into equal-frequency bins.

    The sample is zero-padded to ``expected_size`` rows. A larger sample can yield a few extra bins.
    """
    values, weights = np.unique(sample[sample != 0], return_counts=True)
    if (num_zeros := expected_size - weights.sum()) > 0.5:
        idx = np.searchsorted(values, 0)
        values = np.insert(values, idx, 0)
        weights = np.insert(weights * 1.0, idx, num_zeros)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < num_bins:
        return midpoints
    target_count = stride = expected_size / num_bins
    cum_counts = np.cumsum(weights).tolist()
    edge_indices = []
    for idx in range(len(midpoints)):
        if abs(cum_counts[idx] - target_count) < abs(
            cum_counts[idx + 1] - target_count
        ):
            edge_indices.append(idx)
            target_count += stride
    return midpoints[edge_indices]

"""Helpers for running NumPy and Arrow code in Spark tasks with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

from slotwise.llm.arrays import run_starts
from slotwise.sources.scratch import new_scratch_path
from slotwise.sources.shipping import ship_library

# Intermediate arrays can be up to 50x the size of the text, so chunking bounds task memory.
CHUNK_BYTES = 1 << 20

# The executor and its Python worker hold each batch in memory at the same time. This limit replaces
# Spark's much larger default unless the session sets its own.
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * CHUNK_BYTES

# Spark reads thousands of rows per batch but never crosses a row group, so keep row groups small.
_WIDE_ROW_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 4 * CHUNK_BYTES,
    "parquet.page.size.row.check.min": 4,
    "parquet.page.size.row.check.max": 64,
    "parquet.enable.dictionary": False,
}

Batches = Iterator[pa.RecordBatch]


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace nulls in a text column with empty strings."""
    return coalesce(text, lit(""))


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Return consecutive slices of about ``CHUNK_BYTES`` each, without splitting any text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_points = np.flatnonzero(np.diff(end_offsets // CHUNK_BYTES)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(texts)])
    )


def text_chunks(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split ``batches`` into chunks with about ``CHUNK_BYTES`` in the ``text`` column."""
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            yield batch[row_slice]


def over_batches(
    compute: Callable[..., pa.Array], returns: str, *columns: Column | str
) -> Column:
    """Apply ``compute`` to ``columns`` as an Arrow UDF."""

    def compute_batch(*arrays: pa.Array) -> pa.Array:
        _use_system_memory_pool()
        return compute(*arrays)

    _prepare_session(SparkSession.active())
    return arrow_udf(compute_batch, returns)(*columns)


def over_texts(
    compute: Callable[..., pa.Array],
    returns: str,
    text: Column | str,
    *more: Column | str,
) -> Column:
    """Apply ``compute`` to aligned chunks of ``text`` and ``more``, treating null text as empty."""

    def compute_in_chunks(*arrays: pa.Array) -> pa.Array:
        slices = text_slices(arrays[0])
        return pa.concat_arrays(
            [compute(*(array[rows] for array in arrays)) for rows in slices]
        )

    return over_batches(compute_in_chunks, returns, text_or_empty(text), *more)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this library available on the executors."""

    def process_partition(batches: Batches) -> Batches:
        _use_system_memory_pool()
        return func(batches)

    _prepare_session(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def sorted_groups(batches: Batches, *keys: str) -> Iterator[Batches]:
    """Yield a batch iterator for each group in a partition sorted by the integer columns ``keys``.

    Groups are streamed, so they do not need to fit in memory.
    """

    def iter_key_runs() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[key].to_numpy() for key in keys]
            for start, end in pairwise([*run_starts(*columns).tolist(), len(batch)]):
                yield tuple(column[start] for column in columns), batch.slice(
                    start, end - start
                )

    for _, group in groupby(iter_key_runs(), key=itemgetter(0)):
        yield map(itemgetter(1), group)


def materialize_wide_rows(df: DataFrame, label: str) -> DataFrame:
    """Write wide rows to a scratch table and read them back to avoid recomputation."""
    return write_wide_rows(df, new_scratch_path(df.sparkSession, label))


def write_wide_rows(df: DataFrame, path: str) -> DataFrame:
    """Write and return a new Parquet table with row groups of a few megabytes."""
    df.write.options(**_WIDE_ROW_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _use_system_memory_pool() -> None:
    """Use the system allocator so Arrow can reuse memory freed by NumPy, reducing peak usage."""
    pa.set_memory_pool(pa.system_memory_pool())


def _prepare_session(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(_BATCH_BYTES))
    ship_library(spark)

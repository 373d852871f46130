"""Pack tokenized documents into training sequences with first-fit decreasing bin packing.

Documents are randomly assigned to groups of a few thousand, and each group is packed independently.
A group leaves about half a sequence unfilled, so padding overhead stays near zero at any scale.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    repeat,
    shiftleft,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from slotwise.llm.arrays import offsets_of, to_binary
from slotwise.llm.tasks import (
    Batches,
    map_batches,
    sorted_groups,
    text_chunks,
    text_or_empty,
)
from slotwise.llm.tokenizing import Encoding

SEQUENCE_TOKENS = 4096
GROUP_DOCUMENTS = 4096

_PIECE_SCHEMA = """
    doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, draw bigint"""
_PLACEMENT_COLUMNS = ("sequence_id", "offset")


class FirstFitPacker:
    """Packer for equal-size bins. A tournament tree tracks the maximum free space per subtree."""

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._leaves = 1
        self._room = [0, capacity]

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin that fits, in O(log n). Return (bin index, offset)."""
        if size > self._capacity:
            raise ValueError(
                f"a piece of {size} tokens exceeds a sequence of {self._capacity}"
            )
        if self._room[1] < size:
            self._double()
        free_space, leaf = self._room, 1
        while leaf < self._leaves:
            leaf = 2 * leaf + (free_space[2 * leaf] < size)
        offset = self._capacity - free_space[leaf]
        free_space[leaf] -= size
        node = leaf // 2
        while node:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
            node //= 2
        return leaf - self._leaves, offset

    def _double(self) -> None:
        bins = self._room[self._leaves :] + [self._capacity] * self._leaves
        self._leaves = len(bins)
        self._room = free_space = [0] * len(bins) + bins
        for node in range(len(bins) - 1, 0, -1):
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])


def pack_documents(
    docs: DataFrame, encoding: Encoding, capacity: int = SEQUENCE_TOKENS, seed: int = 0
) -> DataFrame:
    """Split documents with :func:`split_into_pieces` and pack them with :func:`pack_pieces`.

    Pieces keep their token ids. A long text spans as many sequences as it needs, and empty input
    returns no pieces.
    """
    return pack_pieces(
        split_into_pieces(docs, encoding, capacity),
        estimate_num_groups(docs),
        capacity,
        seed,
    )


def estimate_num_groups(docs: DataFrame) -> int:
    """Return the number of groups needed for about ``GROUP_DOCUMENTS`` documents per group."""
    return max(math.ceil(docs.count() / GROUP_DOCUMENTS), 1)


def split_into_pieces(
    docs: DataFrame, encoding: Encoding, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize documents, splitting any over ``capacity`` into full-length pieces and a remainder.

    Each piece has a ``doc_id``, its token ``ids``, their ``start`` and ``length`` in the document,
    and the document's token count (``doc_tokens``) and random key (``draw``). A null or empty text
    yields only the end token. Every row is treated as a document, even if its id is null. Duplicate
    rows are all packed, and get different keys if they share a partition, as they do after mixing.
    Other columns are not read.
    """
    texts_df = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    hashed_df = texts_df.withColumn("row_hash", xxhash64("doc_id", "text"))
    return map_batches(
        hashed_df, partial(_split_batches, encoding, capacity), _PIECE_SCHEMA
    )


def pack_pieces(
    pieces_df: DataFrame,
    num_groups: int,
    capacity: int = SEQUENCE_TOKENS,
    seed: int = 0,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, and drop ``draw``.

    Pieces of equal length are placed in ``draw`` order. The upper 32 bits of a sequence id hold the
    group id. Tasks stream the pieces and track only the free space in each sequence, so extra
    columns of any size can be passed through.
    """
    unplaced_df = pieces_df.drop(*_PLACEMENT_COLUMNS)
    passthrough_df = unplaced_df.drop("draw")
    group_id = pmod(xxhash64(lit(seed), "draw"), lit(num_groups))
    num_partitions = int(
        unplaced_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sorted_df = (
        unplaced_df.repartitionById(
            min(num_groups, num_partitions), group_id.cast("int")
        )
        .withColumn("sequence_id", shiftleft(group_id, 32))
        .sortWithinPartitions("sequence_id", desc("length"), "draw", "start")
    )
    schema = ", ".join(
        [
            passthrough_df.schema.toDDL(),
            *(f"{name} bigint" for name in _PLACEMENT_COLUMNS),
        ]
    )
    return map_batches(
        sorted_df, partial(_pack_batches, capacity, passthrough_df.columns), schema
    )


def assemble_sequences(
    packed_df: DataFrame, pad_id: int = 0, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence with its ``ids``, unpadded ``n_tokens`` and piece ``offsets``.

    A sequence is padded to ``capacity``, unless its length is a power of two.
    """
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    n_tokens = col("n_tokens")
    pad_length = (
        when(bit_count(n_tokens) == 1, 0).otherwise(capacity - n_tokens).cast("int")
    )
    padding = unhex(repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return sequences_df.select(
        "sequence_id",
        concat(ids, padding).alias("ids"),
        "n_tokens",
        col("pieces.offset").alias("offsets"),
    )


def _split_batches(encoding: Encoding, capacity: int, batches: Batches) -> Batches:
    hash_counts: Counter[int] = Counter()

    def next_random_key(row_hash: int) -> int:
        hash_counts[row_hash] += 1
        return row_hash ^ hash_counts[row_hash]

    for chunk in text_chunks(batches):
        ids, token_counts = encoding.encode(chunk["text"])
        random_keys = np.array(
            [next_random_key(h) for h in chunk["row_hash"].to_pylist()], np.int64
        )
        piece_counts = -(-token_counts // capacity)
        row_indices = np.repeat(np.arange(len(chunk)), piece_counts)
        starts = (
            np.arange(len(row_indices)) - offsets_of(piece_counts)[row_indices]
        ) * capacity
        lengths = np.minimum(token_counts[row_indices] - starts, capacity)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(row_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": token_counts[row_indices],
                "ids": to_binary(ids, lengths),
                "draw": random_keys[row_indices],
            }
        )


def _pack_batches(capacity: int, carried: list[str], batches: Batches) -> Batches:
    for group in sorted_groups(batches, "sequence_id"):
        packer = FirstFitPacker(capacity)
        for batch in group:
            bin_ids, offsets = np.array(
                [packer.place(n) for n in batch["length"].to_pylist()]
            ).T
            placement = [
                batch["sequence_id"].to_numpy() + bin_ids,
                np.ascontiguousarray(offsets),
            ]
            columns = [*batch.select(carried).columns, *placement]
            yield pa.record_batch(columns, names=[*carried, *_PLACEMENT_COLUMNS])

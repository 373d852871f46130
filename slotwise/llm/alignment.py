"""Token alignment between two tokenizers, A and B, applied to the same texts.

Two tokens are *linked* if their byte ranges overlap. Token boundaries shared by both tokenizers
split a document into *groups*. A two-pointer merge of the token sequences visits the links in
order, so an alignment is encoded as one *step* per link: a bitmask of which tokens end there.

Across a corpus, the document frequency of each linked id pair identifies the most likely B tokens
for each A token, as needed for embedding transfer or cross-vocabulary distillation.
"""

from __future__ import annotations

from functools import partial
from hashlib import sha256
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, length, monotonically_increasing_id, struct

from slotwise.functions.numeric import fill_null
from slotwise.llm.arrays import (
    find,
    from_binary,
    offsets_of,
    sorted_distinct,
    segment_sum,
    to_binary,
    to_lists,
    to_struct,
)
from slotwise.llm.tasks import (
    Batches,
    map_batches,
    over_batches,
    materialize_wide_rows,
    text_chunks,
    text_or_empty,
)
from slotwise.llm.tokenizing import ID_TYPE
from slotwise.operators.joins import splittable_join

# Bit flags for an alignment step.
A_ENDS, B_ENDS = 1, 2
GROUP_BOUNDARY = A_ENDS | B_ENDS

# Maximum number of pair counts to broadcast, at 17 bytes per pair.
MAX_BROADCAST_PAIRS = 4_000_000

_ALIGNMENT_COLUMNS = ("a_ids", "b_ids", "steps")
_ALIGNED_SCHEMA = """
    doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint,
    a_ids binary, b_ids binary, steps binary"""
_LINK_SCHEMA = """
    doc_id bigint, group bigint, a_place bigint, b_place bigint, a_id bigint, b_id bigint"""
# Maps each score to the pair-count column that is summed over a document's links.
_SCORES = {"n_best": "is_best", "count_sum": "documents"}
_SCORED_SCHEMA = (
    "n_best bigint, count_sum bigint, rare array<struct<pair: bigint, links: bigint>>"
)

# Split long documents into lanes, each with its own pointer pair, to keep the merge vectorized.
_TOKENS_PER_LANE = 1024


class Vocabulary(Protocol):
    """A serializable tokenizer that exposes the bytes of each token id."""

    @property
    def token_bytes(self) -> pa.Array:
        """The bytes of each token, indexed by token id."""

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the token count per text."""


def align_documents(
    docs: DataFrame, a: Vocabulary, b: Vocabulary, lead: str = " "
) -> DataFrame:
    """Return each ``doc_id`` with its alignment, ``n_a``, ``n_b``, ``n_groups`` and ``n_links``.

    ``a_ids`` and ``b_ids`` store token ids as little-endian 32-bit integers, and ``steps`` stores
    one byte per link. Both tokenizations must decode to the prefix ``lead`` followed by the text.
    Texts that fail this round trip, or are null or empty, produce no tokens on either side.

    Each row is aligned independently and without truncation, including duplicate rows and rows with
    null ids. Empty input yields no rows. No other columns are read, and no shuffle is needed.
    """
    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    return map_batches(texts_df, partial(_align_batches, a, b, lead), _ALIGNED_SCHEMA)


def explode_links(aligned_df: DataFrame) -> DataFrame:
    """Return one row per link with its ``doc_id``, ``group`` and both tokens' positions and ids."""
    return map_batches(
        aligned_df.select("doc_id", *_ALIGNMENT_COLUMNS),
        _explode_link_batches,
        _LINK_SCHEMA,
    )


def format_groups() -> Column:
    """Format alignment groups as a string like ``7,8|5;9|4,6``; empty if there are no tokens."""
    return over_batches(_format_alignment, "string", *_ALIGNMENT_COLUMNS)


def hash_groups() -> Column:
    """Return the SHA-256 hex digest of :func:`format_groups`; empty if there are no tokens.

    Formatted groups are several times larger than the source text, so they are hashed in the same
    call that builds them.
    """
    return over_batches(_hash_alignment, "string", *_ALIGNMENT_COLUMNS)


def count_pairs(aligned_df: DataFrame) -> DataFrame:
    """Count the ``documents`` (input rows) in which each ``a_id`` and ``b_id`` pair is linked.

    ``is_best`` flags the highest count per ``a_id``, including ties. Counts are pre-aggregated in
    each task before the shuffle, and an id has at most one row per id in the other vocabulary.
    """
    max_count = F.max("documents").over(Window.partitionBy("a_id"))
    return (
        map_batches(
            aligned_df.select(*_ALIGNMENT_COLUMNS),
            _count_pair_batches,
            "pair bigint, documents bigint",
        )
        .groupBy("pair")
        .agg(F.sum("documents").alias("documents"))
        .selectExpr(
            "shiftright(pair, 32) AS a_id", "pair & 4294967295 AS b_id", "documents"
        )
        .withColumn("is_best", F.col("documents") == max_count)
    )


def score_links(
    aligned_df: DataFrame,
    counts_df: DataFrame,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Replace the alignment columns with ``n_best`` (the number of best links) and ``count_sum``.

    ``counts_df`` should be materialized. It may come from another corpus; missing pairs contribute
    zero. The alignments are scanned once. Up to ``max_broadcast_pairs`` of the most frequent pairs
    use a broadcast lookup, since they account for most links and would skew the join. The remaining
    pairs are joined with their counts, so scores are exact regardless of the limit.

    Each row is scored independently, including duplicate rows and rows with null ids. Rows without
    links score zero, and empty input yields no rows. Existing scores are overwritten and other
    columns are preserved.
    """
    pairs_df = counts_df.selectExpr(
        "shiftleft(a_id, 32) | b_id AS pair", *_SCORES.values()
    )
    is_common = F.col("documents") >= find_count_threshold(
        counts_df, max_broadcast_pairs
    )
    common = [
        col.to_numpy()
        for col in pairs_df.where(is_common).toArrow().sort_by("pair").columns
    ]
    score_fn = partial(
        _score_alignment, aligned_df.sparkSession.sparkContext.broadcast(common)
    )
    scored_df = aligned_df.select(
        # Once materialized, this surrogate key identifies rows even with duplicate or null ids.
        monotonically_increasing_id().alias("row"),
        struct("*").dropFields(*_ALIGNMENT_COLUMNS, *_SCORES).alias("kept"),
        over_batches(score_fn, _SCORED_SCHEMA, *_ALIGNMENT_COLUMNS).alias("so_far"),
    )
    scored_df = materialize_wide_rows(scored_df, "scored")

    rare_pairs_df = splittable_join(
        scored_df.select("row", inline("so_far.rare")),
        pairs_df.where(~is_common),
        "pair",
    )
    rare_scores_df = rare_pairs_df.groupBy("row").agg(
        *(
            F.sum(F.col(col).cast("bigint") * F.col("links")).alias(name)
            for name, col in _SCORES.items()
        )
    )
    totals = (
        (F.col("so_far")[name] + fill_null(name, 0)).alias(name) for name in _SCORES
    )
    return scored_df.join(rare_scores_df, "row", "left").select("kept.*", *totals)


def find_count_threshold(counts_df: DataFrame, max_pairs: int) -> int:
    """Return the smallest power-of-two ``documents`` threshold met by at most ``max_pairs`` pairs.

    Only a histogram of the counts' bit lengths is collected to the driver.
    """
    histogram_df = counts_df.groupBy(length(F.bin("documents")).alias("bits")).count()
    cumulative_pairs = 0
    for bit_length, n_pairs in sorted(histogram_df.collect(), reverse=True):
        cumulative_pairs += n_pairs
        if cumulative_pairs > max_pairs:
            return 1 << bit_length
    return 1


def merge_token_boundaries(
    a_ends: np.ndarray, b_ends: np.ndarray, a_counts: np.ndarray
) -> np.ndarray:
    """Compute alignment steps from the tokens' end byte offsets in the concatenated documents.

    This is a vectorized two-pointer merge. Each iteration advances every lane by one step and drops
    exhausted lanes. The sum of the two pointers increases with every step, so it orders the output.
    """
    positions = np.arange(len(a_ends)) - np.repeat(offsets_of(a_counts)[:-1], a_counts)
    a_idx = np.flatnonzero(positions % _TOKENS_PER_LANE == 0)
    b_idx = np.searchsorted(b_ends, np.concatenate([[0], a_ends])[a_idx], side="right")
    state = np.stack([a_idx, b_idx, np.append(a_idx, len(a_ends))[1:]])
    steps = np.zeros(len(a_ends) + len(b_ends), np.uint8)
    while state.size:
        a_idx, b_idx, lane_ends = state
        end_diff = a_ends[a_idx] - b_ends[b_idx]
        advance_a = end_diff <= 0
        advance_b = end_diff >= 0
        steps[a_idx + b_idx] = advance_a + B_ENDS * advance_b
        a_idx += advance_a
        b_idx += advance_b
        if not (is_active := a_idx < lane_ends).all():
            state = state.compress(is_active, axis=1)
    return steps[steps > 0]


class _Links:
    """Decoded links for a batch of alignments, with each link's step and token positions."""

    def __init__(self, a_ids: pa.Array, b_ids: pa.Array, steps: pa.Array) -> None:
        self.a_ids, _ = from_binary(a_ids, ID_TYPE)
        self.b_ids, _ = from_binary(b_ids, ID_TYPE)
        self.steps, self.counts = from_binary(steps, np.uint8)
        self.a_places = offsets_of((self.steps & A_ENDS) > 0)[:-1]
        self.b_places = offsets_of((self.steps & B_ENDS) > 0)[:-1]

    def owners(self) -> np.ndarray:
        """Return the row index of each link."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct id pairs, packed as int64, and each link's index into them."""
        packed_pairs = (
            self.a_ids[self.a_places].astype(np.int64) << 32 | self.b_ids[self.b_places]
        )
        encoded = pa.array(packed_pairs).dictionary_encode()
        return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _align_batches(
    a: Vocabulary, b: Vocabulary, lead: str, batches: Batches
) -> Batches:
    for chunk in text_chunks(batches):
        (a_ids, n_a, a_ends), (b_ids, n_b, b_ends) = _tokenize_lossless(
            chunk["text"], lead, a, b
        )
        steps = merge_token_boundaries(a_ends, b_ends, n_a)
        step_offsets = np.concatenate([[0], np.flatnonzero(steps & A_ENDS) + 1])
        n_links = np.diff(step_offsets[offsets_of(n_a)])
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_a": n_a,
                "n_b": n_b,
                "n_groups": segment_sum(steps == GROUP_BOUNDARY, n_links),
                "n_links": n_links,
                "a_ids": to_binary(a_ids, n_a),
                "b_ids": to_binary(b_ids, n_b),
                "steps": to_binary(steps, n_links),
            }
        )


def _tokenize_lossless(
    texts: pa.Array, lead: str, *tokenizers: Vocabulary
) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Return token ids, per-text token counts and end byte offsets for each tokenizer.

    Texts that are empty or fail to round-trip through any of the tokenizers get no tokens.
    """
    expected = pc.binary_join_element_wise(lead, texts, "").cast(pa.binary())
    is_lossless = pc.binary_length(texts).to_numpy() > 0
    encoded = []
    for tokenizer in tokenizers:
        ids, counts = tokenizer.encode(texts)
        tokens = tokenizer.token_bytes.take(ids)
        decoded = pc.binary_join(to_lists(tokens, counts), b"")
        is_lossless &= pc.equal(decoded, expected).to_numpy(zero_copy_only=False)
        encoded.append(
            (ids.astype(ID_TYPE, copy=False), counts, pc.binary_length(tokens))
        )
    results = []
    for ids, counts, sizes in encoded:
        mask = np.repeat(is_lossless, counts)
        results.append(
            (ids[mask], counts * is_lossless, offsets_of(sizes.to_numpy()[mask])[1:])
        )
    return results


def _explode_link_batches(batches: Batches) -> Batches:
    for batch in batches:
        links = _Links(*(batch[name] for name in _ALIGNMENT_COLUMNS))
        row_indices = links.owners()
        group_indices = offsets_of(links.steps == GROUP_BOUNDARY)[:-1]
        row_starts = offsets_of(links.counts)[row_indices]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "group": group_indices - group_indices[row_starts],
                "a_place": links.a_places - links.a_places[row_starts],
                "b_place": links.b_places - links.b_places[row_starts],
                "a_id": links.a_ids[links.a_places].astype(np.int64),
                "b_id": links.b_ids[links.b_places].astype(np.int64),
            }
        )


def _format_alignment(*alignment: pa.Array) -> pa.Array:
    links = _Links(*alignment)
    is_boundary = links.steps == GROUP_BOUNDARY

    def format_ids(ids: np.ndarray, positions: np.ndarray) -> pa.Array:
        group_sizes = np.diff(positions[is_boundary], prepend=-1)
        return pc.binary_join(
            to_lists(pa.array(ids).cast(pa.string()), group_sizes), ","
        )

    id_strings = format_ids(links.a_ids, links.a_places), format_ids(
        links.b_ids, links.b_places
    )
    groups = pc.binary_join_element_wise(*id_strings, "|")
    return pc.binary_join(to_lists(groups, segment_sum(is_boundary, links.counts)), ";")


def _hash_alignment(*alignment: pa.Array) -> pa.Array:
    formatted = _format_alignment(*alignment).cast(pa.binary()).to_pylist()
    return pa.array(
        [sha256(row).hexdigest() if row else "" for row in formatted], pa.string()
    )


def _count_pair_batches(batches: Batches) -> Batches:
    for batch in batches:
        links = _Links(*batch.columns)
        pairs, pair_indices = links.pairs()
        deduped_indices = (
            sorted_distinct(links.owners() << 32 | pair_indices) & 0xFFFFFFFF
        )
        yield pa.record_batch(
            {"pair": pairs, "documents": np.bincount(deduped_indices)}
        )


def _score_alignment(common: Broadcast, *alignment: pa.Array) -> pa.Array:
    """Score each row against the broadcast pairs and list its unmatched pairs with link counts."""
    common_pairs, *score_columns = common.value
    links = _Links(*alignment)
    pairs, pair_indices = links.pairs()
    is_common, lookup_indices = find(common_pairs, pairs)

    def sum_by_row(values: np.ndarray) -> np.ndarray:
        pair_values = np.zeros(len(pairs), values.dtype)
        pair_values[is_common] = values[lookup_indices]
        return segment_sum(pair_values[pair_indices], links.counts)

    rare_links = np.flatnonzero(~is_common[pair_indices])
    row_indices = np.searchsorted(
        offsets_of(links.counts)[1:], rare_links, side="right"
    )
    row_pair_keys, link_counts = np.unique(
        row_indices << 32 | pair_indices[rare_links], return_counts=True
    )
    rare_pairs = to_struct(pair=pairs[row_pair_keys & 0xFFFFFFFF], links=link_counts)
    rare_by_row = to_lists(
        rare_pairs, np.bincount(row_pair_keys >> 32, minlength=len(links.counts))
    )
    return to_struct(
        **dict(zip(_SCORES, map(sum_by_row, score_columns), strict=True)),
        rare=rare_by_row,
    )

"""Cross-document substring deduplication using fixed-size blocks as anchors.

1. **Index.** Split each document into non-overlapping blocks of half a window, so every window
   contains a complete block.
2. **Probe.** Look up every block-sized n-gram among the blocks of earlier documents. On a match,
   both the n-gram and the block become anchors.
3. **Extend.** Extend each anchor to every full window that contains it. Documents that share a
   window are grouped together, and only the earliest keeps it. A passage shared by a million
   documents therefore costs a million rows, not a million squared.
4. **Remove.** Merge overlapping duplicate windows into maximal spans and remove them.

Anchors use 32-bit hashes, since a false positive only wastes an extension. Windows use 64-bit
hashes, compared within a bounded-size bucket chosen by an independent hash. Fingerprints are
deduplicated within each text chunk and shuffled as binary packets.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    struct,
    when,
)

from slotwise.llm.arrays import (
    find,
    from_binary,
    mix64,
    offsets_of,
    rolling_hashes,
    run_starts,
    to_binary,
    to_lists,
    to_struct,
)
from slotwise.llm.tasks import (
    Batches,
    map_batches,
    over_texts,
    sorted_groups,
    text_chunks,
    text_or_empty,
)
from slotwise.llm.words import TokenizedTexts, get_word_offsets

WINDOW_WORDS = 50

# Approximate upper bound on the amount of text whose fingerprints are matched in one task.
_BUCKET_BYTES = 32 << 20

# Packet roles, in the order they are processed within a bucket.
_INDEXED, _PROBING, _MATCHED = range(3)
_PACKET_SCHEMA = "bucket int, role int, keys binary, doc_ids binary"
_REMOVAL_SCHEMA = """
    text string, n_words bigint, n_removed bigint,
    repeats array<struct<start: bigint, length: bigint>>"""


def remove_repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return each ``doc_id``, its deduplicated ``text``, ``n_words``, ``n_removed`` and ``repeats``.

    A word is removed if it is part of ``window`` consecutive words that also appear in a document
    with a smaller id. Matching uses the original input, and repeats within a single document are
    kept. ``repeats`` lists the maximal removed spans by starting word and length. Whitespace in the
    remaining text is preserved.

    Null texts and texts shorter than a window are unchanged. Rows with the same id are all returned
    and are not deduplicated against each other. Rows with a null id are excluded from matching.
    Every window is checked, even in very long texts. Empty input returns no rows. Other columns are
    not read.
    """
    removals_df = _with_removals(docs.select("doc_id", "text"), window)
    return removals_df.select(
        "row.doc_id",
        _remaining_text().alias("text"),
        "cut.n_words",
        "cut.n_removed",
        "cut.repeats",
    )


def deduplicate_substrings(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Deduplicate text as in :func:`remove_repeated_spans`, keeping all columns of ``docs``.

    Documents that have all their words removed are dropped. ``n_chars``, if present, is recomputed
    for modified texts.
    """
    row = col("row").withField("text", _remaining_text())
    if "n_chars" in docs.columns:
        length = F.length("cut.text").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", coalesce(length, "row.n_chars"))
    retained_df = _with_removals(docs, window).where(
        "cut.n_removed = 0 OR cut.n_removed < cut.n_words"
    )
    return retained_df.select(row.alias("row")).select("row.*")


def _remaining_text() -> Column:
    return coalesce("cut.text", "row.text")


def _with_removals(docs: DataFrame, window: int) -> DataFrame:
    """Pair each input ``row`` with its removal result ``cut``, whose text is null if unchanged."""
    if window < 1:
        raise ValueError("window must be positive")
    (text_bytes,) = docs.agg(F.sum(octet_length("text"))).first()
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(num_partitions, math.ceil((text_bytes or 0) / _BUCKET_BYTES))
    doc_id = col("doc_id").cast("bigint").alias("doc_id")

    def join_matches(matches_df: DataFrame) -> DataFrame:
        """Left join matches to documents. Both calls use this join so the text is shuffled once."""
        joined_df = docs.alias("docs").join(
            matches_df.alias("matches"),
            col("docs.doc_id") == col("matches.doc_id"),
            "left",
        )
        keys = coalesce("matches.keys", lit(b""))
        return joined_df.select(struct("docs.*").alias("row"), keys.alias("keys"))

    texts = docs.select(doc_id, "text").dropna()
    probes_df = _to_packets(texts, partial(_index_and_probe, window, buckets))
    anchored_df = join_matches(
        _match_fingerprints(probes_df, buckets, np.uint32)
    ).select(
        col("row.doc_id").cast("bigint").alias("doc_id"),
        text_or_empty(when(F.length("keys") > 0, col("row.text"))).alias("text"),
        "keys",
    )
    windows_df = _to_packets(anchored_df, partial(_extend_matches, window, buckets))
    removal = over_texts(
        partial(_remove_repeats, window), _REMOVAL_SCHEMA, "row.text", "keys"
    )
    # Wrap the UDF in a generator so it runs once, however many filters and columns reference it.
    removal_col = explode(array(removal)).alias("cut")
    return join_matches(_match_fingerprints(windows_df, buckets, np.uint64)).select(
        "row", removal_col
    )


def _to_packets(
    texts: DataFrame, fingerprint_fn: Callable[[Batches], Batches]
) -> DataFrame:
    """Build fingerprint packets. Output depends on row order, so sort for deterministic retries."""
    return map_batches(
        texts.sortWithinPartitions("doc_id", "text"), fingerprint_fn, _PACKET_SCHEMA
    )


def _match_fingerprints(
    packets_df: DataFrame, buckets: int, key_type: type
) -> DataFrame:
    """Return the matched fingerprints for each document, at most a few per word."""
    by_key_df = packets_df.repartitionById(buckets, "bucket").sortWithinPartitions(
        "role"
    )
    matches_df = map_batches(
        by_key_df, partial(_find_bucket_matches, key_type, buckets), _PACKET_SCHEMA
    )
    by_doc_df = matches_df.repartitionById(buckets, "bucket")
    return map_batches(
        by_doc_df,
        partial(_group_matches_by_document, key_type),
        "doc_id bigint, keys binary",
    )


class _Fingerprints(NamedTuple):
    """Word n-gram fingerprints in ascending document id order."""

    buckets: np.ndarray
    keys: np.ndarray
    doc_ids: np.ndarray

    def take(self, rows: np.ndarray) -> _Fingerprints:
        return _Fingerprints(*(column[rows] for column in self))

    def thinned(self, reducer: np.ufunc) -> tuple[_Fingerprints, _Fingerprints]:
        """Return each fingerprint's first or last occurrence, and duplicates in other documents."""
        order = np.argsort(mix64(self.keys) + self.buckets)
        starts = run_starts(self.keys[order], self.buckets[order])
        selected = np.empty_like(order)
        selected[order] = np.repeat(
            reducer.reduceat(order, starts), np.diff(starts, append=len(order))
        )
        is_selected = selected == np.arange(len(order))
        return self.take(is_selected), self.take(self.doc_ids != self.doc_ids[selected])

    def packets(self, role: int) -> pa.RecordBatch:
        """Serialize the fingerprints into one row per bucket."""
        ordered = self.take(np.argsort(self.buckets, kind="stable"))
        starts = run_starts(ordered.buckets)
        counts = np.diff(starts, append=len(ordered.buckets))
        return pa.record_batch(
            {
                "bucket": ordered.buckets[starts].astype(np.int32),
                "role": np.full(len(starts), role, np.int32),
                "keys": to_binary(ordered.keys, counts),
                "doc_ids": to_binary(ordered.doc_ids, counts),
            }
        )


def _build_match_packets(
    keys: np.ndarray, doc_ids: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Bucket matches by document id to avoid skew from frequent fingerprints."""
    return _Fingerprints(
        _assign_buckets(mix64(doc_ids), buckets), keys, doc_ids
    ).packets(_MATCHED)


def _unpack_packets(
    key_type: type, packets: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    return (
        from_binary(packets["keys"], key_type)[0],
        from_binary(packets["doc_ids"], np.int64)[0],
    )


def _assign_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(
        np.min_scalar_type(buckets)
    )


def _block_size(window: int) -> int:
    """Return the largest block size for which a window at any offset contains a complete block."""
    return (window + 1) // 2


def _index_and_probe(window: int, buckets: int, batches: Batches) -> Batches:
    block_size = _block_size(window)
    for chunk in text_chunks(batches):
        words = TokenizedTexts(chunk["text"])
        starts = words.window_starts(block_size)
        starts = starts[words.counts[words.owners[starts]] >= window]
        hashes = rolling_hashes(words.hashes(), block_size, starts)
        doc_ids = chunk["doc_id"].to_numpy()[words.owners[starts]]
        ngrams = _Fingerprints(
            _assign_buckets(hashes, buckets), hashes.astype(np.uint32), doc_ids
        )

        # Every block is also a probe, so a duplicate block dropped here still becomes an anchor.
        blocks, _ = ngrams.take(words.places_in_text(starts) % block_size == 0).thinned(
            np.minimum
        )
        probes, duplicates = ngrams.thinned(np.maximum)
        yield blocks.packets(_INDEXED)
        yield probes.packets(_PROBING)
        yield _build_match_packets(duplicates.keys, duplicates.doc_ids, buckets)


def _extend_matches(window: int, buckets: int, batches: Batches) -> Batches:
    block_size = _block_size(window)
    for chunk in text_chunks(
        batch.filter(pc.not_equal(batch["text"], "")) for batch in batches
    ):
        words = TokenizedTexts(chunk["text"])
        ngram_starts = words.window_starts(block_size)
        keys = rolling_hashes(words.hashes(), block_size, ngram_starts).astype(
            np.uint32
        )
        anchors = ngram_starts[
            _is_listed(keys, words.owners[ngram_starts], chunk["keys"])
        ]
        anchor_cumsum = offsets_of(np.bincount(anchors, minlength=len(words.codes)))

        starts = words.window_starts(window)
        starts = starts[
            anchor_cumsum[starts + window - block_size + 1] > anchor_cumsum[starts]
        ]
        earliest, duplicates = _Fingerprints(
            _assign_buckets(
                rolling_hashes(words.hashes(family=1), window, starts), buckets
            ),
            rolling_hashes(words.hashes(), window, starts),
            chunk["doc_id"].to_numpy()[words.owners[starts]],
        ).thinned(np.minimum)
        yield earliest.packets(_INDEXED)
        yield _build_match_packets(duplicates.keys, duplicates.doc_ids, buckets)


def _is_listed(
    keys: np.ndarray, text_indices: np.ndarray, keys_by_text: pa.Array
) -> np.ndarray:
    """Check whether each fingerprint appears in the key list of its own text."""
    flat_keys, counts = from_binary(keys_by_text, keys.dtype)
    salts = mix64(np.arange(len(counts)))
    return find(
        np.sort(flat_keys ^ np.repeat(salts, counts)), keys ^ salts[text_indices]
    )[0]


def _find_bucket_matches(key_type: type, buckets: int, bucket: Batches) -> Batches:
    """Yield fingerprints indexed for an earlier document, and index entries probed by a later one.

    Only the smallest document id per fingerprint is kept in memory, regardless of its frequency.
    """
    index = np.zeros(0, key_type)
    min_doc_ids = np.zeros(0, np.int64)
    is_probed = np.zeros(0, bool)
    for packets in chain.from_iterable(sorted_groups(bucket, "role")):
        role, (keys, doc_ids) = packets["role"][0].as_py(), _unpack_packets(
            key_type, packets
        )
        if role == _INDEXED:
            keys = np.append(index, keys)
            doc_ids = np.append(min_doc_ids, doc_ids)
            order = np.argsort(keys)
            keys, doc_ids = keys[order], doc_ids[order]
            starts = run_starts(keys)
            index = keys[starts]
            min_doc_ids = np.minimum.reduceat(doc_ids, starts)
            is_probed = np.zeros(len(index), bool)
        if role != _MATCHED:
            found, positions = find(index, keys)
            is_later = doc_ids[found] > min_doc_ids[positions]
            is_probed[positions[is_later]] = role == _PROBING
            keys = keys[found][is_later]
            doc_ids = doc_ids[found][is_later]
        yield _build_match_packets(keys, doc_ids, buckets)
    yield _build_match_packets(index[is_probed], min_doc_ids[is_probed], buckets)


def _group_matches_by_document(key_type: type, bucket: Batches) -> Batches:
    if unpacked := [_unpack_packets(key_type, packets) for packets in bucket]:
        keys, doc_ids = map(np.concatenate, zip(*unpacked))
        order = np.argsort(doc_ids)
        starts = run_starts(doc_ids[order])
        keys_by_doc = to_binary(keys[order], np.diff(starts, append=len(order)))
        yield pa.record_batch({"doc_id": doc_ids[order][starts], "keys": keys_by_doc})


def _remove_repeats(window: int, texts: pa.Array, repeated: pa.Array) -> pa.Array:
    word_offsets, n_words = get_word_offsets(texts)
    matched_rows = np.flatnonzero(pc.binary_length(repeated).to_numpy())
    words = TokenizedTexts(texts.take(matched_rows))
    starts = words.window_starts(window)
    keys = rolling_hashes(words.hashes(), window, starts)
    is_repeat = _is_listed(keys, words.owners[starts], repeated.take(matched_rows))
    is_removed = words.covered(starts[is_repeat], window)

    runs = run_starts(is_removed, words.owners)
    span_lengths = np.diff(runs, append=len(is_removed))[is_removed[runs]]
    runs = runs[is_removed[runs]]
    span_rows = matched_rows[words.owners[runs]]
    span_starts = words.places_in_text(runs)

    remaining: list[bytes | None] = [None] * len(texts)
    word_bounds = offsets_of(n_words)
    for first_run, end_run in pairwise([*run_starts(span_rows), len(span_rows)]):
        row = span_rows[first_run]
        row_spans = slice(first_run, end_run)
        remaining[row] = _remove_word_spans(
            texts[row].as_buffer().to_pybytes(),
            word_offsets[word_bounds[row] : word_bounds[row + 1]],
            span_starts[row_spans],
            span_lengths[row_spans],
        )
    return to_struct(
        text=pa.array(remaining, pa.string()),
        n_words=n_words,
        n_removed=np.bincount(span_rows, span_lengths, len(texts)).astype(np.int64),
        repeats=to_lists(
            to_struct(start=span_starts, length=span_lengths),
            np.bincount(span_rows, minlength=len(texts)),
        ),
    )


def _remove_word_spans(
    text: bytes,
    word_offsets: np.ndarray,
    span_starts: np.ndarray,
    span_lengths: np.ndarray,
) -> bytes:
    """Remove the given word spans, and the whitespace following each, from a text."""
    bounds = np.append(word_offsets, len(text))
    keep_starts = [0, *bounds[span_starts + span_lengths]]
    keep_ends = [*bounds[span_starts], len(text)]
    remaining = b"".join(
        text[start:end] for start, end in zip(keep_starts, keep_ends, strict=True)
    )
    return remaining.rstrip() if keep_starts[-1] == len(text) else remaining

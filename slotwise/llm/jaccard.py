"""Jaccard similarity self-join on document shingles (word n-grams), using MinHash LSH.

Documents whose MinHash signatures agree in all rows of any band are candidates (Broder, 1997).
Candidates are then verified against their full shingle sets, which removes false positives.

Pages that share a template collide in some bands without being similar, and would need an all-pairs
comparison. These hot buckets are first split by rare shingles, with no loss of recall.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_set,
    count,
    explode,
    length,
    lit,
    max_by,
    sha2,
    struct,
    unhex,
    when,
)

from slotwise.llm.arrays import (
    from_binary,
    mix64,
    offsets_of,
    rolling_hashes,
    run_starts,
    sorted_distinct,
    to_binary,
    to_lists,
    to_struct,
)
from slotwise.llm.links import (
    HOT_BUCKET_THRESHOLD,
    SKETCH_SCHEMA,
    Similarity,
    cluster_by_similarity,
)
from slotwise.llm.tasks import over_batches, over_texts, materialize_wide_rows
from slotwise.llm.words import WORD_PATTERN, TokenizedTexts
from slotwise.operators.joins import splittable_join, union_all
from slotwise.sources.scratch import materialize

_SHINGLES_PER_BATCH = 4096


@dataclass(frozen=True)
class Shingling:
    """Shingle width, similarity threshold and target recall for MinHash LSH.

    A pair whose similarity is exactly ``threshold`` becomes a candidate with probability at least
    ``recall``; the probability is higher for more similar pairs. A signature has at most
    ``max_hashes`` rows.
    """

    width: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 288

    def banding(self) -> tuple[int, int]:
        """Return (bands, rows per band), maximizing rows at the target recall to limit candidates."""
        if self.width < 1 or not 0 < self.threshold <= 1 or not 0 < self.recall < 1:
            raise ValueError(
                "width must be positive, threshold in (0, 1] and recall in (0, 1)"
            )
        for rows in range(self.max_hashes, 0, -1):
            match_prob = self.threshold**rows
            if (1 - match_prob) ** (self.max_hashes // rows) <= 1 - self.recall:
                min_bands = (
                    math.log1p(-self.recall) / math.log1p(-match_prob)
                    if match_prob < 1
                    else 1
                )
                return math.ceil(min_bands), rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def cluster_by_jaccard(docs: DataFrame, config: Shingling = Shingling()) -> DataFrame:
    """Cluster documents, returning ``doc_id``, ``class_id``, ``n_links`` and ``kept``.

    Two documents match if the Jaccard similarity of their shingle sets is at least the threshold.
    Words are not normalized. Clusters are the connected components of the match graph. The minimum
    ID in each cluster is its ``class_id`` and is marked ``kept``.

    A text shorter than the shingle width forms one shingle, and long texts are never truncated.
    Null, empty and blank texts never match. Rows with the same ID count as one document. Rows with
    a null ID are kept, with a null ``class_id``. Empty input returns no rows. Other columns are
    not read.
    """
    bands, rows = config.banding()
    sketch_fn = partial(_compute_sketches, config.width, bands, rows)
    similarity = Similarity(
        digest=_hash_text,
        sketch=partial(over_texts, sketch_fn, SKETCH_SCHEMA),
        payload=partial(
            over_texts, partial(_build_shingle_sets, config.width), "binary"
        ),
        size=length,
        similar=partial(_jaccard_adjacency, config.threshold),
        traits=partial(_prefix_filter_keys, config.threshold),
        linked_buckets=bands * config.threshold**rows,
    )
    items = docs.selectExpr(
        "CAST(doc_id AS bigint) AS id", "CAST(text AS string) AS content"
    )
    return cluster_by_similarity(items, similarity).selectExpr(
        "id AS doc_id", "class_id", "n_links", "id <=> class_id AS kept"
    )


def drop_near_duplicates(docs: DataFrame, config: Shingling = Shingling()) -> DataFrame:
    """Keep one row, with all its columns, per cluster from :func:`cluster_by_jaccard`.

    If several rows share a retained ID, keep the one used for comparison: the row with the highest
    digest among those with at least one word. All rows with a null ID are kept.
    """
    retained_ids = cluster_by_jaccard(docs, config).where("kept").select("doc_id")
    text = col("row.text").cast("string")
    tiebreaker = struct(when(text.rlike(WORD_PATTERN), _hash_text(text)))
    deduplicated = (
        docs.select("doc_id", struct("*").alias("row"))
        .where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(max_by("row", tiebreaker).alias("row"))
        .join(retained_ids, "doc_id")
    )
    return deduplicated.select("row.*").union(docs.where("doc_id IS NULL"))


def _hash_text(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _hash_shingles(width: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return flat shingle hashes in text order, including duplicates, and the count per text."""
    words = TokenizedTexts(texts)
    padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    padded_hashes = np.insert(
        words.hashes(), np.repeat(np.cumsum(words.counts), padding), 0
    )
    counts = np.maximum(words.counts + padding - width + 1, 0)
    skip_offsets = offsets_of(words.counts + padding - counts)[:-1]
    starts = np.arange(counts.sum()) + np.repeat(skip_offsets, counts)
    return rolling_hashes(padded_hashes, width, starts), counts


def _compute_sketches(width: int, bands: int, rows: int, texts: pa.Array) -> pa.Array:
    shingles, counts = _hash_shingles(width, texts)
    shingles, offsets = shingles.astype(np.uint32), offsets_of(counts)[:-1][counts > 0]
    # Multiplying by an odd number permutes the 32-bit hashes.
    multipliers = mix64(np.arange(bands * rows)).astype(np.uint32) | np.uint32(1)
    signatures = np.stack(
        [np.minimum.reduceat(shingles * m, offsets) for m in multipliers]
    )
    buckets = mix64(np.arange(bands))[:, None]
    for row in signatures.reshape(rows, bands, len(offsets)):
        buckets = mix64(buckets ^ row)
    return to_struct(
        buckets=to_lists(buckets.T.ravel().view(np.int64), bands * (counts > 0)),
        probes=to_lists(np.zeros(0, np.int64), np.zeros_like(counts)),
    )


def _build_shingle_sets(width: int, texts: pa.Array) -> pa.Array:
    shingles, counts = _hash_shingles(width, texts)
    sets = [
        sorted_distinct(hashes) for hashes in np.split(shingles, np.cumsum(counts)[:-1])
    ]
    return to_binary(
        np.concatenate(sets), np.array([len(shingle_set) for shingle_set in sets])
    )


def _prefix_filter_keys(threshold: float, sets: DataFrame) -> DataFrame:
    """Generate prefix-filter keys (Bayardo et al., 2007) so that every matching pair shares one.

    A shingle is rare if it occurs in at most ``HOT_BUCKET_THRESHOLD`` of these texts; each of them
    gets their minimum node ID as a key (``trait``). Two texts with no shared rare shingle can match
    only if common shingles make up at least ``threshold`` of both. All such texts get the null key.
    """
    unpacked = sets.select(
        "node",
        over_batches(_unpack_shingle_sets, "array<bigint>", "payload").alias("grams"),
    )
    unpacked = materialize_wide_rows(unpacked, "grams")
    postings = unpacked.select("node", explode("grams").alias("gram"))
    # Shingles unique to one document need not be joined back, so only their count is stored.
    rare_shingles = materialize(
        postings.groupBy("gram")
        .agg(count("*").alias("holders"), F.min("node").alias("trait"))
        .where(col("holders") <= HOT_BUCKET_THRESHOLD)
        .groupBy("trait", when(col("holders") > 1, col("gram")).alias("gram"))
        .count(),
        "rare",
    )
    singleton_counts = rare_shingles.where("gram IS NULL")
    parts = [
        unpacked.selectExpr(
            "node", "NULL AS trait", "size(grams) AS size", "0 AS count"
        ),
        singleton_counts.selectExpr(
            "trait AS node", "NULL AS trait", "0 AS size", "count"
        ),
        splittable_join(postings, rare_shingles, "gram").selectExpr(
            "node", "trait", "0 AS size", "count"
        ),
    ]
    needs_null_key = (F.sum("size") - F.sum("count")) / F.sum("size") >= threshold
    rare_keys = collect_set("trait")
    keys = when(
        needs_null_key, array_append(rare_keys, lit(None).cast("bigint"))
    ).otherwise(rare_keys)
    keys_by_node = union_all(parts).groupBy("node").agg(keys.alias("traits"))
    return keys_by_node.select("node", explode("traits").alias("trait"))


def _unpack_shingle_sets(sets: pa.Array) -> pa.Array:
    return to_lists(*from_binary(sets, np.int64))


def _jaccard_adjacency(threshold: float, sets: pa.Array) -> np.ndarray:
    """Return the adjacency matrix of sets with Jaccard similarity of at least ``threshold``.

    Intersection sizes are computed as products of binary incidence matrices over shared shingles.
    """
    shingles, sizes = from_binary(sets, np.uint64)
    order = np.argsort(shingles)
    doc_freqs = np.diff(run_starts(shingles[order]), append=len(order))
    doc_indices = np.repeat(np.arange(len(sizes)), sizes)[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = offsets_of(doc_freqs)

    intersections = np.zeros((len(sizes), len(sizes)))
    for start in range(0, len(doc_freqs), _SHINGLES_PER_BATCH):
        batch_freqs = doc_freqs[start : start + _SHINGLES_PER_BATCH]
        incidence = np.zeros((len(sizes), len(batch_freqs)), np.float32)
        batch_slice = slice(offsets[start], offsets[start + len(batch_freqs)])
        incidence[
            doc_indices[batch_slice],
            np.repeat(np.arange(len(batch_freqs)), batch_freqs),
        ] = 1
        intersections += incidence @ incidence.T
    return intersections / (sizes[:, None] + sizes - intersections) >= threshold

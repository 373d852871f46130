"""Near-duplicate detection for embeddings using cross-polytope LSH (Andoni et al., 2015).

Each vector is pseudo-randomly rotated with sign flips and fast Hadamard transforms, then hashed to
its nearest signed axis. Several such hashes form its bucket key in one table. Multi-probe lookup
also checks the next closest buckets. Candidates are verified by double-precision cosine similarity.

Real embeddings are not uniformly distributed on the sphere, so the index is tuned on a bounded
sample: vectors are mean-centred when that lowers the cost, and bucket granularity is chosen from
the sample's false-positive collision rate.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    count_distinct,
    lit,
    pmod,
    sha2,
    size,
    unhex,
    xxhash64,
)

from slotwise.llm.arrays import mix64, sorted_distinct, to_lists, to_struct
from slotwise.llm.links import SKETCH_SCHEMA, Similarity, cluster_by_similarity
from slotwise.llm.tasks import Batches, map_batches, over_batches, sorted_groups

_ROTATION_STEPS = 3
# Below this many dimensions, three steps approximate a random rotation poorly.
_MIN_DIMENSIONS = 32
# Approximate cost of a false positive, in bucket entries: probing from both vectors finds more
# of them, and each pair goes through several joins before its two payloads are shuffled.
_FALSE_POSITIVE_COST = 48
# Uncentred tables have uniform recall, so centring must cut the cost below this fraction of theirs.
_CENTRING_GAIN = 0.8
# Estimate collision rates on a few coarse tables, where a small sample still collides often enough.
_TRIAL_BITS = 14
_TRIAL_TABLES = 4
_TRIAL_PAIRS = 4000
_COMPONENTS_PER_BATCH = 1 << 17

_INDEX_SCHEMA = """
    length bigint, dimensions bigint, bits bigint, tables bigint, probes bigint, seed bigint,
    strangers double, centre array<double>"""


@dataclass(frozen=True)
class CrossPolytopeIndex:
    """An LSH index of ``tables`` hash tables, each with ``2 ** bits`` buckets and ``probes`` probes.

    ``strangers`` is the expected number of false positives in a vector's bucket. If ``centre`` is
    non-empty, it is subtracted from every vector before hashing.
    """

    dimensions: int
    bits: int
    tables: int
    probes: int
    seed: int
    strangers: float = 0.0
    centre: Sequence[float] = ()

    @classmethod
    def tuned(
        cls,
        num_vectors: int,
        length: int,
        threshold: float,
        recall: float,
        probes: int,
        seed: int,
        negatives: np.ndarray | None = None,
    ) -> CrossPolytopeIndex:
        """Tune an index of ``num_vectors`` vectors to reach ``recall`` for pairs at ``threshold``.

        Finer buckets need more tables but yield fewer false positives. The cheapest trade-off is
        derived from the collision rate of ``negatives``, a sample of dissimilar vectors, or from a
        uniform distribution if omitted. Per-table recall has no closed form, so it is estimated
        from random pairs at the threshold.
        """
        dimensions = max(1 << (length - 1).bit_length(), _MIN_DIMENSIONS)
        trial_index = cls(dimensions, _TRIAL_BITS, _TRIAL_TABLES, 1, seed)
        bits = np.arange(1, 64)
        table_recall = trial_index._chance_to_meet(threshold) ** (bits / _TRIAL_BITS)
        false_positives = num_vectors * trial_index._collision_rate(negatives) ** (
            bits / _TRIAL_BITS
        )
        best = np.argmin((1 + _FALSE_POSITIVE_COST * false_positives) / table_recall)
        index = replace(
            trial_index,
            bits=int(bits[best]),
            probes=probes,
            strangers=false_positives[best],
        )
        num_tables = math.log1p(-recall) / math.log1p(-index._chance_to_meet(threshold))
        return replace(index, tables=math.ceil(num_tables))

    @property
    def cost(self) -> float:
        """The expected work per vector, in bucket entries."""
        return self.tables * self.probes * (1 + _FALSE_POSITIVE_COST * self.strangers)

    @property
    def vectors_at_once(self) -> int:
        """The hashing batch size, chosen so memory use does not grow with vector length."""
        return max(_COMPONENTS_PER_BATCH // self.dimensions, 1)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket keys indexed by (vector, table, probe). Probe 0 is the primary bucket."""
        columns = np.zeros((self.dimensions, len(vectors)), np.float32)
        columns[: vectors.shape[1]] = (
            vectors - self.centre if self.centre else vectors
        ).T
        return np.stack(
            [self._probe(columns, table) for table in range(self.tables)], axis=1
        )

    def _collision_rate(self, vectors: np.ndarray | None) -> float:
        """Estimate the fraction of pairs sharing a bucket, smoothed towards the uniform rate."""
        num_pairs, collisions = 1 << self.bits, 1
        if vectors is not None:
            batches = np.array_split(
                vectors, math.ceil(len(vectors) / self.vectors_at_once)
            )
            _, bucket_sizes = np.unique(
                np.vstack([*map(self.buckets, batches)]), return_counts=True
            )
            num_pairs += self.tables * math.comb(len(vectors), 2)
            collisions += bucket_sizes @ (bucket_sizes - 1) / 2
        return collisions / num_pairs

    def _chance_to_meet(self, cosine: float) -> float:
        """Estimate the per-table collision probability of a pair at this cosine similarity."""
        single_table = replace(self, tables=1)
        batch_size = self.vectors_at_once
        rng = np.random.default_rng(self.seed)
        collisions = sum(
            single_table._pairs_found(
                min(batch_size, _TRIAL_PAIRS - offset), cosine, rng
            )
            for offset in range(0, _TRIAL_PAIRS, batch_size)
        )
        return (collisions + 1) / (_TRIAL_PAIRS + 2)

    def _pairs_found(
        self, num_pairs: int, cosine: float, rng: np.random.Generator
    ) -> int:
        """Sample random pairs at this cosine similarity and count collisions in the first table."""
        first, orthogonal = rng.standard_normal((2, num_pairs, self.dimensions))
        first = _normalize_rows(first)
        orthogonal = _normalize_rows(
            orthogonal - (orthogonal * first).sum(axis=1, keepdims=True) * first
        )
        second = cosine * first + math.sqrt(1 - cosine**2) * orthogonal
        left = self.buckets(first)[:, 0]
        right = self.buckets(second)[:, 0]
        return ((left == right[:, :1]) | (right == left[:, :1])).any(axis=1).sum()

    def _probe(self, columns: np.ndarray, table: int) -> np.ndarray:
        """Find the most likely bucket keys by beam search, adding one polytope at a time."""
        rng = np.random.default_rng([self.seed, table])
        num_vectors = columns.shape[1]
        bits_per_hash = self.dimensions.bit_length()
        keys = mix64(np.full((num_vectors, 1), table))
        costs = np.zeros((num_vectors, 1), np.float32)
        for used_bits in range(0, self.bits, bits_per_hash):
            # The last polytope uses only as many axes as the remaining bits can encode.
            num_axes = 1 << (min(bits_per_hash, self.bits - used_bits) - 1)
            vertices, gaps = _nearest_vertices(
                _rotate(columns, rng)[:num_axes].T, self.probes
            )
            keys = mix64(keys[:, :, None] ^ vertices[:, None, :]).reshape(
                num_vectors, -1
            )
            costs = (costs[:, :, None] + gaps[:, None, :] ** 2).reshape(num_vectors, -1)
            best = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            keys = np.take_along_axis(keys, best, 1)
            costs = np.take_along_axis(costs, best, 1)
        return keys.view(np.int64)


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    probes: int = 4,
    seed: int = 0,
    sample_rows: int = 2000,
) -> DataFrame:
    """Cluster embeddings, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors in the ``embedding`` column match if their cosine similarity is at least
    ``threshold``. Recall is about ``recall`` at the threshold, higher for closer pairs, and 1 for
    identical vectors. The minimum ID in each connected component is its ID and is marked ``kept``.

    Every vector is indexed. Each vector length gets its own index, fitted on about ``sample_rows``
    vectors, so a very long outlier does not affect the others.

    Vectors that are null, empty or zero, or contain a null or non-finite value, never match; nor
    do vectors of different lengths. Rows with the same ID count as one vector. Rows with a null ID
    are kept, with a null component. Empty input returns no rows. Other columns are not read.
    """
    if not 0 < threshold <= 1 or not 0 < recall < 1 or probes < 1:
        raise ValueError(
            "threshold must be in (0, 1], recall in (0, 1) and probes positive"
        )
    if sample_rows < 100:
        raise ValueError("sample_rows must be at least 100")
    items = embeddings.selectExpr(
        "CAST(vec_id AS bigint) AS id", "embedding AS content"
    )
    fit_fn = partial(_fit_indexes_by_length, threshold, recall, probes, seed)
    index_params = map_batches(
        _sample_by_length(items, sample_rows, seed), fit_fn, _INDEX_SCHEMA
    )
    indexes = {
        length: CrossPolytopeIndex(*fields)
        for length, *fields in index_params.collect()
    }
    similarity = Similarity(
        digest=_hash_vector,
        sketch=partial(
            over_batches, partial(_compute_sketches, indexes), SKETCH_SCHEMA
        ),
        payload=lambda vector: vector,
        size=lambda vector: 8 * size(vector),
        similar=partial(_cosine_adjacency, threshold),
    )
    return cluster_by_similarity(items, similarity).selectExpr(
        "id AS vec_id", "n_links", "class_id AS component_id", "id <=> class_id AS kept"
    )


def fit_index(
    sample: np.ndarray,
    num_vectors: int,
    threshold: float,
    recall: float,
    probes: int,
    seed: int,
) -> CrossPolytopeIndex:
    """Fit an index for ``num_vectors`` vectors from a unit-norm sample, centring if cost-effective.

    Centring preserves distances but widens angles: it separates unrelated vectors, but also lowers
    the collision probability of pairs at the threshold. The centred index is therefore sized for
    the widest angle such a pair can span, averaged over the sample.
    """
    tune = partial(CrossPolytopeIndex.tuned, num_vectors, sample.shape[1])
    if not len(sample):
        return tune(threshold, recall, probes, seed)
    negatives = sample[~np.tril(sample @ sample.T >= threshold, -1).any(axis=1)]
    uncentred = tune(threshold, recall, probes, seed, negatives)
    centre = negatives.mean(axis=0)
    squared_distance = 2 * (1 - threshold)
    squared_radii = np.square(sample - centre).sum(axis=1)
    centred_threshold = np.sqrt(
        1 - squared_distance / squared_radii.clip(squared_distance or 1)
    ).mean()
    centred = tune(centred_threshold, recall, probes, seed, negatives - centre)
    should_centre = centred.cost < _CENTRING_GAIN * uncentred.cost
    return replace(centred, centre=centre.tolist()) if should_centre else uncentred


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthogonal Walsh-Hadamard transform to each column, of power-of-two length."""
    length, num_columns = columns.shape
    for level in range(length.bit_length() - 1):
        halves = columns.reshape(-1, 2, num_columns << level)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(length, num_columns) / math.sqrt(length)


def _rotate(columns: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    for signs in rng.choice(np.float32([-1, 1]), (_ROTATION_STEPS, len(columns), 1)):
        columns = hadamard_transform(columns * signs)
    return columns


def _nearest_vertices(points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's ``k`` nearest signed axes and their projection gaps to the nearest."""
    scores = np.ascontiguousarray(np.hstack([points, -points]))
    rows = np.arange(len(points))
    vertices, top_scores = [], []
    for _ in range(min(k, scores.shape[1])):
        vertices.append(scores.argmax(axis=1))
        top_scores.append(scores[rows, vertices[-1]])
        scores[rows, vertices[-1]] = -np.inf
    return (
        np.stack(vertices, axis=1).astype(np.uint64),
        (top_scores[0] - np.stack(top_scores)).T,
    )


def _hash_vector(vector: Column) -> Column:
    return unhex(sha2(vector.cast("string"), 256))


def _to_scaled_matrix(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors as float64 rows, with their lengths. Invalid vectors become all zeros.

    Rows are scaled by a power of two, which preserves cosines and keeps squares from overflowing.
    """
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), 1)))
    components = vectors.flatten().to_numpy(zero_copy_only=False)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = components
    matrix[~np.isfinite(matrix).all(axis=1)] = 0
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents), lengths


def _normalize_valid_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized valid vectors and a validity mask over the input."""
    matrix, _ = _to_scaled_matrix(vectors)
    is_valid = matrix.any(axis=1)
    return _normalize_rows(matrix[is_valid]), is_valid


def _sample_by_length(items: DataFrame, sample_rows: int, seed: int) -> DataFrame:
    """Sample about ``sample_rows`` vectors per ``length``, grouped and with the total ``count``."""
    with_length = (
        items.withColumn("length", array_size("content")).where("length > 0").dropna()
    )
    counts = with_length.groupBy("length").agg(count_distinct("id").alias("count"))
    # Safe to broadcast: the number of distinct lengths is bounded by the maximum vector length.
    return (
        with_length.join(broadcast(counts.where("count > 1")), "length")
        .where(pmod(xxhash64(lit(seed), "id"), "count") < sample_rows)
        .groupBy("length", "count", "id")
        .agg(F.max("content").alias("content"))
        .repartition("length")
        .sortWithinPartitions("length", "id")
    )


def _fit_indexes_by_length(
    threshold: float, recall: float, probes: int, seed: int, batches: Batches
) -> Batches:
    for group in sorted_groups(batches, "length"):
        rows = pa.concat_batches(list(group))
        sample, _ = _normalize_valid_vectors(rows["content"])
        index = fit_index(
            sample, rows["count"][0].as_py(), threshold, recall, probes, seed
        )
        fields = {
            "length": sample.shape[1],
            **asdict(index),
            "centre": np.array(index.centre),
        }
        yield pa.RecordBatch.from_pylist([fields])


def _compute_sketches(
    indexes: Mapping[int, CrossPolytopeIndex], vectors: pa.Array
) -> pa.Array:
    """Hash each vector with its length's index. A vector of unique length gets an empty sketch."""
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    empty_buckets = to_lists(np.zeros(0, np.int64), np.zeros(1, int))
    sketches = [to_struct(buckets=empty_buckets, probes=empty_buckets)]
    hashed_rows = []
    for length in indexes.keys() & sorted_distinct(lengths).tolist():
        index = indexes[length]
        rows = np.flatnonzero(lengths == length)
        for batch_rows in np.array_split(
            rows, math.ceil(len(rows) / index.vectors_at_once)
        ):
            unit_vectors, is_valid = _normalize_valid_vectors(vectors.take(batch_rows))
            if is_valid.any():
                sketches.append(_to_sketches(index.buckets(unit_vectors) ^ length))
                hashed_rows.extend(batch_rows[is_valid])
    sketch_positions = np.zeros(len(vectors), int)
    sketch_positions[hashed_rows] = np.arange(1, len(hashed_rows) + 1)
    return pa.concat_arrays(sketches).take(sketch_positions)


def _to_sketches(buckets: np.ndarray) -> pa.Array:
    def to_key_lists(keys: np.ndarray) -> pa.Array:
        return to_lists(keys.ravel(), np.full(len(keys), keys[0].size))

    return to_struct(
        buckets=to_key_lists(buckets[:, :, 0]), probes=to_key_lists(buckets[:, :, 1:])
    )


def _cosine_adjacency(threshold: float, vectors: pa.Array) -> np.ndarray:
    matrix, lengths = _to_scaled_matrix(vectors)
    dot_products = matrix @ matrix.T
    squared_norms = dot_products.diagonal()
    cosines = dot_products / np.sqrt(squared_norms[:, None] * squared_norms)
    return (cosines >= threshold) & (lengths[:, None] == lengths)


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

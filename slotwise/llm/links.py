"""Verify candidate pairs from hash buckets and cluster the matches, for any similarity measure.

Enumerating every pair in a bucket would shuffle an item's content once per candidate per bucket.
Instead, exact duplicates are first collapsed into one *node*. Nodes that tend to share buckets form
a *group*, which is split into *blocks* of bounded size, and a pair of blocks is a *tile*. A node is
replicated to one tile for each block containing any of its candidates, and each tile is verified
with a single matrix product. Every pair is therefore compared in exactly one tile, large groups of
near-duplicates are spread across many tasks, and a tile emits one row per node instead of per pair.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    col,
    concat,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from slotwise.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    map_batches,
    sorted_groups,
    materialize_wide_rows,
)
from slotwise.operators.components import find_connected_components
from slotwise.operators.joins import salted_join, splittable_join
from slotwise.sources.scratch import materialize

SKETCH_SCHEMA = "buckets array<bigint>, probes array<bigint>"

# A bucket with more entries than this is considered hot.
HOT_BUCKET_THRESHOLD = 64

_NODES_PER_BATCH = 48
# Maximum size of the Bloom filter on candidate ids, in 64-bit words.
_BLOOM_FILTER_WORDS = 1 << 21


@dataclass(frozen=True)
class Similarity:
    """A similarity measure, defined by functions of an item's content.

    ``digest`` is equal only for exact duplicates. ``sketch`` returns a ``SKETCH_SCHEMA`` struct:
    the item's home buckets (empty if it cannot match anything) and additional buckets to probe.
    ``payload`` extracts the data needed for verification, and ``size`` gives its size in bytes
    during that step. ``similar`` returns a pairwise boolean match matrix for an array of payloads.
    Blocks are limited to roughly ``block_nodes`` nodes or ``block_bytes`` of payloads.

    ``traits`` provides secondary blocking keys for splitting hot buckets. It maps ``node`` and
    ``payload`` to rows of ``node`` and ``trait``, and any two matching nodes must share a trait.
    A bucket is split when most of its nodes appear in fewer other hot buckets than
    ``linked_buckets``, the expected number of buckets shared by a pair at the similarity threshold.
    """

    digest: Callable[[Column], Column]
    sketch: Callable[[Column], Column]
    payload: Callable[[Column], Column]
    size: Callable[[Column], Column]
    similar: Callable[[pa.Array], np.ndarray]
    traits: Callable[[DataFrame], DataFrame] | None = None
    linked_buckets: float = 0.0
    block_nodes: int = 256
    block_bytes: int = 4_000_000


def cluster_by_similarity(items: DataFrame, similarity: Similarity) -> DataFrame:
    """Cluster items by ``content`` and return each ``id`` with its ``n_links`` and ``class_id``.

    ``n_links`` is the number of other ids that match directly, including exact duplicates.
    ``class_id`` is the minimum id in the connected component. Rows with the same id are treated as
    one item; if their contents differ, the one with the highest digest is used. Each row with a
    null id is returned with zero links and a null ``class_id``.
    """
    content = col("content")
    sketched = items.select(
        "id",
        similarity.digest(content).alias("digest"),
        similarity.sketch(content).alias("sketch"),
    )
    sketches = materialize(sketched.select("id", "digest", "sketch.*"), "sketches")
    members = materialize(_group_exact_duplicates(sketches), "members")
    nodes = members.where("id = node").select("id", "digest", "copies")

    node_sketches = sketches.join(nodes, ["id", "digest"], "left_semi")
    candidates = _find_candidate_buckets(_explode_buckets(node_sketches))
    payloads = _fetch_payloads(items, nodes, candidates, similarity)
    if similarity.traits:
        candidates = _split_hot_buckets(candidates, payloads, similarity)
    block_assignments = _assign_blocks(candidates, payloads, similarity)
    tile_rows = _replicate_to_tiles(block_assignments).join(
        payloads.drop("bytes"), "node"
    )
    matches = materialize(_verify(tile_rows, similarity), "findings")

    components = find_connected_components(
        matches.selectExpr("node AS high", "root AS low")
    )
    matched_nodes = (
        matches.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components.selectExpr("high AS node", "low AS root"), "node", "left")
    )
    clusters = splittable_join(members, matched_nodes, "node", "left").selectExpr(
        "id",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "coalesce(root, node) AS class_id",
    )
    null_id_rows = sketches.where("id IS NULL").selectExpr(
        "id", "0L AS n_links", "id AS class_id"
    )
    return clusters.unionByName(null_id_rows)


def _group_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Map each id to the minimum id with equal content (``node``) and their count (``copies``)."""
    matchable_digest = when(F.size("buckets") > 0, col("digest"))
    ids = (
        sketches.where("id IS NOT NULL")
        .groupBy("id")
        .agg(F.max(matchable_digest).alias("digest"))
    )
    duplicate_groups = (
        ids.groupBy("digest")
        .agg(F.min("id").alias("node"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    return splittable_join(ids, duplicate_groups, "digest", "left").selectExpr(
        "id", "digest", "coalesce(node, id) AS node", "coalesce(copies, 1) AS copies"
    )


def _explode_buckets(sketches: DataFrame) -> DataFrame:
    """Explode sketches into ``node`` and ``bucket`` rows, with ``is_home`` false for probes."""
    return sketches.select(
        col("id").alias("node"),
        F.size("buckets").alias("homes"),
        posexplode(concat("buckets", "probes")).alias("place", "bucket"),
    ).selectExpr("bucket", "node", "place < homes AS is_home")


def _find_candidate_buckets(entries: DataFrame) -> DataFrame:
    """Keep entries in buckets with a candidate pair, adding the minimum home node as ``leader``."""
    buckets = (
        entries.groupBy("bucket")
        .agg(
            F.min(when(col("is_home"), col("node"))).alias("leader"),
            (F.min("node") < F.max("node")).alias("has_pair"),
            (F.count("*") > HOT_BUCKET_THRESHOLD).alias("is_crowded"),
        )
        .where("has_pair AND leader IS NOT NULL")
    )
    return materialize(
        splittable_join(entries, buckets.drop("has_pair"), "bucket"), "buckets"
    )


def _fetch_payloads(
    items: DataFrame, nodes: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return ``payload``, ``bytes`` and ``copies`` for every ``node`` in a candidate pair.

    A fixed-size Bloom filter prunes the scan, so very few non-candidate items are shuffled.
    """
    ids = candidates.select(col("node").alias("id"))
    content = col("content")
    word_index = pmod(shiftright(xxhash64("id"), 6), lit(_BLOOM_FILTER_WORDS))
    mask = _bit_mask("xxhash64(id)")
    bloom_filter = ids.groupBy(word_index.alias("word")).agg(bit_or(mask).alias("bits"))
    payloads = (
        items.withColumn("word", word_index)
        .join(broadcast(bloom_filter), "word")
        .where(mask.bitwiseAND(col("bits")) != 0)
        .join(nodes.join(ids.distinct(), "id", "left_semi"), "id")
        .groupBy(col("id").alias("node"), "copies")
        .agg(
            max_by(content, similarity.digest(content) == col("digest")).alias(
                "content"
            )
        )
        .select("node", "copies", similarity.payload(content).alias("payload"))
    )
    payloads_with_size = payloads.withColumn("bytes", similarity.size(col("payload")))
    return materialize_wide_rows(payloads_with_size, "payloads")


def _split_hot_buckets(
    candidates: DataFrame, payloads: DataFrame, similarity: Similarity
) -> DataFrame:
    """Split hot buckets by secondary blocking key (``trait``), preserving every matching pair.

    Buckets of mostly true near-duplicates are left intact, since no key would separate them.
    """
    hot_entries = candidates.where("is_crowded")
    count = F.count("*")
    nodes = hot_entries.groupBy("node").agg(
        (count - 1 < similarity.linked_buckets).alias("is_unlike")
    )
    mostly_dissimilar = (2 * count_if("is_unlike") >= count).alias("is_loose")
    bucket_flags = (
        hot_entries.join(nodes, "node").groupBy("bucket").agg(mostly_dissimilar)
    )
    buckets_to_split = materialize(
        bucket_flags.where("is_loose").select("bucket"), "crowds"
    )
    if buckets_to_split.isEmpty():
        return candidates
    entries = splittable_join(hot_entries, buckets_to_split, "bucket", "left_semi")
    blocking_keys = similarity.traits(
        payloads.join(entries.select("node").distinct(), "node", "left_semi")
    )
    rebucketed = entries.join(blocking_keys, "node").select(
        xxhash64("bucket", "trait").alias("bucket"), "node", "is_home"
    )
    return splittable_join(
        candidates, buckets_to_split, "bucket", "left_anti"
    ).unionByName(_find_candidate_buckets(rebucketed))


def _assign_blocks(
    candidates: DataFrame, payloads: DataFrame, similarity: Similarity
) -> DataFrame:
    """Add each node's group (``leader``) and block index in that group (``turn``) to its entries.

    Nodes are grouped by the minimum ``leader`` across their buckets. ``blocks`` is the number of
    blocks needed to hold the group.
    """
    load = greatest(
        lit(1 / similarity.block_nodes), col("bytes") / similarity.block_bytes
    )
    loads = payloads.select("node", load.cast("decimal(20, 9)").alias("load"))
    members = (
        candidates.groupBy("node")
        .agg(F.min("leader").alias("leader"))
        .join(loads, "node")
    )
    block_counts = members.groupBy("leader").agg(
        ceil(F.sum("load")).cast("bigint").alias("blocks")
    )
    assignments = splittable_join(members.drop("load"), block_counts, "leader")
    assignments = assignments.withColumn("turn", pmod(xxhash64("node"), "blocks"))
    return materialize(
        candidates.drop("leader", "is_crowded").join(assignments, "node"), "families"
    )


def _replicate_to_tiles(block_assignments: DataFrame) -> DataFrame:
    """Emit each node and its ``block`` once per tile, keyed by the block pair ``low``, ``high``.

    A group's candidate blocks are tracked in a 64-bit mask, so a node joins to a group once per
    bucket regardless of group size. Beyond 64 blocks, bits collide and cause extra replication.
    """
    bucket_groups = block_assignments.groupBy(
        "bucket", col("leader").alias("other")
    ).agg(
        F.max("blocks").alias("other_blocks"),
        bit_or(_bit_mask("turn")).alias("marks"),
        F.max("is_home").alias("other_is_home"),
        (F.min("node") < F.max("node")).alias("has_several"),
    )
    other_block = xxhash64("other", "turn")
    return (
        salted_join(block_assignments, bucket_groups, "bucket")
        .where("(is_home OR other_is_home) AND (leader != other OR has_several)")
        .groupBy(
            "node", xxhash64("leader", "turn").alias("block"), "other", "other_blocks"
        )
        .agg(bit_or("marks").alias("marks"))
        .withColumn("turn", explode(sequence(lit(0), col("other_blocks") - 1)))
        .where(_bit_mask("turn").bitwiseAND(col("marks")) != 0)
        .withColumns(
            {"low": least("block", other_block), "high": greatest("block", other_block)}
        )
        .select("node", "block", "low", "high")
    )


def _bit_mask(sql_expr: str) -> Column:
    """Return a 64-bit mask with one bit set, indexed by the low six bits of ``sql_expr``."""
    return expr(f"shiftleft(1L, int({sql_expr} & 63))")


def _verify(visits: DataFrame, similarity: Similarity) -> DataFrame:
    """Return, per tile, each matched node's count of matching ids and minimum reachable node."""
    tiles = visits.repartition("low", "high").sortWithinPartitions(
        "low", "high", "node"
    )
    schema = "node bigint, links bigint, root bigint"
    return map_batches(tiles, partial(_verify_tiles, similarity.similar), schema)


def _verify_tiles(
    similar: Callable[[pa.Array], np.ndarray], batches: Batches
) -> Batches:
    for tiles in _batch_tiles(batches):
        nodes, blocks, lows, highs, copies = (
            tiles[name].to_numpy()
            for name in ("node", "block", "low", "high", "copies")
        )
        # Nodes in the same block are compared only in that block's diagonal tile (low == high).
        sides = np.where(lows == highs, nodes, blocks)
        pair_mask = (
            (lows[:, None] == lows)
            & (highs[:, None] == highs)
            & (sides[:, None] != sides)
        )
        adjacency = similar(tiles["payload"]) & pair_mask
        if adjacency.any():
            roots = nodes[_label_components(adjacency)]
            matches = pa.record_batch(
                {"node": nodes, "links": adjacency @ copies, "root": roots}
            )
            yield matches.filter(adjacency.any(axis=1))


def _batch_tiles(batches: Batches) -> Batches:
    """Yield batches of whole tiles. Most have just two nodes, so they share one matrix product."""
    buffer, num_nodes, num_bytes = [], 0, 0
    for tile in sorted_groups(batches, "low", "high"):
        for chunk in tile:
            buffer.append(chunk)
            num_nodes = num_nodes + len(chunk)
            num_bytes = num_bytes + chunk["payload"].nbytes
        if num_nodes >= _NODES_PER_BATCH or num_bytes >= CHUNK_BYTES:
            yield pa.concat_batches(buffer)
            buffer, num_nodes, num_bytes = [], 0, 0
    if buffer:
        yield pa.concat_batches(buffer)


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the minimum index in its component."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]

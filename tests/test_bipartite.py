"""Tests for salted graph aggregation: exact hot-key totals, balanced partitions and checkpointing."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from slotwise.operators.bipartite import SaltedGraph, KeyAggregates
from slotwise.session import bind_to_session, clone_session

COUNT, PER_TASK = 6000, 500
KEYS = ["left", "right"]


@pytest.fixture(scope="module")
def graph(spark) -> SaltedGraph:
    """Build a skewed graph in which one hot key on each side has a third of all edges."""
    edges_df = spark.range(COUNT).selectExpr(
        "id",
        "if(id % 3 = 0, -1, id div 7) AS left",
        "if(id % 3 = 1, 'hot', string(id)) AS right",
    )
    return SaltedGraph.salted(edges_df, KEYS, COUNT, PER_TASK)


def count_exchanges(graph: SaltedGraph) -> int:
    return graph.edges._jdf.queryExecution().executedPlan().toString().count("Exchange")


@pytest.mark.parametrize("key", KEYS)
def test_hot_key_is_split_across_partitions_with_exact_aggregates(graph, key):
    aggregated = graph.with_totals(
        KeyAggregates(key, total=(F.sum, "id"), last=(F.max, "id"))
    )
    rows = aggregated.edges.withColumn("task", spark_partition_id()).collect()
    totals, max_ids = Counter(), Counter()
    for row in rows:
        totals[row[key]] += row.id
        max_ids[row[key]] = max(max_ids[row[key]], row.id)
    assert sorted(row.id for row in rows) == list(range(COUNT))
    assert all(
        (row.total, row.last) == (totals[row[key]], max_ids[row[key]]) for row in rows
    )
    assert max(Counter(row.task for row in rows).values()) < 2 * PER_TASK


def test_checkpointed_edges_are_shuffled_only_when_key_changes(graph):
    def aggregate_by_each_key(graph: SaltedGraph) -> list[SaltedGraph]:
        return [
            graph.with_totals(KeyAggregates(key, total=(F.sum, "id"))) for key in KEYS
        ]

    left_aggregated = graph.with_totals(
        KeyAggregates("left", total=(F.sum, "id"))
    ).update("total")
    checkpointed, (by_same_key, by_other_key) = left_aggregated.stored_during(
        aggregate_by_each_key
    )
    # Partial sums are shuffled by key and back to the salted partitions; a checkpoint hides any edge shuffle.
    assert count_exchanges(by_same_key) == count_exchanges(by_other_key) == 2

    def get_partition_ids(graph: SaltedGraph) -> dict:
        return dict(graph.edges.select("id", spark_partition_id()).collect())

    assert (
        get_partition_ids(by_same_key)
        == get_partition_ids(checkpointed)
        != get_partition_ids(by_other_key)
    )


def test_all_partitions_are_checkpointed_during_concurrent_read(graph):
    left_aggregated = graph.with_totals(KeyAggregates("left", total=(F.sum, "id")))
    checkpointed, edge_count = left_aggregated.stored_during(lambda g: g.edges.count())
    rdd = checkpointed.edges._jdf.queryExecution().analyzed().rdd()
    checkpoint_dir = Path(rdd.getCheckpointFile().get().removeprefix("file:"))
    assert (
        len(list(checkpoint_dir.glob("part-*")))
        == rdd.getNumPartitions()
        == COUNT // PER_TASK
    )
    assert edge_count == checkpointed.edges.count() == COUNT


def test_size_estimates_stay_bounded_across_iterations(graph):
    # If size estimates were multiplied at every join, their digit count would double and planning would stall.
    for iteration in range(12):
        graph = graph.with_totals(
            KeyAggregates(KEYS[iteration % 2], total=(F.max, "id"))
        )
        graph = graph.update("total", id=col("total"))
    size_estimate = (
        graph.edges._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    assert len(str(size_estimate)) < 40


def test_cloned_session_inherits_config_without_leaking_state(spark, sql_settings):
    sql_settings({"spark.sql.session.timeZone": "Asia/Tokyo"})
    cloned_session = clone_session(spark, {"spark.sql.adaptive.enabled": "false"})
    assert cloned_session.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    rebound_df = bind_to_session(cloned_session, spark.range(3))
    assert (rebound_df.sparkSession, rebound_df.count()) == (cloned_session, 3)
    assert not [
        table
        for table in spark.catalog.listTables("global_temp")
        if "slotwise" in table.name
    ]

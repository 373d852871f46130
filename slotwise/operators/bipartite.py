"""Bipartite graph edges, partitioned for iterative jobs.

Each step adds per-key aggregates to every edge. Edges are partitioned by that key and a salt
assigned once, which spreads a hot key over many *salt buckets*. Buckets are aggregated locally,
only the partial aggregates are shuffled, and the totals are joined back to the edges in place.
Switching keys therefore shuffles the edges once; further steps on the same key do not shuffle them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, ceil, count, pmod, xxhash64

from slotwise.functions.numeric import fill_null
from slotwise.session import bind_to_session, run_concurrently, clone_session
from slotwise.sources.scratch import ensure_checkpoint_folder

# Use several salt buckets per task, so a few hashing to the same partition do not overload it.
_SALT_BUCKETS_PER_TASK = 8
# The target bucket size is at least the edge count divided by this, bounding the hot key count.
_MAX_HOT_KEYS = 200_000

Result = TypeVar("Result")


class KeyAggregates:
    """Named aggregates over all edges that share a ``key``, reusable across steps.

    Each is a (function, input) pair. The function must merge its own results, as ``F.sum`` does.
    """

    def __init__(
        self, key: str, **aggregates: tuple[Callable[..., Column], Column | str]
    ) -> None:
        key_window = Window.partitionBy(key)
        self.key = key
        self.names = list(aggregates)
        self.place = [key, get_salt_column(key)]
        self.columns = [
            agg_fn(agg_fn(expr)).over(key_window).alias(name)
            for name, (agg_fn, expr) in aggregates.items()
        ]


@dataclass(frozen=True)
class SaltedGraph:
    """Salted ``edges`` and their current partition key, if any."""

    edges: DataFrame
    key: str | None = None

    @classmethod
    def salted(
        cls, edges: DataFrame, keys: Sequence[str], num_edges: int, edges_per_task: int
    ) -> SaltedGraph:
        """Salt a materialized table of ``num_edges`` rows for tasks of about ``edges_per_task``.

        The graph uses its own session with adaptive query execution disabled: AQE makes
        checkpoints lose their partitioning information, and salting already handles the skew.
        """
        spark = edges.sparkSession
        ensure_checkpoint_folder(spark)
        spark_conf = {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.constraintPropagation.enabled": "false",
            # Spark would reshuffle a single partition for a join whose size it cannot estimate.
            "spark.sql.shuffle.partitions": str(
                max(math.ceil(num_edges / edges_per_task), 2)
            ),
        }
        salted = edges = bind_to_session(clone_session(spark, spark_conf), edges)
        bucket_size = max(
            edges_per_task // _SALT_BUCKETS_PER_TASK,
            math.ceil(num_edges / _MAX_HOT_KEYS),
            1,
        )
        for key in keys:
            bucket_counts = edges.groupBy(key).agg(
                ceil(count("*") / bucket_size).alias("_slices")
            )
            salted = (
                salted.join(broadcast(bucket_counts.where("_slices > 1")), key, "left")
                .withColumn(
                    get_salt_column(key), pmod(xxhash64(*keys), fill_null("_slices", 1))
                )
                .drop("_slices")
            )
        return cls(salted)

    def with_totals(self, aggregates: KeyAggregates) -> SaltedGraph:
        """Add ``aggregates`` to every edge as named columns."""
        edges = (
            self.edges
            if aggregates.key == self.key
            else self.edges.repartition(*aggregates.place)
        )
        # Checkpoint so both uses below share one shuffle and the plan does not double each step.
        # Spark writes only the last lazy checkpoint before an action.
        edges = edges.checkpoint(eager=False)
        totals = edges.groupBy(aggregates.place).agg(*aggregates.columns)
        return SaltedGraph(
            edges.join(totals.hint("shuffle_hash"), aggregates.place), aggregates.key
        )

    def update(self, *drop_cols: str, **columns: Column) -> SaltedGraph:
        """Set ``columns`` from row-level expressions and drop ``drop_cols``, without a shuffle."""
        return replace(self, edges=self.edges.withColumns(columns).drop(*drop_cols))

    def where(self, condition: Column) -> SaltedGraph:
        """Filter edges by ``condition``, without a shuffle."""
        return replace(self, edges=self.edges.where(condition))

    def stored_during(
        self, func: Callable[[SaltedGraph], Result]
    ) -> tuple[SaltedGraph, Result]:
        """Run the pending steps and checkpoint edges to shared storage, preserving partitioning.

        Returns the checkpointed graph and the result of calling ``func`` on it concurrently. This
        lets the driver plan later steps while the executors are still running the earlier ones.
        """
        checkpointed = replace(self, edges=self.edges.checkpoint(eager=False))
        # Even the cheapest action makes Spark write the whole checkpoint.
        trigger_checkpoint = checkpointed.edges.isEmpty
        _, result = run_concurrently(
            self.edges.sparkSession, trigger_checkpoint, partial(func, checkpointed)
        )
        return checkpointed, result


def get_salt_column(key: str) -> str:
    """Return the name of the salt column for ``key``."""
    return f"{key}_slice"

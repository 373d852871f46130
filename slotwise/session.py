"""Utilities for creating Spark sessions and running independent jobs concurrently."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Performance tuning only; these settings never affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs reuse generated code across stages; these settings avoid recompiling it.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# In local mode, throughput matters more than short GC pauses, and files are cheap to list and open.
SINGLE_MACHINE_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.shuffle.partitions": str(os.cpu_count()),
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. ``master`` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("slotwise").config(map=RECOMMENDED_SETTINGS)
    if master:
        builder = builder.master(master)
    if master and master.startswith("local"):
        builder = builder.config(map=SINGLE_MACHINE_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` with config ``overrides`` that are isolated from concurrent jobs."""
    cloned_session = spark.newSession()
    initial_conf = cloned_session.conf.getAll
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if initial_conf.get(key) != value:
            cloned_session.conf.set(key, value)
    return cloned_session


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Bind ``df`` to another session in the same application without computing or copying data."""
    view_name = f"slotwise_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int = 8
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    Each action inherits the caller's context variables, job group and scheduler pool, so cancelling
    the caller's jobs cancels these too.
    """
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
        return [future.result() for future in futures]

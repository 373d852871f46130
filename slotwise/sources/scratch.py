"""Intermediate results in the cluster's shared folder, where they outlive any executor."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from slotwise.sources.files import join_path, resolve_hadoop_path
from slotwise.sources.tables import TableFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Result = TypeVar("Result")

_checkpoint_dir_lock = threading.Lock()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def ensure_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made ready for ``checkpoint()``.

    Where the setting is absent, a checkpoint folder already set on the context is used, or else
    one in the session's warehouse. A cluster whose warehouse is a local folder is refused.
    """
    context = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_SETTING, None)
    with _checkpoint_dir_lock:
        if context.getCheckpointDir() is None:
            folder = configured or _get_warehouse_scratch_folder(spark)
            context.setCheckpointDir(folder)
    return configured or context.getCheckpointDir()


def _get_warehouse_scratch_folder(spark: SparkSession) -> str:
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse.startswith("file:") and not spark.sparkContext.master.startswith(
        "local"
    ):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return join_path(warehouse, "slotwise-scratch")


def get_application_folder(spark: SparkSession) -> str:
    """This application's own part of the shared folder."""
    return join_path(
        ensure_checkpoint_folder(spark), f"slotwise-{spark.sparkContext.applicationId}"
    )


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new path in the current :func:`scratch_scope`, or else in this application's folder."""
    return join_path(
        _scope.get() or get_application_folder(spark), f"{purpose}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession, purpose: str) -> Iterator[None]:
    """Gather the scratch tables of a block in a newly made folder, and remove it afterwards."""
    folder = new_scratch_path(spark, purpose)
    file_system, location = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(location)
    outer = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(outer)
        file_system.delete(location, True)


def leaves_no_scratch(job: Callable[..., Result]) -> Callable[..., Result]:
    """Run a job, which takes the session first and returns only stored tables, in its own scope."""

    @wraps(job)
    def scoped(spark: SparkSession, *arguments: object, **options: object) -> Result:
        with scratch_scope(spark, job.__name__):
            return job(spark, *arguments, **options)

    return scoped


def new_scratch_tables(spark: SparkSession, purpose: str) -> TableFolder:
    """A new folder of tables in the shared folder."""
    return TableFolder(spark, new_scratch_path(spark, purpose))


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute ``rows`` once, into a scratch Parquet table, and read them from there.

    Later plans see the table's true size when they choose a join, and read only the columns they
    need.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)

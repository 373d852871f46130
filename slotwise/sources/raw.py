"""Readers for the raw inputs: the ad event log and the nine campaign catalog tables."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from functools import cache
from itertools import chain
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from slotwise.sources.files import join_path
from slotwise.sources.schemas import RAW_SCHEMAS, column_names

DATABASE_PREFIX = "database:"

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


class RawTables:
    """The ten raw tables, keyed by name and loaded lazily on first access."""

    def __init__(self, load_table: Callable[[str], DataFrame]) -> None:
        self._open_table = cache(load_table)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)


def read_sources(spark: SparkSession, source: str) -> RawTables:
    """Read raw tables from a directory of ``NAME.parquet`` or ``database:NAME`` in Spark's catalog.

    Each ``NAME.parquet`` can be a file or a directory. If the log is partitioned by ``dt``,
    partition pruning skips uploads outside the run's date range.
    """

    def load_table(name: str) -> DataFrame:
        if source.startswith(DATABASE_PREFIX):
            df = spark.table(table_name(source, name))
        else:
            df = spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(source, name))
        return df.selectExpr(*column_names(RAW_SCHEMAS[name]))

    return RawTables(load_table)


def table_path(source: str, name: str) -> str:
    """Return the path of a raw table in a source directory."""
    return join_path(source, f"{name}.parquet")


def table_name(source: str, name: str) -> str:
    """Return the qualified name of a raw table in a ``database:NAME`` source."""
    return f"{source.removeprefix(DATABASE_PREFIX)}.{name}"


def read_log(spark: SparkSession, source: str) -> DataFrame:
    """Read the ad event log."""
    return read_sources(spark, source)["ad_events"]


def get_source_fingerprint(spark: SparkSession, source: str) -> int | None:
    """Fingerprint all raw tables with :func:`compute_files_fingerprint`."""
    raw_tables = read_sources(spark, source)
    return compute_files_fingerprint(spark, (raw_tables[name] for name in RAW_SCHEMAS))


def compute_files_fingerprint(
    spark: SparkSession, tables: Iterable[DataFrame]
) -> int | None:
    """Hash the paths, sizes and modification times of the input files without opening them.

    Return None if any table has no input files, since changes to it cannot be detected.
    """
    files_per_table = [df.inputFiles() for df in tables]
    if not all(files_per_table):
        return None
    escaped_paths = [
        _GLOB_CHARACTER.sub(r"\\\g<0>", unquote(uri))
        for uri in chain.from_iterable(files_per_table)
    ]
    files_df = spark.read.load(escaped_paths, "binaryFile")
    return files_df.agg(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()[0]

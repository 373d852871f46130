"""Incrementally updated tables partitioned by event date."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from slotwise.session import run_concurrently, clone_session
from slotwise.sources.files import exists, join_path, read_json_file, write_note
from slotwise.sources.schemas import column_names
from slotwise.sources.tables import TableFolder, create_literal_df


def repartition_by_date_range(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition by event date, then by ``keys`` to split dates too large for one task.

    The result can be grouped by date and keys, and written with few files per date, without
    another shuffle.
    """
    return rows.repartitionByRange(*dict.fromkeys(["event_date", *keys]))


def replace_dates(rows: DataFrame, path: str) -> None:
    """Overwrite the ``event_date`` partitions of a Parquet table that are present in ``rows``.

    Each task writes one file per date. A table without ``event_date`` is fully overwritten.
    """
    if "event_date" not in rows.columns:
        rows.write.parquet(path, mode="overwrite")
        return
    writer = rows.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy="event_date")


def read_date_partitions(
    spark: SparkSession, path: str, schema: str, dates: Sequence[date] | None = None
) -> DataFrame:
    """Read a table written by :func:`replace_dates`, optionally filtered to ``dates``.

    Return an empty DataFrame if the table does not exist.
    """
    if not exists(spark, path):
        return create_literal_df(spark, [], schema)
    df = spark.read.schema(schema).parquet(path).select(column_names(schema))
    return df if dates is None else df.where(col("event_date").isin(list(dates)))


@dataclass(frozen=True)
class IncrementalAggregateTable:
    """A plain Parquet table of running counts with exactly-once updates.

    Incrementing a count is not idempotent, so it cannot be retried safely. Each update is first
    staged in full in a write-ahead journal, along with the caller's progress, and then published
    to the table. Publishing is idempotent, so the next writer can complete an interrupted commit.
    Concurrent writers are not supported.

    ``views`` are materialized views in the same directory, derived from this table per date and
    refreshed on every commit.
    """

    spark: SparkSession
    folder: str
    name: str
    schema: str
    views: Mapping[str, Callable[[DataFrame], DataFrame]] = field(default_factory=dict)

    def read(self, dates: Sequence[date] | None = None) -> DataFrame:
        """Read the table, optionally filtered to ``dates``."""
        return read_date_partitions(
            self.spark, join_path(self.folder, self.name), self.schema, dates
        )

    def recover(self) -> Any | None:
        """Complete any interrupted commit and return the latest commit's progress, if any."""
        staged_marker = self._read_note("staged")
        published_marker = self._read_note("published")
        if staged_marker is not None and staged_marker != published_marker:
            self._publish(staged_marker)
        latest_marker = staged_marker or published_marker
        if latest_marker is None and exists(
            self.spark, join_path(self.folder, self.name)
        ):
            raise FileExistsError(
                f"{self.name} in {self.folder} was written by another job"
            )
        return latest_marker and latest_marker["progress"]

    def commit(self, rows: DataFrame, progress: Any) -> None:
        """Overwrite the date partitions in ``rows``. ``progress`` must differ from its last value.

        The rows are not reshuffled, so apply :func:`repartition_by_date_range` before grouping.
        """
        marker = {"progress": progress}
        self._journal.write("rows", rows)
        self._write_note("staged", marker)
        self._publish(marker)

    def _publish(self, marker: dict[str, Any]) -> None:
        staged_df = self._journal.read("rows", self.schema)
        views = {
            name: _rebalance_by_date(build_view(staged_df))
            for name, build_view in self.views.items()
        }
        tables = {self.name: self._staged_by_file(), **views}
        write_actions = (
            partial(replace_dates, df, join_path(self.folder, name))
            for name, df in tables.items()
        )
        run_concurrently(self.spark, *write_actions)
        self._write_note("published", marker)

    def _staged_by_file(self) -> DataFrame:
        """Read one staged file per task, so no task sorts more rows than a staging task wrote."""
        max_partition_bytes = self.spark.conf.get("spark.sql.files.maxPartitionBytes")
        session = clone_session(
            self.spark, {"spark.sql.files.openCostInBytes": max_partition_bytes}
        )
        return TableFolder(session, self._journal.path).read("rows", self.schema)

    @property
    def _journal(self) -> TableFolder:
        return TableFolder(self.spark, join_path(self.folder, "_journal", self.name))

    def _read_note(self, state: str) -> dict[str, Any] | None:
        return read_json_file(
            self.spark, join_path(self._journal.path, f"{state}.json")
        )

    def _write_note(self, state: str, marker: dict[str, Any]) -> None:
        write_note(self.spark, join_path(self._journal.path, f"{state}.json"), marker)


def _rebalance_by_date(rows: DataFrame) -> DataFrame:
    """Rebalance by ``event_date``, if present, to limit tasks per date and split skewed dates."""
    return (
        rows.hint("rebalance", "event_date") if "event_date" in rows.columns else rows
    )

"""Streaming source that reads the event log from landing files."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from slotwise.sources.files import join_path
from slotwise.sources.raw import DATABASE_PREFIX, read_log, table_name, table_path
from slotwise.sources.schemas import RAW_SCHEMAS, column_names
from slotwise.sources.scratch import new_scratch_path

# Small row groups let every core work on a micro-batch that has only one or two files.
_ROW_GROUP_BYTES = 4 << 20


@dataclass(frozen=True)
class LogStream:
    """A streaming source over a landing folder of event log Parquet files, with trigger settings.

    Set ``folder`` to ``database:NAME`` to stream that database's ``ad_events`` table instead.

    With an ``interval`` such as ``"5 minutes"``, the query runs until it is stopped. Without one,
    it processes the available files and terminates, which suits scheduled jobs.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int | None = None
    interval: str | None = None

    def read(self) -> DataFrame:
        """Return a streaming DataFrame with the event log's declared schema."""
        schema = RAW_SCHEMAS["ad_events"]
        # By default Spark would skip a file that arrives with a week-old modification time.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if self.folder.startswith(DATABASE_PREFIX):
            events_df = reader.table(table_name(self.folder, "ad_events"))
            return events_df.select(column_names(schema))
        return reader.schema(schema).parquet(self.folder)

    def start(
        self, writer: DataStreamWriter, destination: str, job_name: str
    ) -> StreamingQuery:
        """Start the query, checkpointing under ``destination`` so that it resumes on restart."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_path = join_path(destination, "_streams", job_name)
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )


def replay_log(spark: SparkSession, source: str, batches: int = 3) -> LogStream:
    """Stream the stored event log in place to backfill a job's tables.

    Micro-batches consist of whole files, so ``batches`` is approximate and capped by the file count.
    """
    folder = (
        source
        if source.startswith(DATABASE_PREFIX)
        else table_path(source, "ad_events")
    )
    num_files = len(read_log(spark, source).inputFiles())
    return LogStream(spark, folder, files_per_batch=max(round(num_files / batches), 1))


def replay_copy(spark: SparkSession, source: str, batches: int = 3) -> LogStream:
    """Call :func:`replay_log` on a scratch copy of the log, split so every batch has a file."""
    log_df = read_log(spark, source)
    scratch_path = new_scratch_path(spark, "landing")
    writer = log_df.write.option(
        "maxRecordsPerFile", math.ceil(log_df.count() / batches)
    )
    writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
        table_path(scratch_path, "ad_events")
    )
    return replay_log(spark, scratch_path, batches)

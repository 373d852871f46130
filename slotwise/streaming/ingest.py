"""Streaming ingestion that partitions valid events by date and quarantines invalid timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from slotwise.config import Config
from slotwise.functions.dates import event_date
from slotwise.functions.numeric import fill_null
from slotwise.operators.events import invalid_date_reason, filter_carrier_events
from slotwise.sources.dated import read_date_partitions
from slotwise.sources.files import join_path
from slotwise.sources.schemas import RAW_SCHEMAS
from slotwise.streaming.source import LogStream

ACCEPTED = "accepted"

_TABLE = "events"
_SCHEMA = RAW_SCHEMAS["ad_events"] + ", outcome string, event_date date"


def start_ingest(stream: LogStream, destination: str, config: Config) -> StreamingQuery:
    """Append all carrier events, including late arrivals, to ``events/outcome=.../event_date=...``.

    Accepted and quarantined rows share one file sink, so they are committed together and exactly
    once. Quarantined rows are partitioned only by rejection reason, so invalid timestamps cannot
    create an unbounded number of date partitions. Rebalancing produces one file per partition per
    micro-batch, unless the partition is too large for a single task.
    """
    date_col = col("event_date")
    events_df = (
        filter_carrier_events(stream.read(), config)
        .withColumn("event_date", event_date("event_timestamp"))
        .withColumn(
            "outcome", fill_null(invalid_date_reason(date_col, config), ACCEPTED)
        )
        .withColumn("event_date", when(col("outcome") == ACCEPTED, date_col))
    )
    writer = (
        events_df.hint("rebalance", "outcome", "event_date")
        .writeStream.format("parquet")
        .partitionBy("outcome", "event_date")
        .option("path", join_path(destination, _TABLE))
    )
    return stream.start(writer, destination, "ingest")


def read_accepted_events(spark: SparkSession, destination: str) -> DataFrame:
    """Read accepted events. Filters on ``event_date`` benefit from partition pruning."""
    return _read_committed_events(spark, destination).where(col("outcome") == ACCEPTED)


def read_quarantined_events(spark: SparkSession, destination: str) -> DataFrame:
    """Read quarantined events with their rejection reason (``outcome``) and parsed date, if any."""
    quarantined_df = _read_committed_events(spark, destination).where(
        col("outcome") != ACCEPTED
    )
    return quarantined_df.withColumn("event_date", event_date("event_timestamp"))


def _read_committed_events(spark: SparkSession, destination: str) -> DataFrame:
    """Read from the sink's root so that Spark only includes files from committed batches."""
    return read_date_partitions(spark, join_path(destination, _TABLE), _SCHEMA)

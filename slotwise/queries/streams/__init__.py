"""Queries that run a streaming job over the stored log and return its final output table.

``feed`` creates a stream from the source. The default replays a copy of the log, which produces
multiple micro-batches regardless of file layout. Pass :func:`replay_log` to stream a large log in
place.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from slotwise.config import Config
from slotwise.operators.audits import event_count_aggregates
from slotwise.queries import DEFAULT_CONFIG
from slotwise.queries.catalog import distinct_campaigns
from slotwise.sources.scratch import materialize, new_scratch_path, scratch_scope
from slotwise.streaming import ingest, rollups
from slotwise.streaming.source import LogStream, replay_copy

StreamFactory = Callable[[SparkSession, str], LogStream]


def stream_event_ingest(
    spark: SparkSession,
    source: str,
    config: Config = DEFAULT_CONFIG,
    feed: StreamFactory = replay_copy,
) -> DataFrame:
    """Ingest or quarantine each event, then count rows by upload date, outcome and event date."""
    output_dir = _replayed(spark, source, config, feed, ingest.start_ingest)
    ingested_df = ingest.read_accepted_events(spark, output_dir).union(
        ingest.read_quarantined_events(spark, output_dir)
    )
    return ingested_df.groupBy("dt", "outcome", "event_date").agg(
        *event_count_aggregates()
    )


def stream_campaign_delivery(
    spark: SparkSession,
    source: str,
    config: Config = DEFAULT_CONFIG,
    feed: StreamFactory = replay_copy,
) -> DataFrame:
    """Incrementally aggregate delivery by campaign, zone and day."""
    output_dir = _replayed(spark, source, config, feed, rollups.start_campaign_delivery)
    return rollups.read_live_table(spark, output_dir, "campaign_delivery")


def stream_fleet_daily(
    spark: SparkSession,
    source: str,
    config: Config = DEFAULT_CONFIG,
    feed: StreamFactory = replay_copy,
) -> DataFrame:
    """Incrementally compute the carrier's daily traffic and exact aircraft count."""
    output_dir = _replayed(spark, source, config, feed, rollups.start_fleet_daily)
    return rollups.read_live_table(spark, output_dir, "fleet_daily")


def stream_zone_rates(
    spark: SparkSession,
    source: str,
    config: Config = DEFAULT_CONFIG,
    feed: StreamFactory = replay_copy,
) -> DataFrame:
    """Incrementally compute each zone's daily impressions per flight."""
    output_dir = _replayed(spark, source, config, feed, rollups.start_zone_rates)
    return rollups.read_live_table(spark, output_dir, "zone_rates")


def stream_campaign_pacing(
    spark: SparkSession,
    source: str,
    config: Config = DEFAULT_CONFIG,
    feed: StreamFactory = replay_copy,
) -> DataFrame:
    """Incrementally compute each active campaign's pacing against the static catalog."""
    campaigns_df = materialize(distinct_campaigns(spark, source, config), "campaigns")
    start_query = partial(rollups.start_campaign_pacing, campaigns=campaigns_df)
    output_dir = _replayed(spark, source, config, feed, start_query)
    return rollups.read_live_table(spark, output_dir, "campaign_pacing")


def _replayed(
    spark: SparkSession,
    source: str,
    config: Config,
    feed: StreamFactory,
    start: Callable[..., StreamingQuery],
) -> str:
    """Run a streaming job over the full log and return its output directory."""
    output_dir = new_scratch_path(spark, "live")
    with scratch_scope(spark, "replay"):
        start(feed(spark, source), output_dir, config).awaitTermination()
    return output_dir

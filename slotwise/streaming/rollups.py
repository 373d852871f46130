"""Streaming rollups that incrementally update the delivery, fleet, zone rate and pacing tables.

Events can arrive weeks late or be timestamped years in the future, so any watermark would drop
rows, and a state store would have to retain every key indefinitely. The streaming queries are
therefore stateless. Each micro-batch is merged exactly once into the affected dates of a persisted
aggregate table, and the output is derived from that table with the same operators as the batch jobs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from slotwise.config import Config
from slotwise.operators import pacing, rollups, zone_history
from slotwise.operators.events import COUNTERS, dated_events
from slotwise.sources.dated import (
    IncrementalAggregateTable,
    repartition_by_date_range,
    read_date_partitions,
    replace_dates,
)
from slotwise.sources.files import join_path
from slotwise.sources.schemas import CURATED_SCHEMAS, column_names
from slotwise.streaming.source import LogStream

LIVE_SCHEMAS = {
    "campaign_delivery": CURATED_SCHEMAS["campaign_delivery"],
    "fleet_daily": CURATED_SCHEMAS["fleet_daily"],
    "zone_rates": CURATED_SCHEMAS["zone_daily"]
    + ", active_tails bigint, imp_per_flight double",
    "campaign_pacing": """
        campaign_id bigint, campaign_name string, revenue_type string, planned double,
        delivered bigint, days_elapsed int, expected double, delivery_pct double,
        pacing_ratio double, status string""",
}

_IMPRESSION_COUNTERS = ("served_impressions",)
_FLIGHT_AGG_SCHEMA = (
    "icao_airline string, tail_number string, event_date date, "
    + ", ".join(f"{counter} bigint" for counter in COUNTERS)
)
_ZONE_FLIGHT_AGG_SCHEMA = """
    campaign_id bigint, zone_id bigint, zone_name string, icao_airline string, tail_number string,
    grain int, event_date date, served_impressions bigint"""
_CAMPAIGN_AGG_SCHEMA = "campaign_id bigint, served_impressions bigint"


def read_live_table(
    spark: SparkSession, destination: str, table_name: str
) -> DataFrame:
    """Read a ``LIVE_SCHEMAS`` table as of the latest committed micro-batch."""
    return read_date_partitions(
        spark, join_path(destination, table_name), LIVE_SCHEMAS[table_name]
    )


def start_campaign_delivery(
    stream: LogStream, destination: str, config: Config
) -> StreamingQuery:
    """Start a query that updates ``campaign_delivery`` counts per campaign, zone and day."""
    schema = LIVE_SCHEMAS["campaign_delivery"]
    table = IncrementalAggregateTable(
        stream.spark, destination, "campaign_delivery", schema
    )
    return _start_rollup_query(stream, table, rollups.keyed_delivery, COUNTERS, config)


def start_fleet_daily(
    stream: LogStream, destination: str, config: Config
) -> StreamingQuery:
    """Start a query that updates ``fleet_daily``.

    Aggregates are stored per aircraft so that each aircraft is counted once per day.
    """
    views = {"fleet_daily": rollups.fleet_daily}
    table = IncrementalAggregateTable(
        stream.spark, destination, "flight_sums", _FLIGHT_AGG_SCHEMA, views
    )

    def aggregate_by_flight(events_df: DataFrame) -> DataFrame:
        return rollups.aggregate_daily(
            events_df, rollups.BY_FLIGHT, *rollups.sums(COUNTERS)
        )

    return _start_rollup_query(stream, table, aggregate_by_flight, COUNTERS, config)


def start_zone_rates(
    stream: LogStream, destination: str, config: Config
) -> StreamingQuery:
    """Start a query that updates ``zone_rates``.

    Late-arriving data from an aircraft recomputes the rates of all zones for that date.
    """
    grains = [rollups.BY_PLACEMENT, rollups.BY_FLIGHT]

    def aggregate_by_grains(events_df: DataFrame) -> DataFrame:
        return rollups.sum_by_grains(events_df, grains, _IMPRESSION_COUNTERS)

    def compute_rates(agg_df: DataFrame) -> DataFrame:
        placements_df, flights_df = rollups.split_grains(
            agg_df, grains, _IMPRESSION_COUNTERS
        )
        zone_daily_df = rollups.zone_daily(placements_df, rollups.BY_PLACEMENT)
        return zone_history.zone_rates(
            zone_daily_df, rollups.compute_fleet_size(flights_df)
        )

    views = {"zone_rates": compute_rates}
    table = IncrementalAggregateTable(
        stream.spark, destination, "zone_sums", _ZONE_FLIGHT_AGG_SCHEMA, views
    )
    return _start_rollup_query(
        stream, table, aggregate_by_grains, _IMPRESSION_COUNTERS, config
    )


def start_campaign_pacing(
    stream: LogStream, destination: str, config: Config, campaigns: DataFrame
) -> StreamingQuery:
    """Start a query that updates ``campaign_pacing`` for the monitored ``campaigns``.

    Campaigns with no delivery are included. Totals are stored for every campaign in the log, so the
    job can be restarted on a later date or with a newer catalog. The table is refreshed at startup,
    without waiting for a micro-batch.
    """

    def compute_pacing(served_df: DataFrame) -> DataFrame:
        return pacing.campaign_pacing(campaigns, served_df, config).select(
            *pacing.PACING_COLUMNS
        )

    views = {"campaign_pacing": compute_pacing}
    table = IncrementalAggregateTable(
        stream.spark, destination, "campaign_sums", _CAMPAIGN_AGG_SCHEMA, views
    )
    table.recover()
    replace_dates(
        compute_pacing(table.read()), join_path(destination, "campaign_pacing")
    )
    return _start_rollup_query(
        stream, table, rollups.served_per_campaign, _IMPRESSION_COUNTERS, config
    )


def merge_batch(
    table: IncrementalAggregateTable,
    agg_df: DataFrame,
    counters: Sequence[str],
    batch_id: int,
) -> None:
    """Merge a micro-batch's aggregates into the table, unless committed before a restart."""
    last_batch_id = table.recover()
    if last_batch_id == batch_id:
        return
    if last_batch_id is not None and last_batch_id > batch_id:
        raise RuntimeError(
            f"{table.name} holds batch {last_batch_id}, but the stream is at {batch_id}"
        )
    columns = column_names(table.schema)
    keys = [name for name in columns if name not in counters]
    agg_df = agg_df.persist()
    try:
        if "event_date" in keys:
            combined_df = repartition_by_date_range(
                table.read(rollups.collect_event_dates(agg_df)).unionByName(agg_df),
                keys,
            )
        else:
            combined_df = table.read().unionByName(agg_df)
        # Sort by key so repeated names compress well in both the output files and the next shuffle.
        merged_df = (
            combined_df.groupBy(keys)
            .agg(*rollups.sums(counters))
            .sortWithinPartitions(keys)
        )
        table.commit(merged_df.select(columns), progress=batch_id)
    finally:
        agg_df.unpersist()


def _start_rollup_query(
    stream: LogStream,
    table: IncrementalAggregateTable,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    counters: Sequence[str],
    config: Config,
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch(table, aggregate_batch(batch_df), counters, batch_id)

    writer = dated_events(stream.read(), config).writeStream.foreachBatch(process_batch)
    return stream.start(writer, table.folder, table.name)

"""Incremental updates to stored rollups as uploads arrive, without a full refresh.

Events can arrive weeks late, so an upload also affects past event dates. Both tables are
partitioned by event date, and only the affected partitions are overwritten.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from functools import partial, reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from slotwise.config import Config
from slotwise.functions.dates import format_day
from slotwise.operators import rollups
from slotwise.operators.events import COUNTERS, dated_events
from slotwise.sources.dated import (
    IncrementalAggregateTable,
    repartition_by_date_range,
    read_date_partitions,
)
from slotwise.sources.files import join_path
from slotwise.sources.schemas import CURATED_SCHEMAS
from slotwise.sources.scratch import materialize, scratch_scope

_ZONE_DAY_KEY = ("zone_id", "zone_name", "event_date")
_PLACEMENT_SUMS_SCHEMA = """
    campaign_id bigint, zone_id bigint, zone_name string, icao_airline string, event_date date,
    served_impressions bigint"""


def get_delivery_table(spark: SparkSession, folder: str) -> IncrementalAggregateTable:
    """Return the delivery table that :func:`merge_uploads` maintains in ``folder``."""
    schema = CURATED_SCHEMAS["campaign_delivery"] + ", last_dt string"
    return IncrementalAggregateTable(spark, folder, "campaign_delivery", schema)


def merge_uploads(
    event_log: DataFrame, folder: str, upload_days: Iterable[date], config: Config
) -> None:
    """Merge the given days' uploads into the delivery table, creating it if needed.

    The merge is idempotent: processed days are tracked and skipped, so days can be submitted in
    any order and in any batches.
    """
    requested_days = set(upload_days)
    if any(not config.first_upload <= day <= config.today for day in requested_days):
        raise ValueError(
            f"uploads must be from {config.first_upload} to {config.today}"
        )
    table = get_delivery_table(event_log.sparkSession, folder)
    progress = _validate_progress_carrier(table.recover(), config)
    processed_days = (
        set(map(date.fromisoformat, progress["days"])) if progress else set()
    )
    if requested_days <= processed_days:
        return

    events = dated_events(
        event_log.where(
            _build_upload_day_filter(sorted(requested_days - processed_days))
        ),
        config,
    )
    last_dt = F.max("last_dt").alias("last_dt")
    # max() on a string forces a sort-based aggregation, so pre-aggregate the events by upload day.
    uploads = rollups.aggregate_daily(
        events, [*rollups.BY_DELIVERY, "dt"], *rollups.sums(COUNTERS)
    )
    # Sort by key so that repeated names compress well in the shuffle.
    uploads = uploads.withColumnRenamed("dt", "last_dt").sortWithinPartitions(
        *rollups.BY_DELIVERY
    )
    with scratch_scope(event_log.sparkSession, "merge"):
        df = materialize(uploads, "upload")
        if processed_days:
            df = table.read(rollups.collect_event_dates(df)).unionByName(df)
        df = rollups.keyed_delivery(
            repartition_by_date_range(df, rollups.BY_PLACEMENT), last_dt
        )
        all_days = sorted(day.isoformat() for day in processed_days | requested_days)
        table.commit(df, progress={"carrier": config.carrier, "days": all_days})


def restate_zone_daily(event_log: DataFrame, folder: str, config: Config) -> DataFrame:
    """Update the stored zone history through today and return it with each row's change type.

    Only uploads newer than the last run are read, and only the affected partitions are overwritten.
    Distinct campaign counts are not additive, so the history is derived from per-campaign
    aggregates stored alongside it.
    """
    spark = event_log.sparkSession
    today = format_day(config.today)
    views = {"zone_daily": partial(rollups.zone_daily, grain=rollups.BY_PLACEMENT)}
    table = IncrementalAggregateTable(
        spark, folder, "placement_sums", _PLACEMENT_SUMS_SCHEMA, views
    )
    progress = _validate_progress_carrier(table.recover(), config)
    last_dt = progress["last_dt"] if progress else ""
    if last_dt > today:
        raise ValueError(f"the stored history already has the uploads to {last_dt}")

    def aggregate_by_placement(df: DataFrame) -> DataFrame:
        return rollups.aggregate_daily(
            df, rollups.BY_PLACEMENT, *rollups.sums(["served_impressions"])
        )

    def read_history(dates: Sequence[date] | None = None) -> DataFrame:
        path = join_path(folder, "zone_daily")
        return read_date_partitions(spark, path, CURATED_SCHEMAS["zone_daily"], dates)

    events = dated_events(event_log.where(col("dt") > last_dt), config)
    increment = materialize(aggregate_by_placement(events), "uploads")
    affected_dates = rollups.collect_event_dates(increment)
    previous = materialize(read_history(affected_dates), "zone-daily-before")
    if last_dt < today:
        combined = table.read(affected_dates).unionByName(increment)
        merged = aggregate_by_placement(
            repartition_by_date_range(combined, rollups.BY_PLACEMENT)
        )
        table.commit(merged, progress={"carrier": config.carrier, "last_dt": today})
    current = read_history()
    return _classify_changes(
        previous.unionByName(current.where(~col("event_date").isin(affected_dates))),
        current,
    )


def _validate_progress_carrier(progress: dict | None, config: Config) -> dict | None:
    if progress and progress["carrier"] != config.carrier:
        raise ValueError(
            f"the stored table is of {progress['carrier']}, not {config.carrier}"
        )
    return progress


def _build_upload_day_filter(days: Sequence[date]) -> Column:
    """Build a filter on ``dt`` with one string range per run of consecutive days.

    Ranges are half-open, so no ``dt`` value falls between adjacent ranges.
    """
    runs = [
        [day for _, day in run]
        for _, run in groupby(
            enumerate(days), key=lambda pair: pair[1].toordinal() - pair[0]
        )
    ]
    dt = col("dt")
    predicates = (
        (dt > format_day(run[0] - timedelta(days=1))) & (dt <= format_day(run[-1]))
        for run in runs
    )
    return reduce(or_, predicates)


def _classify_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    previous = before.select(
        *(col(key).alias(f"previous_{key}") for key in _ZONE_DAY_KEY),
        col("active_campaigns_in_zone").alias("previous_campaigns"),
        col("total_impression_cnt").alias("previous_impressions"),
    )
    join_condition = [
        col(key).eqNullSafe(col(f"previous_{key}")) for key in _ZONE_DAY_KEY
    ]
    is_unchanged = (col("previous_campaigns") == col("active_campaigns_in_zone")) & (
        col("previous_impressions") == col("total_impression_cnt")
    )
    change_type = (
        when(col("previous_campaigns").isNull(), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    return after.join(previous, join_condition, "left").select(
        *after.columns,
        "previous_campaigns",
        "previous_impressions",
        change_type.alias("change"),
    )

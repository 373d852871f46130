"""Daily rollups of the event log.

Counters are additive, so each rollup accepts either events with counter columns or a finer-grained
rollup. This lets a job scan the log once and update stored rollups incrementally with new uploads.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    grouping_id,
    lit,
    lower,
    when,
)

from slotwise.config import Config
from slotwise.functions.dates import parse_day, format_day, event_date
from slotwise.operators.events import (
    COUNTERS,
    with_event_counters,
    filter_carrier_events,
)
from slotwise.sources.scratch import materialize

LOGGED_CAMPAIGN_KEYS = (
    "campaign_id",
    "campaign_name",
    "campaign_revenue_type",
    "campaign_goal_type",
)

# A grain lists the columns that, together with the date, uniquely identify a rollup row.
Grain = tuple[str, ...]
BY_CAMPAIGN: Grain = ("campaign_id",)
BY_ZONE: Grain = ("zone_id", "zone_name", "icao_airline")
BY_PLACEMENT: Grain = (*BY_CAMPAIGN, *BY_ZONE)
BY_DELIVERY: Grain = (*LOGGED_CAMPAIGN_KEYS, "campaign_type", *BY_ZONE)
BY_FLIGHT: Grain = ("icao_airline", "tail_number")


def roll_up_log(
    log: DataFrame,
    config: Config,
    grains: Sequence[Grain],
    counters: Sequence[str] = COUNTERS,
) -> list[DataFrame]:
    """Scan the log once and materialize its daily sums at each grain.

    Events with an invalid or out-of-range date are kept with a null ``event_date`` because lifetime
    totals include them; :func:`filter_valid_dates` removes them.
    """
    # The carrier is constant after filtering, so omit it from the keys that are hashed and shuffled.
    grouping_sets = [
        tuple(key for key in grain if key != "icao_airline") for grain in grains
    ]
    aggregated = sum_by_grains(
        with_event_counters(filter_carrier_events(log, config)), grouping_sets, counters
    )
    day = col("event_date")
    valid_date = when(day.between(config.first_event_date, config.last_event_date), day)
    with_carrier = aggregated.withColumn("icao_airline", lit(config.carrier))
    materialized = materialize(with_carrier.withColumn("event_date", valid_date), "log")
    return split_grains(materialized, grains, counters)


def with_upload_day(grain: Grain) -> Grain:
    """Add the upload day ``dt`` to a grain to support point-in-time rollups."""
    return ("dt", *grain)


def roll_up_as_of(uploads: DataFrame, grain: Grain, as_of_date: date) -> DataFrame:
    """Aggregate a :func:`with_upload_day` rollup to ``grain``, using uploads up to ``as_of_date``."""
    return aggregate_daily(
        uploads.where(col("dt") <= format_day(as_of_date)), grain, *sums(COUNTERS)
    )


def sum_by_grains(
    events: DataFrame, grains: Sequence[Grain], counters: Sequence[str]
) -> DataFrame:
    """Compute daily sums at several grains in one pass; the ``grain`` column indexes ``grains``."""
    keys = list(dict.fromkeys(key for grain in grains for key in grain))
    # A grouping ID has one bit per key, set when the grain excludes that key.
    grouping_ids = [
        int("".join("0" if key in grain else "1" for key in keys), 2)
        for grain in grains
    ]
    grain_index = array_position(lit(grouping_ids), grouping_id()) - 1
    return (
        events.groupingSets(
            [["event_day", *grain] for grain in grains], "event_day", *keys
        )
        .agg(grain_index.cast("int").alias("grain"), *sums(counters))
        .withColumn("event_date", event_date("event_day"))
        .drop("event_day")
    )


def split_grains(
    aggregated: DataFrame, grains: Sequence[Grain], counters: Sequence[str]
) -> list[DataFrame]:
    """Split the output of :func:`sum_by_grains` into one DataFrame per grain."""
    return [
        aggregated.where(f"grain = {index}").selectExpr(*grain, "event_date", *counters)
        for index, grain in enumerate(grains)
    ]


def filter_valid_dates(rollup: DataFrame) -> DataFrame:
    """Drop rows with a null ``event_date`` from a :func:`roll_up_log` result, for daily tables."""
    return rollup.where("event_date IS NOT NULL")


def sums(columns: Sequence[str]) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in columns]


def aggregate_daily(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``keys`` and ``event_date``.

    Events are grouped by their date string, so dates are parsed once per group, not once per row.
    """
    if "event_date" in rows.columns:
        return rows.groupBy(*keys, "event_date").agg(*aggregates)
    grouped = rows.groupBy(*keys, col("event_day").alias("event_date")).agg(*aggregates)
    return grouped.withColumn("event_date", parse_day("event_date"))


def collect_event_dates(rows: DataFrame) -> list[date]:
    """Collect the sorted distinct event dates, bounded by the configured event date range."""
    return sorted(
        row.event_date for row in aggregate_daily(rows, [], count("*")).collect()
    )


def zone_daily(rows: DataFrame, grain: Grain | None = None) -> DataFrame:
    """Count impressions and distinct campaigns per zone and day.

    Pass the input rollup's ``grain`` to avoid extra shuffles. A ``BY_PLACEMENT`` rollup is already
    unique per campaign, zone and day. A ``BY_ZONE`` rollup needs no further aggregation, but yields
    null campaign counts.
    """
    if grain == BY_ZONE:
        return rows.selectExpr(
            *BY_ZONE,
            "event_date",
            "bigint(NULL) AS active_campaigns_in_zone",
            "served_impressions AS total_impression_cnt",
        )
    campaign_count = (
        count("campaign_id") if grain == BY_PLACEMENT else count_distinct("campaign_id")
    )
    return aggregate_daily(
        rows,
        BY_ZONE,
        campaign_count.alias("active_campaigns_in_zone"),
        _total_impressions(),
    )


def campaign_delivery(rows: DataFrame) -> DataFrame:
    """Sum all counters per logged campaign, zone and day.

    Revenue types are lowercased after grouping, so values differing only in case stay separate rows.
    """
    return lower_revenue_type(aggregate_daily(rows, BY_DELIVERY, *sums(COUNTERS)))


def keyed_delivery(rows: DataFrame, *more_aggregates: Column) -> DataFrame:
    """Like :func:`campaign_delivery`, but lowercase before grouping so keys are unique."""
    return aggregate_daily(
        lower_revenue_type(rows), BY_DELIVERY, *sums(COUNTERS), *more_aggregates
    )


def lower_revenue_type(rows: DataFrame) -> DataFrame:
    """Lowercase the logged revenue type to match the cleaned catalog."""
    return rows.withColumn("campaign_revenue_type", lower("campaign_revenue_type"))


def fleet_daily(rows: DataFrame) -> DataFrame:
    """Compute traffic totals and the exact distinct aircraft count per carrier and day."""
    non_video = F.sum("served_impressions") - F.sum("video_impressions")
    return aggregate_daily(
        rows,
        ["icao_airline"],
        _total_impressions(),
        non_video.alias("non_video_impression_cnt"),
        F.sum("clickable_impressions").alias("clickable_impression_cnt"),
        F.sum("clicks").alias("total_click_cnt"),
        F.sum("video_impressions").alias("video_impression_cnt"),
        F.sum("skip_cnt").alias("total_skip_cnt"),
        F.sum("complete_cnt").alias("total_complete_cnt"),
        count_distinct("tail_number").alias("active_tails"),
    )


def compute_fleet_size(flights: DataFrame) -> DataFrame:
    """Compute only the aircraft count of :func:`fleet_daily`, from a ``BY_FLIGHT`` rollup."""
    return aggregate_daily(
        flights, ["icao_airline"], count("tail_number").alias("active_tails")
    )


def aggregate_campaign_totals(rows: DataFrame) -> DataFrame:
    """Count lifetime impressions and distinct zones per campaign, logged name and type."""
    return rows.groupBy(*LOGGED_CAMPAIGN_KEYS, "icao_airline").agg(
        count_distinct("zone_id").alias("zones_per_campaign"),
        F.sum("served_impressions").alias("total_served_impressions"),
    )


def campaign_daily(rows: DataFrame) -> DataFrame:
    """Sum impressions per campaign and day, for days on which the campaign had any event."""
    return aggregate_daily(
        _drop_null_campaigns(rows), ["campaign_id"], *sums(["served_impressions"])
    )


def with_cumulative_served(daily: DataFrame) -> DataFrame:
    """Add each campaign's running impression total to the output of :func:`campaign_daily`."""
    window = Window.partitionBy("campaign_id").orderBy("event_date")
    return daily.withColumn(
        "cumulative_served", F.sum("served_impressions").over(window)
    )


def served_per_campaign(rows: DataFrame, name: str = "served_impressions") -> DataFrame:
    """Sum each campaign's impressions across all ``rows`` into a column called ``name``."""
    return (
        _drop_null_campaigns(rows)
        .groupBy("campaign_id")
        .agg(F.sum("served_impressions").alias(name))
    )


def _drop_null_campaigns(rows: DataFrame) -> DataFrame:
    return rows.where(col("campaign_id").isNotNull())


def _total_impressions() -> Column:
    return F.sum("served_impressions").alias("total_impression_cnt")

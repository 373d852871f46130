"""Ad log rollups and delivery reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotwise.config import Config
from slotwise.operators import (
    catalog,
    delivery_reports,
    events,
    fleet,
    labels,
    rollups,
    sketches,
)
from slotwise.queries import DEFAULT_CONFIG
from slotwise.queries.catalog import distinct_campaigns
from slotwise.sources.raw import read_log, read_sources


def scoped_events(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return the carrier's non-test events with their event date and video and clickable flags."""
    return events.with_event_date_and_flags(
        events.filter_carrier_events(read_log(spark, source), config)
    )


def zone_daily(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Count impressions and distinct campaigns per zone and event date."""
    return rollups.zone_daily(_read_dated_events(spark, source, config))


def campaign_delivery(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Count impressions, clicks, skips and completions per campaign, zone and event date."""
    return rollups.campaign_delivery(_read_dated_events(spark, source, config))


def fleet_daily(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate the carrier's traffic and active aircraft count by event date."""
    return rollups.fleet_daily(_read_dated_events(spark, source, config))


def campaign_totals(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Count lifetime impressions and zones per logged campaign name and type.

    Events with invalid timestamps are included.
    """
    carrier_events_df = events.filter_carrier_events(read_log(spark, source), config)
    return rollups.aggregate_campaign_totals(
        events.with_event_counters(carrier_events_df)
    )


def campaign_daily(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Compute daily and cumulative impressions for each campaign."""
    return rollups.with_cumulative_served(
        rollups.campaign_daily(_read_dated_events(spark, source, config))
    )


def fleet_metrics(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Summarize the carrier's daily volume, CTR, video completion rate and trend in one row."""
    return fleet.fleet_metrics(fleet_daily(spark, source, config), config.thresholds)


def carrier_fleet_metrics(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Compute fleet metrics for every carrier in a single scan of the log."""
    daily_df = rollups.fleet_daily(
        events.get_valid_events_for_all_carriers(read_log(spark, source), config)
    )
    return fleet.fleet_metrics(daily_df, config.thresholds, by=["icao_airline"])


def completed_labeled(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Label each completed campaign as having met (0) or missed (1) its planned impressions."""
    served_df = labels.merge_renamed_campaigns(campaign_totals(spark, source, config))
    return labels.label_completed_campaigns(
        served_df, distinct_campaigns(spark, source, config), config.today
    )


def campaign_engagement(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Compare each campaign's CTR and video completion rate with the fleet-wide rates."""
    return delivery_reports.compute_campaign_engagement(
        _read_dated_events(spark, source, config)
    )


def booking_reconciliation(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Report undelivered bookings, and delivery in unbooked zones or outside campaign dates."""
    raw_tables = read_sources(spark, source)
    booked_zones_df = catalog.get_booked_zone_names(raw_tables, config)
    campaigns_df = catalog.get_booked_campaigns(raw_tables, booked_zones_df, config)
    delivery_df = rollups.aggregate_daily(
        _read_dated_events(spark, source, config),
        ["campaign_id", "zone_name"],
        *rollups.sums(["served_impressions"]),
    )
    return delivery_reports.reconcile_bookings(
        campaigns_df, booked_zones_df.dropna(), delivery_df
    )


def flight_cap_breaches(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Report how often and by how much each capped campaign exceeded its per-flight cap."""
    campaigns_df = distinct_campaigns(spark, source, config)
    return delivery_reports.compute_flight_cap_breaches(
        campaigns_df, _read_dated_events(spark, source, config)
    )


def approx_active_tails(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate each carrier's distinct aircraft per day and over the trailing week and month."""
    events_df = events.get_valid_events_for_all_carriers(
        read_log(spark, source), config
    )
    return sketches.approx_active_tails(events_df)


def approx_campaign_reach(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate the number of distinct zones, aircraft and flights each campaign reached."""
    return sketches.approx_campaign_reach(_read_dated_events(spark, source, config))


def approx_zone_rate_quantiles(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate quantiles of impressions per flight for each zone."""
    return sketches.approx_zone_rate_quantiles(
        _read_dated_events(spark, source, config)
    )


def _read_dated_events(spark: SparkSession, source: str, config: Config) -> DataFrame:
    return events.dated_events(read_log(spark, source), config)

"""Queries for in-scope campaigns and their booked zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotwise.config import Config
from slotwise.operators import catalog
from slotwise.queries import DEFAULT_CONFIG
from slotwise.sources.raw import read_sources
from slotwise.sources.scratch import materialize


def display_placements(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return zones booked by approved banner and interstitial campaigns of real advertisers."""
    return catalog.build_display_placements(read_sources(spark, source), config)


def video_placements(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return zones linked through reels to approved video campaigns of real advertisers."""
    return catalog.build_video_placements(read_sources(spark, source), config)


def campaign_placements(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return the union of display and video placements, before cleaning."""
    return catalog.build_campaign_placements(read_sources(spark, source), config)


def campaigns_cleaned(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return in-scope placements with defaults, zone category, duration and daily plan."""
    placements = materialize(campaign_placements(spark, source, config), "placements")
    return catalog.campaigns_cleaned(placements, config)


def distinct_campaigns(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return one row per in-scope campaign, with active and monitored flags as of today."""
    raw_tables = read_sources(spark, source)
    return catalog.get_booked_campaigns(
        raw_tables, catalog.get_booked_zone_names(raw_tables, config), config
    )


def distinct_placements(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Deduplicate placements by campaign and zone name, summarizing their source zones and rows."""
    placements = catalog.filter_placements_in_scope(
        campaign_placements(spark, source, config), config
    )
    return catalog.deduplicate_placements(placements)

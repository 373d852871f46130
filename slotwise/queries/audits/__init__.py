"""Data quality audits for records that curation drops or cannot match."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotwise.config import Config
from slotwise.operators import audits, catalog
from slotwise.operators.rollups import BY_ZONE
from slotwise.plans.facts import Traffic
from slotwise.queries import DEFAULT_CONFIG
from slotwise.sources.raw import read_log, read_sources


def exclusion_audit(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Count campaigns excluded by each scope rule and zones with insufficient history."""
    placements = catalog.build_campaign_placements(read_sources(spark, source), config)
    rates = Traffic.from_raw(spark, source, config, BY_ZONE).rates
    campaign_exclusions = audits.campaign_exclusions(placements, config)
    return campaign_exclusions.unionByName(audits.count_zone_exclusions(rates, config))


def catalog_link_audit(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Report null and orphaned foreign keys across the full tables, ignoring ``config``."""
    return audits.audit_foreign_keys(read_sources(spark, source))


def zone_categories(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Compare the training and serving categories of all zone names, ignoring ``config``."""
    return audits.compare_zone_categories(read_sources(spark, source))


def event_quality_audit(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Summarize log rows per upload day by rejection reason or timing (on time, late or early)."""
    return audits.audit_event_quality(read_log(spark, source), config)

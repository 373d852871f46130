"""Build the in-scope campaigns and their booked zones from the nine catalog tables.

Every catalog table grows with the business, so none has a broadcast hint: Spark chooses each
join strategy from size statistics.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, lower, struct

from slotwise.config import Config
from slotwise.functions.categories import leftmost_zone_category
from slotwise.functions.dates import format_day, days_between
from slotwise.functions.numeric import fill_null
from slotwise.operators.joins import salted_join, splittable_join
from slotwise.sources.raw import RawTables
from slotwise.sources.schemas import CURATED_SCHEMAS, column_names

# Display campaigns link to zones directly from an ad group; video campaigns link through a reel.
DISPLAY_TYPES = ("banner", "interstitial")
VIDEO_TYPES = ("video",)

_CLEANED_COLUMNS = column_names(CURATED_SCHEMAS["campaigns_cleaned"])
_PLACEMENT_COLUMNS = _CLEANED_COLUMNS[: _CLEANED_COLUMNS.index("zone_category")]
_TARGET_COLUMNS = ("planned_impression", "flight_impression_capping")
_CAMPAIGN_IDENTITY_COLUMNS = (
    "campaign_id",
    "campaign_name",
    "start_date",
    "end_date",
    "revenue_type",
    "goal_type",
)
_PLACEMENT_JOIN_KEYS = ["campaign_id", "by_reel"]


def build_display_placements(raw: RawTables, config: Config) -> DataFrame:
    """Build placements for eligible banner and interstitial campaigns. Duplicates fan out."""
    return _build_placements(raw, _get_direct_links(raw), DISPLAY_TYPES, config)


def build_video_placements(raw: RawTables, config: Config) -> DataFrame:
    """Build placements for eligible video campaigns via their reels. Duplicates fan out."""
    return _build_placements(raw, build_reel_links(raw), VIDEO_TYPES, config)


def build_campaign_placements(raw: RawTables, config: Config) -> DataFrame:
    """Build display and video placements, unioning their links first to share the joins."""
    links = _get_direct_links(raw).unionByName(build_reel_links(raw))
    return _build_placements(raw, links, DISPLAY_TYPES + VIDEO_TYPES, config)


def build_reel_links(raw: RawTables) -> DataFrame:
    """Link each ad group to the zones that play its reels, salting skewed reel keys."""
    reels = raw["video_groups"].withColumnRenamed("id", "video_group_id")
    contents = raw["video_group_contents"].join(reels, "video_group_id", "left_semi")
    links = salted_join(contents, raw["video_group_include_zones"], "video_group_id")
    return links.select("adgroup_id", "zone_id", lit(True).alias("by_reel"))


def get_eligible_campaigns(
    raw: RawTables, types: Sequence[str], config: Config
) -> DataFrame:
    """Return approved campaigns of the given types.

    Each campaign appears once per combination of non-test advertiser snapshot and settings row.
    """
    return (
        _get_approved_campaigns(raw, types)
        .join(_get_non_test_advertisers(raw, config), "advertiser_id")
        .join(raw["campaign_settings"], "campaign_id", "left")
    )


def normalize_campaigns(df: DataFrame) -> DataFrame:
    """Fill in missing targets and creative types, and lower-case revenue and goal types."""
    return _fill_targets(_normalize_types(df))


def build_scope_rules(config: Config) -> dict[str, Column]:
    """Return the predicates a normalized campaign must satisfy, keyed by exclusion reason."""
    return {
        "conversion_goal": ~col("goal_type").eqNullSafe("conversion"),
        "ended_too_early": col("end_date") >= config.earliest_campaign_end,
        "ends_too_late": col("end_date") <= config.latest_campaign_end,
    }


def exclude_campaigns(df: DataFrame, config: Config) -> DataFrame:
    """Drop campaigns that fail any rule from :func:`build_scope_rules`."""
    for predicate in build_scope_rules(config).values():
        df = df.where(predicate)
    return df


def with_plan_rates(df: DataFrame) -> DataFrame:
    """Add each campaign's duration (at least one day) and average planned daily impressions."""
    duration = days_between("start_date", "end_date", at_least=1)
    return df.withColumns(
        {
            "campaign_duration_days": duration,
            "planned_daily_impressions": col("planned_impression") / duration,
        }
    )


def filter_placements_in_scope(placements: DataFrame, config: Config) -> DataFrame:
    """Normalize the output of :func:`build_campaign_placements` and keep in-scope campaigns."""
    return exclude_campaigns(normalize_campaigns(placements), config)


def campaigns_cleaned(placements: DataFrame, config: Config) -> DataFrame:
    """Return in-scope placements with defaults filled and category, rates and zone count added.

    ``placements`` is read twice, so it should be materialized.
    """
    in_scope = filter_placements_in_scope(placements, config)
    zone_counts = in_scope.groupBy("campaign_id").agg(
        count_distinct("zone_name").alias("zones_per_campaign")
    )
    return (
        splittable_join(with_plan_rates(in_scope), zone_counts, "campaign_id")
        .withColumn("zone_category", leftmost_zone_category("zone_name"))
        .select(_CLEANED_COLUMNS)
    )


def distinct_campaigns(cleaned_campaigns: DataFrame, today: date) -> DataFrame:
    """Deduplicate the output of :func:`campaigns_cleaned` to one row per campaign.

    Keeps the highest planned impressions, breaking ties by the highest per-flight cap.
    """
    return with_campaign_rates_and_status(_get_campaign_plans(cleaned_campaigns), today)


def deduplicate_placements(cleaned_campaigns: DataFrame) -> DataFrame:
    """Return one row per campaign and non-null zone name to avoid double counting."""
    return (
        cleaned_campaigns.where(col("zone_name").isNotNull())
        .groupBy("campaign_id", "zone_name")
        .agg(
            leftmost_zone_category("zone_name").alias("zone_category"),
            count_distinct("zone_id").alias("zone_ids"),
            count("*").alias("source_rows"),
        )
    )


def build_booking_tables(cleaned_campaigns: DataFrame) -> dict[str, DataFrame]:
    """Build the ``BOOKING_SCHEMAS`` tables, which are independent of the run date."""
    return {
        "campaign_plans": _get_campaign_plans(cleaned_campaigns),
        "booked_zones": deduplicate_placements(cleaned_campaigns).select(
            "campaign_id", "zone_name"
        ),
    }


def get_booked_zone_names(raw: RawTables, config: Config) -> DataFrame:
    """Return the distinct zone names booked by each in-scope campaign, including null.

    Advertisers are semi-joined and reel link sources are deduplicated before joining, which
    avoids the fan-out seen in :func:`campaigns_cleaned`.
    """
    reel_links = build_reel_links(RawTables(lambda name: raw[name].distinct()))
    return (
        _get_booked_zones(raw, _get_direct_links(raw).unionByName(reel_links))
        .join(_get_campaigns_in_scope(raw, config), _PLACEMENT_JOIN_KEYS, "left_semi")
        .select("campaign_id", "zone_name")
        .distinct()
    )


def get_booked_campaigns(
    raw: RawTables, zone_names: DataFrame, config: Config
) -> DataFrame:
    """Return the same rows as :func:`distinct_campaigns`, computed from the raw tables.

    ``zone_names`` is the output of :func:`get_booked_zone_names`.
    """
    targets = _select_max_targets(
        _fill_targets(raw["campaign_settings"]), ["campaign_id"]
    )
    zone_counts = zone_names.groupBy("campaign_id").agg(
        count("zone_name").alias("zones_per_campaign")
    )
    campaigns = _get_campaigns_in_scope(raw, config).join(zone_counts, "campaign_id")
    plans = _fill_targets(campaigns.join(targets, "campaign_id", "left"))
    return with_campaign_rates_and_status(plans, config.today)


def with_campaign_rates_and_status(campaigns: DataFrame, today: date) -> DataFrame:
    """Add each campaign's plan rates and its active and monitored flags as of ``today``."""
    is_active = is_running_on(today)
    is_monitored = (
        is_active & (col("planned_impression") > 0) & (col("start_date") < today)
    )
    return with_plan_rates(campaigns).select(
        *_CAMPAIGN_IDENTITY_COLUMNS,
        *_TARGET_COLUMNS,
        "campaign_duration_days",
        "planned_daily_impressions",
        "zones_per_campaign",
        is_active.alias("is_active"),
        is_monitored.alias("is_monitored"),
    )


def is_running_on(day: date) -> Column:
    """Return whether ``day`` is within a campaign's date range, inclusive. Never null."""
    return fill_null(lit(day).between(col("start_date"), col("end_date")), False)


def _build_placements(
    raw: RawTables, links: DataFrame, types: Sequence[str], config: Config
) -> DataFrame:
    campaigns = get_eligible_campaigns(raw, types, config)
    return splittable_join(
        _get_booked_zones(raw, links), campaigns, _PLACEMENT_JOIN_KEYS
    ).select(_PLACEMENT_COLUMNS)


def _get_campaigns_in_scope(raw: RawTables, config: Config) -> DataFrame:
    approved = _normalize_types(
        _get_approved_campaigns(raw, DISPLAY_TYPES + VIDEO_TYPES)
    )
    advertisers = _get_non_test_advertisers(raw, config)
    return exclude_campaigns(approved, config).join(
        advertisers, "advertiser_id", "left_semi"
    )


def _get_approved_campaigns(raw: RawTables, types: Sequence[str]) -> DataFrame:
    """Return approved campaigns. Dates use ``try_cast`` as the source may store them as strings."""
    campaign_type = col("type")
    return (
        raw["campaigns"]
        .where((col("workflow_status") == "approved") & campaign_type.isin(*types))
        .withColumns(
            {
                "campaign_creation": col("created").try_cast("timestamp_ntz"),
                "start_date": col("start_date").try_cast("date"),
                "end_date": col("end_date").try_cast("date"),
                "by_reel": campaign_type.isin(*VIDEO_TYPES),
            }
        )
        .drop("created", "workflow_status")
        .withColumnsRenamed(
            {"id": "campaign_id", "name": "campaign_name", "type": "campaign_type"}
        )
    )


def _get_non_test_advertisers(raw: RawTables, config: Config) -> DataFrame:
    snapshots = raw["advertisers"].where(
        col("dt") >= format_day(config.first_advertiser_snapshot)
    )
    if config.last_advertiser_snapshot:
        snapshots = snapshots.where(
            col("dt") <= format_day(config.last_advertiser_snapshot)
        )
    return snapshots.where(col("is_test") == 0).selectExpr(
        "id AS advertiser_id", "name AS advertiser_name"
    )


def _get_direct_links(raw: RawTables) -> DataFrame:
    return raw["adgroup_include_zones"].withColumn("by_reel", lit(False))


def _get_booked_zones(raw: RawTables, links: DataFrame) -> DataFrame:
    adgroups = raw["adgroups"].withColumnRenamed("id", "adgroup_id")
    zones = raw["zones"].selectExpr(
        *(
            f"{column} AS zone_{column}"
            for column in ("id", "name", "path", "type", "status")
        ),
        "try_cast(created AS date) AS zone_created_date",
    )
    return links.join(adgroups, "adgroup_id").join(zones, "zone_id")


def _normalize_types(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "creative_type": fill_null("creative_type", "image"),
            "revenue_type": lower("revenue_type"),
            "goal_type": lower("goal_type"),
        }
    )


def _fill_targets(df: DataFrame) -> DataFrame:
    return df.fillna(0.0, subset=_TARGET_COLUMNS)


def _select_max_targets(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    max_targets = F.max(struct(*_TARGET_COLUMNS)).alias("targets")
    return df.groupBy(*keys).agg(max_targets).select(*keys, "targets.*")


def _get_campaign_plans(cleaned_campaigns: DataFrame) -> DataFrame:
    return _select_max_targets(
        cleaned_campaigns, [*_CAMPAIGN_IDENTITY_COLUMNS, "zones_per_campaign"]
    )

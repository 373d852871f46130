"""Data quality audits explaining which records curation drops or cannot match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from slotwise.config import Config
from slotwise.functions.categories import (
    highest_priority_zone_category,
    leftmost_zone_category,
)
from slotwise.functions.dates import event_date, extract_event_day
from slotwise.functions.numeric import fill_null
from slotwise.operators.catalog import normalize_campaigns, build_scope_rules
from slotwise.operators.events import invalid_date_reason, is_impression, is_in_period
from slotwise.operators.joins import union_all
from slotwise.operators.rollups import sums
from slotwise.sources.raw import RawTables
from slotwise.sources.tables import create_literal_df

# The table each foreign key references, and the foreign key columns of each table.
FOREIGN_KEY_TARGETS = {
    "advertiser_id": "advertisers",
    "campaign_id": "campaigns",
    "zone_id": "zones",
    "adgroup_id": "adgroups",
    "video_group_id": "video_groups",
}
FOREIGN_KEY_COLUMNS = {
    "campaigns": ("advertiser_id",),
    "campaign_settings": ("campaign_id",),
    "adgroups": ("campaign_id",),
    "ad_events": ("campaign_id", "zone_id"),
    "adgroup_include_zones": ("adgroup_id", "zone_id"),
    "video_group_contents": ("adgroup_id", "video_group_id"),
    "video_group_include_zones": ("video_group_id", "zone_id"),
}


def campaign_exclusions(placements: DataFrame, config: Config) -> DataFrame:
    """Count the campaigns each scope rule excludes, among those that passed the earlier rules."""
    campaigns = normalize_campaigns(placements).select(
        "campaign_id", "goal_type", "end_date"
    )
    steps, in_scope = [], lit(True)
    for step, (rule, predicate) in enumerate(
        build_scope_rules(config).items(), start=1
    ):
        steps.append(_build_audit_step(step, rule, in_scope, in_scope & predicate))
        in_scope &= predicate
    return (
        campaigns.distinct().agg(array(*steps).alias("steps")).select(inline("steps"))
    )


def count_zone_exclusions(rates: DataFrame, config: Config) -> DataFrame:
    """Count zone names with too little training history, as the step after the scope rules."""
    day_counts = (
        rates.where(col("zone_name").isNotNull())
        .groupBy("zone_name")
        .agg(count_distinct("event_date").alias("days"))
    )
    has_min_history = col("days") >= config.min_training_days
    step = _build_audit_step(
        len(build_scope_rules(config)) + 1,
        "short_zone_history",
        lit(True),
        has_min_history,
    )
    return day_counts.agg(step.alias("audit")).select("audit.*")


def audit_foreign_keys(raw: RawTables) -> DataFrame:
    """Count null and orphaned references for each foreign key column.

    Each table is scanned once and aggregated to one row per distinct ID before the lookup join.
    """
    reference_counts = union_all(
        _count_id_references(raw[table], table) for table in FOREIGN_KEY_COLUMNS
    )
    ids = union_all(
        raw[table].select(lit(table).alias("target"), "id")
        for table in FOREIGN_KEY_TARGETS.values()
    )
    known_ids = ids.distinct().withColumn("is_known", lit(True))
    is_null = col("id").isNull()
    is_orphan = ~is_null & col("is_known").isNull()
    # Foreign keys of empty tables are still reported, with zero counts.
    names = [
        [f"{table}.{column}"]
        for table, columns in FOREIGN_KEY_COLUMNS.items()
        for column in columns
    ]
    all_foreign_keys = create_literal_df(
        reference_counts.sparkSession, names, "link string"
    )

    def count_rows_where(condition: Column) -> Column:
        return fill_null(F.sum(when(condition, col("count"))), 0)

    return (
        reference_counts.join(known_ids, ["target", "id"], "left")
        .unionByName(all_foreign_keys, allowMissingColumns=True)
        .groupBy("link")
        .agg(
            count_rows_where(lit(True)).alias("total_rows"),
            count_rows_where(is_null).alias("null_rows"),
            count_rows_where(is_orphan).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_ids"),
        )
    )


def audit_event_quality(events: DataFrame, config: Config) -> DataFrame:
    """Count all events by upload day and outcome (rejection reason or timeliness).

    Events are pre-aggregated by the few values that determine the outcome, so dates are parsed
    once per group.
    """
    event_counts = events.groupBy(
        "dt",
        extract_event_day("event_timestamp").alias("event_day"),
        col("advertiser_is_test").eqNullSafe(0).alias("is_real"),
        col("icao_airline").eqNullSafe(config.carrier).alias("is_carrier"),
    ).agg(*event_count_aggregates())
    event_day = col("event_day")
    upload_day = col("dt")
    outcome = coalesce(
        when(~is_in_period(config), "outside_period")
        .when(~col("is_real"), "test_traffic")
        .when(~col("is_carrier"), "other_carrier"),
        invalid_date_reason(event_date(event_day), config),
        when(event_day < upload_day, "late")
        .when(event_day > upload_day, "ahead")
        .otherwise("on_time"),
    )
    return event_counts.groupBy("dt", outcome.alias("outcome")).agg(
        *sums(["event_count", "impressions"])
    )


def event_count_aggregates() -> list[Column]:
    """Return aggregate expressions for the event count and impression count."""
    return [
        count("*").alias("event_count"),
        count_if(is_impression()).alias("impressions"),
    ]


def compare_zone_categories(raw: RawTables) -> DataFrame:
    """Compare each zone name's training and serving categories and flag mismatches."""
    event_zone_names = raw["ad_events"].select("zone_name")
    zone_names = event_zone_names.union(raw["zones"].select("name")).dropna().distinct()
    return zone_names.withColumns(
        {
            "training_category": leftmost_zone_category("zone_name"),
            "serving_category": highest_priority_zone_category("zone_name"),
        }
    ).withColumn("differs", col("training_category") != col("serving_category"))


def _build_audit_step(step: int, rule: str, before: Column, after: Column) -> Column:
    return struct(
        lit(step).alias("step"),
        lit(rule).alias("rule"),
        count_if(before).alias("count_before"),
        count_if(after).alias("count_after"),
        (count_if(before) - count_if(after)).alias("dropped"),
    )


def _count_id_references(df: DataFrame, table: str) -> DataFrame:
    columns = FOREIGN_KEY_COLUMNS[table]
    position = col("position")
    return (
        df.select(posexplode(array(*columns)).alias("position", "id"))
        .groupBy("position", "id")
        .count()
        .select(
            lit([f"{table}.{column}" for column in columns])[position].alias("link"),
            lit([FOREIGN_KEY_TARGETS[column] for column in columns])[position].alias(
                "target"
            ),
            "id",
            "count",
        )
    )

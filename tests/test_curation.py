"""Tests for catalog cleaning, event log rollups and the curation job that writes both."""

from __future__ import annotations

import csv
import math
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from slotwise.operators import fleet
from slotwise.operators.catalog import build_display_placements, build_reel_links
from slotwise.operators.labels import label_completed_campaigns
from slotwise.plans.curate import curate, export_csv, read_validated_csv
from slotwise.plans.facts import Facts
from slotwise.queries import catalog, traffic
from slotwise.sources.raw import RawTables, read_sources
from slotwise.sources.schemas import CURATED_SCHEMAS
from slotwise.sources.tables import TableFolder
from tests.building import (
    CONFIG,
    TODAY,
    index_by_key,
    make_campaign,
    day,
    make_event,
    make_df,
    make_simple_catalog,
    write_source,
)
from tests.comparing import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.odd_tables import EDGE_CASE_TEXTS, MALFORMED_TIMESTAMPS


@pytest.fixture(scope="module")
def curated(spark, odd_source, tmp_path_factory) -> str:
    curated_dir = str(tmp_path_factory.mktemp("curated"))
    curate(spark, odd_source, curated_dir, CONFIG)
    return curated_dir


def test_campaign_scope_filters_at_boundary_values(spark, tmp_path):
    campaigns = [
        make_campaign(1, goal_type=None),
        make_campaign(2, end_date=date(2027, 1, 1)),
        make_campaign(3, end_date=date(2024, 1, 1)),
        make_campaign(4, goal_type=" conversion"),
        make_campaign(5, goal_type="CONVERSION"),
        make_campaign(6, end_date=None),
        make_campaign(7, end_date=date(2027, 1, 2)),
        make_campaign(8, end_date=date(2023, 12, 31)),
        make_campaign(9, type="video"),
    ]
    source = write_source(tmp_path, **make_simple_catalog(campaigns))
    assert set(
        index_by_key(catalog.campaigns_cleaned(spark, source), "campaign_id")
    ) == {1, 2, 3, 4}


def test_campaign_uses_largest_plan_and_is_monitored_from_second_day(spark, tmp_path):
    campaigns = [
        make_campaign(1),
        make_campaign(2, start_date=TODAY, end_date=TODAY),
        make_campaign(3),
    ]
    plans = [
        (1, 100.0, 9.0),
        (1, 200.0, 1.0),
        (1, 200.0, 2.0),
        (1, math.nan, 5.0),
        (2, 50.0, None),
    ]
    source = write_source(tmp_path, **make_simple_catalog(campaigns, plans))
    result_df = catalog.distinct_campaigns(spark, source).select(
        "campaign_id",
        "flight_impression_capping",
        "planned_daily_impressions",
        "is_active",
        "is_monitored",
    )
    expected = [
        (1, 2.0, 10.0, True, True),
        (2, 0.0, 50.0, True, False),
        (3, 0.0, 0.0, True, False),
    ]
    assert_same_rows(result_df.collect(), expected)


def test_malformed_timestamps_are_excluded_from_daily_tables_but_counted_in_totals(
    spark, tmp_path
):
    late_event = make_event(day(-9), dt="20250501")
    malformed_events = [
        make_event(event_timestamp=text) for text in MALFORMED_TIMESTAMPS
    ]
    source = write_source(
        tmp_path, ad_events=[late_event, late_event, *malformed_events]
    )
    (zone_day,) = traffic.zone_daily(spark, source).collect()
    assert (zone_day.event_date, zone_day.total_impression_cnt) == (day(-9), 2)
    (totals,) = traffic.campaign_totals(spark, source).collect()
    assert totals.total_served_impressions == len(malformed_events) + 2


def test_labels_and_delivery_percentages(spark):
    cases = [
        (1095715, 1153846.0, 1, 94.96),
        (25085819, 750000.0, 0, 3344.78),
        (718, 1000000.0, 1, 0.07),
        (500, 500.0, 0, 100.0),
    ]
    served_df = make_df(
        spark,
        "campaign_id bigint, total_served_impressions bigint",
        [(campaign_id, case[0]) for campaign_id, case in enumerate(cases)],
    )
    campaigns_df = make_df(
        spark,
        CURATED_SCHEMAS["campaigns_cleaned"],
        [
            {
                "campaign_id": campaign_id,
                "planned_impression": case[1],
                "end_date": TODAY,
            }
            for campaign_id, case in enumerate(cases)
        ],
    )
    labelled_df = label_completed_campaigns(served_df, campaigns_df, TODAY).select(
        "total_served_impressions", "planned_impression", "label", "delivery_pct"
    )
    assert_same_rows(labelled_df.collect(), cases)
    assert label_completed_campaigns(served_df, campaigns_df, day(-1)).isEmpty()


@pytest.mark.parametrize(
    ("recent", "trend", "level", "message"),
    [
        (84, "DOWN", "ALERT", "FLEET ALERT: Impressions dropped 16% vs average"),
        (85, "DOWN", "WARNING", "FLEET WARNING: Impressions down 15% vs average"),
        (95, "STABLE", "OK", None),
        (105, "STABLE", "OK", None),
        (106, "UP", "OK", None),
    ],
)
def test_fleet_trend_and_alert_against_an_average_of_100(
    spark, recent, trend, level, message
):
    rows = [
        {
            "icao_airline": "AAA",
            "event_date": day(-days_ago),
            "total_impression_cnt": impressions,
        }
        for days_ago, impressions in enumerate([recent] * 7 + [200 - recent] * 7)
    ]
    fleet_daily_df = make_df(spark, CURATED_SCHEMAS["fleet_daily"], rows)
    metrics_df = fleet.fleet_metrics(fleet_daily_df, CONFIG.thresholds)
    (alert,) = fleet.fleet_alert(fleet_daily_df, metrics_df, CONFIG).collect()
    assert (metrics_df.first().trend, alert.level, alert.message) == (
        trend,
        level,
        message,
    )


@pytest.mark.parametrize("name", CURATED_SCHEMAS)
def test_curated_table_matches_reference_sql(spark, odd_source, curated, name):
    assert_matches_sql(TableFolder(spark, curated).read(name), odd_source, name)


def test_curation_reports_exclusions_per_rule(spark, odd_source, curated):
    audit_rows = fetch_sql_rows(odd_source, "exclusion_audit")
    expected = [tuple(row.values()) for row in audit_rows if row["step"] < 4]
    assert_same_rows(
        TableFolder(spark, curated).read("campaign_exclusions").collect(), expected
    )


def test_facts_from_curated_tables_match_reference_sql(spark, odd_source, curated):
    facts = Facts.from_curated(TableFolder(spark, curated), CONFIG)
    assert_matches_sql(facts.campaigns, odd_source, "distinct_campaigns")
    assert_matches_sql(facts.capacity_features(), odd_source, "capacity_features")
    features_df = facts.completion_features(facts.traffic.baseline_holdout())
    assert_matches_sql(features_df, odd_source, "completion_features")


def test_facts_load_from_curated_tables_without_stored_bookings(
    spark, odd_source, curated, tmp_path
):
    full_folder = TableFolder(spark, curated)
    minimal_folder = TableFolder(spark, str(tmp_path))
    minimal_folder.write_all({name: full_folder.read(name) for name in CURATED_SCHEMAS})
    facts = Facts.from_curated(minimal_folder, CONFIG)
    assert_matches_sql(facts.campaigns, odd_source, "distinct_campaigns")
    assert_matches_sql(facts.zone_demand(), odd_source, "zone_demand")


def test_skewed_reel_is_distributed_across_partitions(spark, sql_settings, tmp_path):
    sql_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    contents = [(adgroup, 1) for adgroup in range(16_000)] + [(0, 1), (0, 2)]
    zones = [(1, 1), (1, 2), (1, 2), (2, 3)]
    reel_tables = {"video_group_contents": contents, "video_group_include_zones": zones}
    raw_tables = read_sources(
        spark, write_source(tmp_path, video_groups=[(1,), (2,)], **reel_tables)
    )
    links = (
        build_reel_links(raw_tables)
        .select("adgroup_id", "zone_id", spark_partition_id())
        .collect()
    )
    assert Counter(row[:2] for row in links) == Counter(
        (adgroup, zone)
        for adgroup, reel in contents
        for zone_reel, zone in zones
        if reel == zone_reel
    )
    assert max(Counter(row[2] for row in links).values()) < len(links) / 2


def test_hot_advertiser_and_campaign_keys_use_skew_join(spark, sql_settings, tmp_path):
    sql_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    count = 12_000
    campaigns = [
        make_campaign(n, advertiser_id=n if n % 3 else 0) for n in range(count)
    ]
    tables = make_simple_catalog(campaigns, [(n, 1.0, None) for n in range(count)]) | {
        "advertisers": [(n, "Advertiser", 0, "20250101") for n in range(count)],
        "zones": [{"id": n, "name": f"Home_{n}"} for n in range(count)],
        "adgroup_include_zones": [(n if n % 3 else 1, n) for n in range(count)],
    }
    raw_tables = read_sources(spark, write_source(tmp_path, **tables))
    placements_df = build_display_placements(
        RawTables(lambda name: raw_tables[name].repartition(8)), CONFIG
    )
    assert len(placements_df.collect()) == count
    plan = placements_df._jdf.queryExecution().executedPlan().toString()
    assert "(skew=true) [advertiser_id" in plan and "(skew=true) [campaign_id" in plan


def test_rerun_overwrites_output_even_with_empty_input(
    spark, odd_source, empty_source, tmp_path
):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("not a table")
    curate(spark, odd_source, str(tmp_path), CONFIG)
    tables = curate(spark, empty_source, str(tmp_path), CONFIG)
    for name, df in tables.items():
        assert_matches_sql(df, empty_source, name)
    assert unrelated_file.exists()


def test_csv_round_trip_preserves_values_in_non_utc_time_zone(
    spark, sql_settings, curated, tmp_path
):
    sql_settings({"spark.sql.session.timeZone": "America/Los_Angeles"})
    for name, reloaded_df in export_csv(spark, curated, str(tmp_path)).items():
        original_df = TableFolder(spark, curated).read(name).replace("", None)
        assert reloaded_df.dtypes == original_df.dtypes
        assert_same_rows(reloaded_df.collect(), original_df.collect())


def test_csv_files_are_readable_by_other_tools(spark, tmp_path):
    df = make_df(spark, "id int, name string", enumerate(EDGE_CASE_TEXTS))
    TableFolder(spark, str(tmp_path), "csv").write("names", df)
    names = {}
    for path in Path(tmp_path, "names").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            names |= {
                int(row["id"]): row["name"]
                for row in csv.DictReader(csv_file, strict=True)
            }
    assert names == {row_id: text or "" for row_id, text in enumerate(EDGE_CASE_TEXTS)}


def test_rejects_csv_with_wrong_header_or_row_count(spark, curated, tmp_path):
    folder = TableFolder(spark, str(tmp_path), "csv")
    metrics_df = TableFolder(spark, curated).read("fleet_metrics")
    folder.write("fleet_metrics", metrics_df)
    with pytest.raises(ValueError, match="1 rows, not 2"):
        read_validated_csv(folder, "fleet_metrics", 2)
    folder.write("fleet_metrics", metrics_df.withColumnRenamed("ctr", "clicks"))
    with pytest.raises(ValueError, match="header"):
        read_validated_csv(folder, "fleet_metrics", 1)

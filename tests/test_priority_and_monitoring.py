"""Tests for priority scores, pacing and severity, using worked examples and boundary values."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from slotwise.operators import catalog, monitoring, pacing, priority, supply
from slotwise.queries.monitoring import pacing_history
from slotwise.sources.schemas import CURATED_SCHEMAS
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

# Each example pairs the inputs (revenue type, planned, delivered, duration, days elapsed)
# with the expected (pacing ratio, needed daily, pacing gap, time urgency, score).
WORKED_EXAMPLES = [
    (("paid", 2051282, 0, 27, 15), (0.0, 170940, 20.0, 20.0, 100.0)),
    (("paid", 2600654, 320443, 30, 11), (0.336, 120011, 13.28, 18.97, 92.25)),
    (("paid", 2051282, 456271, 27, 15), (0.4004, 132918, 11.99, 20.0, 91.99)),
    (("paid", 693551, 174275, 75, 11), (1.7133, 8114, 0.0, 12.0, 72.0)),
    (("paid", 5625000, 23435510, 290, 57), (21.197, 0, 0.0, 6.1, 66.1)),
    (("paid", 11944008, 11934972, 305, 72), (4.2329, 39, 0.0, 5.95, 65.95)),
    (("partner", 9166667, 42876214, 360, 341), (4.938, 0, 0.0, 5.48, 58.81)),
]


def make_live_campaigns(spark, cases, available=1e9, goal="consideration"):
    """Return the campaigns (with daily supply) and pacing DataFrames; IDs index into ``cases``."""
    rows = [
        {
            "campaign_id": campaign_id,
            "revenue_type": revenue_type,
            "goal_type": goal,
            "planned_impression": float(planned),
            "start_date": day(-elapsed),
            "end_date": day(duration - elapsed),
        }
        for campaign_id, (revenue_type, planned, _, duration, elapsed) in enumerate(
            cases
        )
    ]
    cleaned_df = make_df(spark, CURATED_SCHEMAS["campaigns_cleaned"], rows)
    campaigns = catalog.distinct_campaigns(cleaned_df, TODAY).withColumn(
        "available_daily", lit(available)
    )
    delivery_rows = [(campaign_id, case[2]) for campaign_id, case in enumerate(cases)]
    delivery_df = make_df(
        spark, "campaign_id bigint, served_impressions bigint", delivery_rows
    )
    return campaigns, pacing.campaign_pacing(campaigns, delivery_df, CONFIG)


def scores(campaigns, pacing_df=None):
    scored_df = priority.compute_priority_scores(
        campaigns, campaigns, CONFIG.scoring, pacing_df
    )
    return index_by_key(priority.with_queue_position(scored_df), "campaign_id")


def test_pacing_and_priority_match_worked_examples(spark):
    campaigns, pacing_df = make_live_campaigns(
        spark, [inputs for inputs, _ in WORKED_EXAMPLES]
    )
    catch_up_by_id = index_by_key(
        monitoring.with_catch_up(pacing_df, TODAY), "campaign_id"
    )
    scores_by_id = scores(campaigns, pacing_df)
    for campaign_id, (_, expected) in enumerate(WORKED_EXAMPLES):
        catch_up = catch_up_by_id[campaign_id]
        score = scores_by_id[campaign_id]
        assert (
            round(catch_up.pacing_ratio, 4),
            round(catch_up.needed_daily),
        ) == expected[:2]
        assert (score.pacing_gap, score.time_urgency, score.priority_score) == expected[
            2:
        ]
        assert score.queue_position == campaign_id + 1


def test_score_components_are_summed_before_rounding(spark):
    campaigns, _ = make_live_campaigns(
        spark, [("paid", 0, 0, 27, 1), ("partner", 0, 0, 92, 1)]
    )
    row = scores(campaigns)[1]
    assert (row.time_urgency, row.contract_weight, row.priority_score) == (
        10.83,
        13.33,
        64.17,
    )


def test_house_campaigns_and_low_supply_zones_score_lower(spark):
    cases = [(None, 2700, 0, 27, 1), ("house", 0, 0, 30, 1)]
    scores_by_id = scores(
        make_live_campaigns(spark, cases, available=50.0, goal="awareness")[0]
    )
    assert scores_by_id[0].zone_fit == 5
    assert scores_by_id[1][5:11] == (0, 18.97, 20, 6.67, 16.67, 62.31)


def test_on_track_pacing_bounds_are_inclusive(spark):
    cases = [("paid", 200, delivered, 20, 10) for delivered in (89, 90, 110, 111)]
    rows = make_live_campaigns(spark, cases)[1].orderBy("campaign_id").collect()
    assert [row.status for row in rows] == [
        "Under-Pacing",
        "On-Track",
        "On-Track",
        "Over-Pacing",
    ]


def test_fully_delivered_campaign_needs_no_capacity(spark):
    cases = [("paid", 200, 200, 20, 10), ("paid", 200, 199, 20, 20)]
    _, pacing_df = make_live_campaigns(spark, cases, available=0.0)
    rows = monitoring.with_catch_up(pacing_df, TODAY).orderBy("campaign_id").collect()
    assert [(row.needed_daily, row.feasibility) for row in rows] == [
        (0, "OK"),
        (1, "At Risk"),
    ]


def test_severity_follows_thresholds_and_only_critical_and_warning_alert(spark):
    schema = "campaign_id int, campaign_name string, pacing_ratio double, avg_zone_zpr double"
    rows = [
        (campaign_id, None, 2 * pi, 0.5)
        for campaign_id, pi in enumerate([0.49999, 0.5, 0.8, 1.0])
    ]
    severity_df = monitoring.with_severity(
        make_df(spark, schema, rows), CONFIG.thresholds
    )
    assert [row.severity for row in severity_df.collect()] == [
        "CRITICAL",
        "WARNING",
        "WATCH",
        "OK",
    ]
    alerts = monitoring.build_campaign_alerts(severity_df).collect()
    assert [(row.severity, row.pi) for row in alerts] == [
        ("CRITICAL", 0.5),
        ("WARNING", 0.5),
    ]


def test_zone_performance_spans_eight_dates_with_separate_defaults_for_missing_capacity(
    spark,
):
    delivery_rows = [("busy", day(-days_ago), 70) for days_ago in range(9)] + [
        ("unknown", TODAY, 7)
    ]
    delivery_df = make_df(
        spark,
        "zone_name string, event_date date, served_impressions bigint",
        delivery_rows,
    )
    capacity_df = make_df(
        spark, "zone_name string, daily_capacity double", [("busy", 100), ("idle", 5)]
    )
    outlook = supply.build_zone_outlook(delivery_df, capacity_df, TODAY).collect()
    assert {
        row.zone_name: (row.allocation_zpr, row.monitoring_zpr) for row in outlook
    } == {
        "busy": pytest.approx((0.8, 0.8)),
        "unknown": (0, 1),
        "idle": (1, 1),
    }


def test_pacing_history_counts_late_arriving_events_from_upload_date(spark, tmp_path):
    tables = make_simple_catalog(
        [make_campaign(1, start_date=day(-4), end_date=day(6))], [(1, 10.0, None)]
    )
    source = write_source(
        tmp_path, ad_events=[make_event(day(-4), dt="20250430")] * 4, **tables
    )
    rows = pacing_history(spark, source).orderBy("as_of").collect()
    assert [(row.delivered, row.status, row.days_in_status) for row in rows] == [
        (0, "Under-Pacing", 1),
        (0, "Under-Pacing", 2),
        (4, "Over-Pacing", 1),
        (4, "On-Track", 1),
    ]

"""Tests for reports and features, using small raw tables and hand-calculated expected values."""

from __future__ import annotations

import math

import pytest

from slotwise.functions.dates import format_day
from slotwise.operators import drift
from slotwise.queries import audits, capacity, completion, monitoring, traffic
from tests.building import (
    index_by_key,
    make_campaign,
    day,
    make_event,
    make_df,
    make_simple_catalog,
    write_source,
)
from tests.comparing import assert_same_rows


def make_scheduled_campaign(
    campaign_id: int, start_offset: int, end_offset: int
) -> dict:
    return make_campaign(
        campaign_id, start_date=day(start_offset), end_date=day(end_offset)
    )


@pytest.fixture(scope="module")
def two_months(tmp_path_factory) -> str:
    """Write a source with six finished and seven active campaigns, planned at one impression per day."""
    finished = [
        *(make_scheduled_campaign(cid, -20, -10) for cid in (1, 2, 3, 4, 6)),
        make_scheduled_campaign(5, -20, -20),
    ]
    delivered = {11: 6, 12: 1, 13: 1, 14: 0, 15: 5, 16: 9, 17: 4}
    active = [
        make_campaign(cid, revenue_type="house" if cid == 12 else "paid")
        for cid in delivered
    ]
    plans = [
        *((cid, 10.0, None) for cid in range(1, 7)),
        *((cid, 20.0, None) for cid in delivered),
    ]
    tables = make_simple_catalog(finished + active, plans)
    tables["zones"].append({"id": 2, "name": "Map_2"})
    tables["adgroup_include_zones"] = [
        (adgroup_id, 2 if adgroup_id == 6 else 1)
        for adgroup_id, _ in tables["adgroups"]
    ]
    events = [
        *[make_event(day(-20), campaign_id=1)] * 3,
        *[make_event(day(-20), campaign_id=2)] * 9,
        *[make_event(day(-20), campaign_id=3, dt=format_day(day(-17)))] * 12,
        *[make_event(day(-20), campaign_id=4)] * 10,
        make_event(day(-20), campaign_id=5),
        *(
            make_event(day(offset), campaign_id=6, zone_id=2, zone_name="Map_2")
            for offset in range(-20, -12)
        ),
        *(
            make_event(campaign_id=cid)
            for cid, count in delivered.items()
            for _ in range(count)
        ),
    ]
    return write_source(
        tmp_path_factory.mktemp("two-months"), ad_events=events, **tables
    )


def test_alert_backtest_evaluates_alerts_against_final_delivery(spark, two_months):
    expected = [
        # Three impressions trigger a warning from day 4 (including at exactly 0.5) and a critical alert from day 7.
        (1, 1, 30.0, 10, 7, 4, day(-16), 6, "caught"),
        (2, 1, 90.0, 10, 0, 0, None, None, "overlooked"),
        # Fully delivered on the first day, but the events were uploaded three days late.
        (3, 0, 120.0, 10, 2, 2, day(-19), 9, "false_alarm"),
        (4, 0, 100.0, 10, 0, 0, None, None, "quiet"),
        (5, 1, 10.0, 0, 0, 0, None, None, "unmonitored"),
        # The campaign's zone stops reporting events, so the last two pacing indices are 8/9 * 6/7 and 8/10 * 5/7.
        (6, 1, 80.0, 10, 2, 0, day(-11), 1, "caught"),
    ]
    assert_same_rows(monitoring.alert_backtest(spark, two_months).collect(), expected)


def test_daily_digest_lists_top_five_priorities_and_alerts(spark, two_months):
    # Urgency, contract and goal contribute 60 points, and each impression of shortfall adds 2. Campaign
    # 12 loses 13.33 as a house campaign, but ranks above 13 in alerts because ID breaks pacing index ties.
    priorities = [(14, 80.0), (13, 78.0), (17, 72.0), (15, 70.0), (11, 68.0)]
    alerts = [(14, 0.0), (12, 0.1), (13, 0.1), (17, 0.4), (15, 0.5)]
    expected = [
        ("priority", rank, cid, f"Campaign {cid}", score, None)
        for rank, (cid, score) in enumerate(priorities, start=1)
    ] + [
        (
            "alert",
            rank,
            cid,
            f"Campaign {cid}",
            pacing_index,
            "CRITICAL" if rank < 5 else "WARNING",
        )
        for rank, (cid, pacing_index) in enumerate(alerts, start=1)
    ]
    assert_same_rows(monitoring.daily_digest(spark, two_months).collect(), expected)


def test_feature_drift_compares_snapshots_with_active_campaigns(spark, two_months):
    rows = index_by_key(monitoring.feature_drift(spark, two_months), "model", "feature")
    assert len(rows) == 21
    # Five campaigns have all nine snapshots (0.1 to 0.9), four on each side of the active campaigns' 0.5.
    assert rows["completion", "fraction_elapsed"][2:] == pytest.approx(
        (45, 7, 0.5, 0.5, 4 / 9, 0)
    )
    # One zone, last seen 14 days before the target, has the 7 days of history needed for serving; none has 30.
    assert rows["capacity", "days_since_last"][2:] == (0, 1, None, 14, None, None)


def test_feature_drift_computes_ks_statistic(spark):
    train_df = make_df(spark, "x double", [(1.0,), (2.0,), (2.0,), (3.0,)])
    serving_df = make_df(
        spark, "x double", [(2.0000001,), (3.0000001,), (2.9999998,), (4.0,), (9.0,)]
    )
    row = drift.compute_feature_drift(
        {"model": drift.ModelInputs(["x"], train_df, serving_df)}
    ).first()
    # The empirical CDFs at 2 are 3/4 (train) and 1/5 (serving). After rounding, only 4 and 9 are out of range.
    assert row[2:] == pytest.approx((4, 5, 2.0, 4.2, 0.55, 0.4))


def test_snapshot_counts_fleet_once_per_campaign_day(spark, tmp_path):
    events = [
        make_event(day(-12)),
        make_event(day(-12), zone_id=2, zone_name="Map_2"),
        make_event(day(-12), campaign_id=2, tail_number="T2"),
        make_event(day(-7), event_type="c"),
        make_event(day(-5), campaign_id=2),
        *[make_event(day(-3), tail_number=None)] * 3,
    ]
    tables = make_simple_catalog(
        [make_scheduled_campaign(1, -10, 0)], [(1, 10.0, None)]
    )
    source = write_source(tmp_path, ad_events=events, **tables)
    cumulative_metrics = [(2, 2, 1.0)] * 2 + [(2, 3, 2 / 3)] * 4 + [(5, 3, 5 / 3)] * 3
    assert_same_rows(
        completion.snapshot_per_flight(spark, source).collect(),
        [
            (1, decile / 10, day(decile - 10), *metrics)
            for decile, metrics in enumerate(cumulative_metrics, start=1)
        ],
    )


def test_snapshot_averages_holdout_ratios_up_to_snapshot_date(spark, tmp_path):
    # Of 37 days, the first 7 are warm-up and the last 6 are the holdout. A spike of 8 doubles later forecasts.
    events = [make_event(day(offset)) for offset in range(-36, 1)] + [
        make_event(day(-3))
    ] * 7
    tables = make_simple_catalog(
        [make_scheduled_campaign(1, -10, 0)], [(1, 10.0, None)]
    )
    source = write_source(tmp_path, ad_events=events, **tables)
    cumulative_metrics = [(0, None)] * 4 + [
        (1, 1.0),
        (2, 1.0),
        (3, 10 / 3),
        (4, 10.5 / 4),
        (5, 11 / 5),
    ]
    assert_same_rows(
        completion.snapshot_zpr(spark, source).collect(),
        [
            (1, decile / 10, day(decile - 10), *metrics)
            for decile, metrics in enumerate(cumulative_metrics, start=1)
        ],
    )


def test_daily_demand_divides_remaining_impressions_by_remaining_days(spark, tmp_path):
    events = [
        make_event(day(-6)),
        make_event(day(-4)),
        make_event(day(-1), campaign_id=2),
        *[make_event()] * 12,
    ]
    campaigns = [
        make_scheduled_campaign(1, -4, 0),
        make_scheduled_campaign(2, -1, 3),
        make_scheduled_campaign(3, 0, -4),
    ]
    tables = make_simple_catalog(campaigns, [(1, 10.0, None), (3, 10.0, None)])
    source = write_source(tmp_path, ad_events=events, **tables)
    expected = [
        (1, day(-4), 2, 4, 2.0),
        (1, day(-1), 2, 1, 8.0),
        (1, day(0), 14, 1, 0.0),
        (2, day(-1), 1, 4, 0.0),
        (2, day(0), 1, 3, 0.0),
    ]
    assert_same_rows(capacity.campaign_daily_demand(spark, source).collect(), expected)


def test_event_quality_audit_assigns_first_matching_outcome(spark, tmp_path):
    events = [
        make_event(day(1), advertiser_is_test=1),
        make_event(advertiser_is_test=None, icao_airline="BBB"),
        make_event(icao_airline="aaa", event_timestamp=None),
        *(
            make_event(event_timestamp=timestamp)
            for timestamp in (None, "20250230", "2025-05-01", "00000101")
        ),
        make_event(event_timestamp="19700101000000"),
        make_event(event_timestamp="20250430", event_type="I"),
        make_event(event_timestamp="20250502x"),
        *[make_event(), make_event(), make_event(event_type=None)],
    ]
    expected = [
        ("20250502", "outside_period", 1, 1),
        ("20250501", "test_traffic", 1, 1),
        ("20250501", "other_carrier", 1, 1),
        ("20250501", "bad_date", 4, 4),
        ("20250501", "date_out_of_range", 1, 1),
        ("20250501", "late", 1, 0),
        ("20250501", "ahead", 1, 1),
        ("20250501", "on_time", 3, 2),
    ]
    source = write_source(tmp_path, ad_events=events)
    assert_same_rows(audits.event_quality_audit(spark, source).collect(), expected)


def test_booking_reconciliation_classifies_delivered_idle_and_unbooked(spark, tmp_path):
    events = [
        *(make_event(day(offset)) for offset in (-6, -5, -2, -1, 0)),
        make_event(day(-3), zone_name="Home_old"),
        make_event(zone_name=None),
        make_event(campaign_id=2, event_type="c"),
        make_event(day(-30), campaign_id=3),
        make_event(campaign_id=99),
    ]
    tables = make_simple_catalog(
        [
            make_scheduled_campaign(1, -5, -2),
            make_campaign(2),
            make_campaign(3, start_date=None),
        ]
    )
    source = write_source(tmp_path, ad_events=events, **tables)
    expected = [
        (1, "Home_1", 5, 1, 2, "delivered"),
        (1, "Home_old", 1, 0, 0, "unbooked"),
        (2, "Home_1", 0, 0, 0, "idle"),
        (3, "Home_1", 1, 0, 0, "delivered"),
    ]
    assert_same_rows(traffic.booking_reconciliation(spark, source).collect(), expected)


def test_flight_cap_applies_per_aircraft_per_day(spark, tmp_path):
    events = [
        *[make_event()] * 5,
        *[make_event(day(-1))] * 3,
        *[make_event(tail_number="t1")] * 2,
        *[
            make_event(tail_number=None),
            make_event(event_type="c"),
            make_event(campaign_id=3),
        ]
        * 9,
        *[make_event(campaign_id=4)] * 2,
    ]
    caps = [(1, None, 2.5), (2, None, 1.0), (3, None, 0.0), (4, None, 2.0)]
    tables = make_simple_catalog([make_campaign(cid) for cid, *_ in caps], caps)
    source = write_source(tmp_path, ad_events=events, **tables)
    expected = [(1, 2.5, 3, 5, 2, 3.0), (2, 1.0, 0, 0, 0, 0.0), (4, 2.0, 1, 2, 0, 0.0)]
    assert_same_rows(traffic.flight_cap_breaches(spark, source).collect(), expected)


def test_fleet_metrics_and_trend_are_computed_per_carrier(spark, tmp_path):
    video_fields = {"icao_airline": "aaa", "campaign_type": "video"}
    watch_types = ["COMPLETED", "COMPLETED", "COMPLETED", "SKIPPED"]
    events = [
        *[make_event(day(-7))] * 9,
        *(make_event(day(-offset)) for offset in range(7)),
        *[make_event(event_type="c")] * 4,
        *[make_event(**video_fields), make_event(day(-40), **video_fields)] * 3,
        *(
            make_event(event_type="w", watch_event_type=watch_type, **video_fields)
            for watch_type in watch_types
        ),
        make_event(icao_airline=None),
    ]
    expected = [
        ("AAA", 2.0, math.sqrt(8), 0.25, 0.0, 0.5, "DOWN", 16, 4, 8),
        ("aaa", 3.0, 0.0, 0.0, 0.75, 1.0, "STABLE", 6, 0, 2),
    ]
    source = write_source(tmp_path, ad_events=events)
    assert_same_rows(traffic.carrier_fleet_metrics(spark, source).collect(), expected)

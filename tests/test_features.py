"""Tests for model features, using cases small enough to verify by hand."""

from __future__ import annotations

import math
import threading
from collections import Counter

import pytest

from slotwise.operators import completion_features, zone_history
from slotwise.operators.capacity_features import build_history_features, with_time_split
from slotwise.operators.completion_features import SNAPSHOT_KEY
from slotwise.operators.rollups import BY_PLACEMENT, BY_ZONE
from slotwise.plans.facts import Facts
from slotwise.queries import completion
from slotwise.sources.schemas import CURATED_SCHEMAS
from slotwise.sources.scratch import materialize
from tests.building import (
    CONFIG,
    index_by_key,
    make_campaign,
    day,
    make_event,
    make_df,
    make_simple_catalog,
    write_source,
)
from tests.comparing import fetch_sql_rows


def rates(spark, rows):
    """Compute zone rates from (zone id, name, days ago, impressions), with ten aircraft per day."""
    zone_days = [
        (zone_id, name, "AAA", day(-days_ago), 1, count)
        for zone_id, name, days_ago, count in rows
    ]
    fleet_days = [
        {"event_date": day(-days_ago), "active_tails": 10} for days_ago in range(60)
    ]
    return zone_history.zone_rates(
        make_df(spark, CURATED_SCHEMAS["zone_daily"], zone_days),
        make_df(spark, CURATED_SCHEMAS["fleet_daily"], fleet_days),
    )


def test_averages_rates_of_zones_with_same_name(spark):
    aggregated_df = zone_history.aggregate_by_zone_name(
        rates(spark, [(1, "A", 0, 100), (2, "A", 0, 300)])
    )
    assert aggregated_df.first().imp_per_flight == 20


def test_training_requires_30_days_and_serving_requires_7_rows(spark):
    history_df = rates(
        spark,
        [(n, str(n), days_ago, 10) for n in (6, 7, 29, 30) for days_ago in range(n)],
    )
    latest_by_zone = index_by_key(
        zone_history.get_latest_zone_state(history_df), "zone_name"
    )
    assert set(latest_by_zone) == {"7", "29", "30"}
    assert Counter(
        row.zone_name for row in build_history_features(history_df, 30).collect()
    ) == {"30": 23}


def test_lag_features_do_not_leak_current_or_future_rates(spark):
    def build_features(spike: int) -> dict:
        rows = [
            (1, "A", days_ago, days_ago + (spike if days_ago <= 10 else 0))
            for days_ago in range(0, 60, 2)
        ]
        lagged_df = zone_history.with_lag_features(
            zone_history.build_training_series(rates(spark, rows), 30)
        )
        return index_by_key(
            lagged_df.select("event_date", *zone_history.HISTORY_FEATURES), "event_date"
        )

    baseline = build_features(0)
    spiked = build_features(1000)
    assert [date for date in sorted(baseline) if baseline[date] != spiked[date]][
        0
    ] == day(-8)
    assert (baseline[day(0)].days_since_last, baseline[day(0)].lag_7d) == (2, 1.4)


@pytest.mark.parametrize(
    ("dates", "held_out"), [(1, 1), (4, 1), (5, 1), (6, 2), (10, 2)]
)
def test_time_split_counts_distinct_dates_not_rows(spark, dates, held_out):
    rows = [[day(0)]] * 50 + [[day(offset)] for offset in range(dates)]
    test_df = with_time_split(make_df(spark, "event_date date", rows), 0.8).where(
        "split = 'test'"
    )
    latest_dates = {day(offset) for offset in range(dates - held_out, dates)}
    assert {row.event_date for row in test_df.collect()} == latest_dates


def test_features_reject_log_aggregated_at_too_coarse_a_grain(spark, empty_source):
    facts = Facts.from_raw(spark, empty_source, CONFIG, BY_ZONE)
    for build_features in (
        facts.capacity_features,
        facts.serving_features,
        facts.snapshots,
    ):
        with pytest.raises(ValueError, match="summed by"):
            build_features()


def test_snapshots_round_days_down_and_cap_the_target(spark, tmp_path):
    campaigns = [
        make_campaign(1, start_date=day(-90), end_date=day(0)),
        make_campaign(2, start_date=day(-5), end_date=day(0)),
        make_campaign(3, start_date=day(-90), end_date=day(0)),
    ]
    events = [
        *[make_event(day(-28))] * 4,
        make_event(day(-27)),
        make_event(campaign_id=2),
        make_event(campaign_id=3, event_timestamp=None),
    ]
    plans = [(campaign_id, 1.0, None) for campaign_id in (1, 2, 3)]
    source = write_source(
        tmp_path, ad_events=events, **make_simple_catalog(campaigns, plans)
    )
    snapshots = index_by_key(
        completion.lifecycle_snapshots(spark, source), *SNAPSHOT_KEY
    )
    snapshot = snapshots[1, 0.7]
    assert (snapshot.days_elapsed, snapshot.delivered, snapshot.target_raw) == (
        62,
        4,
        5.0,
    )
    assert snapshot.target == pytest.approx(math.log(4))
    assert Counter(campaign_id for campaign_id, _ in snapshots) == {1: 9, 2: 8}


@pytest.mark.parametrize(
    ("known", "filled"), [([], 1), ([0.2, 0.4, 9], 0.4), ([1, 2], 1.5)]
)
def test_imputes_missing_zpr_with_median(spark, known, filled):
    rows = [(campaign_id, 0.1, zpr) for campaign_id, zpr in enumerate([None, *known])]
    features_df = make_df(
        spark, "campaign_id bigint, snapshot_frac double, avg_zone_zpr double", rows
    )
    assert (
        index_by_key(completion_features.impute_zpr(features_df), "campaign_id")[
            0
        ].avg_zone_zpr
        == filled
    )


@pytest.mark.parametrize("campaigns", [0, 1, 3, 23])
def test_folds_are_balanced_and_independent_of_row_order_and_partitioning(
    spark, campaigns
):
    rows = [
        (campaign_id, frac) for campaign_id in range(campaigns) for frac in (0.1, 0.2)
    ]

    def assign_folds(rows, num_partitions: int) -> dict:
        snapshots_df = make_df(spark, "campaign_id bigint, snapshot_frac double", rows)
        folds_df, n_folds = completion_features.assign_group_folds(
            snapshots_df.repartition(num_partitions), 5, 42
        )
        assert n_folds == min(5, campaigns)
        return index_by_key(
            folds_df.select("campaign_id", "fold").distinct(), "campaign_id"
        )

    assignments = assign_folds(rows, 1)
    assert assignments == assign_folds(rows[::-1], 5)
    fold_sizes = Counter(row.fold for row in assignments.values())
    assert fold_sizes == Counter(n % 5 for n in range(campaigns))


def test_folds_cover_all_snapshots_and_do_not_follow_campaign_id_order(
    spark, odd_source
):
    assignments = index_by_key(
        completion.campaign_folds(spark, odd_source), *SNAPSHOT_KEY
    )
    snapshots = index_by_key(
        fetch_sql_rows(odd_source, "lifecycle_snapshots"), *SNAPSHOT_KEY
    )
    assert assignments.keys() == snapshots.keys()
    fold_by_campaign = {row.campaign_id: row.fold for row in assignments.values()}
    folds_in_id_order = [
        fold_by_campaign[campaign_id] for campaign_id in sorted(fold_by_campaign)
    ]
    assert folds_in_id_order not in (
        sorted(folds_in_id_order),
        [n % 5 for n in range(len(folds_in_id_order))],
    )


def test_snapshots_and_zone_history_are_materialized_concurrently(
    spark, tmp_path, monkeypatch
):
    completed_campaigns = [make_campaign(1, start_date=day(-40), end_date=day(0))]
    events = [
        make_event(day(-offset)) for offset in range(40) for _ in range(1 + offset % 3)
    ]
    source = write_source(
        tmp_path,
        ad_events=events,
        **make_simple_catalog(completed_campaigns, [(1, 90.0, None)]),
    )
    facts = Facts.from_raw(spark, source, CONFIG, BY_PLACEMENT)
    expected = index_by_key(
        facts.completion_features(facts.traffic.baseline_holdout()), *SNAPSHOT_KEY
    )
    barrier, passed_barrier = threading.Barrier(2), []

    def materialize_with_barrier(df, purpose):
        if purpose in ("history", "snapshots"):
            barrier.wait(timeout=60)
            passed_barrier.append(purpose)
        return materialize(df, purpose)

    monkeypatch.setattr("slotwise.plans.facts.materialize", materialize_with_barrier)
    assert (
        index_by_key(completion.completion_features(spark, source), *SNAPSHOT_KEY)
        == expected
    )
    assert (len(expected), sorted(passed_barrier)) == (9, ["history", "snapshots"])

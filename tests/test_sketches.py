"""Tests that compare sketch-based estimates with exact counts."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import rand

from slotwise.operators import sketches
from slotwise.queries import traffic
from tests.building import index_by_key
from tests.comparing import fetch_sql_rows


@pytest.fixture(scope="module")
def events(odd_source):
    return fetch_sql_rows(odd_source, "dated_events")


@pytest.fixture(scope="module")
def large_fleet(spark):
    """Impressions for one campaign over 40 days, with 5,000 new aircraft each day."""
    return spark.range(200_000, numPartitions=4).selectExpr(
        "'AAA' AS icao_airline",
        "'i' AS event_type",
        "1L AS campaign_id",
        "1L AS served_impressions",
        "id % 50000 AS zone_id",
        "concat('T', id) AS tail_number",
        "date_format(date_add(DATE '2025-01-01', int(id % 40)), 'yyyyMMdd') AS event_day",
    )


def test_small_fleets_are_counted_exactly(spark, odd_source, events):
    estimates = index_by_key(
        traffic.approx_active_tails(spark, odd_source), "icao_airline", "event_date"
    )
    exact_counts = index_by_key(
        fetch_sql_rows(odd_source, "carrier_daily"), "icao_airline", "event_date"
    )
    assert {key: (row.impressions, row.tails_1d) for key, row in estimates.items()} == {
        key: (row["total_impression_cnt"], row["active_tails"])
        for key, row in exact_counts.items()
    }
    flights = {
        (e["event_date"], e["tail_number"])
        for e in events
        if e["tail_number"] is not None
    }
    for window_end in {event["event_date"] for event in events}:
        for window_days in (7, 30):
            tails = {
                tail
                for day, tail in flights
                if 0 <= (window_end - day).days < window_days
            }
            assert estimates["AAA", window_end][f"tails_{window_days}d"] == len(tails)


def test_large_fleets_are_estimated_within_five_percent(large_fleet):
    daily_estimates = (
        sketches.approx_active_tails(large_fleet).orderBy("event_date").collect()
    )
    for days_elapsed, row in enumerate(daily_estimates, start=1):
        expected = [
            5000 * min(days_elapsed, window_days)
            for window_days in sketches.TRAILING_DAYS
        ]
        assert [row.tails_1d, row.tails_7d, row.tails_30d] == pytest.approx(
            expected, rel=0.05
        )


def test_low_cardinality_reach_is_exact(spark, odd_source, events):
    impressions_by_campaign = defaultdict(list)
    for event in events:
        if event["event_type"] == "i" and event["campaign_id"] is not None:
            impressions_by_campaign[event["campaign_id"]].append(event)
    reach = index_by_key(
        traffic.approx_campaign_reach(spark, odd_source), "campaign_id"
    )
    assert reach.keys() == impressions_by_campaign.keys()
    for campaign_id, rows in impressions_by_campaign.items():
        rows_with_tail = [e for e in rows if e["tail_number"] is not None]
        flights = {(e["tail_number"], e["event_date"]) for e in rows_with_tail}
        zones = {e["zone_id"] for e in rows} - {None}
        tails = {tail for tail, _ in flights}
        assert reach[campaign_id][1:] == (
            len(rows),
            len(zones),
            len(tails),
            len(flights),
        )


def test_high_cardinality_reach_is_within_five_percent_and_ignores_duplicates(
    large_fleet,
):
    reach = sketches.approx_campaign_reach(large_fleet).first()
    duplicated_df = large_fleet.union(large_fleet).repartition(7, rand(1))
    assert reach[2:] == pytest.approx((50_000, 200_000, 200_000), rel=0.05)
    assert sketches.approx_campaign_reach(duplicated_df).first()[2:] == reach[2:]


def test_quantile_rank_error_is_within_tolerance(spark, odd_source, events):
    impressions = [e for e in events if e["event_type"] == "i"]
    per_flight_counts = Counter(
        (e["zone_name"], e["tail_number"], e["event_date"]) for e in impressions
    )
    counts_by_zone = defaultdict(list)
    for key, count in per_flight_counts.items():
        if None not in key:
            counts_by_zone[key[0]].append(count)
    zone_stats = index_by_key(
        traffic.approx_zone_rate_quantiles(spark, odd_source), "zone_name"
    )
    assert zone_stats.keys() == counts_by_zone.keys()
    for zone, values in counts_by_zone.items():
        assert (zone_stats[zone].flights, zone_stats[zone].impressions) == (
            len(values),
            sum(values),
        )
        for column, probability in sketches.QUANTILES.items():
            estimate = zone_stats[zone][column]
            assert estimate in values
            assert (
                sum(value < estimate for value in values) / len(values)
                <= probability + 0.005
            )
            assert (
                sum(value <= estimate for value in values) / len(values)
                >= probability - 0.005
            )

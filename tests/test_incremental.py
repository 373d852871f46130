"""Tests that incremental loads merge each upload exactly once, regardless of order or failures."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest

from slotwise.config import date_range
from slotwise.plans import incremental
from slotwise.sources.raw import read_log
from slotwise.sources.schemas import RAW_SCHEMAS
from tests.building import CONFIG, TODAY, index_by_key, day, make_event, make_df
from tests.comparing import assert_matches_sql
from tests.stopping import FAILURE_POINTS, stopped


@pytest.fixture
def log(spark):
    events = [
        make_event(day(-9)),
        make_event(day(-2), campaign_name=None),
        make_event(day(-2), campaign_name=None, dt="20250501"),
        make_event(),
    ]
    return make_df(spark, RAW_SCHEMAS["ad_events"], events)


def served_by_date(spark, output_dir: Path) -> dict:
    rows_by_date = index_by_key(
        incremental.get_delivery_table(spark, str(output_dir)).read(), "event_date"
    )
    return {date: row.served_impressions for date, row in rows_by_date.items()}


def list_partition_files(table_path: Path, date) -> set[Path]:
    return set(table_path.glob(f"event_date={date}/*.parquet"))


def test_merge_is_independent_of_upload_order_and_batching(spark, odd_source, tmp_path):
    upload_dates = date_range(CONFIG.first_upload, TODAY)
    for batch in (upload_dates[100::2], upload_dates[40:110], upload_dates):
        incremental.merge_uploads(
            read_log(spark, odd_source), str(tmp_path), batch, CONFIG
        )
    delivery_df = incremental.get_delivery_table(spark, str(tmp_path)).read()
    assert_matches_sql(delivery_df, odd_source, "delivery_incremental_merge")


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(
    spark, log, tmp_path
):
    table_path = tmp_path / "campaign_delivery"
    incremental.merge_uploads(log, str(tmp_path), [day(-9), day(-2)], CONFIG)
    unaffected_files = list_partition_files(table_path, day(-9))
    incremental.merge_uploads(log, str(tmp_path), [TODAY], CONFIG)
    all_files = list_partition_files(table_path, "*")
    incremental.merge_uploads(log, str(tmp_path), [TODAY, day(-2)], CONFIG)
    assert unaffected_files and unaffected_files < all_files == list_partition_files(
        table_path, "*"
    )
    assert served_by_date(spark, tmp_path) == {day(-9): 1, day(-2): 2, TODAY: 1}


def test_merge_shuffles_existing_rows_once(log, tmp_path, delivery_shuffles):
    incremental.merge_uploads(log, str(tmp_path), [day(-9), day(-2)], CONFIG)
    incremental.merge_uploads(log, str(tmp_path), [TODAY], CONFIG)
    # The first batch is copied directly into the table; the second is staged and then copied.
    assert delivery_shuffles == [0, 1, 0]


def test_only_large_partitions_are_split_into_multiple_files(
    spark, sql_settings, tmp_path
):
    sql_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    events = [
        make_event(day(-offset), zone_id=zone)
        for offset in (1, 2, 3)
        for zone in range(10)
    ]
    events += [make_event(zone_id=zone) for zone in range(370)]
    events_df = make_df(spark, RAW_SCHEMAS["ad_events"], events)
    incremental.merge_uploads(
        events_df, str(tmp_path), date_range(day(-3), TODAY), CONFIG
    )
    file_counts = [
        len(list_partition_files(tmp_path / "campaign_delivery", day(-offset)))
        for offset in range(4)
    ]
    assert file_counts == [8, 1, 1, 1]
    assert incremental.get_delivery_table(spark, str(tmp_path)).read().count() == len(
        events
    )


@pytest.mark.parametrize("stop", FAILURE_POINTS)
def test_retry_after_interrupted_merge_applies_upload_exactly_once(
    spark, log, tmp_path, stop
):
    incremental.merge_uploads(log, str(tmp_path), [day(-9), day(-2)], CONFIG)
    with stopped(stop), pytest.raises(InterruptedError):
        incremental.merge_uploads(log, str(tmp_path), [TODAY], CONFIG)
    incremental.merge_uploads(log, str(tmp_path), [TODAY], CONFIG)
    assert served_by_date(spark, tmp_path) == {day(-9): 1, day(-2): 2, TODAY: 1}


def test_rejects_future_uploads_and_externally_created_tables(log, tmp_path):
    with pytest.raises(ValueError, match="uploads must be"):
        incremental.merge_uploads(log, str(tmp_path), [day(1)], CONFIG)
    (tmp_path / "campaign_delivery").mkdir()
    with pytest.raises(FileExistsError):
        incremental.merge_uploads(log, str(tmp_path), [TODAY], CONFIG)


def test_restatement_rewrites_only_affected_partitions_and_is_idempotent(log, tmp_path):
    def restate(**overrides: object) -> dict:
        restated_df = incremental.restate_zone_daily(
            log, str(tmp_path), replace(CONFIG, **overrides)
        )
        return {
            date: row[4:]
            for date, row in index_by_key(restated_df, "event_date").items()
        }

    assert set(restate(today=day(-1)).values()) == {(1, 1, None, None, "inserted")}
    unaffected_files = list_partition_files(tmp_path / "zone_daily", day(-9))
    first_result = restate()
    assert first_result == {
        day(-9): (1, 1, 1, 1, "unchanged"),
        day(-2): (1, 2, 1, 1, "updated"),
        TODAY: (1, 1, None, None, "inserted"),
    }
    assert restate() == {
        date: (*row[:2], *row[:2], "unchanged") for date, row in first_result.items()
    }
    assert unaffected_files and unaffected_files == list_partition_files(
        tmp_path / "zone_daily", day(-9)
    )
    for invalid_override in ({"today": day(-1)}, {"carrier": "BBB"}):
        with pytest.raises(ValueError, match="the stored"):
            restate(**invalid_override)


def test_restatement_reads_only_new_upload_partitions(spark, small_source, tmp_path):
    events_df = read_log(spark, small_source).repartition("dt")
    events_df.write.partitionBy("dt").parquet(f"{tmp_path}/ad_events.parquet")

    def restate(today):
        partitioned_df = read_log(spark, str(tmp_path))
        config = replace(CONFIG, today=today)
        return incremental.restate_zone_daily(partitioned_df, str(tmp_path), config)

    restate(day(-7))
    for path in tmp_path.glob("ad_events.parquet/dt=*/*.parquet"):
        if path.parent.name <= "dt=20250424":
            # Deliberately corrupt the processed files so that reading any of them fails the test.
            path.write_bytes(b"unreadable")
    assert_matches_sql(restate(TODAY), small_source, "zone_daily_restatement")


def test_retry_after_interrupted_restatement_counts_uploads_exactly_once(log, tmp_path):
    incremental.restate_zone_daily(log, str(tmp_path), replace(CONFIG, today=day(-1)))
    with stopped("half published"), pytest.raises(InterruptedError):
        incremental.restate_zone_daily(log, str(tmp_path), CONFIG)
    rows_by_date = index_by_key(
        incremental.restate_zone_daily(log, str(tmp_path), CONFIG), "event_date"
    )
    assert [
        rows_by_date[date].total_impression_cnt for date in sorted(rows_by_date)
    ] == [1, 2, 1]

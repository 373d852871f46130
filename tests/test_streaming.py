"""Tests for streaming jobs across micro-batches, late-arriving data and restarts."""

from __future__ import annotations

import os
import time
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from slotwise.queries.catalog import distinct_campaigns
from slotwise.sources.dated import IncrementalAggregateTable
from slotwise.sources.raw import read_log
from slotwise.sources.schemas import RAW_SCHEMAS
from slotwise.streaming import ingest, rollups
from slotwise.streaming.source import LogStream, replay_log, replay_copy
from tests.building import (
    CONFIG,
    TODAY,
    make_arrow_table,
    index_by_key,
    make_campaign,
    day,
    make_event,
    make_df,
    make_simple_catalog,
    write_source,
)
from tests.comparing import assert_matches_sql
from tests.stopping import FAILURE_POINTS, stopped


class RestartingStreamJob:
    """Test harness that restarts a streaming job each time input files arrive."""

    def __init__(self, spark, base_dir: Path, start) -> None:
        self.spark, self.start = spark, start
        self.landing = base_dir / "landing"
        self.tables = str(base_dir / "tables")
        self.landing.mkdir()

    def receive(self, *files: list[dict], age_days: int = 0) -> None:
        for events in files:
            path = self.landing / f"{len(list(self.landing.iterdir()))}.parquet"
            pq.write_table(make_arrow_table(RAW_SCHEMAS["ad_events"], events), path)
            mtime = time.time() - age_days * 86_400
            os.utime(path, (mtime, mtime))
        stream = LogStream(self.spark, str(self.landing), files_per_batch=1)
        self.start(stream, self.tables, CONFIG).awaitTermination()

    def table(self, name: str, *keys: str) -> dict:
        return index_by_key(
            rollups.read_live_table(self.spark, self.tables, name), *keys
        )


def test_ingest_partitions_by_date_and_quarantines_invalid_timestamps(spark, tmp_path):
    job = RestartingStreamJob(spark, tmp_path, ingest.start_ingest)
    # The corrupted timestamps are synthetic test data.
    job.receive(
        [
            make_event(),
            make_event(event_timestamp="20250230"),
            make_event(icao_airline="BBB"),
        ]
    )
    job.receive(
        [
            make_event(),
            make_event(day(-45), dt="20250501"),
            make_event(event_timestamp="19700101"),
        ]
    )
    job.receive()

    accepted = ingest.read_accepted_events(spark, job.tables).collect()
    assert sorted(row.event_date for row in accepted) == [day(-45), TODAY, TODAY]
    assert Path(job.tables, f"events/outcome=accepted/event_date={day(-45)}").is_dir()
    quarantined = index_by_key(
        ingest.read_quarantined_events(spark, job.tables), "outcome"
    )
    assert {outcome: row.event_timestamp for outcome, row in quarantined.items()} == {
        "bad_date": "20250230",
        "date_out_of_range": "19700101",
    }


def test_delivery_merges_case_variants_and_null_keys_from_old_file(spark, tmp_path):
    job = RestartingStreamJob(spark, tmp_path, rollups.start_campaign_delivery)
    job.receive([make_event(zone_id=None)], [make_event(advertiser_is_test=1)])
    job.receive(
        [make_event(zone_id=None, campaign_revenue_type="PAID", event_type="c")],
        age_days=45,
    )
    (row,) = job.table("campaign_delivery", "zone_id").values()
    assert (row.campaign_revenue_type, row.served_impressions, row.clicks) == (
        "paid",
        1,
        1,
    )


def test_merge_batch_shuffles_existing_rows_once(spark, tmp_path, delivery_shuffles):
    schema = "zone_id bigint, event_date date, clicks bigint"
    table = IncrementalAggregateTable(spark, str(tmp_path), "campaign_delivery", schema)
    for batch_id, zone_ids in enumerate([(None, 1), (None, 2)]):
        batch_df = make_df(spark, schema, [(zone_id, TODAY, 1) for zone_id in zone_ids])
        rollups.merge_batch(table, batch_df, ["clicks"], batch_id)
    # The first batch is written directly; the second is staged and then copied into the table.
    assert delivery_shuffles == [0, 1, 0]
    assert {row.zone_id: row.clicks for row in table.read().collect()} == {
        None: 2,
        1: 1,
        2: 1,
    }


@pytest.mark.parametrize("stop", FAILURE_POINTS)
def test_fleet_daily_counts_aircraft_once_after_batch_retry(spark, tmp_path, stop):
    job = RestartingStreamJob(spark, tmp_path, rollups.start_fleet_daily)
    job.receive([make_event(day(-40)), make_event(day(400), dt="20250501")])
    with stopped(stop), pytest.raises(StreamingQueryException, match=stop):
        job.receive(
            [make_event(day(-40), tail_number=tail) for tail in ("T1", "T2", None)]
            + [make_event()]
        )
    job.receive()
    rows_by_date = job.table("fleet_daily", "event_date")
    assert {
        date: (row.total_impression_cnt, row.active_tails)
        for date, row in rows_by_date.items()
    } == {
        day(-40): (4, 2),
        TODAY: (1, 1),
        day(400): (1, 1),
    }


def test_late_event_from_new_aircraft_updates_rates_for_other_zones(spark, tmp_path):
    job = RestartingStreamJob(spark, tmp_path, rollups.start_zone_rates)

    def read_rates() -> dict:
        rows_by_zone = job.table("zone_rates", "zone_id")
        return {zone_id: row.imp_per_flight for zone_id, row in rows_by_zone.items()}

    job.receive([make_event(tail_number=None)] * 3)
    assert read_rates() == {}
    job.receive([make_event()])
    assert read_rates() == {1: 4}
    job.receive([make_event(zone_id=2, tail_number="T2")])
    assert read_rates() == {1: 2, 2: 0.5}


def test_pacing_includes_campaigns_without_events_and_updates_each_batch(
    spark, tmp_path
):
    tables = make_simple_catalog(
        [make_campaign(1), make_campaign(2)], [(1, 4.0, None), (2, 4.0, None)]
    )
    campaigns_df = distinct_campaigns(spark, write_source(tmp_path / "raw", **tables))
    job = RestartingStreamJob(
        spark, tmp_path, partial(rollups.start_campaign_pacing, campaigns=campaigns_df)
    )
    for batches, expected in [
        ([], (0, "Under-Pacing")),
        (
            [
                [
                    make_event(),
                    make_event(),
                    make_event(campaign_id=None),
                    make_event(campaign_id=9),
                ]
            ],
            (2, "On-Track"),
        ),
        ([[make_event(day(-60))]], (3, "Over-Pacing")),
    ]:
        job.receive(*batches)
        pacing = job.table("campaign_pacing", "campaign_id")
        assert {
            campaign_id: (row.delivered, row.status)
            for campaign_id, row in pacing.items()
        } == {
            1: expected,
            2: (0, "Under-Pacing"),
        }


def test_replay_does_not_copy_single_file_log_by_default(spark, odd_source):
    stream = replay_log(spark, odd_source, batches=4)
    assert (stream.folder, stream.files_per_batch) == (
        f"{odd_source}/ad_events.parquet",
        1,
    )


def test_replay_copy_streams_all_rows_in_multiple_batches(spark, odd_source, tmp_path):
    stream = replay_copy(spark, odd_source, batches=4)
    query = stream.start(
        stream.read().writeStream.format("noop"), str(tmp_path), "count"
    )
    query.awaitTermination()
    batch_sizes = [progress["numInputRows"] for progress in query.recentProgress]
    assert len(batch_sizes) == 4
    assert (
        sum(batch_sizes)
        == pq.read_metadata(Path(odd_source, "ad_events.parquet")).num_rows
    )


def test_ingest_writes_one_file_per_date_for_multi_file_batch(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    events = [make_event(day(-offset)) for offset in range(5)]
    landing_dir.mkdir()
    for file_index in range(8):
        pq.write_table(
            make_arrow_table(RAW_SCHEMAS["ad_events"], events),
            landing_dir / f"{file_index}.parquet",
        )
    ingest.start_ingest(
        LogStream(spark, str(landing_dir)), str(tmp_path), CONFIG
    ).awaitTermination()
    assert len(list(tmp_path.glob("events/*/*/*.parquet"))) == 5
    assert ingest.read_accepted_events(spark, str(tmp_path)).count() == 40


def test_replay_streams_database_table_in_place(spark, odd_source, tmp_path):
    spark.sql("CREATE DATABASE streamed")
    read_log(spark, odd_source).repartition(3).write.saveAsTable("streamed.ad_events")
    stream = replay_log(spark, "database:streamed")
    query = rollups.start_fleet_daily(stream, str(tmp_path), CONFIG)
    query.awaitTermination()
    assert (stream.folder, len(query.recentProgress)) == ("database:streamed", 3)
    fleet_daily_df = rollups.read_live_table(spark, str(tmp_path), "fleet_daily")
    assert_matches_sql(fleet_daily_df, odd_source, "fleet_daily")

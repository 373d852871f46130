"""Scalability checks on the physical plans of the queries."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from slotwise.queries import (
    audits,
    capacity,
    completion,
    jobs,
    monitoring,
    planning,
    traffic,
)

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.fixture
def plans_of(spark, small_source, sql_settings, monkeypatch):
    """Provide a function that runs a query with auto-broadcast off and returns all its plan lines."""
    sql_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "100000",
        }
    )
    plan_lines = []

    def capture_plan(df: DataFrame) -> None:
        plan_lines.extend(
            df._jdf.queryExecution().executedPlan().toString().splitlines()
        )

    def with_plan_capture(write):
        def wrapper(writer, *args, **kwargs):
            capture_plan(writer._df)
            write(writer, *args, **kwargs)

        return wrapper

    for method in ("parquet", "save"):
        monkeypatch.setattr(
            DataFrameWriter, method, with_plan_capture(getattr(DataFrameWriter, method))
        )

    def collect_plan_lines(query) -> list[str]:
        capture_plan(query(spark, small_source))
        return plan_lines

    return collect_plan_lines


def find_log_scans(plan_lines: list[str]) -> list[str]:
    return [
        line
        for line in plan_lines
        if "FileScan" in line and "ad_events.parquet" in line
    ]


@pytest.mark.parametrize(
    "query",
    [
        jobs.curate_tables,
        audits.catalog_link_audit,
        traffic.campaign_engagement,
        capacity.capacity_features,
        completion.completion_features,
        planning.rescored_priorities,
        monitoring.fleet_alert,
        monitoring.pacing_history,
    ],
    ids=lambda query: query.__name__,
)
def test_query_scans_log_once_and_avoids_unscalable_operators(plans_of, query):
    plan_lines = plans_of(query)
    assert len(find_log_scans(plan_lines)) == 1
    for line in plan_lines:
        assert not any(operator in line for operator in UNSCALABLE_OPERATORS)
        assert not re.search(
            r"windowspecdefinition\((\w+#\w+ (ASC|DESC)|specified)", line
        )
        if "BroadcastHashJoin" in line:
            assert re.search(r"BroadcastHashJoin \[event_date#\d+\]", line)


def test_log_scan_uses_column_pruning_and_predicate_pushdown(plans_of):
    (scan,) = find_log_scans(plans_of(monitoring.campaign_pacing))
    assert re.findall(r"(\w+):", scan.split("ReadSchema: ")[1]) == [
        "dt",
        "event_timestamp",
        "event_type",
        "advertiser_is_test",
        "icao_airline",
        "campaign_id",
    ]
    assert (
        "LessThanOrEqual(dt,20250501)" in scan and "EqualTo(icao_airline,AAA)" in scan
    )


def test_only_latest_rows_per_zone_name_are_shuffled(plans_of):
    plan_lines = plans_of(capacity.baseline_capacity)
    assert any(
        "WindowGroupLimit" in line and line.endswith("Partial") for line in plan_lines
    )


def test_snapshots_aggregate_daily_campaign_delivery_once(plans_of):
    plan_lines = plans_of(completion.snapshot_per_flight)
    read_schemas = [
        line.split("ReadSchema: ")[1]
        for line in plan_lines
        if "FileScan" in line and "/log-" in line
    ]
    assert (
        sum(
            "campaign_id" in schema and "event_date" in schema
            for schema in read_schemas
        )
        == 1
    )


def test_single_carrier_run_excludes_carrier_from_shuffle_keys(plans_of):
    shuffles = [
        line for line in plans_of(capacity.zone_rates) if "hashpartitioning" in line
    ]
    assert shuffles and not any("icao_airline" in line for line in shuffles)

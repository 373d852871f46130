"""Tests for the CLI and its config overrides."""

from __future__ import annotations

from datetime import date

import pytest

from slotwise.cli import main
from slotwise.config import apply_override
from slotwise.plans.incremental import get_delivery_table
from slotwise.sources.raw import read_log
from slotwise.sources.tables import TableFolder
from slotwise.streaming.rollups import read_live_table
from tests.building import (
    CONFIG,
    make_campaign,
    day,
    make_event,
    make_simple_catalog,
    write_source,
)
from tests.comparing import assert_matches_sql


def run(command: str, today: str = "2025-05-01") -> None:
    main([*command.split(), "--today", today, "--carrier", "AAA"])


@pytest.fixture
def source(tmp_path) -> str:
    events = [make_event(day(-8)), make_event(day(-8), dt="20250501"), make_event()]
    tables = make_simple_catalog([make_campaign(1)], [(1, 6.0, None)])
    return write_source(tmp_path / "raw", ad_events=events, **tables)


def test_jobs_run_in_sequence_and_log_reports(spark, odd_source, tmp_path, caplog):
    path_args = f"--curated {tmp_path}/curated --models {tmp_path}/models"
    run(f"curate --source {odd_source} --curated {tmp_path}/curated")
    run(f"train-capacity {path_args} --set capacity_model.max_trees=1")
    run(f"train-completion {path_args} --set completion_model.max_trees=1")
    run(f"fit-completion {path_args} --trees 3")
    run(f"plan {path_args} --results {tmp_path}/results")
    run(
        f"outlook {path_args} --results {tmp_path}/results --days 2025-05-03 2025-06-30"
    )
    review_command = f"review --source {odd_source} --results {tmp_path}/results --destination {tmp_path}"
    run(f"{review_command} --target-day 2025-05-02", today="2025-05-03")
    assert "missing_inventory" in caplog.text
    assert "has 3 trees" in caplog.text and "2025-06-30" in caplog.text
    alert_df = TableFolder(spark, f"{tmp_path}/results").read("fleet_alert")
    assert_matches_sql(alert_df, odd_source, "fleet_alert")
    for expected_text in (
        "conversion_goal",
        "mdape",
        "fold_mae",
        "solved",
        "campaigns_monitored",
    ):
        assert expected_text in caplog.text


def test_query_applies_overrides_and_writes_table_named_after_query(
    spark, source, tmp_path
):
    command = (
        f"query campaign_pacing --source {source} --destination {tmp_path} --format csv"
    )
    run(f"{command} --set thresholds.over_pacing=0.95")
    pacing_df = TableFolder(spark, str(tmp_path), "csv").read("campaign_pacing")
    assert pacing_df.first().status == "Over-Pacing"


def test_incremental_commands_catch_up_since_last_run(spark, source, tmp_path):
    path_args = f"--source {source} --destination {tmp_path}"
    run(f"merge-uploads {path_args}", today="2025-04-24")
    run(f"restate-zones {path_args}", today="2025-04-24")
    run(f"merge-uploads {path_args}")
    run(f"restate-zones {path_args}")
    delivery_df = get_delivery_table(spark, str(tmp_path)).read()
    assert_matches_sql(delivery_df, source, "delivery_incremental_merge")
    changes_df = TableFolder(spark, str(tmp_path)).read("zone_daily_changes")
    assert_matches_sql(changes_df, source, "zone_daily_restatement")


def test_stream_ingests_files_from_landing_directory(spark, source, tmp_path):
    read_log(spark, source).write.parquet(f"{tmp_path}/landing")
    command = f"stream pacing --landing {tmp_path}/landing --destination {tmp_path}"
    with pytest.raises(SystemExit):
        run(command)
    run(f"{command} --catalog {source}")
    pacing_df = read_live_table(spark, str(tmp_path), "campaign_pacing")
    assert_matches_sql(pacing_df, source, "campaign_pacing")


def test_missing_input_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        run(f"train-capacity --curated {tmp_path} --models {tmp_path}")
    assert "campaigns_cleaned" in capsys.readouterr().err


def test_logs_when_no_events_match(spark, source, tmp_path, caplog):
    run(
        f"curate --source {source} --curated {tmp_path} --set last_event_date=2025-01-02"
    )
    assert "are dropped" in caplog.text and "has no events" in caplog.text


def test_overrides_are_parsed_by_field_type():
    assert apply_override(CONFIG, "last_event_date=2025-05-01").last_event_date == date(
        2025, 5, 1
    )
    assert apply_override(CONFIG, "capacity_model.depth=3").capacity_model.depth == 3


@pytest.mark.parametrize(
    "assignment",
    [
        "colour=red",
        "thresholds=1",
        "folds.more=2",
        "folds=many",
        "folds=1",
        "first_event_date=2030-01-01",
        "capacity_model.max_trees=0",
        "pricing.max_sweeps=0",
        "pricing.edges_per_task=0",
    ],
)
def test_rejects_invalid_overrides(assignment):
    with pytest.raises(ValueError):
        apply_override(CONFIG, assignment)

"""End-to-end tests for the four jobs: holdout accuracy, result consistency and resuming runs."""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import replace
from functools import partial
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from slotwise.config import Config
from slotwise.models.trees import TreeModel
from slotwise.plans import refresh as refresh_module
from slotwise.plans.curate import curate
from slotwise.plans.daily import RESULT_TABLES, forecast_days, plan_day
from slotwise.plans.refresh import backfill, refresh
from slotwise.plans.review import review_plan
from slotwise.plans.training import train_final_completion
from slotwise.queries import jobs
from slotwise.queries.sql import build_sql
from slotwise.sources.raw import read_log
from tests.building import (
    CONFIG,
    SMALL_MODEL_CONFIG,
    TODAY,
    index_by_key,
    make_campaign,
    day,
    make_event,
    run_named_actions,
    make_simple_catalog,
    write_source,
)
from tests.comparing import assert_same_rows, connect_duckdb, fetch_sql_rows
from tests.exact_allocation import compute_optimal_objective

JOBS = ["curate", "train_capacity", "train_completion", "plan_day"]
PREDICTION = "predicted_final_delivery_pct"


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("runs")


@pytest.fixture(scope="module")
def young_source(folder) -> str:
    """Source with no training data: one live campaign, four impressions, and two more tomorrow."""
    tables = make_simple_catalog([make_campaign(1)], [(1, 20.0, None)])
    return write_source(
        folder / "young",
        ad_events=[make_event()] * 4 + [make_event(day(1))] * 2,
        **tables,
    )


@pytest.fixture(scope="module")
def late_source(folder) -> str:
    """Source where eight of a campaign's ten impressions and a second advertiser arrive today."""
    plans = [(1, 20.0, None), (2, 20.0, None)]
    tables = make_simple_catalog(
        [make_campaign(1), make_campaign(2, advertiser_id=2)], plans
    )
    tables["advertisers"].append((2, "Signed today", 0, "20250501"))
    events = [make_event(day(-5))] * 2 + [make_event(day(-5), dt="20250501")] * 8
    return write_source(folder / "late", ad_events=events, **tables)


@pytest.fixture(scope="module")
def runs(spark, folder, medium_source, odd_source, young_source, late_source) -> dict:
    actions = {
        "refresh": partial(
            refresh, spark, medium_source, str(folder / "workspace"), CONFIG
        ),
        "odd final model": partial(jobs.final_completion_model, spark, odd_source),
        "odd capacity": partial(
            jobs.train_capacity_model, spark, odd_source, SMALL_MODEL_CONFIG
        ),
        "odd completion": partial(
            jobs.train_completion_model, spark, odd_source, SMALL_MODEL_CONFIG
        ),
        "young plan": partial(jobs.daily_plan, spark, young_source),
        "young refresh": partial(jobs.full_refresh, spark, young_source),
        "backfill": partial(backfill, spark, late_source, str(folder), CONFIG, day(-1)),
        "whole backfill": partial(
            jobs.daily_plan_backfill,
            spark,
            late_source,
            replace(CONFIG, first_upload=day(-3)),
        ),
        "odd outlook": partial(
            jobs.capacity_outlook, spark, odd_source, SMALL_MODEL_CONFIG
        ),
        "young review": partial(jobs.plan_vs_actual, spark, young_source),
        "young outlook": partial(jobs.capacity_outlook, spark, young_source),
        "young final model": partial(jobs.final_completion_model, spark, young_source),
    }
    return run_named_actions(spark, actions)


@pytest.fixture(scope="module")
def workspace(runs, folder) -> Path:
    return folder / "workspace"


@pytest.fixture(scope="module")
def on_forecast(workspace, medium_source):
    """Provide a function that runs a named SQL query on stored forecasts, not the moving average."""
    forecasts_sql = f"SELECT * FROM '{workspace}/results/zone_forecasts/*.parquet'"

    def fetch_rows(name: str) -> list[dict]:
        with connect_duckdb(medium_source) as connection:
            result = connection.sql(
                build_sql(name, {"baseline_capacity": forecasts_sql})
            )
            return result.to_arrow_table().to_pylist()

    return fetch_rows


def read_stored_rows(workspace: Path, table: str) -> list[dict]:
    """Read the rows of a stored Parquet table in file name order."""
    files = sorted((workspace / table).glob("*.parquet"))
    return [row for path in files for row in pq.read_table(path).to_pylist()]


def rank_correlation(rows: list[dict], x_col: str, y_col: str) -> float:
    ranks = pd.DataFrame(rows)[[x_col, y_col]].rank()
    return ranks[x_col].corr(ranks[y_col])


def test_capacity_model_is_accurate_on_held_out_dates(workspace):
    (errors,) = read_stored_rows(workspace, "models/capacity_errors")
    assert errors["mae"] < 0.5 * errors["constant_mae"]
    assert errors["mae"] < 1.05 * errors["moving_average_mae"]
    forecasts = read_stored_rows(workspace, "results/zone_forecasts")
    assert (
        rank_correlation(forecasts, "predicted_imp_per_flight", "rolling_mean_30d")
        > 0.7
    )


def test_default_settings_trigger_early_stopping(spark, workspace):
    model = TreeModel.load(spark, str(workspace / "models/capacity_model"))
    settings = CONFIG.capacity_model
    assert settings == Config.capacity_model
    assert 20 < model.size <= settings.max_trees - settings.patience


def test_saved_capacity_model_is_truncated_at_min_validation_loss(spark, workspace):
    num_trees = TreeModel.load(spark, str(workspace / "models/capacity_model")).size
    curve = read_stored_rows(workspace, "models/capacity_learning_curve")
    expected_flags = [True] * num_trees + [False] * CONFIG.capacity_model.patience
    assert [(row["trees"], row["is_kept"]) for row in curve] == list(
        enumerate(expected_flags, start=1)
    )
    (errors,) = read_stored_rows(workspace, "models/capacity_errors")
    losses = [row["validation_loss"] for row in curve]
    assert (
        min(losses)
        == losses[num_trees - 1]
        == pytest.approx(errors["rmse"] ** 2, rel=0.01)
    )


def test_out_of_fold_predictions_use_best_iteration_per_fold(spark, workspace):
    curves = pd.DataFrame(
        read_stored_rows(workspace, "models/completion_learning_curves")
    )
    predictions = pd.DataFrame(
        read_stored_rows(workspace, "models/completion_predictions")
    )
    errors = (
        predictions.actual_ratio.map(math.log1p)
        - predictions.unlimited_ratio.map(math.log1p)
    ).abs()
    min_loss_by_fold = curves.groupby("fold").validation_loss.min().to_dict()
    assert errors.groupby(predictions.fold).mean().to_dict() == pytest.approx(
        min_loss_by_fold
    )
    final_model = TreeModel.load(spark, str(workspace / "models/completion_model"))
    assert final_model.size == math.ceil(curves.is_kept.sum() / CONFIG.folds)


def test_completion_model_is_accurate_on_held_out_campaigns(workspace):
    (errors,) = read_stored_rows(workspace, "models/completion_errors")
    assert errors["mae"] < 0.6 * errors["baseline_mae"]
    errors_by_outcome = index_by_key(
        read_stored_rows(workspace, "models/completion_errors_by_outcome"), "outcome"
    )
    assert errors_by_outcome["under"]["caught_share"] > 0.5
    pacing = read_stored_rows(workspace, "results/pacing")
    assert (
        rank_correlation(pacing, "predicted_final_delivery_pct", "pacing_ratio") > 0.4
    )


def test_alert_predictions_match_pacing_report(workspace):
    report = index_by_key(read_stored_rows(workspace, "results/pacing"), "campaign_id")
    column = PREDICTION
    alerts = read_stored_rows(workspace, "results/alerts")
    assert alerts and all(
        row[column] == report[row["campaign_id"]][column] for row in alerts
    )
    assert None not in {row[column] for row in alerts}


def test_outlook_matches_next_day_forecast_regardless_of_other_requested_days(
    spark, workspace, tmp_path
):
    folders = str(workspace / "curated"), str(workspace / "models"), str(tmp_path)
    for days in ((), (day(9), day(1), day(9))):
        outlook_df = forecast_days(spark, *folders, CONFIG, days=days)
        forecasts = read_stored_rows(workspace, "results/zone_forecasts")
        assert_same_rows(
            outlook_df.where(outlook_df["target_date"] == day(1)).collect(),
            [[row[column] for column in outlook_df.columns] for row in forecasts],
        )
    summary = read_stored_rows(tmp_path, "outlook_summary")
    assert [(row["target_date"], row["zones_forecast"]) for row in summary] == [
        (day(1), len(forecasts)),
        (day(9), len(forecasts)),
    ]


def test_outlook_zone_ranking_correlates_with_30_day_rolling_mean(
    spark, workspace, tmp_path
):
    folders = str(workspace / "curated"), str(workspace / "models"), str(tmp_path)
    forecast_days(spark, *folders, CONFIG, days=[day(ahead) for ahead in range(1, 15)])
    outlook = read_stored_rows(tmp_path, "capacity_outlook")
    assert len({row["zone_name"] for row in outlook}) >= 50
    assert (
        rank_correlation(outlook, "predicted_imp_per_flight", "rolling_mean_30d") >= 0.4
    )


@pytest.mark.parametrize("ahead", [1, 3, 14])
def test_outlook_computes_features_per_target_date(runs, odd_source, ahead):
    outlook = runs["odd outlook"].collect()
    target_date = day(ahead)
    assert {row.target_date for row in outlook} == {
        day(offset) for offset in range(1, 15)
    }
    with connect_duckdb(odd_source) as connection:
        features, baseline = (
            connection.sql(
                build_sql(name).replace(str(day(1)), str(target_date))
            ).to_arrow_table()
            for name in ("zone_serving_features", "baseline_capacity")
        )
    calendar_features = {
        "day_of_week": target_date.weekday(),
        "is_weekend": int(target_date.weekday() >= 5),
    }
    target_date_rows = [row for row in outlook if row.target_date == target_date]
    assert_same_rows(
        [[row[column] for column in features.column_names] for row in target_date_rows],
        [tuple((row | calendar_features).values()) for row in features.to_pylist()],
    )
    for row in target_date_rows:
        assert row.recent_flights == pytest.approx(
            baseline["recent_flights"][0].as_py()
        )
        assert (
            row.daily_capacity == row.predicted_imp_per_flight * row.recent_flights >= 0
        )


def test_final_model_has_requested_tree_count_and_fits_training_data(
    spark, workspace, tmp_path
):
    curated_path = str(workspace / "curated")
    fitted = train_final_completion(
        spark, curated_path, str(tmp_path), CONFIG, trees=25
    ).toPandas()
    assert (
        set(fitted.trees)
        == {TreeModel.load(spark, f"{tmp_path}/completion_model").size}
        == {25}
    )
    residuals = fitted.fitted_target - fitted.target
    baseline_residuals = fitted.target - fitted.target.median()
    assert residuals.abs().mean() < 0.5 * baseline_residuals.abs().mean()


def test_final_model_defaults_to_300_trees_and_covers_every_snapshot(runs, odd_source):
    fitted = runs["odd final model"].collect()
    assert_same_rows(
        [row[:4] for row in fitted],
        [
            (row["campaign_id"], row["snapshot_frac"], row["target"], 300)
            for row in fetch_sql_rows(odd_source, "completion_features")
        ],
    )
    assert all(
        row.fitted_ratio == pytest.approx(math.expm1(row.fitted_target))
        for row in fitted
    )


def test_pacing_report_matches_sql_on_stored_forecasts(workspace, on_forecast):
    report = index_by_key(read_stored_rows(workspace, "results/pacing"), "campaign_id")
    decimals = dict(
        delivery_pct=1, pacing_ratio=4, pi=4, needed_daily=0, available_daily=0
    )
    for query_name in ("campaign_pacing", "campaign_catch_up", "campaign_severity"):
        expected = index_by_key(on_forecast(query_name), "campaign_id")
        assert report.keys() == expected.keys()
        for campaign_id, row in expected.items():
            for column in row.keys() & report[campaign_id].keys():
                scale = 10 ** decimals.get(column, 0)
                expected_value = (
                    round(row[column] * scale) / scale
                    if column in decimals
                    else row[column]
                )
                assert report[campaign_id][column] == expected_value


def test_allocation_uses_initial_scores_and_stored_forecasts(workspace, on_forecast):
    edges = index_by_key(on_forecast("allocation_edges"), "campaign_id", "zone_name")
    allocations = index_by_key(
        read_stored_rows(workspace, "results/allocations"), "campaign_id", "zone_name"
    )
    (quality,) = read_stored_rows(workspace, "results/allocation_quality")
    objective = sum(
        edges[key]["weight"] * allocations[key]["allocated_impressions"]
        for key in edges
    )
    assert quality["status"] == "solved"
    assert objective == pytest.approx(quality["value"], rel=1e-3)
    assert quality["value"] >= 0.98 * compute_optimal_objective(list(edges.values()))


def test_stored_plan_review_matches_sql(spark, workspace, medium_source, tmp_path):
    log_df = read_log(spark, medium_source)
    results_path = f"{workspace}/results"
    review = review_plan(
        spark, log_df, results_path, str(tmp_path), CONFIG, day(1), day(2)
    ).collect()
    overrides = {
        table: f"FROM '{results_path}/{table}/*.parquet'"
        for table in ("allocations", "zone_forecasts")
    }
    with connect_duckdb(medium_source) as connection:
        assert_same_rows(
            review,
            connection.sql(build_sql("stored_plan_review", overrides)).fetchall(),
        )
    assert {row.in_plan for row in review if row.served_impressions} == {True, False}


def test_review_includes_events_uploaded_after_planning(runs):
    assert runs["young review"].collect() == [(1, "Home_1", True, 0, 0, 2, 2, 0, 0)]


@pytest.mark.parametrize(
    ("table", "column", "descending"),
    [
        ("priorities", "priority_score", True),
        ("feasibility", "fulfillment_pct", False),
        ("zone_utilization", "utilization_pct", True),
        ("pacing", "pi", False),
        ("alerts", "pi", False),
    ],
)
def test_results_are_written_in_sorted_order(workspace, table, column, descending):
    values = [row[column] for row in read_stored_rows(workspace, f"results/{table}")]
    assert values and values == sorted(values, reverse=descending)


def test_run_summary_matches_stored_results(workspace):
    def read_column(table: str, column: str) -> list:
        return [row[column] for row in read_stored_rows(workspace, f"results/{table}")]

    capacities = read_column("zone_forecasts", "daily_capacity")
    statuses = read_column("pacing", "status")
    expected = [
        len(capacities),
        sum(capacities),
        len(read_column("priorities", "campaign_id")),
        len(read_column("allocations", "campaign_id")),
        *map(read_column("feasibility", "confidence").count, ["High", "Medium", "Low"]),
        sum(read_column("zone_utilization", "is_conflict")),
        len(statuses),
        *map(statuses.count, ["On-Track", "Under-Pacing", "Over-Pacing"]),
        len(read_column("alerts", "campaign_id")),
    ]
    (summary,) = read_stored_rows(workspace, "results/run_summary")
    assert list(summary.values()) == pytest.approx(expected)


def test_day_without_active_campaigns_clears_previous_results(
    spark, odd_source, workspace, tmp_path
):
    folders = (
        str(tmp_path / "curated"),
        str(workspace / "models"),
        str(tmp_path / "results"),
    )
    curate(spark, odd_source, folders[0], CONFIG, "csv")
    assert plan_day(spark, *folders, CONFIG, "csv")["alerts"].count() > 0
    tables = plan_day(spark, *folders, replace(CONFIG, today=day(1000)), "csv")
    assert set(tables) == set(RESULT_TABLES)
    non_empty_tables = {name for name, df in tables.items() if not df.isEmpty()}
    assert non_empty_tables == {
        "zone_forecasts",
        "allocation_quality",
        "fleet_alert",
        "run_summary",
    }


def test_campaigns_are_monitored_without_training_data(runs):
    (row,) = runs["young plan"].collect()
    assert row[3:12] == (20.0, 4, 20.0, 0.4, "Under-Pacing", 2, 0, "At Risk", 10)
    assert (row.pi, row.predicted_final_delivery_pct, row.severity) == (
        0.4,
        None,
        "CRITICAL",
    )
    summary = runs["young refresh"].first()
    assert (summary.zones_forecast, summary.under_pacing, summary.alerts) == (0, 1, 1)
    assert runs["young outlook"].isEmpty() and runs["young final model"].isEmpty()


def test_training_on_edge_case_data_predicts_every_held_out_row(runs, odd_source):
    holdout_df = runs["odd capacity"]
    expected = fetch_sql_rows(odd_source, "baseline_holdout")
    baseline_df = holdout_df.drop("forecasted_imp_per_flight")
    assert_same_rows(
        baseline_df.collect(),
        [[row[column] for column in baseline_df.columns] for row in expected],
    )

    predictions = runs["odd completion"].collect()
    assert_same_rows(
        [(row.campaign_id, row.snapshot_frac, row.actual_ratio) for row in predictions],
        [
            (row["campaign_id"], row["snapshot_frac"], min(row["target_raw"], 3.0))
            for row in fetch_sql_rows(odd_source, "lifecycle_snapshots")
        ],
    )
    assert all(0 <= row.predicted_ratio <= 5 for row in predictions)


def test_interrupted_refresh_resumes_after_last_completed_job(
    spark, empty_source, tmp_path, monkeypatch
):
    started_jobs = []
    remaining_failures = Counter(train_completion=1)

    def make_job_spy(name: str):
        job = getattr(refresh_module, name)

        def wrapper(*args, **kwargs):
            started_jobs.append(name)
            if remaining_failures[name]:
                remaining_failures[name] -= 1
                raise InterruptedError(name)
            return job(*args, **kwargs)

        return wrapper

    for name in JOBS:
        monkeypatch.setattr(refresh_module, name, make_job_spy(name))

    with pytest.raises(InterruptedError):
        refresh(spark, empty_source, str(tmp_path), CONFIG)
    assert set(refresh(spark, empty_source, str(tmp_path), CONFIG).first()) == {0}
    refresh(spark, empty_source, str(tmp_path), CONFIG)
    assert started_jobs == JOBS[:3] + JOBS[2:]

    started_jobs.clear()
    (tmp_path / "results/alerts/_SUCCESS").unlink()
    refresh(spark, empty_source, str(tmp_path), CONFIG)
    assert started_jobs == ["plan_day"]

    # Once a run for another date starts overwriting the workspace, the completed date must rerun fully.
    remaining_failures["curate"] = 2
    for config in (replace(CONFIG, today=day(1)), CONFIG):
        with pytest.raises(InterruptedError, match="curate"):
            refresh(spark, empty_source, str(tmp_path), config)


def test_refresh_processes_later_upload_on_same_day(spark, tmp_path):
    tables = make_simple_catalog([make_campaign(1)], [(1, 20.0, None)])
    for impressions in (4, 10):
        source = write_source(
            tmp_path / "raw", ad_events=[make_event()] * impressions, **tables
        )
        refresh(spark, source, str(tmp_path), CONFIG)
        assert [
            row["delivered"] for row in read_stored_rows(tmp_path, "results/pacing")
        ] == [impressions]


def test_backfill_covers_every_day_since_first_upload(runs):
    summaries = index_by_key(runs["whole backfill"], "as_of")
    assert {as_of: row.campaigns_monitored for as_of, row in summaries.items()} == {
        **{day(offset): 1 for offset in (-3, -2, -1)},
        TODAY: 2,
    }


def test_backfill_is_point_in_time_correct(runs, folder):
    summaries = index_by_key(runs["backfill"], "as_of")
    assert {
        as_of: (row.on_track, row.under_pacing) for as_of, row in summaries.items()
    } == {
        day(-1): (0, 1),
        TODAY: (1, 1),
    }
    delivered = [
        index_by_key(
            read_stored_rows(folder, f"{as_of}/results/pacing"), "campaign_id"
        )[1]["delivered"]
        for as_of in sorted(summaries)
    ]
    assert delivered == [2, 10]

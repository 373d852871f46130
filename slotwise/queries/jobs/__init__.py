"""Queries that run jobs end to end from raw tables in a new workspace and return their output."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from slotwise.config import Config, date_range
from slotwise.plans import incremental
from slotwise.plans.curate import curate, summarize_tables, export_csv
from slotwise.plans.daily import forecast_days
from slotwise.plans.refresh import backfill, refresh
from slotwise.plans.review import review_plan
from slotwise.plans.training import (
    train_capacity,
    train_completion,
    train_final_completion,
)
from slotwise.queries import DEFAULT_CONFIG
from slotwise.sources.files import join_path
from slotwise.sources.raw import read_log
from slotwise.sources.scratch import new_scratch_path
from slotwise.sources.tables import TableFolder

# Lookback windows in days, ending today, for the incremental jobs when run as queries.
MERGED_DAYS = 3
RESTATED_DAYS = 7
# Forecast horizon in days, starting tomorrow.
OUTLOOK_DAYS = 14
# Days of late-arriving uploads after a plan's target day to include in its review.
REVIEW_DELAY_DAYS = 1


def curate_tables(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Run curation and summarize each of its six output tables."""
    return summarize_tables(
        curate(spark, source, new_scratch_path(spark, "curated"), config)
    )


def curated_csv_reload(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Export the curated tables to CSV, and return the reloaded ``campaigns_cleaned`` table."""
    reloaded = export_csv(
        spark,
        _prepare_curated_folder(spark, source, config),
        new_scratch_path(spark, "csv"),
    )
    return reloaded["campaigns_cleaned"]


def train_capacity_model(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Run curation, train the capacity model, and return its holdout forecasts."""
    curated_path = _prepare_curated_folder(spark, source, config)
    return train_capacity(
        spark, curated_path, new_scratch_path(spark, "models"), config
    )


def train_completion_model(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Run curation, train both models, and return the out-of-fold completion predictions."""
    curated_path = _prepare_curated_folder(spark, source, config)
    models_path = new_scratch_path(spark, "models")
    train_capacity(spark, curated_path, models_path, config)
    return train_completion(spark, curated_path, models_path, config).drop(
        "unlimited_ratio"
    )


def final_completion_model(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Run curation, fit the completion model with ``max_trees``, and return its fitted values."""
    curated_path = _prepare_curated_folder(spark, source, config)
    return train_final_completion(
        spark, curated_path, new_scratch_path(spark, "models"), config
    )


def capacity_outlook(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Run curation, train the capacity model, and forecast every zone for the next 14 days."""
    curated_path = _prepare_curated_folder(spark, source, config)
    models_path = new_scratch_path(spark, "models")
    train_capacity(spark, curated_path, models_path, config)
    days = date_range(config.tomorrow, config.today + timedelta(days=OUTLOOK_DAYS))
    results_path = new_scratch_path(spark, "results")
    return forecast_days(
        spark, curated_path, models_path, results_path, config, days=days
    )


def daily_plan(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Run the daily plan on newly trained models, and return its pacing report."""
    return TableFolder(spark, _prepare_results_folder(spark, source, config)).read(
        "pacing"
    )


def plan_vs_actual(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Build tomorrow's plan from uploads as of today, then compare it with actual delivery."""
    results_path = _prepare_results_folder(spark, source, config)
    review_path = new_scratch_path(spark, "review")
    review_dates = config.tomorrow, config.tomorrow + timedelta(days=REVIEW_DELAY_DAYS)
    return review_plan(
        spark, read_log(spark, source), results_path, review_path, config, *review_dates
    )


def full_refresh(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Run all four jobs, and return summary counts for the daily plan."""
    return refresh(spark, source, new_scratch_path(spark, "workspace"), config)


def daily_plan_backfill(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Backfill all four jobs from the first upload date, and return summary counts per day."""
    return backfill(spark, source, new_scratch_path(spark, "backfill"), config)


def delivery_incremental_merge(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Bulk load older uploads, merge recent ones one day at a time, and return the stored table.

    Today's upload is submitted twice to simulate a scheduler retry.
    """
    log = read_log(spark, source)
    output_path = new_scratch_path(spark, "delivery")
    days = date_range(config.first_upload, config.today)
    historical_days = days[:-MERGED_DAYS]
    recent_days = days[-MERGED_DAYS:]
    for upload_days in [
        historical_days,
        *([day] for day in recent_days),
        recent_days[-1:],
    ]:
        incremental.merge_uploads(log, output_path, upload_days, config)
    return incremental.get_delivery_table(spark, output_path).read()


def zone_daily_restatement(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Write zone history as of a week ago, restate it as of today, and return the changes."""
    log = read_log(spark, source)
    output_path = new_scratch_path(spark, "zone-history")
    last_week = config.today - timedelta(days=RESTATED_DAYS)
    incremental.restate_zone_daily(log, output_path, replace(config, today=last_week))
    return incremental.restate_zone_daily(log, output_path, config)


def _prepare_curated_folder(spark: SparkSession, source: str, config: Config) -> str:
    curated_path = new_scratch_path(spark, "curated")
    curate(spark, source, curated_path, config)
    return curated_path


def _prepare_results_folder(spark: SparkSession, source: str, config: Config) -> str:
    workspace = new_scratch_path(spark, "workspace")
    refresh(spark, source, workspace, config)
    return join_path(workspace, "results")

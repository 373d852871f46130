"""Queries for zone history and capacity model features, forecasts and error metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotwise.config import Config
from slotwise.models.trees import TreeModel
from slotwise.operators import evaluation, zone_history
from slotwise.operators.completion_features import with_holdout_zpr
from slotwise.operators.rollups import BY_CAMPAIGN, BY_PLACEMENT, BY_ZONE
from slotwise.plans.daily import write_zone_forecasts
from slotwise.plans.facts import Facts, Traffic
from slotwise.plans.training import CAPACITY_HOLDOUT, CAPACITY_MODEL
from slotwise.queries import DEFAULT_CONFIG
from slotwise.sources.scratch import materialize, new_scratch_path, new_scratch_tables


def zone_rates(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return each zone's daily impressions per flight, which normalizes for fleet size."""
    return Traffic.from_raw(spark, source, config, BY_PLACEMENT).rates


def zone_training_series(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return a daily time series for each zone name with enough history for training."""
    return zone_history.build_training_series(
        zone_rates(spark, source, config), config.min_training_days
    )


def zone_lag_features(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Compute lag, rolling mean, volatility and gap features per zone-day from prior rows only."""
    rates = Traffic.from_raw(spark, source, config, BY_ZONE).rates
    series = zone_history.build_training_series(rates, config.min_training_days)
    features = zone_history.with_lag_features(series)
    return features.select(
        *evaluation.ZONE_DAY_KEY, "imp_per_flight", *zone_history.HISTORY_FEATURES
    )


def campaign_daily_demand(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return impressions served to date and remaining daily demand per campaign and active day."""
    demand = Facts.from_raw(spark, source, config, BY_CAMPAIGN).daily_demand()
    return demand.select(
        "campaign_id", "event_date", "served_to_date", "remaining_days", "daily_demand"
    )


def zone_demand(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return outstanding booked demand and its paid share per zone and day."""
    return Facts.from_raw(spark, source, config, BY_CAMPAIGN).zone_demand()


def capacity_features(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Build the capacity model's training table: history, demand, calendar, category and target."""
    return Facts.from_raw(spark, source, config, BY_PLACEMENT).capacity_features()


def capacity_time_split(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return the time-based train/test assignment of each zone-day."""
    zone_days = Traffic.from_raw(spark, source, config, BY_ZONE).split_history()
    return zone_days.select(*evaluation.ZONE_DAY_KEY, "split_date", "split")


def zone_serving_features(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Build each zone's serving features for tomorrow from its latest history and booked demand."""
    facts = Facts.from_raw(spark, source, config, BY_PLACEMENT)
    return facts.serving_features().drop("target_date")


def baseline_capacity(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Forecast tomorrow's impressions per zone with the moving-average baseline."""
    return Traffic.from_raw(spark, source, config, BY_ZONE).baseline_capacity()


def baseline_holdout(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return the moving-average forecast and actual-to-forecast ratio per holdout zone-day."""
    return with_holdout_zpr(
        Traffic.from_raw(spark, source, config, BY_ZONE).baseline_holdout()
    )


def baseline_forecast_errors(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Compute error metrics for the moving-average baseline on the holdout dates."""
    return evaluation.compute_forecast_errors(baseline_holdout(spark, source, config))

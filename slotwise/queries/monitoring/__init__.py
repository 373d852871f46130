"""Monitoring queries for campaign pacing, alerts, feature drift and fleet-wide delivery drops."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from slotwise.config import Config
from slotwise.operators import drift, fleet, monitoring, pacing, rollups
from slotwise.operators.alert_history import (
    evaluate_alerts,
    build_performance_history,
    build_severity_history,
)
from slotwise.operators.capacity_features import NUMERIC_FEATURES
from slotwise.operators.completion_features import COMPLETION_FEATURES
from slotwise.operators.events import dated_events
from slotwise.operators.labels import label_completed_campaigns
from slotwise.operators.rollups import BY_CAMPAIGN, BY_DELIVERY, BY_FLIGHT, BY_ZONE
from slotwise.plans.facts import Facts, read_bookings
from slotwise.plans.planner import Planner
from slotwise.queries import DEFAULT_CONFIG
from slotwise.queries.catalog import distinct_campaigns
from slotwise.session import run_concurrently
from slotwise.sources.raw import read_log
from slotwise.sources.scratch import materialize, new_scratch_tables


def campaign_pacing(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Classify each live campaign's delivery against a linear plan: behind, on track or ahead."""
    events = dated_events(read_log(spark, source), config)
    pacing_df = pacing.campaign_pacing(
        distinct_campaigns(spark, source, config), events, config
    )
    return pacing_df.select(*pacing.PACING_COLUMNS)


def pacing_history(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return daily pacing and status duration, using only the uploads available as of each day."""
    events = dated_events(read_log(spark, source), config)
    return pacing.build_pacing_history(
        distinct_campaigns(spark, source, config), events, config
    )


def campaign_catch_up(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Report whether each live campaign's zones have the capacity to deliver its plan on time."""
    monitored = _build_planner(spark, source, config).monitored()
    return monitored.select(
        "campaign_id",
        "remaining_impressions",
        "remaining_days",
        "needed_daily",
        "available_daily",
        "feasibility",
    )


def campaign_severity(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return each live campaign's severity level, based on pacing and zone performance."""
    monitored = _build_planner(spark, source, config).monitored()
    return monitored.select(
        "campaign_id", "campaign_name", "pacing_ratio", "avg_zone_zpr", "pi", "severity"
    )


def campaign_alerts(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Write and return an alert with a root-cause message for each critical or warning campaign."""
    alerts = monitoring.build_campaign_alerts(
        _build_planner(spark, source, config).monitored()
    )
    return new_scratch_tables(spark, "results").write("alerts", alerts)


def alert_backtest(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Backtest daily alerts on completed campaigns: detections, lead time and false positives."""
    grains = [
        rollups.with_upload_day(grain) for grain in (BY_CAMPAIGN, BY_ZONE, BY_FLIGHT)
    ]
    log = read_log(spark, source)
    (campaign_delivery, zone_delivery, flights), (campaigns, placements) = (
        run_concurrently(
            spark,
            partial(rollups.roll_up_log, log, config, grains, ["served_impressions"]),
            partial(read_bookings, spark, source, config),
        )
    )
    campaign_totals = rollups.served_per_campaign(
        campaign_delivery, "total_served_impressions"
    )
    completed_campaigns = campaigns.where(campaigns["end_date"] <= config.today)
    pacing_df = materialize(
        pacing.build_pacing_history(
            completed_campaigns, rollups.filter_valid_dates(campaign_delivery), config
        ),
        "pacing",
    )
    performance = build_performance_history(
        rollups.filter_valid_dates(zone_delivery),
        rollups.filter_valid_dates(flights),
        config,
    )
    return evaluate_alerts(
        label_completed_campaigns(campaign_totals, campaigns, config.today),
        build_severity_history(pacing_df, placements, performance, config),
    )


def feature_drift(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Measure drift between the training features and today's serving features for both models."""
    facts = Facts.from_raw(spark, source, config, BY_DELIVERY)

    def build_capacity_inputs() -> drift.ModelInputs:
        train_features = facts.split_capacity_features().where("split = 'train'")
        return drift.ModelInputs(
            NUMERIC_FEATURES, train_features, facts.serving_features()
        )

    def build_completion_inputs() -> drift.ModelInputs:
        train_features = facts.completion_features(facts.traffic.baseline_holdout())
        planner = Planner.without_model(facts)
        live_features = planner.live_features(planner.monitored())
        return drift.ModelInputs(COMPLETION_FEATURES, train_features, live_features)

    inputs = run_concurrently(spark, build_capacity_inputs, build_completion_inputs)
    return drift.compute_feature_drift(
        dict(zip(("capacity", "completion"), inputs, strict=True))
    )


def fleet_alert(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Report whether the carrier's recent impressions are well below its long-term average."""
    fleet_daily = rollups.fleet_daily(dated_events(read_log(spark, source), config))
    fleet_daily = materialize(fleet_daily.drop("active_tails"), "fleet-daily")
    return fleet.fleet_alert(
        fleet_daily, fleet.fleet_metrics(fleet_daily, config.thresholds), config
    )


def daily_digest(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return today's five highest-priority campaigns and five most severe alerts."""
    planner = _build_planner(spark, source, config)
    alerts = monitoring.build_campaign_alerts(planner.monitored())
    return monitoring.build_daily_digest(planner.second_scores(), alerts)


def _build_planner(spark: SparkSession, source: str, config: Config) -> Planner:
    return Planner.without_model(
        Facts.from_raw(spark, source, config, BY_ZONE, BY_CAMPAIGN)
    )

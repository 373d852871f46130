"""Daily job: forecast capacity, score campaigns, allocate, monitor, raise alerts and rescore."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, struct

from slotwise.config import Config
from slotwise.functions.categories import CATEGORY_INDICATORS
from slotwise.functions.numeric import fill_null
from slotwise.models.capacity import forecast_capacity
from slotwise.models.completion import predict_completion
from slotwise.models.trees import TreeModel
from slotwise.operators import allocation, fleet, monitoring, pacing, priority
from slotwise.plans.facts import Facts
from slotwise.plans.planner import Planner
from slotwise.plans.reporting import publish_reports
from slotwise.plans.training import CAPACITY_MODEL, COMPLETION_MODEL
from slotwise.session import run_concurrently
from slotwise.sources.files import join_path
from slotwise.sources.schemas import CURATED_SCHEMAS
from slotwise.sources.scratch import leaves_no_scratch, materialize
from slotwise.sources.tables import TableFolder

RUN_SUMMARY = "run_summary"
ALLOCATION_TABLES = ("allocations", "feasibility", "zone_utilization")
RESULT_TABLES = (
    "zone_forecasts",
    "priorities",
    *ALLOCATION_TABLES,
    "allocation_quality",
    "pacing",
    "alerts",
    "fleet_alert",
    "digest",
    RUN_SUMMARY,
)
RUN_SUMMARY_SCHEMA = """
    zones_forecast bigint, total_capacity double, campaigns_scored bigint, allocations bigint,
    high_confidence bigint, medium_confidence bigint, low_confidence bigint, zone_conflicts bigint,
    campaigns_monitored bigint, on_track bigint, under_pacing bigint, over_pacing bigint,
    alerts bigint"""


@leaves_no_scratch
def plan_day(
    spark: SparkSession,
    curated: str,
    models: str,
    results: str,
    config: Config,
    table_format: str = "parquet",
) -> dict[str, DataFrame]:
    """Overwrite all tables in ``results``, including empty ones, and return the written tables."""
    curated_folder = TableFolder(spark, curated, table_format)
    results_folder = TableFolder(spark, results, table_format)
    facts, capacity_model, completion_model = run_concurrently(
        spark,
        partial(Facts.from_curated, curated_folder, config),
        partial(TreeModel.load, spark, join_path(models, CAPACITY_MODEL)),
        partial(TreeModel.load, spark, join_path(models, COMPLETION_MODEL)),
    )
    forecasts = write_zone_forecasts(facts, capacity_model, results_folder)
    planner = Planner(facts, forecasts)
    allocation_tables, monitoring_tables = run_concurrently(
        spark,
        partial(write_allocation, planner, results_folder),
        partial(_write_monitoring, planner, completion_model, results_folder),
    )
    tables = {"zone_forecasts": forecasts, **allocation_tables, **monitoring_tables}

    fleet_metrics = curated_folder.read(
        "fleet_metrics", CURATED_SCHEMAS["fleet_metrics"]
    )
    reports = {
        "fleet_alert": fleet.fleet_alert(
            facts.traffic.fleet_daily, fleet_metrics, config
        ),
        "digest": monitoring.build_daily_digest(tables["priorities"], tables["alerts"]),
        RUN_SUMMARY: summarize_run(tables),
    }
    return {**tables, **publish_reports(results_folder, reports)}


@leaves_no_scratch
def forecast_days(
    spark: SparkSession,
    curated: str,
    models: str,
    results: str,
    config: Config,
    table_format: str = "parquet",
    days: Sequence[date] = (),
) -> DataFrame:
    """Write and return ``capacity_outlook``, the zone forecasts for ``days`` (default: tomorrow).

    Each date uses its own booking and calendar features with the history as of today, so forecasts
    are not recursive. Daily totals are published as ``outlook_summary``.
    """
    days = days or [config.tomorrow]
    facts = Facts.from_curated(TableFolder(spark, curated, table_format), config)
    model = TreeModel.load(spark, join_path(models, CAPACITY_MODEL))
    results_folder = TableFolder(spark, results, table_format)
    forecasts = _build_zone_forecasts(facts, model, days).drop(*CATEGORY_INDICATORS)
    outlook = results_folder.write("capacity_outlook", forecasts)
    summary = outlook.groupBy("target_date").agg(
        count("*").alias("zones_forecast"),
        F.max("recent_flights").alias("recent_flights"),
        F.sum("daily_capacity").alias("total_capacity"),
    )
    publish_reports(results_folder, {"outlook_summary": summary.orderBy("target_date")})
    return outlook


def write_zone_forecasts(
    facts: Facts, model: TreeModel, folder: TableFolder
) -> DataFrame:
    """Forecast each zone's capacity for tomorrow and write it with the input features."""
    return folder.write(
        "zone_forecasts", _build_zone_forecasts(facts, model, [facts.config.tomorrow])
    )


def write_allocation(
    planner: Planner, folder: TableFolder, names: Sequence[str] = ALLOCATION_TABLES
) -> dict[str, DataFrame]:
    """Solve the allocation once, write its tables and report the solution's certified quality.

    ``names`` selects which of the ``ALLOCATION_TABLES`` to write.
    """
    thresholds = planner.config.thresholds
    campaigns = planner.facts.campaigns
    result = allocation.allocate(planner.edges(), planner.config.pricing)
    feasibility = allocation.compute_campaign_feasibility(
        result.amounts, campaigns, thresholds
    )
    utilization = allocation.zone_utilization(result.amounts, thresholds)
    tables = {
        "allocations": result.report,
        "feasibility": feasibility.orderBy("fulfillment_pct", "campaign_id"),
        "zone_utilization": utilization.orderBy(desc("utilization_pct"), "zone_name"),
    }
    written_tables, reports = run_concurrently(
        folder.spark,
        partial(folder.write_all, {name: tables[name] for name in names}),
        partial(publish_reports, folder, {"allocation_quality": result.quality}),
    )
    return {**written_tables, **reports}


def summarize_run(results: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate a day's result tables into one row of metrics; empty tables yield 0."""

    def count_matching(column: str, value: str) -> Column:
        return count_if(col(column) == value)

    row_count = count("*")
    metrics_by_table = {
        "zone_forecasts": {
            "zones_forecast": row_count,
            "total_capacity": fill_null(F.sum("daily_capacity"), 0.0),
        },
        "priorities": {"campaigns_scored": row_count},
        "allocations": {"allocations": row_count},
        "feasibility": {
            "high_confidence": count_matching("confidence", "High"),
            "medium_confidence": count_matching("confidence", "Medium"),
            "low_confidence": count_matching("confidence", "Low"),
        },
        "zone_utilization": {"zone_conflicts": count_if("is_conflict")},
        "pacing": {
            "campaigns_monitored": row_count,
            "on_track": count_matching("status", pacing.ON_TRACK),
            "under_pacing": count_matching("status", pacing.UNDER_PACING),
            "over_pacing": count_matching("status", pacing.OVER_PACING),
        },
        "alerts": {"alerts": row_count},
    }
    subqueries = {
        table: results[table]
        .agg(struct(*(v.alias(k) for k, v in metrics.items())))
        .scalar()
        for table, metrics in metrics_by_table.items()
    }
    single_row = results["pacing"].sparkSession.range(1, numPartitions=1)
    return single_row.withColumns(subqueries).select(
        *(f"{table}.*" for table in metrics_by_table)
    )


def _build_zone_forecasts(
    facts: Facts, model: TreeModel, days: Sequence[date]
) -> DataFrame:
    return forecast_capacity(
        model, facts.serving_features(days), facts.traffic.fleet_daily, days
    )


def _write_monitoring(
    planner: Planner, model: TreeModel, folder: TableFolder
) -> dict[str, DataFrame]:
    """Write the pacing report, alerts and pacing-adjusted priorities."""
    monitored = materialize(planner.monitored(), "monitored")
    predictions = predict_completion(model, planner.live_features(monitored)).select(
        "campaign_id", "predicted_final_delivery_pct"
    )
    enriched = materialize(
        monitored.join(predictions, "campaign_id", "left"), "predicted"
    )
    alerts = monitoring.build_campaign_alerts(
        enriched, col("predicted_final_delivery_pct")
    )
    priorities = priority.with_queue_position(planner.second_scores(monitored))
    tables = {
        "priorities": priorities.orderBy("queue_position"),
        "pacing": monitoring.build_pacing_report(enriched).orderBy(
            *monitoring.alert_order()
        ),
        "alerts": alerts.orderBy(*monitoring.alert_order()),
    }
    return folder.write_all(tables)

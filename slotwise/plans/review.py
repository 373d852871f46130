"""Plan review job: compare a stored daily plan with actual delivery on its target day."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from slotwise.config import Config
from slotwise.operators import follow_up
from slotwise.operators.events import dated_events, is_impression
from slotwise.plans.reporting import publish_reports
from slotwise.sources.scratch import leaves_no_scratch, materialize
from slotwise.sources.tables import TableFolder


@leaves_no_scratch
def review_plan(
    spark: SparkSession,
    log: DataFrame,
    results: str,
    destination: str,
    config: Config,
    target_day: date,
    last_upload: date,
    table_format: str = "parquet",
) -> DataFrame:
    """Write and return ``plan_vs_actual`` for the plan in ``results``, without modifying the plan.

    Totals are written to ``plan_shortfall``. Aircraft uploads arrive late, so rerun with a later
    ``last_upload`` to include them; each run overwrites both tables.
    """
    plan_folder = TableFolder(spark, results, table_format)
    allocations = plan_folder.read("allocations").selectExpr(
        "CAST(campaign_id AS bigint)",
        "zone_name",
        "CAST(allocated_impressions AS double)",
    )
    forecasts = plan_folder.read("zone_forecasts").selectExpr(
        "zone_name", "CAST(daily_capacity AS double)"
    )
    events = dated_events(log, replace(config, today=last_upload), [target_day])
    plan_and_delivery = follow_up.join_plan_and_delivery(
        allocations, events.where(is_impression())
    )

    output_folder = TableFolder(spark, destination, table_format)
    comparison = follow_up.compare_plan_to_actual(
        materialize(plan_and_delivery, "pairs"), forecasts
    )
    stored_comparison = output_folder.write("plan_vs_actual", comparison)
    publish_reports(
        output_folder,
        {"plan_shortfall": follow_up.summarize_shortfall(stored_comparison)},
    )
    return stored_comparison

"""Derive catch-up feasibility, severity, alerts and reports from campaign pacing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, lit, when

from slotwise.config import Thresholds
from slotwise.functions.dates import days_between
from slotwise.functions.messages import format_root_cause
from slotwise.functions.numeric import clip, round_half_even, round_to_long
from slotwise.operators.priority import queue_order
from slotwise.operators.ranking import get_top_rows

ALERTED_SEVERITIES = ("CRITICAL", "WARNING")
DIGEST_LENGTH = 5


def with_catch_up(pacing: DataFrame, today: date) -> DataFrame:
    """Add each campaign's required daily volume and whether its zones alone could supply it."""
    remaining = clip(col("planned") - col("delivered"), low=0.0)
    remaining_days = days_between(lit(today), "end_date", at_least=1)
    needed_daily = remaining / remaining_days
    return pacing.withColumns(
        {
            "remaining_impressions": remaining,
            "remaining_days": remaining_days,
            "needed_daily": needed_daily,
            "feasibility": when(needed_daily <= col("available_daily"), "OK").otherwise(
                "At Risk"
            ),
        }
    )


def with_severity(pacing: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add the performance index ``pi`` (pacing ratio times mean zone ZPR) and its severity."""
    performance_index = col("pi")
    severity = (
        when(performance_index < thresholds.critical_index, "CRITICAL")
        .when(performance_index < thresholds.warning_index, "WARNING")
        .when(performance_index < thresholds.watch_index, "WATCH")
        .otherwise("OK")
    )
    return pacing.withColumn(
        "pi", col("pacing_ratio") * col("avg_zone_zpr")
    ).withColumn("severity", severity)


def build_campaign_alerts(monitored: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return critical and warning campaigns with any ``extra_cols`` and a root-cause message."""
    return monitored.where(col("severity").isin(*ALERTED_SEVERITIES)).select(
        "campaign_id",
        "campaign_name",
        "severity",
        round_half_even("pi", 4).alias("pi"),
        round_half_even("pacing_ratio", 4).alias("pacing_ratio"),
        *extra_cols,
        format_root_cause("pacing_ratio", "avg_zone_zpr").alias("root_cause"),
    )


def build_pacing_report(monitored: DataFrame) -> DataFrame:
    """Format monitored campaigns for reporting. Classifications are based on unrounded values."""
    return monitored.select(
        "campaign_id",
        "campaign_name",
        "revenue_type",
        "planned",
        "delivered",
        round_half_even("delivery_pct", 1).alias("delivery_pct"),
        round_half_even("pacing_ratio", 4).alias("pacing_ratio"),
        "status",
        round_to_long("needed_daily").alias("needed_daily"),
        round_to_long("available_daily").alias("available_daily"),
        "feasibility",
        "remaining_days",
        round_half_even("pi", 4).alias("pi"),
        "predicted_final_delivery_pct",
        "severity",
    )


def alert_order() -> list[Column]:
    """Return the alert sort keys: performance index ascending, ties broken by campaign ID."""
    return [asc("pi"), asc("campaign_id")]


def build_daily_digest(
    scores: DataFrame, alerts: DataFrame, top_n: int = DIGEST_LENGTH
) -> DataFrame:
    """Return the highest-priority campaigns and the most severe alerts as two ranked sections."""
    common_cols = ("place", "campaign_id", "campaign_name")
    top_priorities = get_top_rows(scores, queue_order(), top_n, "place").selectExpr(
        "'priority' AS section",
        *common_cols,
        "priority_score AS score",
        "string(NULL) AS severity",
    )
    top_alerts = get_top_rows(alerts, alert_order(), top_n, "place").selectExpr(
        "'alert' AS section", *common_cols, "pi AS score", "severity"
    )
    return top_priorities.unionByName(top_alerts)

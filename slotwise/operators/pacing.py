"""Current and historical campaign pacing against a linear delivery plan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_format, datediff, lag, lit, when

from slotwise.config import Config, Thresholds
from slotwise.functions.numeric import fill_null, safe_divide
from slotwise.operators.demand import explode_campaign_days
from slotwise.operators.joins import with_totals_as_of
from slotwise.operators.rollups import served_per_campaign, sums

UNDER_PACING = "Under-Pacing"
ON_TRACK = "On-Track"
OVER_PACING = "Over-Pacing"

PACING_COLUMNS = (
    "campaign_id",
    "campaign_name",
    "revenue_type",
    "planned",
    "delivered",
    "days_elapsed",
    "expected",
    "delivery_pct",
    "pacing_ratio",
    "status",
)


def campaign_pacing(
    campaigns: DataFrame, delivery: DataFrame, config: Config
) -> DataFrame:
    """Return the monitored campaigns with their original columns plus ``PACING_COLUMNS``.

    All of a campaign's delivery is counted, regardless of event date.
    """
    monitored = (
        campaigns.where("is_monitored")
        .join(served_per_campaign(delivery, "delivered"), "campaign_id", "left")
        .withColumn("delivered", fill_null("delivered", 0))
    )
    return _with_pacing(monitored, lit(config.today), config.thresholds)


def build_pacing_history(
    campaigns: DataFrame, events: DataFrame, config: Config
) -> DataFrame:
    """Compute point-in-time pacing for each day, using only the uploads received by that day.

    Both windows share one shuffle, and each window partition is bounded by a campaign's scheduled
    days and upload days.
    """
    plans = campaigns.where(col("planned_impression") > 0).select(
        "campaign_id",
        "start_date",
        "end_date",
        "planned_impression",
        "campaign_duration_days",
    )
    days = (
        explode_campaign_days(plans, config.first_upload, config.today, "as_of")
        .where(col("start_date") < col("as_of"))
        .withColumn("dt", date_format("as_of", "yyyyMMdd"))
    )
    uploads = events.groupBy("campaign_id", "dt").agg(*sums(["served_impressions"]))
    snapshots = with_totals_as_of(
        days, uploads, "campaign_id", "dt", {"delivered": "served_impressions"}
    )

    window = Window.partitionBy("campaign_id").orderBy("dt")
    status_changed = ~col("status").eqNullSafe(lag("status").over(window))
    status_since = F.max("changed_on").over(window)
    return (
        _with_pacing(snapshots, col("as_of"), config.thresholds)
        .withColumn("changed_on", when(status_changed, col("as_of")))
        .withColumn("days_in_status", datediff("as_of", status_since) + 1)
        .select(
            "campaign_id",
            "as_of",
            "delivered",
            "pacing_ratio",
            "status",
            "days_in_status",
        )
    )


def _with_pacing(
    df: DataFrame, as_of_date: Column, thresholds: Thresholds
) -> DataFrame:
    planned = col("planned_impression")
    days_elapsed = datediff(as_of_date, "start_date")
    expected = planned * (days_elapsed / col("campaign_duration_days"))
    status = (
        when(col("pacing_ratio") > thresholds.over_pacing, OVER_PACING)
        .when(col("pacing_ratio") < thresholds.under_pacing, UNDER_PACING)
        .otherwise(ON_TRACK)
    )
    return df.withColumns(
        {
            "planned": planned,
            "days_elapsed": days_elapsed,
            "expected": expected,
            "delivery_pct": col("delivered") / planned * 100,
            "pacing_ratio": safe_divide("delivered", expected, 1.0),
        }
    ).withColumn("status", status)

"""Label finished campaigns by whether they delivered their planned impressions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from slotwise.functions.numeric import round_half_even


def merge_renamed_campaigns(totals: DataFrame) -> DataFrame:
    """Merge totals logged under multiple names into one row per campaign, with the minimum name."""
    return totals.groupBy("campaign_id").agg(
        F.min("campaign_name").alias("campaign_name"),
        F.max("zones_per_campaign").alias("zones_per_campaign"),
        F.sum("total_served_impressions").alias("total_served_impressions"),
    )


def filter_finished_campaigns(campaigns: DataFrame, today: date) -> DataFrame:
    """Return campaigns with planned impressions that ended on or before ``today``."""
    return campaigns.where((col("end_date") <= today) & (col("planned_impression") > 0))


def label_completed_campaigns(
    totals: DataFrame, campaigns: DataFrame, today: date
) -> DataFrame:
    """Label finished campaigns that had planned impressions: 1 if under-delivered, else 0.

    ``totals`` has one row per campaign with ``total_served_impressions``; its columns are kept.
    """
    planned = col("planned_impression")
    served = col("total_served_impressions")
    finished = filter_finished_campaigns(campaigns, today).select(
        "campaign_id", "planned_impression", "end_date", "revenue_type", "goal_type"
    )
    return totals.join(finished, "campaign_id").withColumns(
        {
            "label": (served < planned).cast("int"),
            "delivery_pct": round_half_even(served / planned * 100, 2),
        }
    )

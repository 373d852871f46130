"""Outstanding daily demand of running campaigns, per campaign and per booked zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
)

from slotwise.config import Config
from slotwise.functions.dates import date_array, days_between
from slotwise.functions.numeric import clip, safe_divide
from slotwise.operators.joins import salted_join, with_totals_as_of
from slotwise.operators.rollups import served_per_campaign


def explode_campaign_days(
    campaigns: DataFrame, first_date: date, last_date: date, date_col: str
) -> DataFrame:
    """Explode campaigns to one row per active day from ``first_date`` through ``last_date``."""
    start = greatest("start_date", lit(first_date))
    end = least("end_date", lit(last_date))
    active_campaigns = campaigns.where(col("start_date").isNotNull() & (start <= end))
    return active_campaigns.withColumn(date_col, explode(sequence(start, end)))


def daily_demand(
    campaigns: DataFrame,
    campaign_daily: DataFrame,
    fleet_daily: DataFrame,
    config: Config,
) -> DataFrame:
    """Compute each campaign's outstanding demand on every active day present in ``fleet_daily``.

    Impressions served to date include that day's delivery.
    """
    plans = campaigns.select(
        "campaign_id", "start_date", "end_date", "planned_impression", "revenue_type"
    )
    campaign_days = explode_campaign_days(
        plans, config.first_event_date, config.last_event_date, "event_date"
    )
    # Safe to broadcast: there is at most one row per date in the configured event date range.
    logged_days = campaign_days.join(
        broadcast(fleet_daily.select("event_date")), "event_date", "left_semi"
    )
    totals = {"served_to_date": "served_impressions"}
    return _with_demand(
        with_totals_as_of(
            logged_days, campaign_daily, "campaign_id", "event_date", totals
        )
    )


def compute_outstanding_demand(
    campaigns: DataFrame, delivery: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Compute each campaign's demand, net of all delivery, for its active dates in ``days``."""
    campaign_days = (
        campaigns.join(
            served_per_campaign(delivery, "served_to_date"), "campaign_id", "left"
        )
        .fillna(0, subset="served_to_date")
        .withColumn("event_date", explode(date_array(days)))
    )
    return _with_demand(
        campaign_days.where("event_date BETWEEN start_date AND end_date")
    )


def zone_demand(demand: DataFrame, placements: DataFrame) -> DataFrame:
    """Sum demand by zone name and day, counting a campaign's full demand in each booked zone."""
    paid_count = count_if(col("revenue_type") == "paid")
    return (
        salted_join(
            placements.select("campaign_id", "zone_name"), demand, "campaign_id"
        )
        .groupBy("zone_name", "event_date")
        .agg(
            F.sum("daily_demand").alias("total_planned_daily_demand"),
            count("*").alias("booked_campaigns"),
            safe_divide(paid_count, count("revenue_type"), 0.0).alias("paid_ratio"),
        )
    )


def attach_demand(zone_days: DataFrame, demand: DataFrame) -> DataFrame:
    """Left-join :func:`zone_demand` output onto zone-days; demand is 0 without bookings."""
    return zone_days.join(demand, ["zone_name", "event_date"], "left").fillna(
        0.0, subset=["total_planned_daily_demand", "paid_ratio"]
    )


def _with_demand(campaign_days: DataFrame) -> DataFrame:
    outstanding = col("planned_impression") - col("served_to_date")
    return campaign_days.withColumn(
        "remaining_days", days_between("event_date", "end_date", at_least=1)
    ).withColumn("daily_demand", clip(outstanding, low=0.0) / col("remaining_days"))

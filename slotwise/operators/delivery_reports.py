"""Reports comparing campaign delivery with fleet-wide rates, bookings and per-flight caps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from slotwise.functions.numeric import clip, fill_null, safe_divide
from slotwise.operators.events import COUNTERS, IMPRESSION
from slotwise.operators.joins import splittable_join
from slotwise.operators.rollups import sums
from slotwise.sources.scratch import materialize


def compute_campaign_engagement(delivery: DataFrame) -> DataFrame:
    """Compute each campaign's CTR and video completion rate, and their ratios to fleet rates."""
    # Rows with a null campaign_id count towards fleet totals, so they are dropped only at the end.
    totals = materialize(
        delivery.groupBy("campaign_id").agg(*sums(COUNTERS)), "engagement"
    )
    rates = [
        safe_divide("clicks", "clickable_impressions", 0.0).alias("ctr"),
        safe_divide("complete_cnt", col("complete_cnt") + col("skip_cnt"), 0.0).alias(
            "video_completion_rate"
        ),
    ]
    fleet_rates = totals.agg(*sums(COUNTERS)).select(struct(*rates)).scalar()
    return (
        totals.where(col("campaign_id").isNotNull())
        .select("*", *rates, fleet_rates.alias("fleet"))
        .withColumns(
            {
                "ctr_index": safe_divide("ctr", "fleet.ctr", None),
                "completion_index": safe_divide(
                    "video_completion_rate", "fleet.video_completion_rate", None
                ),
            }
        )
        .drop("fleet")
    )


def reconcile_bookings(
    campaigns: DataFrame, placements: DataFrame, delivery: DataFrame
) -> DataFrame:
    """Reconcile bookings with delivery for every booked or delivered campaign and zone name pair.

    Also counts the impressions served outside the campaign's date range.
    """
    served = col("served_impressions")
    day = col("event_date")
    delivered = splittable_join(
        delivery.where(col("zone_name").isNotNull() & (served > 0)),
        campaigns.select("campaign_id", "start_date", "end_date"),
        "campaign_id",
    )
    booked = placements.select("campaign_id", "zone_name", lit(True).alias("is_booked"))

    def sum_served_if(condition: Column) -> Column:
        return fill_null(F.sum(when(condition, served)), 0)

    status = (
        when(count("is_booked") == 0, "unbooked")
        .when(F.sum(served) > 0, "delivered")
        .otherwise("idle")
    )
    return (
        delivered.unionByName(booked, allowMissingColumns=True)
        .groupBy("campaign_id", "zone_name")
        .agg(
            fill_null(F.sum(served), 0).alias("served_impressions"),
            sum_served_if(day < col("start_date")).alias("early_impressions"),
            sum_served_if(day > col("end_date")).alias("overrun_impressions"),
            status.alias("status"),
        )
    )


def count_impressions_per_flight(events: DataFrame, key: str) -> DataFrame:
    """Count impressions per non-null ``key`` and flight (one aircraft on one day)."""
    return (
        events.where(col("event_type") == IMPRESSION)
        .where(col(key).isNotNull() & col("tail_number").isNotNull())
        .groupBy(key, "tail_number", "event_day")
        .agg(count("*").alias("impressions"))
    )


def compute_flight_cap_breaches(campaigns: DataFrame, events: DataFrame) -> DataFrame:
    """Count over-cap flights and excess impressions for each campaign with a per-flight cap."""
    capped_campaigns = campaigns.select(
        "campaign_id", col("flight_impression_capping").alias("flight_cap")
    ).where(col("flight_cap") > 0)
    # Pre-aggregate flights by impression count so that even the largest campaign contributes few
    # rows to the join.
    impression_histogram = (
        count_impressions_per_flight(events, "campaign_id")
        .groupBy("campaign_id", "impressions")
        .agg(count("*").alias("flights"))
    )
    flights = col("flights")
    excess = clip(col("impressions") - col("flight_cap"), low=0.0)
    return (
        capped_campaigns.join(impression_histogram, "campaign_id", "left")
        .groupBy("campaign_id", "flight_cap")
        .agg(
            F.sum(flights).alias("flights"),
            F.max("impressions").alias("max_per_flight"),
            F.sum(when(excess > 0, flights)).alias("flights_over_cap"),
            F.sum(excess * flights).alias("excess_impressions"),
        )
        .fillna(0)
    )

"""Backtest daily alerts over all past days at once and evaluate them against campaign outcomes.

Inputs are aggregated by upload day. Each upload creates a new *version* of the affected event
dates, forward-filled over ``as_of`` dates until the next version. No day is computed separately.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    desc_nulls_last,
    expr,
    greatest,
    least,
    lit,
    row_number,
    size,
    when,
)

from slotwise.config import Config, date_range
from slotwise.functions.dates import format_day
from slotwise.functions.numeric import fill_null, safe_divide
from slotwise.operators.fleet import RECENT_DAYS
from slotwise.operators.joins import forward_fill, salted_join
from slotwise.operators.monitoring import ALERTED_SEVERITIES, with_severity
from slotwise.operators.supply import NEUTRAL_PERFORMANCE, PERFORMANCE_DAYS
from slotwise.operators.zone_history import SHORT_WINDOW_ROWS
from slotwise.sources.scratch import materialize


def build_performance_history(
    zones: DataFrame, flights: DataFrame, config: Config
) -> DataFrame:
    """Compute ``monitoring_zpr`` against the moving average per zone name and ``as_of`` date.

    Dates on which missing data makes the ratio neutral may be omitted.
    """
    fleet = materialize(_build_fleet_history(flights, config), "fleet-history")
    fleet_to_date = fleet.where("event_date <= as_of").withColumn(
        "recency", _recency_rank(["as_of"])
    )
    expected_fleet = (
        fleet_to_date.where(col("recency") <= RECENT_DAYS)
        .groupBy("as_of")
        .agg(avg("active_tails").alias("recent_flights"))
    )

    # Both broadcasts have at most one row per replayed day and event date in the configured range.
    zone_history = _build_zone_history(zones, fleet, config).join(
        broadcast(fleet), ["as_of", "event_date"]
    )
    rates = (
        zone_history.where("active_tails > 0")
        .withColumn(
            "recency", _recency_rank(["zone_name", "as_of"], desc_nulls_last("zone_id"))
        )
        .where(col("recency") <= SHORT_WINDOW_ROWS)
        .groupBy("zone_name", "as_of")
        .agg(
            expr("avg(impressions / active_tails) AS rate"), F.count("*").alias("days")
        )
        .where(col("days") == SHORT_WINDOW_ROWS)
    )
    actuals = (
        zone_history.where(col("event_date") >= date_sub("as_of", PERFORMANCE_DAYS))
        .groupBy("zone_name", "as_of")
        .agg((F.sum("impressions") / PERFORMANCE_DAYS).alias("daily_actual"))
    )
    zpr = safe_divide(
        "daily_actual", col("rate") * col("recent_flights"), NEUTRAL_PERFORMANCE
    )
    return (
        actuals.join(rates, ["zone_name", "as_of"])
        .join(broadcast(expected_fleet), "as_of")
        .select("zone_name", "as_of", zpr.alias("monitoring_zpr"))
    )


def build_severity_history(
    pacing_history: DataFrame,
    placements: DataFrame,
    performance: DataFrame,
    config: Config,
) -> DataFrame:
    """Compute ``severity`` for each campaign and ``as_of`` date in the pacing history."""
    campaign_days = pacing_history.select("campaign_id", "as_of", "pacing_ratio")
    avg_performance = (
        salted_join(placements, campaign_days, "campaign_id")
        .join(performance, ["zone_name", "as_of"], "left")
        .groupBy("campaign_id", "as_of")
        .agg(
            avg(fill_null("monitoring_zpr", NEUTRAL_PERFORMANCE)).alias("avg_zone_zpr")
        )
    )
    metrics = campaign_days.join(avg_performance, ["campaign_id", "as_of"], "left")
    return with_severity(
        metrics.fillna(NEUTRAL_PERFORMANCE, "avg_zone_zpr"), config.thresholds
    )


def evaluate_alerts(completed_campaigns: DataFrame, severities: DataFrame) -> DataFrame:
    """Return alert counts, lead time and alert outcome for each labelled campaign."""
    is_alert = col("severity").isin(*ALERTED_SEVERITIES)
    counts = {
        "monitored_days": F.count("*"),
        "alert_days": count_if(is_alert),
        "critical_days": count_if(col("severity") == "CRITICAL"),
    }
    alert_stats = severities.groupBy("campaign_id").agg(
        *(count.alias(name) for name, count in counts.items()),
        F.min(when(is_alert, col("as_of"))).alias("first_alert_date"),
    )
    has_alert = col("first_alert_date").isNotNull()
    outcome = (
        when(col("monitored_days").isNull(), "unmonitored")
        .when(col("label") == 1, when(has_alert, "caught").otherwise("overlooked"))
        .otherwise(when(has_alert, "false_alarm").otherwise("quiet"))
    )
    return completed_campaigns.join(alert_stats, "campaign_id", "left").select(
        "campaign_id",
        "label",
        "delivery_pct",
        *(fill_null(name, 0).alias(name) for name in counts),
        "first_alert_date",
        datediff("end_date", "first_alert_date").alias("lead_days"),
        outcome.alias("outcome"),
    )


def _build_fleet_history(flights: DataFrame, config: Config) -> DataFrame:
    """Return each event date's ``active_tails`` as of every day since its first upload."""
    first_seen = flights.groupBy("event_date", "tail_number").agg(
        F.min("dt").alias("dt")
    )
    cumulative_window = Window.partitionBy("event_date").orderBy("as_of")
    versions = (
        first_seen.groupBy("event_date", _first_as_of_date(config))
        .agg(F.count("tail_number").alias("new_tails"))
        .select(
            "event_date",
            "as_of",
            F.sum("new_tails").over(cumulative_window).alias("active_tails"),
        )
    )
    return forward_fill(versions, "event_date", "as_of", lit(config.today))


def _build_zone_history(
    zones: DataFrame, fleet: DataFrame, config: Config
) -> DataFrame:
    """Return each zone-day's ``impressions`` for every ``as_of`` date until it expires.

    A zone-day expires once it is over a week old and its zone name has rates on seven later
    dates. This keeps the table size linear rather than quadratic in the number of replayed days.
    """
    zone_day_key = ["zone_name", "event_date", "zone_id"]
    uploads = (
        zones.where("zone_name IS NOT NULL")
        .groupBy(*zone_day_key, _first_as_of_date(config))
        .agg(F.sum("served_impressions").alias("impressions"))
    )
    fleet_first_seen = (
        fleet.where("active_tails > 0")
        .groupBy("event_date")
        .agg(F.min("as_of").alias("flown"))
    )
    rate_available_date = when(col("flown").isNotNull(), greatest("seen", "flown"))
    lead_window = (
        Window.partitionBy("zone_name")
        .orderBy("event_date")
        .rowsBetween(1, SHORT_WINDOW_ROWS)
    )
    superseded_date = when(
        F.count(rate_available_date).over(lead_window) == SHORT_WINDOW_ROWS,
        F.max(rate_available_date).over(lead_window),
    )
    today = lit(config.today)
    retention_end = date_add("event_date", PERFORMANCE_DAYS)
    valid_until = least(
        greatest(coalesce(superseded_date, today), retention_end), today
    )
    expiry_dates = (
        uploads.groupBy("zone_name", "event_date")
        .agg(F.min("as_of").alias("seen"))
        .join(broadcast(fleet_first_seen), "event_date", "left")
        .select("zone_name", "event_date", valid_until.alias("last_use"))
    )
    cumulative_window = Window.partitionBy(zone_day_key).orderBy("as_of")
    versions = uploads.join(expiry_dates, ["zone_name", "event_date"]).withColumn(
        "impressions", F.sum("impressions").over(cumulative_window)
    )
    return forward_fill(versions, zone_day_key, "as_of", col("last_use"))


def _first_as_of_date(config: Config) -> Column:
    """Return the first replayed day to read an upload, comparing ``dt`` as a string as runs do."""
    days = lit(
        [format_day(day) for day in date_range(config.first_upload, config.today)]
    )
    day_offset = size(F.filter(days.cast("array<string>"), lambda day: day < col("dt")))
    return date_add(lit(config.first_upload), day_offset).alias("as_of")


def _recency_rank(keys: list[str], *tiebreakers: Column) -> Column:
    return row_number().over(
        Window.partitionBy(keys).orderBy(desc("event_date"), *tiebreakers)
    )

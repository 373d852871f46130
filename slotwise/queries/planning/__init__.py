"""Priority and allocation queries. They use moving-average capacity, so no model is needed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotwise.config import Config
from slotwise.operators import allocation, components, priority, supply
from slotwise.operators.rollups import BY_CAMPAIGN, BY_ZONE
from slotwise.plans.daily import ALLOCATION_TABLES, write_allocation
from slotwise.plans.facts import Facts, Traffic
from slotwise.plans.planner import Planner
from slotwise.queries import DEFAULT_CONFIG
from slotwise.sources.scratch import materialize, new_scratch_tables


def zone_performance(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each zone's ratio of recent delivery to forecast capacity."""
    traffic = Traffic.from_raw(spark, source, config, BY_ZONE)
    capacity = traffic.baseline_capacity()
    return supply.compute_zone_performance(
        traffic.delivery(BY_ZONE), capacity, config.today
    )


def campaign_supply(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return the total capacity and mean performance of each campaign's booked zones."""
    campaigns = _build_planner(spark, source, config).supply
    return campaigns.select(
        "campaign_id", "booked_zones", "available_daily", "avg_zone_zpr"
    )


def priority_scores(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Rank today's active campaigns by priority, before any pacing feedback."""
    return priority.with_queue_position(
        _build_planner(spark, source, config).first_scores()
    )


def rescored_priorities(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Rank campaigns after boosting the priority of those behind plan."""
    facts = Facts.from_raw(spark, source, config, BY_ZONE, BY_CAMPAIGN)
    return priority.with_queue_position(Planner.without_model(facts).second_scores())


def allocation_edges(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return today's campaign-zone edges with their weights and demand and capacity limits."""
    return _build_planner(spark, source, config).edges()


def optimal_allocation(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Allocate inventory to maximize priority-weighted delivery."""
    return _materialize_allocation_table(spark, source, config, "allocations")


def allocation_quality(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return the allocation's objective value and an upper bound on its optimality gap."""
    return _materialize_allocation_table(spark, source, config, "allocation_quality")


def campaign_feasibility(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return the allocation's coverage of each campaign's daily plan, with a confidence band."""
    return _materialize_allocation_table(spark, source, config, "feasibility")


def zone_utilization(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return each booked zone's utilization after allocation, and flag zones in conflict."""
    return _materialize_allocation_table(spark, source, config, "zone_utilization")


def equal_split_allocation(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return the fallback allocation: each zone's capacity split equally among its campaigns."""
    edges = materialize(allocation_edges(spark, source, config), "edges")
    return allocation.build_allocation_report(allocation.allocate_equally(edges))


def zone_shadow_prices(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the marginal value of one extra impression in each zone, in priority points."""
    return allocation.compute_shadow_prices(
        allocation_edges(spark, source, config), config.pricing
    )


def allocation_components(
    spark: SparkSession, source: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Find connected components of the campaign-zone graph; each can be allocated independently."""
    return components.find_allocation_components(
        allocation_edges(spark, source, config)
    )


def _build_planner(spark: SparkSession, source: str, config: Config) -> Planner:
    return Planner.without_model(Facts.from_raw(spark, source, config, BY_ZONE))


def _materialize_allocation_table(
    spark: SparkSession, source: str, config: Config, name: str
) -> DataFrame:
    planner = _build_planner(spark, source, config)
    folder = new_scratch_tables(spark, "results")
    return write_allocation(
        planner, folder, [name] if name in ALLOCATION_TABLES else []
    )[name]

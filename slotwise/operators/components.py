"""Find groups of campaigns that compete for the same zones, directly or transitively.

Groups are connected components, found with the large-star and small-star steps of Kiveris et al.
(2014). Each step is an aggregation and a join, the number of edges never grows, and even a long
chain needs only a logarithmic number of steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from slotwise.operators.joins import splittable_join
from slotwise.operators.pricing import filter_allocatable_edges
from slotwise.sources.scratch import materialize


def find_allocation_components(edges: DataFrame) -> DataFrame:
    """Return each allocatable campaign with its component's ID, size, demand and capacity."""
    allocatable = materialize(filter_allocatable_edges(edges).drop("weight"), "edges")
    # Represent each zone by its minimum campaign ID, giving one edge per campaign, not per pair.
    zones = allocatable.groupBy("zone_name").agg(
        F.min("campaign_id").alias("low"), F.max("zone_capacity").alias("capacity")
    )
    campaign_edges = splittable_join(allocatable, zones, "zone_name").selectExpr(
        "campaign_id AS high", "low"
    )
    roots = find_connected_components(campaign_edges).selectExpr(
        "high AS campaign_id", "low AS root"
    )

    zone_capacities = zones.selectExpr("low AS campaign_id", "capacity")
    members = materialize(
        allocatable.unionByName(zone_capacities, allowMissingColumns=True)
        .groupBy("campaign_id")
        .agg(
            F.max("planned_daily").alias("demand"),
            count("capacity").alias("zones"),
            F.sum("capacity").alias("capacity"),
        )
        .join(roots, "campaign_id", "left")
        .withColumn("component_id", coalesce("root", "campaign_id")),
        "members",
    )
    components = members.groupBy("component_id").agg(
        count("*").alias("component_campaigns"),
        F.sum("zones").alias("component_zones"),
        F.sum("demand").alias("component_demand"),
        F.sum("capacity").alias("component_capacity"),
    )
    return splittable_join(members, components, "component_id").select(
        "campaign_id", *components.columns
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root node (``high``) to its root, the minimum ID in its component (``low``).

    Input edges must satisfy ``high >= low``.
    """
    edges = materialize(edges.where("high > low").distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star(materialize(_large_star(edges), "links")), "links"
        )
    return edges


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    joined = splittable_join(edges, min_neighbours, "low", "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = splittable_join(edges, _get_min_neighbours(edges), "high")
    return joined.select(source.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.max("is_high").alias("points"), count("*").alias("links")
    )
    return degrees.where("points = 1 AND links > 1").isEmpty()

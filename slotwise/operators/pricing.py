"""Optimise the allocation of limited inventory by iterating dual prices over the bookings table.

This is a transportation problem: maximise the sum of ``weight * amount`` over campaign-zone edges,
subject to each campaign's daily plan and each zone's capacity.

The dual variables are a *price* per zone and a *margin* per campaign. An edge's amount grows
exponentially with ``weight - price - margin``. Each sweep (iteration) moves every margin towards
the value that satisfies its campaign's plan constraint, then does the same for every price and its
zone's capacity constraint. This is Sinkhorn scaling (Cuturi 2013) with over-relaxation (Thibault et
al. 2021) and temperature annealing (Chizat 2024). The temperature is relative to each edge's
weight, so weights may span many orders of magnitude.

By duality, any set of prices gives an upper bound on the optimum. The solver stops once a feasible
allocation is within the target gap of that bound, so every run certifies its solution quality.

Every edge row stores its margin and price. Each half-sweep is one :class:`SaltedGraph` step, so it
shuffles the edges once, and even a zone with a third of all edges causes no task skew.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, least, lit, log, when

from slotwise.config import Pricing
from slotwise.functions.numeric import clip, fill_null, safe_divide
from slotwise.operators.bipartite import SaltedGraph, KeyAggregates
from slotwise.operators.joins import union_all
from slotwise.session import bind_to_session, run_concurrently
from slotwise.sources.scratch import materialize

EDGE_KEY = ["campaign_id", "zone_name"]

# Sweep n uses temperature _INITIAL_TEMPERATURE / n ** _COOLING_RATE. These values affect only the
# speed of convergence.
_INITIAL_TEMPERATURE = 0.15
_COOLING_RATE = 0.7
_OVER_RELAXATION = 1.7
# These lower bounds keep every exponential well within the range of a double.
_MIN_TEMPERATURE = 0.002
_MIN_EXPONENT = -500.0

_SWEEPS_BEFORE_PROOF = 15
# After an executor failure, its partitions are recomputed for at most this many sweeps.
_SWEEPS_PER_CHECKPOINT = 5
# Unmet demand or spare capacity below this fraction of an edge's capacity is rounding error.
_NEGLIGIBLE_SHARE = 1e-9


class AllocationConvergenceError(RuntimeError):
    """Raised when the solver does not reach the target duality gap within the sweep limit."""


@dataclass(frozen=True)
class Solution:
    """A feasible allocation with its objective value and dual bound.

    ``edges`` has ``campaign_id``, ``zone_name`` and ``amount``. ``margins`` has each campaign's
    ``margin``. ``bound`` is an upper bound on the objective value of any feasible allocation.
    """

    edges: DataFrame
    margins: DataFrame
    value: float
    bound: float
    sweeps: int

    @property
    def gap(self) -> float:
        """The relative duality gap: the maximum possible improvement as a fraction of ``value``."""
        return max(self.bound / self.value - 1, 0.0) if self.value > 0 else 0.0


@dataclass(frozen=True)
class _GraphSide:
    """Key, limit and dual variable column names for the campaign or zone side of the graph."""

    key: str
    limit: str
    price: str
    other_price: str

    def worth(self, edges: DataFrame) -> DataFrame:
        """Return each key's dual objective term, price times limit, as ``worth``.

        Keys with a zero price contribute nothing, even if their limit is infinite.
        """
        grouped = edges.where(col(self.price) > 0).groupBy(self.key)
        return grouped.agg((F.max(self.price) * F.max(self.limit)).alias("worth")).drop(
            self.key
        )


_CAMPAIGN_SIDE = _GraphSide("campaign_id", "planned_daily", "margin", "price")
_ZONE_SIDE = _GraphSide("zone_name", "zone_capacity", "price", "margin")


def filter_allocatable_edges(edges: DataFrame) -> DataFrame:
    """Return the edges with both a positive daily plan and positive zone capacity."""
    allocatable = edges.where("planned_daily > 0 AND zone_capacity > 0")
    return allocatable.select(*EDGE_KEY, "weight", "planned_daily", "zone_capacity")


def solve(edges: DataFrame, pricing: Pricing) -> Solution:
    """Solve the allocation problem for a materialized edge table.

    ``edges`` has ``campaign_id``, ``zone_name``, a positive ``weight``, ``planned_daily`` and
    ``zone_capacity``. Edges dropped by :func:`filter_allocatable_edges` are omitted from the
    result. No campaign is left under-allocated while one of its zones has spare capacity.
    """
    spark = edges.sparkSession
    allocatable = filter_allocatable_edges(edges)
    zero = lit(0.0)
    if not (edge_count := allocatable.count()):
        empty_edges = allocatable.select(*EDGE_KEY, zero.alias("amount"))
        return Solution(
            empty_edges,
            allocatable.select("campaign_id", zero.alias("margin")),
            0.0,
            0.0,
            0,
        )

    graph = SaltedGraph.salted(
        allocatable, EDGE_KEY, edge_count, pricing.edges_per_task
    )
    # Keep the sweep number in a column, not a literal, so all sweeps reuse the same generated code.
    graph = graph.update(margin=zero, price=zero, sweep=lit(0))
    relaxation = when(col("sweep") > 1, _OVER_RELAXATION).otherwise(1.0)
    update_margins = _make_price_update(_CAMPAIGN_SIDE, relaxation)
    update_prices = _make_price_update(_ZONE_SIDE, relaxation)
    next_sweep = col("sweep") + 1

    def apply_sweeps(num_sweeps: int, graph: SaltedGraph) -> SaltedGraph:
        for _ in range(min(num_sweeps, _SWEEPS_PER_CHECKPOINT)):
            graph = update_prices(update_margins(graph.update(sweep=next_sweep)))
        return graph

    completed = 0
    next_check = min(_SWEEPS_BEFORE_PROOF, pricing.max_sweeps)
    while completed < next_check:
        graph = apply_sweeps(next_check - completed, graph)
        for start in range(
            completed + _SWEEPS_PER_CHECKPOINT, next_check, _SWEEPS_PER_CHECKPOINT
        ):
            _, graph = graph.stored_during(partial(apply_sweeps, next_check - start))
        graph, solution = graph.stored_during(
            partial(_settle, spark, sweeps=next_check)
        )
        if solution.gap <= pricing.target_gap:
            return solution
        completed = next_check
        next_check = min(next_check * 4 // 3, pricing.max_sweeps)
    raise AllocationConvergenceError(
        f"the gap is still {solution.gap:.3f} after {completed} sweeps"
    )


def _make_price_update(
    side: _GraphSide, relaxation: Column | float
) -> Callable[[SaltedGraph], SaltedGraph]:
    """Build the update that moves each price or margin towards satisfying its constraint.

    The update is a Newton step on the logarithm of the load. It is clamped so that no single edge
    stays far above the limit, which Newton's method alone corrects slowly when weights vary widely.
    """
    amount = _amount()
    temperature = _temperature()
    limit = col(side.limit)
    surplus = col("weight") - col(side.other_price)
    totals = KeyAggregates(
        side.key,
        load=(F.sum, amount),
        slope=(F.sum, amount / temperature),
        least=(F.max, surplus + temperature * (log(_edge_capacity() / limit) - 1)),
    )
    newton_step = log(col("load") / limit) * safe_divide("load", "slope", 0.0)
    updates = {
        side.price: greatest(
            col(side.price) + relaxation * newton_step, "least", lit(0.0)
        )
    }
    return lambda graph: graph.with_totals(totals).update(*totals.names, **updates)


def _settle(spark: SparkSession, priced: SaltedGraph, sweeps: int) -> Solution:
    """Compute a feasible allocation, its objective value and the dual bound from current prices."""

    def compute_allocation() -> tuple[DataFrame, float]:
        update_margins = _make_price_update(_CAMPAIGN_SIDE, relaxation=1.0)
        fitted = update_margins(priced).update(
            "margin", "price", "sweep", amount=_amount()
        )
        allocations = _allocate_remaining_capacity(_scale_to_limits(fitted))
        amounts = allocations.groupBy(*EDGE_KEY, "weight").agg(
            F.sum("amount").alias("amount")
        )
        amounts = materialize(amounts, "amounts")
        (value,) = amounts.agg(F.sum(col("amount") * col("weight"))).first()
        return amounts.drop("weight"), value

    (edges, value), (margins, bound) = run_concurrently(
        spark, compute_allocation, lambda: _compute_upper_bound(priced)
    )
    return Solution(
        bind_to_session(spark, edges),
        bind_to_session(spark, margins),
        value,
        bound,
        sweeps,
    )


def _compute_upper_bound(priced: SaltedGraph) -> tuple[DataFrame, float]:
    """Restore dual feasibility (``margin + price >= weight``) and return the margins and bound.

    A campaign's margin is zero if its zones with positive surplus have no more total capacity than
    its plan.
    """
    surplus = col("weight") - col("price")
    profitable_capacity = when(surplus > 0, col(_ZONE_SIDE.limit))
    totals = KeyAggregates(
        _CAMPAIGN_SIDE.key, room=(F.sum, profitable_capacity), best=(F.max, surplus)
    )
    margin = when(col("room") > col(_CAMPAIGN_SIDE.limit), col("best")).otherwise(0.0)
    edges = (
        priced.with_totals(totals)
        .update(margin=margin, price=col("weight") - margin)
        .edges
    )
    dual_terms = union_all(side.worth(edges) for side in (_CAMPAIGN_SIDE, _ZONE_SIDE))
    (bound,) = dual_terms.agg(fill_null(F.sum("worth"), 0.0)).first()
    return edges.groupBy(_CAMPAIGN_SIDE.key).agg(F.max("margin").alias("margin")), bound


def _scale_to_limits(graph: SaltedGraph) -> SaltedGraph:
    """Scale amounts down to fit each zone's capacity, then each campaign's plan.

    Also adds the campaign's unmet demand (``need``) and the zone's remaining capacity (``spare``)
    to every edge.
    """
    load = col("load")

    def with_load(graph: SaltedGraph, side: _GraphSide) -> SaltedGraph:
        return graph.with_totals(KeyAggregates(side.key, load=(F.sum, "amount")))

    def scale_amount(side: _GraphSide) -> Column:
        return col("amount") * clip(safe_divide(side.limit, load, 1.0), high=1.0)

    graph = with_load(graph, _ZONE_SIDE).update("load", amount=scale_amount(_ZONE_SIDE))
    demand = col(_CAMPAIGN_SIDE.limit) - load
    supply = col(_ZONE_SIDE.limit) - load
    graph = with_load(graph, _CAMPAIGN_SIDE).update(
        "load", amount=scale_amount(_CAMPAIGN_SIDE), need=demand
    )
    return with_load(graph, _ZONE_SIDE).update("load", spare=supply)


def _allocate_remaining_capacity(graph: SaltedGraph) -> DataFrame:
    """Allocate spare zone capacity to unmet campaign demand until no edge has both.

    Returns the input edges unioned with the additional allocations. In each pass, campaigns split
    all their unmet demand across zones with spare capacity, and zones fill those requests pro rata.
    Each pass either satisfies a campaign or exhausts one of its zones, so few edges stay eligible.
    """
    demand, supply = col("need"), col("spare")
    is_eligible = least(demand, supply) > _NEGLIGIBLE_SHARE * _edge_capacity()
    prorated = col("request") * clip(safe_divide(supply, "requests", 0.0), high=1.0)

    def allocate_pro_rata(score: Column, graph: SaltedGraph) -> SaltedGraph:
        return (
            graph.where(is_eligible)
            .with_totals(KeyAggregates(_CAMPAIGN_SIDE.key, appeals=(F.sum, score)))
            .update(
                "appeals",
                request=least(demand * safe_divide(score, "appeals", 0.0), supply),
            )
            .with_totals(KeyAggregates(_ZONE_SIDE.key, requests=(F.sum, "request")))
            .update(
                "request", "requests", amount=prorated, spare=supply - col("requests")
            )
            .with_totals(KeyAggregates(_CAMPAIGN_SIDE.key, granted=(F.sum, "amount")))
            .update("granted", need=demand - col("granted"))
        )

    # The first pass uses edge weights. Later ones use only spare capacity to minimise the pass count.
    graph, next_graph = graph.stored_during(
        partial(allocate_pro_rata, least(demand, supply) * col("weight"))
    )
    allocations = [graph.edges]
    while not graph.where(is_eligible).edges.isEmpty():
        graph, next_graph = next_graph.stored_during(partial(allocate_pro_rata, supply))
        allocations.append(graph.edges)
    return union_all(df.select(*EDGE_KEY, "weight", "amount") for df in allocations)


def _edge_capacity() -> Column:
    """Return the maximum amount that can be allocated to an edge."""
    return least("planned_daily", "zone_capacity")


def _temperature() -> Column:
    annealed = _INITIAL_TEMPERATURE / F.pow("sweep", _COOLING_RATE)
    return col("weight") * greatest(annealed, lit(_MIN_TEMPERATURE))


def _amount() -> Column:
    exponent = (col("weight") - col("margin") - col("price")) / _temperature()
    return _edge_capacity() * exp(greatest(exponent, lit(_MIN_EXPONENT)))

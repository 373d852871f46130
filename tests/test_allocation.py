"""Tests for allocation optimality, allocation reports and connected components of competing campaigns."""

from __future__ import annotations

import math
import random
from collections import Counter
from functools import partial
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import lit

from slotwise.config import Pricing
from slotwise.operators import allocation, pricing
from slotwise.operators.bipartite import SaltedGraph
from slotwise.operators.components import find_allocation_components
from slotwise.operators.pricing import EDGE_KEY
from slotwise.queries import planning
from slotwise.sources.schemas import column_names
from tests.building import CONFIG, index_by_key, make_df, run_named_actions
from tests.comparing import fetch_sql_rows
from tests.exact_allocation import compute_optimal_objective

EDGES_SCHEMA = """
    campaign_id bigint, zone_name string, weight double, planned_daily double,
    zone_capacity double"""

# Greedily allocating the highest-weight edge first yields 9,000; the optimum is 16,100.
GREEDY_COUNTEREXAMPLE = [
    (1, "z1", 90, 100, 100),
    (1, "z2", 81, 100, 100),
    (2, "z1", 80, 100, 100),
]


def to_edge_dicts(rows):
    return [dict(zip(column_names(EDGES_SCHEMA), row, strict=True)) for row in rows]


def make_edges_df(spark, rows):
    return make_df(spark, EDGES_SCHEMA, rows).withColumn("zone_zpr", lit(1.0))


def random_problem(seed: int, spread: float):
    """Generate edges for 30 campaigns and 20 zones, with one zone targeted by every campaign."""
    rng = random.Random(seed)
    zones = [
        (rng.lognormvariate(0, spread), rng.lognormvariate(3, spread))
        for _ in range(20)
    ]
    zones[1] = (1.0, 0.0)
    rows = []
    for campaign_id in range(30):
        score = rng.uniform(25, 80)
        demand = rng.lognormvariate(3, spread) * (campaign_id > 2)
        for zone in {0, *rng.sample(range(20), 3)}:
            rows.append(
                (
                    campaign_id,
                    f"z{zone}",
                    score * zones[zone][0],
                    demand,
                    zones[zone][1],
                )
            )
    return rows


def hot_zone_problem():
    """Generate skewed edges, with a third in one oversubscribed zone that every campaign weights highest."""
    rng, rows = random.Random(5), []
    for campaign_id in range(150):
        score, demand = rng.uniform(25, 80), rng.uniform(1, 9)
        rows.append((campaign_id, "hot", 2 * score, demand, 200))
        rows += [
            (campaign_id, f"z{zone}", score, demand, zone + 5)
            for zone in rng.sample(range(25), 2)
        ]
    return rows


def count_edge_shuffles(plan: str) -> int:
    """Count the shuffles in a physical plan, excluding those that move only partial aggregates."""
    nodes = [line for line in plan.splitlines() if " Project " not in line]
    exchange_inputs = [child for node, child in pairwise(nodes) if "Exchange" in node]
    return sum(
        "HashAggregate" not in node and "Window" not in node for node in exchange_inputs
    )


def assert_near_optimal(edges, amounts, slack=0.0):
    """Assert that the allocation is feasible and reaches 98% of the optimum, within ``slack`` per edge."""
    loads, objective = Counter(), 0.0
    for edge in edges:
        amount = amounts.get((edge["campaign_id"], edge["zone_name"]), 0.0)
        assert amount >= 0
        objective += edge["weight"] * (amount + slack)
        loads[edge["campaign_id"], edge["planned_daily"]] += amount - slack
        loads[edge["zone_name"], edge["zone_capacity"]] += amount - slack
    assert all(load <= limit * (1 + 1e-9) for (_, limit), load in loads.items())
    assert objective >= 0.98 * compute_optimal_objective(edges)


def assert_prices_bound_the_optimum(edges, zones):
    margins = Counter()
    for edge in edges:
        key = edge["campaign_id"], max(edge["planned_daily"], 0)
        margins[key] = max(
            margins[key], edge["weight"] - zones[edge["zone_name"]].price
        )
    assert all(0 <= zone.price < math.inf for zone in zones.values())
    dual_bound = sum(zone.zone_capacity * zone.price for zone in zones.values()) + sum(
        demand * margin for (_, demand), margin in margins.items()
    )
    assert dual_bound <= 1.02 * compute_optimal_objective(edges) + 1e-6


PROBLEMS = {
    "greedy trap": GREEDY_COUNTEREXAMPLE,
    "similar sizes": random_problem(1, spread=0.5),
    "sizes over many magnitudes": random_problem(2, spread=3.0),
    "hot zone": hot_zone_problem(),
}
# Edges per task: nearly every key is salted in the first problem, but only zones are in the second.
SLICED_PROBLEMS = {"similar sizes": 20, "hot zone": 80}


@pytest.fixture(scope="module")
def solutions(spark) -> dict[str, pricing.Solution]:
    actions = {
        name: partial(pricing.solve, make_edges_df(spark, rows), CONFIG.pricing)
        for name, rows in PROBLEMS.items()
    }
    for name, edges_per_task in SLICED_PROBLEMS.items():
        edges_df = make_edges_df(spark, PROBLEMS[name])
        settings = Pricing(edges_per_task=edges_per_task)
        actions[name, "sliced"] = partial(pricing.solve, edges_df, settings)
    return run_named_actions(spark, actions)


@pytest.fixture(scope="module")
def results(spark, medium_source, odd_source, empty_source) -> dict:
    """Run the planning queries and return their results keyed by (query, source)."""
    queries = planning.optimal_allocation, planning.zone_shadow_prices
    reports = (
        planning.campaign_feasibility,
        planning.zone_utilization,
        planning.allocation_quality,
    )
    runs = [
        *product(queries, [medium_source, odd_source, empty_source]),
        *product(reports, [odd_source]),
    ]
    return run_named_actions(
        spark,
        {(query, source): partial(query, spark, source) for query, source in runs},
    )


@pytest.mark.parametrize("problem", PROBLEMS)
def test_solution_is_near_optimal_with_valid_upper_bound(solutions, problem):
    rows = PROBLEMS[problem]
    solution = solutions[problem]
    amounts = {
        key: row.amount for key, row in index_by_key(solution.edges, *EDGE_KEY).items()
    }
    assert_near_optimal(to_edge_dicts(rows), amounts)
    assert (
        solution.value * (1 - 1e-9)
        <= compute_optimal_objective(to_edge_dicts(rows))
        <= solution.bound * (1 + 1e-9)
    )
    assert solution.gap <= CONFIG.pricing.target_gap


@pytest.mark.parametrize("problem", PROBLEMS)
def test_no_campaign_is_underallocated_while_its_zones_have_capacity(
    solutions, problem
):
    loads = Counter()
    for row in solutions[problem].edges.collect():
        loads.update({row.campaign_id: row.amount, row.zone_name: row.amount})
    for campaign_id, zone, _, demand, capacity in PROBLEMS[problem]:
        assert loads[campaign_id] >= demand * (1 - 1e-6) or loads[zone] >= capacity * (
            1 - 1e-6
        )


@pytest.mark.parametrize("problem", SLICED_PROBLEMS)
def test_salting_hot_keys_does_not_change_allocation(solutions, problem):
    unsalted = solutions[problem]
    salted = solutions[problem, "sliced"]
    assert (salted.sweeps, salted.bound) == (
        unsalted.sweeps,
        pytest.approx(unsalted.bound),
    )
    amounts = [
        {row[:2]: row.amount for row in solution.edges.collect()}
        for solution in (unsalted, salted)
    ]
    assert amounts[1] == pytest.approx(amounts[0], rel=1e-6, abs=1e-6)


def test_half_sweep_shuffles_edges_once_and_non_convergence_raises(
    spark, sql_settings, monkeypatch
):
    sql_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    edges_df = make_edges_df(spark, random_problem(1, spread=0.5))
    plans = []
    plan_counts = []
    original_checkpoint = type(edges_df).checkpoint
    original_store = SaltedGraph.stored_during

    def checkpoint_spy(df, eager: bool = True):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_checkpoint(df, eager)

    def store_spy(graph: SaltedGraph, action):
        plan_counts.append(len(plans) + 1)
        return original_store(graph, action)

    monkeypatch.setattr(type(edges_df), "checkpoint", checkpoint_spy)
    monkeypatch.setattr(SaltedGraph, "stored_during", store_spy)
    with pytest.raises(pricing.AllocationConvergenceError, match="after 2 sweeps"):
        allocation.allocate(edges_df, Pricing(max_sweeps=2))
    # The first plan salts the edges; each subsequent plan is one half-sweep.
    half_sweep_plans = plans[1 : plan_counts[0]]
    assert [count_edge_shuffles(plan) for plan in half_sweep_plans] == [1, 1, 1, 0]
    assert not any(
        "Broadcast" in plan or "parquet" in plan for plan in half_sweep_plans
    )


def test_solver_continues_after_failed_convergence_check_and_checkpoints_periodically(
    spark, monkeypatch
):
    checkpoint_sweeps = []
    convergence_check_sweeps = []
    original_store = SaltedGraph.stored_during

    def store_spy(graph: SaltedGraph, action):
        checkpointed, result = original_store(graph, action)
        checkpoint_sweeps.append(checkpointed.edges.first().sweep)
        return checkpointed, result

    def make_unconverged_solution(
        _, graph: SaltedGraph, sweeps: int
    ) -> pricing.Solution:
        convergence_check_sweeps.append(sweeps)
        return pricing.Solution(graph.edges, graph.edges, 1.0, 2.0, sweeps)

    monkeypatch.setattr(SaltedGraph, "stored_during", store_spy)
    monkeypatch.setattr(pricing, "_settle", make_unconverged_solution)
    monkeypatch.setattr(pricing, "_SWEEPS_BEFORE_PROOF", 6)
    with pytest.raises(pricing.AllocationConvergenceError, match="after 9 sweeps"):
        pricing.solve(
            make_edges_df(spark, GREEDY_COUNTEREXAMPLE), Pricing(max_sweeps=9)
        )
    assert (checkpoint_sweeps, convergence_check_sweeps) == ([5, 6, 8, 9], [6, 8, 9])


def test_unbounded_demand_takes_all_capacity_where_it_bids_highest(spark):
    rows = [
        (1, "z1", 90, math.inf, 100),
        (1, "z2", 10, math.inf, 50),
        (2, "z2", 80, 20, 50),
    ]
    solution = pricing.solve(make_edges_df(spark, rows), CONFIG.pricing)
    assert solution.gap <= CONFIG.pricing.target_gap
    assert solution.value == pytest.approx(90 * 100 + 80 * 20 + 10 * 30, rel=0.02)


def test_negative_demand_falls_back_to_equal_split_and_still_prices_zones(spark):
    rows = [*GREEDY_COUNTEREXAMPLE, (3, "z3", 50, -1, 30)]
    edges_df = make_edges_df(spark, rows)
    report = index_by_key(
        allocation.allocate(edges_df, CONFIG.pricing).report, *EDGE_KEY
    )
    assert {row.status for row in report.values()} == {"fallback"}
    assert [report[row[:2]].allocated_impressions for row in rows] == [50, 100, 50, 30]
    zones = index_by_key(
        allocation.compute_shadow_prices(edges_df, CONFIG.pricing), "zone_name"
    )
    assert_prices_bound_the_optimum(to_edge_dicts(rows), zones)


def test_report_bands_at_threshold_boundaries(spark):
    cases = [(100, 95), (100, 94.99), (100, 90), (100, 70), (100, 69.99), (0, 0)]
    rows = [
        (n, f"z{n}", 1, limit, limit, amount, 1)
        for n, (limit, amount) in enumerate(cases)
    ]
    amounts_df = make_df(spark, EDGES_SCHEMA + ", amount double, zone_zpr double", rows)
    names_df = amounts_df.select("campaign_id", lit("any").alias("campaign_name"))
    feasibility_df = allocation.compute_campaign_feasibility(
        amounts_df, names_df, CONFIG.thresholds
    )
    bands = [row.confidence for row in feasibility_df.orderBy("campaign_id").collect()]
    assert bands == ["High", "Medium", "Medium", "Medium", "Low", "High"]
    conflicts_df = allocation.zone_utilization(amounts_df, CONFIG.thresholds).where(
        "is_conflict"
    )
    assert set(index_by_key(conflicts_df, "zone_name")) == {"z0", "z1"}


@pytest.mark.parametrize("tables", ["medium_source", "odd_source", "empty_source"])
def test_allocation_and_prices_from_raw_tables(results, request, tables):
    source = request.getfixturevalue(tables)
    edges = fetch_sql_rows(source, "allocation_edges")
    report = index_by_key(results[planning.optimal_allocation, source], *EDGE_KEY)
    assert report.keys() == index_by_key(edges, *EDGE_KEY).keys()
    assert all(row.status == "solved" for row in report.values())
    amounts = {key: row.allocated_impressions for key, row in report.items()}
    assert_near_optimal(edges, amounts, slack=0.005)

    zones = index_by_key(results[planning.zone_shadow_prices, source], "zone_name")
    assert_prices_bound_the_optimum(edges, zones)
    campaigns_per_zone = Counter(
        edge["zone_name"] for edge in edges if edge["planned_daily"] > 0
    )
    assert (
        Counter({name: zone.competing_campaigns for name, zone in zones.items()})
        == campaigns_per_zone
    )


def test_reports_from_raw_tables_reflect_near_optimal_allocation(results, odd_source):
    edges = fetch_sql_rows(odd_source, "allocation_edges")
    campaigns = index_by_key(
        results[planning.campaign_feasibility, odd_source], "campaign_id"
    )
    zones = index_by_key(results[planning.zone_utilization, odd_source], "zone_name")
    (quality,) = results[planning.allocation_quality, odd_source].collect()
    assert set(campaigns) == {edge["campaign_id"] for edge in edges}
    assert set(zones) == {edge["zone_name"] for edge in edges}
    assert sum(row.allocated_daily for row in campaigns.values()) == pytest.approx(
        sum(row.total_allocated for row in zones.values())
    )
    assert (
        0.98 * compute_optimal_objective(edges)
        <= quality.value
        <= quality.upper_bound * (1 + 1e-9)
    )


def test_connected_components_handle_long_chain_of_unordered_ids(spark):
    ids = random.Random(4).sample(range(-500, 500), 64)
    chain_edges = [
        (campaign_id, f"z{i + offset}", 1, 2, 3)
        for i, campaign_id in enumerate(ids)
        for offset in (0, 1)
    ]
    off_chain_edges = [
        (900, "alone", 1, 5, 7),
        (900, "closed", 1, 5, 0),
        (ids[0], "closed", 1, 2, 0),
    ]
    zero_demand_edges = [(901, "z0", 1, 0, 3), (901, "alone", 1, 0, 7)]
    components_df = find_allocation_components(
        make_edges_df(spark, chain_edges + off_chain_edges + zero_demand_edges)
    )
    assert {
        campaign_id: row[1:]
        for campaign_id, row in index_by_key(components_df, "campaign_id").items()
    } == {
        **{campaign_id: (min(ids), 64, 65, 128, 195) for campaign_id in ids},
        900: (900, 1, 1, 5, 7),
    }

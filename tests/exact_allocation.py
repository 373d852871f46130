"""Exact reference solver for small allocation problems, using the standard simplex method."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np

_TOLERANCE = 1e-9


def compute_optimal_objective(edges: Sequence[Mapping]) -> float:
    """Return the maximum sum of weight times amount, subject to plan and capacity constraints."""
    constraints = {
        **{
            ("campaign_id", edge["campaign_id"]): max(edge["planned_daily"], 0)
            for edge in edges
        },
        **{("zone_name", edge["zone_name"]): edge["zone_capacity"] for edge in edges},
    }
    num_constraints = len(constraints)
    num_variables = len(edges)
    tableau = np.zeros((num_constraints + 1, num_variables + num_constraints + 1))
    for row, ((column, key), limit) in enumerate(constraints.items()):
        tableau[row, :num_variables] = [edge[column] == key for edge in edges]
        tableau[row, num_variables + row], tableau[row, -1] = 1, limit
    tableau[-1, :num_variables] = [-edge["weight"] for edge in edges]

    basis = list(range(num_variables, num_variables + num_constraints))
    while (improving_columns := np.flatnonzero(tableau[-1, :-1] < -_TOLERANCE)).size:
        entering = improving_columns[0]
        leaving = min(
            np.flatnonzero(tableau[:-1, entering] > _TOLERANCE),
            key=lambda row: (tableau[row, -1] / tableau[row, entering], basis[row]),
        )
        pivot_row = tableau[leaving] / tableau[leaving, entering]
        tableau -= np.outer(tableau[:, entering], pivot_row)
        tableau[leaving], basis[leaving] = pivot_row, entering
    return float(tableau[-1, -1])

"""Registry for looking up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from slotwise.queries import (
    audits,
    capacity,
    catalog,
    completion,
    jobs,
    monitoring,
    planning,
    streams,
    traffic,
)

QUERY_MODULES = (
    catalog,
    audits,
    traffic,
    capacity,
    planning,
    monitoring,
    completion,
    jobs,
    streams,
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

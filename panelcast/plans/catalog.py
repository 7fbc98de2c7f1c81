"""Registry of named queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from panelcast.plans import (
    csv_exports,
    features,
    forecasts,
    models,
    panel,
    planning,
    steps,
    streams,
    tuning,
    upkeep,
)

_QUERY_MODULES = (
    csv_exports,
    panel,
    features,
    models,
    tuning,
    forecasts,
    planning,
    upkeep,
    streams,
    steps,
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }

"""Discovery of named queries and their reference SQL."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from kinrate.plans import (
    evaluation,
    features,
    history,
    neighborhood,
    predictors,
    recommendations,
    similarity,
    streams,
    upkeep,
)

QUERY_MODULES = (
    history,
    similarity,
    neighborhood,
    recommendations,
    features,
    predictors,
    evaluation,
    upkeep,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_definition(query: Callable[..., DataFrame]) -> str | None:
    """Return the query's reference SQL, or ``None`` if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)

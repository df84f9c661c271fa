"""Registry of queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starcast.queries import (
    evaluation,
    graphs,
    ingestion,
    learned,
    neighbors,
    predictions,
    profiles,
    recommendations,
    reports,
    streams,
    updates,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    reports,
    ingestion,
    profiles,
    neighbors,
    predictions,
    evaluation,
    recommendations,
    updates,
    streams,
    graphs,
    learned,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }

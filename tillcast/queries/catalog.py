"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillcast.queries import (
    forecasts,
    intake,
    learning,
    monitoring,
    planning,
    questions,
    sales,
    series,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    intake,
    sales,
    series,
    forecasts,
    learning,
    planning,
    monitoring,
    questions,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: query
        for module in _MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }

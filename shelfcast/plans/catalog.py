"""Registry of the predefined queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfcast.plans import (
    errors,
    examples,
    panel_steps,
    panels,
    runs,
    scoring,
    synthetic,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    panels,
    panel_steps,
    examples,
    training,
    scoring,
    synthetic,
    errors,
    runs,
)


def named_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

"""Registry of predefined queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillflow.plans import (
    audits,
    customers,
    dashboard,
    estimates,
    ingestion,
    models,
    products,
    streams,
    tables,
)

_MODULES = [
    audits,
    customers,
    dashboard,
    estimates,
    ingestion,
    models,
    products,
    streams,
    tables,
]


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

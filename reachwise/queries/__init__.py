"""Predefined queries. Each takes a SparkSession and a Parquet data directory and returns a DataFrame.

Queries that write data use their own scratch warehouse. To persist the results, call the job in
``reachwise.plans`` or ``reachwise.streaming`` with a persistent ``Warehouse``.

Each module has a ``<module>_sql`` counterpart with equivalent DuckDB SQL for cross-checking.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "storage",
    "features",
    "profiles",
    "weights",
    "forests",
    "trends",
    "scores",
    "evaluation",
    "streams",
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the topic modules, keyed by name."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

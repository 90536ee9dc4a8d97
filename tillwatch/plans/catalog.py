"""Discovery of the named queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tillwatch.plans import (
    anomalies,
    churn,
    clusters,
    collections,
    features,
    intake,
    preparation,
    profiles,
    report,
    satisfaction,
    segments,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    intake,
    preparation,
    profiles,
    segments,
    churn,
    collections,
    features,
    clusters,
    satisfaction,
    anomalies,
    report,
)


def discover_queries(modules: Iterable[ModuleType] = QUERY_MODULES) -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }

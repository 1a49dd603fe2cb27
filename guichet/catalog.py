"""Catalog of named queries. Each takes a SparkSession and the directory of a `Dataset`."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import guichet.analytics.queries
import guichet.models.queries
import guichet.operators.queries
import guichet.plans.queries
import guichet.streaming.queries

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    guichet.operators.queries,
    guichet.plans.queries,
    guichet.analytics.queries,
    guichet.streaming.queries,
    guichet.models.queries,
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }

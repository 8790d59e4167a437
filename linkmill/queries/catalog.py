"""Catalog of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from linkmill.queries import (
    anchors,
    audits,
    domains,
    estimates,
    extraction,
    link_pages,
    models,
    pages,
    sites,
    upserts,
)

_MODULES = (
    *(pages, extraction, upserts, audits),
    *(anchors, link_pages, sites, domains, estimates, models),
)


def all_queries(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(
    name: str, spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a query by name. ``output`` is ignored for queries that do not write data."""
    query = all_queries()[name]
    accepts_output = "output" in inspect.signature(query).parameters
    return query(spark, data_dir, output) if accepts_output else query(spark, data_dir)

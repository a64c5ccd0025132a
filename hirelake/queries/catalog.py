"""Registry of built-in queries by name, used by the CLI."""

import inspect
import sys
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from hirelake.queries import (
    candidates,
    changes,
    demand,
    modelling,
    predictions,
    quality,
    raw_feeds,
    streams,
    time_to_hire,
    workflow,
)

Query = Callable[..., DataFrame]

_MODULES = (
    raw_feeds,
    modelling,
    time_to_hire,
    demand,
    workflow,
    candidates,
    quality,
    changes,
    streams,
    predictions,
)


def discover_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a module, excluding imports."""
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's DuckDB reference SQL, or None if it has no SQL equivalent."""
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)


QUERIES = {
    name: query
    for module in _MODULES
    for name, query in discover_queries(module).items()
}


def run_query(
    spark: SparkSession, name: str, data_dir: str, base: str | None = None
) -> DataFrame:
    """Run a query by name. ``base`` is ignored for queries that do not write tables."""
    query = QUERIES[name]
    if "base" in inspect.signature(query).parameters:
        return query(spark, data_dir, base=base)
    return query(spark, data_dir)

"""Small general-purpose column expressions."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    explode,
    grouping_id,
    lit,
    pmod,
    when,
    xxhash64,
)


def column(name: str) -> Column:
    """Return a top-level column, quoting its name so that dots are treated literally."""
    return col("`" + name.replace("`", "``") + "`")


def all_not_null(col_names: Iterable[str]) -> Column:
    """Return a predicate that is true when all the given columns are non-null."""
    return reduce(and_, (column(name).isNotNull() for name in col_names))


def prevent_filter_pushdown(expr: Column) -> Column:
    """Wrap an expression in a generator to block predicate pushdown without changing its value.

    Spark inlines a column's expression into each filter on it and pushes that filter down the
    plan. It does neither for generator output.
    """
    return explode(array(expr))


def hash_bucket(cols: Iterable[Column], num_buckets: int) -> Column:
    """Hash the columns to a deterministic bucket ID from 0 to ``num_buckets - 1``."""
    return pmod(xxhash64(*cols), lit(num_buckets)).cast("int")


def rollup_level() -> Column:
    """Return the name of a row's aggregation level in a rollup over department and month."""
    level = grouping_id()
    return (
        when(level == 0, "department_month")
        .when(level == 1, "department")
        .otherwise("total")
    )

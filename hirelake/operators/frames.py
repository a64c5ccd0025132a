"""Helpers to union and count multiple DataFrames in a single query plan."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(
    dfs: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union DataFrames, prepending a column that identifies each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def count_by(df: DataFrame, *group_cols: str) -> DataFrame:
    """Return the ``row_count`` of each group, treating nulls as equal."""
    return df.groupBy(*group_cols).agg(count("*").alias("row_count"))


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table."""
    return union_with_label({name: count_by(df) for name, df in tables.items()})

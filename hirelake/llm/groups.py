"""Select one canonical document per group, using salting to handle skewed group sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from hirelake.functions.columns import hash_bucket
from hirelake.llm.batches import get_shuffle_partitions


def salt_column(df: DataFrame, *cols: str) -> Column:
    """Return a salt that spreads the rows of one key evenly across all shuffle partitions."""
    return hash_bucket(map(col, cols), get_shuffle_partitions(df.sparkSession))


def mark_canonical_rows(members: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to members with ``doc_id`` and a unique ``row``.

    Exactly one row per group is kept: one with the smallest id, nulls last. Both the aggregation
    and the join back are salted, so no single task has to process all rows of a large group.
    """
    salted = members.withColumn("salt", salt_column(members, "row"))
    sort_key = struct(col("doc_id").isNull(), "doc_id", "row")
    group_window = Window.partitionBy(*group_cols)
    group_stats = (
        salted.groupBy(*group_cols, "salt")
        .agg(F.min(sort_key).alias("first"), count("*").alias("group_size"))
        .withColumn("first", F.min("first").over(group_window))
        .withColumn("group_size", F.sum("group_size").over(group_window))
    )
    return salted.join(group_stats, [*group_cols, "salt"]).select(
        *members.columns,
        col("first.doc_id").alias("keep_id"),
        "group_size",
        (col("row") == col("first.row")).alias("kept"),
    )

"""Ranking within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from hirelake.sources.scratch import materialize


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``position``.

    Spark applies the limit within each task before the shuffle, so large groups do not cause skew.
    """
    position = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def with_row_number_and_lag(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a per-group row number (``position``) and lagged ``order_by`` values (``previous``).

    A plain window would process a whole group in one task. Instead, rows are range-partitioned and
    numbered within each partition. For groups that span partitions, the row offset and last sort
    key are carried over from one partition to the next.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_block", spark_partition_id()
        )
    )
    sort_key = struct(*order_by)
    group_window = Window.partitionBy("_group").orderBy("_into")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        partitioned.groupBy(
            struct(*group_by).alias("_group"), col("_block").alias("_into")
        )
        .agg(count("*").alias("size"), F.max(sort_key).alias("last"))
        .select(
            "_group",
            "_into",
            F.sum("size").over(preceding_window).alias("_offset"),
            lag("last").over(group_window).alias("_last"),
        )
        .filter(col("_offset").isNotNull())
    )
    join_condition = (col("_block") == col("_into")) & (
        struct(*group_by) == col("_group")
    )
    local_window = Window.partitionBy("_block", *group_by).orderBy(*order_by)
    # Only a partition's first group can start earlier, so there is at most one offset per partition.
    return partitioned.join(broadcast(offsets), join_condition, "left").select(
        *df.columns,
        (row_number().over(local_window) + coalesce("_offset", lit(0))).alias(
            "position"
        ),
        coalesce(lag(sort_key).over(local_window), "_last").alias("previous"),
    )

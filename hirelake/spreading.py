"""Repartitioning helpers for workloads whose cost is not reflected in their input size.

Spark sizes tasks by bytes. This works for large inputs, but a small input gets only one or two
tasks, even if they have to parse ten times as much text or write hundreds of files.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import spark_partition_id, when

from hirelake.functions.columns import column

# Spark's default maximum size for a scan partition. Skew is harmless up to this size.
SMALL_INPUT_BYTES = 128 * 1024**2


def input_bytes(rows: DataFrame) -> int:
    """Estimate the total input size without running a job. Unknown sizes yield a huge value."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(index).computeStats().sizeInBytes()
        for index in range(leaves.size())
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether the input is small. Always false for streams, whose size is unknown."""
    return not rows.isStreaming and input_bytes(rows) <= SMALL_INPUT_BYTES


def repartition_if_small(rows: DataFrame, *cols: Column | str) -> DataFrame:
    """Repartition a small input across all cores. Large inputs already have enough tasks."""
    return _repartition_to_default_parallelism(rows, *cols) if is_small(rows) else rows


def repartition_for_write(rows: DataFrame, partition_by: str | None) -> DataFrame:
    """Repartition by the partition column to limit the number of output files.

    For large inputs, Spark splits oversized partitions across tasks. For small inputs, only the
    null partition is split, as it often holds most rows (e.g. applications without a hire date).
    """
    if not partition_by:
        return rows
    if not is_small(rows):
        return rows.hint("rebalance", partition_by)
    partition_col = column(partition_by)
    return _repartition_to_default_parallelism(
        rows, partition_col, when(partition_col.isNull(), spark_partition_id())
    )


def range_partition_and_sort(
    rows: DataFrame, order: Sequence[str], size: int, bytes_per_partition: int
) -> DataFrame:
    """Range-partition and sort about ``size`` bytes of data so each file covers one key range.

    The source partition ID is a tiebreaker, so a hot key can span multiple partitions.
    """
    is_size_unknown = size >= 2**62
    num_partitions_arg = (
        [] if is_size_unknown else [max(1, ceil(size / bytes_per_partition))]
    )
    salted_df = rows.withColumn("_task", spark_partition_id())
    partitioned_df = salted_df.repartitionByRange(
        *num_partitions_arg, *map(column, order), "_task"
    ).drop("_task")
    return partitioned_df.sortWithinPartitions(*map(column, order))


def _repartition_to_default_parallelism(
    rows: DataFrame, *cols: Column | str
) -> DataFrame:
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *cols)

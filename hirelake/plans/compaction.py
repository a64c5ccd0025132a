"""Compact a table's small files into fewer large, sorted files."""

from math import ceil

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, split_part, unix_millis

from hirelake.operators.frames import union_all
from hirelake.sources.table import Table
from hirelake.spreading import SMALL_INPUT_BYTES, range_partition_and_sort

TARGET_FILE_BYTES = 384 * 1024**2

# Empty marker file written to the table directory when a compaction finishes.
_LAST_COMPACTION = "_compacted"


def compact(
    table: Table, cluster_by: str, target_bytes: int = TARGET_FILE_BYTES
) -> dict[str, int]:
    """Rewrite the partitions that have received new files since the last compaction.

    A partition of up to ``target_bytes`` becomes one file. A larger one is range-partitioned on
    ``cluster_by`` into files of about that size, which enables data skipping. An unpartitioned
    table is treated as one partition. The rows are unchanged, and readers see the old files until
    all new ones are written. Returns the number of files replaced per partition folder.
    """
    if not table.exists():
        raise FileNotFoundError(f"there is no table at {table.location}")
    partition_sizes = get_partition_sizes(table)
    marker = table.location / _LAST_COMPACTION
    if marker.exists():
        partition_sizes = partition_sizes.filter(
            col("modified_millis") >= marker.modified_millis()
        )
    changed_partitions = partition_sizes.collect()
    if changed_partitions:
        compacted = _repartition_for_compaction(
            table, changed_partitions, cluster_by, target_bytes
        )
        table.rewrite([p.folder for p in changed_partitions], compacted)
        marker.write_text("")
    return {p.folder: p.files for p in changed_partitions}


def get_partition_sizes(table: Table) -> DataFrame:
    """Return each partition's file count, size and last modified time without opening any file."""
    files = table.spark.read.load(
        table.location.path, "binaryFile", recursiveFileLookup=True
    )
    folder = split_part("path", lit("/"), lit(-2)) if table.partition_by() else lit("")
    return files.groupBy(folder.alias("folder")).agg(
        count("*").alias("files"),
        F.sum("length").alias("bytes"),
        F.max(unix_millis("modificationTime")).alias("modified_millis"),
    )


def _repartition_for_compaction(
    table: Table, partitions: list[Row], cluster_by: str, target_bytes: int
) -> DataFrame:
    """Shuffle each small partition to a single task, and range-partition large ones by size."""
    partition_column, dfs = table.partition_by(), []
    sort_columns = [partition_column, cluster_by] if partition_column else [cluster_by]
    small_partitions = [
        p for p in partitions if partition_column and p.bytes <= target_bytes
    ]
    large_partitions = [
        p for p in partitions if not partition_column or p.bytes > target_bytes
    ]
    if small_partitions:
        num_tasks = ceil(sum(p.bytes for p in small_partitions) / SMALL_INPUT_BYTES)
        num_tasks = max(num_tasks, table.spark.sparkContext.defaultParallelism)
        dfs.append(
            table.read(p.folder for p in small_partitions).repartition(
                num_tasks, partition_column
            )
        )
    if large_partitions:
        df = table.read(p.folder for p in large_partitions)
        total_bytes = sum(p.bytes for p in large_partitions)
        dfs.append(
            range_partition_and_sort(df, sort_columns, total_bytes, target_bytes)
        )
    return union_all(dfs).sortWithinPartitions(*sort_columns)

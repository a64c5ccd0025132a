"""Scratch storage that survives executor loss, in the shared ``spark.checkpoint.dir`` directory."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from hirelake.sources.files import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared scratch directory, falling back to the warehouse in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"{spark.conf.get('spark.sql.warehouse.dir')}/work"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return str(Location(spark, get_shared_folder(spark)) / f"{label}-{uuid4().hex}")


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[Location]:
    """Create a temporary directory in scratch storage and delete it on exit."""
    temp_dir = Location(spark, new_scratch_path(spark, label))
    temp_dir.file_system.mkdirs(temp_dir.hadoop_path)
    try:
        yield temp_dir
    finally:
        temp_dir.remove_own()


def materialize(rows: DataFrame, temp_dir: Location | None = None) -> DataFrame:
    """Compute the DataFrame once and write it to scratch storage, truncating its lineage.

    Using Parquet enables column pruning downstream and gives the planner accurate sizes for
    choosing join strategies. Data written under ``temp_dir`` is deleted with that directory.
    """
    spark = rows.sparkSession
    path = str(temp_dir / uuid4().hex) if temp_dir else new_scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_parts(
    rows: DataFrame, partition_col: str, temp_dir: Location
) -> dict[int, DataFrame]:
    """Materialize the DataFrame in one pass, partitioned by a non-null integer column.

    Return one DataFrame per partition value, in ascending order, without the partition column.
    """
    output_dir = temp_dir / uuid4().hex
    rows.write.parquet(str(output_dir), partitionBy=partition_col)
    reader = rows.sparkSession.read.schema(rows.drop(partition_col).schema)
    values = sorted(int(name.partition("=")[2]) for name in output_dir.names())
    return {
        value: reader.parquet(str(output_dir / f"{partition_col}={value}"))
        for value in values
    }


def cleanup_shuffle_files(spark: SparkSession) -> None:
    """Trigger a driver GC to delete unused shuffle files between the large steps of a job.

    Spark deletes shuffle files only after a garbage collection shows that no plan references them.
    By default, its periodic GC runs only every 30 minutes.
    """
    spark._jvm.System.gc()


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize the DataFrame for the duration of a ``with`` block."""
    with temporary_folder(rows.sparkSession, "rows") as temp_dir:
        yield materialize(rows, temp_dir)

"""Helpers for creating and running stream writers for lake tables."""

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from hirelake.sources.arrivals import build_file_stream_reader
from hirelake.sources.table import Table
from hirelake.spreading import repartition_for_write

# A job's stream writers in dependency order, upstream first.
Job = list[DataStreamWriter]

# PySpark starts the Py4J callback server on first use, and that startup is not thread-safe.
_first_callback_lock = Lock()


def run_available_now(job: Job) -> None:
    """Resume a job from its checkpoints, process all available data, and stop."""
    for writer in job:
        query = writer.trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def run_at_interval(spark: SparkSession, job: Job, interval: str) -> None:
    """Run a job with a trigger interval such as "5 minutes" until one of its queries fails."""
    queries = [writer.trigger(processingTime=interval).start() for writer in job]
    try:
        spark.streams.awaitAnyTermination()
    finally:
        for query in queries:
            query.stop()


def create_append_writer(
    table: Table, df: DataFrame, partition_by: str | None = None
) -> DataStreamWriter:
    """Create an append writer using Spark's file sink, which writes each batch exactly once."""
    table.declare(df.schema, partition_by)
    writer = _create_checkpointed_writer(table, repartition_for_write(df, partition_by))
    writer = writer.format(table.table_format).option("path", table.location.path)
    return writer.partitionBy(partition_by) if partition_by else writer


def update(
    table: Table, df: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Create a ``foreachBatch`` writer to update the table. A batch may rerun after a failure."""
    with _first_callback_lock:
        return _create_checkpointed_writer(table, df).foreachBatch(process_batch)


def read_table_stream(table: Table) -> DataFrame:
    """Read a table written by ``create_append_writer`` as a stream."""
    reader = build_file_stream_reader(table.spark).option("recursiveFileLookup", False)
    return reader.load(table.location.path, table.table_format, table.schema())


def _create_checkpointed_writer(table: Table, df: DataFrame) -> DataStreamWriter:
    """Create a writer with a per-table checkpoint, so any job resumes where the last stopped."""
    return df.writeStream.option(
        "checkpointLocation", table.location.beside("_checkpoints").path
    )

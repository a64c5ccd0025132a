"""Structured Streaming file sources for landing directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# A backlog is processed in micro-batches of this many files, each committed before the next starts.
MAX_BATCH_FILES = 10_000

# By default, Spark silently skips files more than a week older than the latest file it has seen.
_MAX_FILE_AGE = "36500d"


def build_file_stream_reader(
    spark: SparkSession, max_batch_files: int = MAX_BATCH_FILES
) -> DataStreamReader:
    """Build a reader that ingests each file under a directory once, including late arrivals."""
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=max_batch_files,
        maxFileAge=_MAX_FILE_AGE,
    )


def read_deliveries(
    spark: SparkSession,
    path: object,
    schema: StructType,
    max_batch_files: int = MAX_BATCH_FILES,
) -> DataFrame:
    """Read the Parquet files arriving under a directory as a streaming DataFrame."""
    return (
        build_file_stream_reader(spark, max_batch_files)
        .schema(schema)
        .parquet(str(path))
    )

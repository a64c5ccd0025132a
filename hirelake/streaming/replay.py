"""Backfill a streaming job's output tables by replaying an extract through it."""

import re
from collections.abc import Callable
from math import ceil
from posixpath import basename, dirname, join
from urllib.parse import unquote

from pyspark.sql import DataFrame

from hirelake.sources.arrivals import MAX_BATCH_FILES, build_file_stream_reader
from hirelake.sources.files import Location, input_files
from hirelake.sources.lake import Extract, Lake
from hirelake.streaming.runner import Job, run_available_now

MIN_BATCHES = 3


def replay(
    job_factory: Callable[..., Job], lake: Lake, extract: Extract, *table_names: str
) -> None:
    """Stream the named tables' files in place through ``job_factory(lake, *streams)``.

    The job first runs on one file per table to fail fast. It then stops and resumes from its
    checkpoint to process the remaining files in several batches. Subsequent replays ingest only
    new files, and the job can continue with a live stream.
    """
    for first_file_only in (True, False):
        run_available_now(
            job_factory(
                lake,
                *(_read_stream(extract, name, first_file_only) for name in table_names)
            )
        )


def _read_stream(extract: Extract, table_name: str, first_file_only: bool) -> DataFrame:
    df = extract.as_stored(table_name)
    location = Location(extract.spark, extract.path(table_name))
    files = input_files(df)
    files_per_batch = ceil((len(files) - 1) / (MIN_BATCHES - 1))
    reader = build_file_stream_reader(
        extract.spark, min(max(files_per_batch, 1), MAX_BATCH_FILES)
    )
    if first_file_only and len(files):
        reader = reader.option("pathGlobFilter", re.escape(unquote(basename(files[0]))))
    # Spark can only stream a single file if its path is a glob pattern.
    glob_pattern = join(dirname(location.path), "{" + re.escape(location.name) + "}")
    # Discover subdirectories as partitions, as a batch read of the table does.
    reader = reader.schema(df.schema).option("recursiveFileLookup", False)
    return reader.parquet(location.path if location.is_folder() else glob_pattern)

"""Readers for the five raw feeds, backed by a landing directory or a file archive table."""

from collections.abc import Iterable
from dataclasses import dataclass
from enum import Enum
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, convert_timezone, count, floor, lit, struct
from pyspark.sql.types import StructType

from hirelake import schemas
from hirelake.functions.columns import column
from hirelake.sources import parsing
from hirelake.sources.arrivals import build_file_stream_reader
from hirelake.sources.files import Location, input_files
from hirelake.sources.literals import create_local_df
from hirelake.spreading import repartition_if_small


class FeedFormat(Enum):
    """The file format of a feed."""

    CSV = "a header line, then one record per line"
    JSON_LINES = "one JSON object per line"
    JSON_ARRAY = "one JSON array of objects per file"


@dataclass(frozen=True)
class Feed:
    """The name, file format and schema of a source system feed."""

    name: str
    layout: FeedFormat
    schema: StructType

    @property
    def whole_file(self) -> bool:
        """Whether each file must be parsed as a whole rather than line by line."""
        return self.layout is FeedFormat.JSON_ARRAY


JOBS = Feed("jobs", FeedFormat.CSV, schemas.JOBS)
CANDIDATES = Feed("candidates", FeedFormat.JSON_ARRAY, schemas.CANDIDATES)
EDUCATION = Feed("education", FeedFormat.CSV, schemas.EDUCATION)
APPLICATIONS = Feed("applications", FeedFormat.CSV, schemas.APPLICATIONS)
WORKFLOW_EVENTS = Feed("workflow_events", FeedFormat.JSON_LINES, schemas.STATUS_CHANGES)
FEEDS = (JOBS, CANDIDATES, EDUCATION, APPLICATIONS, WORKFLOW_EVENTS)

_FILE_LINEAGE_COLUMNS = ["file_path", "received_at"]
# Large archived files are split into chunks so that several tasks can parse them in parallel.
_LINES_PER_CHUNK = 1000


class LandingZone(Protocol):
    """A source of raw feed files."""

    def texts(self, feed: Feed) -> DataFrame:
        """Return the feed's non-blank lines or whole files as ``text``, with lineage columns."""

    def records(self, feed: Feed) -> DataFrame:
        """Return the feed's parsed records. See ``parsing`` for the output schema."""

    def file_counts(self, feeds: Iterable[Feed]) -> DataFrame:
        """Return the ``file_count`` per ``feed``. Feeds with no files may be omitted."""


class FileArchive:
    """Raw files stored as rows of a table or stream with the ``RAW_FILES`` schema."""

    def __init__(self, files_df: DataFrame):
        self.files = files_df

    def texts(self, feed: Feed) -> DataFrame:
        files_df = self.files.filter(col("feed") == feed.name)
        text_df = files_df.select(
            "file_id", "received_at", col("content").alias("text")
        )
        if feed.whole_file:
            return repartition_if_small(text_df, "file_id").withColumn(
                "line_no", lit(1)
            )
        chunk_id = floor(col("line_no") / _LINES_PER_CHUNK)
        return repartition_if_small(parsing.split_lines(text_df), "file_id", chunk_id)

    def records(self, feed: Feed) -> DataFrame:
        if feed.layout is FeedFormat.CSV:
            return parsing.parse_csv(
                self.texts(feed).filter(col("line_no") > 1), feed.schema
            )
        return parsing.parse_json(self.texts(feed), feed.schema, feed.whole_file)

    def file_counts(self, feeds: Iterable[Feed]) -> DataFrame:
        files_df = self.files.filter(col("feed").isin([feed.name for feed in feeds]))
        return files_df.groupBy("feed").agg(count("*").alias("file_count"))


class LandingFolder:
    """A landing directory with ``<feed>.*`` files or a ``<feed>`` subdirectory for each feed.

    Large CSV and JSON Lines files are split across tasks. CSV columns are resolved by header name,
    and all files in a feed must share the same header. Undeclared columns are kept as strings.
    A record's ``received_at`` is the modification time of its file.
    """

    def __init__(self, spark: SparkSession, landing_dir: object):
        self.spark = spark
        self.folder = Location(spark, landing_dir)
        if not any(map(self._paths, FEEDS)):
            raise FileNotFoundError(f"{self.folder} holds none of the feeds")

    def _paths(self, feed: Feed) -> list[str]:
        names = [
            name for name in self.folder.names() if name.partition(".")[0] == feed.name
        ]
        return [str(self.folder / name) for name in names]

    def texts(self, feed: Feed) -> DataFrame:
        paths = self._paths(feed)
        text_df = self.spark.read.text(
            paths, wholetext=feed.whole_file, recursiveFileLookup=True
        )
        text_df = text_df.withColumnRenamed("value", "text")
        return _with_file_lineage(
            text_df if feed.whole_file else parsing.drop_blank_lines(text_df)
        )

    def records(self, feed: Feed) -> DataFrame:
        if feed.layout is not FeedFormat.CSV:
            return parsing.parse_json(self.texts(feed), feed.schema, feed.whole_file)
        paths = self._paths(feed)
        options = {**parsing.CSV_OPTIONS, "header": True, "recursiveFileLookup": True}
        header = self.spark.read.options(**options).csv(paths).columns if paths else []
        file_schema = StructType(schemas.text_fields(*(header or feed.schema.names)))
        df = self.spark.read.options(**options).csv(
            paths, parsing.with_raw_text(file_schema), enforceSchema=False
        )
        parsed = struct(*map(column, df.columns))
        records_df = parsing.unpack_csv_records(
            _with_file_lineage(df), parsed, file_schema, _FILE_LINEAGE_COLUMNS
        )
        missing_fields = [
            field for field in feed.schema if field.name not in file_schema.names
        ]
        return records_df.withColumns(
            {f.name: lit(None).cast(f.dataType) for f in missing_fields}
        )

    def file_counts(self, feeds: Iterable[Feed]) -> DataFrame:
        counts = [(feed.name, len(input_files(self.texts(feed)))) for feed in feeds]
        return create_local_df(self.spark, counts, "feed string, file_count bigint")


def open_landing(spark: SparkSession, path: object) -> LandingZone:
    """Open a ``.parquet`` path as an archive table, or any other path as a landing directory."""
    path = Location(spark, path).path
    if path.endswith(".parquet"):
        return FileArchive(spark.read.schema(schemas.RAW_FILES).parquet(path))
    return LandingFolder(spark, path)


def stream_event_files(spark: SparkSession, path: object) -> DataFrame:
    """Stream parsed records from the JSON Lines event files arriving in a directory."""
    df = build_file_stream_reader(spark).text(str(path))
    df = _with_file_lineage(
        parsing.drop_blank_lines(df.withColumnRenamed("value", "text"))
    )
    return parsing.parse_json(df, WORKFLOW_EVENTS.schema, whole_file=False)


def _with_file_lineage(df: DataFrame) -> DataFrame:
    mtime = col("_metadata.file_modification_time").cast("timestamp_ntz")
    mtime_utc = convert_timezone(None, lit("UTC"), mtime)
    return df.withColumns(
        {"file_path": col("_metadata.file_path"), "received_at": mtime_utc}
    )

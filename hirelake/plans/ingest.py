"""Ingest raw files into the bronze layer."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from hirelake.concurrency import run_concurrently
from hirelake.operators.frames import union_with_label
from hirelake.operators.intake import detect_schema_drift, malformed_records
from hirelake.schemas import RECEIVED_DATE
from hirelake.sources.feeds import FEEDS, Feed, LandingZone, FeedFormat
from hirelake.sources.lake import Lake
from hirelake.sources.parsing import parse_json_objects

QUARANTINE = "quarantine"


def land_feeds(
    lake: Lake, landing: LandingZone, feeds: Sequence[Feed] = FEEDS
) -> dict[str, DataFrame]:
    """Overwrite each feed's bronze table from its raw files, including malformed records."""

    def land_feed(feed: Feed) -> tuple[str, DataFrame]:
        records = landing.records(feed).withColumn(
            RECEIVED_DATE, col("received_at").cast("date")
        )
        return feed.name, lake.bronze.store(
            feed.name, records, lake.partitions.get(feed.name)
        )

    return dict(
        run_concurrently(lake.spark, [partial(land_feed, feed) for feed in feeds])
    )


def run_ingest(
    lake: Lake, landing: LandingZone, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Ingest the feeds, and return the file, row and malformed record counts for each."""
    count_exprs = [
        count("*").alias("row_count"),
        count("malformed_reason").alias("malformed_count"),
    ]
    bronze_tables = land_feeds(lake, landing, feeds)
    record_counts = union_with_label(
        {name: df.agg(*count_exprs) for name, df in bronze_tables.items()}, "feed"
    )
    return record_counts.join(landing.file_counts(feeds), "feed", "left").select(
        "feed",
        coalesce("file_count", lit(0)).alias("file_count"),
        "row_count",
        "malformed_count",
    )


def run_quarantine(
    lake: Lake, landing: LandingZone | None = None, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Overwrite the quarantine table with the malformed records from bronze.

    If ``landing`` is given, its files are read instead, which validates them without loading them.
    """
    records = {
        feed.name: landing.records(feed) if landing else lake.bronze.read(feed.name)
        for feed in feeds
    }
    # Rebalance to avoid small files, since each task finds only a few malformed records.
    return lake.quality.store(QUARANTINE, malformed_records(records).hint("rebalance"))


def schema_drift(landing: LandingZone, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Compare the keys observed in each JSON feed with its declared schema."""
    drift = {
        feed.name: detect_schema_drift(
            parse_json_objects(landing.texts(feed), feed.whole_file), feed.schema
        )
        for feed in feeds
        if feed.layout is not FeedFormat.CSV
    }
    return union_with_label(drift, "feed")

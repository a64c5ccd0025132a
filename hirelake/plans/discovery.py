"""Ingest the JSON feeds with schema inference, so even undeclared fields get a typed column."""

from collections import Counter
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType, BooleanType, DataType, NumericType, StructType

from hirelake.concurrency import run_concurrently
from hirelake.functions.columns import column
from hirelake.operators.cleaning import flatten, leaf_types
from hirelake.operators.frames import union_with_label
from hirelake.sources.feeds import FEEDS, Feed, LandingZone, FeedFormat
from hirelake.sources.lake import Lake
from hirelake.sources.parsing import extract_json_object_texts
from hirelake.sources.scratch import temporary_folder

TABLE_NAME = "{feed}_all_fields"
# Source metadata for each record, as a JSON string.
SOURCE_COLUMN = "_source"

_VALUE_TYPES = {ArrayType: "list", BooleanType: "boolean", NumericType: "number"}
_CELLS_SCHEMA = "array<struct<column_name: string, value_type: string, value: string>>"


def land_all_fields(
    lake: Lake, landing: LandingZone, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Overwrite each JSON feed's bronze and flattened reporting tables, and profile the columns.

    Spark infers the schema from all well-formed records. Mixed-type fields become strings, and keys
    that differ only in case get a suffix. Malformed records are left to the quarantine job.
    """
    feeds = [feed for feed in feeds if feed.layout is not FeedFormat.CSV]
    profiles = run_concurrently(
        lake.spark,
        [partial(_land_and_profile_feed, lake, landing, feed) for feed in feeds],
    )
    return union_with_label(
        {feed.name: profile for feed, profile in zip(feeds, profiles, strict=True)},
        "feed",
    )


def _land_and_profile_feed(lake: Lake, landing: LandingZone, feed: Feed) -> DataFrame:
    table_name = TABLE_NAME.format(feed=feed.name)
    raw_json = extract_json_object_texts(landing.texts(feed), feed.whole_file)
    source_metadata = to_json(struct(*raw_json.drop("text").columns))
    json_line = concat(
        lit('{"source":'), source_metadata, lit(',"record":'), "text", lit("}")
    )
    with temporary_folder(lake.spark, "records") as temp_dir:
        path = str(temp_dir / "lines")
        raw_json.select(json_line).write.text(path)
        records = lake.bronze.store(table_name, _read_records(lake.spark, path))
    flattened = lake.reporting.store(table_name, flatten(records))
    return _profile_columns(flattened, leaf_types(records.drop(SOURCE_COLUMN)))


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the records in a separate case-sensitive session, since JSON keys are case-sensitive."""
    case_sensitive_spark = spark.newSession()
    case_sensitive_spark.conf.set("spark.sql.caseSensitive", True)
    inferred_schema = case_sensitive_spark.read.json(path).schema
    record_schema = (
        inferred_schema["record"].dataType
        if "record" in inferred_schema.names
        else StructType()
    )
    parsed = case_sensitive_spark.read.json(
        path, StructType().add("source", "string").add("record", record_schema)
    )
    renamed = parsed.withColumn(
        "record", col("record").cast(_disambiguate_field_names(record_schema))
    )
    return renamed.select(col("source").alias(SOURCE_COLUMN), "record.*")


def _disambiguate_field_names(data_type: DataType) -> DataType:
    """Add suffixes to field names that differ only in case: ``email``, ``Email_2``, ``EMAIL_3``."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_disambiguate_field_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    renamed = StructType()
    remaining_counts = Counter(name.lower() for name in data_type.names)
    for field in data_type:
        suffix = remaining_counts[field.name.lower()]
        remaining_counts[field.name.lower()] -= 1
        name = field.name if suffix == 1 else f"{field.name}_{suffix}"
        renamed.add(name, _disambiguate_field_names(field.dataType))
    return renamed


def _profile_columns(df: DataFrame, column_types: dict[str, DataType]) -> DataFrame:
    cells = [
        struct(
            lit(name),
            lit(_value_type(data_type)),
            column(name).cast("string").alias("value"),
        )
        for name, data_type in column_types.items()
    ]
    return (
        df.select(inline(array(*cells).cast(_CELLS_SCHEMA)))
        .filter(col("value").isNotNull())
        .groupBy("column_name", "value_type")
        .agg(
            count("*").alias("filled_count"),
            (df.count() - count("*")).alias("null_count"),
            count_distinct("value").alias("distinct_count"),
        )
    )


def _value_type(data_type: DataType) -> str:
    return next(
        (
            name
            for type_class, name in _VALUE_TYPES.items()
            if isinstance(data_type, type_class)
        ),
        "string",
    )

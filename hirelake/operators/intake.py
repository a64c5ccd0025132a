"""Data quality reports on raw feeds, intended for upstream data providers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    lit,
    map_keys,
)
from pyspark.sql.types import StructType

from hirelake.operators.frames import union_all
from hirelake.schemas import HIRED
from hirelake.sources.scratch import materialize

_LINEAGE_COLUMNS = ("file_id", "file_path", "line_no")


def _get_lineage_columns(records: DataFrame) -> list[str]:
    return [name for name in _LINEAGE_COLUMNS if name in records.columns]


def malformed_records(records_by_feed: Mapping[str, DataFrame]) -> DataFrame:
    """Return all malformed records with their lineage columns, feed, reason and raw text."""
    return union_all(
        records.filter(col("malformed_reason").isNotNull()).select(
            *_get_lineage_columns(records),
            lit(feed).alias("feed"),
            col("malformed_reason").alias("reason"),
            "raw_text",
        )
        for feed, records in records_by_feed.items()
    )


def event_file_counts(records: DataFrame) -> DataFrame:
    """Count total records, malformed records and hires per event file."""
    return records.groupBy(_get_lineage_columns(records)[0]).agg(
        count("*").alias("row_count"),
        count("malformed_reason").alias("malformed_count"),
        count_if(col("new_status") == HIRED).alias("hired_count"),
    )


def detect_schema_drift(objects: DataFrame, expected_schema: StructType) -> DataFrame:
    """Count the JSON objects with and without each expected or observed field.

    ``objects`` is the output of ``parsing.parse_json_objects``.
    """
    file_col = _get_lineage_columns(objects)[0]
    # JSON keys are never null, so appending a null sentinel key to each object counts the objects.
    keys = array_append(array_distinct(map_keys("object")), lit(None).cast("string"))
    observed_fields = objects.select(explode(keys).alias("field_name"), file_col)
    expected_fields = objects.sparkSession.range(1, numPartitions=1).select(
        explode(lit(expected_schema.names)).alias("field_name")
    )
    field_counts = materialize(
        observed_fields.unionByName(expected_fields, allowMissingColumns=True)
        .groupBy("field_name")
        .agg(
            count(file_col).alias("present_count"),
            F.min(file_col).alias(f"first_{file_col}"),
        )
    )
    total_objects = field_counts.agg(F.max("present_count")).scalar()
    return field_counts.select(
        "field_name",
        col("field_name").isin(expected_schema.names).alias("declared"),
        "present_count",
        (total_objects - col("present_count")).alias("absent_count"),
        f"first_{file_col}",
    ).filter(col("field_name").isNotNull())

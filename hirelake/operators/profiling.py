"""Data profiling reports for volume, freshness, key integrity and text quality."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    length,
    lit,
    posexplode,
    trim,
    try_divide,
    when,
)
from pyspark.sql.types import StringType

from hirelake.functions.columns import column
from hirelake.functions.dates import with_valid_date, with_date
from hirelake.operators.calendar import fill_missing_days
from hirelake.operators.checks import TOLERANCE_PCT, volume_status
from hirelake.operators.frames import count_by, union_with_label


def daily_volume(applications: DataFrame) -> DataFrame:
    """Count rows per ``apply_date``, filling gaps between the first and last date with 0."""
    date_col = "apply_date"
    return fill_missing_days(
        count_by(with_valid_date(applications, date_col), date_col), date_col
    )


def daily_volume_anomalies(
    applications: DataFrame, tolerance_pct: float = TOLERANCE_PCT
) -> DataFrame:
    """Compare each day's application count with the mean of all preceding days."""
    preceding_window = Window.orderBy("apply_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_total = F.sum("row_count").over(preceding_window)
    prior_days = count("*").over(preceding_window)
    return daily_volume(applications).withColumns(
        {
            "baseline": try_divide(prior_total, prior_days),
            "status": volume_status(
                col("row_count"), prior_total, prior_days, tolerance_pct
            ),
        }
    )


def freshness_by_day(events: DataFrame) -> DataFrame:
    """Report the arrival lag and the latest event date seen so far for each received date."""
    received_date = col("received_at").cast("date")
    lag_days = datediff(received_date, "event_date")
    daily_stats = (
        with_date(events, "event_timestamp", "event_date")
        .groupBy(received_date.alias("received_date"))
        .agg(
            count("*").alias("row_count"),
            count_if(col("event_date").isNull()).alias("undated_count"),
            avg(lag_days).alias("avg_lag_days"),
            F.max(lag_days).alias("max_lag_days"),
            F.max("event_date").alias("latest_event_date"),
        )
    )
    cumulative_window = Window.orderBy("received_date")
    return daily_stats.withColumn(
        "latest_event_date", F.max("latest_event_date").over(cumulative_window)
    )


def find_orphan_keys(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return foreign key values with no matching parent, including null, and their row counts.

    Uses a single aggregation over the union of both tables. Spark would push an anti join below
    the aggregation, shuffling every row of a hot key to one task.
    """
    value = col("key_value")
    is_parent = col("side") == "parent"
    return (
        union_with_label(
            {"child": child_df.select(key), "parent": parent_df.select(key)}, "side"
        )
        .groupBy(col(key).alias("key_value"))
        .agg(
            count_if(~is_parent).alias("row_count"), bool_or(is_parent).alias("is_held")
        )
        .filter((col("row_count") > 0) & (value.isNull() | ~col("is_held")))
        .select(lit(key).alias("column_name"), value, "row_count")
    )


def find_key_conflicts(dimension: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Report duplicate dimension keys, their distinct row counts and the resulting join fan-out."""
    duplicate_keys = (
        dimension.filter(col(key).isNotNull())
        .groupBy(*map(column, dimension.columns))
        .agg(count("*").alias("_copies"))
        .groupBy(key)
        .agg(F.sum("_copies").alias("row_count"), count("*").alias("variants"))
        .filter(col("row_count") > 1)
    )
    fact_counts = facts.groupBy(key).agg(count("*").alias("uses"))
    return duplicate_keys.join(fact_counts, key, "left").select(
        col(key).alias("key_value"),
        "row_count",
        "variants",
        ((col("row_count") - 1) * coalesce("uses", lit(0))).alias("extra_join_rows"),
    )


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Compute null, blank, padded and exact distinct counts and max length per string column.

    All columns are profiled in a single scan, and each distinct value is evaluated once.
    """
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    unpivoted = df.select(
        posexplode(array(*map(column, string_cols))).alias("index", "value"),
        lit(1).alias("weight"),
    )
    # Add a zero-weight null per column so that every column is reported even for an empty table.
    placeholders = df.sparkSession.range(len(string_cols), numPartitions=1).select(
        col("id").cast("int"), lit(None).cast("string"), lit(0)
    )
    value, trimmed = col("value"), trim("value")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("weight")).otherwise(0))

    return (
        unpivoted.union(placeholders)
        .groupBy("index", "value")
        .agg(F.sum("weight").alias("weight"))
        .groupBy(
            lit(string_cols).cast("array<string>")[col("index")].alias("column_name")
        )
        .agg(
            F.sum("weight").alias("row_count"),
            count_rows_where(value.isNull()).alias("null_count"),
            count_rows_where(trimmed == "").alias("blank_count"),
            count_rows_where((trimmed != "") & (trimmed != value)).alias(
                "padded_count"
            ),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
        )
    )

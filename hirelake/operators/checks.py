"""Data quality checks. Each returns a one-row DataFrame: ``check_name``, ``status``, ``details``."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_number,
    format_string,
    lit,
    replace,
    try_divide,
    when,
)

from hirelake.functions.columns import prevent_filter_pushdown
from hirelake.functions.dates import column_as_date, with_date
from hirelake.operators.frames import count_by
from hirelake.operators.skew import lookup_join
from hirelake.operators.time_to_hire import hire_dates
from hirelake.schemas import HIRED

PASS = "PASS"
FAIL = "FAIL"
WARN = "WARN"
INFO = "INFO"
ERROR = "ERROR"
TOLERANCE_PCT = 20

# Check names as they appear in the summary table and the exported suite.
UNIQUENESS_CHECK = "expect_column_values_to_be_unique({key})"
FRESHNESS_CHECK = "expect_table_row_freshness_to_be_recent"
VOLUME_CHECK = "expect_table_row_count_to_be_within_{tolerance_pct:g}pct"
VOLUME_BASELINE_CHECK = "expect_table_row_count_to_have_baseline"
ORDERING_CHECK = "expect_event_timestamp_to_be_after_application_date"

# Message templates for the ``details`` column.
_DUPLICATES_FOUND = "%d duplicate %ss found"
_IS_UNIQUE = "%s is unique"
_LATEST_EVENT = "Latest event timestamp: %s"
_BASELINE_CREATED = "Baseline created: %d"
_VOLUME_DEVIATES = "%d deviates from baseline (%s)"
_VOLUME_STABLE = "Row count stable"
_ORDER_BROKEN = "%d records failing workflow order"
_ORDER_VALID = "Workflow ordering valid"


def find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return duplicate keys with their ``row_count``, treating nulls as equal."""
    return count_by(df, *keys).filter(col("row_count") > 1)


def hired_before_applied(
    events: DataFrame, applications: DataFrame, hired_status: str = HIRED
) -> DataFrame:
    """Join each hire event to the rows of its application that are dated after the hire.

    Keeps all columns from both sides, prefixing the application's on a name collision.
    Applications are prefiltered against their earliest hire date, so only the few that appear in
    the result are joined to events.
    """
    join_key = "application_id"
    apply_date = col("apply_date")
    first_hires = hire_dates(events, hired_status).withColumnRenamed(
        "hire_date", "_first"
    )
    hired = with_date(lookup_join(applications, first_hires, join_key), "apply_date")
    overlapping_cols = set(events.columns) & set(applications.columns) - {join_key}
    late_applications = (
        hired.withColumn(
            "_is_late", prevent_filter_pushdown(col("_first") < apply_date)
        )
        .filter("_is_late")
        .drop("_first", "_is_late")
        .withColumnsRenamed({name: f"application_{name}" for name in overlapping_cols})
    )
    joined = events.filter(col("new_status") == hired_status).join(
        late_applications, join_key
    )
    return with_date(joined, "event_timestamp").filter(
        col("event_timestamp") < apply_date
    )


def volume_status(
    row_count: Column, history_total: Column, num_runs: Column, tolerance_pct: float
) -> Column:
    """Return PASS if ``row_count`` is within tolerance of ``history_total / num_runs``, else WARN.

    Returns INFO if there are no previous runs. The comparison avoids division, so a count exactly
    on the boundary passes.
    """
    row_count = row_count.cast("decimal(19,0)")
    history_total = history_total.cast("decimal(19,0)")
    within_tolerance = F.abs(
        row_count * num_runs - history_total
    ) * 100 <= history_total * lit(Decimal(str(tolerance_pct)))
    return when(num_runs == 0, INFO).when(within_tolerance, PASS).otherwise(WARN)


def measure_volume(
    df: DataFrame, history: DataFrame | None, tolerance_pct: float = TOLERANCE_PCT
) -> DataFrame:
    """Return one row comparing a table's row count with the mean ``row_count`` of previous runs."""
    counts = count_by(df).withColumn("earlier", lit(None).cast("bigint"))
    if history is not None:
        previous_counts = history.select(col("row_count").alias("earlier"))
        counts = counts.unionByName(previous_counts, allowMissingColumns=True)
    row_count = F.max("row_count")
    history_total = F.sum("earlier")
    num_runs = count("earlier")
    return counts.agg(
        row_count.alias("row_count"),
        num_runs.alias("history_rows"),
        try_divide(history_total, num_runs).alias("baseline"),
        volume_status(row_count, history_total, num_runs, tolerance_pct).alias(
            "status"
        ),
    )


def _build_result_columns(
    check_name: Column | str, status: Column | str, details: Column
) -> list[Column]:
    values = {"check_name": check_name, "status": status, "details": details}
    return [lit(value).alias(col_name) for col_name, value in values.items()]


def check_uniqueness(duplicates: DataFrame, key: str) -> DataFrame:
    """Report FAIL if ``find_duplicate_keys`` returned any rows."""
    duplicate_count = count("*")
    message = format_string(_DUPLICATES_FOUND, duplicate_count, lit(key))
    return _fail_on_rows(
        duplicates, UNIQUENESS_CHECK.format(key=key), message, _IS_UNIQUE % key
    )


def check_ordering(early_hires: DataFrame) -> DataFrame:
    """Report FAIL if ``hired_before_applied`` returned any rows."""
    message = format_string(_ORDER_BROKEN, count("*"))
    return _fail_on_rows(early_hires, ORDERING_CHECK, message, _ORDER_VALID)


def _fail_on_rows(
    violations: DataFrame, check_name: str, fail_message: Column, pass_message: str
) -> DataFrame:
    failed = count("*") > 0
    status = when(failed, FAIL).otherwise(PASS)
    details = when(failed, fail_message).otherwise(pass_message)
    return violations.agg(*_build_result_columns(check_name, status, details))


def check_freshness(events: DataFrame) -> DataFrame:
    """Report the latest event date. There is no threshold, so the status is always INFO."""
    latest_date = F.max(column_as_date(events, "event_timestamp")).cast("string")
    message = format_string(_LATEST_EVENT, coalesce(latest_date, lit("None")))
    return events.agg(*_build_result_columns(FRESHNESS_CHECK, INFO, message))


def check_volume(
    measurement: DataFrame, tolerance_pct: float = TOLERANCE_PCT
) -> DataFrame:
    """Format the output of ``measure_volume`` as a check result."""
    status = col("status")
    default_name = VOLUME_CHECK.format(tolerance_pct=tolerance_pct)
    check_name = when(status == INFO, VOLUME_BASELINE_CHECK).otherwise(default_name)
    baseline = replace(format_number("baseline", 2), lit(","))
    message = (
        when(status == INFO, format_string(_BASELINE_CREATED, "row_count"))
        .when(status == WARN, format_string(_VOLUME_DEVIATES, "row_count", baseline))
        .otherwise(_VOLUME_STABLE)
    )
    return measurement.select(*_build_result_columns(check_name, status, message))

"""Streaming jobs that upsert applications and alert on hires dated before the application."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, lit, struct

from hirelake.functions.dates import with_valid_date
from hirelake.plans.merge import UPDATE_ORDER, merge, seed_table
from hirelake.schemas import APPLICATION_UPDATES, HIRED
from hirelake.sources.lake import Lake
from hirelake.streaming.runner import Job, create_append_writer, update

CURRENT_APPLICATIONS = "current_applications"
EARLY_HIRE_ALERTS = "alerts_hired_before_applied"

_KEY = ["application_id"]


def seed_applications(lake: Lake, applications: DataFrame) -> None:
    """Seed the target table of ``apply_updates`` from an extract if it does not exist."""
    null_version_cols = {
        name: lit(None).cast(APPLICATION_UPDATES[name].dataType)
        for name in UPDATE_ORDER
    }
    seed_table(
        lake.silver.table(CURRENT_APPLICATIONS),
        applications.withColumns(null_version_cols),
        _KEY,
    )


def apply_updates(lake: Lake, updates: DataFrame) -> Job:
    """Upsert application updates, keeping the latest version regardless of arrival order.

    Each stored row records its version and is only overwritten by a newer one. Updates with a null
    ID never match, so the table also records its last batch to avoid duplicating them on retry.
    """
    table = lake.silver.table(CURRENT_APPLICATIONS)

    def get_version(row: Column) -> Column:
        return struct(*(row[name].alias(name) for name in UPDATE_ORDER))

    def is_newer(stored: Column, incoming: Column) -> Column:
        return get_version(incoming) > get_version(stored)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_key = [
            lake.spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
            batch_id,
        ]
        if table.notes().get("stream_batch") != batch_key:
            merge(
                table,
                batch_df,
                _KEY,
                UPDATE_ORDER,
                is_newer,
                {"stream_batch": batch_key},
            )

    return [update(table, updates, upsert_batch)]


def alert_early_hires(lake: Lake, events: DataFrame, applications: DataFrame) -> Job:
    """Write an alert for each hire date that precedes an apply date of the same application.

    Either side of the join may arrive first, with any delay. Dates are deduplicated before the
    join, so state per application is bounded by calendar days, even with millions of events.
    """
    hires_df = _distinct_dates(
        events.filter(col("new_status") == HIRED), "event_timestamp"
    )
    alerts_df = (
        _distinct_dates(applications, "apply_date")
        .join(hires_df.toDF(*_KEY, "hire_date"), _KEY)
        .filter(col("hire_date") < col("apply_date"))
        .withColumn("days_early", datediff("apply_date", "hire_date"))
    )
    return [create_append_writer(lake.quality.table(EARLY_HIRE_ALERTS), alerts_df)]


def _distinct_dates(df: DataFrame, date_col: str) -> DataFrame:
    return with_valid_date(
        df.select(*_KEY, date_col).dropna(), date_col
    ).dropDuplicates()

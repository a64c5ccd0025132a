"""Streaming jobs that process events through the bronze, silver and gold layers."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from hirelake.operators import time_to_hire
from hirelake.operators.frames import union_with_label
from hirelake.plans.event_log import EVENT_DATE, EVENT_LOG, with_event_date
from hirelake.plans.metrics import merge_hire_dates
from hirelake.schemas import HIRED
from hirelake.sources.feeds import WORKFLOW_EVENTS, FileArchive
from hirelake.sources.lake import Lake, TableSource
from hirelake.sources.scratch import materialized
from hirelake.streaming.runner import (
    Job,
    create_append_writer,
    read_table_stream,
    update,
)

EVENT_RECORDS = "event_records"
HIRE_DATES = "hire_dates"
DAILY_STATUS_COUNTS = "daily_status_counts"
LIVE_PER_JOB = "live_time_to_hire_per_job"
LIVE_PER_DEPARTMENT = "live_time_to_hire_per_department"

# Events have no ID, so these columns identify duplicates.
_EVENT_DEDUP_KEY = ("application_id", "old_status", "new_status", EVENT_DATE)


def land_records(lake: Lake, records: DataFrame) -> Job:
    """Append records from newly landed event files to bronze, ingesting each file exactly once."""
    return [create_append_writer(lake.bronze.table(EVENT_RECORDS), records)]


def land_archived_files(lake: Lake, files: DataFrame) -> Job:
    """Like ``land_records``, but for files delivered as rows of an archive table."""
    return land_records(lake, FileArchive(files).records(WORKFLOW_EVENTS))


def to_bronze(lake: Lake, events: DataFrame) -> Job:
    """Append every event exactly once to the bronze log, partitioned by event date."""
    return [
        create_append_writer(
            lake.bronze.table(EVENT_LOG), with_event_date(events), EVENT_DATE
        )
    ]


def to_silver(lake: Lake, events: DataFrame) -> Job:
    """Deduplicate events into the silver log, regardless of how late a duplicate arrives."""
    deduplicated_df = with_event_date(events).select(*_EVENT_DEDUP_KEY).dropDuplicates()
    return [create_append_writer(lake.silver.table(EVENT_LOG), deduplicated_df)]


def to_hire_dates(
    lake: Lake, events: DataFrame, afterwards: Callable[[], object] | None = None
) -> Job:
    """Maintain the earliest hire date per application, including from late-arriving events.

    ``afterwards`` is called at the end of each batch.
    """
    table = lake.gold.table(HIRE_DATES)
    table.declare(StructType.fromDDL("application_id string, hire_date date"))
    hires_df = with_event_date(events.filter(col("new_status") == HIRED))
    hires_df = hires_df.select(
        "application_id", "new_status", col(EVENT_DATE).alias("event_timestamp")
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        merge_hire_dates(table, batch_df)
        if afterwards:
            afterwards()

    return [update(table, hires_df, upsert_batch)]


def through_all_layers(
    lake: Lake,
    events: DataFrame,
    publish: bool = False,
    silver: TableSource | None = None,
) -> Job:
    """Append events to bronze, deduplicate them into silver, and derive hire dates in gold.

    Each layer streams from its upstream table with its own checkpoint, and dates are parsed once.
    If ``publish`` is set, ``publish_time_to_hire`` runs after each batch of hire dates.
    """
    post_batch_hook = partial(publish_time_to_hire, lake, silver) if publish else None
    return [
        *to_bronze(lake, events),
        *to_silver(lake, read_table_stream(lake.bronze.table(EVENT_LOG))),
        *to_hire_dates(
            lake, read_table_stream(lake.silver.table(EVENT_LOG)), post_batch_hook
        ),
    ]


def publish_time_to_hire(lake: Lake, silver: TableSource | None = None) -> None:
    """Refresh the job and department tables from the streamed hire dates without reading events.

    ``silver`` provides the applications and jobs tables, and defaults to the lake's silver layer.
    """
    silver = silver or lake.silver
    time_to_hire_df = time_to_hire.per_application(
        silver.read("applications"), lake.gold.read(HIRE_DATES)
    )
    with materialized(
        time_to_hire.aggregate_totals(time_to_hire_df, "job_id")
    ) as totals_df:
        lake.gold.store_all(
            {
                LIVE_PER_JOB: time_to_hire.job_means(totals_df),
                LIVE_PER_DEPARTMENT: time_to_hire.department_means(
                    totals_df, silver.read("jobs")
                ),
            }
        )


def read_live_time_to_hire(lake: Lake) -> DataFrame:
    """Return the union of the job and department tables, labelled by a ``level`` column."""
    per_job_df, per_department_df = map(
        lake.gold.read, (LIVE_PER_JOB, LIVE_PER_DEPARTMENT)
    )
    dfs_by_level = {
        "job": per_job_df.withColumnRenamed("job_id", "group_key"),
        "department": per_department_df.withColumnRenamed("department", "group_key"),
    }
    return union_with_label(dfs_by_level, "level")


def to_daily_status_counts(lake: Lake, events: DataFrame) -> Job:
    """Maintain event counts by date and status. Late events count towards their event date.

    State holds one count per date and status, regardless of event volume.
    """
    table = lake.gold.table(DAILY_STATUS_COUNTS)
    counts_df = (
        with_event_date(events)
        .groupBy(EVENT_DATE, "new_status")
        .agg(count("*").alias("event_count"))
    )
    table.declare(counts_df.schema)
    return [
        update(
            table, counts_df, lambda batch_df, _: table.replace(batch_df)
        ).outputMode("complete")
    ]

"""Gold time-to-hire tables, with full rebuilds and daily incremental refreshes."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, desc, greatest, lit

from hirelake.operators import time_to_hire
from hirelake.plans.merge import merge_into
from hirelake.schemas import HIRED, RECEIVED_DATE
from hirelake.sources.lake import Lake, TableSource
from hirelake.sources.literals import create_local_df
from hirelake.sources.scratch import materialize_parts, materialized, temporary_folder
from hirelake.sources.table import TableProperties, Table

PER_APPLICATION = "metric_time_to_hire_per_application"
PER_JOB = "metric_time_to_hire_per_job"
PER_DEPARTMENT = "metric_time_to_hire_per_department"
DAILY_HIRE_DATES = "daily_hire_dates"
DAILY_SNAPSHOTS = "daily_time_to_hire_per_department"

_RUN_DATE = "run_date"
_RECEIVED_THROUGH = "received_through"
_SNAPSHOT_COLUMNS = (
    "run_date date, department string, hires bigint, avg_time_to_hire_days double"
)


def store_per_application(
    lake: Lake, silver: TableSource, by_hire_date: bool = False
) -> DataFrame:
    """Write every application with all its columns, plus its hire date and days to hire."""
    hires = time_to_hire.hire_dates(silver.read("workflow_events"))
    application_metrics = time_to_hire.per_application(
        silver.read("applications"), hires
    )
    return lake.gold.store(
        PER_APPLICATION, application_metrics, "hire_date" if by_hire_date else None
    )


def run_metrics(
    lake: Lake, silver: TableSource | None = None, by_hire_date: bool = False
) -> DataFrame:
    """Overwrite the application, job and department metrics, and return the department table.

    ``silver`` defaults to the lake's silver layer; its dates may be strings. ``by_hire_date``
    partitions the per-application table for queries that filter on a hire date range.
    """
    silver = silver or lake.silver
    application_metrics = store_per_application(lake, silver, by_hire_date)
    aggregates = {
        PER_JOB: time_to_hire.per_job(application_metrics).drop("hires"),
        PER_DEPARTMENT: time_to_hire.per_department(
            application_metrics, silver.read("jobs")
        ).drop("hires"),
    }
    return lake.gold.store_all(aggregates)[PER_DEPARTMENT]


def merge_hire_dates(
    table: Table, events: DataFrame, notes: TableProperties | None = None
) -> None:
    """Merge new events into a table of the earliest hire date per application.

    The minimum date is kept, so the merge is idempotent and independent of event order.
    """

    def keep_earliest_date(target: DataFrame, source: DataFrame) -> DataFrame:
        combined = target.unionByName(source)
        return combined.groupBy("application_id").agg(
            F.min("hire_date").alias("hire_date")
        )

    valid_events = events.filter(col("application_id").isNotNull())
    with materialized(time_to_hire.hire_dates(valid_events)) as hires:
        merge_into(table, hires, ["application_id"], keep_earliest_date, notes)


def run_daily_refresh(
    lake: Lake,
    run_date: date,
    silver: TableSource | None = None,
    events: DataFrame | None = None,
) -> None:
    """Write a snapshot of time to hire per department, using events received by ``run_date``.

    The hire dates table tracks a ``received_at`` watermark, and each run processes events from that
    point on. If events are partitioned by ``received_date``, older partitions are pruned. Repeating
    the latest run is a no-op unless more events have arrived for that day. ``events`` defaults to
    the events in ``silver`` and only needs to contain the new ones.
    """
    silver = silver or lake.silver
    run_date_str = run_date.isoformat()
    hires = lake.gold.table(DAILY_HIRE_DATES)
    snapshots = lake.gold.table(DAILY_SNAPSHOTS)
    if run_date_str < (last_run_date := hires.notes().get(_RUN_DATE, run_date_str)):
        if run_date_str not in snapshots.notes():
            raise ValueError(
                f"cannot run for {run_date_str} after the run for {last_run_date}"
            )
        return
    events = silver.read("workflow_events") if events is None else events
    checkpoint = _update_hire_dates(hires, events, run_date)
    if snapshots.notes().get(run_date_str) != checkpoint:
        application_metrics = time_to_hire.per_application(
            silver.read("applications"), hires.read()
        )
        department_metrics = time_to_hire.per_department(
            application_metrics, silver.read("jobs")
        )
        snapshot = department_metrics.select(lit(run_date).alias(_RUN_DATE), "*")
        snapshots.rewrite(
            [f"{_RUN_DATE}={run_date_str}"],
            snapshot,
            _RUN_DATE,
            {run_date_str: checkpoint},
        )


def refresh_last_days(lake: Lake, silver: TableSource, runs: int) -> DataFrame:
    """Backfill the last ``runs`` received dates, oldest first, and return their snapshots.

    The events need not be partitioned: a single pass splits the hire events by run date.
    """
    events = silver.read("workflow_events")
    received_date = col("received_at").cast("date")
    dates = (
        events.select(received_date.alias("day"))
        .distinct()
        .dropna()
        .orderBy(desc("day"))
    )
    run_dates = sorted(run_date for (run_date,) in dates.take(runs))
    if run_dates:
        offset = greatest(datediff(received_date, lit(run_dates[0])), lit(0))
        hires = events.filter(col("new_status") == HIRED)
        with temporary_folder(lake.spark, "deliveries") as temp_dir:
            partitions = materialize_parts(
                hires.withColumn("offset", offset), "offset", temp_dir
            )
            for run_date in run_dates:
                new_hires = partitions.get(
                    (run_date - run_dates[0]).days, hires.limit(0)
                )
                run_daily_refresh(lake, run_date, silver, new_hires)
    return daily_snapshots(lake).filter(col(_RUN_DATE).isin(run_dates))


def daily_snapshots(lake: Lake) -> DataFrame:
    """Return the snapshots of all daily runs so far."""
    if not lake.gold.has(DAILY_SNAPSHOTS):
        return create_local_df(lake.spark, [], _SNAPSHOT_COLUMNS)
    return lake.gold.read(DAILY_SNAPSHOTS)


def _update_hire_dates(hires: Table, events: DataFrame, run_date: date) -> list:
    """Merge the hire events received on or before ``run_date``.

    Returns a checkpoint: the latest ``received_at`` and the number of hires at that timestamp.
    """
    properties = hires.notes()
    received_at = col("received_at")
    received_date = (
        col(RECEIVED_DATE)
        if RECEIVED_DATE in events.columns
        else received_at.cast("date")
    )
    events = events.filter((col("new_status") == HIRED) & (received_date <= run_date))
    if previous_checkpoint := properties.get(_RECEIVED_THROUGH, []):
        # The watermark is inclusive, as more rows with that timestamp may have arrived since.
        watermark = lit(previous_checkpoint[0]).cast(
            events.schema["received_at"].dataType
        )
        events = events.filter(
            (received_date >= watermark.cast("date")) & (received_at >= watermark)
        )
    hire_counts = events.groupBy(received_at.cast("string").alias("moment")).count()
    checkpoint = list(
        hire_counts.orderBy(desc("moment")).first() or previous_checkpoint
    )
    new_properties = {_RUN_DATE: run_date.isoformat(), _RECEIVED_THROUGH: checkpoint}
    if new_properties != properties:
        merge_hire_dates(hires, events, new_properties)
    return checkpoint

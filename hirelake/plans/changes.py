"""Apply incremental application and job updates to the tables written by the batch load."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from hirelake.concurrency import run_concurrently
from hirelake.operators import star, time_to_hire
from hirelake.operators.cleaning import clean_dates
from hirelake.operators.upsert import prefilter_by_key_hash
from hirelake.plans.merge import UPDATE_ORDER, merge
from hirelake.plans.transform import TIME_TO_HIRE
from hirelake.sources.lake import Lake
from hirelake.sources.table import Table

_LAST_UPDATE = "last_update"


def apply_changes(
    lake: Lake, application_updates: DataFrame, job_updates: DataFrame
) -> None:
    """Merge the updates into silver, and update gold to match a full rebuild from silver.

    The gold tables have one row per silver row, so the same merge applies and only the date
    dimension is rebuilt. Each table stores a high-water mark and accepts only later updates, so
    it is safe to rerun after a failure at any point, or with additional updates.
    """
    jobs = clean_dates(job_updates, "posted_date")
    applications = clean_dates(application_updates, "apply_date")
    events = lake.gold.read("fact_workflow_events")

    def add_time_to_hire(updates: DataFrame) -> DataFrame:
        hires = time_to_hire.hire_dates(
            prefilter_by_key_hash(events, updates, ["application_id"])
        )
        return time_to_hire.per_application(updates, hires)

    merges = [
        (lake.silver.table("jobs"), jobs, "job_id"),
        (lake.gold.table("dim_job"), jobs, "job_id"),
        (lake.silver.table("applications"), applications, "application_id"),
        (lake.gold.table("fact_applications"), applications, "application_id"),
        (
            lake.gold.table(TIME_TO_HIRE),
            applications,
            "application_id",
            add_time_to_hire,
        ),
    ]
    run_concurrently(
        lake.spark, [partial(_merge_new_updates, *args) for args in merges]
    )
    lake.gold.store(
        "dim_date", star.dim_date(lake.gold.read("fact_applications"), events)
    )


def _merge_new_updates(
    table: Table,
    updates: DataFrame,
    key: str,
    complete: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Merge updates past the high-water mark. Missing columns, e.g. the source file, become null."""
    update_version = array(*(col(name).cast("long") for name in UPDATE_ORDER))
    if high_water_mark := table.notes().get(_LAST_UPDATE):
        updates = updates.filter(
            update_version > lit(high_water_mark).cast("array<long>")
        )
    (latest_version,) = updates.agg(F.max(update_version)).first()
    if latest_version:
        source = complete(updates) if complete else updates
        missing_fields = [
            field for field in table.schema() if field.name not in source.columns
        ]
        source = source.withColumns(
            {f.name: lit(None).cast(f.dataType) for f in missing_fields}
        )
        merge(table, source, [key], UPDATE_ORDER, notes={_LAST_UPDATE: latest_version})

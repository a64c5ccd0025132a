"""Tests for the batch jobs that rebuild or refresh data lake tables."""

import json
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import bool_and, col, date_add, to_date

from hirelake import schemas
from hirelake.plans import metrics
from hirelake.plans.changes import apply_changes
from hirelake.plans.etl import run_etl
from hirelake.plans.reconciliation import run_reconciliation
from hirelake.plans.reporting import run_reporting
from hirelake.plans.transform import run_transform
from hirelake.sources.feeds import FileArchive
from hirelake.sources.lake import Lake
from tests.support import assert_rows_equal, to_multiset, inject_task_failure, create_df


def snapshot_lake(lake):
    layers = {"bronze": lake.bronze, "silver": lake.silver, "gold": lake.gold}
    return {
        f"{layer_name}.{table_name}": to_multiset(layer.read(table_name))
        for layer_name, layer in layers.items()
        for table_name in layer.table_names()
    }


def test_failed_write_preserves_tables_and_etl_rerun_is_idempotent(lake, odd):
    run_etl(lake, FileArchive(odd.raw_files))
    baseline = snapshot_lake(lake)
    assert len(baseline) == 5 + 3 + 6
    event_tables = [
        "bronze.workflow_events",
        "silver.workflow_events",
        "gold.fact_workflow_events",
    ]
    assert len({baseline[name].total() for name in event_tables}) == 1

    with pytest.raises(Exception, match="made-up failure"):
        lake.silver.store("applications", inject_task_failure(odd.applications))
    assert snapshot_lake(lake) == baseline
    run_etl(lake, FileArchive(odd.raw_files))
    assert snapshot_lake(lake) == baseline


def test_incremental_changes_match_full_rebuild(lake, odd, tmp_path):
    run_transform(lake, odd)
    for last_batch in (2, 99, 99):
        batch_filter = col("batch_no") <= last_batch
        apply_changes(
            lake,
            odd.application_updates.filter(batch_filter),
            odd.job_updates.filter(batch_filter),
        )
    null_key_counts = [
        df.filter("application_id IS NULL").count()
        for df in (
            lake.silver.read("applications"),
            odd.applications,
            odd.application_updates,
        )
    ]
    assert (
        null_key_counts[0]
        == null_key_counts[1] + null_key_counts[2]
        > null_key_counts[1]
    )

    merged_tables = {name: lake.silver.read(name) for name in schemas.DATE_COLUMNS}
    rebuilt_lake = Lake(lake.spark, tmp_path / "rebuilt")
    run_transform(
        rebuilt_lake,
        SimpleNamespace(read=(merged_tables | odd.tables("candidates")).get),
    )
    assert snapshot_lake(lake) == snapshot_lake(rebuilt_lake)


def test_reconciliation_detects_changed_values_swapped_columns_and_missing_rows(
    lake, odd
):
    run_transform(lake, odd)
    jobs_df = lake.silver.read("jobs")
    events_df = lake.silver.read("workflow_events")
    swapped_columns = {"old_status": col("new_status"), "new_status": col("old_status")}
    corrupted_tables = {
        "dim_job": jobs_df.withColumn("posted_date", date_add("posted_date", 1)),
        "fact_workflow_events": events_df.withColumns(swapped_columns),
        "fact_applications": lake.silver.read("applications").dropna(),
    }
    lake.gold.store_all(corrupted_tables)
    mismatches_df = (
        run_reconciliation(lake, odd).filter("NOT matches").select("table_name")
    )
    assert_rows_equal(mismatches_df, [(f"gold.{name}",) for name in corrupted_tables])


@pytest.fixture
def small_lake(spark, lake):
    """Seed the lake with two applications to one job.

    The second application has two hire events, the earlier of which arrives late.
    """
    schema = "application_id string, job_id string, apply_date date, note string"
    applications = [
        (application_id, "j", date(2024, 1, 1), "kept")
        for application_id in ("a1", "a2")
    ]
    hire_events = [
        ("a1", None, "Hired", "2024-01-03", datetime(2024, 2, 1, 23, 59, 59)),
        ("a2", None, "Hired", "2024-01-21", datetime(2024, 2, 2)),
        ("a2", None, "Hired", "2024-01-05", datetime(2024, 2, 3)),
    ]
    lake.silver.store_all(
        {
            "jobs": create_df(spark, schemas.JOBS, ("j", "Clerk", "Sales")),
            "applications": create_df(spark, schema, *applications),
            "workflow_events": create_df(spark, schemas.WORKFLOW_EVENTS, *hire_events),
        }
    )
    return lake


def test_metrics_preserve_extra_columns(small_lake):
    assert_rows_equal(
        metrics.run_metrics(small_lake, by_hire_date=True), [("Sales", 3.0)]
    )
    gold = small_lake.gold
    assert_rows_equal(gold.read(metrics.PER_JOB), [("j", 3.0)])
    assert_rows_equal(
        gold.read(metrics.PER_APPLICATION).select("note"), [("kept",)] * 2
    )
    partition_dirs = (gold.location / metrics.PER_APPLICATION).names()
    assert partition_dirs == ["hire_date=2024-01-03", "hire_date=2024-01-05"]


def test_daily_refresh_is_incremental_and_idempotent(spark, small_lake):
    day1, day2, day3 = (date(2024, 2, day) for day in (1, 2, 3))
    metrics.run_daily_refresh(small_lake, day1)
    # Received before the first run, so the averages would change if a later run reprocessed it.
    backdated_event = ("a1", None, "Hired", "2023-01-01", datetime(2024, 2, 1))
    small_lake.silver.append(
        "workflow_events", create_df(spark, schemas.WORKFLOW_EVENTS, backdated_event)
    )
    for run_date in (day2, day2, day3, day1):
        metrics.run_daily_refresh(small_lake, run_date)
    assert_rows_equal(
        metrics.daily_snapshots(small_lake).drop("department"),
        [(day1, 1, 2.0), (day2, 2, 11.0), (day3, 2, 3.0)],
    )
    with pytest.raises(ValueError, match="after the run"):
        metrics.run_daily_refresh(small_lake, date(2024, 1, 31))


def test_partial_day_refresh_does_not_lose_later_events(spark, small_lake, tmp_path):
    silver = small_lake.silver
    fresh_lake = Lake(spark, tmp_path / "fresh")
    metrics.refresh_last_days(small_lake, silver, runs=3)
    new_events = [
        ("a1", None, "Hired", "2024-01-02", datetime(2024, 2, 3)),
        ("a2", None, "Hired", "2024-01-04", datetime(2024, 2, 3, 15)),
        ("a2", None, "Offer", "2024-01-04", datetime(2024, 2, 4)),
    ]
    silver.append(
        "workflow_events", create_df(spark, schemas.WORKFLOW_EVENTS, *new_events)
    )
    expected = [
        (date(2024, 2, day), "Sales", 2, avg_days)
        for day, avg_days in [(2, 11), (3, 2), (4, 2)]
    ]
    for lake in (small_lake, fresh_lake):
        assert_rows_equal(metrics.refresh_last_days(lake, silver, runs=3), expected)


def test_daily_refresh_prunes_processed_partitions(small_lake, tmp_path):
    silver = Lake(small_lake.spark, tmp_path / "by day").silver
    silver.store_all(
        {name: small_lake.silver.read(name) for name in ("jobs", "applications")}
    )
    events_df = small_lake.silver.read("workflow_events")
    partition_col = schemas.RECEIVED_DATE
    silver.store(
        "workflow_events",
        events_df.withColumn(partition_col, to_date("received_at")),
        partition_col,
    )
    metrics.run_daily_refresh(small_lake, date(2024, 2, 2), silver)
    (old_file,) = Path(silver.path("workflow_events")).glob("*=2024-02-01/*.parquet")
    old_file.write_text("damaged on purpose")
    metrics.run_daily_refresh(small_lake, date(2024, 2, 3), silver)
    averages_df = metrics.daily_snapshots(small_lake).select(
        "hires", "avg_time_to_hire_days"
    )
    assert_rows_equal(averages_df, [(2, 11.0), (2, 3.0)])


def test_daily_refresh_recovers_from_failure_between_writes(spark, small_lake):
    run_date = date(2024, 2, 3)
    silver = small_lake.silver
    silver.store("jobs", spark.range(1))
    with pytest.raises(Exception, match="job_id"):
        metrics.run_daily_refresh(small_lake, run_date)
    assert small_lake.gold.has(metrics.DAILY_HIRE_DATES)
    silver.store("jobs", create_df(spark, schemas.JOBS, ("j", "Clerk", "Sales")))
    metrics.run_daily_refresh(small_lake, run_date)
    assert_rows_equal(
        metrics.daily_snapshots(small_lake), [(run_date, "Sales", 2, 3.0)]
    )


def test_reporting_tables_are_flattened_and_overwritten(lake, odd):
    assert to_multiset(run_reporting(lake, odd)) == to_multiset(
        run_reporting(lake, odd)
    )
    column_types = dict(lake.reporting.read("candidates").dtypes)
    assert (
        set(column_types.values()) == {"string"}
        and "address.area.country" in column_types
    )
    dates_df = lake.reporting.read("applications").select("apply_date").dropna()
    assert dates_df.agg(
        bool_and(col("apply_date").rlike(r"^\d{4}-\d\d-\d\d$"))
    ).first()[0]

"""Streaming tests for late and out-of-order data, restarts and reprocessed micro-batches."""

import os
from datetime import date, datetime
from pathlib import Path

import pytest

from hirelake import schemas
from hirelake.session import SETTINGS
from hirelake.sources.arrivals import read_deliveries
from hirelake.sources.feeds import stream_event_files
from hirelake.sources.lake import Extract
from hirelake.streaming import applications, events, routing
from hirelake.streaming.replay import MIN_BATCHES, replay
from hirelake.streaming.runner import run_available_now
from tests.support import assert_rows_equal, create_df, settings

RECEIVED_AT = datetime(2024, 1, 10)


def make_hire_event(application_id, event_timestamp, received_at=RECEIVED_AT):
    return application_id, "Offer", "Hired", event_timestamp, received_at


class LandingFolder:
    """A streaming file source that tests feed by appending Parquet files."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.stream = read_deliveries(spark, folder, schema)

    def deliver(self, *rows):
        create_df(self.spark, self.schema, *rows).coalesce(1).write.parquet(
            str(self.folder), "append"
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return LandingFolder(spark, tmp_path / "events", schemas.WORKFLOW_EVENTS)


def list_commit_files(table):
    """Return the checkpoint commit files for the table's stream, sorted by batch ID."""
    commits_folder = Path(table.location.beside("_checkpoints").path, "commits")
    return sorted(commits_folder.glob("[0-9]*"), key=lambda file: int(file.name))


def crash_and_resume(job, table):
    """Run a job, simulate a crash between the table write and checkpoint commit, then restart."""
    run_available_now(job)
    list_commit_files(table)[-1].unlink()
    run_available_now(job)


@pytest.mark.parametrize(
    ("layer", "name"),
    [
        ("bronze", events.EVENT_LOG),
        ("silver", events.EVENT_LOG),
        ("gold", events.HIRE_DATES),
    ],
)
def test_all_layers_handle_crash_recovery_and_late_duplicates(lake, inbox, layer, name):
    job = events.through_all_layers(lake, inbox.stream)
    inbox.deliver(
        *[make_hire_event("a", "2024-01-05")] * 2,
        make_hire_event("b", "n/a"),
        make_hire_event(None, ""),
    )
    run_available_now(job)
    late_arrival = datetime(2030, 1, 1)
    duplicates = [
        make_hire_event("a", "01/05/2024 10:00", late_arrival),
        make_hire_event(None, None, late_arrival),
    ]
    inbox.deliver(
        *duplicates,
        make_hire_event("a", "2023-12-31"),
        make_hire_event("a", "?"),
        make_hire_event("b", "2024-03-01"),
    )
    crash_and_resume(job, lake.layer(layer).table(name))

    assert lake.bronze.read(events.EVENT_LOG).count() == 9
    deduplicated_counts_df = (
        lake.silver.read(events.EVENT_LOG).groupBy("application_id").count()
    )
    assert_rows_equal(deduplicated_counts_df, [("a", 3), ("b", 2), (None, 1)])
    first_hires = [("a", date(2023, 12, 31)), ("b", date(2024, 3, 1))]
    assert_rows_equal(lake.gold.read(events.HIRE_DATES), first_hires)


def test_each_event_is_routed_exactly_once(lake, inbox):
    inbox.deliver(
        make_hire_event("7 days", "2024-01-03"),
        make_hire_event("8 days", "2024-01-02"),
        make_hire_event("no date", "?"),
    )
    crash_and_resume(
        routing.route_events(lake, inbox.stream), lake.bronze.table("events_late")
    )
    for route, application_id in [
        ("on_time", "7 days"),
        ("late", "8 days"),
        ("undated", "no date"),
    ]:
        stored_df = lake.bronze.read(routing.ROUTE_TABLES[route])
        assert_rows_equal(stored_df.select("application_id"), [(application_id,)])


def test_late_events_update_counts_for_their_event_date(lake, inbox):
    job = events.to_daily_status_counts(lake, inbox.stream)
    inbox.deliver(
        make_hire_event("a", "2020-01-01"), make_hire_event("b", "2024-01-01")
    )
    run_available_now(job)
    inbox.deliver(make_hire_event("c", "2020-01-01"))
    crash_and_resume(job, lake.gold.table(events.DAILY_STATUS_COUNTS))
    expected = [(date(2020, 1, 1), "Hired", 2), (date(2024, 1, 1), "Hired", 1)]
    assert_rows_equal(lake.gold.read(events.DAILY_STATUS_COUNTS), expected)


def test_upsert_ignores_stale_updates(spark, lake, tmp_path):
    update_source = LandingFolder(
        spark, tmp_path / "updates", schemas.APPLICATION_UPDATES
    )
    applications.seed_applications(
        lake, create_df(spark, schemas.APPLICATIONS, ("a", "-"), ("b", "-"))
    )
    job = applications.apply_updates(lake, update_source.stream)
    update_source.deliver((1, 2, "a", "newer"))
    run_available_now(job)
    update_source.deliver((9, 1, "a", "older"), (8, 1, None, "no id"))
    crash_and_resume(job, lake.silver.table(applications.CURRENT_APPLICATIONS))
    stored_df = lake.silver.read(applications.CURRENT_APPLICATIONS)
    assert_rows_equal(
        stored_df.select("application_id", "job_id", "update_id"),
        [("a", "newer", 1), ("b", "-", None), (None, "no id", 8)],
    )


def test_early_hire_alert_is_emitted_once_regardless_of_arrival_order(
    spark, lake, inbox, tmp_path
):
    application_source = LandingFolder(
        spark, tmp_path / "applications", schemas.APPLICATIONS
    )
    job = applications.alert_early_hires(lake, inbox.stream, application_source.stream)
    inbox.deliver(make_hire_event("a", "2024-01-01"))
    application_source.deliver(("b", "j", "c", "2024-01-04"))
    run_available_now(job)
    inbox.deliver(
        make_hire_event("b", "2024-01-01"), make_hire_event("b", "2024-01-04")
    )
    application_source.deliver(("a", "j", "c", "2024-01-02"))
    crash_and_resume(job, lake.quality.table(applications.EARLY_HIRE_ALERTS))
    inbox.deliver(make_hire_event("a", "01/01/2024"))
    run_available_now(job)
    alerts_df = lake.quality.read(applications.EARLY_HIRE_ALERTS)
    assert_rows_equal(
        alerts_df.select("application_id", "days_early"), [("a", 1), ("b", 3)]
    )


def test_raw_files_are_ingested_once_regardless_of_file_age(spark, lake, tmp_path):
    folder = tmp_path / "raw"
    folder.mkdir()
    job = events.land_records(lake, stream_event_files(spark, folder))
    # The second line is intentionally truncated to produce a malformed record.
    (folder / "new.jsonl").write_text('{"application_id": "new"}\n{"appl\n')
    run_available_now(job)
    (folder / "old.jsonl").write_text('{"application_id": "old"}\n')
    os.utime(folder / "old.jsonl", (1e9, 1e9))
    run_available_now(job)
    stored_df = lake.bronze.read(events.EVENT_RECORDS).select(
        "application_id", "raw_text"
    )
    assert_rows_equal(stored_df, [("new", None), (None, '{"appl'), ("old", None)])


def test_second_job_on_same_table_does_not_duplicate_rows(lake, inbox):
    inbox.deliver(make_hire_event("a", "2024-01-01"))
    run_available_now(events.to_bronze(lake, inbox.stream))
    run_available_now(events.through_all_layers(lake, inbox.stream))
    for layer in (lake.bronze, lake.silver):
        assert lake.spark.read.parquet(layer.path(events.EVENT_LOG)).count() == 1


def test_replace_rejects_streaming_sink_table(lake, inbox):
    inbox.deliver(make_hire_event("a", "2024-01-01"))
    run_available_now(events.to_bronze(lake, inbox.stream))
    table = lake.bronze.table(events.EVENT_LOG)
    with pytest.raises(ValueError, match="belongs to a stream"):
        table.replace(table.read())


@pytest.mark.parametrize("history", [200, 2000])
def test_micro_batch_cost_is_independent_of_history_size(spark, lake, inbox, history):
    with settings(
        spark, {key: value for key, value in SETTINGS.items() if "stateStore" in key}
    ):
        (writer,) = events.to_silver(lake, inbox.stream)
        inbox.deliver(*(make_hire_event(f"a{i}", "2024-01-01") for i in range(history)))
        run_available_now([writer])
        for file in Path(lake.silver.path(events.EVENT_LOG)).glob("*.parquet"):
            file.write_text("damaged on purpose")
        inbox.deliver(
            make_hire_event("a1", "01/01/2024"), make_hire_event("new", "2024-01-01")
        )
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert (query.lastProgress.numInputRows, state_operator.numRowsUpdated) == (2, 1)


def test_replay_resumes_after_new_source_files_arrive(spark, lake, tmp_path):
    source = LandingFolder(spark, tmp_path / "workflow_events", schemas.WORKFLOW_EVENTS)
    for application_ids in ("ab", "c"):
        for application_id in application_ids:
            source.deliver(make_hire_event(application_id, "2024-01-01"))
        replay(events.to_bronze, lake, Extract(spark, tmp_path), "workflow_events")
    assert_rows_equal(
        lake.bronze.read(events.EVENT_LOG).select("application_id"), map(tuple, "abc")
    )


def test_single_file_replay_is_idempotent_and_can_switch_to_live_stream(
    lake, odd, inbox
):
    for _ in range(2):
        replay(events.land_records, lake, odd, "workflow_events")
    table = lake.bronze.table(events.EVENT_RECORDS)
    assert_rows_equal(table.read(), odd.workflow_events)
    inbox.deliver(make_hire_event("live", "2024-01-01"))
    run_available_now(events.land_records(lake, inbox.stream))
    assert table.read().count() == odd.workflow_events.count() + 1


@pytest.mark.parametrize("partition", [None, "batch_no"])
def test_multi_file_replay_uses_multiple_micro_batches(
    spark, lake, odd, tmp_path, partition
):
    extract = Extract(spark, tmp_path / "extract")
    updates_df = odd.job_updates
    updates_df.repartition(4).write.parquet(
        extract.path("job_updates"), partitionBy=partition
    )
    replay(events.land_records, lake, extract, "job_updates")
    assert (
        len(list_commit_files(lake.bronze.table(events.EVENT_RECORDS))) == MIN_BATCHES
    )
    assert_rows_equal(
        lake.bronze.read(events.EVENT_RECORDS).select(updates_df.columns), updates_df
    )

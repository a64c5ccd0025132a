"""End-to-end CLI tests starting from raw files. All data, including personal data, is synthetic."""

import pytest

from hirelake import schemas
from hirelake.cli import main
from hirelake.streaming.events import LIVE_PER_DEPARTMENT
from tests.support import assert_rows_equal, create_df

RAW_FILES = {
    "jobs.csv": "job_id,title,department,posted_date,status\nj1,Clerk,Sales,01-Jan-2023,Open\n",
    "candidates.json": '[\n{"candidate_id": "c1", "first_name": "Ada", "skills": ["sql"]}\n]',
    "education.csv": "candidate_id,degree\nc1,Master\n",
    "applications.csv": "application_id,job_id,candidate_id,apply_date\n"
    + "a1,j1,c1,01/01/2023\n" * 2,
    "workflow_events.jsonl": '{"application_id": "a1", "new_status": "Hired", '
    '"event_timestamp": "2023-01-05T09:00:00"}\nnot json\n',
}


@pytest.fixture
def run(spark, capsys):
    def invoke_cli(*args, exit_code=0):
        assert main([str(arg) for arg in args]) == exit_code
        return capsys.readouterr().out.replace(" ", "")

    return invoke_cli


@pytest.fixture
def raw(tmp_path):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    for filename, content in RAW_FILES.items():
        (raw_dir / filename).write_text(content)
    return raw_dir


def test_full_pipeline_and_downstream_commands(run, raw, lake):
    base_path = lake.base
    assert "1duplicateapplication_idsfound" in run(
        "all", raw, base_path, "--strict", exit_code=1
    )
    assert "|PASS|Rowcountstable|" in run("quality", base_path, "--tolerance-pct", 5)
    assert "|job_id|2|" in run(
        "cluster", base_path, "fact_applications", "--keys", "job_id"
    )
    assert run("reconcile", base_path).count("|true|") == 8
    assert "|Sales|4.0|" in run("metrics", base_path)
    assert "|2999-01-01|Sales|2|4.0|" in run("refresh", base_path, "2999-01-01")
    assert "|Sales|NULL|1|0|0|0|1|1.0|" in run(
        "query", "hiring_funnel", lake.bronze.location
    )
    assert "|open_jobs|NULL|1|" in run("report", base_path)
    assert "|gold|dim_date|true|3|3|" in run("inventory", base_path)
    assert "|notjson|" in run(
        "sql", base_path, "SELECT raw_text FROM quarantine", "--layer", "quality"
    )


def test_vet_and_drift_inspect_raw_files_without_ingesting(run, raw, lake):
    assert "|bad_json_line|notjson|" in run("vet", raw, lake.base)
    assert "|candidates|email|true|0|1|NULL|" in run("drift", raw)
    assert lake.bronze.table_names() == []


def test_discover_infers_typed_columns_for_all_json_fields(run, raw, lake):
    (raw / "candidates.2.json").write_text(
        '[{"extra": {"score": 7,\n "remote": true}}]'
    )
    assert "|candidates|extra.score|number|1|1|1|" in run("discover", raw, lake.base)
    extra_type = dict(lake.bronze.read("candidates_all_fields").dtypes)["extra"]
    assert extra_type == "struct<remote:boolean,score:bigint>"
    flattened_df = lake.reporting.read("candidates_all_fields").select(
        "skills", "`extra.remote`"
    )
    assert_rows_equal(flattened_df, [('["sql"]', None), (None, True)])


def test_upsert_compact_and_apply_after_etl(run, raw, spark, lake, tmp_path):
    changes_path = tmp_path / "changes"
    updates_path = tmp_path / "updates"
    run("etl", raw, lake.base)
    lake.silver.read("jobs").replace("Open", "Closed").write.parquet(str(changes_path))
    jobs_path = lake.silver.path("jobs")
    run("upsert", jobs_path, changes_path, "--keys", "job_id")
    run("compact", jobs_path, "--cluster-by", "job_id")
    assert_rows_equal(spark.read.parquet(jobs_path).select("status"), [("Closed",)])
    assert "of1partitions" in run("compact", lake.silver.path("workflow_events"))
    assert lake.silver.table("workflow_events").partition_by() == schemas.RECEIVED_DATE

    update_row = (1, 1, "a1", "j1", "c1", "03-Jan-2023")
    create_df(spark, schemas.APPLICATION_UPDATES, update_row).write.parquet(
        str(updates_path)
    )
    run("apply", lake.base, "--applications", updates_path)
    assert "|2023-01-05|2|" in run("sql", lake.base, "FROM metric_time_to_hire")
    assert "|Sales|2.0|" in run("metrics", lake.base)


def test_as_of_reads_table_at_earlier_batch(run, spark, table, tmp_path):
    batches_path = tmp_path / "batches"
    history_path = tmp_path / "history"
    rows = [(1, "a", "first"), (2, "a", "second")]
    create_df(spark, "batch_no int, id string, value string", *rows).write.parquet(
        str(batches_path)
    )
    run(
        "upsert",
        table.location,
        batches_path,
        "--keys",
        "id",
        "--history",
        history_path,
    )
    assert "|a|first|" in run("as-of", table.location, history_path, 1)


def test_backfill_is_idempotent_per_source(run, odd, table, tmp_path):
    source_path = str(tmp_path / "delivery")
    odd.workflow_events.limit(5).write.parquet(source_path)
    for _ in range(2):
        run("backfill", table.location, source_path)
    assert table.read().count() == 5


def test_stream_updates_metrics_from_raw_event_files(run, spark, lake, tmp_path):
    landing_dir = tmp_path / "arrivals"
    landing_dir.mkdir()
    (landing_dir / "1.jsonl").write_text(RAW_FILES["workflow_events.jsonl"])
    schema = "application_id string, job_id string, apply_date string"
    lake.silver.store(
        "applications", create_df(spark, schema, ("a1", "j1", "2023-01-02"))
    )
    lake.silver.store(
        "jobs", create_df(spark, "job_id string, department string", ("j1", "Sales"))
    )
    run("stream", lake.base, "all-layers", landing_dir, "--json-lines")
    assert "|department|Sales|1|3.0|" in run("publish", lake.base)
    (landing_dir / "2.jsonl").write_text(
        RAW_FILES["workflow_events.jsonl"].replace("-05", "-03")
    )
    run("stream", lake.base, "live-metrics", landing_dir, "--json-lines")
    assert_rows_equal(lake.gold.read(LIVE_PER_DEPARTMENT), [("Sales", 1, 1.0)])


def test_invalid_input_path_exits_with_error_message(run, lake, capsys):
    with pytest.raises(SystemExit):
        run("etl", lake.base / "nowhere", lake.base)
    assert "holds none of the feeds" in capsys.readouterr().err


def test_query_writes_tables_to_specified_lake(run, odd_folder, lake):
    run("query", "dim_job", odd_folder, "--base", lake.base, "--rows", 1)
    assert lake.gold.table_names() == ["dim_job"]

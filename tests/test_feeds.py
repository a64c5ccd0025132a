"""Tests for reading raw feed files. All file contents, valid or malformed, are synthetic."""

import gzip

import pytest

from hirelake import schemas, spreading
from hirelake.plans.ingest import run_ingest, schema_drift
from hirelake.sources import feeds
from hirelake.sources.feeds import FileArchive, LandingFolder
from tests.support import (
    assert_rows_equal,
    create_df,
    largest_task_share,
    get_physical_plan,
)


@pytest.fixture(params=["archive", "folder"])
def read(request, spark, tmp_path):
    """Return a function that reads one feed file through a FileArchive or a LandingFolder."""

    def read_records(feed, content, *columns):
        if request.param == "archive":
            source = FileArchive(
                create_df(spark, schemas.RAW_FILES, (1, feed.name, None, content))
            )
        else:
            (tmp_path / f"{feed.name}.txt").write_bytes(content.encode())
            source = LandingFolder(spark, tmp_path)
        return source.records(feed).select(*columns)

    return read_records


def test_csv_parses_quoted_fields_and_flags_wrong_field_counts(read):
    lines = [
        "job_id,title,department,posted_date,status",
        '007,"Clerk, ""Night""", Sales ,"",Open',
        "",
        '#2,"a,b,c,d,e"',
        "3,t,d,p,s,surplus",
        ",,,,",
    ]
    columns = [*schemas.JOBS.names, "malformed_reason", "raw_text"]
    assert_rows_equal(
        read(feeds.JOBS, "\r\n".join(lines), *columns),
        [
            ("007", 'Clerk, "Night"', " Sales ", None, "Open", None, None),
            ("#2", "a,b,c,d,e", None, None, None, "too_few_fields", lines[3]),
            ("3", "t", "d", "p", "s", "too_many_fields", lines[4]),
            (None,) * 7,
        ],
    )


def test_malformed_csv_is_detected_despite_column_pruning(read):
    content = "job_id,title,department,posted_date,status\n1,t\n"
    assert_rows_equal(
        read(feeds.JOBS, content, "job_id", "malformed_reason"),
        [("1", "too_few_fields")],
    )


def test_malformed_json_line_does_not_affect_other_records(read):
    malformed_lines = [
        '{"application_id": "cut',
        '{"application_id": "x"} junk',
        '{"application_id": "x"},{"application_id": "y"}',
        '[{"application_id": "x"}]',
        "{'application_id': 'x'}",
        '{"application_id": NaN}',
        '{"application_id":"a","new_status":"Hired"}],"x":[{"b":2}',
        '{"application_id":"a"}],[{"seal":"0"}]]}',
        "null",
        "12",
    ]
    lines = [
        '{"application_id": "caf\\u00e9", "other": [1]}',
        *malformed_lines,
        "",
        "{}",
    ]
    assert_rows_equal(
        read(feeds.WORKFLOW_EVENTS, "\n".join(lines), "application_id", "raw_text"),
        [("café", None), (None, None), *((None, line) for line in malformed_lines)],
    )


def test_undeclared_json_keys_are_preserved(read):
    content = (
        '{"new_status": "Hired", "by": "app", "tags": [1]}\n{"new_status": "Hired"}'
    )
    undeclared_df = read(feeds.WORKFLOW_EVENTS, content, "undeclared")
    assert_rows_equal(undeclared_df, [('{"by":"app","tags":"[1]"}',), (None,)])


def test_json_array_is_parsed_into_typed_rows(read):
    content = """[
        {"candidate_id": "1", "skills": ["a", null, "a"], "address": {"area": {"country": "X"}}},
        {"candidate_id": "2", "skills": [], "address": null, "other": 1},
        {}
    ]"""
    assert_rows_equal(
        read(feeds.CANDIDATES, content, "candidate_id", "skills", "address"),
        [
            ("1", ["a", None, "a"], (None, (None, "X"))),
            ("2", [], None),
            (None, None, None),
        ],
    )


@pytest.mark.parametrize(
    "content",
    [
        '[{"candidate_id": "1"}, {"cand',
        '[{"candidate_id":"c"}], "next_page": null',
        '[{"candidate_id":"c"}]], "values": [[]',
        "[{}], [{}]",
        "{}",
        "[{}, 1]",
        "[] []",
    ],
)
def test_invalid_json_array_yields_single_malformed_record(read, content):
    assert_rows_equal(
        read(feeds.CANDIDATES, content, "candidate_id", "raw_text"), [(None, content)]
    )


def test_landing_folder_maps_csv_columns_by_name_and_preserves_extras(spark, tmp_path):
    (tmp_path / "applications.csv").write_text(
        "apply_date,application_id,note\n2024-01-01,a1,hi\n"
    )
    records_df = LandingFolder(spark, tmp_path).records(feeds.APPLICATIONS)
    actual_df = records_df.select(
        "application_id", "apply_date", "channel", "note", "malformed_reason"
    )
    assert_rows_equal(actual_df, [("a1", "2024-01-01", None, "hi", None)])


def test_landing_folder_handles_nested_compressed_and_missing_feeds(
    spark, lake, tmp_path
):
    partition_dir = tmp_path / "raw" / "workflow_events" / "day=1"
    partition_dir.mkdir(parents=True)
    (partition_dir / "a.jsonl").write_text(
        '{"new_status": "Hired", "source": "app"}\noops\n'
    )
    (partition_dir / "b.jsonl.gz").write_bytes(gzip.compress(b"{}\n"))
    source = LandingFolder(spark, tmp_path / "raw")
    missing_feed_counts = [
        (name, 0, 0, 0) for name in ("jobs", "candidates", "education", "applications")
    ]
    assert_rows_equal(
        run_ingest(lake, source), [("workflow_events", 2, 3, 1), *missing_feed_counts]
    )
    undeclared_df = schema_drift(source).filter("not declared").drop("first_file_path")
    assert_rows_equal(undeclared_df, [("workflow_events", "source", False, 1, 1)])


def test_missing_or_empty_landing_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        LandingFolder(spark, tmp_path / "nowhere")
    with pytest.raises(FileNotFoundError):
        LandingFolder(spark, tmp_path)


def test_long_archived_file_is_parsed_in_parallel(spark):
    files_df = create_df(
        spark, schemas.RAW_FILES, (1, "workflow_events", None, "{}\n" * 30_000)
    )
    assert (
        largest_task_share(FileArchive(files_df).records(feeds.WORKFLOW_EVENTS)) < 0.3
    )


def test_large_archive_is_parsed_without_shuffle(odd, monkeypatch):
    monkeypatch.setattr(spreading, "SMALL_INPUT_BYTES", 0)
    assert "Exchange" not in get_physical_plan(
        FileArchive(odd.raw_files).records(feeds.WORKFLOW_EVENTS)
    )

"""Query tests on small inputs with hand-computed results. All candidate data is fictional."""

from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from hirelake import schemas
from hirelake.queries.catalog import QUERIES
from tests.support import assert_rows_equal


def day(day_number):
    """Return the date for a day number, where 1 is 2024-01-01 and 32 is 2024-02-01."""
    return date(2023, 12, 31) + timedelta(days=day_number)


def job(job_id, department=None, posted=None, status="Open", title=None):
    return job_id, title, department, posted and str(day(posted)), status


def make_application(application_id, job_id=None, applied_day=None, candidate_id=None):
    return application_id, job_id, candidate_id, applied_day and str(day(applied_day))


def make_event(application_id, status, event_day=None, received=1, old=None):
    received_at = datetime(2023, 12, 31) + timedelta(days=received)
    return application_id, old, status, event_day and str(day(event_day)), received_at


def make_candidate(candidate_id, email=None, phone=None, skills=None):
    return candidate_id, None, None, email, phone, skills


def make_hired_applications(job_id, *days_to_hire):
    """Build one day-20 application to the job and its hire event for each time to hire."""
    app_ids = [f"a{index}" for index in range(len(days_to_hire))]
    return {
        "applications": [make_application(app_id, job_id, 20) for app_id in app_ids],
        "workflow_events": [
            make_event(app_id, "Hired", 20 + days)
            for app_id, days in zip(app_ids, days_to_hire, strict=True)
        ],
    }


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given rows. Omitted trailing values are null; omitted tables are empty."""

    def run_query(query_name, **tables):
        for table_name, schema in schemas.TABLES.items():
            rows = [
                dict(zip(schema.names, row, strict=False))
                for row in tables.get(table_name, [])
            ]
            arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
            pq.write_table(arrow_table, tmp_path / f"{table_name}.parquet")
        return QUERIES[query_name](spark, str(tmp_path))

    return run_query


def test_rollup_interpolates_percentiles_and_separates_null_department_from_total(run):
    tables = make_hired_applications("j", -2, 8, 18)
    tables["applications"] += [
        make_application("b", "k", 1),
        make_application("never", "j", 1),
    ]
    tables["workflow_events"] += [
        make_event("b", "Hired", 5),
        make_event("b", "Hired", 9),
    ]
    assert_rows_equal(
        run("time_to_hire_rollup", jobs=[job("j", "IT"), job("k"), job("k")], **tables),
        [
            ("department_month", "IT", day(1), 2, 3, 3, 7),
            ("department_month", "IT", day(32), 1, 18, 18, 18),
            ("department_month", None, day(1), 2, 4, 4, 4),
            ("department", "IT", None, 3, 8, 8, 16),
            ("department", None, None, 2, 4, 4, 4),
            ("total", None, None, 5, 6.4, 4, 14),
        ],
    )


def test_approx_percentiles_return_observed_values(run):
    result = run(
        "approx_time_to_hire_percentiles",
        jobs=[job("j")],
        **make_hired_applications("j", *range(11)),
    )
    assert_rows_equal(result, [(None, 11, 5, 9, 10)])


def test_trend_uses_28_day_rolling_window_weighted_by_hires(run):
    assert_rows_equal(
        run(
            "time_to_hire_trend",
            jobs=[job("j", "IT")],
            **make_hired_applications("j", 0, 0, 27, 28),
        ),
        [
            ("IT", day(20), 2, 2, 0),
            ("IT", day(47), 1, 3, 9),
            ("IT", day(48), 1, 2, 27.5),
        ],
    )


def test_outliers_exclude_values_on_iqr_fences(run):
    tables = make_hired_applications("j", 3, 4, 10, 11, 12, 13, 14, 20, 21)
    assert_rows_equal(
        run("time_to_hire_outliers", jobs=[job("j")] * 2, **tables),
        [(None, "a0", 3, 10, 14), (None, "a8", 21, 10, 14)],
    )


def test_time_to_fill_measures_first_posting_to_first_hire(run):
    jobs = [job("j", posted=30), job("j", posted=25), job("quiet", posted=1), job(None)]
    tables = make_hired_applications("j", 2, 9)
    tables["applications"] += [make_application("a0", "j"), make_application(None, "j")]
    assert_rows_equal(
        run("time_to_fill", jobs=jobs, **tables),
        [("j", day(25), 2, day(22), -3), ("quiet", day(1), 0, None, None)],
    )


def test_cohort_hire_rates_count_only_elapsed_horizons(run):
    tables = make_hired_applications("j", -1, 14, 15, 31)
    tables["workflow_events"].append(make_event("other", "Applied", received=50))
    assert_rows_equal(
        run("cohort_hire_rates", **tables),
        [(day(1), 14, 4, 2, 0.5), (day(1), 30, 4, 3, 0.75)]
        + [(day(1), horizon, 0, 0, None) for horizon in (60, 90)],
    )


def test_salted_average_includes_duplicate_job_rows(run):
    jobs = [job("j", "IT"), job("j", "IT"), job("k", "IT"), job("idle")]
    tables = make_hired_applications("j", 3)
    tables["applications"] += [
        make_application("a0", "k", 14),
        make_application("b", "idle", 1),
    ]
    tables["applications"].append(make_application("a0", "unknown", 1))
    assert_rows_equal(
        run("salted_department_avg", jobs=jobs, **tables),
        [("IT", 3, 5), (None, 0, None)],
    )


def test_top_jobs_break_ties_by_id_and_limit_to_five(run):
    jobs = [*(job(job_id, "IT") for job_id in "abcdeZ"), job("e"), job("unwanted")]
    applications = [
        *(make_application("x", job_id) for job_id in "abcdeeZ"),
        make_application(None, "d"),
    ]
    tied_rows = [("IT", rank, job_id, 1) for rank, job_id in enumerate("Zabc", start=2)]
    assert_rows_equal(
        run("top_jobs_per_department", jobs=jobs, applications=applications),
        [("IT", 1, "e", 2), *tied_rows, (None, 1, "e", 2)],
    )


def test_null_join_key_does_not_exclude_unmatched_open_jobs(run):
    jobs = [
        job("a", posted=2),
        ("a", None, None, "01/02/2024", "Open"),
        job("b"),
        job(None),
    ]
    jobs.append(job("c", status="open"))
    applications = [make_application("x", "b"), make_application("y")]
    result = run("open_jobs_without_applications", jobs=jobs, applications=applications)
    assert_rows_equal(result, [("a", None, None, day(2))])


def test_repeat_applications_are_numbered_by_date_then_id(run):
    applied_days = [("b", 1), ("b", 9), ("a", 1), ("c", 5), ("undated", None)]
    applications = [
        make_application(app_id, "j", applied_day, "p")
        for app_id, applied_day in applied_days
    ]
    assert_rows_equal(
        run(
            "repeat_applications",
            applications=[*applications, make_application("d", "k", 2, "p")],
        ),
        [("p", "j", 2, "b", day(1), "a", 0), ("p", "j", 3, "c", day(5), "b", 4)],
    )


def test_milestones_use_earliest_dates_regardless_of_event_order(run):
    events = [
        make_event("a", "Hired", 2),
        make_event("a", "Applied", 5),
        make_event("a", "Applied", 3),
    ]
    events += [
        make_event("a", "offer", 9),
        make_event("b", "Offer"),
        make_event(None, "Applied", 1),
    ]
    assert_rows_equal(
        run("application_milestones", workflow_events=events),
        [
            ("a", day(3), None, None, None, day(2), None, None, day(9)),
            ("b", *[None] * 8),
        ],
    )


# Deduplicated history of "a" (status and day): Applied 1, Applied 2, Offer 4, Hired 4, Applied 9.
STATUS_EVENTS = [
    make_event("a", "Applied", 1, received=30),
    make_event("a", "Applied", 2),
    make_event("a", "Offer", 4, received=4),
    make_event("a", "Hired", 4, received=5),
    make_event("a", "Offer", 4, received=6),
    make_event("a", "Applied", 9),
    make_event("b", "Offer", 3),
    make_event("b", "Hired", 3),
    make_event("b", "Rejected"),
    make_event("c", None, 1),
]


def test_current_status_orders_by_event_date_then_arrival_time_then_status(run):
    result = run("current_status", workflow_events=STATUS_EVENTS)
    assert_rows_equal(result, [("a", "Applied", day(9), 5), ("b", "Offer", day(3), 2)])


def test_time_in_status_merges_consecutive_events_with_same_status(run):
    assert_rows_equal(
        run("time_in_status", workflow_events=STATUS_EVENTS),
        [("Applied", 1, 1, 3, 3), ("Offer", 1, 1, 0, 0), ("Hired", 2, 0, 2.5, 5)],
    )


def test_status_paths_list_each_status_once(run):
    result = run("status_paths", workflow_events=STATUS_EVENTS)
    assert_rows_equal(
        result, [("Applied > Offer > Hired", 1, 0.5), ("Hired > Offer", 1, 0.5)]
    )


def test_transition_share_counts_distinct_applications(run):
    events = [
        *[make_event("a", "Hired", old="Offer")] * 5,
        make_event(None, "Hired", old="Offer"),
    ]
    events += [
        *(make_event(app_id, None, old="Offer") for app_id in "abc"),
        make_event("a", "Applied"),
    ]
    assert_rows_equal(
        run("status_transitions", workflow_events=events),
        [
            ("Offer", "Hired", 5, 1, 0.25),
            ("Offer", None, 3, 3, 0.75),
            (None, "Applied", 1, 1, 1),
        ],
    )


def test_previous_status_entered_on_same_day_is_not_a_chain_break(run):
    events = [
        make_event("a", "Offer", 5),
        make_event("a", "Hired", 5, old="Offer"),
        *[make_event("a", None, 4, old="Offer")] * 2,
        make_event("a", "Hold", 1, old="Hold"),
        make_event("b", "Offer"),
        make_event("b", "Hired", 9, old="Offer"),
    ]
    result = run("status_chain_breaks", workflow_events=events)
    assert_rows_equal(
        result, [("a", "Offer", None, day(4)), ("b", "Offer", "Hired", day(9))]
    )


def test_application_is_stalled_after_more_than_30_inactive_days(run):
    applications = [
        make_application(app_id, "j", 1) for app_id in ("31 days", "30 days", "decided")
    ]
    applications += [
        make_application("closed", "k", 1),
        make_application("undated", "j"),
    ]
    events = [
        make_event("31 days", "Offer", 9),
        make_event("30 days", "Offer", 10, received=40),
    ]
    result = run(
        "stalled_applications",
        jobs=[job("j"), job("j", status="Closed"), job("k", status="Closed")],
        applications=applications,
        workflow_events=[*events, make_event("decided", "Withdrawn")],
    )
    assert_rows_equal(result, [("31 days", "j", day(9), 31)])


def test_backlog_fills_date_gaps_and_clamps_close_date_to_open_date(run):
    applied_days = [("a", 2), ("a", 3), ("early", 2), ("open", 2)]
    result = run(
        "daily_backlog",
        jobs=[job("j")] * 2,
        applications=[
            make_application(app_id, "j", applied_day)
            for app_id, applied_day in applied_days
        ],
        workflow_events=[
            make_event("a", "Hired", 4),
            make_event("early", "Rejected", 1),
        ],
    )
    assert_rows_equal(
        result,
        [(None, day(2), 3, 1, 2), (None, day(3), 0, 0, 2), (None, day(4), 0, 1, 1)],
    )


def test_skill_hire_rates_count_distinct_candidates(run):
    candidates = [
        make_candidate("p", skills=[" SQL", "sql", "", None]),
        make_candidate("q", skills=["Sql"]),
    ]
    candidates += [
        make_candidate("r", skills=["sql"]),
        make_candidate("r", skills=["go"]),
        make_candidate(None, skills=["c"]),
    ]
    id_pairs = [("a", "p"), ("b", "p"), (None, "q")]
    result = run(
        "skill_hire_rates",
        candidates=candidates,
        applications=[
            make_application(app_id, candidate_id=candidate_id)
            for app_id, candidate_id in id_pairs
        ],
        workflow_events=[
            make_event("a", "Hired"),
            make_event("b", "Hired"),
            make_event(None, "Hired"),
        ],
    )
    assert_rows_equal(result, [("sql", 3, 2, 1, 0.5), ("go", 1, 0, 0, None)])


def test_education_hire_rates_count_all_applications_per_distinct_degree(run):
    id_pairs = [("a", "p"), ("a", "p"), ("b", "p"), ("c", "q"), ("a", "without degree")]
    result = run(
        "education_hire_rates",
        education=[("p", "Master"), ("p", " master"), ("q", "MASTER"), ("q", None)],
        applications=[
            make_application(app_id, None, 1, candidate_id)
            for app_id, candidate_id in id_pairs
        ],
        workflow_events=[make_event("a", "Hired", 7), make_event("b", "Hired")],
    )
    assert_rows_equal(result, [("master", 4, 2, 0.5, 6), (None, 1, 0, 0, None)])


def test_identity_groups_match_only_on_valid_emails_and_phones(run):
    candidates = [
        make_candidate("c", " Ann@example.com"),
        make_candidate("b", "ann@example.com"),
        make_candidate("b", phone="555-0100"),
        make_candidate("d", phone="(555) 0100"),
        make_candidate("x", "n/a", "555010"),
        make_candidate("y", "n/a", "555010"),
        make_candidate("z", "zoe@example.com"),
        make_candidate(None, "zoe@example.com", "5550100"),
    ]
    assert_rows_equal(
        run("candidate_identity_groups", candidates=candidates),
        [
            *((candidate_id, "b", 3) for candidate_id in "bcd"),
            *((candidate_id, candidate_id, 1) for candidate_id in "xyz"),
        ],
    )


def test_volume_check_passes_at_20_percent_deviation_and_warns_on_missing_day(run):
    daily_counts = {1: 5, 2: 4, 4: 4, None: 9}
    rows = [
        make_application("a", None, applied_day)
        for applied_day, count in daily_counts.items()
        for _ in range(count)
    ]
    assert_rows_equal(
        run("daily_volume_anomalies", applications=rows),
        [
            (day(1), 5, None, "INFO"),
            (day(2), 4, 5, "PASS"),
            (day(3), 0, 4.5, "WARN"),
            (day(4), 4, 3, "WARN"),
        ],
    )


def test_freshness_high_watermark_never_decreases(run):
    day_pairs = [(None, 1), (9, 5), (4, 5), (None, 5), (2, 7)]
    events = [
        make_event("a", "Offer", event_day, received_day)
        for event_day, received_day in day_pairs
    ]
    assert_rows_equal(
        run("event_freshness_by_day", workflow_events=events),
        [
            (day(1), 1, 1, None, None, None),
            (day(5), 3, 1, -1.5, 1, day(9)),
            (day(7), 1, 0, 5, 5, day(9)),
        ],
    )


def test_key_conflicts_count_variants_and_extra_join_rows(run):
    result = run(
        "dimension_key_conflicts",
        jobs=[job("j"), job("j"), job("j", "IT"), job("single"), job(None), job(None)],
        candidates=[
            make_candidate("p", skills=["a", "b"]),
            make_candidate("p", skills=["b", "a"]),
        ],
        applications=[make_application("a", "j")] * 2,
    )
    assert_rows_equal(result, [("jobs", "j", 3, 2, 4), ("candidates", "p", 2, 2, 0)])


def test_column_profile_distinguishes_blank_from_padded_and_counts_code_points(run):
    jobs = [
        job(None, title=title)
        for title in (None, "", "  ", "a ", "a", "a", "\t", "𝒜𝒜𝒜")
    ]
    profile_df = run("column_profile", jobs=jobs).where("table_name = 'jobs'")
    assert_rows_equal(
        profile_df.where("column_name IN ('job_id', 'title')"),
        [("jobs", "job_id", 8, 8, 0, 0, 0, None), ("jobs", "title", 8, 1, 2, 1, 6, 3)],
    )


def test_version_diff_excludes_superseded_and_no_op_updates(run):
    updates = [
        (1, 1, "a", "overtaken"),
        (2, 1, "a", "j"),
        (3, 2, "a", "j"),
        (4, 3, "a", None, None, None, "Campus"),
        (5, 1, "new", "j"),
        (6, 1, None, "j"),
    ]
    existing_rows = [make_application("a", "j"), make_application("a", "k")]
    assert_rows_equal(
        run(
            "applications_version_diff",
            applications=existing_rows,
            application_updates=updates,
        ),
        [
            (1, "a", "update", "job_id"),
            (3, "a", "update", "job_id,channel"),
            (1, "new", "insert", None),
        ],
    )


def test_reverting_to_earlier_values_creates_new_job_version(run):
    updates = [
        (1, 1, *job("j", posted=9)),
        (2, 2, *job("j", "overtaken")),
        (3, 2, *job("j", status="Closed")),
        (4, 5, *job("j")),
    ]
    assert_rows_equal(
        run(
            "job_history",
            jobs=[job("j", "IT"), job("j"), job(None)],
            job_updates=updates,
        ),
        [
            ("j", 1, None, None, "Open", 0, 2, False),
            ("j", 2, None, None, "Closed", 2, 5, False),
            ("j", 3, None, None, "Open", 5, None, True),
        ],
    )

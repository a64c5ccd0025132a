"""Tests for flattening, the star schema and time to hire, using small hand-checkable datasets."""

import json
from datetime import date, datetime

import pytest

from hirelake import schemas
from hirelake.operators import demand, funnel, star, time_to_hire
from hirelake.operators.cleaning import flatten
from tests.support import assert_rows_equal, create_df, get_physical_plan


@pytest.fixture
def applications(spark):
    return create_df(
        spark,
        schemas.APPLICATIONS,
        ("hired twice", "j1", "c", "2023-01-01"),
        ("same day", "j1", "c", "01/03/2023"),
        ("too early", "j2", "c", "10-Jan-2023"),
        ("never", "j3", "c", "2023-01-01"),
        ("undated", "j1", "c", "n/a"),
        ("unknown job", "j9", "c", "2023-01-01"),
        (None, "j1", "c", "2023-01-01"),
    )


@pytest.fixture
def events(spark):
    return create_df(
        spark,
        schemas.STATUS_CHANGES,
        ("hired twice", "Offer", "Hired", "01/10/2023"),
        ("hired twice", "Offer", "Hired", "2023-01-05"),
        ("same day", "Offer", "Hired", "2023-01-03T17:00:00"),
        ("too early", "Offer", "Hired", "2023-01-05"),
        ("never", "Offer", "hired", "2023-01-05"),
        ("undated", "Offer", "Hired", "2023-01-05"),
        ("unknown job", "Offer", "Hired", "2023-01-10"),
        (None, "Offer", "Hired", "2023-01-05"),
    )


@pytest.fixture
def timed(applications, events):
    return time_to_hire.per_application(applications, time_to_hire.hire_dates(events))


def test_days_to_hire_uses_earliest_hire_event(timed):
    assert dict(
        timed.select("application_id", time_to_hire.DAYS_TO_HIRE).collect()
    ) == {
        "hired twice": 4,
        "same day": 0,
        "too early": -5,
        "never": None,
        "undated": None,
        "unknown job": 9,
        None: None,
    }


def test_per_job_average_includes_every_job_with_applications(timed):
    expected = [("j1", 2, 2.0), ("j2", 1, -5.0), ("j3", 0, None), ("j9", 1, 9.0)]
    assert_rows_equal(time_to_hire.per_job(timed), expected)


def test_per_department_average_counts_duplicate_job_rows(spark, timed):
    job_rows = [("j1", "Sales"), ("j2", "Sales"), ("j2", "Sales"), ("j3", None)]
    jobs = create_df(spark, "job_id string, department string", *job_rows)
    assert_rows_equal(
        time_to_hire.per_department(timed, jobs), [("Sales", 4, -1.5), (None, 0, None)]
    )


def test_hire_curve_censors_open_applications(spark):
    now = datetime(2023, 1, 31)
    application_rows = [
        (app_id, "j", "c", "2023-01-01") for app_id in ("refused", "hired", "long open")
    ]
    event_rows = [
        ("refused", None, "Rejected", "2023-01-07"),
        ("hired", None, "Hired", "2023-01-08"),
    ]
    curve_df = funnel.hire_curve(
        create_df(
            spark,
            schemas.APPLICATIONS,
            *application_rows,
            ("just in", "j", "c", "2023-01-30")
        ),
        create_df(spark, schemas.JOBS, ("j",)),
        create_df(
            spark, schemas.WORKFLOW_EVENTS, *((*event, now) for event in event_rows)
        ),
    )
    expected = [(1, 4, 1, 0, 0.0), (2, 2, 1, 1, 3 / 4 * 1 / 2), (5, 1, 0, 0, 3 / 8)]
    assert_rows_equal(curve_df.drop("department"), expected)


def test_hire_dates_pushes_down_filter_and_prunes_columns(odd):
    plan = get_physical_plan(time_to_hire.hire_dates(odd.workflow_events))
    assert "EqualTo(new_status,Hired)" in plan
    assert "old_status" not in plan


def test_dim_date_has_one_null_row_for_unparseable_dates(applications, events):
    date_rows = [(date(2023, 1, day), 20230100 + day) for day in (1, 3, 5, 10)]
    assert_rows_equal(star.dim_date(applications, events), [*date_rows, (None, None)])
    assert_rows_equal(star.dim_date(applications, events, drop_null=True), date_rows)


def test_frequent_applicants_counts_applications_not_distinct_jobs(spark):
    application_rows = (
        [("three", "j")] * 3
        + [("three", None)]
        + [("four", "j")] * 4
        + [("twice", "j")] * 2
    )
    # Candidate names are synthetic.
    candidate_rows = [
        ("three", "A", "A"),
        ("four", "B", "B"),
        ("twice", "D", "A"),
        ("twice", "C", "Z"),
    ]
    result_df = demand.frequent_applicants(
        create_df(spark, "candidate_id string, job_id string", *application_rows),
        create_df(spark, schemas.CANDIDATES, *candidate_rows),
    )
    assert_rows_equal(result_df, [("four", "B", "B", 4), ("twice", "C", "Z", 4)])


def test_top_departments_breaks_ties_by_name(spark):
    jobs = create_df(
        spark, "job_id string, department string", ("1", "b"), ("2", "B"), ("3", None)
    )
    applications = create_df(
        spark, schemas.APPLICATIONS, ("a", "1"), ("a", "2"), ("a", "3")
    )
    assert_rows_equal(
        demand.top_departments(applications, jobs, count=2), [(None, 1), ("B", 1)]
    )


def test_flatten_handles_nested_structs_arrays_and_maps(spark):
    schema = "`a.b` int, s struct<t: struct<u: int>, l: array<struct<x: int>>>, m map<string, int>"
    nested_df = create_df(
        spark, schema, (1, {"t": {"u": 2}, "l": [{"x": None}]}, [("k", 3)]), (None,)
    )
    flat_df = flatten(nested_df)
    assert flat_df.columns == ["a.b", "s.t.u", "s.l", "m"]
    assert_rows_equal(
        flat_df, [(1, 2, '[{"x":null}]', '{"k":3}'), (None, None, None, None)]
    )


def test_flattened_arrays_round_trip_through_json(spark):
    skills = ['say "hi"', "a\\b", "line\nbreak", "naïve 🙂", None, "", ""]
    (skills_json,) = flatten(
        create_df(spark, "skills array<string>", (skills,))
    ).first()
    assert json.loads(skills_json) == skills
    assert "naïve 🙂" in skills_json


def test_flatten_raises_on_column_name_collision(spark):
    with pytest.raises(ValueError, match="a_b"):
        flatten(create_df(spark, "a struct<b: int>, a_b int"), separator="_")

import json
from pathlib import Path

import pytest

from hirelake import schemas
from hirelake.operators import checks
from hirelake.plans import quality
from tests.support import assert_rows_equal, create_df


def store_silver(lake, application_rows, hire_date):
    hire_event = ("a1", "Offer", "Hired", hire_date)
    lake.silver.store(
        "applications", create_df(lake.spark, schemas.APPLICATIONS, *application_rows)
    )
    lake.silver.store(
        "workflow_events", create_df(lake.spark, schemas.WORKFLOW_EVENTS, hire_event)
    )


def test_passing_run_clears_previous_failures(lake):
    application = ("a1", "j", "c", "2024-01-10")
    store_silver(lake, [application, application], "2024-01-09")
    assert_rows_equal(
        quality.run_quality(lake).drop("check_name"),
        [
            ("FAIL", "1 duplicate application_ids found"),
            ("INFO", "Latest event timestamp: 2024-01-09"),
            ("INFO", "Baseline created: 2"),
            ("FAIL", "2 records failing workflow order"),
        ],
    )
    assert_rows_equal(lake.quality.read(quality.DUPLICATE_IDS), [("a1", 2)])
    assert lake.quality.read(quality.EARLY_HIRES).count() == 2

    store_silver(lake, [application, (None,)], "2024-01-10")
    assert_rows_equal(
        quality.run_quality(lake).groupBy("status").count(), [("PASS", 3), ("INFO", 1)]
    )
    assert lake.quality.read(quality.DUPLICATE_IDS).isEmpty()
    assert lake.quality.read(quality.EARLY_HIRES).isEmpty()
    assert_rows_equal(lake.quality.read(quality.VOLUME_HISTORY), [(2,), (2,)])

    suite = json.loads(Path(lake.quality.path(quality.SUITE_FILE)).read_text())
    assert suite["expectation_suite_name"] and suite["meta"]["created"]
    assert [expectation["success"] for expectation in suite["expectations"]] == [
        True,
        False,
        True,
        True,
    ]


def test_check_error_does_not_abort_remaining_checks(spark, lake):
    lake.silver.store(
        "applications", create_df(spark, schemas.APPLICATIONS, (None,), (None,))
    )
    status_counts_df = quality.run_quality(lake).groupBy("status").count()
    assert_rows_equal(status_counts_df, [("ERROR", 2), ("FAIL", 1), ("INFO", 1)])


@pytest.mark.parametrize(
    ("count", "earlier", "status", "details"),
    [
        (7, [], "INFO", "Baseline created: 7"),
        (80, [100], "PASS", "Row count stable"),
        (120, [100], "PASS", "Row count stable"),
        (4, [3, 3, 4], "PASS", "Row count stable"),
        (79, [100], "WARN", "79 deviates from baseline (100.00)"),
        (121, [100], "WARN", "121 deviates from baseline (100.00)"),
        (1, [1000, 2000, 2000], "WARN", "1 deviates from baseline (1666.67)"),
        (0, [0], "PASS", "Row count stable"),
        (1, [0], "WARN", "1 deviates from baseline (0.00)"),
    ],
)
def test_volume_check_bounds_are_inclusive(spark, count, earlier, status, details):
    history_df = create_df(spark, schemas.VOLUME_HISTORY, *zip(earlier))
    result_df = checks.check_volume(
        checks.measure_volume(spark.range(count), history_df)
    )
    assert_rows_equal(result_df.drop("check_name"), [(status, details)])


def test_volume_check_name_includes_tolerance(spark):
    history_df = create_df(spark, schemas.VOLUME_HISTORY, (200,))
    result = checks.check_volume(
        checks.measure_volume(spark.range(205), history_df, 2.5), 2.5
    ).first()
    assert result[:2] == ("expect_table_row_count_to_be_within_2.5pct", "PASS")


def test_hired_before_applied_preserves_overlapping_columns(spark):
    events = create_df(
        spark,
        "application_id string, new_status string, event_timestamp string, file_id int",
        ("a", "Hired", "2024-01-01", 1),
        ("a", "Hired", "2024-01-02", 2),
    )
    applications = create_df(
        spark,
        "application_id string, apply_date string, file_id int",
        ("a", "2024-01-02", 3),
    )
    flagged_df = checks.hired_before_applied(events, applications)
    assert_rows_equal(flagged_df.select("file_id", "application_file_id"), [(1, 3)])

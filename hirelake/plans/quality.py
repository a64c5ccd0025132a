"""Run four data quality checks and write the flagged rows, a summary table and a JSON suite."""

import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from hirelake.concurrency import run_concurrently
from hirelake.errors import one_line
from hirelake.operators import checks
from hirelake.sources.lake import Lake, TableSource
from hirelake.sources.literals import create_local_df

log = logging.getLogger(__name__)

SUMMARY = "summary"
VOLUME_HISTORY = "volume_history"
DUPLICATE_IDS = "issues_duplicate_application_id"
EARLY_HIRES = "issues_hired_before_applied"
SUITE_FILE = "expectation_suite.json"
SUITE_NAME = "recruiting_data_quality"

_SUMMARY_COLUMNS = "check_name string, status string, details string"
_SUITE_SCHEMA = (
    "expectation_suite_name string, meta struct<created: string>, "
    "expectations array<struct<expectation_type: string, success: boolean, notes: string>>"
)


class CheckResult(NamedTuple):
    """The result of one check."""

    check_name: str
    status: str
    details: str


def flag_duplicate_ids(lake: Lake, applications: DataFrame) -> DataFrame:
    """Write duplicate application ids. An empty result clears the previous run's rows."""
    return lake.quality.store(
        DUPLICATE_IDS, checks.find_duplicate_keys(applications, "application_id")
    )


def flag_early_hires(
    lake: Lake, events: DataFrame, applications: DataFrame
) -> DataFrame:
    """Write hires dated before their application, overwriting the previous run's rows."""
    return lake.quality.store(
        EARLY_HIRES, checks.hired_before_applied(events, applications)
    )


def record_volume(
    lake: Lake,
    df: DataFrame,
    tolerance_pct: float = checks.TOLERANCE_PCT,
    history_name: str = VOLUME_HISTORY,
) -> DataFrame:
    """Compare the row count with the historical mean, then append it to the history table."""
    history = None
    if lake.quality.has(history_name):
        history = lake.quality.read(history_name)
    volume_query = checks.measure_volume(df, history, tolerance_pct)
    volume_metrics = create_local_df(
        lake.spark, [volume_query.first()], volume_query.schema.toDDL()
    )
    lake.quality.append(history_name, volume_metrics.select("row_count"))
    return volume_metrics


def run_quality(
    lake: Lake,
    silver: TableSource | None = None,
    tolerance_pct: float = checks.TOLERANCE_PCT,
) -> DataFrame:
    """Run the four checks concurrently, write their results, and return the summary.

    A check that raises gets the status ERROR and does not stop the others. ``silver`` defaults to
    the lake's silver layer.
    """
    silver = silver or lake.silver

    def check_uniqueness() -> DataFrame:
        duplicates = flag_duplicate_ids(lake, silver.read("applications"))
        return checks.check_uniqueness(duplicates, "application_id")

    def check_freshness() -> DataFrame:
        return checks.check_freshness(silver.read("workflow_events"))

    def check_volume() -> DataFrame:
        volume_metrics = record_volume(lake, silver.read("applications"), tolerance_pct)
        return checks.check_volume(volume_metrics, tolerance_pct)

    def check_ordering() -> DataFrame:
        events = silver.read("workflow_events")
        applications = silver.read("applications")
        return checks.check_ordering(flag_early_hires(lake, events, applications))

    results = run_concurrently(
        lake.spark,
        [
            partial(
                _evaluate_check,
                checks.UNIQUENESS_CHECK.format(key="application_id"),
                check_uniqueness,
            ),
            partial(_evaluate_check, checks.FRESHNESS_CHECK, check_freshness),
            partial(
                _evaluate_check,
                checks.VOLUME_CHECK.format(tolerance_pct=tolerance_pct),
                check_volume,
            ),
            partial(_evaluate_check, checks.ORDERING_CHECK, check_ordering),
        ],
    )
    export_suite(lake, results)
    summary = create_local_df(lake.spark, results, _SUMMARY_COLUMNS)
    return lake.quality.store(SUMMARY, summary.coalesce(1))


def _evaluate_check(name: str, check: Callable[[], DataFrame]) -> CheckResult:
    try:
        (row,) = check().collect()
    except Exception as error:
        log.exception("Check %s could not run", name)
        return CheckResult(name, checks.ERROR, one_line(error))
    return CheckResult(*row)


def export_suite(lake: Lake, results: Sequence[CheckResult]) -> None:
    """Write the check results as a JSON expectation suite. Only PASS counts as success."""
    expectations = [
        {"expectation_type": name, "success": status == checks.PASS, "notes": details}
        for name, status, details in results
    ]
    suite = {
        "expectation_suite_name": SUITE_NAME,
        "expectations": expectations,
        "meta": {"created": datetime.now(timezone.utc).isoformat()},
    }
    (lake.quality.location / SUITE_FILE).write_text(json.dumps(suite, indent=2))


def read_suite(lake: Lake) -> DataFrame:
    """Read the exported suite's expectations, each with a 1-based ``position``."""
    path = str(lake.quality.location / SUITE_FILE)
    return (
        lake.spark.read.json(path, _SUITE_SCHEMA, multiLine=True, mode="FAILFAST")
        .select(posexplode("expectations").alias("index", "entry"))
        .select((col("index") + 1).alias("position"), "entry.*")
    )

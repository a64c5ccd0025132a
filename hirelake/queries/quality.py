"""Data quality checks and reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hirelake.operators import profiling, skew
from hirelake.operators.frames import union_with_label, union_all
from hirelake.plans import quality, reconciliation
from hirelake.plans.transform import run_transform
from hirelake.queries.common import WITH_CLEAN, open_lake
from hirelake.schemas import BUSINESS_TABLES
from hirelake.sources.lake import Extract, Lake

# (child table, foreign key column, parent table)
FOREIGN_KEYS = (
    ("applications", "job_id", "jobs"),
    ("applications", "candidate_id", "candidates"),
    ("education", "candidate_id", "candidates"),
    ("workflow_events", "application_id", "applications"),
)


def _with_volume_history(lake: Lake, data: Extract) -> Lake:
    """Seed the row count history from the extract if it does not exist, and return the lake."""
    if not lake.quality.has(quality.VOLUME_HISTORY):
        lake.quality.append(quality.VOLUME_HISTORY, data.volume_history)
    return lake


def duplicate_application_ids(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Find and store duplicate application IDs."""
    return quality.flag_duplicate_ids(
        open_lake(spark, base), Extract(spark, data_dir).applications
    )


DUPLICATE_APPLICATION_IDS_SQL = """
SELECT application_id, count(*) AS row_count FROM applications GROUP BY ALL HAVING row_count > 1
"""


def hired_before_applied(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Find and store hire events dated before their application."""
    data = Extract(spark, data_dir)
    return quality.flag_early_hires(
        open_lake(spark, base), data.workflow_events, data.applications
    )


HIRED_BEFORE_APPLIED_SQL = f"""{WITH_CLEAN}
SELECT application_id, old_status, new_status, event_date AS event_timestamp, received_at,
    job_id, candidate_id, apply_date, channel
FROM clean_events JOIN clean_applications USING (application_id)
WHERE new_status = 'Hired' AND event_date < apply_date
"""


def quality_run(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Check uniqueness, freshness, volume and ordering; store and return the summary."""
    data = Extract(spark, data_dir)
    return quality.run_quality(_with_volume_history(open_lake(spark, base), data), data)


_NUMBERED_CHECKS = f"""{WITH_CLEAN},
found AS (
    SELECT (SELECT count(*) FROM ({DUPLICATE_APPLICATION_IDS_SQL})) AS repeated,
        (SELECT max(event_date) FROM clean_events) AS newest,
        (SELECT count(*) FROM applications) AS n,
        (SELECT count(*) FROM ({HIRED_BEFORE_APPLIED_SQL})) AS early,
        avg(row_count) AS mean, count(*) AS runs, sum(row_count) AS total
    FROM volume_history)
SELECT 1 AS position, 'expect_column_values_to_be_unique(application_id)' AS check_name,
    if(repeated > 0, 'FAIL', 'PASS') AS status,
    if(repeated > 0, repeated || ' duplicate application_ids found', 'application_id is unique')
        AS details
FROM found
UNION ALL SELECT 2, 'expect_table_row_freshness_to_be_recent', 'INFO',
    'Latest event timestamp: ' || coalesce(newest::VARCHAR, 'None') FROM found
UNION ALL SELECT 3, 'expect_table_row_count_to_have_baseline', 'INFO', 'Baseline created: ' || n
FROM found WHERE mean IS NULL
UNION ALL SELECT 3, 'expect_table_row_count_to_be_within_20pct', if(is_stable, 'PASS', 'WARN'),
    if(is_stable, 'Row count stable', printf('%d deviates from baseline (%.2f)', n, mean))
FROM (SELECT *, 5 * abs(n * runs - total) <= total AS is_stable FROM found) WHERE mean IS NOT NULL
UNION ALL SELECT 4, 'expect_event_timestamp_to_be_after_application_date',
    if(early > 0, 'FAIL', 'PASS'),
    if(early > 0, early || ' records failing workflow order', 'Workflow ordering valid')
FROM found
"""

QUALITY_RUN_SQL = f"SELECT check_name, status, details FROM ({_NUMBERED_CHECKS})"


def quality_suite_export(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Run the four quality checks and read back the exported JSON expectation suite."""
    lake = open_lake(spark, base)
    quality_run(spark, data_dir, lake.base.path)
    return quality.read_suite(lake)


QUALITY_SUITE_EXPORT_SQL = f"""
SELECT position, check_name AS expectation_type, status = 'PASS' AS success, details AS notes
FROM ({_NUMBERED_CHECKS})
"""


def volume_check(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Check the application row count without history, then with it at 20%, 10% and 5% tolerance.

    Each run appends its row count to the history it was checked against.
    """
    data = Extract(spark, data_dir)
    empty_lake = open_lake(spark, None)
    lake = _with_volume_history(open_lake(spark, base), data)
    runs = [(empty_lake, 20), (lake, 20), (lake, 10), (lake, 5)]
    return union_all(
        quality.record_volume(target_lake, data.applications, tolerance).select(
            lit(run_no).alias("run_no"), lit(tolerance).alias("tolerance_pct"), "*"
        )
        for run_no, (target_lake, tolerance) in enumerate(runs, start=1)
    )


VOLUME_CHECK_SQL = """
WITH runs AS (
    SELECT run_no, tolerance_pct, (SELECT count(*) FROM applications) AS row_count
    FROM (VALUES (1, 20), (2, 20), (3, 10), (4, 5)) v(run_no, tolerance_pct)),
seen AS (
    SELECT row_count AS earlier, 2 AS from_run FROM volume_history
    UNION ALL SELECT row_count, run_no + 1 FROM runs WHERE run_no > 1)
SELECT run_no, tolerance_pct, row_count, count(earlier) AS history_rows, avg(earlier) AS baseline,
    CASE WHEN history_rows = 0 THEN 'INFO'
        WHEN 100 * abs(row_count * history_rows - sum(earlier)) <= tolerance_pct * sum(earlier)
        THEN 'PASS' ELSE 'WARN' END AS status
FROM runs LEFT JOIN seen ON from_run <= run_no GROUP BY run_no, tolerance_pct, row_count
"""


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the volume check to daily application counts to detect spikes, drops and gaps."""
    return profiling.daily_volume_anomalies(Extract(spark, data_dir).applications)


DAILY_VOLUME_ANOMALIES_SQL = f"""{WITH_CLEAN},
calendar AS (
    SELECT unnest(generate_series(min(apply_date), max(apply_date), INTERVAL 1 DAY))::DATE
        AS apply_date
    FROM clean_applications),
daily AS (
    SELECT c.apply_date, count(a.apply_date) AS row_count
    FROM calendar c LEFT JOIN clean_applications a ON a.apply_date = c.apply_date GROUP BY 1)
SELECT *, avg(row_count) OVER w AS baseline,
    CASE WHEN count(*) OVER w = 0 THEN 'INFO'
        WHEN 5 * abs(row_count * count(*) OVER w - sum(row_count) OVER w) <= sum(row_count) OVER w
        THEN 'PASS' ELSE 'WARN' END AS status
FROM daily WINDOW w AS (ORDER BY apply_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def event_freshness_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event freshness and arrival lag for each received date."""
    return profiling.freshness_by_day(Extract(spark, data_dir).workflow_events)


EVENT_FRESHNESS_BY_DAY_SQL = f"""{WITH_CLEAN}
SELECT received_date, count(*) AS row_count, count(*) - count(event_date) AS undated_count,
    avg(received_date - event_date) AS avg_lag_days,
    max(received_date - event_date)::INTEGER AS max_lag_days,
    max(max(event_date)) OVER (ORDER BY received_date) AS latest_event_date
FROM (SELECT received_at::DATE AS received_date, event_date FROM clean_events)
GROUP BY received_date
"""


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign keys with no matching parent row, which inner joins would drop."""
    tables = Extract(spark, data_dir).tables(*BUSINESS_TABLES)
    return union_all(
        union_with_label(
            {child: profiling.find_orphan_keys(tables[child], tables[parent], key)}
        )
        for child, key, parent in FOREIGN_KEYS
    )


ORPHAN_KEYS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{child}' AS table_name, '{key}' AS column_name, {key} AS key_value,
        count(*) AS row_count
    FROM {child} ANTI JOIN {parent} USING ({key}) GROUP BY {key}"""
    for child, key, parent in FOREIGN_KEYS
)


def dimension_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate job and candidate IDs with the join fan-out they cause."""
    data = Extract(spark, data_dir)
    applications = data.applications
    return union_with_label(
        {
            "jobs": profiling.find_key_conflicts(data.jobs, applications, "job_id"),
            "candidates": profiling.find_key_conflicts(
                data.candidates, applications, "candidate_id"
            ),
        }
    )


DIMENSION_KEY_CONFLICTS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS row_count,
        count(DISTINCT to_json(d)) AS variants,
        (count(*) - 1) * (SELECT count(*) FROM applications a WHERE a.{key} = d.{key})
            AS extra_join_rows
    FROM {table} d WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1"""
    for table, key in [("jobs", "job_id"), ("candidates", "candidate_id")]
)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, blank, padded and distinct counts and the max length of each string column."""
    tables = Extract(spark, data_dir).tables(*BUSINESS_TABLES)
    return union_with_label(
        {name: profiling.profile_text_columns(df) for name, df in tables.items()}
    )


_TEXT_COLUMNS = {
    "jobs": "job_id title department posted_date status",
    "candidates": "candidate_id first_name last_name email phone",
    "education": "candidate_id degree institution graduation_year",
    "applications": "application_id job_id candidate_id apply_date channel",
    "workflow_events": "application_id old_status new_status event_timestamp",
}

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count,
        count(*) FILTER (regexp_full_match({column}, ' *')) AS blank_count,
        count(*) FILTER (({column} LIKE ' %' OR {column} LIKE '% ') AND trim({column}, ' ') <> '')
            AS padded_count,
        count(DISTINCT {column}) AS distinct_count, max(length({column}))::INTEGER AS max_length
    FROM {table}"""
    for table, columns in _TEXT_COLUMNS.items()
    for column in columns.split()
)


def layer_reconciliation(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Build silver and gold, then reconcile them against the extract using checksums."""
    data = Extract(spark, data_dir)
    lake = open_lake(spark, base)
    run_transform(lake, data)
    return reconciliation.run_reconciliation(lake, data)


LAYER_RECONCILIATION_SQL = " UNION ALL ".join(
    f"""
    SELECT '{target}' AS table_name, count(*) AS row_count, count(*) AS source_rows, true AS matches
    FROM {source}"""
    for source, targets in reconciliation.DERIVED_TABLES.items()
    for target in targets
)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find join keys that account for at least 1% of their table's rows and may cause skew."""
    data = Extract(spark, data_dir)
    return union_with_label(
        {
            "workflow_events": skew.find_hot_keys(
                data.workflow_events, ["application_id"]
            ),
            "applications": skew.find_hot_keys(
                data.applications, ["job_id", "candidate_id"]
            ),
        }
    )

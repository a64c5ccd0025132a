"""Queries that clean the extract and build the star schema and flat reporting tables."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.operators import cleaning, star
from hirelake.operators.frames import row_counts, union_with_label
from hirelake.plans.reporting import run_reporting
from hirelake.plans.transform import run_transform
from hirelake.queries.common import WITH_CLEAN, date_sql, open_lake
from hirelake.queries.demand import (
    FREQUENT_APPLICANTS_SQL,
    OPEN_JOBS_COUNT_SQL,
    TOP_DEPARTMENTS_SQL,
)
from hirelake.schemas import BUSINESS_TABLES, DATE_COLUMNS
from hirelake.sources.lake import Extract


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's distinct date strings with their lenient and strict parse results."""
    tables = Extract(spark, data_dir).tables(*DATE_COLUMNS)
    return union_with_label(
        {
            name: cleaning.profile_date_strings(tables[name], date_col)
            for name, date_col in DATE_COLUMNS.items()
        }
    )


_STRICT_DATE = date_sql("raw_text", number=r"\d\d", month="[A-Za-z]{3}", whole=True)
_UNPADDED_DATE = date_sql("raw_text", month="[A-Za-z]{3}", whole=True)
_DATE_TEXTS = """(
    SELECT 'jobs' AS table_name, posted_date AS raw_text FROM jobs
    UNION ALL SELECT 'applications', apply_date FROM applications
    UNION ALL SELECT 'workflow_events', event_timestamp FROM workflow_events)"""

NORMALIZE_DATES_SQL = f"""
SELECT table_name, raw_text, count(*) AS row_count,
    {date_sql("raw_text")} AS date_value, {_STRICT_DATE} AS strict_date
FROM {_DATE_TEXTS} GROUP BY table_name, raw_text
"""


def flatten_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten candidate address fields into columns and serialize skills as JSON."""
    return cleaning.flatten(Extract(spark, data_dir).candidates, separator="_")


FLATTEN_CANDIDATES_SQL = """
SELECT candidate_id, first_name, last_name, email, phone, to_json(skills)::VARCHAR AS skills,
    address.city AS address_city, address.area.province AS address_area_province,
    address.area.country AS address_area_country
FROM candidates
"""


def dim_job(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Rebuild the gold job dimension."""
    return open_lake(spark, base).gold.store(
        "dim_job", star.dim_job(Extract(spark, data_dir).jobs)
    )


DIM_JOB_SQL = (
    f"{WITH_CLEAN} SELECT job_id, title, department, posted_date FROM clean_jobs"
)


def dim_candidate(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Rebuild the gold candidate dimension."""
    dim_df = star.dim_candidate(Extract(spark, data_dir).candidates)
    return open_lake(spark, base).gold.store("dim_candidate", dim_df)


DIM_CANDIDATE_SQL = """
SELECT candidate_id, first_name, last_name, email, phone, skills FROM candidates
"""


def dim_date(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Rebuild the gold date dimension from application and event dates."""
    data = Extract(spark, data_dir)
    dim_df = star.dim_date(data.applications, data.workflow_events)
    return open_lake(spark, base).gold.store("dim_date", dim_df)


DIM_DATE_SQL = f"""{WITH_CLEAN}
SELECT date_value, strftime(date_value, '%Y%m%d')::INTEGER AS date_key
FROM (SELECT apply_date AS date_value FROM clean_applications
      UNION SELECT event_date FROM clean_events)
"""


def fact_applications(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Rebuild the gold application fact table."""
    fact_df = star.fact_applications(Extract(spark, data_dir).applications)
    return open_lake(spark, base).gold.store("fact_applications", fact_df)


FACT_APPLICATIONS_SQL = f"""{WITH_CLEAN}
SELECT application_id, job_id, candidate_id, apply_date FROM clean_applications
"""


def fact_workflow_events(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Rebuild the gold fact table of status changes."""
    fact_df = star.fact_workflow_events(Extract(spark, data_dir).workflow_events)
    return open_lake(spark, base).gold.store("fact_workflow_events", fact_df)


FACT_WORKFLOW_EVENTS_SQL = f"""{WITH_CLEAN}
SELECT application_id, old_status, new_status, event_date AS event_timestamp FROM clean_events
"""


def events_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize events by left joining application, department and candidate attributes."""
    data = Extract(spark, data_dir)
    return star.wide_events(
        data.workflow_events, data.applications, data.jobs, data.candidates
    )


EVENTS_STAR_JOIN_SQL = f"""{WITH_CLEAN}
SELECT application_id, new_status, event_date, job_id, candidate_id,
    (event_date - apply_date)::INTEGER AS days_since_apply, department, last_name
FROM clean_events
LEFT JOIN clean_applications USING (application_id)
LEFT JOIN jobs USING (job_id)
LEFT JOIN candidates USING (candidate_id)
"""


def silver_gold_transform(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Build silver and gold using the extract as bronze, and return the time-to-hire table."""
    return run_transform(open_lake(spark, base), Extract(spark, data_dir))


SILVER_GOLD_TRANSFORM_SQL = f"{WITH_CLEAN} SELECT * EXCLUDE (channel) FROM timed"


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the five business tables in a single job."""
    return row_counts(Extract(spark, data_dir).tables(*BUSINESS_TABLES))


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in BUSINESS_TABLES
)


def reporting_refresh(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Reload the flat reporting tables and return row counts and the three standard reports."""
    return run_reporting(open_lake(spark, base), Extract(spark, data_dir))


REPORTING_REFRESH_SQL = f"""
SELECT 'rows' AS section, table_name AS item, row_count AS total FROM ({TABLE_ROW_COUNTS_SQL})
UNION ALL
SELECT 'dated', name, (SELECT count({_UNPADDED_DATE}) FROM {_DATE_TEXTS} WHERE table_name = name)
FROM unnest({list(DATE_COLUMNS)}) dated(name)
UNION ALL SELECT 'open_jobs', NULL, open_jobs FROM ({OPEN_JOBS_COUNT_SQL})
UNION ALL SELECT 'top_departments', department, total_apps FROM ({TOP_DEPARTMENTS_SQL})
UNION ALL SELECT 'frequent_applicants', candidate_id, apps FROM ({FREQUENT_APPLICANTS_SQL})
"""

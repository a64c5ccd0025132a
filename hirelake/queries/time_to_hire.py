"""Queries for time-to-hire metrics."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.operators import time_to_hire
from hirelake.plans import metrics
from hirelake.queries.common import (
    AS_OF_DAY,
    WITH_CLEAN,
    open_lake,
    applications_with_time_to_hire,
)
from hirelake.sources.lake import Extract

_WITH_DEPARTMENT_HIRES = f"""{WITH_CLEAN},
department_hires AS (
    SELECT department, application_id, hire_date, time_to_hire_days AS days_taken
    FROM timed JOIN jobs USING (job_id) WHERE time_to_hire_days IS NOT NULL)"""


def hire_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest hire date for each application."""
    return time_to_hire.hire_dates(Extract(spark, data_dir).workflow_events)


HIRE_DATES_SQL = f"{WITH_CLEAN} SELECT * FROM first_hires"


def time_to_hire_by_application(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Store every application with its hire date and days to hire, partitioned by hire date."""
    lake = open_lake(spark, base)
    metrics_df = metrics.store_per_application(
        lake, Extract(spark, data_dir), by_hire_date=True
    )
    timing_cols = ["apply_date", "hire_date", time_to_hire.DAYS_TO_HIRE]
    return metrics_df.select(
        *(c for c in metrics_df.columns if c not in timing_cols), *timing_cols
    )


TIME_TO_HIRE_BY_APPLICATION_SQL = f"""{WITH_CLEAN}
SELECT application_id, job_id, candidate_id, channel, apply_date, hire_date, time_to_hire_days
FROM timed
"""


def time_to_hire_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean days to hire per job."""
    return time_to_hire.per_job(
        applications_with_time_to_hire(Extract(spark, data_dir))
    ).drop("hires")


TIME_TO_HIRE_BY_JOB_SQL = f"""{WITH_CLEAN}
SELECT job_id, avg(time_to_hire_days) AS avg_time_to_hire_days FROM timed GROUP BY job_id
"""


def time_to_hire_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hire count and mean days to hire per department, without writing any tables."""
    data = Extract(spark, data_dir)
    return time_to_hire.per_department(applications_with_time_to_hire(data), data.jobs)


TIME_TO_HIRE_BY_DEPARTMENT_SQL = f"""{WITH_CLEAN}
SELECT department, count(time_to_hire_days) AS hires,
    avg(time_to_hire_days) AS avg_time_to_hire_days
FROM timed JOIN jobs USING (job_id) GROUP BY department
"""


def salted_department_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``time_to_hire_by_department`` metrics with a salted join for skewed job IDs."""
    data = Extract(spark, data_dir)
    time_to_hire_df = applications_with_time_to_hire(data)
    return time_to_hire.per_department_salted(
        time_to_hire_df, data.jobs, data.applications
    )


SALTED_DEPARTMENT_AVG_SQL = TIME_TO_HIRE_BY_DEPARTMENT_SQL


def time_to_hire_metrics(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Store time to hire per application, job and department; return the department table."""
    return metrics.run_metrics(open_lake(spark, base), Extract(spark, data_dir))


TIME_TO_HIRE_METRICS_SQL = (
    f"SELECT * EXCLUDE (hires) FROM ({TIME_TO_HIRE_BY_DEPARTMENT_SQL})"
)


def daily_metrics_refresh(
    spark: SparkSession, data_dir: str, base: str | None = None, runs: int = 3
) -> DataFrame:
    """Refresh metrics for the last ``runs`` received dates, oldest first; return the snapshots."""
    return metrics.refresh_last_days(
        open_lake(spark, base), Extract(spark, data_dir), runs
    )


DAILY_METRICS_REFRESH_SQL = f"""{WITH_CLEAN},
runs AS (SELECT DISTINCT received_at::DATE AS run_date FROM workflow_events ORDER BY 1 DESC LIMIT 3)
SELECT run_date, figures.* FROM runs, LATERAL (
    SELECT department, count(hire_date - apply_date) AS hires,
        avg(hire_date - apply_date) AS avg_time_to_hire_days
    FROM clean_applications JOIN jobs USING (job_id) LEFT JOIN (
        SELECT application_id, min(event_date) AS hire_date FROM clean_events
        WHERE new_status = 'Hired' AND received_at::DATE <= run_date GROUP BY application_id
    ) USING (application_id)
    GROUP BY department) figures
"""


def time_to_hire_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean, median and p90 days to hire by department and hire month, with subtotals."""
    data = Extract(spark, data_dir)
    return time_to_hire.monthly_rollup(applications_with_time_to_hire(data), data.jobs)


TIME_TO_HIRE_ROLLUP_SQL = f"""{_WITH_DEPARTMENT_HIRES}
SELECT CASE grouping(department, hire_month)
        WHEN 0 THEN 'department_month' WHEN 1 THEN 'department' ELSE 'total' END AS level,
    department, hire_month, count(*) AS hires, avg(days_taken) AS avg_days,
    quantile_cont(days_taken::DOUBLE, 0.5) AS median_days,
    quantile_cont(days_taken::DOUBLE, 0.9) AS p90_days
FROM (SELECT *, date_trunc('month', hire_date)::DATE AS hire_month FROM department_hires)
GROUP BY ROLLUP (department, hire_month) HAVING count(*) > 0
"""


def approx_time_to_hire_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50th, 90th and 99th percentiles of days to hire per department.

    Days to hire has low cardinality, so a histogram is cheaper than a sketch and has no rank error.
    """
    data = Extract(spark, data_dir)
    return time_to_hire.discrete_percentiles(
        applications_with_time_to_hire(data), data.jobs
    )


APPROX_TIME_TO_HIRE_PERCENTILES_SQL = f"""{_WITH_DEPARTMENT_HIRES}
SELECT department, count(*) AS hires, quantile_disc(days_taken, 0.5) AS p50_days,
    quantile_disc(days_taken, 0.9) AS p90_days, quantile_disc(days_taken, 0.99) AS p99_days
FROM department_hires GROUP BY department
"""


def time_to_hire_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hire count and mean days to hire per department over a rolling 28-day window."""
    data = Extract(spark, data_dir)
    return time_to_hire.trailing_trend(applications_with_time_to_hire(data), data.jobs)


TIME_TO_HIRE_TREND_SQL = f"""{_WITH_DEPARTMENT_HIRES}
SELECT DISTINCT department, hire_date, count(*) OVER (PARTITION BY department, hire_date) AS hires,
    count(*) OVER w AS hires_28d, avg(days_taken) OVER w AS avg_days_28d
FROM department_hires
WINDOW w AS (PARTITION BY department ORDER BY hire_date RANGE INTERVAL 27 DAYS PRECEDING)
"""


def time_to_hire_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find time-to-hire outliers within each department using the 1.5 * IQR rule."""
    data = Extract(spark, data_dir)
    return time_to_hire.find_outliers(applications_with_time_to_hire(data), data.jobs)


TIME_TO_HIRE_OUTLIERS_SQL = f"""{_WITH_DEPARTMENT_HIRES}
SELECT department, application_id, days_taken AS time_to_hire_days,
    quantile_cont(days_taken::DOUBLE, 0.25) OVER w AS q1,
    quantile_cont(days_taken::DOUBLE, 0.75) OVER w AS q3
FROM (SELECT DISTINCT department, application_id, days_taken FROM department_hires)
WINDOW w AS (PARTITION BY department)
QUALIFY days_taken < q1 - 1.5 * (q3 - q1) OR days_taken > q3 + 1.5 * (q3 - q1)
"""


def time_to_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of days from each job's posting date to its first hire."""
    data = Extract(spark, data_dir)
    hires = time_to_hire.hire_dates(data.workflow_events)
    return time_to_hire.time_to_fill(data.jobs, data.applications, hires)


TIME_TO_FILL_SQL = f"""{WITH_CLEAN}
SELECT job_id, min(posted_date) AS posted_date, count(DISTINCT application_id) AS applications,
    min(hire_date) AS first_hire_date, (min(hire_date) - min(posted_date))::INTEGER AS days_to_fill
FROM clean_jobs LEFT JOIN timed USING (job_id) WHERE job_id IS NOT NULL GROUP BY job_id
"""


def cohort_hire_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 14-, 30-, 60- and 90-day hire rates for each monthly application cohort."""
    data = Extract(spark, data_dir)
    return time_to_hire.cohort_hire_rates(data.applications, data.workflow_events)


COHORT_HIRE_RATES_SQL = f"""{WITH_CLEAN},
observed AS (
    SELECT *, {AS_OF_DAY} - apply_date AS age, unnest([14, 30, 60, 90]) AS horizon_days
    FROM timed WHERE apply_date IS NOT NULL)
SELECT date_trunc('month', apply_date)::DATE AS cohort_month, horizon_days,
    count(*) FILTER (age >= horizon_days) AS eligible,
    count(*) FILTER (age >= horizon_days AND time_to_hire_days <= horizon_days) AS hired,
    hired / nullif(eligible, 0) AS hire_rate
FROM observed GROUP BY 1, 2
"""

"""Application demand queries by job, department and candidate."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.operators import demand, overlap
from hirelake.queries.common import WITH_CLEAN
from hirelake.sources.lake import Extract


def open_jobs_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of open job postings."""
    return demand.open_jobs_count(Extract(spark, data_dir).jobs)


OPEN_JOBS_COUNT_SQL = "SELECT count(*) AS open_jobs FROM jobs WHERE status = 'Open'"


def top_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five departments by application count."""
    data = Extract(spark, data_dir)
    return demand.top_departments(data.applications, data.jobs)


TOP_DEPARTMENTS_SQL = """
SELECT department, count(application_id) AS total_apps
FROM applications JOIN jobs USING (job_id)
GROUP BY department ORDER BY total_apps DESC, department NULLS FIRST LIMIT 5
"""


def frequent_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidates with more than three applications."""
    data = Extract(spark, data_dir)
    return demand.frequent_applicants(data.applications, data.candidates)


FREQUENT_APPLICANTS_SQL = """
SELECT candidate_id, first_name, last_name, count(job_id) OVER person AS apps
FROM candidates JOIN applications USING (candidate_id)
WINDOW person AS (PARTITION BY candidate_id)
QUALIFY apps > 3
    AND row_number() OVER (person ORDER BY first_name NULLS FIRST, last_name NULLS FIRST) = 1
"""


def top_jobs_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five jobs in each department by application count."""
    data = Extract(spark, data_dir)
    return demand.top_jobs_per_department(data.applications, data.jobs)


TOP_JOBS_PER_DEPARTMENT_SQL = """
SELECT department,
    row_number() OVER (PARTITION BY department ORDER BY count(*) DESC, job_id)::INTEGER AS position,
    job_id, count(*) AS total_apps
FROM (SELECT DISTINCT department, job_id FROM jobs) JOIN applications USING (job_id)
WHERE application_id IS NOT NULL
GROUP BY department, job_id QUALIFY position <= 5
"""


def open_jobs_without_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open jobs with no applications."""
    data = Extract(spark, data_dir)
    return demand.open_jobs_without_applications(data.jobs, data.applications)


OPEN_JOBS_WITHOUT_APPLICATIONS_SQL = f"""{WITH_CLEAN}
SELECT DISTINCT job_id, title, department, posted_date
FROM clean_jobs ANTI JOIN applications USING (job_id)
WHERE status = 'Open' AND job_id IS NOT NULL
"""


def repeat_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repeat applications per candidate and job, with days since the previous attempt."""
    return demand.repeat_applications(Extract(spark, data_dir).applications)


REPEAT_APPLICATIONS_SQL = f"""{WITH_CLEAN},
attempts AS (
    SELECT candidate_id, job_id, application_id, min(apply_date) AS apply_date
    FROM clean_applications
    WHERE candidate_id IS NOT NULL AND job_id IS NOT NULL AND application_id IS NOT NULL
        AND apply_date IS NOT NULL
    GROUP BY ALL)
SELECT candidate_id, job_id, (row_number() OVER w)::INTEGER AS attempt_no, application_id,
    apply_date, lag(application_id) OVER w AS previous_application_id,
    (apply_date - lag(apply_date) OVER w)::INTEGER AS gap_days
FROM attempts
WINDOW w AS (PARTITION BY candidate_id, job_id ORDER BY apply_date, application_id)
QUALIFY attempt_no > 1
"""


def related_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's top five related jobs by Jaccard similarity of their applicants."""
    return overlap.related_jobs(Extract(spark, data_dir).applications)


RELATED_JOBS_SQL = """
WITH links AS (
    SELECT *, count(*) OVER (PARTITION BY job_id) AS applicants
    FROM (SELECT DISTINCT job_id, candidate_id FROM applications WHERE candidate_id IS NOT NULL)),
scored AS (
    SELECT a.job_id, b.job_id AS related_job_id, count(*) AS shared_candidates,
        count(*) / (a.applicants + b.applicants - count(*)) AS similarity
    FROM links a JOIN links b ON a.candidate_id = b.candidate_id AND a.job_id <> b.job_id
    GROUP BY a.job_id, b.job_id, a.applicants, b.applicants HAVING count(*) >= 2)
SELECT job_id, (row_number() OVER w)::INTEGER AS position, * EXCLUDE (job_id)
FROM scored WINDOW w AS (PARTITION BY job_id ORDER BY similarity DESC, related_job_id)
QUALIFY position <= 5
"""


def approx_distinct_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct applicants by department and month, with subtotals (about 1% error)."""
    data = Extract(spark, data_dir)
    return demand.estimated_applicants(data.applications, data.jobs)


# Exact counts for comparison with approx_distinct_applicants.
EXACT_DISTINCT_APPLICANTS_SQL = f"""{WITH_CLEAN}
SELECT CASE grouping(department, apply_month)
        WHEN 0 THEN 'department_month' WHEN 1 THEN 'department' ELSE 'total' END AS level,
    department, apply_month, count(DISTINCT candidate_id) AS applicants
FROM (SELECT *, date_trunc('month', apply_date)::DATE AS apply_month FROM clean_applications)
JOIN jobs USING (job_id) WHERE candidate_id IS NOT NULL AND apply_date IS NOT NULL
GROUP BY ROLLUP (department, apply_month) HAVING count(*) > 0
"""

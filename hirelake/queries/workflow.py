"""Queries on application status transitions and hiring pipeline bottlenecks."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.operators import funnel, workflow
from hirelake.queries.common import AS_OF_DAY, WITH_CLEAN
from hirelake.schemas import TERMINAL_STATUSES
from hirelake.sources.lake import Extract

_WITH_STEPS = f"""{WITH_CLEAN},
steps AS (
    SELECT application_id, event_date, new_status AS status, row_number() OVER (
        PARTITION BY application_id ORDER BY event_date, min(received_at), new_status) AS step
    FROM clean_events
    WHERE application_id IS NOT NULL AND event_date IS NOT NULL AND new_status IS NOT NULL
    GROUP BY application_id, event_date, new_status)"""


def application_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per application with the date it first reached each status."""
    return workflow.milestones(Extract(spark, data_dir).workflow_events)


APPLICATION_MILESTONES_SQL = f"""{WITH_CLEAN}
SELECT application_id,
    min(event_date) FILTER (new_status = 'Applied') AS applied_date,
    min(event_date) FILTER (new_status = 'Screening') AS screening_date,
    min(event_date) FILTER (new_status = 'Interview') AS interview_date,
    min(event_date) FILTER (new_status = 'Offer') AS offer_date,
    min(event_date) FILTER (new_status = 'Hired') AS hire_date,
    min(event_date) FILTER (new_status = 'Rejected') AS rejected_date,
    min(event_date) FILTER (new_status = 'Withdrawn') AS withdrawn_date,
    max(event_date) AS last_event_date
FROM clean_events WHERE application_id IS NOT NULL GROUP BY application_id
"""


def current_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's current status, accounting for out-of-order events."""
    return workflow.current_status(Extract(spark, data_dir).workflow_events)


CURRENT_STATUS_SQL = f"""{_WITH_STEPS}
SELECT application_id, status, event_date AS status_date, step AS step_count
FROM steps QUALIFY step = max(step) OVER (PARTITION BY application_id)
"""


def time_in_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time applications spend in each status to identify bottlenecks."""
    return workflow.time_in_status(Extract(spark, data_dir).workflow_events)


TIME_IN_STATUS_SQL = f"""{_WITH_STEPS},
entries AS (
    SELECT * FROM steps
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY application_id ORDER BY step)),
stays AS (
    SELECT status,
        lead(event_date) OVER (PARTITION BY application_id ORDER BY step) - event_date AS lasted
    FROM entries)
SELECT status, count(lasted) AS ended_stays, count(*) - count(lasted) AS open_stays,
    avg(lasted) AS avg_days, max(lasted)::INTEGER AS max_days
FROM stays GROUP BY status
"""


def status_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the applications that follow each distinct status path."""
    return workflow.status_paths(Extract(spark, data_dir).workflow_events)


STATUS_PATHS_SQL = f"""{_WITH_STEPS},
routes AS (
    SELECT string_agg(status, ' > ' ORDER BY first_step) AS path
    FROM (SELECT application_id, status, min(step) AS first_step FROM steps GROUP BY ALL)
    GROUP BY application_id)
SELECT path, count(*) AS applications, count(*) / (SELECT count(*) FROM routes) AS share
FROM routes GROUP BY path
"""


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and distinct applications for each status transition."""
    return workflow.status_transitions(Extract(spark, data_dir).workflow_events)


STATUS_TRANSITIONS_SQL = """
SELECT *, applications / sum(applications) OVER (PARTITION BY old_status) AS share
FROM (
    SELECT old_status, new_status, count(*) AS event_count,
        count(DISTINCT application_id) AS applications
    FROM workflow_events WHERE application_id IS NOT NULL GROUP BY ALL)
"""


def status_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transitions from a status not yet entered, a sign of missing or misdated events."""
    return workflow.find_broken_transitions(Extract(spark, data_dir).workflow_events)


STATUS_CHAIN_BREAKS_SQL = f"""{WITH_CLEAN}
SELECT DISTINCT application_id, old_status, new_status, event_date
FROM clean_events e
WHERE application_id IS NOT NULL AND old_status IS NOT NULL AND event_date IS NOT NULL
    AND NOT EXISTS (
        FROM clean_events earlier
        WHERE earlier.application_id = e.application_id AND earlier.new_status = e.old_status
            AND earlier.event_date <= e.event_date)
"""


def hiring_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the applications that reach each funnel stage, by department and channel."""
    extract = Extract(spark, data_dir)
    return funnel.hiring_funnel(
        extract.applications, extract.jobs, extract.workflow_events
    )


HIRING_FUNNEL_SQL = """
SELECT department, channel, count(DISTINCT application_id) AS applications,
    count(DISTINCT application_id) FILTER (new_status = 'Screening') AS screened,
    count(DISTINCT application_id) FILTER (new_status = 'Interview') AS interviewed,
    count(DISTINCT application_id) FILTER (new_status = 'Offer') AS offered,
    count(DISTINCT application_id) FILTER (new_status = 'Hired') AS hired,
    hired / count(DISTINCT application_id) AS hire_rate
FROM applications JOIN jobs USING (job_id) LEFT JOIN workflow_events USING (application_id)
WHERE application_id IS NOT NULL GROUP BY department, channel
"""


def stalled_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pending applications to open jobs with no activity for over 30 days."""
    extract = Extract(spark, data_dir)
    return funnel.stalled_applications(
        extract.applications, extract.jobs, extract.workflow_events
    )


STALLED_APPLICATIONS_SQL = f"""{WITH_CLEAN}
SELECT application_id, job_id, greatest(max(apply_date), max(event_date)) AS last_activity_date,
    ({AS_OF_DAY} - last_activity_date)::INTEGER AS idle_days
FROM clean_applications LEFT JOIN clean_events USING (application_id)
WHERE application_id IS NOT NULL AND job_id IN (SELECT job_id FROM jobs WHERE status = 'Open')
GROUP BY application_id, job_id
HAVING count(*) FILTER (new_status IN {TERMINAL_STATUSES}) = 0 AND {AS_OF_DAY} - last_activity_date > 30
"""


def daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pending applications per department at the end of each day."""
    extract = Extract(spark, data_dir)
    return funnel.daily_backlog(
        extract.applications, extract.jobs, extract.workflow_events
    )


DAILY_BACKLOG_SQL = f"""{WITH_CLEAN},
spans AS (
    SELECT department, min(apply_date) AS opens,
        CASE WHEN min(event_date) IS NOT NULL THEN greatest(opens, min(event_date)) END AS closes
    FROM clean_applications JOIN jobs USING (job_id)
    LEFT JOIN (FROM clean_events WHERE new_status IN {TERMINAL_STATUSES}) USING (application_id)
    WHERE application_id IS NOT NULL AND apply_date IS NOT NULL
    GROUP BY department, application_id),
calendar AS (
    SELECT department, unnest(generate_series(
        min(opens), greatest(max(opens), max(closes)), INTERVAL 1 DAY))::DATE AS backlog_date
    FROM spans GROUP BY department)
SELECT c.department, backlog_date, count(*) FILTER (opens = backlog_date) AS opened,
    count(*) FILTER (closes = backlog_date) AS closed,
    count(*) FILTER (opens <= backlog_date) - count(*) FILTER (closes <= backlog_date) AS backlog
FROM calendar c JOIN spans s ON c.department IS NOT DISTINCT FROM s.department GROUP BY 1, 2
"""


def hire_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cumulative hire probability by department and week, censoring open applications."""
    extract = Extract(spark, data_dir)
    return funnel.hire_curve(
        extract.applications, extract.jobs, extract.workflow_events
    )


HIRE_CURVE_SQL = f"""{WITH_CLEAN},
waits AS (
    SELECT department, min(event_date) AS decided,
        min(event_date) FILTER (new_status = 'Hired') = decided AS is_hire,
        (greatest(coalesce(decided, {AS_OF_DAY}) - min(apply_date), 0)
            // 7 + 1)::INTEGER AS week_no
    FROM clean_applications JOIN jobs USING (job_id)
    LEFT JOIN (FROM clean_events WHERE new_status IN {TERMINAL_STATUSES}) USING (application_id)
    WHERE application_id IS NOT NULL AND apply_date IS NOT NULL
    GROUP BY department, application_id),
weeks AS (
    SELECT department, week_no,
        (sum(count(*)) OVER (PARTITION BY department ORDER BY week_no DESC))::BIGINT AS waiting,
        count(decided) AS decisions, count(*) FILTER (is_hire) AS hires
    FROM waits GROUP BY department, week_no),
gains AS (
    SELECT *, hires / waiting * coalesce(product(1 - decisions / waiting) OVER (
        PARTITION BY department ORDER BY week_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 1) AS gain
    FROM weeks)
SELECT * EXCLUDE (gain),
    sum(gain) OVER (PARTITION BY department ORDER BY week_no) AS hire_probability
FROM gains
"""

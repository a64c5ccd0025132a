"""Queries for hire rates by skill and degree, and for candidate identity resolution."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.operators import candidates
from hirelake.queries.common import WITH_CLEAN, applications_with_time_to_hire
from hirelake.sources.lake import Extract


def skill_hire_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate, applicant and hire counts and the hire rate for each skill."""
    data = Extract(spark, data_dir)
    return candidates.skill_hire_rates(
        data.candidates, data.applications, data.workflow_events
    )


SKILL_HIRE_RATES_SQL = f"""{WITH_CLEAN},
holders AS (
    SELECT DISTINCT candidate_id, lower(trim(unnest(skills), ' ')) AS skill
    FROM candidates WHERE candidate_id IS NOT NULL),
counted AS (
    SELECT skill, count(*) AS candidates,
        count(*) FILTER (candidate_id IN (SELECT candidate_id FROM applications)) AS applicants,
        count(*) FILTER (candidate_id IN (
            SELECT candidate_id FROM applications JOIN first_hires USING (application_id))) AS hired
    FROM holders WHERE skill <> '' GROUP BY skill)
SELECT *, hired / nullif(applicants, 0) AS hire_rate FROM counted
"""


def education_hire_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hire rate and average days to hire for each degree."""
    data = Extract(spark, data_dir)
    return candidates.education_hire_rates(
        data.education, applications_with_time_to_hire(data)
    )


EDUCATION_HIRE_RATES_SQL = f"""{WITH_CLEAN},
degrees AS (SELECT DISTINCT candidate_id, lower(trim(degree, ' ')) AS degree FROM education)
SELECT degree, count(*) AS applications, count(time_to_hire_days) AS hires,
    hires / count(*) AS hire_rate, avg(time_to_hire_days) AS avg_time_to_hire_days
FROM timed JOIN degrees USING (candidate_id) GROUP BY degree
"""


def candidate_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group candidate ids that are transitively linked by shared emails or phone numbers."""
    return candidates.resolve_identities(Extract(spark, data_dir).candidates)


CANDIDATE_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE known AS (FROM candidates WHERE candidate_id IS NOT NULL),
contacts AS (
    SELECT candidate_id, lower(trim(email, ' ')) AS contact FROM known WHERE email LIKE '%@%'
    UNION SELECT candidate_id, regexp_replace(phone, '[^0-9]', '', 'g') AS contact
    FROM known WHERE length(contact) >= 7),
reached(candidate_id, other_id) AS (
    SELECT candidate_id, candidate_id FROM known
    UNION SELECT r.candidate_id, b.candidate_id
    FROM reached r JOIN contacts a ON a.candidate_id = r.other_id JOIN contacts b USING (contact))
SELECT candidate_id, min(other_id) AS group_id, count(*) AS group_size
FROM reached GROUP BY candidate_id
"""

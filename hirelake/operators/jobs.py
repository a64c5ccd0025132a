"""Helpers for joining to the jobs table, which may contain duplicate job IDs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from hirelake.operators.skew import lookup_join
from hirelake.schemas import OPEN


def filter_open_jobs(jobs: DataFrame) -> DataFrame:
    """Return the jobs that are open for applications."""
    return jobs.filter(col("status") == OPEN)


def job_departments(jobs: DataFrame) -> DataFrame:
    """Return one row per job ID and department, with the source row count in ``postings``.

    Weighting by ``postings`` is equivalent to joining the full jobs table, without the fan-out.
    """
    return (
        jobs.filter(col("job_id").isNotNull())
        .groupBy("job_id", "department")
        .agg(count("*").alias("postings"))
    )


def with_department(df: DataFrame, jobs: DataFrame) -> DataFrame:
    """Join each row to its job's departments and ``postings``, dropping unmatched rows."""
    return lookup_join(df, job_departments(jobs), "job_id")

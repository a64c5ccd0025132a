"""Application demand metrics by job, department and candidate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    struct,
    trunc,
    xxhash64,
)

from hirelake.functions.columns import all_not_null, rollup_level
from hirelake.functions.dates import column_as_date, with_valid_date
from hirelake.operators.jobs import job_departments, filter_open_jobs, with_department
from hirelake.operators.ranking import with_row_number_and_lag, top_n_per_group
from hirelake.operators.skew import lookup_join
from hirelake.operators.star import dim_job

# 2^14 buckets give a standard error of 0.8% with sketches of at most 16 kB.
_SKETCH_PRECISION = 14


def open_jobs_count(jobs: DataFrame) -> DataFrame:
    """Return one row with the number of open job postings."""
    return filter_open_jobs(jobs).agg(F.count("*").alias("open_jobs"))


def _applications_per_job(applications: DataFrame, jobs: DataFrame) -> DataFrame:
    counts = applications.groupBy("job_id").agg(
        F.count("application_id").alias("total_apps")
    )
    return counts.join(job_departments(jobs), "job_id")


def top_departments(
    applications: DataFrame, jobs: DataFrame, count: int = 5
) -> DataFrame:
    """Return the departments with the most applications, breaking ties by ascending name."""
    return (
        _applications_per_job(applications, jobs)
        .groupBy("department")
        .agg(F.sum(col("total_apps") * col("postings")).alias("total_apps"))
        .orderBy(desc("total_apps"), "department")
        .limit(count)
    )


def top_jobs_per_department(
    applications: DataFrame, jobs: DataFrame, count: int = 5
) -> DataFrame:
    """Return each department's jobs with the most applications, breaking ties by ascending id."""
    application_counts = _applications_per_job(applications, jobs).filter(
        col("total_apps") > 0
    )
    ranked = top_n_per_group(
        application_counts, ["department"], [desc("total_apps"), "job_id"], count
    )
    return ranked.select("department", "position", "job_id", "total_apps")


def frequent_applicants(
    applications: DataFrame, candidates: DataFrame, threshold: int = 3
) -> DataFrame:
    """Return known candidates with more than ``threshold`` applications, including repeats.

    The count follows join semantics, so an id registered twice is counted double. First and last
    name both come from the registration that sorts first by name.
    """
    application_counts = applications.groupBy("candidate_id").agg(
        F.count("job_id").alias("sent")
    )
    unique_candidates = candidates.groupBy("candidate_id").agg(
        F.count("*").alias("registrations"),
        F.min(struct("first_name", "last_name")).alias("name"),
    )
    return (
        unique_candidates.join(application_counts, "candidate_id")
        .select(
            "candidate_id", "name.*", (col("sent") * col("registrations")).alias("apps")
        )
        .filter(col("apps") > threshold)
    )


def open_jobs_without_applications(
    jobs: DataFrame, applications: DataFrame
) -> DataFrame:
    """Return the distinct open postings that have no applications."""
    postings = dim_job(filter_open_jobs(jobs).filter(col("job_id").isNotNull()))
    return lookup_join(
        postings, applications.select("job_id").distinct(), "job_id", "anti"
    ).distinct()


def repeat_applications(applications: DataFrame) -> DataFrame:
    """Return each candidate's repeat applications to a job, with days since the previous one."""
    key_cols = ["candidate_id", "job_id"]
    valid_applications = applications.filter(
        all_not_null([*key_cols, "application_id"])
    )
    # Few keys repeat, and only those need date parsing and sorting. Prefiltering by hash shuffles
    # far less data; false positives from hash collisions have no second attempt and drop out below.
    hashed = valid_applications.withColumn("_pair", xxhash64(*key_cols))
    duplicate_hashes = hashed.groupBy("_pair").count().filter(col("count") > 1)
    attempts = (
        lookup_join(hashed, duplicate_hashes, "_pair", "semi")
        .groupBy(*key_cols, "application_id")
        .agg(F.min(column_as_date(applications, "apply_date")).alias("apply_date"))
        .filter(col("apply_date").isNotNull())
    )
    ranked = with_row_number_and_lag(
        attempts, key_cols, ["apply_date", "application_id"]
    )
    return ranked.filter(col("position") > 1).select(
        *key_cols,
        col("position").cast("int").alias("attempt_no"),
        "application_id",
        "apply_date",
        col("previous.application_id").alias("previous_application_id"),
        datediff("apply_date", "previous.apply_date").alias("gap_days"),
    )


def estimated_applicants(applications: DataFrame, jobs: DataFrame) -> DataFrame:
    """Estimate distinct candidates by department and month, with subtotals, using HyperLogLog.

    Each row is added to one sketch. Subtotals merge those sketches, so they count a candidate once.
    """
    applicants = with_valid_date(
        applications.filter(col("candidate_id").isNotNull()), "apply_date"
    ).select(
        "job_id",
        trunc("apply_date", "month").alias("apply_month"),
        xxhash64("candidate_id").alias("applicant"),
    )
    return (
        with_department(applicants, jobs)
        .groupBy("department", "apply_month")
        .agg(hll_sketch_agg("applicant", _SKETCH_PRECISION).alias("sketch"))
        .rollup("department", "apply_month")
        .agg(
            rollup_level().alias("level"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("applicants"),
        )
        .select("level", "department", "apply_month", "applicants")
    )

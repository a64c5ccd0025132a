"""Recommend open jobs to each candidate based on skills and past applications.

Open jobs are ranked in one list per department and in one global list. A job's score in a list is
the product of two factors, and its highest score is used:

* the candidate's *affinity* for the list, based on their own applications, the departments that
  people with the same skills apply to, and a small baseline for the global list;
* the job's *popularity* (the ``draw`` column): its share of the list's recent applications.

Popularity gives each list the same order for every candidate. A candidate's best jobs are therefore
at the top of a few lists, so the exact top N can be found without scoring every job.
"""

from decimal import Decimal
from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    length,
    lit,
    percentile,
    sequence,
    try_divide,
    unix_date,
    when,
)

from hirelake.concurrency import run_concurrently
from hirelake.functions.columns import all_not_null
from hirelake.functions.dates import column_as_date
from hirelake.functions.text import normalize_text
from hirelake.operators.candidates import explode_skills
from hirelake.operators.frames import union_all
from hirelake.operators.ranking import with_row_number_and_lag, top_n_per_group
from hirelake.operators.skew import lookup_join
from hirelake.schemas import OPEN
from hirelake.sources.scratch import materialize

_LINK = ["candidate_id", "job_id"]
# Sentinel for the global list. Department names are lowercased, so none can collide with it.
_ALL = "ALL"
# Affinity signal weights. They are integers so that sums do not depend on row order.
_APPLICATION_POINTS = 1000
_SKILL_POINTS = 2000
_POINTS_FOR_ALL = 200
# A skill signals a department if its holders apply there at this multiple of the base rate or more.
_MIN_LIFT = 1.5
# Additive smoothing, so that a job with no recent applications can still be recommended.
_BASE_INTEREST = Decimal("0.01")
# Target number of candidate rows for each task to group and sort.
_ROWS_PER_TASK = 500_000


def recommend_jobs(
    applications: DataFrame,
    candidates: DataFrame,
    jobs: DataFrame,
    count: int = 5,
    half_life_days: float = 14,
) -> DataFrame:
    """Recommend the top ``count`` open jobs that each registered candidate has not applied to.

    Returns ``candidate_id``, ``position``, ``job_id`` and ``score``. An application's weight in a
    job's popularity halves every ``half_life_days``.
    """
    postings = job_postings(jobs)
    applied = materialize(applied_jobs(applications, postings))
    affinities, ranked_jobs = run_concurrently(
        jobs.sparkSession,
        [
            partial(department_affinities, candidates, applied),
            partial(
                _rank_jobs_by_popularity,
                score_job_popularity(postings, applied, half_life_days),
            ),
        ],
    )
    return _top_unapplied_jobs(affinities, ranked_jobs, applied, count)


def job_postings(jobs: DataFrame) -> DataFrame:
    """Return one row per job with normalized ``department`` (empty if unknown) and ``is_open``."""
    return (
        jobs.filter(col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(
            coalesce(F.max(normalize_text("department")), lit("")).alias("department"),
            bool_or(col("status") == OPEN).alias("is_open"),
        )
    )


def applied_jobs(applications: DataFrame, postings: DataFrame) -> DataFrame:
    """Deduplicate applications by candidate and known job, keeping the latest date as ``day``."""
    latest_applications = (
        applications.filter(all_not_null(_LINK))
        .groupBy(*_LINK)
        .agg(F.max(column_as_date(applications, "apply_date")).alias("day"))
    )
    return lookup_join(latest_applications, postings, "job_id")


def score_job_popularity(
    postings: DataFrame, applied: DataFrame, half_life_days: float
) -> DataFrame:
    """Return each open job's ``department``, ``job_id`` and time-decayed popularity (``draw``)."""
    day = unix_date("day")
    # Use a high percentile rather than the max, so a few mistyped years do not age all other rows.
    reference_day = (
        applied.groupBy("day")
        .count()
        .agg(percentile(day, 0.999, col("count")))
        .scalar()
    )
    age_days = greatest(reference_day - day, lit(0))
    # Sum the weights as decimals so that popularity does not depend on row order.
    weight = F.pow(lit(0.5), age_days / half_life_days).cast("decimal(8,7)")
    decayed_counts = (
        applied.filter(col("is_open") & col("day").isNotNull())
        .withColumn("weight", weight)
        .groupBy("job_id")
        .agg(F.sum("weight").alias("recent"))
    )
    smoothed_counts = _add_global_list_rows(
        postings.filter("is_open")
        .join(decayed_counts, "job_id", "left")
        .withColumn("interest", coalesce("recent", lit(0)) + lit(_BASE_INTEREST))
    )
    totals = smoothed_counts.groupBy("department").agg(
        F.sum("interest").cast("double").alias("total")
    )
    return lookup_join(smoothed_counts, totals, "department").select(
        "department", "job_id", (col("interest") / col("total")).alias("draw")
    )


def _add_global_list_rows(rows: DataFrame) -> DataFrame:
    return rows.withColumn("department", explode(array("department", lit(_ALL))))


def department_affinities(candidates: DataFrame, applied: DataFrame) -> DataFrame:
    """Compute each registered candidate's affinity for departments and the global list.

    Returns ``candidate_id``, ``department``, ``affinity`` and ``taken``, the number of open jobs
    in that list that the candidate has applied to.
    """
    skills = materialize(explode_skills(candidates).distinct())
    application_points = when(col("department") != _ALL, _APPLICATION_POINTS)
    global_baseline = {"department": lit(_ALL), "points": lit(_POINTS_FOR_ALL)}
    signals = [
        lookup_join(skills, _score_skill_departments(skills, applied), "skill"),
        _add_global_list_rows(applied).withColumn("points", application_points),
        candidates.select("candidate_id")
        .dropna()
        .distinct()
        .withColumns(global_baseline),
    ]
    signal_totals = (
        _repartition_by_candidate(
            union_all(signals),
            skills.count() + 2 * applied.count() + candidates.count(),
        )
        .groupBy("candidate_id", "department")
        .agg(F.sum("points").alias("points"), count_if("is_open").alias("taken"))
    )
    has_global_baseline = (col("department") == _ALL) & col("points").isNotNull()
    is_registered = bool_or(has_global_baseline).over(
        Window.partitionBy("candidate_id")
    )
    return (
        signal_totals.withColumn(
            "affinity", _share_within_group(col("points"), "candidate_id")
        )
        .withColumn("is_registered", is_registered)
        .filter("is_registered")
        .select("candidate_id", "department", "affinity", "taken")
    )


def _repartition_by_candidate(rows: DataFrame, estimated_rows: int) -> DataFrame:
    """Repartition by candidate, scaling the partition count with ``estimated_rows``.

    The input has just been fanned out and few rows share a grouping key, so aggregating before
    this shuffle would hold many times a task's input in memory.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(parallelism, ceil(estimated_rows / _ROWS_PER_TASK)), "candidate_id"
    )


def _score_skill_departments(skills: DataFrame, applied: DataFrame) -> DataFrame:
    """Return the departments associated with each skill, with ``points`` scaled by confidence."""
    applied_departments = applied.select("candidate_id", "department").distinct()
    counts = materialize(
        lookup_join(skills, applied_departments, "candidate_id")
        .groupBy("skill", "department")
        .count()
    )
    total = counts.agg(F.sum("count")).scalar()
    department_totals = counts.groupBy("department").agg(
        F.sum("count").alias("all_skills")
    )
    shares = counts.withColumn("share", _share_within_group(col("count"), "skill"))
    return (
        lookup_join(shares, department_totals, "department")
        .filter(col("share") >= col("all_skills") / total * _MIN_LIFT)
        .select(
            "skill", "department", F.ceil(col("share") * _SKILL_POINTS).alias("points")
        )
    )


def _share_within_group(value: Column, group_col: str) -> Column:
    """Return the value's share of its group total. Each group has one row per department."""
    return try_divide(value, F.sum(value).over(Window.partitionBy(group_col)))


def _rank_jobs_by_popularity(draws: DataFrame) -> DataFrame:
    """Add each job's popularity rank within its list as ``place``."""
    with_sort_key = draws.withColumn("descending", -col("draw"))
    ranked = with_row_number_and_lag(
        with_sort_key, ["department"], ["descending", "job_id"]
    )
    rank = col("position").alias("place")
    return materialize(ranked.select("department", rank, "job_id", "draw"))


def _top_unapplied_jobs(
    affinities: DataFrame, ranked_jobs: DataFrame, applied: DataFrame, count: int
) -> DataFrame:
    """Return each candidate's top unapplied jobs by affinity times popularity, then by job ID."""
    open_applications = applied.filter("is_open").select(
        *_LINK, lit(True).alias("is_taken")
    )
    (max_applied,) = (
        open_applications.groupBy("candidate_id").count().agg(F.max("count")).first()
    )
    # Truncate the lists: no candidate needs more than ``count`` jobs plus those they applied to.
    ranked_jobs = materialize(
        ranked_jobs.filter(col("place") <= (max_applied or 0) + count)
    )

    # The first ``depth`` jobs of a list include ``count`` eligible ones. The score at that depth
    # is a lower bound for them, so any list whose top job scores below it can be pruned.
    upper_bounds = ranked_jobs.filter(col("place") == 1).select(
        "department", col("draw").alias("head")
    )
    lower_bounds = ranked_jobs.select(
        "department", col("place").alias("depth"), col("draw").alias("foot")
    )
    candidate_lists = lookup_join(
        affinities.withColumn("depth", col("taken") + count), upper_bounds, "department"
    )
    score_threshold = F.max(col("affinity") * col("foot")).over(
        Window.partitionBy("candidate_id")
    )
    eligible_lists = materialize(
        lookup_join(candidate_lists, lower_bounds, ["department", "depth"], "left")
        .withColumn("assured", coalesce(score_threshold, lit(0.0)))
        .filter(col("affinity") * col("head") >= col("assured"))
        .select("candidate_id", "department", "affinity", "depth")
    )
    (estimated_rows,) = eligible_lists.agg(F.sum("depth")).first()

    # Join on rank buckets that double in size, limiting fan-out to twice the candidate's depth.
    def rank_bucket(rank_col: str) -> Column:
        return length(F.bin(rank_col))

    candidate_buckets = eligible_lists.withColumn(
        "stretch", explode(sequence(lit(1), rank_bucket("depth")))
    )
    scored_jobs = (
        lookup_join(
            candidate_buckets,
            ranked_jobs.withColumn("stretch", rank_bucket("place")),
            ["department", "stretch"],
        )
        .filter(col("place") <= col("depth"))
        .select(*_LINK, (col("affinity") * col("draw")).alias("score"))
    )
    unapplied_jobs = (
        _repartition_by_candidate(
            union_all([scored_jobs, open_applications]),
            (estimated_rows or 0) + open_applications.count(),
        )
        .groupBy(*_LINK)
        .agg(F.max("score").alias("score"), bool_or("is_taken").alias("is_taken"))
        .filter(col("is_taken").isNull())
    )
    top_jobs = top_n_per_group(
        unapplied_jobs, ["candidate_id"], [desc("score"), "job_id"], count
    )
    return top_jobs.select("candidate_id", "position", "job_id", "score")

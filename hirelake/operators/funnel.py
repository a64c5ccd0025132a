"""Hiring funnel and application backlog metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    posexplode,
    product,
    when,
)

from hirelake.functions.dates import column_as_date, with_valid_date, with_date
from hirelake.operators.calendar import as_of_day, fill_missing_days
from hirelake.operators.jobs import filter_open_jobs, with_department
from hirelake.operators.skew import lookup_join
from hirelake.schemas import TERMINAL_STATUSES, HIRED

STAGES = {
    "screened": "Screening",
    "interviewed": "Interview",
    "offered": "Offer",
    "hired": HIRED,
}


def _drop_null_application_ids(applications: DataFrame) -> DataFrame:
    return applications.filter(col("application_id").isNotNull())


def hiring_funnel(
    applications: DataFrame, jobs: DataFrame, events: DataFrame
) -> DataFrame:
    """Count distinct applications per department and channel, in total and by stage reached."""
    status = col("new_status")
    stage_flags = (
        events.filter(status.isin(*STAGES.values()))
        .groupBy("application_id")
        .agg(
            *(bool_or(status == value).alias(stage) for stage, value in STAGES.items())
        )
    )
    distinct_applications = (
        with_department(_drop_null_application_ids(applications), jobs)
        .select("department", "channel", "application_id")
        .distinct()
    )
    return (
        distinct_applications.join(stage_flags, "application_id", "left")
        .groupBy("department", "channel")
        .agg(
            count("*").alias("applications"),
            *(count_if(stage).alias(stage) for stage in STAGES),
        )
        .withColumn("hire_rate", col("hired") / col("applications"))
    )


def stalled_applications(
    applications: DataFrame, jobs: DataFrame, events: DataFrame, max_idle_days: int = 30
) -> DataFrame:
    """Find pending applications to open jobs idle over ``max_idle_days`` at the latest delivery."""
    open_job_ids = filter_open_jobs(jobs).select("job_id").distinct()
    open_job_applications = (
        lookup_join(
            _drop_null_application_ids(applications), open_job_ids, "job_id", "semi"
        )
        .groupBy("application_id", "job_id")
        .agg(F.max(column_as_date(applications, "apply_date")).alias("applied"))
    )
    activity = events.groupBy("application_id").agg(
        F.max(column_as_date(events, "event_timestamp")).alias("changed"),
        bool_or(col("new_status").isin(*TERMINAL_STATUSES)).alias("decided"),
    )
    last_activity = greatest("applied", "changed")
    return (
        lookup_join(open_job_applications, activity, "application_id", "left")
        .filter(~coalesce("decided", lit(False)))
        .select(
            "application_id",
            "job_id",
            last_activity.alias("last_activity_date"),
            datediff(as_of_day(events), last_activity).alias("idle_days"),
        )
        .filter(col("idle_days") > max_idle_days)
    )


def _application_lifecycles(
    applications: DataFrame, jobs: DataFrame, events: DataFrame
) -> DataFrame:
    """Return the earliest apply, decision and hire dates per department and application."""
    open_dates = (
        with_department(
            with_valid_date(_drop_null_application_ids(applications), "apply_date"),
            jobs,
        )
        .groupBy("department", "application_id")
        .agg(F.min("apply_date").alias("opens"))
    )
    status = col("new_status")
    day = col("event_timestamp")
    decision_dates = (
        with_date(events.filter(status.isin(*TERMINAL_STATUSES)), "event_timestamp")
        .groupBy("application_id")
        .agg(
            F.min(day).alias("decided"),
            F.min(when(status == HIRED, day)).alias("hired"),
        )
    )
    return open_dates.join(decision_dates, "application_id", "left")


def daily_backlog(
    applications: DataFrame, jobs: DataFrame, events: DataFrame
) -> DataFrame:
    """Count each department's pending applications at the end of every day.

    Each application contributes one open event and at most one close event to a running sum, which
    avoids exploding it into one row per day.
    """
    close_date = when(col("decided").isNotNull(), greatest("opens", "decided"))
    is_opening = col("end") == 0
    daily_counts = (
        _application_lifecycles(applications, jobs, events)
        .select(
            "department",
            posexplode(array("opens", close_date)).alias("end", "backlog_date"),
        )
        .filter(col("backlog_date").isNotNull())
        .groupBy("department", "backlog_date")
        .agg(
            count_if(is_opening).alias("opened"), count_if(~is_opening).alias("closed")
        )
    )
    cumulative_window = Window.partitionBy("department").orderBy("backlog_date")
    return fill_missing_days(daily_counts, "backlog_date", ["department"]).withColumn(
        "backlog", F.sum(col("opened") - col("closed")).over(cumulative_window)
    )


def hire_curve(
    applications: DataFrame, jobs: DataFrame, events: DataFrame
) -> DataFrame:
    """Estimate the cumulative hire probability per department and week.

    Only an application's first decision counts. Averaging past hires underestimates time to hire
    because slower applications are still open, so pending ones are treated as right-censored (the
    Aalen-Johansen estimator). Weeks start at the apply date and are numbered from 1. Weeks with no
    decided or censored applications are omitted.
    """
    duration_days = datediff(coalesce("decided", as_of_day(events)), "opens")
    weekly_counts = (
        _application_lifecycles(applications, jobs, events)
        .withColumn("week_no", (greatest(duration_days, lit(0)) / 7).cast("int") + 1)
        .groupBy("department", "week_no")
        .agg(
            count("*").alias("ending"),
            count("decided").alias("decisions"),
            count_if(col("hired") == col("decided")).alias("hires"),
        )
    )
    week_window = Window.partitionBy("department").orderBy("week_no")
    remaining_window = week_window.rowsBetween(0, Window.unboundedFollowing)
    preceding_window = week_window.rowsBetween(Window.unboundedPreceding, -1)
    at_risk = col("waiting")
    survival_prob = coalesce(
        product(1 - col("decisions") / at_risk).over(preceding_window), lit(1.0)
    )
    return (
        weekly_counts.withColumn("waiting", F.sum("ending").over(remaining_window))
        .withColumn("gain", survival_prob * col("hires") / at_risk)
        .withColumn("hire_probability", F.sum("gain").over(week_window))
        .select(
            "department", "week_no", "waiting", "decisions", "hires", "hire_probability"
        )
    )

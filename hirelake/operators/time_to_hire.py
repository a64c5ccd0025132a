"""Time to hire: the number of days from an application to its first hire event.

Events are aggregated to one row per hired application before any join. Means are derived from
sums and counts, so they can be rolled up exactly. Percentiles are computed from a histogram of
days to hire, whose size is bounded by the date range, so a group's rows are never collected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    explode,
    lit,
    trunc,
    try_divide,
    unix_date,
    when,
)

from hirelake.functions.columns import (
    all_not_null,
    column,
    prevent_filter_pushdown,
    rollup_level,
)
from hirelake.functions.dates import column_as_date, with_valid_date
from hirelake.operators.calendar import as_of_day
from hirelake.operators.cleaning import clean_dates
from hirelake.operators.jobs import job_departments, with_department
from hirelake.operators.skew import (
    broadcast_if_small,
    hot_key_sizes,
    lookup_join,
    salted_join,
)
from hirelake.schemas import HIRED
from hirelake.sources.scratch import materialize

DAYS_TO_HIRE = "time_to_hire_days"
AVG_DAYS_TO_HIRE = "avg_time_to_hire_days"


def hire_dates(events: DataFrame, hired_status: str = HIRED) -> DataFrame:
    """Return the earliest ``hire_date`` per hired application, null if no hire event has a date."""
    return (
        events.filter(col("new_status") == hired_status)
        .groupBy("application_id")
        .agg(F.min(column_as_date(events, "event_timestamp")).alias("hire_date"))
    )


def per_application(applications: DataFrame, hires: DataFrame) -> DataFrame:
    """Add the hire date and days to hire, which may be negative or null, to every application row.

    The operators below take this result as ``hire_times``. Dates are cleaned after the join, so a
    query that selects only the days to hire parses dates for hired applications only.
    """
    joined = clean_dates(
        applications.join(hires, "application_id", "left"), "apply_date"
    )
    days = datediff("hire_date", "apply_date").alias(DAYS_TO_HIRE)
    return joined.select(*map(column, applications.columns), "hire_date", days)


def aggregate_totals(hire_times: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the additive measures ``applications``, ``hires`` and ``total_days`` per group."""
    return hire_times.groupBy(*group_cols).agg(
        count("*").alias("applications"),
        count(DAYS_TO_HIRE).alias("hires"),
        F.sum(DAYS_TO_HIRE).alias("total_days"),
    )


def per_job(hire_times: DataFrame) -> DataFrame:
    """Return the hire count and mean days to hire per job id applied to, including unknown ids."""
    return job_means(aggregate_totals(hire_times, "job_id"))


def per_department(hire_times: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return the hire count and mean days to hire per department, weighting jobs by their hires."""
    return department_means(aggregate_totals(hire_times, "job_id"), jobs)


def job_means(job_totals: DataFrame) -> DataFrame:
    """Compute ``per_job`` from the output of ``aggregate_totals`` grouped by job id."""
    mean = try_divide("total_days", "hires").alias(AVG_DAYS_TO_HIRE)
    return job_totals.select("job_id", "hires", mean)


def department_means(job_totals: DataFrame, jobs: DataFrame) -> DataFrame:
    """Compute ``per_department`` from the output of ``aggregate_totals`` grouped by job id."""
    return _weighted_means(job_totals.join(job_departments(jobs), "job_id"))


def per_department_salted(
    hire_times: DataFrame, jobs: DataFrame, applications: DataFrame
) -> DataFrame:
    """Compute ``per_department`` with a row-level join, salting hot job ids in ``applications``.

    Prefer this when most jobs have so few applications that pre-aggregating by job would barely
    reduce the data.
    """
    hot_jobs = hot_key_sizes(applications, ["job_id"])["job_id"]
    measures = hire_times.select(
        "job_id",
        col(DAYS_TO_HIRE).isNotNull().cast("int").alias("hires"),
        col(DAYS_TO_HIRE).alias("total_days"),
    )
    return _weighted_means(
        salted_join(measures, job_departments(jobs), "job_id", hot_jobs, {})
    )


def _weighted_means(df: DataFrame) -> DataFrame:
    hires = F.sum(col("hires") * col("postings"))
    total_days = F.sum(col("total_days") * col("postings"))
    return df.groupBy("department").agg(
        hires.alias("hires"), try_divide(total_days, hires).alias(AVG_DAYS_TO_HIRE)
    )


def _department_hires(hire_times: DataFrame, jobs: DataFrame) -> DataFrame:
    hired = hire_times.withColumn(
        DAYS_TO_HIRE, prevent_filter_pushdown(col(DAYS_TO_HIRE))
    ).filter(col(DAYS_TO_HIRE).isNotNull())
    return with_department(hired, jobs)


def _day_counts(
    hire_times: DataFrame, jobs: DataFrame, *group_cols: Column
) -> DataFrame:
    """Build a histogram of days to hire for each department."""
    return (
        _department_hires(hire_times, jobs)
        .groupBy("department", *group_cols, DAYS_TO_HIRE)
        .agg(F.sum("postings").alias("frequency"))
    )


def monthly_rollup(hire_times: DataFrame, jobs: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact p90 by department and hire month, with subtotals."""
    histogram = _day_counts(
        hire_times, jobs, trunc("hire_date", "month").alias("hire_month")
    )
    frequency = col("frequency")
    percentiles = F.percentile(DAYS_TO_HIRE, [0.5, 0.9], frequency)
    return (
        histogram.rollup("department", "hire_month")
        .agg(
            rollup_level().alias("level"),
            F.sum(frequency).alias("hires"),
            (F.sum(col(DAYS_TO_HIRE) * frequency) / F.sum(frequency)).alias("avg_days"),
            percentiles[0].alias("median_days"),
            percentiles[1].alias("p90_days"),
        )
        .select(
            "level",
            "department",
            "hire_month",
            "hires",
            "avg_days",
            "median_days",
            "p90_days",
        )
    )


def discrete_percentiles(
    hire_times: DataFrame, jobs: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute discrete (nearest-rank) percentiles of days to hire for each department."""
    department_window = Window.partitionBy("department")
    cumulative_counts = _day_counts(hire_times, jobs).withColumns(
        {
            "reached": F.sum("frequency").over(department_window.orderBy(DAYS_TO_HIRE)),
            "total": F.sum("frequency").over(department_window),
        }
    )

    def build_percentile_column(percentile: int) -> Column:
        meets_threshold = col("reached") * 100 >= col("total") * percentile
        return F.min(when(meets_threshold, col(DAYS_TO_HIRE))).alias(
            f"p{percentile}_days"
        )

    return cumulative_counts.groupBy("department").agg(
        F.sum("frequency").alias("hires"), *map(build_percentile_column, percentiles)
    )


def trailing_trend(
    hire_times: DataFrame, jobs: DataFrame, window_days: int = 28
) -> DataFrame:
    """Compute the trailing-window hire count and mean days to hire per department and hire date."""
    daily_totals = (
        _department_hires(hire_times, jobs)
        .groupBy("department", "hire_date")
        .agg(
            F.sum("postings").alias("hires"),
            F.sum(col(DAYS_TO_HIRE) * col("postings")).alias("total_days"),
        )
    )
    date_window = Window.partitionBy("department").orderBy(unix_date("hire_date"))
    trailing_window = date_window.rangeBetween(1 - window_days, 0)
    trailing_hires = F.sum("hires").over(trailing_window)
    return daily_totals.select(
        "department",
        "hire_date",
        "hires",
        trailing_hires.alias(f"hires_{window_days}d"),
        (F.sum("total_days").over(trailing_window) / trailing_hires).alias(
            f"avg_days_{window_days}d"
        ),
    )


def find_outliers(
    hire_times: DataFrame, jobs: DataFrame, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return hires more than ``iqr_multiplier`` IQRs outside their department's quartiles."""
    hires = (
        _department_hires(hire_times, jobs)
        .select("department", "application_id", DAYS_TO_HIRE)
        .distinct()
    )
    hires = materialize(hires)
    quartile_values = F.percentile(DAYS_TO_HIRE, [0.25, 0.75], col("count"))
    quartiles = (
        hires.groupBy("department", DAYS_TO_HIRE)
        .count()
        .groupBy(col("department").alias("group"))
        .agg(quartile_values[0].alias("q1"), quartile_values[1].alias("q3"))
    )
    q1, q3 = col("q1"), col("q3")
    margin = (q3 - q1) * iqr_multiplier
    return (
        hires.join(
            broadcast_if_small(quartiles), col("department").eqNullSafe(col("group"))
        )
        .filter(~col(DAYS_TO_HIRE).between(q1 - margin, q3 + margin))
        .drop("group")
    )


def time_to_fill(
    jobs: DataFrame, applications: DataFrame, hires: DataFrame
) -> DataFrame:
    """Return each job's distinct application count and the days from posting to first hire."""
    postings = (
        jobs.filter(col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(F.min(column_as_date(jobs, "posted_date")).alias("posted_date"))
    )
    keys = ["job_id", "application_id"]
    distinct_applications = (
        applications.select(*keys).filter(all_not_null(keys)).distinct()
    )
    outcomes = (
        lookup_join(distinct_applications, hires, "application_id", "left")
        .groupBy("job_id")
        .agg(
            count("*").alias("applications"),
            F.min("hire_date").alias("first_hire_date"),
        )
    )
    return postings.join(outcomes, "job_id", "left").withColumns(
        {
            "applications": coalesce("applications", lit(0)),
            "days_to_fill": datediff("first_hire_date", "posted_date"),
        }
    )


def cohort_hire_rates(
    applications: DataFrame,
    events: DataFrame,
    horizons: Sequence[int] = (14, 30, 60, 90),
) -> DataFrame:
    """Compute the hire rate of each monthly application cohort within each horizon.

    An application is eligible only if the full horizon has elapsed as of the latest delivery, so
    the rates of recent cohorts are not understated.
    """
    hire_times = per_application(
        with_valid_date(applications, "apply_date"), hire_dates(events)
    )
    counts = hire_times.groupBy("apply_date", DAYS_TO_HIRE).count()
    horizon = col("horizon_days")
    is_eligible = col("age") >= horizon
    eligible_count = F.sum(when(is_eligible, col("count")).otherwise(0))
    hired_count = F.sum(
        when(is_eligible & (col(DAYS_TO_HIRE) <= horizon), col("count")).otherwise(0)
    )
    return (
        counts.withColumn("age", datediff(as_of_day(events), "apply_date"))
        .withColumn("horizon_days", explode(lit(list(horizons))))
        .groupBy(trunc("apply_date", "month").alias("cohort_month"), "horizon_days")
        .agg(
            eligible_count.alias("eligible"),
            hired_count.alias("hired"),
            try_divide(hired_count, eligible_count).alias("hire_rate"),
        )
    )

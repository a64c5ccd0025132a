"""Baseline daily volume forecast: a linear trend with multiplicative day-of-week seasonality."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    dayofweek,
    greatest,
    lit,
    median,
    regr_avgx,
    regr_slope,
    try_divide,
    when,
)

from hirelake.operators.profiling import daily_volume

# Days more than this many median absolute deviations (MAD) from their weekday's median are treated
# as outliers, such as campaigns or holidays.
_OUTLIER_DEVIATIONS = 5


def forecast_daily_volume(applications: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Return actual and forecast volume for the last ``horizon_days`` days.

    The model is fitted on all earlier days, excluding outliers relative to their weekday's median.
    Only the daily aggregation scales with the input size; the fit runs on one row per day.
    """
    global_window = Window.partitionBy()
    weekday_window = Window.partitionBy(dayofweek("apply_date"))
    age = col("age")
    deviation = col("deviation")
    inlier_count = col("ordinary")
    train_count = when(age >= horizon_days, col("row_count"))

    def fit_linear_trend(values: Column) -> Column:
        slope = coalesce(regr_slope(values, age).over(global_window), lit(0.0))
        mean_age = regr_avgx(values, age).over(global_window)
        return avg(values).over(global_window) + slope * (age - mean_age)

    weekday_mad = greatest(median(deviation).over(weekday_window), lit(1))
    weekday_level = coalesce(
        avg(inlier_count).over(weekday_window), avg(inlier_count).over(global_window)
    )
    forecast = greatest(fit_linear_trend(col("adjusted")) * col("level"), lit(0.0))
    return (
        daily_volume(applications)
        .withColumn(
            "age", datediff(F.max("apply_date").over(global_window), "apply_date")
        )
        .withColumn(
            "deviation", F.abs(train_count - median(train_count).over(weekday_window))
        )
        .withColumn(
            "ordinary",
            when(deviation <= weekday_mad * _OUTLIER_DEVIATIONS, train_count),
        )
        .withColumn("level", weekday_level)
        .withColumn("adjusted", try_divide(inlier_count, "level"))
        .withColumn("forecast_count", forecast)
        .filter(age < horizon_days)
        .select("apply_date", "row_count", "forecast_count")
    )

"""Predictions from historical data. These have no reference SQL and are tested on held-out rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hirelake.models import forecast, outcomes, recommend, segments, status_chain
from hirelake.sources.lake import Extract

# Default split date: train on applications before it and score the rest.
CUTOFF = date(2024, 6, 1)


def status_hire_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of reaching Hired from each status using observed transitions."""
    return status_chain.hire_probability_by_status(
        Extract(spark, data_dir).workflow_events
    )


def predict_hire(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the hire probability for each application on or after ``cutoff``."""
    data = Extract(spark, data_dir)
    return outcomes.hire_probabilities(
        data.applications,
        data.jobs,
        data.candidates,
        data.education,
        data.workflow_events,
        cutoff,
    )


def predict_time_to_hire(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict days to hire for each application on or after ``cutoff``, conditional on a hire."""
    data = Extract(spark, data_dir)
    return outcomes.predicted_days_to_hire(
        data.applications, data.jobs, data.workflow_events, cutoff
    )


def forecast_application_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the daily application volume forecast against the last four weeks of actuals."""
    return forecast.forecast_daily_volume(Extract(spark, data_dir).applications)


def candidate_skill_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster candidates into twelve segments by skill similarity."""
    return segments.skill_segments(Extract(spark, data_dir).candidates)


def recommend_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five open jobs per candidate, excluding jobs they have already applied to."""
    data = Extract(spark, data_dir)
    return recommend.recommend_jobs(data.applications, data.candidates, data.jobs)

"""Star schema tables, which preserve every source row and use natural keys."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff

from hirelake.concurrency import run_concurrently
from hirelake.functions.dates import date_key, column_as_date
from hirelake.operators.cleaning import clean_dates
from hirelake.operators.skew import hot_key_sizes, salted_join


def dim_job(jobs: DataFrame) -> DataFrame:
    """Build the job dimension with a cleaned posting date."""
    return clean_dates(
        jobs.select("job_id", "title", "department", "posted_date"), "posted_date"
    )


def dim_candidate(candidates: DataFrame) -> DataFrame:
    """Build the candidate dimension with contact details and skills."""
    return candidates.select(
        "candidate_id", "first_name", "last_name", "email", "phone", "skills"
    )


def dim_date(
    applications: DataFrame, events: DataFrame, drop_null: bool = False
) -> DataFrame:
    """Build a dimension of all fact dates. Invalid dates share a null row unless ``drop_null``."""
    apply_dates = applications.select(
        column_as_date(applications, "apply_date").alias("date_value")
    )
    event_dates = events.select(
        column_as_date(events, "event_timestamp").alias("date_value")
    )
    dates = apply_dates.unionByName(event_dates).distinct()
    if drop_null:
        dates = dates.dropna()
    return dates.withColumn("date_key", date_key(col("date_value")))


def fact_applications(applications: DataFrame) -> DataFrame:
    """Build the applications fact table with its IDs and a cleaned apply date."""
    facts = applications.select(
        "application_id", "job_id", "candidate_id", "apply_date"
    )
    return clean_dates(facts, "apply_date")


def fact_workflow_events(events: DataFrame) -> DataFrame:
    """Build the status change fact table, truncating ``event_timestamp`` to a date in place."""
    facts = events.select(
        "application_id", "old_status", "new_status", "event_timestamp"
    )
    return clean_dates(facts, "event_timestamp")


def wide_events(
    events: DataFrame, applications: DataFrame, jobs: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Enrich events with their application, department and candidate name, keeping all events.

    Applications are denormalized first so that events, by far the largest table, are shuffled only
    once. Pre-aggregation is not possible here, so all three joins salt their hot keys.
    """
    event_hot_keys, application_hot_keys, job_hot_keys, candidate_hot_keys = (
        run_concurrently(
            events.sparkSession,
            [
                partial(hot_key_sizes, events, ["application_id"]),
                partial(
                    hot_key_sizes,
                    applications,
                    ["application_id", "job_id", "candidate_id"],
                ),
                partial(hot_key_sizes, jobs, ["job_id"]),
                partial(hot_key_sizes, candidates, ["candidate_id"]),
            ],
        )
    )
    enriched = fact_applications(applications)
    for dimension, key, dim_hot_keys in [
        (jobs.select("job_id", "department"), "job_id", job_hot_keys),
        (
            candidates.select("candidate_id", "last_name"),
            "candidate_id",
            candidate_hot_keys,
        ),
    ]:
        enriched = salted_join(
            enriched,
            dimension,
            key,
            application_hot_keys[key],
            dim_hot_keys[key],
            "left",
        )
    key = "application_id"
    event_date = column_as_date(events, "event_timestamp")
    if job_hot_keys["job_id"] or candidate_hot_keys["candidate_id"]:
        # Join fan-out from duplicate jobs or candidates can create new hot application IDs.
        application_hot_keys = hot_key_sizes(enriched, [key])
    status_changes = events.select(key, "new_status", event_date.alias("event_date"))
    return salted_join(
        status_changes,
        enriched,
        key,
        event_hot_keys[key],
        application_hot_keys[key],
        "left",
    ).select(
        "application_id",
        "new_status",
        "event_date",
        "job_id",
        "candidate_id",
        datediff("event_date", "apply_date").alias("days_since_apply"),
        "department",
        "last_name",
    )

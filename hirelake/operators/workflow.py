"""Application status and transition metrics derived from the event log.

Events can be heavily skewed: one application stuck in a status loop may account for a large share
of them. Every operator here therefore pre-aggregates before shuffling by application, leaving at
most one row per application, day and status.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    inline,
    lag,
    lead,
    lit,
    sort_array,
    struct,
    when,
)

from hirelake.functions.columns import all_not_null
from hirelake.functions.dates import with_valid_date, with_date
from hirelake.schemas import HIRED

MILESTONES = {
    "applied_date": "Applied",
    "screening_date": "Screening",
    "interview_date": "Interview",
    "offer_date": "Offer",
    "hire_date": HIRED,
    "rejected_date": "Rejected",
    "withdrawn_date": "Withdrawn",
}

# Dates have no time component, so same-day status changes are ordered by earliest arrival time.
_STEP_ORDER = ("day", "received_at", "status")


def _status_changes(events: DataFrame) -> DataFrame:
    valid_events = events.filter(all_not_null(["application_id", "new_status"]))
    return with_valid_date(valid_events, "event_timestamp", "day").select(
        "application_id", "day", "received_at", col("new_status").alias("status")
    )


def _deduplicate_status_changes(events: DataFrame) -> DataFrame:
    return (
        _status_changes(events)
        .groupBy("application_id", "day", "status")
        .agg(F.min("received_at").alias("received_at"))
    )


def milestones(events: DataFrame) -> DataFrame:
    """Return the date each application first reached each status, and its last event date."""
    day = col("day")
    milestone_dates = [
        F.min(when(col("new_status") == status, day)).alias(name)
        for name, status in MILESTONES.items()
    ]
    return (
        with_date(
            events.filter(col("application_id").isNotNull()), "event_timestamp", "day"
        )
        .groupBy("application_id")
        .agg(*milestone_dates, F.max(day).alias("last_event_date"))
    )


def current_status(events: DataFrame) -> DataFrame:
    """Return each application's latest status. Late-arriving older events never override it."""
    latest_change = F.max(struct(*_STEP_ORDER))
    return (
        _deduplicate_status_changes(events)
        .groupBy("application_id")
        .agg(
            latest_change["status"].alias("status"),
            latest_change["day"].alias("status_date"),
            count("*").alias("step_count"),
        )
    )


def time_in_status(events: DataFrame) -> DataFrame:
    """Count closed and open intervals per status, with the mean and max duration of closed ones."""
    application_window = Window.partitionBy("application_id").orderBy(*_STEP_ORDER)
    status_intervals = (
        _deduplicate_status_changes(events)
        .withColumn("before", lag("status").over(application_window))
        .filter(~col("status").eqNullSafe(col("before")))
        .withColumn("days", datediff(lead("day").over(application_window), "day"))
    )
    return status_intervals.groupBy("status").agg(
        count("days").alias("ended_stays"),
        count_if(col("days").isNull()).alias("open_stays"),
        avg("days").alias("avg_days"),
        F.max("days").alias("max_days"),
    )


def status_paths(events: DataFrame) -> DataFrame:
    """Count applications per path, where a path lists statuses in order of first occurrence."""
    # The list stays small: each status appears once per application, even if it was re-entered.
    ordered_statuses = sort_array(collect_list(struct("first", "status")))
    paths = (
        _status_changes(events)
        .groupBy("application_id", "status")
        .agg(F.min(struct("day", "received_at")).alias("first"))
        .groupBy("application_id")
        .agg(array_join(ordered_statuses["status"], " > ").alias("path"))
        .groupBy("path")
        .agg(count("*").alias("applications"))
    )
    total = paths.agg(F.sum("applications")).scalar()
    return paths.withColumn("share", col("applications") / total)


def count_transitions(events: DataFrame) -> DataFrame:
    """Count events and distinct applications for each pair of old and new status."""
    transition_columns = ["old_status", "new_status"]
    return (
        events.filter(col("application_id").isNotNull())
        .groupBy(*transition_columns, "application_id")
        .count()
        .groupBy(*transition_columns)
        .agg(F.sum("count").alias("event_count"), count("*").alias("applications"))
    )


def status_transitions(events: DataFrame) -> DataFrame:
    """Return ``count_transitions`` with each row's share of applications leaving its old status."""
    outgoing_total = F.sum("applications").over(Window.partitionBy("old_status"))
    return count_transitions(events).withColumn(
        "share", col("applications") / outgoing_total
    )


def find_broken_transitions(events: DataFrame) -> DataFrame:
    """Return distinct transitions out of a status the application had not entered by that date."""
    transitions = (
        with_valid_date(
            events.filter(col("application_id").isNotNull()),
            "event_timestamp",
            "event_date",
        )
        .select("application_id", "old_status", "new_status", "event_date")
        .distinct()
    )
    # Explode each transition into an exit row and an entry row so one window replaces a self-join.
    endpoints = array(
        struct(col("old_status").alias("status"), lit(False).alias("enters")),
        struct(col("new_status").alias("status"), lit(True).alias("enters")),
    )
    event_date = col("event_date")
    is_entry = col("enters")
    first_entry_date = F.min(when(is_entry, event_date)).over(
        Window.partitionBy("application_id", "status")
    )
    return (
        transitions.repartition("application_id")
        .select("*", inline(endpoints))
        .filter(col("status").isNotNull())
        .withColumn("entered", first_entry_date)
        .filter(~is_entry & (col("entered").isNull() | (col("entered") > event_date)))
        .select(*transitions.columns)
    )

"""Queries that run the streaming jobs with the extract as their source.

Each query replays all files of its source tables through a job, stopping and resuming it
mid-replay, and returns the stored output. If ``inbox`` is set, streamed tables are read from there.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hirelake.operators.intake import event_file_counts
from hirelake.queries.common import WITH_CLEAN, WITH_RAW, merged_sql, open_lake
from hirelake.sources.lake import Extract
from hirelake.streaming import applications, events, routing
from hirelake.streaming.replay import replay


def stream_file_ingest(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Ingest each new event file into bronze exactly once and return record counts per file."""
    lake = open_lake(spark, base)
    replay(
        events.land_archived_files, lake, Extract(spark, inbox or data_dir), "raw_files"
    )
    return event_file_counts(lake.bronze.read(events.EVENT_RECORDS))


STREAM_FILE_INGEST_SQL = f"""{WITH_RAW}
SELECT file_id, count(*) AS row_count, count(*) - count(record) AS malformed_count,
    count(*) FILTER ((record ->> 'new_status') = 'Hired') AS hired_count
FROM event_lines GROUP BY file_id
"""


def stream_bronze_events(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Append each event exactly once to a bronze table partitioned by event date."""
    lake = open_lake(spark, base)
    replay(events.to_bronze, lake, Extract(spark, inbox or data_dir), "workflow_events")
    return lake.bronze.read(events.EVENT_LOG)


STREAM_BRONZE_EVENTS_SQL = f"{WITH_CLEAN} SELECT * FROM clean_events"


def stream_silver_events(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Stream events to silver with parsed dates, dropping duplicates however late they arrive."""
    lake = open_lake(spark, base)
    replay(events.to_silver, lake, Extract(spark, inbox or data_dir), "workflow_events")
    return lake.silver.read(events.EVENT_LOG)


STREAM_SILVER_EVENTS_SQL = f"""{WITH_CLEAN}
SELECT DISTINCT application_id, old_status, new_status, event_date FROM clean_events
"""


def stream_hire_dates(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Update each application's earliest hire date as events arrive."""
    lake = open_lake(spark, base)
    replay(
        events.to_hire_dates, lake, Extract(spark, inbox or data_dir), "workflow_events"
    )
    return lake.gold.read(events.HIRE_DATES)


STREAM_HIRE_DATES_SQL = (
    f"{WITH_CLEAN} SELECT * FROM first_hires WHERE application_id IS NOT NULL"
)


def stream_time_to_hire(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Update time to hire per job and department via the bronze, silver and hire date tables."""
    data = Extract(spark, data_dir)
    lake = open_lake(spark, base)
    stream_job = partial(events.through_all_layers, publish=True, silver=data)
    replay(stream_job, lake, Extract(spark, inbox or data_dir), "workflow_events")
    if not lake.gold.has(events.LIVE_PER_JOB):
        events.publish_time_to_hire(lake, data)
    return events.read_live_time_to_hire(lake)


STREAM_TIME_TO_HIRE_SQL = f"""{WITH_CLEAN}
SELECT level, group_key, count(time_to_hire_days) AS hires,
    avg(time_to_hire_days) AS avg_time_to_hire_days
FROM (
    SELECT 'job' AS level, job_id AS group_key, time_to_hire_days FROM timed
    UNION ALL
    SELECT 'department', department, time_to_hire_days FROM timed JOIN jobs USING (job_id))
GROUP BY level, group_key
"""


def stream_daily_status_counts(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Maintain daily event counts per status, updating past dates for late-arriving events."""
    source = Extract(spark, inbox or data_dir)
    lake = open_lake(spark, base)
    replay(events.to_daily_status_counts, lake, source, "workflow_events")
    return lake.gold.read(events.DAILY_STATUS_COUNTS)


STREAM_DAILY_STATUS_COUNTS_SQL = f"""{WITH_CLEAN}
SELECT event_date, new_status, count(*) AS event_count FROM clean_events GROUP BY ALL
"""


def stream_late_event_routing(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Route events to on-time, late and undated tables; count each table by received date."""
    lake = open_lake(spark, base)
    replay(
        routing.route_events, lake, Extract(spark, inbox or data_dir), "workflow_events"
    )
    return routing.count_events_by_route(lake)


STREAM_LATE_EVENT_ROUTING_SQL = f"""{WITH_CLEAN}
SELECT CASE WHEN event_date IS NULL THEN 'undated'
        WHEN received_at::DATE - event_date > 7 THEN 'late' ELSE 'on_time' END AS route,
    received_at::DATE AS received_date, count(*) AS row_count
FROM clean_events GROUP BY 1, 2
"""


def stream_application_upserts(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Upsert application changes, keeping the latest version regardless of arrival order."""
    source = Extract(spark, inbox or data_dir)
    lake = open_lake(spark, base)
    applications.seed_applications(lake, Extract(spark, data_dir).applications)
    replay(applications.apply_updates, lake, source, "application_updates")
    return lake.silver.read(applications.CURRENT_APPLICATIONS)


STREAM_APPLICATION_UPSERTS_SQL = merged_sql(
    "applications", "application_updates", "application_id"
)


def stream_hired_before_applied(
    spark: SparkSession,
    data_dir: str,
    base: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Emit one alert per hire dated before its application, regardless of arrival order."""
    source = Extract(spark, inbox or data_dir)
    lake = open_lake(spark, base)
    replay(
        applications.alert_early_hires, lake, source, "workflow_events", "applications"
    )
    return lake.quality.read(applications.EARLY_HIRE_ALERTS)


STREAM_HIRED_BEFORE_APPLIED_SQL = f"""{WITH_CLEAN}
SELECT DISTINCT application_id, apply_date, event_date AS hire_date,
    (apply_date - event_date)::INTEGER AS days_early
FROM clean_events JOIN clean_applications USING (application_id)
WHERE new_status = 'Hired' AND event_date < apply_date
"""

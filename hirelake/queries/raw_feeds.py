"""Queries that parse, validate and ingest the files archived in the extract's ``raw_files``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hirelake.plans import discovery, etl, ingest
from hirelake.queries.common import WITH_RAW, date_sql, open_lake
from hirelake.sources import feeds
from hirelake.sources.lake import Extract


def _open_archive(spark: SparkSession, data_dir: str) -> feeds.FileArchive:
    return feeds.FileArchive(Extract(spark, data_dir).raw_files)


def _read_with_malformed_flag(
    spark: SparkSession, data_dir: str, feed: feeds.Feed
) -> DataFrame:
    is_malformed = col("malformed_reason").isNotNull().alias("malformed")
    return (
        _open_archive(spark, data_dir)
        .records(feed)
        .select("file_id", *feed.schema.names, is_malformed)
    )


def read_jobs_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read job CSV files as string columns; keep and flag rows with the wrong field count."""
    return _read_with_malformed_flag(spark, data_dir, feeds.JOBS)


READ_JOBS_CSV_SQL = f"""{WITH_RAW}
SELECT file_id, fields[1] AS job_id, fields[2] AS title, fields[3] AS department,
    fields[4] AS posted_date, fields[5] AS status, len(fields) <> width AS malformed
FROM csv_lines WHERE feed = 'jobs'
"""


def read_candidates_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse candidate JSON arrays into typed rows, with one flagged row per malformed file."""
    return _read_with_malformed_flag(spark, data_dir, feeds.CANDIDATES)


READ_CANDIDATES_JSON_SQL = f"""{WITH_RAW}
SELECT file_id, record ->> 'candidate_id' AS candidate_id, record ->> 'first_name' AS first_name,
    record ->> 'last_name' AS last_name, record ->> 'email' AS email, record ->> 'phone' AS phone,
    from_json(record -> 'skills', '["VARCHAR"]') AS skills,
    from_json(record -> 'address',
        '{{"city": "VARCHAR", "area": {{"province": "VARCHAR", "country": "VARCHAR"}}}}'
    ) AS address,
    record IS NULL AS malformed
FROM candidate_records
"""


def read_events_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse event JSONL files, preserving malformed lines in ``corrupt_record``."""
    feed = feeds.WORKFLOW_EVENTS
    records = _open_archive(spark, data_dir).records(feed)
    return records.select(
        "file_id", *feed.schema.names, col("raw_text").alias("corrupt_record")
    )


READ_EVENTS_JSONL_SQL = f"""{WITH_RAW}
SELECT file_id, record ->> 'application_id' AS application_id,
    record ->> 'old_status' AS old_status, record ->> 'new_status' AS new_status,
    record ->> 'event_timestamp' AS event_timestamp,
    CASE WHEN record IS NULL THEN line END AS corrupt_record
FROM event_lines
"""


def bronze_ingest(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Ingest the five feeds into bronze and return file, row and malformed counts per feed."""
    return ingest.run_ingest(open_lake(spark, base), _open_archive(spark, data_dir))


BRONZE_INGEST_SQL = f"""{WITH_RAW},
landed AS (
    SELECT feed, len(fields) <> width AS malformed FROM csv_lines
    UNION ALL SELECT feed, record IS NULL FROM event_lines
    UNION ALL SELECT feed, record IS NULL FROM candidate_records)
SELECT feed,
    (SELECT count(*) FROM raw_files r WHERE r.feed = f.feed) AS file_count,
    (SELECT count(*) FROM landed l WHERE l.feed = f.feed) AS row_count,
    (SELECT count(*) FROM landed l WHERE l.feed = f.feed AND malformed) AS malformed_count
FROM unnest(['jobs', 'candidates', 'education', 'applications', 'workflow_events']) f(feed)
"""


def ingest_quarantine(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Quarantine malformed records with their file, line and reason for correction upstream."""
    return ingest.run_quarantine(open_lake(spark, base), _open_archive(spark, data_dir))


INGEST_QUARANTINE_SQL = f"""{WITH_RAW}
SELECT file_id, line_no, feed,
    CASE WHEN len(fields) < width THEN 'too_few_fields' ELSE 'too_many_fields' END AS reason,
    line AS raw_text
FROM csv_lines WHERE len(fields) <> width
UNION ALL SELECT file_id, line_no, feed, 'bad_json_line', line FROM event_lines WHERE record IS NULL
UNION ALL
SELECT file_id, 1, feed, 'bad_json_file', content FROM candidate_records WHERE record IS NULL
"""


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record counts and the first source file for each declared or undeclared JSON key."""
    return ingest.schema_drift(_open_archive(spark, data_dir))


SCHEMA_DRIFT_SQL = f"""{WITH_RAW},
objects AS (
    SELECT feed, file_id, record::JSON AS record FROM event_lines WHERE record IS NOT NULL
    UNION ALL SELECT feed, file_id, record FROM candidate_records WHERE record IS NOT NULL),
mentions AS (
    SELECT feed, file_id, unnest(list_distinct(json_keys(record))) AS field_name FROM objects
    UNION ALL SELECT 'workflow_events', NULL, unnest({feeds.WORKFLOW_EVENTS.schema.names})
    UNION ALL SELECT 'candidates', NULL, unnest({feeds.CANDIDATES.schema.names}))
SELECT feed, field_name, bool_or(file_id IS NULL) AS declared, count(file_id) AS present_count,
    (SELECT count(*) FROM objects o WHERE o.feed = m.feed) - count(file_id) AS absent_count,
    min(file_id) AS first_file_id
FROM mentions m GROUP BY feed, field_name
"""


def ingest_undeclared_fields(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Ingest every field of the JSON feeds, declared or not, and profile the resulting columns."""
    return discovery.land_all_fields(
        open_lake(spark, base), _open_archive(spark, data_dir)
    )


INGEST_UNDECLARED_FIELDS_SQL = f"""{WITH_RAW},
objects AS (
    SELECT feed, record::JSON AS record FROM event_lines WHERE record IS NOT NULL
    UNION ALL SELECT feed, record FROM candidate_records WHERE record IS NOT NULL)
SELECT feed, replace(fullkey[3:], '"', '') AS column_name,
    CASE any_value(type) WHEN 'VARCHAR' THEN 'string' WHEN 'ARRAY' THEN 'list'
        WHEN 'BOOLEAN' THEN 'boolean' ELSE 'number' END AS value_type,
    count(*) AS filled_count,
    (SELECT count(*) FROM objects others WHERE others.feed = o.feed) - count(*) AS null_count,
    count(DISTINCT value) AS distinct_count
FROM objects o, json_tree(record)
WHERE type NOT IN ('OBJECT', 'NULL') AND fullkey NOT LIKE '%[%' GROUP BY feed, fullkey
"""


def etl_run(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Process raw files through bronze, silver and gold, and return the time-to-hire table."""
    return etl.run_etl(open_lake(spark, base), _open_archive(spark, data_dir))


ETL_RUN_SQL = f"""{WITH_RAW},
applied AS (
    SELECT fields[1] AS application_id, fields[2] AS job_id, fields[3] AS candidate_id,
        {date_sql("fields[4]")} AS apply_date
    FROM csv_lines WHERE feed = 'applications'),
hired AS (
    SELECT record ->> 'application_id' AS application_id,
        min({date_sql("(record ->> 'event_timestamp')")}) AS hire_date
    FROM event_lines WHERE (record ->> 'new_status') = 'Hired' GROUP BY 1)
SELECT *, (hire_date - apply_date)::INTEGER AS time_to_hire_days
FROM applied LEFT JOIN hired USING (application_id)
"""

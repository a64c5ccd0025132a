"""Shared helpers for the queries and their reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.operators import time_to_hire
from hirelake.sources.lake import Extract, Lake
from hirelake.sources.scratch import new_scratch_path


def open_lake(spark: SparkSession, base: str | None) -> Lake:
    """Return the lake at ``base``, or a new one in the shared scratch directory."""
    return Lake(spark, base or new_scratch_path(spark, "lake"))


def applications_with_time_to_hire(data: Extract) -> DataFrame:
    """Return every application with its hire date and days to hire."""
    hires = time_to_hire.hire_dates(data.workflow_events)
    return time_to_hire.per_application(data.applications, hires)


def date_sql(
    column: str, number: str = r"\d\d?", month: str = "[A-Za-z]+", whole: bool = False
) -> str:
    """Build a DuckDB expression that parses a string column as a date, leniently by default."""
    date_regex = (
        rf"\d{{4}}-{number}-{number}|{number}/{number}/\d{{4}}|{number}-{month}-\d{{4}}"
    )
    pattern = f"^({date_regex})$" if whole else f"^ *({date_regex})(?:[T ]|$)"
    formats = "['%Y-%m-%d', '%m/%d/%Y', '%d-%b-%Y', '%d-%B-%Y']"
    return f"try_strptime(regexp_extract({column}, '{pattern}', 1), {formats})::DATE"


def merged_sql(target: str, updates: str, key: str) -> str:
    """Build SQL for the upserted table, including each row's ``batch_no`` and ``update_id``."""
    return f"""
    WITH winners AS (
        SELECT * FROM {updates} QUALIFY {key} IS NULL
            OR row_number() OVER (PARTITION BY {key} ORDER BY batch_no DESC, update_id DESC) = 1)
    SELECT *, NULL::INTEGER AS batch_no, NULL::BIGINT AS update_id
    FROM {target} ANTI JOIN winners USING ({key})
    UNION ALL BY NAME SELECT w.* FROM winners w LEFT JOIN {target} t ON t.{key} = w.{key}"""


# Shared CTEs that open a WITH clause: tables with parsed dates, and days to hire per application.
WITH_CLEAN = f"""
WITH clean_jobs AS (SELECT * REPLACE ({date_sql("posted_date")} AS posted_date) FROM jobs),
clean_applications AS (
    SELECT * REPLACE ({date_sql("apply_date")} AS apply_date) FROM applications),
clean_events AS (SELECT *, {date_sql("event_timestamp")} AS event_date FROM workflow_events),
first_hires AS (
    SELECT application_id, min(event_date) AS hire_date
    FROM clean_events WHERE new_status = 'Hired' GROUP BY application_id),
timed AS (
    SELECT *, (hire_date - apply_date)::INTEGER AS time_to_hire_days
    FROM clean_applications LEFT JOIN first_hires USING (application_id))"""

AS_OF_DAY = "(SELECT max(received_at)::DATE FROM workflow_events)"

# Shared CTEs that open a WITH clause: raw files parsed into lines, CSV fields and JSON objects.
WITH_RAW = r"""
WITH all_lines AS (
    SELECT file_id, feed, unnest(parts) AS line, generate_subscripts(parts, 1)::INTEGER AS line_no
    FROM (SELECT file_id, feed, regexp_split_to_array(content, '\r?\n') AS parts
          FROM raw_files WHERE feed <> 'candidates')),
csv_lines AS (
    SELECT *, CASE feed WHEN 'education' THEN 4 ELSE 5 END AS width,
        [nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
         FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM all_lines
    WHERE feed IN ('jobs', 'education', 'applications') AND line_no > 1 AND trim(line) <> ''),
event_lines AS (
    SELECT *, CASE WHEN json_valid(line) AND ltrim(line) LIKE '{%' THEN line END AS record
    FROM all_lines WHERE feed = 'workflow_events' AND trim(line) <> ''),
candidate_arrays AS (
    SELECT file_id, feed, content, json_extract(
        CASE WHEN json_valid(content) AND regexp_matches(content, '^\s*\[') THEN content END,
        '$[*]') AS items
    FROM raw_files WHERE feed = 'candidates'),
candidate_records AS (
    SELECT file_id, feed, content, unnest(
        CASE WHEN len([i FOR i IN items IF json_type(i) <> 'OBJECT']) = 0 THEN items
        ELSE [NULL::JSON] END) AS record
    FROM candidate_arrays)"""

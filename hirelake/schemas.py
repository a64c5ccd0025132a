"""Schemas and status constants for the recruiting data.

IDs, dates and statuses arrive as strings. Any of them may be null, duplicated or unknown.
"""

from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Status comparisons are case- and whitespace-sensitive: "hired" and "Hired " do not match "Hired".
OPEN = "Open"
HIRED = "Hired"
TERMINAL_STATUSES = (HIRED, "Rejected", "Withdrawn")


def text_fields(*names: str) -> list[StructField]:
    """Return nullable string fields with the given names."""
    return [StructField(name, StringType()) for name in names]


JOBS = StructType(text_fields("job_id", "title", "department", "posted_date", "status"))

_AREA = StructType(text_fields("province", "country"))
_ADDRESS = StructType([*text_fields("city"), StructField("area", _AREA)])
CANDIDATES = StructType(
    [
        *text_fields("candidate_id", "first_name", "last_name", "email", "phone"),
        StructField("skills", ArrayType(StringType())),
        StructField("address", _ADDRESS),
    ]
)

EDUCATION = StructType(
    text_fields("candidate_id", "degree", "institution", "graduation_year")
)

APPLICATIONS = StructType(
    text_fields("application_id", "job_id", "candidate_id", "apply_date", "channel")
)

STATUS_CHANGES = StructType(
    text_fields("application_id", "old_status", "new_status", "event_timestamp")
)
WORKFLOW_EVENTS = StructType(
    [*STATUS_CHANGES, StructField("received_at", TimestampNTZType())]
)

_UPDATE_ORDER = [
    StructField("update_id", LongType()),
    StructField("batch_no", IntegerType()),
]
APPLICATION_UPDATES = StructType([*_UPDATE_ORDER, *APPLICATIONS])
JOB_UPDATES = StructType([*_UPDATE_ORDER, *JOBS])

RAW_FILES = StructType(
    [
        StructField("file_id", LongType()),
        StructField("feed", StringType()),
        StructField("received_at", TimestampNTZType()),
        StructField("content", StringType()),
    ]
)

VOLUME_HISTORY = StructType([StructField("row_count", LongType())])

TABLES = {
    "jobs": JOBS,
    "candidates": CANDIDATES,
    "education": EDUCATION,
    "applications": APPLICATIONS,
    "workflow_events": WORKFLOW_EVENTS,
    "application_updates": APPLICATION_UPDATES,
    "job_updates": JOB_UPDATES,
    "raw_files": RAW_FILES,
    "volume_history": VOLUME_HISTORY,
}

BUSINESS_TABLES = ("jobs", "candidates", "education", "applications", "workflow_events")

# The date part of ``received_at``, added at ingestion. Parquet predicate pushdown works on dates,
# but not on TIMESTAMP_NTZ columns.
RECEIVED_DATE = "received_date"

# The column that holds unparsed date strings in each table.
DATE_COLUMNS = {
    "jobs": "posted_date",
    "applications": "apply_date",
    "workflow_events": "event_timestamp",
}

"""Queries for upserts, change history and table clustering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, year

from hirelake.operators import history, star
from hirelake.operators.skew import hot_key_sizes, salted_join
from hirelake.plans import clustering, merge
from hirelake.plans.changes import apply_changes
from hirelake.plans.transform import TIME_TO_HIRE, run_transform
from hirelake.queries.common import WITH_CLEAN, date_sql, merged_sql, open_lake
from hirelake.sources.lake import Extract

_APPLICATION_KEY = ["application_id"]


def applications_upsert(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Upsert the latest update for each application into the target table."""
    data = Extract(spark, data_dir)
    silver = open_lake(spark, base).silver
    table = merge.seed_table(
        silver.table("merged_applications"), data.applications, _APPLICATION_KEY
    )
    merge.merge(
        table, data.application_updates, _APPLICATION_KEY, order=merge.UPDATE_ORDER
    )
    return table.read()


APPLICATIONS_UPSERT_SQL = f"""
SELECT * EXCLUDE (batch_no, update_id)
FROM ({merged_sql("applications", "application_updates", "application_id")})
"""


def lake_apply_changes(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Build silver and gold, merge in the updates, and return time to hire with departments."""
    data = Extract(spark, data_dir)
    lake = open_lake(spark, base)
    run_transform(lake, data)
    apply_changes(lake, data.application_updates, data.job_updates)
    application_metrics = lake.gold.read(TIME_TO_HIRE)
    jobs = lake.gold.read("dim_job").select("job_id", "department")
    hot_keys = [
        hot_key_sizes(df, ["job_id"])["job_id"] for df in (application_metrics, jobs)
    ]
    id_cols = ["application_id", "job_id", "candidate_id"]
    return salted_join(application_metrics, jobs, "job_id", *hot_keys, "left").select(
        *id_cols, "department", "apply_date", "hire_date", "time_to_hire_days"
    )


LAKE_APPLY_CHANGES_SQL = f"""{WITH_CLEAN},
merged_applications AS (
    SELECT * REPLACE ({date_sql("apply_date")} AS apply_date)
    FROM ({merged_sql("applications", "application_updates", "application_id")}))
SELECT application_id, job_id, candidate_id, department, apply_date, hire_date,
    (hire_date - apply_date)::INTEGER AS time_to_hire_days
FROM merged_applications LEFT JOIN first_hires USING (application_id)
LEFT JOIN ({merged_sql("jobs", "job_updates", "job_id")}) USING (job_id)
"""


def applications_as_of_version(
    spark: SparkSession, data_dir: str, base: str | None = None, version: int = 3
) -> DataFrame:
    """Merge all update batches, then read the table as of batch ``version``."""
    data = Extract(spark, data_dir)
    silver = open_lake(spark, base).silver
    initial_df = data.applications.withColumn(merge.BATCH, lit(None).cast("int"))
    table = merge.seed_table(
        silver.table("tracked_applications"), initial_df, _APPLICATION_KEY
    )
    history_table = silver.table("tracked_applications_history")
    merge.merge_batches(
        table, data.application_updates, _APPLICATION_KEY, ["update_id"], history_table
    )
    return merge.read_after_batch(table, history_table, version)


_FIRST_THREE_BATCHES = "(FROM application_updates WHERE batch_no <= 3)"

APPLICATIONS_AS_OF_VERSION_SQL = f"""
SELECT * EXCLUDE (batch_no, update_id)
FROM ({merged_sql("applications", _FIRST_THREE_BATCHES, "application_id")})
"""


def jobs_upsert_strict(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Merge job update batches in order, rejecting any batch with duplicate keys.

    Rejected batches and their duplicate keys go to the quality table ``refused_job_batches``.
    """
    data = Extract(spark, data_dir)
    lake = open_lake(spark, base)
    table = merge.seed_table(lake.silver.table("merged_jobs"), data.jobs, ["job_id"])
    rejected = merge.merge_batches_strictly(table, data.job_updates, ["job_id"])
    lake.quality.store("refused_job_batches", rejected)
    return table.read()


_ACCEPTED_BATCHES = """(
    FROM job_updates WHERE batch_no IN (
        SELECT batch_no FROM job_updates GROUP BY 1
        HAVING count(job_id) = count(DISTINCT job_id)))"""

JOBS_UPSERT_STRICT_SQL = f"""
SELECT * EXCLUDE (batch_no, update_id) FROM ({merged_sql("jobs", _ACCEPTED_BATCHES, "job_id")})
"""


def status_upsert_composite(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Upsert the latest received event per application and status, one quarter at a time."""
    events = Extract(spark, data_dir).workflow_events
    table = open_lake(spark, base).silver.table("last_status_events")
    quarter = year("received_at") * 10 + F.quarter("received_at")
    keys = ["application_id", "new_status"]
    order = ["event_timestamp", "old_status"]
    merge.merge_deliveries(table, events, keys, order, period=quarter)
    return table.read() if table.exists() else events


STATUS_UPSERT_COMPOSITE_SQL = """
SELECT * FROM workflow_events
QUALIFY application_id IS NULL OR new_status IS NULL OR row_number() OVER (
    PARTITION BY application_id, new_status
    ORDER BY received_at DESC, event_timestamp DESC NULLS LAST, old_status DESC NULLS LAST) = 1
"""


def applications_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit log of the applications and columns that each batch actually changed."""
    data = Extract(spark, data_dir)
    return history.build_change_log(
        data.applications, data.application_updates, "application_id"
    )


APPLICATIONS_VERSION_DIFF_SQL = """
WITH states AS (
    SELECT *, dense_rank() OVER (PARTITION BY application_id ORDER BY batch_no) AS state_no
    FROM application_updates WHERE application_id IS NOT NULL
    QUALIFY update_id = max(update_id) OVER (PARTITION BY application_id, batch_no)),
compared AS (
    SELECT s.batch_no, s.application_id, count(p.state_no) = 0 AS is_new, concat_ws(',',
        if(bool_or(s.job_id IS DISTINCT FROM p.job_id), 'job_id', NULL),
        if(bool_or(s.candidate_id IS DISTINCT FROM p.candidate_id), 'candidate_id', NULL),
        if(bool_or(s.apply_date IS DISTINCT FROM p.apply_date), 'apply_date', NULL),
        if(bool_or(s.channel IS DISTINCT FROM p.channel), 'channel', NULL)) AS differing
    FROM states s
    LEFT JOIN (FROM states UNION ALL BY NAME SELECT *, 0 AS state_no FROM applications) p
        ON p.application_id = s.application_id AND p.state_no = s.state_no - 1
    GROUP BY 1, 2)
SELECT batch_no, application_id, if(is_new, 'insert', 'update') AS change_type,
    if(is_new, NULL, differing) AS changed_columns
FROM compared WHERE is_new OR differing <> ''
"""


def job_history(
    spark: SparkSession, data_dir: str, base: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 dimension tracking each job's title, department and status."""
    data = Extract(spark, data_dir)
    tracked_cols = ["title", "department", "status"]
    versions = history.build_scd_type2(
        data.jobs, data.job_updates, "job_id", tracked_cols
    )
    return open_lake(spark, base).gold.store("dim_job_history", versions)


JOB_HISTORY_SQL = """
WITH states AS (
    (SELECT DISTINCT ON (job_id) job_id, 0 AS batch_no, title, department, status FROM jobs
     ORDER BY job_id, title NULLS FIRST, department NULLS FIRST, status NULLS FIRST)
    UNION ALL
    (SELECT DISTINCT ON (job_id, batch_no) job_id, batch_no, title, department, status
     FROM job_updates ORDER BY job_id, batch_no, update_id DESC)),
starts AS (
    SELECT * FROM states WHERE job_id IS NOT NULL
    QUALIFY [title, department, status] IS DISTINCT FROM
        lag([title, department, status]) OVER (PARTITION BY job_id ORDER BY batch_no))
SELECT job_id, (row_number() OVER w)::INTEGER AS version_no, title, department, status,
    batch_no AS valid_from_batch, lead(batch_no) OVER w AS valid_to_batch,
    lead(batch_no) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY job_id ORDER BY batch_no)
"""


def applications_multi_key_clustering(
    spark: SparkSession, data_dir: str, base: str | None = None, least_slices: int = 2
) -> DataFrame:
    """Write the application facts clustered so a lookup by any of their three ids scans few files.

    Returns the worst-case number of files scanned by a lookup on each id column.
    """
    keys = ["application_id", "job_id", "candidate_id"]
    gold = open_lake(spark, base).gold
    facts = star.fact_applications(Extract(spark, data_dir).applications)
    name = "fact_applications_clustered"
    clustered = clustering.store_clustered(
        gold, name, facts, keys, least_slices=least_slices
    )
    return clustering.estimate_lookup_costs(clustered, keys)

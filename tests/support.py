"""Helpers for building test DataFrames and comparing results regardless of row order."""

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from hirelake.sources.literals import create_local_df

# Lower Spark's size thresholds so that small test inputs are planned like large tables.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}


def create_df(spark: SparkSession, schema: StructType | str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from tuples, padding missing trailing values with nulls."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    padded_rows = [(*row, *[None] * (len(schema) - len(row))) for row in rows]
    return create_local_df(spark, padded_rows, schema.toDDL())


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Return a Counter of row tuples, with floats rounded to ten significant digits."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow().to_pylist()
    return Counter(map(_normalize_value, rows))


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)[:5]
    missing = list(expected - actual)[:5]
    assert not unexpected and not missing, f"surplus: {unexpected}\nmissing: {missing}"


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows produced by the largest task in the final stage."""
    partition_sizes = Counter(
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema whose tasks fail when it is evaluated."""
    return df.where(assert_true(spark_partition_id() < 0, "made-up failure").isNull())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, or the final adaptive plan if the DataFrame has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_executed_plans(spark: SparkSession) -> Iterator[str]:
    """Yield the physical plan of every action and write executed in the session."""
    executions = (
        spark._jsparkSession.sharedState().statusStore().executionsList().iterator()
    )
    while executions.hasNext():
        yield executions.next().physicalPlanDescription()


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of each stage run in the block."""
    sc = spark.sparkContext
    job_group_id = uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    tracked_stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    stages += map(sc._jsc.sc().statusStore().lastStageAttempt, tracked_stage_ids)


def count_shuffled_rows(stages: Iterable) -> int:
    return sum(stage.shuffleWriteRecords() for stage in stages)


def count_scanned_rows(filtered_df: DataFrame) -> int:
    """Run a filtered table query and return the number of rows read by its file scan."""
    filtered_df.collect()
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = f"{path}/*.parquet" if path.is_dir() else str(path)
        connection.read_parquet(file_pattern).create_view(path.stem)
    return connection


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: Path) -> None:
    """Assert that column names, types and rows match DuckDB's result for `sql` over `data_dir`."""
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema, True).simpleString()
    )
    assert_rows_equal(actual, expected.to_pylist())


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

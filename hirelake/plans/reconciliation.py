"""Reconcile silver and gold tables against their bronze sources.

This detects stale or partially written tables that row counts alone may miss. Tables are compared
by checksum, so each is scanned once and no data rows are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, inline, lit, struct, xxhash64

from hirelake.functions.columns import column
from hirelake.operators.cleaning import clean_dates
from hirelake.operators.frames import union_all
from hirelake.plans.transform import TIME_TO_HIRE
from hirelake.schemas import DATE_COLUMNS
from hirelake.sources.lake import Lake, TableSource

# For each bronze table, the downstream tables whose rows map one-to-one to it.
DERIVED_TABLES = {
    "jobs": ("silver.jobs", "gold.dim_job"),
    "candidates": ("gold.dim_candidate",),
    "applications": (
        "silver.applications",
        "gold.fact_applications",
        f"gold.{TIME_TO_HIRE}",
    ),
    "workflow_events": ("silver.workflow_events", "gold.fact_workflow_events"),
}


def run_reconciliation(lake: Lake, bronze: TableSource | None = None) -> DataFrame:
    """Return each derived table's row count, its source's row count, and whether the data matches.

    Shared columns are compared after cleaning the source dates. ``bronze`` defaults to the lake's
    bronze layer.
    """
    bronze = bronze or lake.bronze
    digests = []
    for source_name, target_names in DERIVED_TABLES.items():
        source, expected = bronze.read(source_name), []
        if source_name in DATE_COLUMNS:
            source = clean_dates(source, DATE_COLUMNS[source_name])
        for target_name in target_names:
            layer, table = target_name.split(".")
            target, label = lake.layer(layer).read(table), lit(target_name).alias(
                "table_name"
            )
            digest = _count_and_checksum(
                [name for name in target.columns if name in source.columns]
            )
            digests.append(target.agg(label, digest.alias("found")))
            expected.append(struct(label, digest.alias("expected")))
        digests.append(
            source.agg(array(*expected).alias("copies")).select(inline("copies"))
        )
    return (
        union_all(digests)
        .groupBy("table_name")
        .agg(
            F.max("found.rows").alias("row_count"),
            F.max("expected.rows").alias("source_rows"),
            (F.max("found") == F.max("expected")).alias("matches"),
        )
    )


def _count_and_checksum(column_names: Sequence[str]) -> Column:
    """Return a struct of the row count and an order-independent checksum of the given columns."""
    columns = [column(name) for name in column_names]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*columns, *(col.isNull() for col in columns))
    return struct(
        count("*").alias("rows"), F.sum(row_hash.cast("decimal(28,0)")).alias("sum")
    )

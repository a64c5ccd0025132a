"""Flatten the five business tables for SQL clients and build the standard report."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from hirelake.functions.dates import DateStyle, column_as_date
from hirelake.operators import demand
from hirelake.operators.cleaning import flatten
from hirelake.operators.frames import row_counts, union_with_label
from hirelake.schemas import BUSINESS_TABLES, DATE_COLUMNS
from hirelake.sources.lake import Lake, Layer, TableSource


def run_reporting(lake: Lake, bronze: TableSource | None = None) -> DataFrame:
    """Fully reload the reporting tables and return a report of (section, item, total) rows.

    The tables have no nested columns. Dates are yyyy-MM-dd strings, or null unless the entire
    source string is a valid date. ``bronze`` defaults to the lake's bronze layer.
    """
    bronze = bronze or lake.bronze
    tables = lake.reporting.store_all(
        {name: _flat_table(bronze, name) for name in BUSINESS_TABLES}
    )
    jobs = tables["jobs"]
    applications = tables["applications"]
    with_dates = {
        name: tables[name].dropna(subset=[date_col])
        for name, date_col in DATE_COLUMNS.items()
    }
    frequent_applicants = demand.frequent_applicants(applications, tables["candidates"])
    sections = {
        "rows": row_counts(tables),
        "dated": row_counts(with_dates),
        "open_jobs": demand.open_jobs_count(jobs).select(
            lit(None).cast("string"), "open_jobs"
        ),
        "top_departments": demand.top_departments(applications, jobs),
        "frequent_applicants": frequent_applicants.select("candidate_id", "apps"),
    }
    return union_with_label(
        {name: df.toDF("item", "total") for name, df in sections.items()}, "section"
    )


def _flat_table(bronze: TableSource, name: str) -> DataFrame:
    df = flatten(bronze.read(name))
    if date_col := DATE_COLUMNS.get(name):
        return df.withColumn(
            date_col, column_as_date(df, date_col, DateStyle.UNPADDED).cast("string")
        )
    return df


def register_views(layer: Layer) -> None:
    """Register each table in a layer as a temporary view of the same name for ``spark.sql``."""
    for name in layer.table_names():
        layer.read(name).createOrReplaceTempView(f"`{name}`")

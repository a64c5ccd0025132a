"""Transform bronze data into the silver tables and the gold star schema."""

from pyspark.sql import DataFrame

from hirelake.operators import star, time_to_hire
from hirelake.operators.cleaning import clean_dates
from hirelake.schemas import DATE_COLUMNS
from hirelake.sources.lake import Lake, TableSource

TIME_TO_HIRE = "metric_time_to_hire"


def run_transform(lake: Lake, bronze: TableSource | None = None) -> DataFrame:
    """Overwrite the silver and gold tables, and return the per-application time-to-hire table.

    Gold is built from the materialized silver tables, so each date is parsed once. ``bronze``
    defaults to the lake's bronze layer.
    """
    bronze = bronze or lake.bronze
    cleaned = {
        name: clean_dates(bronze.read(name), date_col)
        for name, date_col in DATE_COLUMNS.items()
    }
    silver = lake.silver.store_all(cleaned, lake.partitions)
    applications = star.fact_applications(silver["applications"])
    events = star.fact_workflow_events(silver["workflow_events"])
    gold = {
        TIME_TO_HIRE: time_to_hire.per_application(
            applications, time_to_hire.hire_dates(events)
        ),
        "dim_job": star.dim_job(silver["jobs"]),
        "dim_candidate": star.dim_candidate(bronze.read("candidates")),
        "dim_date": star.dim_date(applications, events),
        "fact_applications": applications,
        "fact_workflow_events": events,
    }
    return lake.gold.store_all(gold)[TIME_TO_HIRE]

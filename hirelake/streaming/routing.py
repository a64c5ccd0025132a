"""Route streaming events by arrival delay, so late and undated events are retained and visible."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, when

from hirelake.operators.frames import count_by, union_with_label
from hirelake.plans.event_log import EVENT_DATE, with_event_date
from hirelake.sources.lake import Lake
from hirelake.streaming.runner import Job, create_append_writer

ROUTE_TABLES = {
    "on_time": "events_on_time",
    "late": "events_late",
    "undated": "events_undated",
}


def route_events(lake: Lake, events: DataFrame, grace_days: int = 7) -> Job:
    """Append each event exactly once to the on-time, late or undated table.

    An event is late if it was received more than ``grace_days`` after its event date. This depends
    only on the row itself, unlike a watermark, which depends on previously processed rows.
    """
    lag_days = datediff(col("received_at").cast("date"), EVENT_DATE)
    route = (
        when(col(EVENT_DATE).isNull(), "undated")
        .when(lag_days > grace_days, "late")
        .otherwise("on_time")
    )
    return [
        create_append_writer(
            lake.bronze.table(table), with_event_date(events).filter(route == name)
        )
        for name, table in ROUTE_TABLES.items()
    ]


def count_events_by_route(lake: Lake) -> DataFrame:
    """Count stored events by route and received date."""
    received_date = col("received_at").cast("date").alias("received_date")
    dfs_by_route = {
        name: lake.bronze.read(table) for name, table in ROUTE_TABLES.items()
    }
    return count_by(
        union_with_label(dfs_by_route, "route").select("route", received_date),
        "route",
        "received_date",
    )

"""The event log table, partitioned by event date."""

from pyspark.sql import DataFrame

from hirelake.functions.dates import with_date
from hirelake.sources.table import Table

EVENT_LOG = "event_log"
EVENT_DATE = "event_date"


def with_event_date(events: DataFrame) -> DataFrame:
    """Add the ``event_date`` partition column, null where the date cannot be parsed."""
    if (EVENT_DATE, "date") in events.dtypes:
        return events
    return with_date(events, "event_timestamp", EVENT_DATE)


def add_delivery(table: Table, events: DataFrame, delivery_name: str) -> bool:
    """Append a delivery's events to their date partitions, unless it has already been loaded.

    Events have no id and duplicates can be legitimate, so retries are detected by delivery name
    rather than row content. Existing rows are never read and existing files never modified, even
    for late-arriving events. Returns whether the delivery was new.
    """
    loaded_deliveries = table.notes().get("deliveries", [])
    if delivery_name in loaded_deliveries:
        return False
    table.append(
        with_event_date(events),
        EVENT_DATE,
        {"deliveries": [*loaded_deliveries, delivery_name]},
    )
    return True

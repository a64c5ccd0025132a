"""Helpers for daily time series.

The size of a daily series is bounded by its date range regardless of input volume, so it is safe
to run a window over the entire series.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, explode, lead, sequence, when


def as_of_day(events: DataFrame) -> Column:
    """Return the latest ``received_at`` date as a scalar subquery."""
    return events.agg(F.max("received_at").cast("date")).scalar()


def fill_missing_days(
    counts: DataFrame, date_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Fill gaps between each group's first and last date, with measures set to 0 on added rows."""
    next_date = lead(date_col).over(Window.partitionBy(*group_cols).orderBy(date_col))
    date_ranges = counts.withColumn(
        "_last", coalesce(date_sub(next_date, 1), col(date_col))
    )
    days = date_ranges.withColumn("_day", explode(sequence(date_col, "_last")))
    is_original_row = col("_day") == col(date_col)
    measures = [
        name for name in counts.columns if name != date_col and name not in group_cols
    ]
    return days.select(
        *group_cols,
        col("_day").alias(date_col),
        *(
            when(is_original_row, col(name)).otherwise(0).alias(name)
            for name in measures
        ),
    )

"""Change logs and slowly changing dimensions built from numbered update batches.

Updates are first deduplicated to one per key and batch, so the size of a key's window partition is
bounded by the number of batches.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from hirelake.operators.skew import lookup_join


def _latest_state_per_batch(
    updates: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    return (
        updates.filter(col(key).isNotNull())
        .groupBy(key, "batch_no")
        .agg(max_by(struct(*tracked_cols), "update_id").alias("state"))
    )


def build_change_log(base: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Return one insert or update row per batch and changed key, listing any updated columns.

    If the base has duplicate rows for a key, a column counts as changed if it differs from any.
    """
    tracked_cols = [name for name in base.columns if name != key]
    states = _latest_state_per_batch(updates, key, tracked_cols).withColumn(
        "before", lag("state").over(Window.partitionBy(key).orderBy("batch_no"))
    )
    matched_base = lookup_join(base, updates.select(key).distinct(), key, "semi")
    # A value equals all of a key's base values if it equals both their min and max. Wrapping values
    # in a struct makes nulls sort and compare like any other value.
    base_ranges = matched_base.groupBy(key).agg(
        struct(*(F.min(struct(name)).alias(name) for name in tracked_cols)).alias(
            "least"
        ),
        struct(*(F.max(struct(name)).alias(name) for name in tracked_cols)).alias(
            "greatest"
        ),
    )
    is_first_update = col("before").isNull()

    def name_if_changed(name: str) -> Column:
        equals = col("state")[name].eqNullSafe
        matches_base = equals(col("least")[name][name]) & equals(
            col("greatest")[name][name]
        )
        is_unchanged = when(is_first_update, matches_base).otherwise(
            equals(col("before")[name])
        )
        return when(~is_unchanged, name)

    is_insert = is_first_update & col("least").isNull()
    changed_cols = concat_ws(",", *map(name_if_changed, tracked_cols))
    return (
        states.join(base_ranges, key, "left")
        .select(
            "batch_no",
            key,
            when(is_insert, "insert").otherwise("update").alias("change_type"),
            when(~is_insert, changed_cols).alias("changed_columns"),
        )
        .filter(~col("changed_columns").eqNullSafe(""))
    )


def build_scd_type2(
    base: DataFrame, updates: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 dimension with one row per key and version, and its valid batch range.

    The base is batch 0. Duplicate base keys are resolved by keeping the row that sorts first.
    """
    initial_states = (
        base.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(
            lit(None).cast("int").alias("batch_no"),
            F.min(struct(*tracked_cols)).alias("state"),
        )
    )
    version_window = Window.partitionBy(key).orderBy(col("batch_no").asc_nulls_first())
    valid_to = lead("batch_no").over(version_window)
    return (
        initial_states.unionByName(_latest_state_per_batch(updates, key, tracked_cols))
        .withColumn("before", lag("state").over(version_window))
        .filter(~col("state").eqNullSafe(col("before")))
        .select(
            key,
            row_number().over(version_window).alias("version_no"),
            "state.*",
            coalesce("batch_no", lit(0)).alias("valid_from_batch"),
            valid_to.alias("valid_to_batch"),
            valid_to.isNull().alias("is_current"),
        )
    )

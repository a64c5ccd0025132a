"""Upserts and deduplication by key. As in SQL MERGE, a key containing a null never matches."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    first,
    isnull,
    struct,
    when,
    xxhash64,
)

from hirelake.functions.columns import all_not_null, column
from hirelake.operators.skew import lookup_join

ReplaceIf = Callable[[Column, Column], Column]

MAX_BROADCAST_ROWS = 4_000_000


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, plus all rows with a null in their key.

    Ties in ``order_by`` are broken by the remaining columns, so the result is deterministic.
    """
    value_columns = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    has_key = all_not_null(keys)
    latest = (
        df.filter(has_key)
        .groupBy(*map(column, keys))
        .agg(F.max(struct(*map(column, value_columns))).alias("_latest"))
        .select(*map(column, keys), "_latest.*")
    )
    return df.filter(~has_key).unionByName(latest)


def find_non_null_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count``, ignoring keys that contain a null."""
    return (
        df.filter(all_not_null(keys))
        .groupBy(*map(column, keys))
        .agg(count("*").alias("row_count"))
        .filter(col("row_count") > 1)
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    replace_if: ReplaceIf | None = None,
) -> DataFrame:
    """Update all columns of target rows that match a source key, and insert unmatched source rows.

    Source keys must be unique. The target may contain duplicate keys, and all such rows are kept.
    If given, ``replace_if(target_row, source_row)`` receives both rows as structs, and a matched
    row is updated only where the condition is true.
    """
    key_columns = [column(key) for key in keys]
    row_struct = struct(*map(column, target.columns))
    source_row = col("_incoming")
    should_replace = source_row.isNotNull()
    if replace_if:
        should_replace &= replace_if(row_struct, source_row)
    updated_target = (
        lookup_join(
            target,
            source.select(*key_columns, row_struct.alias("_incoming")),
            keys,
            "left",
        )
        .select(when(should_replace, source_row).otherwise(row_struct).alias("_row"))
        .select("_row.*")
    )
    return updated_target.unionByName(
        _find_unmatched_rows(source.select(*map(column, target.columns)), target, keys)
    )


def _find_unmatched_rows(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Find the source rows to insert by unioning both sides and grouping by key.

    A full outer join would also find them, but Spark cannot split skewed keys in that join type.
    """
    key_columns = [column(key) for key in keys]
    has_key = all_not_null(keys)
    source_rows = source.filter(has_key).select(*key_columns, struct("*").alias("_row"))
    return (
        source_rows.unionByName(
            target.filter(has_key).select(*key_columns), allowMissingColumns=True
        )
        .groupBy(*key_columns)
        .agg(
            first("_row", True).alias("_row"),
            bool_or(isnull("_row")).alias("_is_stored"),
        )
        .filter(~col("_is_stored"))
        .select("_row.*")
        .union(source.filter(~has_key))
    )


def prefilter_by_key_hash(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return the target rows whose key hash appears in the batch, treating nulls as equal.

    The result includes every match, plus rare hash collisions. A hash takes eight bytes regardless
    of key width, so even a batch of millions of rows can be broadcast and the target is scanned
    without a shuffle. Batches above ``max_broadcast_rows`` fall back to a shuffle join.
    """
    key_hash = xxhash64(*map(column, keys))
    batch_hashes = batch.select(key_hash.alias("_hash"))
    batch_hashes = (
        broadcast(batch_hashes)
        if batch.count() <= max_broadcast_rows
        else batch_hashes.distinct()
    )
    return lookup_join(
        target.withColumn("_hash", key_hash), batch_hashes, "_hash", "semi"
    ).drop("_hash")

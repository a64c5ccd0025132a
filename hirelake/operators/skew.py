"""Hot key detection and skew-resistant joins."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from hirelake.functions.columns import all_not_null, column, hash_bucket
from hirelake.sources.scratch import materialize

HOT_KEY_SHARE = 0.01
BROADCAST_ROW_THRESHOLD = 100_000

# A frequent-items sketch with m counters has an error below 4 / m of the total row count. Setting
# m to this factor divided by the hot key share keeps the error below an eighth of that share.
_COUNTERS_PER_HOT_KEY = 32
# Per-task sketches are first merged into this many buckets, so no single task merges them all.
_MERGE_BUCKETS = 1000


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup table with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if the join has its own shuffles.
    It cannot when the join shares its partitioning with an upstream or downstream aggregation, as
    lookups usually do. Joining on ``least(key, key)``, a different expression with the same value,
    prevents both cases. Consecutive lookups on the same key would still share a shuffle, so join
    their lookup tables first.

    Spark can still broadcast a small lookup table, but never ``rows``, which would leave an entire
    hot key to the task holding its matching lookup row. For that reason, an inner lookup is
    implemented as a filtered left join.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    join_keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_partner_{index}" for index, key in enumerate(join_keys)}
    if how in ("inner", "semi"):
        rows = rows.filter(all_not_null(join_keys))
    condition = reduce(
        and_,
        (
            _mask_key_partitioning(key) == _mask_key_partitioning(key_aliases[key])
            for key in join_keys
        ),
    )
    lookup_df = lookup_df.filter(all_not_null(join_keys)).withColumnsRenamed(
        key_aliases
    )
    if how == "inner":
        return (
            rows.join(lookup_df, condition, "left")
            .filter(condition)
            .drop(*key_aliases.values())
        )
    return rows.join(lookup_df, condition, how).drop(*key_aliases.values())


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it is within the row threshold."""
    df = materialize(df)
    return broadcast(df) if df.count() <= BROADCAST_ROW_THRESHOLD else df


def _mask_key_partitioning(name: str) -> Column:
    key = column(name)
    return least(key, key)


def find_hot_keys(
    rows: DataFrame, names: Sequence[str], share: float = HOT_KEY_SHARE
) -> DataFrame:
    """Find high-frequency values in the given columns, treating null as a value.

    Finds every value with a frequency of at least ``share``, and none below half of that. Uses a
    single pass with a fixed-size sketch; no input rows are shuffled. All columns must have the
    same type. Returns ``column_name``, ``key_value`` and ``estimated_rows``.
    """
    top_k = lit(int(2 / share))
    num_counters = lit(int(_COUNTERS_PER_HOT_KEY / share))

    def build_sketch(name: str) -> Column:
        return call_function(
            "approx_top_k_accumulate", column(name), num_counters
        ).alias(name)

    def estimate_top_k(name: str) -> Column:
        merged_sketch = call_function(
            "approx_top_k_combine", column(name), num_counters
        )
        frequent_items = call_function("approx_top_k_estimate", merged_sketch, top_k)
        return struct(lit(name).alias("column_name"), frequent_items.alias("frequent"))

    # Group by a constant so that an empty input returns no rows instead of merging zero sketches.
    return (
        rows.withColumn("_merger", spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("_merger")
        .agg(count("*").alias("_rows"), *map(build_sketch, names))
        .groupBy(lit(True).alias("_any"))
        .agg(
            F.sum("_rows").alias("total"),
            array(*map(estimate_top_k, names)).alias("sketches"),
        )
        .select("total", inline("sketches"))
        .select(
            "total",
            "column_name",
            inline("frequent").alias("key_value", "estimated_rows"),
        )
        .filter(col("estimated_rows") >= col("total") * (0.75 * share))
        .drop("total")
    )


def hot_key_sizes(
    rows: DataFrame, names: Sequence[str], share: float = HOT_KEY_SHARE
) -> dict[str, dict[object, int]]:
    """Return estimated row counts for each column's non-null hot keys (at most 2 / ``share``)."""
    sizes = {name: {} for name in names}
    for name, value, estimate in find_hot_keys(rows, names, share).collect():
        if value is not None:
            sizes[name][value] = estimate
    return sizes


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    left_sizes: Mapping[object, int],
    right_sizes: Mapping[object, int],
    how: str = "inner",
    salts: int | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting hot keys from either side across ``salts`` tasks.

    ``left_sizes`` and ``right_sizes`` come from ``hot_key_sizes``. Each hot key is salted on the
    side where it has more rows and replicated once per salt on the other. Keys with fewer rows than
    salts are not salted, so replicated rows never outnumber the output rows. The result is the same
    as an unsalted join.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join cannot be a {how} join")
    salts = salts or left.sparkSession.sparkContext.defaultParallelism
    hot_keys = [
        key
        for sizes in (left_sizes, right_sizes)
        for key in sizes
        if sizes[key] >= salts
    ]
    left_hot_keys = [
        key for key in hot_keys if left_sizes.get(key, 0) >= right_sizes.get(key, 0)
    ]
    right_hot_keys = [key for key in hot_keys if key not in left_hot_keys]
    joined = lookup_join(
        _add_salt(left, on, left_hot_keys, right_hot_keys, salts),
        _add_salt(right, on, right_hot_keys, left_hot_keys, salts).withColumn(
            "_matched", lit(True)
        ),
        [on, "_salt"],
        how,
    )
    if right_hot_keys:
        # A replicated left row matches on at least one salt, so drop its unmatched replicas.
        is_unmatched_replica = (
            column(on).isin(right_hot_keys) & col("_matched").isNull()
        )
        joined = joined.filter(~coalesce(is_unmatched_replica, lit(False)))
    return joined.drop("_salt", "_matched")


def _add_salt(
    rows: DataFrame, on: str, salted_keys: list, replicated_keys: list, salts: int
) -> DataFrame:
    # Hashing the partition ID spreads out exact duplicates. Unlike a random salt, this does not
    # depend on row order, so a retried task assigns every row the same salt as before.
    salt = hash_bucket([*map(column, rows.columns), spark_partition_id()], salts)
    key = column(on)
    rows = rows.withColumn(
        "_salt", when(key.isNull() | key.isin(salted_keys), salt).otherwise(0)
    )
    if not replicated_keys:
        return rows
    last_salt = when(key.isin(replicated_keys), salts - 1).otherwise(col("_salt"))
    return rows.withColumn("_salt", explode(sequence("_salt", last_salt)))

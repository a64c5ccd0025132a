"""Cluster a table on multiple keys so that a lookup on any of them reads few files."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, inline, lit, struct, when

from hirelake.operators.tiling import with_tile
from hirelake.sources.lake import Layer

TILE = "tile"
ROWS_PER_TILE = 3_000_000
# Large enough for a Bloom filter on ``ROWS_PER_TILE`` distinct values.
_MAX_FILTER_BYTES = 4 * 1024**2


def store_clustered(
    layer: Layer,
    table_name: str,
    df: DataFrame,
    keys: Sequence[str],
    tile_rows: int = ROWS_PER_TILE,
    least_slices: int = 1,
) -> DataFrame:
    """Overwrite the table with ``df`` partitioned by ``tile``, and return the stored table.

    Each file covers a narrow range of every key, so Parquet statistics enable data skipping: with
    n tiles over k keys, a lookup reads about n^(1 - 1/k) tiles. Bloom filters then prune those
    that do not contain the value. ``least_slices`` sets the minimum number of slices per key, even
    if the table would fit into fewer tiles.
    """
    row_count = df.count()
    slices_per_key = max(least_slices, ceil((row_count / tile_rows) ** (1 / len(keys))))
    expected_ndv = row_count // slices_per_key ** len(keys) + 1
    bloom_options = {
        f"parquet.bloom.filter.expected.ndv#{key}": expected_ndv for key in keys
    }
    bloom_options["parquet.bloom.filter.max.bytes"] = _MAX_FILTER_BYTES
    return layer.store(
        table_name,
        with_tile(df, row_count, keys, slices_per_key, TILE),
        TILE,
        **bloom_options,
    )


def estimate_lookup_costs(table_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate the worst-case number of files read by a lookup on each key, from min/max ranges.

    ``table_df`` must be read directly from a table. The window processes only two rows per file.
    """
    endpoints = [
        struct(
            lit(key).alias("key_column"),
            agg_fn(key).alias("value"),
            lit(delta).alias("step"),
        )
        for key in keys
        for agg_fn, delta in [(F.min, 1), (F.max, -1)]
    ]
    bounds = (
        table_df.groupBy("_metadata.file_path")
        .agg(count("*").alias("rows"), array(*endpoints).alias("ends"))
        .select("rows", inline("ends"))
    )
    sweep_window = Window.partitionBy("key_column").orderBy("value", desc("step"))
    delta = when(col("value").isNotNull(), col("step")).otherwise(0)
    return (
        bounds.withColumn("open_ranges", F.sum(delta).over(sweep_window))
        .filter(col("step") == 1)
        .groupBy("key_column")
        .agg(
            F.sum("rows").alias("row_count"),
            count("*").alias("files"),
            F.max("open_ranges").alias("max_files_read"),
        )
    )

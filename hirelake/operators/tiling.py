"""Multi-dimensional clustering of rows into tiles that cover a narrow range of each key.

Rows are split at the quantiles of the first key, each slice is split at its own quantiles of the
next key, and so on (Leutenegger, Lopez and Edgington's sort-tile-recursive packing, 1997). This
serves the same purpose as Z-ordering, but unlike Z-curve ranges, tiles never overlap. They also
stay balanced in size when the keys are correlated.
"""

from collections.abc import Sequence
from math import ceil, log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    lit,
    ntile,
)

from hirelake.functions.columns import column
from hirelake.operators.skew import lookup_join
from hirelake.sources.scratch import materialize

_SAMPLE_ROWS_PER_SLICE = 200
# Larger slice counts are split over multiple steps to keep each tile's sample small.
_MAX_SLICES_PER_STEP = 64
_MAX_BROADCAST_BOUNDARIES = 1_000_000


class _TilingStep(NamedTuple):
    """The boundaries that split each existing tile into slices along one key."""

    key: str
    slices: int
    cuts: DataFrame


def with_tile(
    df: DataFrame, row_count: int, keys: Sequence[str], slices: int, name: str
) -> DataFrame:
    """Add a tile ID column, splitting each key into at least ``slices`` ranges. Nulls sort first.

    Sampling is used only to estimate quantiles. The sample size grows with the number of tiles.
    """
    steps_per_key = ceil(log(slices, _MAX_SLICES_PER_STEP))
    steps, num_tiles = [], 1
    for key in [*keys] * steps_per_key:
        slices_per_step = ceil(slices ** (1 / steps_per_key))
        num_tiles *= slices_per_step
        fraction = min(1.0, num_tiles * _SAMPLE_ROWS_PER_SLICE / max(row_count, 1))
        sample = _apply_tiling_steps(
            df.select(*map(column, keys)).sample(fraction, seed=0), steps, name
        )
        boundaries = materialize(
            _compute_slice_boundaries(sample, key, slices_per_step, name)
        )
        steps.append(
            _TilingStep(
                key,
                slices_per_step,
                (
                    broadcast(boundaries)
                    if num_tiles <= _MAX_BROADCAST_BOUNDARIES
                    else boundaries
                ),
            )
        )
    return _apply_tiling_steps(df, steps, name)


def _compute_slice_boundaries(
    sample: DataFrame, key: str, slices: int, name: str
) -> DataFrame:
    tile_window = Window.partitionBy(name).orderBy(column(key))
    return (
        sample.filter(column(key).isNotNull())
        .withColumn("_slice", ntile(slices).over(tile_window))
        .filter(col("_slice") > 1)
        .groupBy(name, "_slice")
        .agg(F.min(column(key)).alias("_cut"))
        .groupBy(name)
        .agg(collect_list("_cut").alias("_cuts"))
    )


def _apply_tiling_steps(
    df: DataFrame, steps: Sequence[_TilingStep], name: str
) -> DataFrame:
    df = df.withColumn(name, lit(0).cast("long"))
    for step_index, (key, slices, boundaries) in enumerate(steps):
        if step_index:
            df = lookup_join(df, boundaries, name, "left")
        else:
            # The first step has a single tile, so no join is needed.
            df = df.withColumn("_cuts", boundaries.select("_cuts").scalar())
        df = df.withColumn(name, col(name) * slices + _slice_index(key)).drop("_cuts")
    return df


def _slice_index(key: str) -> Column:
    return coalesce(
        array_size(F.filter("_cuts", lambda boundary: boundary <= column(key))), lit(0)
    )

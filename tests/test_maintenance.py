"""Tests for table backfills, compaction and clustering."""

from collections import Counter
from datetime import date
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from hirelake import schemas
from hirelake.operators.tiling import with_tile
from hirelake.plans.clustering import TILE, estimate_lookup_costs, store_clustered
from hirelake.plans.compaction import compact
from hirelake.plans.event_log import add_delivery
from hirelake.sources.files import Location
from tests.support import assert_rows_equal, to_multiset, create_df, count_scanned_rows


def create_fragmented_df(spark, num_rows, day_expr):
    select_exprs = ["string(xxhash64(id)) AS key", f"int({day_expr}) AS day", "id"]
    return spark.range(num_rows, numPartitions=6).selectExpr(*select_exprs)


def read_keys_by_file(table):
    """Return a (day, keys) tuple for each data file, with the keys in stored order."""
    metadata_df = table.read().select(
        "_metadata.file_path", "_metadata.row_index", "day", "key"
    )
    keys_by_file = {}
    for path, _, day, key in sorted(metadata_df.collect(), key=lambda row: row[:2]):
        keys_by_file.setdefault(path, (day, []))[1].append(key)
    return list(keys_by_file.values())


def test_add_delivery_is_idempotent_and_append_only(spark, table):
    def create_events_df(*days):
        return create_df(
            spark,
            schemas.WORKFLOW_EVENTS,
            *(("a", None, "Applied", day) for day in days),
        )

    assert add_delivery(table, create_events_df("2024-01-01", "2024-01-02"), "first")
    files_before = set(table.read().inputFiles())
    late_events_df = create_events_df("01/02/2024", "01/02/2024", "n/a")
    assert add_delivery(table, late_events_df, "second")
    assert not add_delivery(table, late_events_df, "second")
    assert files_before < set(table.read().inputFiles())
    expected = [(date(2024, 1, 1), 1), (date(2024, 1, 2), 3), (None, 1)]
    assert_rows_equal(table.read().groupBy("event_date").count(), expected)


def test_compaction_coalesces_small_partitions_and_splits_large_ones_by_range(
    spark, table
):
    df = create_fragmented_df(
        spark, 20_000, "CASE WHEN id % 100 = 0 THEN 1 WHEN id % 100 > 1 THEN 2 END"
    )
    table.replace(df, "day")
    compact(table, "key", target_bytes=150_000)
    assert_rows_equal(table.read(), df)
    files = read_keys_by_file(table)
    files_per_day = Counter(day for day, _ in files)
    assert files_per_day[1] == files_per_day[None] == 1 and 3 <= files_per_day[2] <= 5
    assert all(keys == sorted(keys) for _, keys in files)
    key_ranges = sorted(keys for day, keys in files if day == 2)
    assert all(lower[-1] <= upper[0] for lower, upper in pairwise(key_ranges))


def test_compaction_splits_hot_key_across_files(spark, table):
    table.replace(create_fragmented_df(spark, 30_000, 1).withColumn("key", lit("hot")))
    compact(table, "key", target_bytes=40_000)
    assert max(len(keys) for _, keys in read_keys_by_file(table)) < 15_000


def test_compaction_rewrites_only_changed_partitions(spark, table):
    table.replace(create_fragmented_df(spark, 60, "id % 2"), "day")
    compact(table, "key")
    compacted_files = set(table.read().inputFiles())
    assert compact(table, "key") == {}
    table.append(create_fragmented_df(spark, 6, 1), "day")
    compact(table, "key")
    (unchanged_file,) = compacted_files & set(table.read().inputFiles())
    assert "day=0" in unchanged_file
    assert sorted((day, len(keys)) for day, keys in read_keys_by_file(table)) == [
        (0, 30),
        (1, 36),
    ]


def test_compaction_failure_before_commit_preserves_data(spark, table, monkeypatch):
    df = create_fragmented_df(spark, 60, "id % 2")
    table.replace(df, "day")

    def raise_os_error(*_):
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "move_to", raise_os_error)
        compact(table, "key")
    assert_rows_equal(table.read(), df)
    compact(table, "key")
    assert_rows_equal(table.read(), df)


def test_clustering_enables_file_skipping_on_every_key(spark, lake):
    keys = ["a", "b", "c"]
    uncorrelated_exprs = [
        f"string(nullif(xxhash64(id, '{key}') % 500, 0)) AS {key}" for key in keys
    ]
    df = spark.range(30_000).selectExpr(*uncorrelated_exprs)
    clustered_df = store_clustered(lake.gold, "t", df, keys, tile_rows=500)
    assert to_multiset(clustered_df.drop(TILE)) == to_multiset(df)

    files = [pq.read_table(path) for path in clustered_df.inputFiles()]
    estimated_reads = {
        row.key_column: row.max_files_read
        for row in estimate_lookup_costs(clustered_df, keys).collect()
    }
    for key in keys:
        values_by_file = [sorted(file[key].drop_null().to_pylist()) for file in files]
        distinct_values = set().union(*values_by_file)
        file_reads = [
            sum(values[0] <= value <= values[-1] for values in values_by_file)
            for value in distinct_values
        ]
        assert max(file_reads) == estimated_reads[key] <= len(files) / 4


def test_tiles_are_balanced_for_correlated_keys(spark, lake):
    df = spark.range(32_000).selectExpr("id AS a", "id div 10 AS b")
    clustered_df = store_clustered(lake.gold, "t", df, ["a", "b"], tile_rows=2000)
    tile_sizes = clustered_df.groupBy(TILE).count().collect()
    assert len(tile_sizes) == 16 and all(1000 < size < 4000 for _, size in tile_sizes)


def test_key_ranges_stay_narrow_at_high_tile_counts(spark):
    tiled_df = with_tile(
        spark.range(100_000), 100_000, ["id"], slices=25_000, name=TILE
    )
    widths_df = tiled_df.groupBy(TILE).agg((F.max("id") - F.min("id")).alias("width"))
    tile_count, max_width = widths_df.agg(count("*"), F.max("width")).first()
    assert tile_count >= 25_000 and max_width <= 4


def test_clustering_writes_small_table_as_single_file(spark, lake):
    assert (
        len(store_clustered(lake.gold, "t", spark.range(99), ["id"]).inputFiles()) == 1
    )


def test_unique_key_lookup_scans_single_file(spark, lake):
    df = spark.range(16_000).selectExpr("md5(string(id)) AS a", "sha1(string(id)) AS b")
    clustered_df = store_clustered(lake.gold, "t", df, ["a", "b"], tile_rows=1000)
    assert len(clustered_df.inputFiles()) == 16
    lookup_row = clustered_df.orderBy(F.hash("a")).first()
    file_row_count = clustered_df.filter(col(TILE) == lookup_row.tile).count()
    for key in df.columns:
        assert (
            count_scanned_rows(clustered_df.filter(col(key) == lookup_row[key]))
            == file_row_count
        )

"""Tests for lake layers, tables and the shared scratch folder."""

from datetime import date
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from hirelake import spreading
from hirelake.sources import scratch
from hirelake.sources.files import Location
from hirelake.sources.lake import Lake
from hirelake.sources.table import Table
from tests.support import (
    LARGE_INPUT_CONF,
    assert_rows_equal,
    inject_task_failure,
    create_df,
    largest_task_share,
    settings,
)

DATED_SCHEMA = "n int, day date"
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_store_overwrites_all_partitions(spark, tmp_path, table_format):
    gold = Lake(spark, tmp_path, table_format).gold
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        gold.store("t", create_df(spark, DATED_SCHEMA, (1, MONDAY)), "day")
        gold.store("t", create_df(spark, DATED_SCHEMA, (2, TUESDAY), (3, None)), "day")
    assert gold.table_names() == ["t"]
    assert_rows_equal(gold.read("t"), [(2, TUESDAY), (3, None)])


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_append_creates_table_then_adds_rows(spark, tmp_path, table_format):
    layer = Lake(spark, tmp_path, table_format).quality
    assert not layer.has("t")
    layer.append("t", spark.range(1))
    layer.append("t", spark.range(2))
    assert_rows_equal(layer.read("t"), [(0,), (0,), (1,)])


def test_repartition_for_write_splits_skewed_partition_of_large_table(
    spark, monkeypatch
):
    monkeypatch.setattr(spreading, "SMALL_INPUT_BYTES", 0)
    df = spark.range(100_000).selectExpr(
        "xxhash64(id) AS n", "if(id % 2 = 0, 0, id % 99) AS day"
    )
    with settings(spark, LARGE_INPUT_CONF):
        assert largest_task_share(spreading.repartition_for_write(df, "day")) < 0.2


def test_current_and_replaced_versions_are_readable_as_plain_parquet(spark, table):
    table.replace(spark.range(1))
    table.append(spark.range(5, 6))
    assert_rows_equal(spark.read.parquet(table.location.path), [(0,), (5,)])
    table.replace(spark.range(9, 10))
    assert pq.read_table(table.location.path).to_pylist() == [{"id": 9}]
    (backup_folder,) = {
        file.parent
        for file in Path(table.location.beside("_replaced").path).rglob("part*")
    }
    assert_rows_equal(spark.read.parquet(str(backup_folder)), [(0,), (5,)])


def test_replace_can_overwrite_its_source_table(spark, table):
    table.replace(spark.range(3))
    table.replace(table.read().filter("id > 0"))
    assert_rows_equal(table.read(), [(1,), (2,)])


@pytest.mark.parametrize("change", [Table.replace, Table.append])
def test_failed_write_leaves_table_unchanged(spark, table, change):
    table.replace(spark.range(2), notes={"step": 1})
    with pytest.raises(Exception, match="made-up failure"):
        change(
            table,
            spark.range(5).union(inject_task_failure(spark.range(5))),
            notes={"step": 2},
        )
    assert_rows_equal(spark.read.parquet(table.location.path), [(0,), (1,)])
    assert table.notes() == {"step": 1}


@pytest.mark.parametrize(
    ("entry", "untouched"), [("", []), (f"day={MONDAY}", [(2, TUESDAY)])]
)
def test_rewrite_is_atomic_when_interrupted_at_any_move(
    spark, tmp_path, monkeypatch, entry, untouched
):
    old_rows = [(1, MONDAY), (2, TUESDAY)]
    new_rows = [(3, MONDAY), (4, TUESDAY)]
    original_move = Location.move_to

    def interrupt_rewrite(table, num_moves):
        move_counter = count()

        def move_or_fail(source, target):
            if next(move_counter) == num_moves:
                raise InterruptedError("made-up failure")
            original_move(source, target)

        with monkeypatch.context() as patch:
            patch.setattr(Location, "move_to", move_or_fail)
            try:
                table.rewrite(
                    [entry],
                    create_df(spark, DATED_SCHEMA, *new_rows),
                    notes={"changed": True},
                )
            except InterruptedError:
                return True
        return False

    for num_moves in count():
        table = Table(spark, tmp_path / str(num_moves))
        table.replace(create_df(spark, DATED_SCHEMA, *old_rows), "day")
        if not interrupt_rewrite(table, num_moves):
            break
        assert table.notes() == ({"changed": True} if num_moves else {})
        assert_rows_equal(table.read(), new_rows + untouched if num_moves else old_rows)
    assert num_moves >= 4


def test_empty_partitioned_table_preserves_schema(spark, table):
    table.replace(create_df(spark, "day date, n int"), "day")
    assert table.exists() and table.read().dtypes == [("day", "date"), ("n", "int")]


def test_append_rejects_schema_mismatch(spark, table):
    table.replace(spark.range(1))
    with pytest.raises(ValueError, match="columns"):
        table.append(create_df(spark, "id string", ("x",)))


def test_append_supports_externally_written_table(spark, table):
    create_df(spark, DATED_SCHEMA, (1, MONDAY)).write.parquet(
        table.location.path, partitionBy="day"
    )
    table.append(create_df(spark, DATED_SCHEMA, (2, TUESDAY)))
    assert table.location.names() == [f"day={MONDAY}", f"day={TUESDAY}"]
    assert_rows_equal(table.read(), [(1, MONDAY), (2, TUESDAY)])


def test_filter_on_partition_column_prunes_partitions(spark, table):
    table.append(
        create_df(spark, DATED_SCHEMA, (1, MONDAY), (2, TUESDAY), (3, None)), "day"
    )
    for file in Path(table.location.path).glob(f"**/day={TUESDAY}/*.parquet"):
        file.write_text("damaged on purpose")
    assert_rows_equal(
        table.read().filter(f"day = '{MONDAY}' OR day IS NULL"),
        [(1, MONDAY), (3, None)],
    )


def test_scratch_data_uses_shared_folder_and_is_cleaned_up(spark):
    with scratch.materialized(spark.range(3)) as df:
        assert all(
            scratch.get_shared_folder(spark).split(":")[-1] in path
            for path in df.inputFiles()
        )
        assert df.count() == 3
    with scratch.temporary_folder(spark, "test") as folder:
        assert folder.exists()
    assert not folder.exists()


def test_shared_folder_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))

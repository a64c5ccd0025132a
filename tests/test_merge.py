from datetime import datetime
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, floor, lit, make_date, xxhash64

from hirelake.operators.upsert import prefilter_by_key_hash, upsert
from hirelake.plans import merge
from tests.support import (
    assert_rows_equal,
    inject_task_failure,
    create_df,
    get_physical_plan,
    count_shuffled_rows,
    settings,
    stages_run,
)

KEY_VALUE_SCHEMA = "id string, value int"
BATCHES_SCHEMA = "batch_no int, id string, value int"


def reference_merge(target, source):
    """Upsert (key1, key2, value) rows, keeping the highest value for duplicate source keys."""
    source_by_key = {
        row[:2]: row for row in sorted(row for row in source if None not in row[:2])
    }
    target_keys = {row[:2] for row in target}
    return [
        *(source_by_key.get(row[:2], row) for row in target),
        *(row for key, row in source_by_key.items() if key not in target_keys),
        *(row for row in source if None in row[:2]),
    ]


@pytest.mark.usefixtures("any_size")
def test_random_merges_on_composite_key_match_reference(spark, table):
    rng = Random(3)
    schema = "a string, `b.c` int, value int"

    def generate_rows():
        keys = zip(
            rng.choices([*"xyzuvw", None], k=25), rng.choices([1, 2, 3, None], k=25)
        )
        return [(*key, rng.randrange(100)) for key in keys]

    expected = generate_rows()
    table.replace(create_df(spark, schema, *expected))
    for source_rows in (generate_rows(), [], generate_rows()):
        merge.merge(
            table, create_df(spark, schema, *source_rows), ["a", "b.c"], order=["value"]
        )
        expected = reference_merge(expected, source_rows)
        assert_rows_equal(table.read(), expected)


def test_merge_creates_missing_table_and_is_idempotent(spark, table):
    source_df = create_df(spark, KEY_VALUE_SCHEMA, ("a", 1), ("b", None))
    for _ in range(2):
        merge.merge(table, source_df, ["id"])
        assert_rows_equal(table.read(), source_df)


def test_merge_overwrites_with_nulls_and_casts_to_target_schema(spark, table):
    table.replace(create_df(spark, KEY_VALUE_SCHEMA, ("a", 1), ("a", 2), ("b", 3)))
    source_df = create_df(
        spark, "value bigint, note string, id string", (None, "", "a")
    )
    merge.merge(table, source_df, ["id"])
    assert table.read().schema.simpleString() == "struct<id:string,value:int>"
    assert_rows_equal(table.read(), [("a", None), ("a", None), ("b", 3)])


def test_failed_merge_raises_and_leaves_table_unchanged(spark, table):
    table.replace(create_df(spark, KEY_VALUE_SCHEMA, ("a", 1)))
    with pytest.raises(merge.DuplicateKeyError, match="'b'"):
        merge.merge(
            table, create_df(spark, KEY_VALUE_SCHEMA, ("b", 2), ("b", 2)), ["id"]
        )
    with pytest.raises(Exception, match="value"):
        merge.merge(table, create_df(spark, "id string", ("a",)), ["id"])
    with pytest.raises(Exception, match="made-up failure"):
        merge.merge(
            table,
            inject_task_failure(create_df(spark, KEY_VALUE_SCHEMA, ("a", 2))),
            ["id"],
        )
    with pytest.raises(ValueError, match="key"):
        merge.merge(table, create_df(spark, KEY_VALUE_SCHEMA, ("a", 2)), [])
    assert_rows_equal(table.read(), [("a", 1)])


def test_merge_rewrites_only_files_with_matching_keys(spark, table, monkeypatch):
    monkeypatch.setattr(merge, "FILE_BYTES", 1000)
    table.replace(
        spark.range(40, numPartitions=4).selectExpr("string(id) AS id", "0 AS value")
    )
    files_before = set(table.read().inputFiles())
    merge.merge(table, create_df(spark, KEY_VALUE_SCHEMA, ("3", 1), ("new", 1)), ["id"])
    assert len(files_before & set(table.read().inputFiles())) == 3
    assert_rows_equal(table.read().groupBy("value").count(), [(0, 39), (1, 2)])


def test_small_batch_rewrites_one_file_after_repeated_merges_into_unsorted_table(
    spark, table, monkeypatch
):
    monkeypatch.setattr(merge, "FILE_BYTES", 30_000)
    df = spark.range(12_000).selectExpr(
        "format_string('%05d', id) id", "md5(string(id)) value"
    )
    df.repartition(8).write.parquet(table.location.path)
    for batch_no in range(6):
        merge.merge(table, df.filter(xxhash64("id", lit(batch_no)) % 50 == 0), ["id"])
    files_before = set(table.read().inputFiles())
    merge.merge(table, df.filter("id > '11900'"), ["id"])
    assert (
        len(files_before) >= 10
        and len(files_before - set(table.read().inputFiles())) == 1
    )
    assert_rows_equal(spark.read.parquet(table.location.path), df)


@pytest.fixture
def many_rows(spark, tmp_path, monkeypatch):
    """Return a Parquet-backed DataFrame of 12,000 rows.

    Size thresholds are lowered so that it is treated as a large table of more than ten files.
    """
    monkeypatch.setattr(merge, "FILE_BYTES", 30_000)
    monkeypatch.setattr("hirelake.spreading.SMALL_INPUT_BYTES", 0)
    df = spark.range(12_000).selectExpr(
        "format_string('%05d', id) id", "md5(string(id)) value"
    )
    df.write.parquet(str(tmp_path / "rows"))
    return spark.read.parquet(str(tmp_path / "rows"))


def test_merge_deliveries_limits_shuffle_when_most_keys_are_new(
    spark, table, many_rows
):
    month = floor(col("id").cast("int") / 3000).cast("int") + 1
    df = many_rows.withColumn("received_at", make_date(lit(2024), month, lit(1)))
    is_redelivered = col("id").endswith("00")
    redelivered_df = df.filter(is_redelivered).withColumn(
        "received_at", add_months("received_at", 1)
    )
    with stages_run(spark) as stages:
        merge.merge_deliveries(
            table, df.union(redelivered_df), ["id"], [], F.month("received_at")
        )
    assert_rows_equal(table.read(), df.filter(~is_redelivered).union(redelivered_df))
    assert 0 < count_shuffled_rows(stages) < 4 * 12_000


def test_sparse_batch_updates_do_not_shuffle_unchanged_rows(spark, lake, many_rows):
    table = lake.silver.table("t")
    history_table = lake.silver.table("history")
    merge.seed_table(
        table, many_rows.withColumn("batch_no", lit(None).cast("int")), ["id"]
    )
    updates_df = many_rows.selectExpr("id", "'new' value", "int(id) % 100 batch_no")
    with stages_run(spark) as stages:
        merge.merge_batches(
            table, updates_df.filter("batch_no < 2"), ["id"], [], history_table
        )
    assert 0 < count_shuffled_rows(stages) < 12_000 / 4
    for batch_no in (0, 1):
        expected_df = many_rows.selectExpr(
            "id", f"if(int(id) % 100 <= {batch_no}, 'new', value)"
        )
        assert_rows_equal(
            merge.read_after_batch(table, history_table, batch_no), expected_df
        )


def test_merge_restores_range_clustering_after_many_updates(table, many_rows):
    merge.seed_table(table, many_rows, ["id"])
    for update_filter in ("int(id) % 100 = 1", "int(id) % 4 = 0"):
        merge.merge(table, many_rows.filter(update_filter), ["id"])
    assert (
        table.read()
        .filter("id > '11900'")
        .select("_metadata.file_path")
        .distinct()
        .count()
        == 1
    )
    assert_rows_equal(table.read(), many_rows)


def test_merge_applies_all_updates_above_broadcast_limit(table, many_rows, monkeypatch):
    monkeypatch.setattr(merge, "MAX_BROADCAST_ROWS", 10)
    merge.seed_table(table, many_rows.filter("id < '09000'"), ["id"])
    updates_df = many_rows.filter("id >= '08000'").withColumn("value", lit("new"))
    merge.merge(table, updates_df, ["id"])
    assert_rows_equal(table.read(), many_rows.filter("id < '08000'").union(updates_df))


def test_upsert_uses_single_join(spark):
    df = spark.range(9).selectExpr("string(id) id", "1 value")
    assert get_physical_plan(upsert(df, df.limit(3), ["id"])).count("Join ") == 1


@pytest.mark.usefixtures("any_size")
def test_merge_moves_updated_row_to_new_partition(spark, table):
    table.replace(
        create_df(spark, KEY_VALUE_SCHEMA, ("a", 1), ("b", 1), ("c", 2), ("d", None)),
        "value",
    )
    merge.merge(
        table,
        create_df(spark, KEY_VALUE_SCHEMA, ("a", 2), ("d", 3), ("e", None)),
        ["id"],
    )
    assert_rows_equal(
        table.read(), [("a", 2), ("b", 1), ("c", 2), ("d", 3), ("e", None)]
    )


def test_merge_batches_records_history_and_skips_processed_batches(spark, lake):
    table = lake.silver.table("t")
    history_table = lake.silver.table("history")
    table.replace(create_df(spark, BATCHES_SCHEMA, *[(None, "a", 0)] * 2))
    first_batch = [(2, "a", 1), (2, "a", 2), (2, None, 2)]
    for rows in (first_batch, [*first_batch, (10, "a", 10), (9, "a", 9), (9, "b", 9)]):
        merge.merge_batches(
            table,
            create_df(spark, BATCHES_SCHEMA, *rows),
            ["id"],
            ["value"],
            history_table,
        )
    assert_rows_equal(
        table.read().drop("batch_no"), [("a", 10), ("a", 10), ("b", 9), (None, 2)]
    )
    assert_rows_equal(
        merge.read_after_batch(table, history_table, 8), [("a", 2), ("a", 2), (None, 2)]
    )
    assert_rows_equal(
        merge.read_after_batch(table, history_table, 1), [("a", 0), ("a", 0)]
    )


def test_merge_deliveries_resumes_mid_period_and_handles_watermark_ties(spark, table):
    schema = "id string, value int, received_at timestamp_ntz"
    month = F.month("received_at")
    before_watermark, watermark, after_watermark, next_month = (
        datetime(2024, *month_day) for month_day in [(1, 1), (1, 15), (1, 20), (2, 1)]
    )
    initial_rows = [
        ("a", 1, before_watermark),
        (None, 1, before_watermark),
        ("b", 5, watermark),
        (None, 2, watermark),
    ]
    new_rows = [
        ("b", 4, watermark),
        ("c", 1, watermark),
        (None, 2, watermark),
        ("a", 0, after_watermark),
        (None, 3, next_month),
    ]
    for rows in (initial_rows, initial_rows + new_rows, initial_rows + new_rows):
        merge.merge_deliveries(
            table, create_df(spark, schema, *rows), ["id"], ["value"], month
        )
    null_key_rows = [(None, value) for value in (1, 2, 2, 3)]
    assert_rows_equal(
        table.read().drop("received_at"), [("a", 0), ("b", 5), ("c", 1), *null_key_rows]
    )


def test_strict_merge_rejects_entire_batch_with_duplicate_keys(spark, table, caplog):
    rows = [(1, "a", 1), *[(1, None, 1)] * 2, (2, "a", 2), *[(2, "b", 2)] * 2, (3, "c")]
    rejected = merge.merge_batches_strictly(
        table, create_df(spark, BATCHES_SCHEMA, *rows), ["id"]
    )
    assert_rows_equal(rejected, [(2, "b", 2)])
    assert_rows_equal(table.read(), [("a", 1), (None, 1), (None, 1), ("c", None)])
    assert "Refused batch 2" in caplog.text


@pytest.mark.parametrize(("limit", "is_broadcast"), [(3, True), (2, False)])
def test_prefilter_broadcasts_keys_only_within_limit(spark, limit, is_broadcast):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matched_df = prefilter_by_key_hash(
            spark.range(10), spark.range(8, 11), ["id"], limit
        )
        assert_rows_equal(matched_df, [(8,), (9,)])
        assert ("BroadcastHashJoin" in get_physical_plan(matched_df)) is is_broadcast

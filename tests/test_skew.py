"""Tests that results stay correct and tasks stay balanced when one key has a third of the rows."""

from collections import Counter
from itertools import groupby
from random import Random

import pytest

from hirelake import schemas
from hirelake.operators import profiling, star
from hirelake.operators.ranking import with_row_number_and_lag, top_n_per_group
from hirelake.operators.skew import (
    hot_key_sizes,
    find_hot_keys,
    lookup_join,
    salted_join,
)
from tests.support import (
    LARGE_INPUT_CONF,
    assert_rows_equal,
    create_df,
    largest_task_share,
    get_physical_plan,
    settings,
)


@pytest.fixture
def skewed(spark):
    df = spark.range(60_000, numPartitions=16)
    return df.selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS key", "xxhash64(id) AS value"
    )


@pytest.fixture
def sides(spark):
    left_rows = [
        ("both", 1),
        ("both", 1),
        ("both", 2),
        ("left", 3),
        ("rare", 4),
        (None, 5),
    ]
    right_rows = [("both", 6), ("both", 7), ("right", 8), ("rare", 9), (None, 0)]
    return create_df(spark, "key string, a int", *left_rows), create_df(
        spark, "key string, b int", *right_rows
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_standard_join(sides, how):
    left, right = sides
    assert_rows_equal(
        lookup_join(left, right, "key", how), left.join(right, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_splits_hot_key_unlike_standard_join(spark, skewed, how):
    counts_df = skewed.groupBy("key").count()
    with settings(spark, LARGE_INPUT_CONF):
        assert largest_task_share(skewed.join(counts_df, "key", how)) > 0.33
        assert largest_task_share(lookup_join(skewed, counts_df, "key", how)) < 0.1


def test_lookup_join_does_not_broadcast_left_side(sides, skewed):
    assert "BuildLeft" not in get_physical_plan(
        lookup_join(sides[0], skewed.groupBy("key").count(), "key")
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    ("left_sizes", "right_sizes"),
    [
        ({"both": 30, "left": 10}, {}),
        ({}, {"both": 20, "right": 10}),
        ({"both": 10}, {"both": 90}),
        ({"both": 3}, {"both": 2}),
    ],
)
def test_salted_join_matches_standard_join(sides, how, left_sizes, right_sizes):
    left, right = sides
    salted_df = salted_join(left, right, "key", left_sizes, right_sizes, how, salts=8)
    assert_rows_equal(salted_df, left.join(right, "key", how))


def test_salted_join_distributes_duplicate_rows_without_aqe(spark, skewed):
    keys_df = skewed.select("key")
    hot_keys = hot_key_sizes(keys_df, ["key"])["key"]
    with settings(spark, {**LARGE_INPUT_CONF, "spark.sql.adaptive.enabled": "false"}):
        assert (
            largest_task_share(
                salted_join(keys_df, keys_df.distinct(), "key", hot_keys, {})
            )
            < 0.2
        )


def test_salted_join_skips_replication_for_small_table_keys(spark, skewed):
    small_df = create_df(spark, "key string", ("1",), ("2",))
    hot_keys = hot_key_sizes(small_df, ["key"])["key"]
    assert hot_keys and "explode" not in get_physical_plan(
        salted_join(skewed, small_df, "key", {}, hot_keys)
    )


def test_wide_events_mitigates_skew_from_dimension_fan_out(spark):
    with settings(spark, {**LARGE_INPUT_CONF, "spark.sql.adaptive.enabled": "false"}):
        wide_df = star.wide_events(
            create_df(spark, schemas.WORKFLOW_EVENTS, ("0",)),
            create_df(spark, schemas.APPLICATIONS, ("0", "0", "0")),
            create_df(spark, schemas.JOBS, *[("0",)] * 200),
            create_df(
                spark, schemas.CANDIDATES, *(("0", None, str(i)) for i in range(300))
            ),
        )
        assert wide_df.count() == 200 * 300
        assert largest_task_share(wide_df) < 0.4


def test_hot_key_estimates_are_within_error_bound(spark):
    df = spark.range(150_000).selectExpr(
        """CASE WHEN id % 100 = 0 THEN 'one percent' WHEN id % 1000 < 5 THEN 'rare'
            WHEN id < 50000 THEN 'hot' WHEN id % 50 != 7 THEN string(id) END AS key"""
    )
    exact_counts = Counter(df.toArrow()["key"].to_pylist())
    estimates = {
        row.key_value: row.estimated_rows
        for row in find_hot_keys(df, ["key"]).collect()
    }
    assert set(estimates) == {"hot", "one percent", None}
    assert all(
        abs(estimate - exact_counts[key]) <= 750 for key, estimate in estimates.items()
    )


def test_find_orphan_keys_uses_one_shuffle_and_no_join(odd):
    plan = get_physical_plan(
        profiling.find_orphan_keys(
            odd.workflow_events, odd.applications, "application_id"
        )
    )
    assert "Join" not in plan and plan.count("Exchange") == 1


def test_top_n_per_group_applies_limit_before_shuffle(skewed):
    pre_shuffle_plan = get_physical_plan(
        top_n_per_group(skewed, ["key"], ["value"], 5)
    ).split("Exchange")[1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_row_number_and_lag_handle_group_spanning_partitions(spark):
    rng = Random(5)
    keys = rng.choices(["hot"] * 20 + [*"abcdefghi", None], k=6000)
    rows = list(zip(keys, rng.sample(range(10**9), 6000), strict=True))
    expected = []
    sorted_rows = sorted(rows, key=lambda row: (row[0] or "", row[1]))
    for key, group_rows in groupby(sorted_rows, key=lambda row: row[0]):
        previous = None
        for row_number, (_, value) in enumerate(group_rows, start=1):
            expected.append((key, value, row_number, previous))
            previous = (value,)
    with settings(spark, LARGE_INPUT_CONF):
        numbered_df = with_row_number_and_lag(
            create_df(spark, "key string, value int", *rows), ["key"], ["value"]
        )
        assert_rows_equal(numbered_df, expected)
        assert largest_task_share(numbered_df) < 0.35

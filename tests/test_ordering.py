"""Check that row numbers, shuffles and lookups stay exact when a skewed group spans many tasks."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chartwatch.operators.lookup import lookup_join
from chartwatch.operators.ordering import (
    number_rows,
    running_counts,
    running_max,
    shuffle_rows,
    slice_groups,
)
from chartwatch.operators.splits import Counts, Percentages, assign_splits
from chartwatch.sources.tables import create_small_df
from tests.compare import assert_same_rows, get_executed_plan


@pytest.fixture
def skewed(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    rows = [
        (rng.choice([0, n % 40]), n, rng.randrange(500))
        for n in rng.sample(range(-999, 999), 900)
    ]
    return create_small_df(spark, rows, "g INT, n BIGINT, v INT")


def test_number_rows_matches_window_function(skewed):
    expected = skewed.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY g ORDER BY v, n) - 1",
        "count(*) OVER (PARTITION BY g)",
    )
    assert_same_rows(number_rows(skewed, ["g"], ["v", "n"]), expected)


def test_number_rows_distributes_duplicates_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "2k")
    numbered_df = number_rows(
        spark.range(4000).selectExpr("id * 0 AS g", "id DIV 9999 AS v"), ["g"], ["v"]
    )
    rows = numbered_df.select("position", F.spark_partition_id()).collect()
    assert sorted(position for position, _ in rows) == list(range(4000))
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 1500


def test_running_max_matches_window_function(skewed):
    value_expr = "IF(v % 9 = 0, v, NULL)"
    expected = skewed.selectExpr(
        "*", f"max({value_expr}) OVER (PARTITION BY g ORDER BY n)"
    )
    assert_same_rows(running_max(skewed, ["g"], ["n"], value_expr, "peak"), expected)


def test_running_counts_match_window_function(skewed):
    expected = skewed.selectExpr(
        "*", "count_if(v > 99) OVER (PARTITION BY g ORDER BY n)"
    )
    assert_same_rows(running_counts(skewed, ["g"], ["n"], {"high": "v > 99"}), expected)


def test_slicing_scales_with_group_size_and_preserves_positions(spark, configure):
    df = spark.range(30_600).selectExpr("id", "int(id < 600) AS g")
    for group_cols, partition_clause in ((["g"], "PARTITION BY g"), ([], "")):
        rank_expr = (
            f"row_number() OVER ({partition_clause} ORDER BY xxhash64(5L, id)) - 1"
        )
        shuffled_df = shuffle_rows(df, ["id"], 5, group_cols)
        assert_same_rows(shuffled_df.drop("group_size"), df.selectExpr("*", rank_expr))
    assert [row.position for row in shuffled_df.collect()] == list(range(30_600))
    configure("spark.sql.shuffle.partitions", "2000")
    slices_df = slice_groups(df, "xxhash64(id)", ["g"]).select("g", "_slice").distinct()
    assert_same_rows(slices_df.groupBy("g").count(), [(1, 1), (0, 15)])


def test_shuffle_order_depends_on_seed_not_partitioning(skewed, configure):
    baseline = shuffle_rows(skewed, ["n"], 1).collect()
    assert sorted(row.position for row in baseline) == list(range(900))
    configure("spark.sql.shuffle.partitions", "3")
    assert_same_rows(shuffle_rows(skewed.repartition(7), ["n"], 1), baseline)
    assert len(set(shuffle_rows(skewed, ["n"], 2).collect()) & set(baseline)) < 10


def test_groups_are_shuffled_independently(skewed):
    single_group_df = shuffle_rows(skewed.where("g = 0"), ["n"], 1, ["g"])
    assert_same_rows(
        single_group_df,
        [row for row in shuffle_rows(skewed, ["n"], 1, ["g"]).collect() if not row.g],
    )


@pytest.mark.parametrize(
    ("n_rows", "sizes", "expected"),
    [
        (600, Percentages(), (450, 90, 60)),
        (7, Percentages(), (5, 1, 1)),
        (0, Percentages(), (0, 0, 0)),
        (700, Counts(), (450, 90, 160)),
        (460, Counts(), (450, 10, 0)),
    ],
)
def test_splits_have_exact_sizes_and_contiguous_indices(spark, n_rows, sizes, expected):
    splits_df = assign_splits(shuffle_rows(spark.range(n_rows), ["id"], 12345), sizes)
    expected_rows = [
        (split, k)
        for split, n in zip(("train", "validate", "test"), expected)
        for k in range(n)
    ]
    assert_same_rows(splits_df.select("split", "split_idx"), expected_rows)


def test_lookup_join_salts_keys_when_table_is_too_large_to_broadcast(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(3000).selectExpr(
        "IF(id % 3 > 0, 0, nullif(id % 50, 7)) AS k", "id * 5000 AS n"
    )
    lookup_df = spark.range(40).selectExpr("id AS k", "id * 2 AS v")
    salted_df = lookup_join(df, lookup_df, ["k"], "n")
    assert_same_rows(salted_df, df.join(lookup_df, "k", "left"))
    assert "Broadcast" not in get_executed_plan(salted_df)
    assert (
        max(Counter(salted_df.select(F.spark_partition_id(), "v").collect()).values())
        < 600
    )
    configure("spark.sql.autoBroadcastJoinThreshold", "1MB")
    assert "_salt" not in get_executed_plan(lookup_join(df, lookup_df, ["k"], "n"))

"""Tests that row numbers and running totals match a global sort, regardless of partitioning."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from chartferry.operators.intervals import count_overlaps
from chartferry.operators.numbering import (
    assign_ids,
    assign_series_ids,
    flag_first,
    number_in_group,
    running_total,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def generate_skewed_rows(count=600):
    """Generate (group, key) pairs with sparse unique keys and about half the rows in one group."""
    rng = random.Random(7)
    keys = rng.sample(range(-(2**40), 2**40), count)
    return [(5 if rng.random() < 0.5 else rng.randrange(40), key) for key in keys]


@pytest.mark.parametrize("partitions", [1, 7])
def test_ids_are_consecutive_in_sort_order_with_nulls_first(spark, partitions):
    rows = [*generate_skewed_rows(), (None, 3), (None, 1)]
    df = spark.createDataFrame(rows, "grp int, key bigint").repartition(partitions)
    numbered_df = assign_ids(df, ["grp", "key"], {"id": 2**35, "other": 0})
    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row))
    expected = [(*row, 2**35 + n, n) for n, row in enumerate(sorted_rows, start=1)]
    assert [tuple(row) for row in numbered_df.orderBy("id").collect()] == expected


def test_duplicate_rows_get_distinct_ids(spark):
    numbered_df = assign_ids(
        spark.range(300).selectExpr("id % 2 AS key"), ["key"], {"id": 0}
    )
    assert sorted(numbered_df.collect()) == [((n - 1) // 150, n) for n in range(1, 301)]


def test_assign_ids_handles_empty_input(spark):
    numbered_df = assign_ids(spark.range(0).toDF("key"), ["key"], {"id": 5})
    assert numbered_df.dtypes == [("key", "bigint"), ("id", "bigint")]
    assert numbered_df.count() == 0


def test_series_ids_continue_from_per_series_offsets(spark):
    df = spark.range(200).selectExpr("if(id % 4 = 0, 'a', 'c') AS series", "id AS key")
    numbered_df = assign_series_ids(df, "series", ["key"], {"a": 1000, "b": 7, "c": 0})
    ids = [row.id for row in numbered_df.orderBy("series", "key").collect()]
    assert ids == [*range(1001, 1051), *range(1, 151)]


def test_group_numbering_spans_range_partitions(spark):
    rows = generate_skewed_rows()
    df = spark.createDataFrame(rows, "grp int, key bigint")
    group_counts, expected = Counter(), []
    for position, (group, key) in enumerate(sorted(rows), start=1):
        group_counts[group] += 1
        expected.append((group, key, position, group_counts[group]))
    assert sorted(number_in_group(df, ["grp"], ["key"], "place").collect()) == expected
    flagged_rows = sorted(flag_first(df, ["grp"], "key", "first").collect())
    assert flagged_rows == [
        (group, key, int(rank == 1)) for group, key, _, rank in expected
    ]


def test_running_total_accumulates_across_range_partitions(spark):
    rows = sorted(generate_skewed_rows())
    df = spark.createDataFrame(rows, "grp int, key bigint").repartition(3)
    totals_df = running_total(df, ["grp", "key"], F.col("grp"), "so_far").orderBy(
        "position"
    )
    assert [row.so_far for row in totals_df.collect()] == list(
        accumulate(row[0] for row in rows)
    )


def test_overlap_counts_match_brute_force(spark):
    rng = random.Random(3)
    starts = [rng.randrange(60) for _ in range(300)]
    rows = [
        (n, rng.choice([1, 1, 1, 2]), s, s + rng.choice([1, 2, 40]))
        for n, s in enumerate(starts)
    ]
    df = spark.createDataFrame(rows, "key int, room int, start int, end int")
    expected = [
        (key, room, sum(r == room and s < end and start < e for _, r, s, e in rows) - 1)
        for key, room, start, end in rows
    ]
    assert (
        sorted(count_overlaps(df, "key", "room", "start", "end").collect()) == expected
    )

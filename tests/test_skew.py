"""Tests that salted joins match plain joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from chartferry.operators.joins import remap_required
from chartferry.operators.numbering import assign_ids
from chartferry.operators.skew import (
    expand_children,
    find_hot_values,
    salted_many_to_many_join,
    spread_join,
)
from chartferry.scratch import stage
from tests.comparison import to_multiset

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def facts(spark):
    """Skewed rows: 60% have key 1 and 15% a null key. Key 7 has no match in ``partners``."""
    key_expr = (
        "CASE WHEN id % 20 < 12 THEN 1 WHEN id % 20 < 15 THEN NULL ELSE id % 97 END"
    )
    return spark.range(4000).selectExpr("id AS row", f"{key_expr} AS key")


@pytest.fixture
def partners(spark):
    """Rows with keys 0 to 119 except 7, plus a null key and a duplicate of key 1."""
    key_expr = "CASE id WHEN 7 THEN NULL WHEN 120 THEN 1 ELSE id END"
    return spark.range(121).selectExpr(f"{key_expr} AS key", "id AS partner")


def get_max_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_only_values_exceeding_partition_size_are_hot(facts):
    assert find_hot_values(facts, F.col("key")) == [1]
    assert find_hot_values(facts, F.col("row")) == []
    assert find_hot_values(facts.limit(0), F.col("key")) == []


def test_finds_all_hot_values_with_many_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1000")
    df = session.range(30 * 1_200, numPartitions=1)
    assert find_hot_values(df, F.col("id") % 1_200) == list(range(1_200))


def test_salted_joins_handle_hot_keys_of_different_sizes(spark, partners):
    key_expr = "CASE WHEN id % 20 < 11 THEN 1 WHEN id % 20 < 14 THEN 2 ELSE id % 97 END"
    facts = spark.range(4000).selectExpr("id % 7 AS row", f"{key_expr} AS key")
    assert find_hot_values(facts, F.col("key")) == [1, 2]
    assert to_multiset(spread_join(facts, partners, "key")) == to_multiset(
        facts.join(partners, "key")
    )
    assert to_multiset(expand_children(partners, facts, "key")) == to_multiset(
        partners.join(facts, "key", "left")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_spread_join_matches_plain_join(facts, partners, how):
    assert to_multiset(spread_join(facts, partners, "key", how)) == to_multiset(
        facts.join(partners, "key", how)
    )


def test_spread_join_handles_mixed_int_and_bigint_keys(facts, partners):
    int_key_df = partners.withColumn("key", F.col("key").cast("int"))
    assert to_multiset(spread_join(facts, int_key_df, "key")) == to_multiset(
        facts.join(int_key_df, "key")
    )


def test_spread_join_distributes_hot_key_when_joining_an_aggregate(facts, partners):
    aggregated_df = partners.groupBy("key").agg(F.max("partner").alias("partner"))
    assert get_max_partition_share(facts.join(aggregated_df, "key")) > 0.7
    assert get_max_partition_share(spread_join(facts, aggregated_df, "key")) < 0.45


def test_many_to_many_join_emits_each_pair_once_with_skew_on_one_or_both_sides(
    spark, facts
):
    key_expr = "CASE WHEN id < 30 THEN 1 WHEN id < 70 THEN 15 WHEN id < 100 THEN NULL ELSE id - 100 END"
    right_df = spark.range(180).selectExpr(
        f"int({key_expr}) AS key", "id % 50 AS partner"
    )
    joined_df = salted_many_to_many_join(facts, right_df, "key")
    assert to_multiset(joined_df) == to_multiset(facts.join(right_df, "key"))
    assert get_max_partition_share(joined_df) < 0.4
    assert salted_many_to_many_join(facts.limit(0), right_df, "key").isEmpty()


def test_remap_required_distributes_source_key_with_many_target_ids(facts, partners):
    id_map_df = facts.selectExpr("key AS src_key", "row AS target_id")
    remapped_df = remap_required(partners, "key", id_map_df, "row")
    assert to_multiset(remapped_df) == to_multiset(
        partners.join(facts, "key").drop("key")
    )
    assert get_max_partition_share(remapped_df) < 0.45


def test_expand_children_distributes_hot_parent_and_keeps_childless_parents(
    facts, partners
):
    expanded_df = expand_children(partners, facts, "key")
    assert to_multiset(expanded_df) == to_multiset(partners.join(facts, "key", "left"))
    assert get_max_partition_share(expanded_df) < 0.45


def test_duplicate_children_do_not_skew_join_or_id_assignment(spark, partners):
    children_df = spark.range(8_000, numPartitions=1).selectExpr(
        "if(id % 2 = 0, 2, id % 97) AS key",
        "if(id % 2 = 0, 'same', string(id)) AS note",
    )
    expanded_df = expand_children(partners, children_df, "key")
    assert to_multiset(expanded_df) == to_multiset(
        partners.join(children_df, "key", "left")
    )
    assert get_max_partition_share(expanded_df) < 0.4
    numbered_df = assign_ids(expanded_df, expanded_df.columns, {"id": 0})
    rows_per_file = [
        row["count"]
        for row in numbered_df.groupBy(F.input_file_name()).count().collect()
    ]
    assert max(rows_per_file) / sum(rows_per_file) < 0.45


def test_salted_join_preserves_column_pruning(facts, partners):
    wide_df = stage(facts.withColumn("notes", F.lit("a long text")))
    joined_df = spread_join(wide_df, partners, "key").select("partner")
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert "_salt" in plan and "notes" not in plan

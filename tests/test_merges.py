"""Tests for the insert and update operators."""

from chartferry.operators.columns import ensure_columns, split_by_values
from chartferry.operators.joins import (
    build_crosswalk,
    filter_new_rows,
    remap_required,
    remap_unique,
)
from chartferry.operators.merges import (
    adopt_lineage,
    deduplicate_by_lineage,
    assign_ids_then_filter_new,
    replace_migrated,
    filter_new_then_assign_ids,
    update_from,
)
from tests.comparison import to_multiset


def test_assigning_ids_before_filtering_leaves_gaps(spark):
    source_df = spark.createDataFrame([("9",), ("10",), ("11",)], "src string")
    target_df = spark.createDataFrame([(10, "10"), (4, None)], "id bigint, src string")
    assert to_multiset(
        assign_ids_then_filter_new(source_df, target_df, "src")
    ) == to_multiset([("9", 11), ("11", 13)])


def test_assigning_ids_after_filtering_leaves_no_gaps(spark):
    source_df = spark.range(1, 4).toDF("src")
    target_df = spark.createDataFrame([(10, 2)], "id bigint, src bigint")
    assert to_multiset(
        filter_new_then_assign_ids(source_df, target_df, "src")
    ) == to_multiset([(1, 11), (3, 12)])


def test_null_lineage_in_target_does_not_filter_out_new_rows(spark):
    target_df = spark.createDataFrame([(None,), (1,)], "src bigint")
    assert to_multiset(
        filter_new_rows(spark.range(3).toDF("src"), target_df, "src")
    ) == to_multiset([(0,), (2,)])


def test_reload_assigns_ids_after_max_native_id(spark):
    target_df = spark.createDataFrame(
        [(2, None), (3, 7), (9, 8)], "id bigint, src bigint"
    )
    native_df, reloaded_df = replace_migrated(
        spark.range(7, 9).toDF("src"), target_df, "src"
    )
    assert to_multiset(native_df.unionByName(reloaded_df)) == to_multiset(
        [(2, None), (3, 7), (4, 8)]
    )


def test_duplicate_crosswalk_keys_fan_out_or_resolve_to_max_id(spark):
    target_df = spark.createDataFrame(
        [(1, 50), (2, 50), (3, None)], "id bigint, src bigint"
    )
    facts = spark.createDataFrame(
        [("a", 50), ("b", 51), ("c", None)], "fact string, key bigint"
    )
    crosswalk = build_crosswalk(target_df, "src")
    assert to_multiset(remap_required(facts, "key", crosswalk, "to")) == to_multiset(
        [("a", 1), ("a", 2)]
    )
    assert to_multiset(remap_unique(facts, "key", crosswalk, "to")) == to_multiset(
        [("a", 2), ("b", None), ("c", None)]
    )


def test_migrated_duplicate_is_merged_into_native_row(spark):
    rows = [
        (1, "Acme ", None),
        (2, " acme", None),
        (3, None, None),
        (4, "ACME", "7"),
        (5, None, "8"),
    ]
    target_df = spark.createDataFrame(rows, "id bigint, name string, src string")
    merged_df = deduplicate_by_lineage(adopt_lineage(target_df, "src"), "src")
    assert to_multiset(merged_df) == to_multiset(
        [(1, "Acme ", "7"), (2, " acme", None), (3, None, None), (5, None, "8")]
    )


def test_update_can_set_null_and_preserves_unmatched_rows(spark):
    target_df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (None, "c")], "key int, value string"
    )
    updates_df = spark.createDataFrame(
        [(1, None), (None, "x")], "key int, value string"
    )
    assert to_multiset(update_from(target_df, updates_df, "key")) == to_multiset(
        [(1, None), (2, "b"), (None, "c")]
    )


def test_ensure_columns_is_case_insensitive(spark):
    result_df = ensure_columns(
        spark.range(1).toDF("SRC_A"), {"src_a": "bigint", "src_b": "string"}
    )
    assert result_df.dtypes == [("SRC_A", "bigint"), ("src_b", "string")]
    assert result_df.collect() == [(0, None)]


def test_split_by_values_preserves_null_rows(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "value string")
    matched_df, unmatched_df = split_by_values(df, "value", ["a"])
    assert (to_multiset(matched_df), to_multiset(unmatched_df)) == (
        to_multiset([("a",)]),
        to_multiset([("b",), (None,)]),
    )

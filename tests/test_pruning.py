"""Tests for data skipping: small batches get correct results without full scans of large tables."""

from dataclasses import replace
from datetime import datetime
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chartferry.operators.joins import filter_new_rows
from chartferry.operators.merges import assign_ids_then_filter_new
from chartferry.operators.numbering import max_id
from chartferry.operators.pruning import prune_to_max, covering_ranges, with_keys
from chartferry.run import open_dry_run
from chartferry.settings import DRY_RUN_SETTINGS
from chartferry.streaming import feeds, loads
from tests.comparison import to_multiset
from tests.exports import write_tables
from tests.scans import rows_scanned, count_shuffled_rows

ROWS, LINEAGE = 100_000, "src_appointment_id"
pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture(scope="module")
def large_run(spark, tmp_path_factory):
    """Create a run whose target has even source keys in files that each span most of the range."""
    start = datetime(2020, 1, 1)
    appointments = [
        {"appointment_id": n, "patient_id": 4, "start_at": start}
        for n in range(500, 510)
    ]
    export = write_tables(
        tmp_path_factory.mktemp("export"), {"appointment": appointments}
    )
    run = open_dry_run(spark, export, replace(DRY_RUN_SETTINGS, rows_per_file=1_000))
    keys = spark.range(ROWS, numPartitions=20).selectExpr(
        "id", f"id * 7919 % {ROWS} * 2 AS key"
    )
    run.target.replace("appointments", keys.toDF("id", LINEAGE))
    run.target.replace("patients", keys.toDF("id", "src_patient_id"))
    return run


def test_covering_ranges_split_at_largest_gaps():
    assert covering_ranges([-9, 1, 2, 3, 50, 52, 99], 4) == [
        (-9, -9),
        (1, 3),
        (50, 52),
        (99, 99),
    ]
    assert covering_ranges(["100", "101", "119", "7", "70"], 2) == [
        ("100", "119"),
        ("7", "70"),
    ]
    assert covering_ranges([]) == []


def test_filter_new_rows_prunes_target_scan_for_new_keys(spark, large_run):
    batch_df = spark.range(1, 2 * ROWS, ROWS // 5).selectExpr(
        f"string(id) AS {LINEAGE}"
    )
    new_df = filter_new_rows(batch_df, large_run.target["appointments"], LINEAGE)
    assert to_multiset(new_df) == to_multiset(batch_df)
    assert rows_scanned(new_df) <= ROWS / 50 and count_shuffled_rows(new_df) <= 20


def test_id_assignment_prunes_target_scan_for_small_source(spark, large_run):
    batch_df = spark.range(500, 504).selectExpr(f"string(id) AS {LINEAGE}")
    new_df = assign_ids_then_filter_new(
        batch_df, large_run.target["appointments"], LINEAGE
    )
    assert to_multiset(new_df) == to_multiset([("501", ROWS + 1), ("503", ROWS + 3)])
    assert rows_scanned(new_df) <= ROWS / 20 and count_shuffled_rows(new_df) <= 20


@pytest.mark.parametrize("max_listed", [100, 10_000])
def test_with_keys_returns_exact_matches_for_large_key_set(
    spark, large_run, max_listed
):
    keys = spark.range(-30, 3_000, 3).union(
        spark.sql("SELECT explode(array(NULL, 6, 6))")
    )
    patients = large_run.target["patients"].select("src_patient_id")
    matched_df = with_keys(patients, "src_patient_id", keys, max_listed)
    assert to_multiset(matched_df) == to_multiset((key,) for key in range(0, 3_000, 6))
    assert rows_scanned(matched_df) <= ROWS / 5


def test_with_keys_handles_special_characters_and_date_keys(spark):
    strings_expr = "explode(array('', 'it''s', 'a\\\\b', '😀', 'x y', NULL))"
    df = spark.sql(
        f"SELECT {strings_expr} AS `odd.name`, DATE '2020-01-01' AS day, 0 AS key"
    )
    assert with_keys(df, "odd.name", df.select("`odd.name`")).count() == 5
    assert with_keys(df, "odd.name", df.select("`odd.name`").limit(0)).count() == 0
    assert with_keys(df, "day", df.select("day")).columns == df.columns


def test_micro_batch_prunes_target_scan(large_run):
    lookups = []

    def with_keys_spy(*args):
        lookups.append(with_keys(*args))
        return lookups[-1]

    target = large_run.target
    with patch.object(feeds, "with_keys", with_keys_spy), patch.object(
        target, "append"
    ) as mock_append:
        loads.load_appointment_batch(large_run, large_run.source["appointment"])
    assert to_multiset(mock_append.call_args.args[1].select(LINEAGE)) == to_multiset(
        (str(n),) for n in range(501, 510, 2)
    )
    assert sorted(len(df.collect()) for df in lookups) == [1, 5]
    assert sum(map(rows_scanned, lookups)) <= ROWS / 10


def test_max_id_scans_single_file(large_run):
    df = large_run.target["appointments"]
    pruned_df = prune_to_max(df, "id").select("id")
    assert (
        to_multiset(pruned_df) == to_multiset([(ROWS - 1,)])
        and rows_scanned(pruned_df) <= ROWS / 100
    )
    assert max_id(df) == large_run.target.highest_id("appointments") == ROWS - 1


def test_max_id_is_correct_for_filtered_or_derived_ids_despite_footer_statistics(
    large_run,
):
    df = large_run.target["appointments"]
    assert max_id(df.filter("id < 77")) == 76
    assert max_id(df.selectExpr("id * 2 AS id")) == 2 * (ROWS - 1)
    assert max_id(df.selectExpr("-1 - id AS other"), "other") == -1
    assert max_id(df.filter("id < 0")) == 0


@pytest.mark.parametrize(
    ("ids", "statistics"), [([9], False), ([None], True), ([], True)]
)
def test_max_id_includes_files_without_max_statistic(spark, tmp_path, ids, statistics):
    table_dir = tmp_path / "odd name 5%"
    table_dir.mkdir()
    pq.write_table(pa.table({"id": [-4, 3]}), table_dir / "a.parquet")
    table_without_max = pa.table({"id": pa.array(ids, pa.int64())})
    pq.write_table(
        table_without_max, table_dir / "b.parquet", write_statistics=statistics
    )
    assert max_id(spark.read.parquet(str(table_dir))) == max([3, *filter(None, ids)])

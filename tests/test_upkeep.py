"""Tests for table refresh and compaction: which files are written, retained and deleted."""

import math
from dataclasses import replace
from datetime import date, datetime, timedelta
from itertools import pairwise
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from chartferry.expected import load_expected_sql
from chartferry.plans.appointments import load_appointments, load_surgeries
from chartferry.plans.patient_contacts import LINKS_TABLE, elect_primaries
from chartferry.plans.patients import load_patients
from chartferry.plans.upkeep import (
    compact_tables,
    refresh_stored_target,
    refresh_target,
)
from chartferry.sources import storage
from chartferry.sources.compaction import FileRange, select_files_to_keep
from chartferry.sources.target import FILE, Target
from tests.comparison import assert_matches_sql, to_multiset
from tests.failures import SimulatedCrash, stop_at

UNEDITED_AUDIT_EXPRS = (
    "TIMESTAMP_NTZ '2023-01-01' AS created_at",
    "TIMESTAMP_NTZ '2023-01-01' AS updated_at",
)


def reopen_run(run, **options):
    """Return a copy of the run with its target reopened, simulating a later run."""
    return replace(
        run, target=Target(run.spark, run.source, run.target.root, **options)
    )


def advance_run_time(run, days: int):
    run_time = run.settings.run_time + timedelta(days)
    return replace(run, settings=replace(run.settings, run_time=run_time))


def list_parquet_files(run, table_name: str) -> set[str]:
    folder = Path(run.target.stored(table_name).folder.removeprefix("file:"))
    return {str(file.relative_to(folder)) for file in folder.rglob("*.parquet")}


def count_rows_outside_files(run, table_name: str, files: set[str]) -> int:
    return run.target.located(table_name).filter(~F.col(FILE).isin(files)).count()


def make_appointments(day_offsets: range) -> list[dict]:
    today = date(2024, 1, 15)
    return [
        {
            "id": offset,
            "appointment_date": today + timedelta(offset),
            "appointment_status_id": 2,
        }
        for offset in day_offsets
    ]


@pytest.mark.parametrize("export", ["sample_export", "awkward_export"])
def test_two_refreshes_match_expected_sql_and_second_is_incremental(
    spark, request, export
):
    folder = request.getfixturevalue(export)
    refreshed_df = refresh_stored_target(spark, folder)
    assert_matches_sql(
        refreshed_df.drop("rewritten"), load_expected_sql("refreshed_values"), folder
    )
    rows = refreshed_df.collect()
    assert all(row.rewritten for row in rows if row.changed_on == date(2024, 1, 16))
    assert not any(row.rewritten for row in rows if row.target_table == LINKS_TABLE)
    assert not any(
        row.rewritten for row in rows if row.status == 4 and row.changed_on is None
    )


def test_rerun_writes_only_new_rows_and_month_due_for_refresh(make_run):
    start = datetime(2019, 5, 1)
    surgery_fields = {"start_at": start, "appointment_type_id": 193}
    source_rows = [{"appointment_id": n, **surgery_fields} for n in range(11)]
    run = make_run(
        appointments=make_appointments(range(-900, 100)), appointment=source_rows[:1]
    )
    loaders = {"appointments": load_appointments, "surgeries": load_surgeries}
    for table_name, load in loaders.items():
        initial_rows = to_multiset(load(run))
        versions = run.target.stored(table_name).versions()
        assert (
            to_multiset(load(run)) == initial_rows
            and run.target.stored(table_name).versions() == versions
        )

    files_before = {
        table_name: run.target.stored(table_name).files() for table_name in loaders
    }
    later_run = replace(
        advance_run_time(run, 10), source=make_run(appointment=source_rows).source
    )
    statuses_df = load_appointments(later_run).select("appointment_status_id")
    assert to_multiset(statuses_df) == {(4,): 910, (1,): 90, (None,): 11}
    assert (
        count_rows_outside_files(run, "appointments", files_before["appointments"])
        == 10 + 17
    )
    assert load_surgeries(later_run).count() == 11
    assert count_rows_outside_files(run, "surgeries", files_before["surgeries"]) == 10


def test_elect_primaries_rewrites_only_files_with_changed_flags(spark, make_run):
    def make_links(start: int, end: int):
        key_exprs = "id % 1000 AS patient_id", "1 AS contact_id", "3 AS contact_type_id"
        return spark.range(start, end, 1, 1).selectExpr(
            "id", *key_exprs, "1 AS is_primary", *UNEDITED_AUDIT_EXPRS
        )

    run = reopen_run(make_run(), rows_per_file=100)
    run.target.replace(LINKS_TABLE, make_links(0, 1_010))
    files_before = run.target.stored(LINKS_TABLE).files()
    flags_df = elect_primaries(run).selectExpr("id < 1000", "is_primary")
    assert to_multiset(flags_df) == {(True, 1): 1_000, (False, 0): 10}
    assert count_rows_outside_files(run, LINKS_TABLE, files_before) == 10
    versions = run.target.stored(LINKS_TABLE).versions()
    elect_primaries(run)
    assert run.target.stored(LINKS_TABLE).versions() == versions
    assert reopen_run(run).target.highest_id(LINKS_TABLE) == 1_009


def test_failed_refresh_preserves_data_and_retry_leaves_no_orphan_files(make_run):
    run = make_run(appointments=make_appointments(range(-50, 50)))
    refresh_target(run)
    rows_before = to_multiset(run.target["appointments"])
    next_day_run = advance_run_time(run, 1)

    def inject_write_failure(df, **_):
        return df.withColumn("reminders", F.raise_error("disk full").cast("int"))

    with patch("chartferry.plans.appointments.by_due_date", inject_write_failure):
        with pytest.raises(PySparkException, match="disk full"):
            refresh_target(next_day_run)
    assert to_multiset(run.target["appointments"]) == rows_before

    result = refresh_target(next_day_run)["appointments"]
    assert (result.files_replaced, result.left_over) == (1, [])
    assert to_multiset(run.target["appointments"].select("appointment_status_id")) == {
        (4,): 51,
        (1,): 49,
    }
    assert (
        list_parquet_files(run, "appointments")
        == run.target.stored("appointments").files()
    )
    assert not any(
        result.files_written for result in refresh_target(next_day_run).values()
    )


def test_stale_files_from_earlier_run_are_reported_but_not_deleted(make_run):
    run = make_run(appointments=make_appointments(range(-5, 5)))
    refresh_target(run)
    files_before = list_parquet_files(run, "appointments")
    (stale_file,) = refresh_target(advance_run_time(reopen_run(run), 1))[
        "appointments"
    ].left_over
    assert files_before < list_parquet_files(run, "appointments")
    Path(stale_file.removeprefix("file:")).unlink()
    assert to_multiset(run.target["appointments"].select("id")) == to_multiset(
        (n,) for n in range(-5, 5)
    )


def assert_compact(run, table_name: str, sort_key: str, max_rows_per_file: int) -> None:
    per_file = run.target.located(table_name).groupBy(FILE)
    file_stats = per_file.agg(F.min(sort_key), F.max(sort_key), F.count("*")).collect()
    assert max(count for *_, count in file_stats) <= max_rows_per_file
    assert len(file_stats) <= math.ceil(
        2 * sum(count for *_, count in file_stats) / max_rows_per_file
    )
    key_ranges = sorted(stats[1:3] for stats in file_stats if stats[1] is not None)
    assert all(previous[1] <= current[0] for previous, current in pairwise(key_ranges))
    assert list_parquet_files(run, table_name) == {stats[0] for stats in file_stats}


def test_compaction_range_partitions_batches_and_skips_compacted_files(spark, make_run):
    run = reopen_run(make_run(), rows_per_file=200)
    table_name = "appointments"
    sort_key = "src_appointment_id"
    lineage_expr = f"CASE id % 3 WHEN 0 THEN '42' WHEN 1 THEN string(id * 37 % 1000) END AS {sort_key}"
    for batch in range(4):
        batch_df = spark.range(batch, 1_500, 4, 2).selectExpr(
            "id", lineage_expr, *UNEDITED_AUDIT_EXPRS
        )
        run.target.stored(table_name).append(batch_df)
    rows_before = to_multiset(run.target[table_name])
    dtypes = run.target[table_name].dtypes
    with pytest.raises(SimulatedCrash), patch.object(
        storage, "remove", side_effect=SimulatedCrash
    ):
        compact_tables(run)
    assert to_multiset(run.target[table_name]) == rows_before
    assert compact_tables(run)[table_name].files_written == 0
    assert_compact(run, table_name, sort_key, 200)
    assert (
        to_multiset(run.target[table_name]) == rows_before
        and run.target.stored(table_name).read().dtypes == dtypes
    )

    compacted_files = run.target.stored(table_name).files()
    for batch in range(2):
        new_ids_df = spark.range(2_000 + batch, 2_050, 2, 1)
        run.target.append(
            table_name,
            new_ids_df.selectExpr(
                "id", f"'999' || id AS {sort_key}", *UNEDITED_AUDIT_EXPRS
            ),
        )
    compact_tables(run)
    assert_compact(run, table_name, sort_key, 200)
    assert (
        run.target[table_name].count() == 1_550
        and count_rows_outside_files(run, table_name, compacted_files) == 50
    )


def test_compaction_rewrites_only_one_contiguous_key_range():
    full_files = [
        FileRange(name, 8, 10 * n, 10 * n + 9) for n, name in enumerate("abcde")
    ]
    null_key_files = [
        FileRange("natives", 9, None, None),
        FileRange("few natives", 1, None, None),
    ]
    small_files = [FileRange("early", 2, 12, 13), FileRange("late", 2, 31, 32)]
    assert select_files_to_keep(
        [*full_files, *null_key_files, *small_files], limit=10
    ) == {"a", "e", "natives"}
    assert (
        select_files_to_keep([*full_files, FileRange("wide", 8, -1, 41)], limit=10)
        == set()
    )
    assert select_files_to_keep(full_files, limit=7) == set()


def test_compaction_completes_interrupted_load_first(make_run):
    run = make_run(
        person=[{"person_id": 1}],
        patient=[{"patient_id": 7, "person_id": 1}],
        patients=[{"id": 3}],
    )
    with pytest.raises(SimulatedCrash), stop_at("episodes"):
        load_patients(run)
    compact_tables(run, ["appointments"])
    assert run.target["episodes"].isEmpty()
    compact_tables(run)
    load_patients(run)
    assert to_multiset(run.target["patients"].select("id")) == to_multiset([(3,), (4,)])
    assert run.target["episodes"].select("patient_id").collect() == [(4,)]


def test_replaced_files_are_retained_for_concurrent_readers_until_next_compaction(
    spark, make_run
):
    run = make_run()
    for key in range(3):
        run.target.stored("titles").append(spark.range(key, key + 1, 1, 1))
    snapshot_df = run.target["titles"]
    compact_tables(run, ["titles"], has_readers=True)
    assert len(snapshot_df.collect()) == 3
    compact_tables(run, ["titles"], has_readers=True)
    assert len(list_parquet_files(run, "titles")) == 1

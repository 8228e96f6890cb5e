"""Tests that deletes and repairs on a persisted target rewrite only files with changed rows."""

from datetime import date

import pytest

from chartferry.plans.appointments import upcoming_visit_partitioner
from chartferry.sources.target import FILE
from tests.comparison import to_multiset
from tests.failures import SimulatedCrash, stop_at
from tests.test_upkeep import make_appointments, reopen_run, count_rows_outside_files

ROWS, ROWS_PER_FILE = 1_000, 100


@pytest.fixture
def run(make_run):
    insurers = [{"id": 5, "src_insurer_id": "50"}]
    return reopen_run(
        make_run(insurance_companies=insurers), rows_per_file=ROWS_PER_FILE
    )


def store(run, table_name: str, *column_exprs: str) -> set[str]:
    run.target.replace(
        table_name, run.spark.range(0, ROWS, 1, 10).selectExpr("id", *column_exprs)
    )
    return run.target.stored(table_name).files()


def read_archived_ids(run, table_name: str):
    return to_multiset(run.target.archive(table_name).read().select("id"))


def test_delete_rewrites_only_affected_file_and_noop_delete_writes_nothing(spark, run):
    original_files = store(run, "episodes")
    target = run.target
    target.remove("episodes", spark.range(-3, 0))
    assert len(target.stored("episodes").versions()) == 1
    target.remove("episodes", spark.range(ROWS - 2, ROWS + 5))
    assert (
        count_rows_outside_files(run, "episodes", original_files) == ROWS_PER_FILE - 2
    )
    assert to_multiset(target["episodes"].select("id")) == to_multiset(
        (n,) for n in range(ROWS - 2)
    )
    assert read_archived_ids(run, "episodes") == to_multiset([(ROWS - 2,), (ROWS - 1,)])
    assert target.highest_id("episodes") == ROWS - 3


def test_interrupted_delete_retried_with_more_rows_archives_each_row_once(spark, run):
    store(run, "episodes")
    with pytest.raises(SimulatedCrash), stop_at("episodes"):
        run.target.remove("episodes", spark.range(2))
    assert run.target["episodes"].count() == ROWS
    run.target.remove("episodes", spark.range(4))
    assert read_archived_ids(run, "episodes") == to_multiset((n,) for n in range(4))


def test_delete_preserves_upcoming_appointment_partitioning(spark, make_run):
    run = make_run(appointments=make_appointments(range(-5, 5)))
    target = run.target
    partitioner = upcoming_visit_partitioner(run.settings)
    target.replace("appointments", target["appointments"], partitioner)
    target.remove("appointments", spark.range(-1, 1), partitioner)
    rows = target.located("appointments").select("appointment_date", FILE).collect()
    assert len(rows) == 8
    assert all(("=past/" in path) == (day < date(2024, 1, 15)) for day, path in rows)

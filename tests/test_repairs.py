"""Tests that repairs update the tables and archive correctly and are idempotent."""

import pytest

from chartferry.audits.integrity import find_orphaned_target_rows
from chartferry.plans.lists import load_insurers
from chartferry.repairs import appointments
from chartferry.run import open_dry_run
from chartferry.sources.export import union_tables
from tests.comparison import to_multiset
from tests.failures import prune_old_versions


@pytest.fixture
def run(spark, larger_export):
    return open_dry_run(spark, larger_export)


def ids(tables, names):
    return to_multiset(union_tables(tables, names, "id"))


def read_archived_ids(run, names):
    return ids({name: run.target.archive(name).read() for name in names}, names)


def test_merge_appointments_upserts_all_rows_except_conflicts(run):
    first_actions = to_multiset(appointments.merge_appointments(run).select("action"))
    assert set(first_actions) == {
        ("inserted",),
        ("updated",),
        ("conflict",),
        ("unchanged",),
    }
    conflicts = run.target.report("appointment_conflicts").read().collect()
    assert len(conflicts) == first_actions["conflict",]
    assert all(row.in_source != row.in_target for row in conflicts)
    assert (
        run.target.added("appointments")
        .dropna(subset=["patient_id", "reminders"])
        .count()
        > 0
    )

    rerun_actions = to_multiset(appointments.merge_appointments(run).select("action"))
    assert set(rerun_actions) == {("conflict",), ("unchanged",)}
    assert rerun_actions.total() == first_actions.total()


def test_link_backfill_updates_only_reported_rows(run):
    before = to_multiset(run.target["appointments"])
    backfilled_df = appointments.fill_appointment_links(run)
    after = to_multiset(run.target["appointments"])
    assert after.total() == before.total()
    assert (
        {row[0] for row in after - before}
        == {row.id for row in backfilled_df.collect()}
        != set()
    )
    assert appointments.fill_appointment_links(run).count() == 0


def test_deleted_rows_remain_archived_after_version_pruning(make_run):
    run = make_run(titles=[{"id": key} for key in (1, 2, 3)])
    for key in (1, 2, 3):
        run.target.remove("titles", run.spark.range(key, key + 1))
        prune_old_versions(run.target.stored("titles"))
    assert to_multiset(run.target.archive("titles").read().select("id")) == to_multiset(
        [(1,), (2,), (3,)]
    )

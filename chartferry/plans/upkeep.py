"""Refresh and compact a stored target to keep it current and fast during a multi-week cutover.

Both jobs write only the files that need to change. Each table is updated atomically, so an
interruption leaves it readable with no missing or duplicate rows, and a rerun completes the work.
Superseded files written by this run are then deleted. Those from earlier runs are only reported,
for their owner to delete.
"""

from collections.abc import Callable, Collection
from dataclasses import replace
from datetime import timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.operators.columns import map_columns, union_all, union_tagged
from chartferry.plans.appointments import (
    upcoming_visit_partitioner,
    store_appointments,
    store_surgeries,
)
from chartferry.plans.families import finish_children
from chartferry.plans.patient_contacts import LINKS_TABLE, elect_primaries
from chartferry.plans.patients import patient_family
from chartferry.plans.procedures import description_family
from chartferry.run import Run, open_dry_run
from chartferry.schema.target import TARGET_TABLES
from chartferry.scratch import stage
from chartferry.session import map_concurrently
from chartferry.sources.target import FILE
from chartferry.sources.versions import StoredTable

DAILY_UPDATES = {
    "appointments": store_appointments,
    "surgeries": store_surgeries,
    LINKS_TABLE: elect_primaries,
}


class Outcome(NamedTuple):
    """A job's file counts for one table. ``left_over`` lists superseded paths from earlier runs."""

    files_kept: int
    files_written: int
    files_replaced: int
    left_over: list[str]


def refresh_target(run: Run) -> dict[str, Outcome]:
    """Repair surgery dates, recompute statuses as of the run date and update primary link flags."""

    def refresh_table(name: str) -> Outcome:
        return write_with_cleanup(
            run.target.stored(name), partial(DAILY_UPDATES[name], run)
        )

    return dict(
        zip(DAILY_UPDATES, map_concurrently(run.spark, refresh_table, DAILY_UPDATES))
    )


def compact_tables(
    run: Run, names: Collection[str] = TARGET_TABLES, has_readers: bool = False
) -> dict[str, Outcome]:
    """Compact the written tables to the target's file size, range-partitioned by lineage.

    An interrupted load is detected by its directory, so it is completed before that is compacted.
    """
    for family in (patient_family(run.settings), description_family(run.settings)):
        if any(name in names for name in (family.parent, *family.children)):
            finish_children(run, family)
    written_tables = [name for name in names if run.target.stored(name).versions()]

    def compact_table(name: str) -> Outcome:
        return write_with_cleanup(
            run.target.stored(name), partial(run.target.compact, name), has_readers
        )

    return dict(
        zip(written_tables, map_concurrently(run.spark, compact_table, written_tables))
    )


def write_with_cleanup(
    table: StoredTable, write: Callable[[], object], has_readers: bool = False
) -> Outcome:
    """Call ``write`` to update ``table``, then delete the superseded files.

    If other jobs read the table (``has_readers``), deletion is deferred until the next call.
    """
    before = table.files() if table.versions() else set()
    leftover_paths = table.remove_superseded() if has_readers else []
    write()
    if not has_readers:
        leftover_paths = table.remove_superseded()
    after = table.files()
    return Outcome(
        len(after & before), len(after - before), len(before - after), leftover_paths
    )


def refresh_stored_target(spark: SparkSession, export_dir: str) -> DataFrame:
    """Dry-run two daily refreshes; report when each row changed and if the second rewrote it."""
    run = open_dry_run(spark, export_dir)
    target, first_day = run.target, run.settings.today
    tracked_columns = {
        "appointments": {"status": "appointment_status_id"},
        "surgeries": {"status": "surgery_status_id", "surgery_date": "surgery_date"},
        LINKS_TABLE: {"is_primary": "is_primary"},
    }

    def write_table(name: str) -> None:
        target.replace(
            name, target[name], upcoming_visit_partitioner(run.settings, name)
        )

    def build_snapshot(label: str) -> DataFrame:
        tables = {
            t: map_columns(target.located(t), "id", FILE, **cols)
            for t, cols in tracked_columns.items()
        }
        value_exprs = (
            f"struct(status, surgery_date, is_primary) AS {label}",
            f"{FILE} AS {label}_file",
        )
        return union_tagged(tables, "target_table").selectExpr(
            "target_table", "id", *value_exprs
        )

    map_concurrently(spark, write_table, tracked_columns)
    snapshots, settings = [], run.settings
    for label in ("exported", "first"):
        snapshots.append(stage(build_snapshot(label)))
        refresh_target(replace(run, settings=settings))
        settings = replace(settings, run_time=settings.run_time + timedelta(days=1))
    all_snapshots = union_all([*snapshots, build_snapshot("second")])
    key_columns = all_snapshots.columns[:2]
    value_columns = all_snapshots.columns[2:]
    day_offset = F.expr(
        "CASE WHEN second != first THEN 1 WHEN first != exported THEN 0 END"
    )
    return (
        all_snapshots.groupBy(key_columns)
        .agg(
            *(F.any_value(name, ignoreNulls=True).alias(name) for name in value_columns)
        )
        .select(
            *key_columns,
            "second.*",
            F.date_add(F.lit(first_day.isoformat()), day_offset).alias("changed_on"),
            F.expr("second_file != first_file AS rewritten"),
        )
    )

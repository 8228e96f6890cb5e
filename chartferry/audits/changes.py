"""Report a migration's changes to the target for sign-off before publishing."""

from pyspark.sql import DataFrame, SparkSession

from chartferry.documents.copying import prepare_dry_run_roots
from chartferry.operators.changes import (
    DELETE,
    UPDATE,
    apply_changes,
    row_changes,
    same_rows,
)
from chartferry.operators.columns import union_tagged
from chartferry.operators.grouping import one_row_each
from chartferry.plans.practice import TABLE_STEPS, run_migration
from chartferry.repairs.patients import translate_insurers
from chartferry.run import Run, open_dry_run
from chartferry.schema.names import DECLARED_NAMES
from chartferry.schema.target import TARGET_TABLES
from chartferry.session import map_concurrently
from chartferry.sources.target import Target


class ChangeReplayError(RuntimeError):
    """Raised when replaying a table's stored changes does not reproduce its migrated state."""


def record_changes(run: Run) -> DataFrame:
    """Write and validate each table's changes since the export, and return a column-level diff.

    The ``changes/<table>`` report holds the full old and new row for every insert, update and
    delete. The ``gained_columns`` report lists the columns missing from the export.

    In the diff, an insert or delete is one row with ``column_name`` set to ``*``. An update is one
    row per changed exported or lineage column. Rows are matched on id, so a reused id is reported
    as an update.
    """
    target = run.target
    change_dfs = map_concurrently(
        run.spark, lambda name: _get_validated_changes(target, name), TARGET_TABLES
    )
    added_columns = [
        (name, column)
        for name in TARGET_TABLES
        for column in target.gained_columns(name)
    ]
    tables, columns = ([pair[i] for pair in added_columns] for i in range(2))
    added_columns_df = one_row_each(run.spark, target_table=tables, column_name=columns)
    string_columns = (
        added_columns_df[name].cast("string") for name in added_columns_df.columns
    )
    target.report("gained_columns").replace(added_columns_df.select(*string_columns))
    diffs = {
        name: _get_column_changes(name, changes)
        for name, changes in zip(TARGET_TABLES, change_dfs)
    }
    return union_tagged(diffs, "target_table")


def _get_validated_changes(target: Target, name: str) -> DataFrame:
    before_df = target.original(name)
    after_df = target[name]
    changes = target.report(f"changes/{name}").replace(row_changes(before_df, after_df))
    if not same_rows(apply_changes(before_df, changes), after_df):
        raise ChangeReplayError(
            f"The changes to {name} do not lead to its rows. Does an id repeat?"
        )
    return changes


def _get_column_changes(name: str, changes: DataFrame) -> DataFrame:
    table = TARGET_TABLES[name]

    def build_change_struct(column: str, old: str, new: str) -> str:
        values = f"string({old}) AS old_value, string({new}) AS new_value"
        return f"('{column}' AS column_name, {values})"

    diff_exprs = []
    for column, data_type in (table.columns | DECLARED_NAMES.may_lack(name)).items():
        template = (
            "substring_index({}, '.', 1)" if data_type == "timestamp_ntz" else "{}"
        )
        old, new = f"old.{column}", f"new.{column}"
        change_struct = build_change_struct(
            column, template.format(old), template.format(new)
        )
        diff_exprs.append(f"IF({old} <=> {new}, NULL, {change_struct})")
    lineage = table.lineage
    key_expr = (
        f"IF(action = '{DELETE}', old.{lineage}, new.{lineage})" if lineage else "NULL"
    )

    def explode_changes(condition: str, array_expr: str) -> DataFrame:
        columns = (
            "id",
            "action",
            f"string({key_expr}) AS src_key",
            f"inline({array_expr})",
        )
        return changes.filter(condition).selectExpr(*columns)

    # Handle inserts and deletes separately so that their other columns are pruned from the scan.
    updates_df = explode_changes(
        f"action = '{UPDATE}'", f"array_compact(array({', '.join(diff_exprs)}))"
    )
    inserts_deletes_df = explode_changes(
        f"action != '{UPDATE}'", f"array({build_change_struct('*', 'NULL', 'NULL')})"
    )
    diff_df = updates_df.union(inserts_deletes_df)
    return diff_df.select(
        "id", "column_name", "action", "src_key", "old_value", "new_value"
    )


def list_target_changes(spark: SparkSession, export_dir: str) -> DataFrame:
    """Dry-run the table migration, including insurer mapping, and return every change."""
    run = open_dry_run(spark, export_dir)
    run_migration(run, prepare_dry_run_roots(run), TABLE_STEPS)
    translate_insurers(run)
    return record_changes(run)

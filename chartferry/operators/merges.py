"""Inserts, updates and deletes as transformations returning the new rows or the updated table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartferry.functions.lineage import is_unedited, source_key
from chartferry.operators.columns import as_list
from chartferry.operators.joins import filter_new_rows
from chartferry.operators.numbering import Order, assign_ids, flag_first, max_id
from chartferry.operators.pruning import prune_to_keys
from chartferry.operators.skew import spread_join
from chartferry.session import run_concurrently


def assign_next_ids(df: DataFrame, table: DataFrame, order_by: Order) -> DataFrame:
    """Assign sequential ids to ``df``, starting after the maximum id in ``table``."""
    last_id, numbered = run_concurrently(
        df.sparkSession,
        lambda: max_id(table),
        lambda: assign_ids(df, order_by, {"id": 0}),
    )
    return numbered.withColumn("id", F.col("id") + last_id)


def filter_new_then_assign_ids(
    df: DataFrame, table: DataFrame, lineage_col: str, tiebreakers: Order = ()
) -> DataFrame:
    """Return the rows not yet in ``table``, with sequential ids ordered by ``lineage_col``."""
    return assign_next_ids(
        filter_new_rows(df, table, lineage_col), table, [lineage_col, *tiebreakers]
    )


def assign_ids_then_filter_new(
    df: DataFrame, table: DataFrame, lineage_col: str
) -> DataFrame:
    """Assign ids to all rows, then drop those already in ``table``, leaving gaps in the sequence.

    ``lineage_col`` must hold a unique integer key, possibly stored as a string. Only the keys are
    sorted and compared with the table, so the full rows are shuffled only once.
    """
    keyed = df.withColumn("_key", F.col(lineage_col).cast("bigint"))
    return keyed.join(pending_ids(df, table, lineage_col, "_key"), "_key").drop("_key")


def pending_ids(
    df: DataFrame, table: DataFrame, lineage_col: str, key: str
) -> DataFrame:
    """Return only the key-to-id mapping used by :func:`assign_ids_then_filter_new`.

    The result has the lineage value as an integer column named ``key``, and the assigned ``id``.
    """
    ids = assign_next_ids(
        df.select(F.col(lineage_col).cast("bigint").alias(key)), table, [key]
    )
    pruned = prune_to_keys(
        table.select(lineage_col), lineage_col, df.select(lineage_col)
    )
    existing_keys = pruned.select(source_key(F.col(lineage_col)).alias(key)).distinct()
    return ids.join(existing_keys, key, "left_anti")


def replace_migrated(
    df: DataFrame, table: DataFrame, lineage_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return the native rows of ``table`` and all of ``df`` numbered after them, for a reload."""
    native = table.filter(F.col(lineage_col).isNull())
    return native, assign_next_ids(df, native, [lineage_col])


def create_child_rows(
    parents: DataFrame, foreign_key: str, last_parent_id: int, last_child_id: int
) -> DataFrame:
    """Create one child row per new parent, referencing it through ``foreign_key``.

    Child ids continue their table's sequence at a fixed offset from the parent ids, avoiding a sort.
    """
    child_id = F.col("id") - last_parent_id + last_child_id
    return parents.select(child_id.alias("id"), F.col("id").alias(foreign_key))


def update_from(
    table: DataFrame,
    changes: DataFrame,
    on: str | Sequence[str],
    guard: Column | None = None,
) -> DataFrame:
    """Overwrite columns of ``table`` with the same-named columns of ``changes``.

    ``changes`` must have at most one row per key. Unmatched rows, and rows where ``guard``
    is not true, are left unchanged.
    """
    keys = as_list(on)
    update_cols = [name for name in changes.columns if name not in keys]
    updates = changes.select(*keys, F.struct(*update_cols).alias("_new"))
    new_row = F.col("_new")
    should_update = (
        new_row.isNotNull() if guard is None else new_row.isNotNull() & guard
    )
    values = {
        name: F.when(should_update, new_row[name]).otherwise(F.col(name))
        for name in update_cols
    }
    if keys == ["id"]:
        joined = table.join(updates, keys, "left")
    else:
        joined = spread_join(table, updates, keys, "left")
    return joined.withColumns(values).select(*table.columns)


def update_unedited(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply ``changes`` by id, skipping rows that staff have edited."""
    return update_from(table, changes, "id", guard=is_unedited())


def adopt_lineage(table: DataFrame, lineage_col: str) -> DataFrame:
    """Backfill each native row's lineage from the lowest-id migrated row with the same ``name``.

    Name comparison ignores case and trailing spaces, matching the target database's collation.
    """
    keyed = table.withColumn("_name", F.lower(F.rtrim("name")))
    is_migrated = F.col(lineage_col).isNotNull()
    lineage_by_name = (
        keyed.filter(is_migrated)
        .groupBy("_name")
        .agg(F.min_by(lineage_col, "id").alias(lineage_col))
    )
    return update_from(keyed, lineage_by_name, "_name", guard=~is_migrated).drop(
        "_name"
    )


def deduplicate_by_lineage(table: DataFrame, lineage_col: str) -> DataFrame:
    """Keep the row with the lowest id for each lineage value, plus all native rows."""
    flagged = flag_first(table, [lineage_col], "id", "_kept")
    return flagged.filter((F.col("_kept") == 1) | F.col(lineage_col).isNull()).select(
        *table.columns
    )

"""Read and write access to the target tables during a migration."""

import copy
from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartferry.operators.columns import ensure_columns, missing_columns
from chartferry.operators.merges import update_from
from chartferry.operators.pruning import prune_to_max, prune_to_keys
from chartferry.operators.validation import find_rule_violations, raise_first_reject
from chartferry.schema.names import DECLARED_NAMES, TargetNames
from chartferry.schema.rules import build_insert_rules
from chartferry.schema.target import TARGET_TABLES
from chartferry.sources.compaction import compact
from chartferry.sources.export import SchemaMismatch, TableProvider
from chartferry.sources.layout import ROWS_PER_FILE, Layout
from chartferry.sources.versions import ADDED, StoredTable, file_name

FILE, _BEFORE = "_file", "_before"

Transform = Callable[[DataFrame], DataFrame]


class Target:
    """Reads each table from ``exported`` until it is first written, and from ``root`` after that.

    The export is read-only, and written tables are independent of it. Under ``root``, ``tables``
    holds the table data, ``archive`` the rows deleted by repairs and ``reports`` the records that
    jobs flagged for manual review. Exported and written tables use the target's physical column
    names, configured by ``names``; jobs see the declared column names.
    """

    def __init__(
        self,
        spark: SparkSession,
        exported: TableProvider,
        root: str,
        enforce_widths: bool = False,
        names: TargetNames = DECLARED_NAMES,
        rows_per_file: int = ROWS_PER_FILE,
    ):
        self.spark = spark
        self.root = root
        self.names = names
        self._exported = exported
        self._enforce_widths = enforce_widths
        self._rows_per_file = rows_per_file
        self._made: set[str] = set()
        self._originals: dict[str, DataFrame] = {}
        self._highest_ids: dict[str, int | None] = {}
        self._shown: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._shown:
            return self._shown[name]
        table = self.stored(name)
        if not table.versions():
            return self.original(name)
        return self._as_declared(name, table.read(self._own_schema(name)))

    def located(self, name: str) -> DataFrame:
        """Read a written table with a ``FILE`` column identifying each row's data file."""
        df = self.stored(name).read(self._own_schema(name))
        return self._as_declared(name, df.withColumn(FILE, file_name()))

    def showing(self, **subsets: DataFrame) -> "Target":
        """Return a view that reads the given tables from ``subsets`` and makes them append-only."""
        view = copy.copy(self)
        view._shown = subsets
        return view

    def original(self, name: str) -> DataFrame:
        """Return the exported table, adding any missing lineage or other declared columns."""
        if name not in self._originals:
            declared_columns = TARGET_TABLES[name].all_columns
            self._originals[name] = ensure_columns(
                self._as_exported(name), declared_columns
            )
        return self._originals[name]

    def gained_columns(self, name: str) -> list[str]:
        """Return the declared columns that are missing from the export."""
        exported_columns = self._as_exported(name).columns
        return list(missing_columns(exported_columns, TARGET_TABLES[name].all_columns))

    def highest_id(self, name: str, before: int | None = None) -> int:
        """Return the max id or 0, now or ``before`` a version. Scans appends incrementally."""
        table = self.stored(name)
        cache = self._highest_ids
        versions = [v for v in table.versions() if before is None or v.number < before]
        *_, previous, latest = None, name, *(version.path for version in versions)
        if latest not in cache:
            if len(versions) > 1 and versions[-1].kind == ADDED and previous in cache:
                df = self.spark.read.schema("id bigint").parquet(latest)
                prev_max = cache[previous]
            else:
                df = (
                    table.read("id bigint", before) if versions else self.original(name)
                )
                prev_max = None
            pruned_df = prune_to_max(df, "id")
            cache[latest] = pruned_df.agg(
                F.greatest(F.max("id"), F.lit(prev_max))
            ).first()[0]
        return cache[latest] or 0

    def added(self, name: str) -> DataFrame:
        """Return the rows whose ids are not in the export."""
        return self[name].join(self.original(name), "id", "left_anti")

    def stored(self, name: str) -> StoredTable:
        key = TARGET_TABLES[name].lineage or "id"
        return self.table_at(f"tables/{name}", self.names.own(name).get(key, key))

    def archive(self, name: str) -> StoredTable:
        return self.table_at(f"archive/{name}")

    def report(self, name: str, key: str | None = None) -> StoredTable:
        return self.table_at(f"reports/{name}", key)

    def table_at(self, place: str, key: str | None = None) -> StoredTable:
        """Return the table at path ``place`` under the root, laid out for lookups by ``key``."""
        layout = Layout(key, self._rows_per_file)
        return StoredTable(self.spark, f"{self.root}/{place}", layout, self._made)

    def checked(self, name: str, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table schema, raising if any row violates an insert rule."""
        conformed_df = self._conformed(name, df)
        rules = build_insert_rules(TARGET_TABLES[name], self._enforce_widths)
        raise_first_reject(
            TARGET_TABLES[name],
            conformed_df,
            find_rule_violations(conformed_df, "id", rules),
        )
        return conformed_df

    def append(self, name: str, df: DataFrame, label: str = "") -> DataFrame:
        """Validate ``df``, append it to the table and return the written rows."""
        valid_df = self.checked(name, df)
        table = self.stored(name)
        if not table.versions():
            table.replace(self._as_own(name, self.original(name)))
        return self._as_declared(
            name, table.append(self._as_own(name, valid_df), label)
        )

    def replace(
        self, name: str, df: DataFrame, arrange: Transform | None = None
    ) -> DataFrame:
        """Write ``df`` as the table's next version and return it. ``arrange`` partitions it."""
        return self._write(name, df, arrange, kept=())

    def revise(
        self,
        name: str,
        transform: Transform,
        columns: Sequence[str],
        inserts: DataFrame | None = None,
        arrange: Transform | None = None,
        ids: DataFrame | None = None,
    ) -> DataFrame:
        """Update ``columns`` via ``transform``, add validated ``inserts`` and return the table.

        ``transform`` must be row-wise and pass all other columns through. It is first evaluated on
        just the columns it needs, and only files with changed values are rewritten (copy-on-write).
        The write is skipped if there are no changes or inserts. If only rows whose ``id`` is in
        ``ids`` can change, files without those ids are pruned from the scan.
        """
        df, kept = self[name], ()
        if self.stored(name).versions():
            changed_files = _find_changed_files(
                self._searched(name, ids), transform, columns
            )
            if not changed_files and (inserts is None or inserts.isEmpty()):
                return df
            df, kept = self._taken_out(name, changed_files)
        updated_df = transform(df)
        if inserts is not None:
            updated_df = self._conformed(name, updated_df).unionByName(inserts)
        written_df = self._write(name, updated_df, arrange, kept)
        return self[name] if kept else written_df

    def update(
        self,
        name: str,
        changes: DataFrame,
        inserts: DataFrame | None = None,
        arrange: Transform | None = None,
        guard: Column | None = None,
    ) -> DataFrame:
        """Apply materialized ``changes`` (an ``id`` plus new column values) using :meth:`revise`.

        If a ``guard`` condition is given, only rows for which it is true are updated.
        """
        transform = partial(update_from, changes=changes, on="id", guard=guard)
        return self.revise(
            name, transform, changes.drop("id").columns, inserts, arrange, changes
        )

    def compact(self, name: str) -> None:
        """Compact a written table into fewer files, range-partitioned by lineage key."""
        compact(self.stored(name), self._own_schema(name))

    def remove(
        self, name: str, ids: DataFrame, arrange: Transform | None = None
    ) -> None:
        """Archive and delete the rows whose ``id`` is in the materialized DataFrame ``ids``.

        Only files containing matching rows are rewritten, so none are if no rows match.
        """
        df, kept, matched_files = self[name], (), None
        if self.stored(name).versions():
            matched_files = _collect_file_names(
                self._searched(name, ids).join(ids, "id", "left_semi")
            )
            df, kept = self._taken_out(name, matched_files)
        self._archive_rows(name, df.join(ids, "id", "left_semi"))
        if matched_files is None or matched_files:
            self._write(name, df.join(ids, "id", "left_anti"), arrange, kept)

    def _archive_rows(self, name: str, df: DataFrame) -> None:
        """Archive the rows that the table's next write will delete. Idempotent across retries."""
        last_version = max(
            (version.number for version in self.stored(name).versions()), default=0
        )
        archive = self.archive(name)
        label = f"after-{last_version}-writes"
        if archive.has(label):
            df = df.join(archive.labelled(label), "id", "left_anti")
        archive.append(df, label)

    def _searched(self, name: str, ids: DataFrame | None) -> DataFrame:
        df = self.located(name)
        return df if ids is None else prune_to_keys(df, "id", ids.select("id"))

    def _taken_out(self, name: str, files: set[str]) -> tuple[DataFrame, set[str]]:
        """Return the rows in ``files`` and the names of the table's remaining files."""
        table = self.stored(name)
        df = table.read_files(files, self._own_schema(name))
        return self._as_declared(name, df), table.files() - files

    def _write(
        self, name: str, df: DataFrame, arrange: Transform | None, kept: Collection[str]
    ) -> DataFrame:
        if name in self._shown:
            raise ValueError(
                f"Only a part of {name} is shown, so it cannot be replaced."
            )
        conformed_df = self._conformed(name, df)
        output_df = self._as_own(
            name, arrange(conformed_df) if arrange else conformed_df
        )
        return self._as_declared(name, self.stored(name).replace(output_df, kept=kept))

    def _as_exported(self, name: str) -> DataFrame:
        df = self._exported[name]
        if column_mapping := self.names.own(name):
            present = {column.lower() for column in df.columns}
            required = (
                TARGET_TABLES[name].columns.keys() - self.names.may_lack(name).keys()
            )
            for column, physical in column_mapping.items():
                if column in present or (
                    column in required and physical.lower() not in present
                ):
                    raise SchemaMismatch(
                        f"{name} should have a column {physical} instead of {column}"
                    )
        return self._as_declared(name, df)

    def _own_schema(self, name: str) -> StructType:
        return self._as_own(name, self.original(name)).schema

    def _as_declared(self, name: str, df: DataFrame) -> DataFrame:
        column_mapping = self.names.declared(name)
        return df.withColumnsRenamed(column_mapping) if column_mapping else df

    def _as_own(self, name: str, df: DataFrame) -> DataFrame:
        column_mapping = self.names.own(name)
        return df.withColumnsRenamed(column_mapping) if column_mapping else df

    def _conformed(self, name: str, df: DataFrame) -> DataFrame:
        fields = {
            column.lower(): (column, dtype)
            for column, dtype in self.original(name).dtypes
        }
        input_columns = {column.lower() for column in df.columns}
        if unknown_columns := sorted(input_columns - fields.keys()):
            raise ValueError(f"{name} has no column {', '.join(unknown_columns)}")
        return df.selectExpr(
            *(
                f"CAST({f'`{column}`' if key in input_columns else 'NULL'} AS {dtype}) `{column}`"
                for key, (column, dtype) in fields.items()
            )
        )


def _find_changed_files(
    df: DataFrame, transform: Transform, columns: Sequence[str]
) -> set[str]:
    before_df = df.withColumn(_BEFORE, F.struct(*columns))
    new_values = F.struct(*columns).cast(before_df.schema[_BEFORE].dataType)
    return _collect_file_names(
        transform(before_df).filter(new_values != F.col(_BEFORE))
    )


def _collect_file_names(df: DataFrame) -> set[str]:
    return {file for (file,) in df.select(FILE).distinct().collect()}

"""Read and write a directory of exported tables."""

from collections.abc import Iterable, Mapping
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.operators.columns import union_all, union_tagged
from chartferry.schema.names import DECLARED_NAMES, TargetNames
from chartferry.schema.source import FILE_STORE, SOURCE_TABLES
from chartferry.schema.table import Table, TargetTable
from chartferry.schema.target import TARGET_TABLES
from chartferry.session import map_concurrently
from chartferry.sources import storage

DECLARED_TABLES: dict[str, Table] = (
    SOURCE_TABLES | TARGET_TABLES | {FILE_STORE.name: FILE_STORE}
)
STACKS = frozenset(table.stack for table in DECLARED_TABLES.values() if table.stack)


class TableProvider(Protocol):
    """Provides tables by name, e.g. an :class:`Export` or a dict of DataFrames."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


class SchemaMismatch(ValueError):
    """A declared column is missing from a stored table or has a different type."""


class Export:
    """Tables stored as ``<folder>/<name>.parquet`` and read with their declared schemas.

    A table without a dedicated file is read from its stack: a file shared by several tables,
    with ``table_name`` as the discriminator column.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = (
                self._stack(name)
                if name in STACKS
                else self._read(DECLARED_TABLES[name])
            )
        return self._tables[name]

    def stored(self, file: str) -> DataFrame:
        """Read a file with its stored schema, regardless of any declared schema."""
        return self.spark.read.parquet(self._path(file))

    def file_of(self, name: str) -> str:
        """Return the file containing a declared table: its dedicated file or its stack."""
        stack = DECLARED_TABLES[name].stack
        return name if stack is None or name in self._files else stack

    def source_files(self) -> list[str]:
        """Return the distinct files that make up the source database."""
        return list(dict.fromkeys(map(self.file_of, SOURCE_TABLES)))

    def verify(
        self, tables: dict[str, Table], names: TargetNames = DECLARED_NAMES
    ) -> None:
        """Raise if a declared column is missing or has the wrong type, rather than read nulls.

        Lineage columns are optional, since a target has none before its first migration, unless
        ``names`` indicates that another tool created them.
        """
        files = {self.file_of(name) for name in tables}
        stored_schemas = {
            file: {c.lower(): t for c, t in self.stored(file).dtypes} for file in files
        }
        for name, table in tables.items():
            is_target = isinstance(table, TargetTable)
            name_overrides, optional = (
                (names.own(name), names.may_lack(name)) if is_target else ({}, {})
            )
            if name_overrides and self.file_of(name) != name:
                raise SchemaMismatch(
                    f"{name} has no column {', '.join(name_overrides.values())} in a stack"
                )
            for column, expected_type in table.columns.items():
                stored_name = name_overrides.get(column, column)
                actual_type = stored_schemas[self.file_of(name)].get(
                    stored_name.lower(), optional.get(column)
                )
                if actual_type != expected_type:
                    raise SchemaMismatch(
                        f"{name}.{stored_name} should be {expected_type} but is {actual_type or 'absent'}"
                    )

    @cached_property
    def _files(self) -> set[str]:
        paths = storage.glob(self.spark, self._path("*"))
        return {path.rsplit("/", 1)[1].removesuffix(".parquet") for path in paths}

    def _path(self, file: str) -> str:
        return f"{self.folder}/{file}.parquet"

    def _read(self, table: Table) -> DataFrame:
        file = self.file_of(table.name)
        if file == table.stack:
            return (
                self[file]
                .filter(f"table_name = '{table.name}'")
                .selectExpr(*table.columns)
            )
        if isinstance(table, TargetTable):
            # Undeclared columns must be preserved when the table is rewritten.
            return self.stored(file)
        return self.spark.read.schema(table.ddl).parquet(self._path(file))

    def _stack(self, name: str) -> DataFrame:
        members = [table for table in DECLARED_TABLES.values() if table.stack == name]
        if name not in self._files and all(
            table.name in self._files for table in members
        ):
            return union_tagged(
                {table.name: self[table.name] for table in members}, "table_name"
            )
        columns = {
            column: dtype
            for table in members
            for column, dtype in table.columns.items()
        }
        ddl = ", ".join(f"{column} {dtype}" for column, dtype in columns.items())
        return self.spark.read.schema(f"table_name string, {ddl}").parquet(
            self._path(name)
        )


def union_tables(
    tables: TableProvider, names: Iterable[str], *columns: str
) -> DataFrame:
    """Union ``columns`` across tables, tagged with ``target_table``. Shared files are read once."""
    tables_by_file: dict[str, list[str]] = {}
    for name in names:
        file = tables.file_of(name) if isinstance(tables, Export) else name
        tables_by_file.setdefault(file, []).append(name)
    dfs = []
    for file, members in tables_by_file.items():
        table_name_col = F.col("table_name") if file in STACKS else F.lit(file)
        df = tables[file].filter(table_name_col.isin(members))
        dfs.append(df.select(table_name_col.alias("target_table"), *columns))
    return union_all(dfs)


def write_export(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> Export:
    """Write ``tables`` to a new export, combining tables that share a stack into one file."""
    files = {
        name: df for name, df in tables.items() if DECLARED_TABLES[name].stack is None
    }
    for stack in STACKS:
        if members := {
            name: df
            for name, df in tables.items()
            if DECLARED_TABLES[name].stack == stack
        }:
            files[stack] = union_tagged(members, "table_name")
    map_concurrently(
        spark, lambda file: files[file].write.parquet(f"{folder}/{file}.parquet"), files
    )
    return Export(spark, folder)

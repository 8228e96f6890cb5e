"""Search for the tables and columns that contain a value."""

import logging
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.operators.columns import sql_literal, quoted, union_all
from chartferry.operators.grouping import one_row_each
from chartferry.run import open_dry_run
from chartferry.scratch import stage
from chartferry.session import map_concurrently
from chartferry.sources.export import STACKS, Export

log = logging.getLogger(__name__)

INTEGER_TYPES = ("int", "bigint")
_SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)
# Spark and JDBC errors for input that is missing, corrupt, of an unsupported type or inaccessible.
_READ_ERROR_PATTERN = re.compile(
    r"\[(FAILED_READ_FILE|CANNOT_READ_FILE|PATH_NOT_FOUND|UNABLE_TO_INFER_SCHEMA|PARQUET_"
    r"|UNRECOGNIZED_SQL_TYPE|JDBC_EXTERNAL_ENGINE_SYNTAX_ERROR)|SQL(SyntaxError|Data)Exception"
)
_PERMISSION_ERROR_PATTERN = re.compile(
    "AccessControlException|AccessDeniedException|Permission denied"
)
_RESOURCE_ERROR_PATTERN = re.compile("OutOfMemoryError|Timeout|ExecutorLostFailure")
_MATCHES_SCHEMA = (
    "term string, table_name string, column_name string, matching_rows bigint"
)


@dataclass(frozen=True)
class Search:
    """Search criteria: match ``terms`` against columns of ``types`` using a SQL ``condition``."""

    terms: Sequence[int | str]
    types: Sequence[str]
    condition: str

    @classmethod
    def values(
        cls, *values: int | str, types: Sequence[str] = INTEGER_TYPES
    ) -> "Search":
        """Create an exact-match search."""
        return cls(values, types, "{cell} = {term}")

    @classmethod
    def patterns(cls, *patterns: str, types: Sequence[str] = INTEGER_TYPES) -> "Search":
        """Create a LIKE substring search: ``_`` matches one character and ``%`` any number."""
        return cls(patterns, types, "string({cell}) LIKE concat('%', {term}, '%')")

    @classmethod
    def texts(cls, *terms: str) -> "Search":
        """Create a case-insensitive literal substring search over string columns."""
        return cls(terms, ("string",), "contains(lower({cell}), lower({term}))")

    def hits(
        self, df: DataFrame, columns: Sequence[str], table_name_expr: str
    ) -> DataFrame:
        """Return one row per matching cell and term. ``table_name_expr`` is a SQL expression."""
        predicates = {
            (name, term): self.condition.format(
                cell=quoted(name), term=sql_literal(term)
            )
            for name in columns
            for term in self.terms
        }
        match_exprs = ", ".join(
            f"if({predicate}, ({sql_literal(str(term))} AS term, {sql_literal(name)} AS column_name), NULL)"
            for (name, term), predicate in predicates.items()
        )
        # Predicate pushdown lets the scan skip whole row groups or use an index.
        matching_df = df.filter(" OR ".join(predicates.values()))
        return matching_df.selectExpr(
            f"{table_name_expr} AS table_name",
            f"inline(array_compact(array({match_exprs})))",
        )


class Skipped(NamedTuple):
    """An unreadable column, or an unreadable table if ``column`` is None."""

    table: str
    column: str | None
    error: str


class SearchResults(NamedTuple):
    """Search output. ``matches`` holds the non-zero row counts per term, table and column."""

    matches: DataFrame
    skipped: list[Skipped]

    def report(self) -> DataFrame:
        """Return the matches, plus a row with the ``error`` for each skipped table or column."""
        matches_df = self.matches.withColumn("error", F.lit(None).cast("string"))
        if not self.skipped:
            return matches_df
        ddl = "table_name string, column_name string, error string"
        return union_all(
            [matches_df, matches_df.sparkSession.createDataFrame(self.skipped, ddl)]
        )


def search_tables(
    spark: SparkSession,
    names: Iterable[str],
    read_table: Callable[[str], DataFrame],
    search: Search,
) -> SearchResults:
    """Search all columns of the requested types in a single scan per table.

    Unreadable tables and columns are logged and listed in ``skipped``; if nothing is readable,
    ``OSError`` is raised. A failed scan is retried on each half of its columns to isolate the
    unreadable ones. Any other failure, such as a lost executor or a full disk, fails the search.
    """
    tables: dict[str, DataFrame] = {}
    skipped: list[Skipped] = []

    def open_table(name: str) -> None:
        try:
            tables[name] = read_table(name)
        except _SPARK_EXCEPTIONS as error:
            if not (
                _is_read_error(error) or _PERMISSION_ERROR_PATTERN.search(str(error))
            ):
                raise
            skipped.append(_record_skipped(name, None, error))

    def scan_columns(column_refs: list[tuple[str, str]]) -> list[DataFrame]:
        try:
            return [stage(_count_matches(tables, column_refs, search))]
        except _SPARK_EXCEPTIONS as error:
            if not _is_read_error(error):
                raise
            if len(column_refs) == 1:
                skipped.append(_record_skipped(*column_refs[0], error))
                return []
        middle = len(column_refs) // 2
        return scan_columns(column_refs[:middle]) + scan_columns(column_refs[middle:])

    map_concurrently(spark, open_table, names)
    searchable_columns = [
        (table, name)
        for table in sorted(tables)
        for name, dtype in tables[table].dtypes
        if dtype in search.types and not (table in STACKS and name == "table_name")
    ]
    match_dfs = scan_columns(searchable_columns) if searchable_columns else []
    if skipped and not match_dfs:
        raise OSError(f"Nothing could be searched: {skipped[0].error}")
    return SearchResults(
        (
            union_all(match_dfs)
            if match_dfs
            else spark.createDataFrame([], _MATCHES_SCHEMA)
        ),
        skipped,
    )


def build_column_catalog(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """List every column of ``tables`` with its data type and whether a value search covers it."""
    columns = [
        (table, name, position, dtype, dtype in INTEGER_TYPES)
        for table, df in tables.items()
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    field_names = ("table_name", "column_name", "position", "data_type", "searchable")
    return one_row_each(spark, **dict(zip(field_names, zip(*columns))))


def _count_matches(
    tables: Mapping[str, DataFrame], column_refs: list[tuple[str, str]], search: Search
) -> DataFrame:
    match_dfs = []
    for table in dict(column_refs):
        # Attribute each row of a stacked table to its original table.
        table_name_expr = "table_name" if table in STACKS else sql_literal(table)
        match_dfs.append(
            search.hits(
                tables[table],
                [c for t, c in column_refs if t == table],
                table_name_expr,
            )
        )
    grouped = union_all(match_dfs).groupBy("term", "table_name", "column_name")
    return grouped.agg(F.count("*").alias("matching_rows"))


def _is_read_error(error: Exception) -> bool:
    return bool(
        _READ_ERROR_PATTERN.search(message := str(error))
    ) and not _RESOURCE_ERROR_PATTERN.search(message)


def _record_skipped(table: str, column: str | None, error: Exception) -> Skipped:
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    skipped = Skipped(table, column, message.strip().splitlines()[0])
    log.warning("Skipped %s.%s: %s", table, column or "*", skipped.error)
    return skipped


def _search_export(spark: SparkSession, export_dir: str, search: Search) -> DataFrame:
    run = open_dry_run(spark, export_dir)
    results = search_tables(spark, run.source.source_files(), run.source.stored, search)
    if results.skipped:
        report = run.target.report("search")
        report.replace(results.report())
        log.warning(
            "The search is incomplete. What it skipped is listed in %s", report.folder
        )
    return results.matches


def find_value(spark: SparkSession, export_dir: str, value: int = 67017) -> DataFrame:
    """Find every table and integer column in the exported source that contains ``value``."""
    matches = _search_export(spark, export_dir, Search.values(value))
    return matches.select("table_name", "column_name")


def find_pattern(
    spark: SparkSession,
    export_dir: str,
    patterns: Sequence[str] = ("67017", "19_7", "90%77"),
) -> DataFrame:
    """Find every table and integer column in the exported source whose digits contain a pattern."""
    matches = _search_export(spark, export_dir, Search.patterns(*patterns))
    return matches.select(F.col("term").alias("pattern"), "table_name", "column_name")


def find_text(
    spark: SparkSession,
    export_dir: str,
    terms: Sequence[str] = ("penicillin", "interpreter", "café", "50%", "dr."),
) -> DataFrame:
    """Count the rows that contain each term, per string column of the exported source."""
    return _search_export(spark, export_dir, Search.texts(*terms))


def list_columns(spark: SparkSession, export_dir: str) -> DataFrame:
    """Build a column catalog from the exported source's stored schemas."""
    export = Export(spark, export_dir)
    files = export.source_files()
    return build_column_catalog(
        spark, dict(zip(files, map_concurrently(spark, export.stored, files)))
    )

"""Parse the tables of a MySQL or MariaDB dump in parallel, without a database server.

Dumps escape line breaks inside string literals, so a semicolon at the end of a line always
terminates a statement. Spark's text source can therefore split a single file of any size across
tasks, which parse the statements into rows and values with SQL functions in one pass. Only the
table definitions are collected to the driver.
"""

from collections.abc import Mapping
from functools import reduce
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from chartferry.operators.columns import union_all
from chartferry.scratch import new_folder
from chartferry.session import map_concurrently
from chartferry.sources import dump_syntax as syntax
from chartferry.sources import storage
from chartferry.sources.dated_rows import DATE_TYPES, DatedRows
from chartferry.sources.dump_syntax import (
    Definition,
    MalformedDump,
    parse_identifiers,
    decode_utf8,
)

MAX_DEFINITIONS = 50_000
_ENDS, _EXCERPT = 4_096, 80
_ROWS = "rows"
_DEFINITION = "definition"
_DELIMITER = "delimiter"
_FAULT = "fault"


class Dump:
    """A parsed and validated dump. Raises :class:`MalformedDump` if validation fails."""

    def __init__(self, spark: SparkSession, path: str):
        parsed_df = _pieces(_read_statements(spark, path))
        staging_dir = new_folder(spark, "dump")
        parsed_df.write.partitionBy("kind", "table_hash").parquet(staging_dir)
        staged_df = spark.read.schema(parsed_df.schema).parquet(staging_dir)
        self._pieces = staged_df.filter(~_in_routine(staged_df))
        if error := self._of_kind(_FAULT).orderBy("place").first():
            raise MalformedDump(
                f"A statement after byte {error.place.block} is cut off or malformed "
                f"{decode_utf8(error.text)}"
            )
        self.definitions: dict[str, Definition] = {}
        for row in _collect_sorted(self._of_kind(_DEFINITION).select("place", "text")):
            definition = Definition.of(row.text)
            if (
                self.definitions.setdefault(definition.name, definition)
                is not definition
            ):
                raise MalformedDump(
                    f"{definition.name} is defined twice: dump one database only"
                )
        self._shapes: dict[str, list[tuple[Row, list[str]]]] = {
            n: [] for n in self.definitions
        }
        signatures_df = self._of_kind(_ROWS).selectExpr(
            "table", "table_hash", "names", "size(values) n"
        )
        for signature in _collect_sorted(signatures_df.distinct()):
            (table,) = parse_identifiers(signature.table)
            columns = self._columns_of(table, signature)
            self._shapes[table].append((signature, columns))

    def read(self, table: str) -> DatedRows:
        """Return all rows and columns of a table, typed according to its definition."""
        columns = self.definitions[table].columns
        date_columns = {
            name: dtype for name, dtype in columns.items() if dtype in DATE_TYPES
        }
        dtypes = columns | dict.fromkeys(date_columns, "string")

        def apply_schema(df: DataFrame, insert_columns: list[str]) -> DataFrame:
            values = (
                (
                    syntax.parse_literal(
                        F.col("values")[insert_columns.index(name)],
                        dtype,
                        f"{table}.{name}",
                    )
                    if name in insert_columns
                    else F.lit(None).cast(dtype)
                )
                for name, dtype in dtypes.items()
            )
            return df.select(*values).toDF(*dtypes)

        rows_df, dfs = self._of_kind(_ROWS), []
        for signature, insert_columns in self._shapes[table]:
            filters = (
                F.col(name) == signature[name]
                for name in ("table_hash", "table", "names")
            )
            dfs.append(
                apply_schema(
                    reduce(lambda df, cond: df.filter(cond), filters, rows_df),
                    insert_columns,
                )
            )
        return DatedRows(
            union_all(dfs or [apply_schema(rows_df.filter("table_hash IS NULL"), [])]),
            date_columns,
        )

    def _of_kind(self, kind: str) -> DataFrame:
        return self._pieces.filter(F.col("kind") == kind)

    def _columns_of(self, table: str, signature: Row) -> list[str]:
        """Validate and return an INSERT's columns. Only generated columns may be omitted."""
        if table not in self.definitions:
            raise MalformedDump(
                f"The dump has rows for {table}, but does not define it"
            )
        definition = self.definitions[table]
        insert_columns = parse_identifiers(signature.names) or list(definition.columns)
        if (
            mismatched := (definition.columns.keys() ^ insert_columns)
            - definition.generated
        ):
            raise MalformedDump(
                f"Rows of {table} differ from it in {', '.join(sorted(mismatched))}"
            )
        if signature.n != len(insert_columns):
            raise MalformedDump(
                f"A row of {table} has {signature.n} values for {len(insert_columns)} columns"
            )
        return insert_columns


def import_dump(
    spark: SparkSession, path: str, output_dir: str
) -> Mapping[str, DataFrame]:
    """Write all tables in the dump at ``path`` to ``<output_dir>/<table>.parquet`` and return them.

    ``tinyint(1)`` stays numeric. Zero and invalid dates become null, with their raw text preserved
    for :func:`~chartferry.sources.dated_rows.impossible_dates`. Views, triggers and routines are
    skipped. A dump with a truncated or malformed statement is rejected before any table is written.
    """
    dump = Dump(spark, path)

    def write_table(table: Definition) -> DataFrame:
        output_path = f"{output_dir}/{quote(table.name, safe='')}.parquet"
        return dump.read(table.name).store(table.name, table.key, output_path)

    return dict(
        zip(
            dump.definitions,
            map_concurrently(spark, write_table, dump.definitions.values()),
        )
    )


def _read_statements(spark: SparkSession, path: str) -> DataFrame:
    """Read each statement's file position (``place``) and ``sql``, stripping leading comments."""
    head, tail = storage.read_head_and_tail(spark, path, _ENDS)
    lines = [line.strip() for line in tail.splitlines()]
    last_line = next(
        (line for line in reversed(lines) if line and not line.startswith(b"--")), b";"
    )
    if not last_line.endswith(b";"):
        raise MalformedDump(
            f"{path} is cut off or compressed: its last statement has no end"
        )
    expects_trailer = b"-- MySQL dump" in head or b"-- MariaDB dump" in head
    if expects_trailer and b"-- Dump completed" not in tail:
        raise MalformedDump(
            f"{path} is cut off: it lacks the closing line 'Dump completed'"
        )
    raw_df = spark.read.text(path, lineSep=";\r\n" if b"\r\n" in head else ";\n")
    block_start = F.col("_metadata.file_block_start")
    sequence_id = F.monotonically_increasing_id()
    text = F.decode(F.col("value").cast("binary"), syntax.BYTE_PRESERVING_ENCODING)
    return raw_df.select(
        F.struct(block_start.alias("block"), sequence_id.alias("serial")).alias(
            "place"
        ),
        F.regexp_replace(text, rf"\A{syntax.COMMENTS_PATTERN}", "").alias("sql"),
    )


def _pieces(statements_df: DataFrame) -> DataFrame:
    """Parse statements into literal ``values`` per row, or ``text`` for definitions and errors."""
    sql, rows = F.col("sql"), F.col("rows")
    header, table, column_names = (
        F.regexp_extract(sql, syntax.INSERT, group) for group in range(3)
    )
    header_df = statements_df.withColumns(
        {"head": F.length(header), "table": table, "names": column_names}
    )
    body = F.when(F.col("head") > 0, F.substr(sql, F.col("head") + 1))
    split_df = header_df.withColumn(
        "rows", F.regexp_extract_all(body, F.lit(syntax.ROW_PATTERN), 0)
    )

    is_complete = ~F.try_element_at(rows, F.lit(-1)).rlike(r",\s*\z")
    kind = (
        F.when(is_complete, _ROWS)
        .when(rows.isNotNull() | sql.rlike(syntax.EMBEDDED_STATEMENT_PATTERN), _FAULT)
        .when(sql.rlike(syntax.CREATE), _DEFINITION)
        .when(sql.rlike(syntax.DELIMITER_PATTERN), _DELIMITER)
        .when(sql.rlike(syntax.IGNORED_STATEMENT_PATTERN), "other")
        .otherwise(_FAULT)
    )
    parsed_length = F.col("head") + F.coalesce(
        F.length(F.array_join(rows, "")), F.lit(0)
    )
    row_label = F.format_string("in row %d of %s, ", F.size(rows) + 1, "table")
    error_prefix = F.when(rows.isNotNull(), row_label)
    error_message = F.concat_ws(
        "",
        error_prefix,
        F.lit("at: "),
        F.substr(sql, parsed_length + 1, F.lit(_EXCERPT)),
    )
    is_kind = F.col("kind").eqNullSafe
    return (
        split_df.withColumn("kind", kind)
        .withColumn(
            "text",
            F.when(is_kind(_FAULT), error_message).when(is_kind(_DEFINITION), sql),
        )
        .withColumn("row", F.explode_outer(F.when(is_kind(_ROWS), rows)))
        .select(
            *("place", "text", "table", "names"),
            F.regexp_extract_all("row", F.lit(syntax.VALUE_PATTERN), 0).alias("values"),
            "kind",
            F.xxhash64("table").alias("table_hash"),
        )
    )


def _in_routine(parsed_df: DataFrame) -> Column:
    """Build a predicate for records in a trigger or routine body, between ``DELIMITER`` lines."""
    delimiters = _collect_sorted(
        parsed_df.filter(F.col("kind") == _DELIMITER).select("place.*")
    )
    if len(delimiters) % 2:
        raise MalformedDump(f"A routine after byte {delimiters[-1].block} is cut off")
    positions = [
        F.expr(f"struct({block}L AS block, {serial}L AS serial)")
        for block, serial in delimiters
    ]
    range_checks = [
        F.col("place").between(*bounds)
        for bounds in zip(positions[::2], positions[1::2])
    ]
    return (
        F.array_contains(F.array(*range_checks), True) if range_checks else F.lit(False)
    )


def _collect_sorted(df: DataFrame) -> list[Row]:
    rows = df.limit(MAX_DEFINITIONS + 1).collect()
    if len(rows) > MAX_DEFINITIONS:
        raise MalformedDump(f"The dump has over {MAX_DEFINITIONS} tables or routines")
    return sorted(rows)

"""Validate rows against declared rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartferry.functions.dates import parse_date
from chartferry.operators.columns import map_columns, quoted, union_all
from chartferry.operators.skew import spread_join
from chartferry.schema.rules import Rules
from chartferry.schema.table import TargetTable


class RejectedRowError(ValueError):
    """Raised when a row fails target validation. ``source_key`` identifies its source row."""

    def __init__(
        self,
        table: str,
        row_id: int | None,
        column: str | None,
        reason: str,
        source_key: int | str | None = None,
    ):
        source_detail = "" if source_key is None else f" (source key {source_key})"
        column_detail = f" in column {column}" if column else ""
        super().__init__(
            f"{table} row {row_id}{source_detail} rejected: {reason}{column_detail}"
        )
        self.table = table
        self.row_id = row_id
        self.column = column
        self.reason = reason
        self.source_key = source_key


def find_rule_violations(df: DataFrame, key: str, rules: Rules) -> DataFrame:
    """Return one (``row_id``, ``column_name``, ``reason``) row per rule violation in ``df``."""
    reports = [_find_duplicate_values(df, key, column) for column in rules.unique]
    if checks := _row_level_checks(rules):
        flags = df.select(key, *checks.values()).toDF("row_id", *checks)
        invalid_rows = flags.filter(" OR ".join(map(quoted, checks)))
        violations = invalid_rows.unpivot("row_id", None, "rule", "broken").filter(
            "broken"
        )
        rule_exprs = (
            "split_part(rule, ':', 1) AS column_name",
            "split_part(rule, ':', 2) AS reason",
        )
        reports.append(violations.selectExpr("row_id", *rule_exprs))
    empty_report = map_columns(
        df.limit(0), row_id=key, column_name=F.lit(""), reason=F.lit("")
    )
    return union_all(reports) if reports else empty_report


def find_id_conflicts(new_rows: DataFrame, table: DataFrame) -> DataFrame:
    """Return a reject for each id that would be duplicated if ``table`` included ``new_rows``."""
    id_counts = new_rows.select("id").union(table.select("id")).groupBy("id").count()
    return map_columns(
        id_counts.filter(F.col("count") > 1),
        row_id="id",
        column_name=F.lit("id"),
        reason=F.lit("duplicate_key"),
    )


def raise_first_reject(table: TargetTable, df: DataFrame, rejects: DataFrame) -> None:
    """Raise :class:`RejectedRowError` for the lowest id among the ``rejects`` of ``df``, if any."""
    reject = rejects.orderBy("row_id", "column_name", "reason").first()
    if reject is not None:
        rejected_rows = df.filter(F.col("id").eqNullSafe(reject.row_id))
        source_key = (
            rejected_rows.agg(F.min(table.lineage)).first()[0]
            if table.lineage
            else None
        )
        raise RejectedRowError(
            table.name, reject.row_id, reject.column_name, reject.reason, source_key
        )


def _row_level_checks(rules: Rules) -> dict[str, Column]:
    """Return a violation predicate for each row-level rule, keyed by ``column:reason``."""
    return {
        **{f"{c}:missing": F.isnull(c) for c in rules.required},
        **{
            f"{c}:too_long": F.length(c) > limit for c, limit in rules.max_chars.items()
        },
        **{
            f"{c}:too_long": F.octet_length(c) > limit
            for c, limit in rules.max_bytes.items()
        },
        **{
            f"{c}:bad_date": F.isnotnull(c) & parse_date(F.col(c)).isNull()
            for c in rules.date_text
        },
    }


def _find_duplicate_values(df: DataFrame, key: str, column: str) -> DataFrame:
    values = map_columns(df, row_id=key, value=column).filter(
        F.col("value").isNotNull()
    )
    duplicates = (
        values.groupBy("value").count().filter(F.col("count") > 1).select("value")
    )
    return map_columns(
        spread_join(values, duplicates, "value", "left_semi"),
        "row_id",
        column_name=F.lit(column),
        reason=F.lit("duplicate_key"),
    )

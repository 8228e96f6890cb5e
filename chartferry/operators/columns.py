"""Helpers for projecting, splitting and unioning DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartferry.functions.dates import timestamp_literal


def quoted(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value: int | str) -> str:
    """Format a value as a SQL literal. Non-identifier strings are hex-encoded to avoid escaping."""
    if isinstance(value, int):
        return str(value)
    return (
        f"'{value}'" if value.isidentifier() else f"string(X'{value.encode().hex()}')"
    )


def as_list(names: str | Sequence[str]) -> list[str]:
    """Convert a column name or a sequence of names to a list."""
    return [names] if isinstance(names, str) else list(names)


def map_columns(df: DataFrame, *kept: str, **aliased: str | Column) -> DataFrame:
    """Select ``kept`` unchanged, plus each ``aliased`` column or expression under its keyword."""
    return df.select(*kept, *aliased.values()).toDF(*kept, *aliased)


def missing_columns(
    columns: Iterable[str], schema: Mapping[str, str]
) -> dict[str, str]:
    """Return the ``schema`` entries (name to type) missing from ``columns``, ignoring case."""
    existing = {name.lower() for name in columns}
    return {
        name: dtype for name, dtype in schema.items() if name.lower() not in existing
    }


def ensure_columns(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Add any missing columns from ``schema`` (name to type), filled with nulls."""
    missing = missing_columns(df.columns, schema)
    return df.selectExpr(
        "*", *(f"CAST(NULL AS {dtype}) `{name}`" for name, dtype in missing.items())
    )


def with_audit_columns(
    df: DataFrame, run_time: datetime, **constants: int | str
) -> DataFrame:
    """Add constant columns and both audit timestamps. Equal timestamps mark a row as unedited."""
    timestamp = timestamp_literal(run_time)
    literals = {name: F.lit(value) for name, value in constants.items()}
    return df.withColumns(literals | {"created_at": timestamp, "updated_at": timestamp})


def split_by_values(
    df: DataFrame, name: str, values: Iterable
) -> tuple[DataFrame, DataFrame]:
    """Split into rows whose column ``name`` is in ``values`` and the rest, including nulls."""
    is_match = F.coalesce(F.col(name).isin(*values), F.lit(False))
    return df.filter(is_match), df.filter(~is_match)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_tagged(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union named DataFrames, prepending a ``tag_col`` column with each row's source name."""
    return union_all(
        df.selectExpr(f"{sql_literal(name)} AS {tag_col}", "*")
        for name, df in dfs.items()
    )


def union_values(dfs: Iterable[DataFrame], name: str) -> DataFrame:
    """Return the distinct values, including null, across single-column DataFrames."""
    return union_all(df.toDF(name) for df in dfs).distinct()

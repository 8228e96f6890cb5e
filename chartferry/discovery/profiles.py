"""Exact column profiling (completeness, cardinality and length) and foreign key inference."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartferry.operators.columns import map_columns, quoted, union_all
from chartferry.operators.grouping import one_row_each, total
from chartferry.schema.source import MAIN_TABLES, SOURCE_TABLES, LINK_STACK
from chartferry.sources.export import Export

# Source tables that a foreign key can reference.
ENTITIES = ("person", "patient", "address", "referrals", "attached_file")
_WORD_BITS = 63


def column_profiles(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and distinct counts per column, plus blank count and max length for strings.

    All columns share one scan per table and one shuffle, in which a repeated value is sent only
    once per task.
    """
    column_metadata = [
        (table, *field) for table, df in tables.items() for field in df.dtypes
    ]
    value_dfs, offset = [], 0
    for df in tables.values():
        cast_exprs = ", ".join(f"string({quoted(name)})" for name in df.columns)
        exploded = df.selectExpr(f"posexplode(array({cast_exprs}))")
        value_dfs.append(
            exploded.selectExpr(f"pos + {offset} AS place", "col AS value")
        )
        offset += len(df.columns)
    value, frequency = F.col("value"), F.col("count")
    value_counts = union_all(value_dfs).groupBy("place", "value").count()
    stats = value_counts.groupBy("place").agg(
        F.sum(frequency).alias("row_count"),
        total(F.when(value.isNull(), frequency)).alias("null_count"),
        F.count(value).alias("distinct_count"),
        total(F.when(F.trim(value) == "", frequency)).alias("blank_count"),
        F.max(F.length(value)).alias("max_length"),
    )
    metadata_df = one_row_each(
        spark,
        place=range(len(column_metadata)),
        table_name=[table for table, _, _ in column_metadata],
        column_name=[name for _, name, _ in column_metadata],
        is_text=[dtype == "string" for _, _, dtype in column_metadata],
    )
    count_columns = ["row_count", "null_count", "distinct_count"]
    is_text = F.col("is_text")
    return map_columns(
        metadata_df.join(stats, "place", "left").fillna(
            0, subset=[*count_columns, "blank_count"]
        ),
        "table_name",
        "column_name",
        *count_columns,
        blank_count=F.when(is_text, F.col("blank_count")),
        max_length=F.when(is_text, F.col("max_length")),
        is_candidate_key=F.expr("row_count > 0 AND distinct_count = row_count"),
    )


def infer_foreign_keys(
    tables: Mapping[str, DataFrame], keys: Mapping[str, str], min_percent: int = 90
) -> DataFrame:
    """Find bigint columns with at least ``min_percent`` of their distinct values in a key column.

    ``keys`` maps a table to its unique key column; a table's first column is never a candidate.
    To avoid a join for every candidate and key pair, a single shuffle builds a bitmask of the
    columns that contain each value. Values are then counted per bitmask.
    """
    candidates = [
        (table, name)
        for table, df in tables.items()
        for name, dtype in df.dtypes[1:]
        if dtype == "bigint"
    ]
    column_refs = [*keys.items(), *candidates]
    bitmask_counts = _count_occurrence_patterns(tables, column_refs)

    def explode_set_bits(indices: range) -> Column:
        """Emit a row for each of ``indices`` whose bit is set, plus -1 for "any column"."""
        index_exprs = (
            f"if(bit_get(word{i // _WORD_BITS}, {i % _WORD_BITS}) = 1, {i}, NULL)"
            for i in indices
        )
        return F.expr(f"explode(array_compact(array(-1, {', '.join(index_exprs)})))")

    # One row per candidate and key. Each one's max count is its total, from its "any column" row.
    shared_values = F.col("shared_values")
    overlaps = (
        bitmask_counts.withColumn("key", explode_set_bits(range(len(keys))))
        .withColumn("candidate", explode_set_bits(range(len(keys), len(column_refs))))
        .groupBy("candidate", "key")
        .agg(F.sum("count").alias("shared_values"))
        .withColumn(
            "distinct_values",
            F.max(shared_values).over(Window.partitionBy("candidate")),
        )
        .withColumn("key_rows", F.max(shared_values).over(Window.partitionBy("key")))
        .filter(
            f"least(candidate, key) >= 0 AND 100 * shared_values >= {min_percent} * distinct_values"
        )
    )
    table_names, column_names = (F.lit(list(names)) for names in zip(*column_refs))
    return map_columns(
        overlaps,
        table_name=F.get(table_names, "candidate"),
        column_name=F.get(column_names, "candidate"),
        key_table=F.get(table_names, "key"),
        distinct_values="distinct_values",
        shared_values=shared_values,
        containment=shared_values / F.col("distinct_values"),
        coverage=shared_values / F.col("key_rows"),
    )


def _count_occurrence_patterns(
    tables: Mapping[str, DataFrame], column_refs: list[tuple[str, str]]
) -> DataFrame:
    """Count distinct values per combination of ``column_refs``, encoded as ``word<n>`` bitmasks."""
    value_dfs = []
    for table in dict(column_refs):
        struct_exprs = [
            f"({quoted(name)} AS value, {i // _WORD_BITS} AS word, {1 << i % _WORD_BITS}L AS bit)"
            for i, (ref_table, name) in enumerate(column_refs)
            if ref_table == table
        ]
        value_dfs.append(
            tables[table].selectExpr(f"inline(array({', '.join(struct_exprs)}))")
        )
    word_columns = [f"word{n}" for n in range((len(column_refs) - 1) // _WORD_BITS + 1)]
    masks = [
        F.expr(f"bit_or(if(word = {n}, bit, 0)) AS {word}")
        for n, word in enumerate(word_columns)
    ]
    return (
        union_all(value_dfs)
        .dropna()
        .groupBy("value")
        .agg(*masks)
        .groupBy(*word_columns)
        .count()
    )


def profile_columns(spark: SparkSession, export_dir: str) -> DataFrame:
    """Profile the main tables of the exported source, to size target columns and find keys."""
    export = Export(spark, export_dir)
    return column_profiles(spark, {name: export[name] for name in MAIN_TABLES})


def discover_foreign_keys(spark: SparkSession, export_dir: str) -> DataFrame:
    """Infer the exported source's undeclared foreign keys from column values alone."""
    export = Export(spark, export_dir)
    tables = {name: export[name] for name in (*MAIN_TABLES, LINK_STACK)}
    return infer_foreign_keys(
        tables, {name: SOURCE_TABLES[name].key for name in ENTITIES}
    )

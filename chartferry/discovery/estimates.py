"""Summary statistics for migration planning, using aggregates that stay small at any table size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartferry.functions.dates import date_of
from chartferry.operators.columns import map_columns, quoted, union_all, union_tagged
from chartferry.schema.source import MAIN_TABLES
from chartferry.sources.export import Export, TableProvider

# 2**14 registers give a standard error of about 0.8%, in 8 KB per column.
SKETCH_BITS = 14
# Pre-merge sketches in this many groups so that no single task receives one from every partition.
MERGE_GROUPS = 64

LENGTH_PROFILE_COLUMNS = {
    "patient": "patient_notes",
    "appointment": "notes",
    "attached_file": "file_name",
    "file_store": "file_bytes",
}
# Columns that are often skewed by placeholder and catch-all values.
HOT_KEY_COLUMNS = {
    "appointment": ("patient_id",),
    "patient_referrals_tie": ("referrals_id",),
    "person": ("address_id", "phone3", "email"),
    "attached_file": ("hash",),
}


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and HyperLogLog distinct count estimate."""
    partial_aggs, merge_aggs = [], []
    for i, name in enumerate(df.columns):
        # Hash first so that the sketch accepts any data type and counts empty strings.
        hash_expr = f"if({quoted(name)} IS NULL, NULL, xxhash64({quoted(name)}))"
        partial_aggs += [
            f"count({hash_expr}) AS n{i}",
            f"hll_sketch_agg({hash_expr}, {SKETCH_BITS}) AS s{i}",
        ]
        merge_aggs.append(
            f"(coalesce(sum(n{i}), 0) AS non_null_rows, "
            f"hll_sketch_estimate(hll_union_agg(s{i}, true)) AS approx_distinct) AS {quoted(name)}"
        )
    grouped = df.withColumn("_group", F.spark_partition_id() % MERGE_GROUPS).groupBy(
        "_group"
    )
    stats = grouped.agg(*map(F.expr, partial_aggs)).selectExpr(*merge_aggs)
    return stats.unpivot([], None, "column_name", "figures").select(
        "column_name", "figures.*"
    )


def compute_length_percentiles(
    tables: TableProvider,
    columns: Mapping[str, str],
    percentiles: Sequence[int] = (50, 90, 99, 100),
) -> DataFrame:
    """Compute byte-length percentiles for one column per table.

    The percentiles are exact because they come from a full histogram of lengths. The histogram
    stays small: n distinct lengths require at least n * (n - 1) / 2 bytes of data.
    """
    lengths = {
        table: map_columns(
            tables[table],
            column_name=F.lit(name),
            length_bytes=F.octet_length(name).cast("bigint"),
        )
        for table, name in columns.items()
    }
    group_keys = ["table_name", "column_name"]
    histogram = (
        union_tagged(lengths, "table_name")
        .dropna()
        .groupBy(*group_keys, "length_bytes")
        .count()
    )
    column_window = Window.partitionBy(*group_keys)
    return (
        histogram.withColumn(
            "up_to", F.sum("count").over(column_window.orderBy("length_bytes"))
        )
        .withColumn("value_count", F.sum("count").over(column_window))
        .withColumn("percentile", F.explode(F.lit(list(percentiles))))
        .filter("100 * up_to >= percentile * value_count")
        .groupBy(*group_keys, "percentile", "value_count")
        .agg(F.min("length_bytes").alias("length_bytes"))
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Find and count the values that make up at least ``min_support`` of a column's non-null rows.

    The first pass keeps 2 / ``min_support`` counters per column, which rules out false negatives.
    The second pass counts only those candidates, so the other values are never shuffled.
    """
    string_df = df.selectExpr(
        *(f"string({quoted(name)}) AS {quoted(name)}" for name in columns)
    )
    non_null_values = {
        name: string_df.select(quoted(name)).toDF("value").dropna() for name in columns
    }
    frequent_items = {
        name: non_null_values[name].freqItems(["value"], min_support / 2).toDF("values")
        for name in columns
    }
    candidates = union_tagged(frequent_items, "column_name").selectExpr(
        "column_name", "explode(values) AS value", "true AS tracked"
    )
    unpivoted = string_df.unpivot([], None, "column_name", "value").dropna()
    value_counts = (
        unpivoted.join(F.broadcast(candidates), ["column_name", "value"], "left")
        .groupBy(
            "column_name", F.when(F.col("tracked"), F.col("value")).alias("key_value")
        )
        .agg(F.count("*").alias("approx_rows"))
        .withColumn(
            "all_rows", F.sum("approx_rows").over(Window.partitionBy("column_name"))
        )
    )
    is_frequent = F.col("approx_rows") / F.col("all_rows") >= min_support
    return value_counts.dropna().filter(is_frequent).drop("all_rows")


def compute_activity_by_cutoff(
    appointments: DataFrame, patients: DataFrame
) -> DataFrame:
    """Count appointments, active patients and unmigrated active patients from each month onwards.

    A patient is active for a cutoff if and only if their last visit is on or after it. A reverse
    cumulative sum of last visits per month therefore gives exact distinct counts without a sketch.
    """
    visits = map_columns(
        appointments, "patient_id", cutoff=F.trunc(date_of(F.col("start_at")), "month")
    )
    visits = visits.dropna()
    migrated = map_columns(patients, patient_id="src_patient_id", migrated=F.lit(True))
    last_visits = (
        union_all([visits, migrated])
        .groupBy("patient_id")
        .agg(
            F.max("cutoff").alias("cutoff"), (F.count("migrated") == 0).alias("pending")
        )
        .dropna(subset="cutoff")
    )
    measures = {
        "appointments": F.count_if(F.isnull("pending")),
        "approx_patients": F.count("pending"),
        "approx_pending": F.count_if("pending"),
    }
    by_month = union_all([visits, last_visits]).groupBy("cutoff")
    monthly_counts = by_month.agg(
        *(agg_expr.alias(name) for name, agg_expr in measures.items())
    )
    # An unpartitioned window is safe here: there is only one row per calendar month.
    cumulative_window = Window.orderBy(F.desc("cutoff"))
    return monthly_counts.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in measures}
    )


def approx_column_cardinality(spark: SparkSession, export_dir: str) -> DataFrame:
    """Estimate the cardinality of every column in the exported source's main tables."""
    export = Export(spark, export_dir)
    return union_tagged(
        {name: estimate_distinct_counts(export[name]) for name in MAIN_TABLES},
        "table_name",
    )


def approx_length_quantiles(spark: SparkSession, export_dir: str) -> DataFrame:
    """Profile an export's note, file name and file lengths to help size columns and batches."""
    return compute_length_percentiles(Export(spark, export_dir), LENGTH_PROFILE_COLUMNS)


def approx_hot_keys(spark: SparkSession, export_dir: str) -> DataFrame:
    """Find hot keys in an export, such as placeholder patients and catch-all referrers."""
    export = Export(spark, export_dir)
    hot_keys = {
        name: find_frequent_values(export[name], keys)
        for name, keys in HOT_KEY_COLUMNS.items()
    }
    return union_tagged(hot_keys, "table_name")


def approx_active_patients(spark: SparkSession, export_dir: str) -> DataFrame:
    """Count the patients in an export that each history cutoff would retain."""
    export = Export(spark, export_dir)
    return compute_activity_by_cutoff(export["appointment"], export["patients"])

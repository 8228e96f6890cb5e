"""Target id usage and source-to-target crosswalks for downstream systems after a load."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartferry.operators.columns import union_all, union_tagged
from chartferry.operators.grouping import one_row_each, total
from chartferry.operators.joins import build_crosswalk
from chartferry.schema.target import PATIENT_CHILD_TABLES, TARGET_TABLES
from chartferry.scratch import new_folder
from chartferry.sources.export import Export, TableProvider, union_tables

# Ids are unique, so a window partition holds at most 2**22 rows (one per id) in the first pass
# and 2**21 rows (one per smaller block) in the second.
_BLOCK_BITS = (22, 43)


def compute_id_usage(spark: SparkSession, target: TableProvider) -> DataFrame:
    """Return the row count, next available id and id gaps for each target table.

    Each id starts as a single-value range. Neighbouring ranges are merged within progressively
    larger blocks of the id space, which finds every gap without sorting a table in a single task.
    """
    ranges_df = union_tables(target, TARGET_TABLES, "id").selectExpr(
        "target_table", "id low", "id high", "1L row_count", "0L gaps", "0L longest_gap"
    )
    for bits in _BLOCK_BITS:
        with_block_df = ranges_df.withColumn("block", F.shiftright("low", bits))
        ranges_df = _merge_id_ranges(with_block_df, "target_table", "block")
    all_tables_df = union_all(
        [ranges_df, one_row_each(spark, target_table=TARGET_TABLES)]
    )
    return _merge_id_ranges(all_tables_df, "target_table").selectExpr(
        "target_table",
        "row_count",
        "coalesce(high, 0) max_id",
        "coalesce(high, 0) + 1 next_id",
        "gaps",
        "coalesce(high - low - row_count + 1, 0) unused_ids",
        "coalesce(longest_gap, 0) longest_gap",
    )


def _merge_id_ranges(ranges_df: DataFrame, *partition_cols: str) -> DataFrame:
    previous_high = F.lag("high").over(
        Window.partitionBy(*partition_cols).orderBy("low")
    )
    with_gap_df = ranges_df.withColumn("gap", F.col("low") - previous_high - 1)
    return with_gap_df.groupBy(*partition_cols).agg(
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        total("row_count").alias("row_count"),
        (total("gaps") + F.count_if(F.col("gap") > 0)).alias("gaps"),
        F.max(F.greatest("longest_gap", "gap")).alias("longest_gap"),
    )


def write_crosswalks(
    spark: SparkSession, target: TableProvider, path: str
) -> DataFrame:
    """Write and return the mapping from source keys to target ids, partitioned by table.

    ``target_id`` is the highest id for a source key, which is the id the loads resolve it to.
    """
    mappings = {
        name: build_crosswalk(target[name], table.lineage).selectExpr(
            "string(src_key)", "target_id"
        )
        for name, table in TARGET_TABLES.items()
        if table.lineage and name not in PATIENT_CHILD_TABLES
    }
    by_key = union_tagged(mappings, "target_table").groupBy("target_table", "src_key")
    crosswalks_df = by_key.agg(
        F.max("target_id").alias("target_id"),
        F.min("target_id").alias("first_target_id"),
        F.count("*").alias("copies"),
    )
    crosswalks_df.write.partitionBy("target_table").parquet(path)
    return (
        spark.read.schema(crosswalks_df.schema)
        .parquet(path)
        .select(*crosswalks_df.columns)
    )


def next_free_ids(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return each exported target table's id gaps and next id, for resetting its id counter."""
    return compute_id_usage(spark, Export(spark, export_dir))


def export_crosswalks(spark: SparkSession, export_dir: str) -> DataFrame:
    """Write the exported target's crosswalks to a scratch folder and return them."""
    return write_crosswalks(
        spark, Export(spark, export_dir), new_folder(spark, "crosswalks")
    )

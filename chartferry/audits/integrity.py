"""Referential integrity checks for source and target, and the rows dropped by violations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.documents.links import get_raw_document_links
from chartferry.functions.files import base_name
from chartferry.operators.columns import map_columns, union_all, union_tagged
from chartferry.operators.grouping import one_row_each, total
from chartferry.operators.skew import spread_join
from chartferry.plans.patients import with_person
from chartferry.run import Run, open_dry_run
from chartferry.schema.source import SOURCE_TABLES, LINK_STACK
from chartferry.schema.target import FOREIGN_KEYS, RECORD_TABLES, TARGET_TABLES
from chartferry.scratch import stage
from chartferry.session import run_concurrently
from chartferry.sources.export import Export, TableProvider

# Each column references the source table of the same name without the "_id" suffix.
SOURCE_FOREIGN_KEYS = {
    "patient": ("person_id",),
    "person": ("address_id",),
    "address": ("citystatezip_id",),
    "referrals": ("address_id", "referral_type_id"),
    "patient_referrals_tie": ("patient_id", "referrals_id"),
    "appointment": ("patient_id", "appointment_type_id"),
    LINK_STACK: ("person_id", "patient_id", "insurance_id", "attached_file_id"),
}


def source_integrity_report(spark: SparkSession, export_dir: str) -> DataFrame:
    """Count the null, matched and dangling rows for each source foreign key."""
    export = Export(spark, export_dir)
    fk_columns = [
        (table, name) for table, names in SOURCE_FOREIGN_KEYS.items() for name in names
    ]
    fk_values = {
        table: export[table].unpivot([], list(names), "column_name", "value")
        for table, names in SOURCE_FOREIGN_KEYS.items()
    }
    # Pre-aggregate to one row per value so that hot keys do not skew the join.
    fk_values_df = union_tagged(fk_values, "table_name")
    counts_df = fk_values_df.groupBy("table_name", "column_name", "value").count()
    parent_keys = {
        name: _select_keys(export, name.removesuffix("_id")).select(
            F.col(name).alias("value")
        )
        for _, name in fk_columns
    }
    parent_keys_df = union_tagged(parent_keys, "column_name").withColumn(
        "known", F.lit(True)
    )
    fk_columns_df = one_row_each(
        spark,
        table_name=[table for table, _ in fk_columns],
        column_name=[n for _, n in fk_columns],
    )
    flagged_df = union_all(
        [
            counts_df.join(parent_keys_df, ["column_name", "value"], "left"),
            fk_columns_df,
        ]
    )
    row_count = F.col("count")
    dangling_key = F.when(F.isnull("known"), F.col("value"))
    return flagged_df.groupBy("table_name", "column_name").agg(
        total(F.when(F.isnull("value"), row_count)).alias("null_rows"),
        total(F.when(F.col("known"), row_count)).alias("matched_rows"),
        total(F.when(dangling_key.isNotNull(), row_count)).alias("dangling_rows"),
        F.count(dangling_key).alias("dangling_keys"),
        F.min(dangling_key).alias("lowest_dangling_key"),
    )


def find_orphaned_target_rows(target: TableProvider) -> DataFrame:
    """Return each target row and foreign key column that references a missing id."""
    fk_values = {}
    for name in RECORD_TABLES:
        if fk_columns := [
            key for key in FOREIGN_KEYS if key in TARGET_TABLES[name].columns
        ]:
            fk_values[name] = target[name].unpivot(
                "id", fk_columns, "column_name", "missing_id"
            )
    parent_keys = {
        key: map_columns(target[table], missing_id="id")
        for key, table in FOREIGN_KEYS.items()
    }
    orphaned_df = spread_join(
        union_tagged(fk_values, "target_table").dropna(subset="missing_id"),
        union_tagged(parent_keys, "column_name"),
        ["column_name", "missing_id"],
        "left_anti",
    )
    return orphaned_df.select("target_table", "id", "column_name", "missing_id")


def dropped_rows(source: TableProvider, files_df: DataFrame) -> DataFrame:
    """Return the source rows that the load joins would drop, with the first reason for each."""
    loadable_patients_df, links_df = run_concurrently(
        files_df.sparkSession,
        lambda: stage(with_person(source).select("patient_id")),
        lambda: stage(
            get_raw_document_links(source).select("attached_file_id", "patient_id")
        ),
    )
    valid_addresses_df = spread_join(
        source["address"], _select_keys(source, "citystatezip"), "citystatezip_id"
    )
    loadable_links_df = spread_join(
        links_df, loadable_patients_df, "patient_id", "left_semi"
    )
    dependencies = {
        "office": {
            "no_address": _select_keys(source, "address"),
            "no_locality": valid_addresses_df.select("address_id"),
        },
        "patient": {"no_person": _select_keys(source, "person")},
        "patient_referrals_tie": {
            "no_patient": loadable_patients_df,
            "no_referrer": _select_keys(source, "referrals"),
        },
        "attached_file": {
            "no_owner": links_df.select("attached_file_id").distinct(),
            "no_patient": loadable_links_df.select("attached_file_id").distinct(),
            "not_stored": map_columns(
                files_df, hash=base_name(F.col("file_path"))
            ).distinct(),
        },
    }
    dropped = {
        name: _find_first_missing_dependency(source, name, dependencies[name])
        for name in dependencies
    }
    return union_tagged(dropped, "table_name")


def report_dropped_rows(run: Run, files_df: DataFrame) -> DataFrame:
    """Write the result of :func:`dropped_rows` to the ``dropped_rows`` report and return it."""
    return run.target.report("dropped_rows").replace(dropped_rows(run.source, files_df))


def _select_keys(source: TableProvider, name: str) -> DataFrame:
    """Select a table's primary key, aliased to the foreign key name that other tables use."""
    return source[name].select(F.col(SOURCE_TABLES[name].key).alias(f"{name}_id"))


def _find_first_missing_dependency(
    source: TableProvider, name: str, dependencies: dict[str, DataFrame]
) -> DataFrame:
    """Return the id and first drop reason for each row with a missing dependency.

    ``dependencies`` maps each reason to a single-column DataFrame of distinct valid join keys.
    """
    joined_df = source_df = source[name]
    reason_exprs: list[Column] = []
    for reason, valid_keys_df in dependencies.items():
        flagged_df = valid_keys_df.withColumn(reason, F.lit(False))
        joined_df = spread_join(
            joined_df, flagged_df, valid_keys_df.columns, "left", keys_like=source_df
        )
        reason_exprs.append(F.when(F.isnull(reason), reason))
    reasons_df = map_columns(
        joined_df, row_id=SOURCE_TABLES[name].key, reason=F.coalesce(*reason_exprs)
    )
    return reasons_df.dropna(subset="reason")


def target_integrity_report(spark: SparkSession, export_dir: str) -> DataFrame:
    """List the exported target's dangling keys, which would violate foreign key constraints."""
    return find_orphaned_target_rows(Export(spark, export_dir))


def dropped_rows_report(spark: SparkSession, export_dir: str) -> DataFrame:
    """List the rows in an export that a migration would silently drop."""
    run = open_dry_run(spark, export_dir)
    return report_dropped_rows(run, run.source["file_store"])

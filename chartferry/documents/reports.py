"""Audit reports to run on the attachment folder before copying it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.documents.links import (
    classify_files,
    get_raw_document_links,
    with_extensions,
)
from chartferry.documents.manifests import build_manifest_entries
from chartferry.functions.files import base_name, content_format, is_at_sharded_path
from chartferry.operators.columns import map_columns, union_all
from chartferry.operators.grouping import one_row_each, total
from chartferry.operators.skew import spread_join
from chartferry.run import open_dry_run
from chartferry.scratch import stage
from chartferry.settings import DRY_RUN_SETTINGS
from chartferry.sources.export import Export
from chartferry.sources.files import list_exported_files

# Maps alternative extensions to their canonical form.
EXTENSION_ALIASES = {".jpeg": ".jpg", ".tiff": ".tif", ".htm": ".html"}


def extension_inventory(spark: SparkSession, export_dir: str) -> DataFrame:
    """Count links, files and bytes by source table, raw and repaired extension, and route."""
    export = Export(spark, export_dir)
    classified = classify_files(
        list_exported_files(export["file_store"]), export, DRY_RUN_SETTINGS
    )
    group_keys = ["source_table", "raw_extension", "file_extension", "route"]
    per_file = (
        classified.fillna({"source_table": "unlinked"})
        .groupBy(*group_keys, "file_path", "size_bytes")
        .count()
    )
    return per_file.groupBy(*group_keys).agg(
        F.sum("count").alias("links"),
        F.count("*").alias("files"),
        F.sum("size_bytes").alias("total_bytes"),
    )


def reconcile_file_store(spark: SparkSession, export_dir: str) -> DataFrame:
    """Reconcile the ``attached_file`` table with the stored files by hash."""
    export = Export(spark, export_dir)
    path = F.col("file_path")
    registered = export["attached_file"].filter(F.col("hash").isNotNull())
    stored = list_exported_files(export["file_store"]).withColumn(
        "hash", base_name(path)
    )
    registered_count = F.count("attached_file_id")
    stored_count = F.count(path)
    status = (
        F.when(stored_count == 0, "missing")
        .when(registered_count == 0, "unregistered")
        .when(F.count_if(is_at_sharded_path(path)) == 0, "misplaced")
        .when(stored_count > 1, "extra_copies")
        .otherwise("ok")
    )
    combined = union_all([registered, stored])
    return combined.groupBy("hash").agg(
        registered_count.alias("registered_rows"),
        stored_count.alias("stored_files"),
        total("size_bytes").alias("stored_bytes"),
        status.alias("status"),
    )


def verify_file_hashes(spark: SparkSession, export_dir: str) -> DataFrame:
    """Find registered files whose SHA-1 differs from their name, with an intact copy if any."""
    export = Export(spark, export_dir)
    # Stage the digests so that file contents are read and hashed only once.
    digests = stage(
        map_columns(
            export["file_store"],
            "file_path",
            actual_hash=F.sha1("file_bytes"),
            size_bytes=F.length("file_bytes").cast("bigint"),
        )
    )
    with_expected_hash = digests.withColumn("hash", base_name(F.col("file_path")))
    corrupt = with_expected_hash.filter(F.col("hash") != F.col("actual_hash"))
    intact = map_columns(digests, hash="actual_hash", intact_path="file_path")
    per_hash = (
        union_all([export["attached_file"], intact])
        .groupBy("hash")
        .agg(
            F.count("attached_file_id").alias("registered_rows"),
            F.min("intact_path").alias("intact_path"),
        )
    )
    return spread_join(
        corrupt, per_hash.filter(F.col("registered_rows") > 0), "hash"
    ).drop("hash")


def detect_mislabelled_files(spark: SparkSession, export_dir: str) -> DataFrame:
    """Find documents that would not open because their target extension and format differ."""
    export = Export(spark, export_dir)
    detected_formats = map_columns(
        export["file_store"],
        "file_path",
        hash=base_name(F.col("file_path")),
        content_format=content_format(F.col("file_bytes")),
    )
    links = with_extensions(get_raw_document_links(export), DRY_RUN_SETTINGS)
    extensions = links.select("hash", "attached_file_id", "file_extension")
    declared_formats = extensions.distinct().withColumn(
        "claimed", F.col("file_extension")
    )
    joined = spread_join(
        declared_formats.replace(EXTENSION_ALIASES, subset=["claimed"]),
        detected_formats,
        "hash",
        keys_like=export["attached_file"],
    )
    mismatched = joined.filter(
        F.col("claimed") != F.concat(F.lit("."), "content_format")
    )
    return mismatched.select(
        "file_path", "attached_file_id", "file_extension", "content_format"
    )


def files_shared_by_patients(spark: SparkSession, export_dir: str) -> DataFrame:
    """Find hashes linked to multiple patients (a sign of misfiling) and the first patient of each."""
    links = get_raw_document_links(Export(spark, export_dir))
    valid_links = links.filter(F.col("patient_id").isNotNull() & (F.col("hash") != ""))
    sort_key = F.struct(F.col("document_date").isNull(), "document_date", "patient_id")
    per_hash = valid_links.groupBy("hash").agg(
        F.count_distinct("patient_id").alias("patients"),
        F.count_distinct("attached_file_id").alias("registered_files"),
        F.count_distinct("source_table").alias("routes"),
        F.min(sort_key)["patient_id"].alias("first_patient_id"),
        F.min(sort_key)["document_date"].alias("first_date"),
    )
    return per_hash.filter(F.col("patients") > 1)


def patient_folder_sizes(spark: SparkSession, export_dir: str) -> DataFrame:
    """Estimate the file and byte counts the copy will write per folder, per patient and overall."""
    export = Export(spark, export_dir)
    files = list_exported_files(export["file_store"])
    path = F.col("file_path")
    copyable = map_columns(
        files.filter(is_at_sharded_path(path)), "size_bytes", hash=base_name(path)
    )
    manifest_entries = build_manifest_entries(open_dry_run(spark, export_dir), files)
    entries = manifest_entries.select("tgt_patient_id", "manifest", "hash")
    with_sizes = spread_join(
        entries, copyable, "hash", "left", keys_like=export["attached_file"]
    )

    # Pre-aggregate to one row per hash at each level, so that distinct bytes is a plain sum.
    content_keys = ["hash", "size_bytes"]
    folder_keys = ["tgt_patient_id", "manifest"]
    grouping_sets = [
        [*content_keys, *folder_keys],
        [*content_keys, "tgt_patient_id"],
        content_keys,
    ]
    level = (
        F.when(F.grouping("tgt_patient_id") == 1, "total")
        .when(F.grouping("manifest") == 1, "patient")
        .otherwise("folder")
    )
    per_content = with_sizes.groupingSets(
        grouping_sets, *content_keys, *folder_keys
    ).agg(level.alias("level"), F.count("*").alias("copies"))
    size = F.col("size_bytes")
    copies = F.col("copies")
    with_total = union_all([per_content, one_row_each(spark, level=["total"])])
    return with_total.groupBy("level", *folder_keys).agg(
        total(F.when(size.isNotNull(), copies)).alias("files"),
        total(F.when(size.isNull(), copies)).alias("missing_files"),
        total(size * copies).alias("total_bytes"),
        total(size).alias("distinct_bytes"),
        F.coalesce(F.max(size), F.lit(0)).alias("largest_bytes"),
    )

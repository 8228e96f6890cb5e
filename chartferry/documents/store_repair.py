"""Rebuild the attachment folder to recover misplaced, renamed and corrupt files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.documents.copying import prepare_dry_run_roots
from chartferry.functions.files import sharded_path
from chartferry.operators.columns import map_columns
from chartferry.operators.skew import spread_join
from chartferry.run import Run, open_dry_run
from chartferry.session import map_concurrently
from chartferry.sources import storage
from chartferry.sources.files import copy_files, hash_files, list_folder


def rebuild_file_store(run: Run, root: str, new_root: str) -> DataFrame:
    """Copy an intact file for every registered hash to its sharded path under ``new_root``.

    A file is intact if its SHA-1 matches the registered hash, regardless of its name or folder.
    Returns an ``action`` per ``attached_file`` row: ``kept`` (intact at the expected path),
    ``recovered`` (intact elsewhere), ``lost`` or ``bad_hash``. The last two and any unused files
    are also written as reports. ``root`` is never modified, and reruns copy only missing files.
    """
    old_prefix, new_prefix = (
        f"{storage.qualified(run.spark, folder)}/" for folder in (root, new_root)
    )
    if old_prefix.startswith(new_prefix) or new_prefix.startswith(old_prefix):
        raise ValueError(
            "The repaired folder must lie apart from the attachment folder."
        )
    stored = hash_files(list_folder(run.spark, root), root)
    is_valid_hash = F.col("hash").rlike(r"\A[0-9a-fA-F]{40}\z")
    target_path = F.when(is_valid_hash, sharded_path(F.col("hash")))
    registered = run.source["attached_file"].withColumn("target_path", target_path)
    plan = _build_repair_plan(registered, stored)
    report = run.target.report("rebuilt_store/copies")
    copy_results = copy_files(
        plan, root, new_root, keep_identical=True, store=report.replace
    )
    if failed := copy_results.filter("NOT sha1 <=> content").first():
        raise OSError(
            f"Could not restore {failed.target_path}: {failed.detail or failed.status}"
        )

    action = (
        F.when(F.isnull("target_path"), "bad_hash")
        .when(F.isnull("source_path"), "lost")
        .when(F.col("source_path") == F.col("target_path"), "kept")
        .otherwise("recovered")
    )
    outcomes = run.target.report("rebuilt_store/outcomes").replace(
        map_columns(
            spread_join(registered, copy_results, "target_path", "left"),
            *("attached_file_id", "file_name", "hash"),
            action=action,
            from_path="source_path",
            size_bytes="size_bytes",
            sha1="sha1",
        )
    )
    used_paths = map_columns(copy_results, file_path="source_path")
    review_reports = {
        "rebuilt_store/lost": outcomes.filter("action = 'lost'"),
        "rebuilt_store/bad_hashes": outcomes.filter("action = 'bad_hash'"),
        "rebuilt_store/unused": stored.join(used_paths, "file_path", "left_anti"),
    }
    map_concurrently(
        run.spark,
        lambda name: run.target.report(name).replace(review_reports[name]),
        review_reports,
    )
    return outcomes.drop("file_name", "hash")


def _build_repair_plan(registered: DataFrame, stored: DataFrame) -> DataFrame:
    """Pick a source per recoverable path: the file already there if intact, else the first match."""
    targets = (
        map_columns(registered, "target_path", content=F.lower("hash"))
        .dropna()
        .distinct()
    )
    first_paths = stored.groupBy(F.col("sha1").alias("content")).agg(
        F.min("file_path").alias("first")
    )
    existing = map_columns(stored, "file_path", target_path="file_path", content="sha1")
    matched = targets.join(first_paths, "content").join(
        existing, ["target_path", "content"], "left"
    )
    return matched.selectExpr(
        "target_path", "content", "coalesce(file_path, first) AS source_path"
    )


def repair_file_store(spark: SparkSession, export_dir: str) -> DataFrame:
    """Dry-run the rebuild of an export's attachment folder; return each registered file's outcome."""
    run = open_dry_run(spark, export_dir)
    roots = prepare_dry_run_roots(run)
    return rebuild_file_store(run, roots.source, roots.target)

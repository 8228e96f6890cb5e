"""Copy a manifest's files into patient folders and reconcile them with the loaded rows."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.documents.kinds import KINDS, LETTER, SCAN, DocumentKind
from chartferry.documents.manifests import (
    write_initial_manifests,
    get_verified_manifest,
)
from chartferry.documents.rows import load_documents
from chartferry.functions.files import patient_file_path, sharded_path
from chartferry.operators.columns import map_columns, union_tagged
from chartferry.run import Run, open_dry_run
from chartferry.scratch import new_folder
from chartferry.session import map_concurrently, run_concurrently
from chartferry.sources import storage
from chartferry.sources.files import copy_files, list_folder, unpack_files


class FileRoots(NamedTuple):
    """Root folders for the source attachments and the target patient folders."""

    source: str
    target: str
    quarantine: str | None = None

    @property
    def aside(self) -> str:
        """The folder for files with no patient: ``quarantine``, or else a sibling of ``target``."""
        return self.quarantine or f"{self.target.rstrip('/')}-quarantine"


def build_copy_plan(manifest: DataFrame, kind: DocumentKind) -> DataFrame:
    """Return the source and target path of each file in a manifest, relative to their roots."""
    return map_columns(
        manifest,
        "id",
        "tgt_patient_id",
        source_path=sharded_path(F.col("hash")),
        target_path=patient_file_path(
            F.col("tgt_patient_id"), kind.folder, F.col("target_file")
        ),
    )


def build_full_copy_plan(run: Run) -> DataFrame:
    """Union the copy plans for a run's letter and scan manifests."""
    plans = map_concurrently(
        run.spark, lambda k: build_copy_plan(get_verified_manifest(run, k), k), KINDS
    )
    return union_tagged(
        {kind.name: plan for kind, plan in zip(KINDS, plans)}, "manifest"
    )


def copy_documents(
    run: Run, kind: DocumentKind, roots: FileRoots, manifest: DataFrame | None = None
) -> DataFrame:
    """Copy every file in a manifest, overwriting existing files, and return the saved report."""
    plan = build_copy_plan(get_verified_manifest(run, kind, manifest), kind)
    report = run.target.report(f"copied_{kind.name}_files")
    return copy_files(plan, roots.source, roots.target, store=report.replace)


def run_document_migration(run: Run, roots: FileRoots) -> None:
    """Write a run's initial manifests, load their rows and copy their files."""
    write_initial_manifests(run, roots.source)

    def load_and_copy(kind: DocumentKind) -> None:
        load_documents(run, kind)
        copy_documents(run, kind, roots)

    map_concurrently(run.spark, load_and_copy, KINDS)


def finish_copy(run: Run, roots: FileRoots) -> DataFrame:
    """Resume an interrupted copy based only on the state of the files, and return the saved report.

    Identical files are skipped, corrupt files are overwritten and missing files are copied.
    """
    plan = build_full_copy_plan(run)
    report = run.target.report("finished_copy")
    return copy_files(
        plan, roots.source, roots.target, keep_identical=True, store=report.replace
    )


def compare_rows_and_files(run: Run, roots: FileRoots) -> DataFrame:
    """Report whether each manifest entry has a row in the target table and a copied file."""
    loaded_rows = {
        kind.name: map_columns(run.target[kind.table], "id", owner="patient_id")
        for kind in KINDS
    }
    files = list_folder(run.spark, roots.target).withColumnRenamed(
        "file_path", "target_path"
    )
    joined = (
        build_full_copy_plan(run)
        .join(union_tagged(loaded_rows, "manifest"), ["manifest", "id"], "left")
        .join(files, "target_path", "left")
    )
    has_row = F.coalesce(F.col("owner") == F.col("tgt_patient_id"), F.lit(False))
    has_file = F.col("size_bytes").isNotNull()
    state = (
        F.when(has_row & has_file, "complete")
        .when(has_row, "row_without_file")
        .when(has_file, "file_without_row")
        .otherwise("neither")
    )
    return map_columns(
        joined,
        "manifest",
        "id",
        "tgt_patient_id",
        has_row=has_row,
        has_file=has_file,
        state=state,
    )


def prepare_dry_run_roots(run: Run) -> FileRoots:
    """Unpack the export's attachments into a scratch folder and create an empty target folder."""
    purposes = ("attachments", "patient-files", "quarantine")
    roots = FileRoots(*(new_folder(run.spark, purpose) for purpose in purposes))
    unpack_files(run.source["file_store"], roots.source)
    storage.make_folder(run.spark, roots.target)
    return roots


def _dry_run_copy(
    spark: SparkSession, export_dir: str, kind: DocumentKind
) -> DataFrame:
    run = open_dry_run(spark, export_dir)
    roots, _ = run_concurrently(
        spark, lambda: prepare_dry_run_roots(run), lambda: write_initial_manifests(run)
    )
    report = copy_documents(run, kind, roots)
    return report.select(
        "id", "source_path", "target_path", "status", "size_bytes", "sha1"
    )


def copy_letter_files(spark: SparkSession, export_dir: str) -> DataFrame:
    """Copy the letters in a dry run and return the status of each file."""
    return _dry_run_copy(spark, export_dir, LETTER)


def copy_scan_files(spark: SparkSession, export_dir: str) -> DataFrame:
    """Copy the scans in a dry run and return the status of each file."""
    return _dry_run_copy(spark, export_dir, SCAN)


def migrate_documents(spark: SparkSession, export_dir: str) -> DataFrame:
    """Dry-run the full document migration on real files, then reconcile the rows and files."""
    run = open_dry_run(spark, export_dir)
    roots = prepare_dry_run_roots(run)
    run_document_migration(run, roots)
    return compare_rows_and_files(run, roots)

"""Assign a target id and filename to each file of a migrated patient."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.documents.kinds import KINDS, DocumentKind
from chartferry.documents.links import (
    get_document_links,
    route,
    stored_files,
    with_extensions,
)
from chartferry.functions.files import base_name, target_filename
from chartferry.operators.columns import (
    ensure_columns,
    map_columns,
    union_all,
    union_tagged,
)
from chartferry.operators.joins import build_crosswalk, remap_required
from chartferry.operators.numbering import assign_series_ids, max_ids
from chartferry.operators.skew import spread_join
from chartferry.run import Run, open_dry_run
from chartferry.scratch import stage
from chartferry.session import map_concurrently
from chartferry.sources.manifest import MANIFEST, OWNER_COLUMN, ManifestStore


class StaleManifestError(ValueError):
    """A manifest references a patient id that no longer maps to the document's owner."""


def get_manifest_store(run: Run) -> ManifestStore:
    """Return the manifest store for a run."""
    return ManifestStore(run.spark, f"{run.target.root}/manifests")


def with_stale_flag(run: Run, manifest: DataFrame) -> DataFrame:
    """Add ``is_stale``, true if a row's patient is missing or differs from its recorded owner.

    Rows without a recorded owner inherit it from the matching patient record.
    """
    with_owner = ensure_columns(manifest, {OWNER_COLUMN: "bigint"})
    patients = map_columns(
        run.target["patients"], tgt_patient_id="id", chart=F.struct(OWNER_COLUMN)
    )
    owner = F.coalesce(OWNER_COLUMN, f"chart.{OWNER_COLUMN}")
    is_stale = F.isnull("chart") | ~owner.eqNullSafe(F.col(f"chart.{OWNER_COLUMN}"))
    joined = spread_join(with_owner, patients, "tgt_patient_id", "left")
    return joined.withColumns({OWNER_COLUMN: owner, "is_stale": is_stale}).drop("chart")


def get_verified_manifest(
    run: Run, kind: DocumentKind, manifest: DataFrame | None = None
) -> DataFrame:
    """Return a staged copy of the given or current manifest, raising if any row is stale."""
    staged = stage(
        get_manifest_store(run).read_with_owners(kind.name)
        if manifest is None
        else manifest
    )
    by_patient = ensure_columns(staged, {OWNER_COLUMN: "bigint"}).groupBy(
        "tgt_patient_id", OWNER_COLUMN
    )
    min_ids = by_patient.agg(F.min("id").alias("id"))
    if stale := with_stale_flag(run, min_ids).filter("is_stale").orderBy("id").first():
        raise StaleManifestError(
            f"{kind.name} manifest row {stale.id}: patient {stale.tgt_patient_id} is gone or has "
            "become someone else. Refile the documents first."
        )
    return staged


def build_manifest_entries(run: Run, files: DataFrame) -> DataFrame:
    """Return one row per stored file, link and target patient, tagged with its ``manifest``."""
    hashes = map_columns(files, hash=base_name(F.col("file_path")))
    links_with_extensions = with_extensions(
        get_document_links(run.source), run.settings
    ).drop("raw_extension")
    links = stage(links_with_extensions).withColumn(OWNER_COLUMN, F.col("patient_id"))
    matched_links = spread_join(links, hashes, "hash")
    crosswalk = build_crosswalk(run.target["patients"], OWNER_COLUMN)
    entries = remap_required(
        matched_links, "patient_id", crosswalk, "tgt_patient_id", keys_like=links
    )
    return entries.withColumn("manifest", route(run.settings.scan_extensions))


def update_manifests(
    run: Run,
    files: DataFrame,
    store: ManifestStore,
    previous: ManifestStore | None = None,
) -> DataFrame:
    """Write the scan and letter manifests for ``files`` to ``store``, and return their rows.

    Rows in ``previous`` keep their ids, since documents may already have been loaded and copied
    under them. Only new files are appended, with ids above all those in use and ``is_new`` set.
    Raises :class:`StaleManifestError` if ``previous`` has stale patient references.
    """
    entries = build_manifest_entries(run, files)
    used_ids = union_tagged(
        {kind.name: run.target[kind.table].select("id") for kind in KINDS}, "manifest"
    )
    previous_manifests = {
        kind.name: get_verified_manifest(
            run, kind, previous.read_with_owners(kind.name)
        )
        for kind in KINDS
        if previous and previous.path(kind.name)
    }
    parts = []
    if previous_manifests:
        existing = union_tagged(previous_manifests, "manifest")
        join_keys = ["manifest", "attached_file_id", "hash"]
        entries = spread_join(
            entries, existing.select(*join_keys).distinct(), join_keys, "left_anti"
        )
        used_ids = used_ids.unionByName(existing.select("manifest", "id"))
        parts.append(
            stage(with_stale_flag(run, existing)).withColumn("is_new", F.lit(False))
        )

    sort_columns = [
        "attached_file_id",
        "filename",
        "tgt_patient_id",
        "document_date",
        "source_table",
    ]
    last_ids = max_ids(used_ids, "manifest", [kind.name for kind in KINDS])
    new_entries = assign_series_ids(entries, "manifest", sort_columns, last_ids)
    filename = target_filename(F.col("id"), F.col("file_extension"))
    parts.append(
        new_entries.withColumns({"target_file": filename, "is_new": F.lit(True)})
    )
    manifests = union_all(parts)

    def write_manifest(kind: DocumentKind) -> None:
        store.write(kind.name, manifests.filter(F.col("manifest") == kind.name))

    map_concurrently(run.spark, write_manifest, KINDS)
    return manifests.select("manifest", *MANIFEST.columns, "is_new")


def write_initial_manifests(run: Run, folder: str | None = None) -> DataFrame:
    """Write a run's initial manifests from the files in ``folder``, or in the export by default."""
    return update_manifests(
        run, stored_files(run, folder), get_manifest_store(run)
    ).drop("is_new")


def build_manifests(
    spark: SparkSession, export_dir: str, folder: str | None = None
) -> DataFrame:
    """Write both manifests in a dry run and return their rows."""
    return write_initial_manifests(open_dry_run(spark, export_dir), folder)

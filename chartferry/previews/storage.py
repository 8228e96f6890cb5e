"""Previews of tables, manifests and files after they are written and read back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.documents.copying import prepare_dry_run_roots
from chartferry.documents.kinds import KINDS, LETTER
from chartferry.documents.manifests import get_manifest_store, write_initial_manifests
from chartferry.functions.files import sharded_path
from chartferry.operators.columns import ensure_columns, map_columns, union_tagged
from chartferry.plans.patient_contacts import (
    LINK_COLUMNS,
    LINKS_TABLE,
    load_patient_contacts,
)
from chartferry.run import open_dry_run
from chartferry.schema.target import TARGET_TABLES
from chartferry.sources.export import Export
from chartferry.sources.files import copy_files
from chartferry.sources.manifest import read_manifest_text


def read_source_appointments(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the source appointments with the declared schema, as the jobs do."""
    return Export(spark, export_dir)["appointment"]


def add_patient_lineage_column(spark: SparkSession, export_dir: str) -> DataFrame:
    """Select patients with one of their two lineage columns, then add the missing one."""
    patients = Export(spark, export_dir)["patients"].select(
        "id", "surname", "src_patient_id"
    )
    return ensure_columns(patients, TARGET_TABLES["patients"].lineage_columns)


def get_links_after_append(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the full stored link table after appending the pending links."""
    run = open_dry_run(spark, export_dir)
    load_patient_contacts(run)
    return run.target[LINKS_TABLE].select(*LINK_COLUMNS)


def get_letter_manifest_text(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the letter manifest's fields as the raw strings written to its CSV."""
    run = open_dry_run(spark, export_dir)
    write_initial_manifests(run)
    return read_manifest_text(spark, get_manifest_store(run).path(LETTER.name))


def round_trip_manifests(spark: SparkSession, export_dir: str) -> DataFrame:
    """Write both manifests to CSV and read them back as downstream steps do."""
    run = open_dry_run(spark, export_dir)
    write_initial_manifests(run)
    store = get_manifest_store(run)
    return union_tagged(
        {kind.name: store.read(kind.name) for kind in KINDS}, "manifest"
    )


def copy_registered_files(spark: SparkSession, export_dir: str) -> DataFrame:
    """Try to copy every registered file, including unlinked ones, to check which are readable."""
    run = open_dry_run(spark, export_dir)
    copy_plan = map_columns(
        run.source["attached_file"],
        "attached_file_id",
        source_path=sharded_path(F.nullif(F.col("hash"), F.lit(""))),
        target_path=F.expr("concat(attached_file_id div 1000, '/', attached_file_id)"),
    )
    roots = prepare_dry_run_roots(run)
    return copy_files(copy_plan, roots.source, roots.target).drop("detail")

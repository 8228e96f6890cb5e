"""Previews of updates to existing target rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.documents.kinds import KINDS, DocumentKind
from chartferry.documents.links import get_document_links, route, with_extensions
from chartferry.documents.rows import with_categories
from chartferry.operators.columns import map_columns, union_all
from chartferry.operators.merges import (
    adopt_lineage,
    deduplicate_by_lineage,
    update_from,
    update_unedited,
)
from chartferry.plans.appointments import restate_appointments
from chartferry.plans.patient_contacts import LINKS_TABLE
from chartferry.run import open_dry_run
from chartferry.scratch import stage
from chartferry.session import map_concurrently
from chartferry.settings import DRY_RUN_SETTINGS
from chartferry.sources.export import Export


def get_document_categories(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the existing or new letter or scan category that each linked file would be assigned."""
    run = open_dry_run(spark, export_dir)
    links_with_extensions = with_extensions(
        get_document_links(run.source), run.settings
    )
    route_expr = route(run.settings.scan_extensions)
    links = stage(
        map_columns(
            links_with_extensions, "attached_file_id", "source_table", route=route_expr
        )
    )

    def assign_categories(kind: DocumentKind) -> DataFrame:
        categorized = with_categories(
            run, kind, links.filter(F.col("route") == kind.name)
        )
        return map_columns(
            categorized, *links.columns, category_id=kind.category_column
        )

    return union_all(map_concurrently(spark, assign_categories, KINDS))


def backfill_patient_lineage(spark: SparkSession, export_dir: str) -> DataFrame:
    """Backfill native patients' lineage from migrated ones with the same name and date of birth."""
    match_key = F.concat(
        "first_name", F.lit("|"), F.col("dob").cast("string"), F.lit("|"), "surname"
    )
    patients = map_columns(
        Export(spark, export_dir)["patients"], "id", "src_patient_id", name=match_key
    )
    return adopt_lineage(patients, "src_patient_id").drop("name")


def get_deduplicated_patients(spark: SparkSession, export_dir: str) -> DataFrame:
    """Deduplicate the target patients, keeping the first row per source patient."""
    patients = Export(spark, export_dir)["patients"].select("id", "src_patient_id")
    return deduplicate_by_lineage(patients, "src_patient_id")


def get_updated_link_types(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return every contact link, updated to its contact's current type where the contact exists."""
    export = Export(spark, export_dir)
    contact_types = map_columns(export["contacts"], "contact_type_id", contact_id="id")
    return update_from(
        export[LINKS_TABLE].select("id", "contact_id", "contact_type_id"),
        contact_types,
        "contact_id",
    )


def recompute_unedited_statuses(spark: SparkSession, export_dir: str) -> DataFrame:
    """Recompute appointment statuses, leaving rows edited by staff unchanged."""
    appointments = Export(spark, export_dir)["appointments"]
    new_statuses = restate_appointments(appointments, DRY_RUN_SETTINGS).select(
        "id", "appointment_status_id"
    )
    return update_unedited(appointments, new_statuses).select(*new_statuses.columns)

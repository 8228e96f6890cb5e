"""Previews of row filters, joins, unions and fan-outs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.documents.kinds import KINDS, LETTER, SCAN
from chartferry.documents.links import (
    get_document_links,
    get_raw_document_links,
    match_files,
    with_extensions,
    get_xray_files,
)
from chartferry.documents.rows import DOCUMENT_KEY, only_new_documents
from chartferry.functions.dates import CANCELLED, date_of, timestamp_literal
from chartferry.functions.files import file_extension
from chartferry.functions.text import clean_title
from chartferry.operators.columns import (
    map_columns,
    split_by_values,
    union_all,
    union_tagged,
    union_values,
)
from chartferry.operators.joins import (
    join_via_bridge,
    lookup_id,
    filter_new_rows,
    filter_new_names,
)
from chartferry.operators.skew import expand_children
from chartferry.plans.addresses import require_address, with_address
from chartferry.plans.appointments import (
    filter_surgeries,
    remap_patient_id,
    with_lineage,
)
from chartferry.plans.patient_contacts import LINKS_TABLE, remap_ties
from chartferry.plans.patients import with_person
from chartferry.run import open_dry_run
from chartferry.scratch import stage
from chartferry.settings import DRY_RUN_SETTINGS
from chartferry.sources.export import Export, union_tables


def get_upcoming_surgeries(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the upcoming source surgeries that are not cancelled."""
    surgeries = filter_surgeries(
        Export(spark, export_dir)["appointment"], DRY_RUN_SETTINGS
    )
    is_upcoming = F.col("start_at") >= timestamp_literal(DRY_RUN_SETTINGS.run_time)
    upcoming = surgeries.filter(
        is_upcoming & (F.col("appointmentstatus_id") != CANCELLED)
    )
    return upcoming.select("appointment_id", "patient_id", "start_at")


def get_native_links(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the contact links created in the target that have both a patient and a contact id."""
    links = Export(spark, export_dir)[LINKS_TABLE].filter(
        F.isnull("src_patient_contact_id")
    )
    return links.select("id", "patient_id", "contact_id").dropna()


def check_undated_appointments(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return one row if any source appointment has a null start, else none. Stops at the first match."""
    undated = Export(spark, export_dir)["appointment"].filter(F.isnull("start_at"))
    return undated.selectExpr("true AS found").limit(1)


def classify_registered_files(spark: SparkSession, export_dir: str) -> DataFrame:
    """Classify each registered file as a scan or a letter by its repaired extension.

    The repair depends on how the file is linked to a chart, so there is one row per link type,
    or a single row for an unlinked file.
    """
    export = Export(spark, export_dir)
    link_columns = ["attached_file_id", "source_table", "filename"]
    links = stage(get_raw_document_links(export).select(link_columns))
    registered_files = export["attached_file"].withColumnRenamed(
        "file_name", "filename"
    )
    files = union_all(
        [
            links,
            filter_new_rows(registered_files, links, "attached_file_id").drop("hash"),
        ]
    )
    repaired = with_extensions(files, DRY_RUN_SETTINGS).selectExpr(
        "attached_file_id", "source_table", "file_extension AS extension"
    )
    scans, letters = split_by_values(
        repaired.distinct(), "extension", DRY_RUN_SETTINGS.scan_extensions
    )
    return union_tagged({SCAN.name: scans, LETTER.name: letters}, "route")


def get_distinct_extensions(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the distinct extensions of the registered files."""
    files = Export(spark, export_dir)["attached_file"]
    return map_columns(files, extension=file_extension(F.col("file_name"))).distinct()


def get_distinct_titles(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the distinct title spellings across persons and referrers."""
    export = Export(spark, export_dir)
    title_dfs = [
        export["person"].select("salute"),
        export["referrals"].select("professional_title"),
    ]
    return union_values(title_dfs, "name").dropna()


def get_unmatched_titles(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return source titles missing from the target lookup, ignoring case and surrounding spaces."""
    return filter_new_names(
        get_distinct_titles(spark, export_dir), Export(spark, export_dir)["titles"]
    )


def get_target_documents(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the union of the target's letters and scans, including duplicates."""
    export = Export(spark, export_dir)
    output_columns = ("patient_id", "document_date", "description")
    return union_all(export[kind.table].select(*output_columns) for kind in KINDS)


def get_direct_attachments(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the union of attachments and photos, deduplicated per day within each table."""
    export = Export(spark, export_dir)
    link_tables = {
        name: export[name] for name in ("image_attachments", "patient_photo")
    }
    attachments = union_tagged(link_tables, "table_name").withColumn(
        "dated_at", date_of(F.col("dated_at"))
    )
    return attachments.distinct()


def get_charts_with_persons(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the charts that have a matching person and can therefore be migrated."""
    charts = with_person(Export(spark, export_dir))
    return charts.select("patient_id", "person_id", "last_name", "birthday")


def get_person_addresses(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return every person with any available address fields."""
    export = Export(spark, export_dir)
    return with_address(export["person"].select("person_id", "address_id"), export)


def get_referrers_with_addresses(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return only the referrers who have both an address and a locality."""
    export = Export(spark, export_dir)
    return require_address(
        export["referrals"].select("referrals_id", "address_id"), export
    )


def get_chart_combinations(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return one row per chart, insurance and allergy, as in the patient load's fan-out."""
    export = Export(spark, export_dir)
    with_insurance = expand_children(
        export["patient"], export["person_ins_tie"], "person_id"
    )
    combinations = expand_children(
        with_insurance, export["patient_allergy_tie"], "patient_id"
    )
    return combinations.select(
        "patient_id", "insurance_id", "plan_id", "allergy_description"
    )


def get_note_files(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the files linked to a patient through a note."""
    export = Export(spark, export_dir)
    return join_via_bridge(export["notes_image_tie"], export["notes"], "notes_id")


def get_xray_files_by_role(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the files linked to a patient through an X-ray study, with one row per role."""
    return get_xray_files(Export(spark, export_dir))


def get_referrer_title_ids(spark: SparkSession, export_dir: str) -> DataFrame:
    """Look up each referrer's title id in the target's current ``titles`` table."""
    export = Export(spark, export_dir)
    referrers = export["referrals"].select("referrals_id", "professional_title")
    title = clean_title(F.col("professional_title"))
    return lookup_id(
        referrers,
        title,
        export["titles"],
        "title_id",
        DRY_RUN_SETTINGS.default_title_id,
    )


def map_referral_links(spark: SparkSession, export_dir: str) -> DataFrame:
    """Map source referral links to target ids where both the patient and contact are migrated."""
    export = Export(spark, export_dir)
    links = remap_ties(export["patient_referrals_tie"], export)
    return links.select(
        "src_patient_contact_id", "patient_id", "contact_id", "contact_type_id"
    )


def map_appointment_patients(spark: SparkSession, export_dir: str) -> DataFrame:
    """Map each source appointment to its target patient, if any."""
    run = open_dry_run(spark, export_dir)
    appointments = run.source["appointment"].select("appointment_id", "patient_id")
    return remap_patient_id(run, appointments, keys_like=appointments)


def get_pending_appointments(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the source appointments that are not yet in the target."""
    export = Export(spark, export_dir)
    appointments = with_lineage(export["appointment"])
    pending = filter_new_rows(
        appointments, export["appointments"], "src_appointment_id"
    )
    return pending.select("appointment_id", "start_at")


def get_pending_files(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the registered files whose id and current content hash match no target document."""
    export = Export(spark, export_dir)
    registered_files = (
        export["attached_file"].select("attached_file_id", "hash").toDF(*DOCUMENT_KEY)
    )
    loaded_keys = union_tables(export, [kind.table for kind in KINDS], *DOCUMENT_KEY)
    return only_new_documents(registered_files, loaded_keys)


def get_file_patient_matches(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return every stored file with its linked patients, including files that have none."""
    export = Export(spark, export_dir)
    matched = match_files(
        export["file_store"].select("file_path"), get_document_links(export)
    )
    return matched.select("file_path", "attached_file_id", "patient_id", "source_table")

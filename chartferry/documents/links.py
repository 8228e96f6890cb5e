"""Link attached files to patients using only source data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.documents.kinds import LETTER, SCAN, XRAY_EXTENSION
from chartferry.functions.dates import date_of
from chartferry.functions.files import (
    IMAGE_ATTACHMENT,
    base_name,
    fallback_filename,
    file_extension,
    repair_extension,
)
from chartferry.operators.columns import (
    map_columns,
    split_by_values,
    union_all,
    union_tagged,
)
from chartferry.operators.joins import join_via_bridge, unpivot_roles
from chartferry.operators.skew import expand_children, spread_join
from chartferry.run import Run, open_dry_run
from chartferry.scratch import stage
from chartferry.session import map_concurrently
from chartferry.settings import Settings
from chartferry.sources.export import Export, TableProvider
from chartferry.sources.files import list_exported_files, list_folder

# An X-ray image has up to three files, one per role.
XRAY_ROLES = {
    "image_digirad_final": "final_attached_file_id",
    "image_digirad_original": "original_attached_file_id",
    "image_digirad_dicom": "dicom_attached_file_id",
}


def get_xray_files(source: TableProvider) -> DataFrame:
    """Return one row per file in each X-ray study, with the file's role in ``source_table``."""
    files = unpivot_roles(
        source["digirad_image"], XRAY_ROLES, "source_table", "attached_file_id"
    )
    return join_via_bridge(files, source["digirad"], "digirad_id")


def get_raw_document_links(source: TableProvider) -> DataFrame:
    """Like :func:`get_document_links` but not deduplicated, for callers that aggregate anyway."""
    links_by_source = {
        IMAGE_ATTACHMENT: source["image_attachments"].filter(
            F.col("patient_id").isNotNull()
        ),
        "patient_photo": source["patient_photo"],
        "image_notes": join_via_bridge(
            source["notes_image_tie"], source["notes"], "notes_id"
        ),
    }
    patient_links = union_all(
        [union_tagged(links_by_source, "source_table"), get_xray_files(source)]
    )
    file_name = F.col("file_name")
    is_note_image = F.col("source_table") == "image_notes"
    return map_columns(
        spread_join(patient_links, source["attached_file"], "attached_file_id"),
        "attached_file_id",
        filename=F.when(
            is_note_image, fallback_filename(file_name, F.col("note_name"))
        ).otherwise(file_name),
        hash="hash",
        patient_id="patient_id",
        document_date=date_of(F.col("dated_at")),
        source_table="source_table",
    )


def get_document_links(source: TableProvider) -> DataFrame:
    """Return one row per registered file, patient, document date and ``source_table``."""
    return get_raw_document_links(source).distinct()


def match_files(files: DataFrame, links: DataFrame) -> DataFrame:
    """Left join stored files to their links on ``hash``. Each unmatched file keeps one row."""
    return expand_children(
        files.withColumn("hash", base_name(F.col("file_path"))), links, "hash"
    )


def with_extensions(links: DataFrame, settings: Settings) -> DataFrame:
    """Add each file's original extension and the repaired extension it will have in the target."""
    df = links.withColumn("raw_extension", file_extension(F.col("filename")))
    repaired = repair_extension(
        df.raw_extension, df.source_table, settings.trusted_extensions
    )
    return df.withColumn("file_extension", repaired)


def route(scan_extensions: tuple[str, ...]) -> Column:
    """Classify a row as a scan or a letter based on its ``file_extension``."""
    is_scan = F.col("file_extension").isin(list(scan_extensions))
    return F.when(is_scan, SCAN.name).otherwise(LETTER.name)


def classify_files(
    files: DataFrame, source: TableProvider, settings: Settings
) -> DataFrame:
    """Join every stored file to its links, then add its extensions and ``route``."""
    matched = with_extensions(
        match_files(files, stage(get_document_links(source))), settings
    )
    viewable_extensions = tuple(
        ext for ext in settings.scan_extensions if ext != XRAY_EXTENSION
    )
    return matched.withColumn("route", route(viewable_extensions))


def stored_files(run: Run, folder: str | None) -> DataFrame:
    """List the files in the attachment ``folder``, or those in the export if no folder is given."""
    return (
        list_folder(run.spark, folder)
        if folder
        else list_exported_files(run.source["file_store"])
    )


def report_attachments(run: Run, files: DataFrame) -> DataFrame:
    """Classify ``files``, then write and return the full attachment report.

    Also writes three separate reports: scans, letters and distinct extensions.
    """
    classified = classify_files(files, run.source, run.settings).select(
        "file_path",
        F.col("hash").alias("file_hash"),
        "attached_file_id",
        "filename",
        "patient_id",
        "document_date",
        "source_table",
        "raw_extension",
        "file_extension",
        "route",
    )
    audit = run.target.report("attachments").replace(classified)
    scans, letters = split_by_values(audit, "route", [SCAN.name])
    reports = {
        "attachment_scans": scans,
        "attachment_letters": letters,
        "attachment_extensions": audit.select(
            "raw_extension", "file_extension"
        ).distinct(),
    }
    map_concurrently(
        run.spark, lambda name: run.target.report(name).replace(reports[name]), reports
    )
    return audit


def collect_document_links(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the links between an export's registered files and its patients."""
    return get_document_links(Export(spark, export_dir))


def audit_attachments(
    spark: SparkSession, export_dir: str, folder: str | None = None
) -> DataFrame:
    """Preview the document migration for an export, or for a real attachment ``folder``."""
    run = open_dry_run(spark, export_dir)
    return report_attachments(run, stored_files(run, folder))

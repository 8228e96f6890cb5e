"""Previews of column-level transformations: titles, names, codes, timestamps and file names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.documents.links import get_document_links, with_extensions
from chartferry.documents.naming import resolve_document_paths
from chartferry.functions.codes import deceased_flag, gender_code
from chartferry.functions.dates import anchor_time, date_of, repair_zero_date
from chartferry.functions.files import fallback_filename, file_extension, sharded_path
from chartferry.functions.lineage import source_key
from chartferry.functions.text import (
    clean_title,
    join_label,
    lenient_names,
    name_key,
    strict_names,
    strip_text,
)
from chartferry.operators.columns import map_columns, with_audit_columns
from chartferry.operators.joins import join_via_bridge
from chartferry.operators.skew import spread_join
from chartferry.plans.appointments import restate_appointments
from chartferry.plans.contacts import migrated_contact_types
from chartferry.run import open_dry_run
from chartferry.settings import DRY_RUN_SETTINGS
from chartferry.sources.export import Export

_NAME_PARTS = ("first_name", "middle_name", "last_name")


def get_normalized_titles(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return each person's raw title and the normalized form used for lookups."""
    person = Export(spark, export_dir)["person"]
    return map_columns(
        person, "person_id", "salute", title=clean_title(F.col("salute"))
    )


def get_trimmed_titles(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return each person's title before and after trimming whitespace."""
    person = Export(spark, export_dir)["person"]
    return map_columns(person, "person_id", "salute", title=strip_text(F.col("salute")))


def get_surname_keys(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return each referrer's last name and the normalized key used for name matching."""
    referrals = Export(spark, export_dir)["referrals"]
    return map_columns(
        referrals, "referrals_id", "last_name", key=name_key(F.col("last_name"))
    )


def contact_names(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the given and display names derived for each referrer."""
    names = lenient_names(*map(F.col, _NAME_PARTS))
    return map_columns(
        Export(spark, export_dir)["referrals"], "referrals_id", **names._asdict()
    )


def get_patient_names(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the given and display names derived for each person's patient record."""
    names = strict_names(*map(F.col, _NAME_PARTS))
    return map_columns(
        Export(spark, export_dir)["person"], "person_id", **names._asdict()
    )


def get_address_labels(spark: SparkSession, export_dir: str) -> DataFrame:
    """Concatenate each address's two lines into a label, which is null if either is missing."""
    label = join_label(F.col("address1"), F.col("address2"))
    return map_columns(Export(spark, export_dir)["address"], "address_id", label=label)


def get_person_codes(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return each person's sex and date of death with the target gender code and deceased flag."""
    codes = {
        "gender": gender_code(F.col("pop_sex")),
        "rip": deceased_flag(F.col("death_date")),
    }
    person = Export(spark, export_dir)["person"]
    return map_columns(person, "person_id", "pop_sex", "death_date", **codes)


def get_contact_phone_numbers(spark: SparkSession, export_dir: str) -> DataFrame:
    """Map each referrer's numbered phone columns and website to the target contact columns."""
    phones = {"work_phone": "phone1", "home_phone": "phone2", "mobile": "phone3"}
    referrals = Export(spark, export_dir)["referrals"]
    return map_columns(
        referrals, src_referral_id="referrals_id", **phones, website="web_site"
    )


def get_referrers_with_defaults(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return each referrer's contact type and names, with nulls replaced by defaults."""
    run = open_dry_run(spark, export_dir)
    defaults = {"contact_type_id": run.settings.default_contact_type_id}
    defaults |= dict.fromkeys(_NAME_PARTS, "")
    contact_types = migrated_contact_types(run)
    referrers = spread_join(
        run.source["referrals"], contact_types, "referral_type_id", "left"
    )
    return referrers.select("referrals_id", *defaults).fillna(defaults)


def get_patient_audit_fields(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the doctor, audit users and audit timestamps assigned to each patient."""
    patients = Export(spark, export_dir)["patient"].select("patient_id")
    return with_audit_columns(
        patients,
        DRY_RUN_SETTINGS.run_time,
        doctor_id=DRY_RUN_SETTINGS.doctor_id,
        **DRY_RUN_SETTINGS.users
    )


def get_lineage_keys(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return each target appointment's lineage string and the source key parsed from it."""
    appointments = Export(spark, export_dir)["appointments"]
    key = source_key(F.col("src_appointment_id"))
    return map_columns(appointments, "id", "src_appointment_id", appointment_id=key)


def get_appointment_dates(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the date derived from each source appointment's start timestamp."""
    appointments = Export(spark, export_dir)["appointment"]
    return map_columns(
        appointments, "appointment_id", appointment_date=date_of(F.col("start_at"))
    )


def get_appointment_times(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return each source appointment's start and end times in the target's format."""
    times = {
        "start_time": anchor_time(F.col("start_at")),
        "end_time": anchor_time(F.col("end_at")),
    }
    return map_columns(
        Export(spark, export_dir)["appointment"], "appointment_id", **times
    )


def get_recomputed_statuses(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return each target appointment's status before and after recomputing it from its date."""
    appointments = map_columns(
        Export(spark, export_dir)["appointments"],
        "id",
        "appointment_date",
        "appointment_status_id",
        status_before="appointment_status_id",
    )
    return restate_appointments(appointments, DRY_RUN_SETTINGS)


def get_repaired_surgery_dates(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return each target surgery's stored and repaired dates."""
    repaired = repair_zero_date(F.col("surgery_date"), F.col("admission_date"))
    surgeries = Export(spark, export_dir)["surgeries"]
    return map_columns(surgeries, "id", stored="surgery_date", repaired=repaired)


def get_note_filenames(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the file name of each image attached to a note, falling back to the note name."""
    export = Export(spark, export_dir)
    note_images = join_via_bridge(
        export["notes_image_tie"], export["notes"], "notes_id"
    )
    files = spread_join(note_images, export["attached_file"], "attached_file_id")
    filename = fallback_filename(F.col("file_name"), F.col("note_name"))
    return map_columns(
        files, "attached_file_id", "notes_id", "file_name", filename=filename
    )


def get_file_extensions(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the extension parsed from each attached file's name."""
    files = Export(spark, export_dir)["attached_file"]
    extension = file_extension(F.col("file_name"))
    return map_columns(files, "attached_file_id", "file_name", extension=extension)


def get_repaired_extensions(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return each document's raw extension and the extension assigned in the target."""
    links = with_extensions(
        get_document_links(Export(spark, export_dir)), DRY_RUN_SETTINGS
    )
    return links.select(
        "attached_file_id", "source_table", "raw_extension", "file_extension"
    )


def get_source_paths(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return each attached file's expected path in the attachment directory."""
    files = Export(spark, export_dir)["attached_file"]
    return map_columns(
        files, "attached_file_id", source_path=sharded_path(F.col("hash"))
    )


def get_document_filenames(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the file name of each document already in the target."""
    return resolve_document_paths(open_dry_run(spark, export_dir)).drop("target_path")


def get_document_paths(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return each target document's path in its patient directory, or null if it has no patient."""
    return resolve_document_paths(open_dry_run(spark, export_dir)).drop("target_file")

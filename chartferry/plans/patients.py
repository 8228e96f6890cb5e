"""Load patients, each with a medical history, a personal history and an episode."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.functions.codes import deceased_flag, gender_code
from chartferry.functions.text import clean_title, strict_names
from chartferry.operators.columns import map_columns, with_audit_columns
from chartferry.operators.joins import lookup_id, filter_new_rows
from chartferry.operators.numbering import assign_ids
from chartferry.operators.skew import expand_children, spread_join
from chartferry.plans.addresses import with_address
from chartferry.plans.families import Family, append_family
from chartferry.run import Run, open_dry_run
from chartferry.schema.target import PATIENT_CHILD_TABLES
from chartferry.scratch import stage
from chartferry.session import run_concurrently
from chartferry.settings import Settings
from chartferry.sources.export import TableProvider

_ID_ORDER = ("patient_id", "insurance_id", "plan_id", "allergy_description", "title_id")
# One-to-many tables that fan out patient rows, mapped to their join keys.
_FAN_OUT_JOIN_KEYS = {
    "person_ins_tie": "person_id",
    "patient_allergy_tie": "patient_id",
}


def with_person(source: TableProvider, charts: DataFrame | None = None) -> DataFrame:
    """Join charts to ``person``. Charts without a person cannot be migrated and are dropped."""
    charts = source["patient"] if charts is None else charts
    return spread_join(
        charts, source["person"], "person_id", keys_like=source["patient"]
    )


def pending_patients(run: Run, charts: DataFrame) -> DataFrame:
    """Return the ``charts`` that can be migrated and are not yet in the target."""
    loaded_keys = map_columns(run.target["patients"], patient_id="src_patient_id")
    return with_person(run.source, filter_new_rows(charts, loaded_keys, "patient_id"))


def fan_out_patients(run: Run, patients: DataFrame) -> DataFrame:
    """Return the keys for each combination of patient, insurance, allergy and matching title.

    A target patient holds a single insurance and allergy, so each combination needs its own
    row. :mod:`chartferry.repairs.patients` can merge the duplicates afterwards.
    """
    expanded = _with_title_id(run, patients).select(
        "patient_id", "person_id", "title_id"
    )
    for table, join_key in _FAN_OUT_JOIN_KEYS.items():
        expanded = expand_children(expanded, run.source[table], join_key)
    return expanded.select(*_ID_ORDER)


def count_fan_out_rows(run: Run, patients: DataFrame) -> DataFrame:
    """Return ``copies`` counts that sum to the row count of :func:`fan_out_patients`.

    The fan-out itself is not materialized.
    """
    row_counts = _with_title_id(run, patients).selectExpr(
        "patient_id", "person_id", "1L AS copies"
    )
    for table, join_key in _FAN_OUT_JOIN_KEYS.items():
        child_counts = run.source[table].groupBy(join_key).count()
        joined = spread_join(
            row_counts, child_counts, join_key, "left", keys_like=run.source["patient"]
        )
        row_counts = joined.withColumn(
            "copies", F.expr("copies * coalesce(count, 1)")
        ).drop("count")
    return row_counts.select("copies")


def _with_title_id(run: Run, patients: DataFrame) -> DataFrame:
    title = clean_title(F.col("salute"))
    titles = run.target["titles"]
    return lookup_id(
        patients, title, titles, into="title_id", keys_like=run.source["person"]
    )


def child_constants(settings: Settings) -> dict[str, int]:
    """Return the constant column values for history and episode rows.

    These rows have no source row, so their lineage is a placeholder.
    """
    return {"src_id": 1} | settings.users


def patient_family(settings: Settings) -> Family:
    """Return the parent-child table definition for patients, their histories and episodes."""
    return Family(
        "patients", PATIENT_CHILD_TABLES, "patient_id", child_constants(settings)
    )


def load_patients(run: Run, charts: DataFrame | None = None) -> DataFrame:
    """Append the pending patients and their child rows, and return the added patients.

    ``charts`` limits the load to a subset of the source ``patient`` rows.
    If a load is interrupted before all four tables are written, the next load completes it.
    """
    settings = run.settings
    pending = stage(
        pending_patients(run, run.source["patient"] if charts is None else charts)
    )
    # Fan out and sort only the narrow key columns, then join names, addresses and notes once.
    max_id, numbered_keys = run_concurrently(
        run.spark,
        lambda: run.target.highest_id("patients"),
        lambda: assign_ids(fan_out_patients(run, pending), _ID_ORDER, {"id": 0}),
    )
    patient_details = with_address(pending, run.source, keys_like=pending)
    expanded = spread_join(
        numbered_keys.withColumn("id", F.col("id") + max_id),
        patient_details,
        "patient_id",
    )
    new_patients = with_audit_columns(
        stage(_as_target_rows(expanded)),
        settings.run_time,
        doctor_id=settings.doctor_id,
        shared_doctor=1,
        patient_type_id=settings.patient_type_id,
        deleted_user_id=0,
        **settings.users,
    )
    return append_family(run, patient_family(settings), new_patients)


def _as_target_rows(patients: DataFrame) -> DataFrame:
    names = strict_names(F.col("first_name"), F.col("middle_name"), F.col("last_name"))
    return map_columns(
        patients,
        "id",
        "title_id",
        "address1",
        "address2",
        "county",
        "postcode",
        address4="town",
        src_patient_id="patient_id",
        src_person_id="person_id",
        first_name=names.given,
        surname="last_name",
        display_name=names.display,
        display_first_sur_name=names.display,
        dob="birthday",
        gender=gender_code(F.col("pop_sex")),
        rip=deceased_flag(F.col("death_date")),
        deceased_date="death_date",
        home_phone="phone1",
        work_phone="phone2",
        mobile="phone3",
        emails="email",
        primary_insurance_company_id="insurance_id",
        primary_insurance_plan_id="plan_id",
        allergies="allergy_description",
        notes="patient_notes",
    )


def migrate_patients(spark: SparkSession, export_dir: str) -> DataFrame:
    """Dry-run the patient load and return the main columns of the added patients."""
    return load_patients(open_dry_run(spark, export_dir)).select(
        "id",
        "src_patient_id",
        "src_person_id",
        "title_id",
        "first_name",
        "surname",
        "display_name",
        "dob",
        "gender",
        "rip",
        "address1",
        "address4",
        "postcode",
        "primary_insurance_company_id",
        "primary_insurance_plan_id",
        "allergies",
        "notes",
    )

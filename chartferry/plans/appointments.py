"""Load every source visit as an appointment, and surgical visits as surgeries as well."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.functions.dates import (
    anchor_time,
    date_of,
    parse_date,
    repair_zero_date,
    status_by_date,
)
from chartferry.functions.lineage import source_key
from chartferry.operators.columns import map_columns, with_audit_columns
from chartferry.operators.joins import build_crosswalk, filter_new_rows, remap_unique
from chartferry.operators.merges import assign_ids_then_filter_new, pending_ids
from chartferry.operators.numbering import assign_ids
from chartferry.operators.pruning import prune_to_keys
from chartferry.run import Run, open_dry_run
from chartferry.schema.target import TARGET_TABLES
from chartferry.scratch import stage
from chartferry.settings import Settings
from chartferry.sources.layout import by_due_date
from chartferry.sources.target import Transform

# Target tables with date-dependent statuses, mapped to their date columns.
DIARY_DATE_COLUMNS = {"appointments": "appointment_date", "surgeries": "surgery_date"}
_PASSTHROUGH_COLUMNS = (
    "appointmentstatus_id",
    "autoremind_status_id",
    "start_at",
    "end_at",
    "notes",
)


def derive_appointment_columns() -> dict[str, Column]:
    """Return expressions for the target columns that depend only on the source appointment."""
    return {
        "appointment_date": date_of(F.col("start_at")),
        "start_time": anchor_time(F.col("start_at")),
        "end_time": anchor_time(F.col("end_at")),
        "appointment_notes": F.col("notes"),
    }


def with_lineage(
    visits: DataFrame, lineage_column: str = "src_appointment_id"
) -> DataFrame:
    """Add the target's lineage column, which holds the source appointment id as a string."""
    return visits.withColumn(lineage_column, F.col("appointment_id").cast("string"))


def filter_surgeries(visits: DataFrame, settings: Settings) -> DataFrame:
    """Return the source appointments that are surgeries."""
    return visits.filter(F.col("appointment_type_id") == settings.surgery_type_id)


def remap_patient_id(run: Run, visits: DataFrame, keys_like: DataFrame) -> DataFrame:
    """Map ``patient_id`` to the target id, or to null if the patient has not been migrated."""
    crosswalk = build_crosswalk(run.target["patients"], "src_patient_id")
    pruned_crosswalk = prune_to_keys(crosswalk, "src_key", visits.select("patient_id"))
    return remap_unique(visits, "patient_id", pruned_crosswalk, "patient_id", keys_like)


def remap_appointment_type(
    run: Run, visits: DataFrame, keys_like: DataFrame
) -> DataFrame:
    """Turn ``appointment_type_id`` into ``appointment_description_id``, or into null."""
    descriptions = build_crosswalk(
        run.target["appointment_descriptions"], "src_description_id"
    )
    crosswalk = descriptions.withColumn("src_key", source_key(F.col("src_key")))
    return remap_unique(
        visits,
        "appointment_type_id",
        crosswalk,
        "appointment_description_id",
        keys_like,
    )


def as_appointments(run: Run, visits: DataFrame, keys_like: DataFrame) -> DataFrame:
    """Map source appointments with an assigned ``id`` to the target schema."""
    return _as_target_rows(_remap_foreign_keys(run, visits, keys_like), run.settings)


def _remap_foreign_keys(run: Run, visits: DataFrame, keys_like: DataFrame) -> DataFrame:
    projected = visits.select(
        "id",
        "appointment_id",
        "patient_id",
        "appointment_type_id",
        *_PASSTHROUGH_COLUMNS,
    )
    return remap_patient_id(
        run, remap_appointment_type(run, projected, keys_like), keys_like
    )


def _as_target_rows(remapped_visits: DataFrame, settings: Settings) -> DataFrame:
    appointments = map_columns(
        with_lineage(remapped_visits),
        "id",
        "src_appointment_id",
        "appointment_description_id",
        "patient_id",
        appointment_status_id="appointmentstatus_id",
        reminders="autoremind_status_id",
        **derive_appointment_columns(),
    )
    return with_audit_columns(
        restate_appointments(appointments, settings),
        settings.run_time,
        doctor_id=settings.doctor_id,
        service_location_id=settings.service_location_id,
        **settings.users,
    )


def pending_appointments(
    run: Run, visits: DataFrame, keys_like: DataFrame
) -> DataFrame:
    """Return the ``visits`` not yet in the target, as target rows with consecutive new ids."""
    keyed_visits = with_lineage(visits)
    existing = run.target["appointments"]
    pending = filter_new_rows(keyed_visits, existing, "src_appointment_id").select(
        "appointment_id"
    )
    ids = assign_ids(
        pending, ["appointment_id"], {"id": run.target.highest_id("appointments")}
    )
    return as_appointments(run, ids.join(visits, "appointment_id"), keys_like)


def restate_appointments(appointments: DataFrame, settings: Settings) -> DataFrame:
    """Mark past appointments as done and upcoming ones as booked."""
    status = _recompute_status("appointment_status_id", "appointment_date", settings)
    return appointments.withColumn("appointment_status_id", status)


def restate_surgeries(surgeries: DataFrame, settings: Settings) -> DataFrame:
    """Repair invalid surgery dates, then recompute each status from the repaired date."""
    repaired_date = repair_zero_date(
        F.col("surgery_date").cast("string"), F.col("admission_date")
    )
    status = _recompute_status("surgery_status_id", "surgery_date", settings)
    return surgeries.withColumn("surgery_date", repaired_date).withColumn(
        "surgery_status_id", status
    )


def _recompute_status(status: str, day: str, settings: Settings) -> Column:
    status_codes = (
        settings.booked_status,
        settings.done_status,
        settings.cancelled_status,
    )
    return status_by_date(F.col(status), F.col(day), settings.today, *status_codes)


def upcoming_visit_partitioner(
    settings: Settings, table: str = "appointments"
) -> Transform | None:
    """Return a transform that puts upcoming visits in separate files, if ``table`` holds visits."""
    date_column = DIARY_DATE_COLUMNS.get(table)
    return (
        partial(by_due_date, day=date_column, today=settings.today)
        if date_column
        else None
    )


def store_appointments(run: Run, new: DataFrame | None = None) -> DataFrame:
    """Recompute appointment statuses and append ``new`` rows. Unchanged files are not rewritten."""
    transform = partial(restate_appointments, settings=run.settings)
    partitioner = upcoming_visit_partitioner(run.settings)
    return run.target.revise(
        "appointments", transform, ["appointment_status_id"], new, partitioner
    )


def store_surgeries(run: Run, new: DataFrame | None = None) -> DataFrame:
    """Like :func:`store_appointments`, but for surgeries, whose dates are repaired first."""
    transform = partial(restate_surgeries, settings=run.settings)
    columns = ["surgery_date", "surgery_status_id"]
    partitioner = upcoming_visit_partitioner(run.settings, "surgeries")
    return run.target.revise("surgeries", transform, columns, new, partitioner)


def find_new_visits(
    run: Run, visits: DataFrame, table: str
) -> tuple[DataFrame, DataFrame]:
    """Return ``visits`` not in ``table``, with ``id`` and lineage, plus rows to sample for skew.

    After the initial load, few visits are typically new. Incremental loads find the new keys first
    and fetch only those rows, so the notes of existing visits are neither read nor shuffled.
    """
    lineage_column = TARGET_TABLES[table].lineage
    existing = run.target[table]
    keyed_visits = with_lineage(visits, lineage_column)
    if not run.target.stored(table).versions():
        return (
            assign_ids_then_filter_new(keyed_visits, existing, lineage_column),
            visits,
        )
    ids = stage(pending_ids(keyed_visits, existing, lineage_column, "appointment_id"))
    pruned_visits = prune_to_keys(
        keyed_visits, "appointment_id", ids.select("appointment_id")
    )
    new_visits = stage(pruned_visits.join(ids, "appointment_id"))
    return new_visits, new_visits


def load_appointments(run: Run) -> DataFrame:
    """Append new appointments, recompute all statuses and return the full table."""
    visits, keys_like = find_new_visits(run, run.source["appointment"], "appointments")
    # Add derived and constant columns last, so they are neither shuffled nor written twice.
    new_rows = _as_target_rows(
        stage(_remap_foreign_keys(run, visits, keys_like)), run.settings
    )
    return store_appointments(run, run.target.checked("appointments", new_rows))


def load_surgeries(run: Run) -> DataFrame:
    """Append new surgeries, repair all dates and statuses and return the full table."""
    settings = run.settings
    visits, keys_like = find_new_visits(
        run, filter_surgeries(run.source["appointment"], settings), "surgeries"
    )
    surgeries = map_columns(
        visits,
        "id",
        "src_surgery_id",
        "patient_id",
        admission_date=date_of(F.col("start_at")),
        surgery_date=date_of(F.col("start_at")),
        admission_time=anchor_time(F.col("start_at")),
        start_time=anchor_time(F.col("start_at")),
        end_time=anchor_time(F.col("end_at")),
        surgery_notes="notes",
        surgery_status_id="appointmentstatus_id",
    )
    new_rows = with_audit_columns(
        remap_patient_id(run, surgeries, keys_like),
        settings.run_time,
        doctor_id=settings.doctor_id,
        service_hospital_id=settings.service_hospital_id,
        **settings.users,
    )
    validated = run.target.checked(
        "surgeries", stage(restate_surgeries(new_rows, settings))
    )
    return store_surgeries(run, validated)


def migrate_appointments(spark: SparkSession, export_dir: str) -> DataFrame:
    """Dry-run the appointment load and return the full resulting table."""
    appointments = load_appointments(open_dry_run(spark, export_dir))
    return appointments.select(*TARGET_TABLES["appointments"].data_columns)


def migrate_surgeries(spark: SparkSession, export_dir: str) -> DataFrame:
    """Dry-run the surgery load and return the full resulting table."""
    surgeries = load_surgeries(open_dry_run(spark, export_dir))
    parsed = surgeries.withColumn("surgery_date", parse_date(F.col("surgery_date")))
    return parsed.select(*TARGET_TABLES["surgeries"].data_columns)

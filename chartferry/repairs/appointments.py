"""Update previously migrated appointments, which the insert-only load never modifies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.functions.lineage import is_unedited
from chartferry.operators.columns import map_columns
from chartferry.operators.numbering import max_id
from chartferry.operators.skew import spread_join
from chartferry.plans.appointments import (
    upcoming_visit_partitioner,
    derive_appointment_columns,
    pending_appointments,
    remap_patient_id,
    remap_appointment_type,
    with_lineage,
)
from chartferry.run import Run, open_dry_run
from chartferry.scratch import stage

_LINEAGE_COLUMN = "src_appointment_id"


def stale_appointments(run: Run) -> DataFrame:
    """Return out-of-sync migrated rows with ``in_source``, ``in_target`` and ``action`` columns.

    The action is ``updated``, or ``conflict`` if staff have also edited the row in the target.
    """
    derived_columns = derive_appointment_columns()
    expected = map_columns(
        with_lineage(run.source["appointment"]),
        _LINEAGE_COLUMN,
        in_source=F.struct(
            *(column.alias(name) for name, column in derived_columns.items())
        ),
    )
    migrated = map_columns(
        run.target["appointments"].filter(F.col(_LINEAGE_COLUMN).isNotNull()),
        "id",
        _LINEAGE_COLUMN,
        action=F.when(is_unedited(), "updated").otherwise("conflict"),
        in_target=F.struct(*derived_columns),
    )
    return spread_join(migrated, expected, _LINEAGE_COLUMN).filter(
        "NOT in_source <=> in_target"
    )


def merge_appointments(run: Run) -> DataFrame:
    """Upsert source appointments and return the target table with each row's ``action``.

    Conflicting rows are left unchanged and written to the ``appointment_conflicts`` report with
    source and target values. Updates preserve audit timestamps, so they do not count as edits.
    """
    target = run.target
    source_df = run.source["appointment"]
    existing_df = target["appointments"]
    stale = target.report("stale_appointments").replace(stale_appointments(run))
    target.report("appointment_conflicts").replace(
        stale.filter(F.col("action") == "conflict")
    )
    updates = stale.filter(F.col("action") == "updated").select("id", "in_source.*")
    inserts = target.checked(
        "appointments", stage(pending_appointments(run, source_df, keys_like=source_df))
    )
    merged = target.update(
        "appointments", updates, inserts, upcoming_visit_partitioner(run.settings)
    )

    default_action = F.when(F.col("id") > max_id(existing_df), "inserted").otherwise(
        "unchanged"
    )
    with_actions = merged.join(stale.select("id", "action"), "id", "left")
    return with_actions.withColumn("action", F.coalesce("action", default_action))


def fill_appointment_links(run: Run) -> DataFrame:
    """Backfill patient and description foreign keys that could not be resolved at load time."""
    target_df = run.target["appointments"]
    source_df = run.source["appointment"]
    patient_id = F.col("patient_id")
    description_id = F.col("appointment_description_id")
    unlinked = map_columns(
        target_df.filter(
            F.col(_LINEAGE_COLUMN).isNotNull()
            & (patient_id.isNull() | description_id.isNull())
        ),
        "id",
        _LINEAGE_COLUMN,
        old_patient=patient_id,
        old_description=description_id,
    )
    source_keys = with_lineage(source_df).select(
        _LINEAGE_COLUMN, "patient_id", "appointment_type_id"
    )
    matched = spread_join(unlinked, source_keys, _LINEAGE_COLUMN)
    links = map_columns(
        remap_patient_id(
            run, remap_appointment_type(run, matched, source_df), source_df
        ),
        "id",
        patient_id=F.coalesce("old_patient", patient_id),
        appointment_description_id=F.coalesce("old_description", description_id),
        patient_filled=F.isnull("old_patient") & patient_id.isNotNull(),
        description_filled=F.isnull("old_description") & description_id.isNotNull(),
    )
    report = run.target.report("relinked_appointments")
    backfilled = report.replace(links.filter("patient_filled OR description_filled"))
    updates = backfilled.drop("patient_filled", "description_filled")
    run.target.update(
        "appointments", updates, arrange=upcoming_visit_partitioner(run.settings)
    )
    return backfilled


def upsert_appointments(spark: SparkSession, export_dir: str) -> DataFrame:
    """Dry-run the upsert and return every appointment with its merge action."""
    merged = merge_appointments(open_dry_run(spark, export_dir))
    return merged.select("id", _LINEAGE_COLUMN, *derive_appointment_columns(), "action")


def relink_appointments(spark: SparkSession, export_dir: str) -> DataFrame:
    """Dry-run the foreign key backfill and return the updated appointments."""
    return fill_appointment_links(open_dry_run(spark, export_dir))

"""Previews of id assignment and row ranking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.operators.columns import map_columns, union_all
from chartferry.operators.grouping import one_row_each
from chartferry.operators.merges import (
    replace_migrated,
    filter_new_then_assign_ids,
    create_child_rows,
)
from chartferry.operators.numbering import (
    assign_ids,
    flag_first,
    max_ids,
    number_in_group,
)
from chartferry.plans.patient_contacts import (
    ELECTION_KEYS,
    LINKS_TABLE,
    election_candidates,
)
from chartferry.schema.target import TARGET_TABLES
from chartferry.settings import DRY_RUN_SETTINGS
from chartferry.sources.export import Export, union_tables


def highest_ids(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return each target table's maximum id (0 if empty), from which new ids continue."""
    ids = union_tables(Export(spark, export_dir), TARGET_TABLES, "id")
    tables = union_all([ids, one_row_each(spark, target_table=TARGET_TABLES)])
    return tables.groupBy("target_table").agg(
        F.coalesce(F.max("id"), F.lit(0)).alias("max_id")
    )


def chart_ordered_ids(spark: SparkSession, export_dir: str) -> DataFrame:
    """Assign new appointment and episode ids to all appointments, consecutive within each chart."""
    export = Export(spark, export_dir)
    tables = ["appointments", "episodes"]
    max_id_by_table = max_ids(
        union_tables(export, tables, "id"), "target_table", tables
    )
    id_offsets = {
        "position": 0,
        "new_appointment_id": max_id_by_table["appointments"],
        "new_episode_id": max_id_by_table["episodes"],
    }
    sort_columns = ["patient_id", "start_at", "appointment_id"]
    with_ids = assign_ids(
        export["appointment"].select(*sort_columns), sort_columns, id_offsets
    )
    return with_ids.select("appointment_id", *id_offsets)


def new_chart_ids(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the ids that unmigrated charts would be assigned, assuming one row per chart."""
    export = Export(spark, export_dir)
    charts = map_columns(export["patient"], src_patient_id="patient_id")
    return filter_new_then_assign_ids(charts, export["patients"], "src_patient_id")


def new_episode_ids(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the episode that would be created for each row of :func:`new_chart_ids`."""
    tables = ["patients", "episodes"]
    max_id_by_table = max_ids(
        union_tables(Export(spark, export_dir), tables, "id"), "target_table", tables
    )
    return create_child_rows(
        new_chart_ids(spark, export_dir), "patient_id", *max_id_by_table.values()
    )


def reloaded_contacts(spark: SparkSession, export_dir: str) -> DataFrame:
    """Preview the contact ids after dropping migrated contacts and reloading every referrer."""
    export = Export(spark, export_dir)
    referrers = map_columns(export["referrals"], src_referral_id="referrals_id")
    contacts = export["contacts"].select("id", "src_referral_id")
    return union_all(replace_migrated(referrers, contacts, "src_referral_id"))


def visit_numbers(spark: SparkSession, export_dir: str) -> DataFrame:
    """Number each patient's source appointments by start time.

    Appointments without a patient are numbered as a single group.
    """
    appointments = Export(spark, export_dir)["appointment"]
    visits = appointments.select("appointment_id", "patient_id", "start_at")
    numbered = number_in_group(
        visits, ["patient_id"], ["start_at", "appointment_id"], "visit"
    )
    return numbered.select("appointment_id", "patient_id", "visit")


def ordered_links(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return every contact link with its ``position`` when sorted by patient and contact type."""
    links = Export(spark, export_dir)[LINKS_TABLE].select(*ELECTION_KEYS, "id")
    return assign_ids(links, links.columns, {"position": 0})


def get_primary_link_candidates(spark: SparkSession, export_dir: str) -> DataFrame:
    """Flag the first candidate link per patient and contact type, regardless of staff edits."""
    candidates = election_candidates(
        Export(spark, export_dir)[LINKS_TABLE], DRY_RUN_SETTINGS
    )
    return flag_first(
        candidates.select(*ELECTION_KEYS, "id"), ELECTION_KEYS, "id", "is_first"
    )

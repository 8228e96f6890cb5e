"""Streaming loads for appointments and patients.

Both loads use the target's lineage columns to skip rows that are already loaded, which makes
reprocessing a batch idempotent. Late-arriving rows are never dropped.
"""

from collections import ChainMap
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartferry.operators.grouping import total
from chartferry.operators.joins import filter_new_rows
from chartferry.plans.appointments import pending_appointments
from chartferry.plans.patients import load_patients
from chartferry.plans.upkeep import compact_tables, write_with_cleanup
from chartferry.run import Run, open_dry_run
from chartferry.schema.target import PATIENT_CHILD_TABLES
from chartferry.scratch import stage
from chartferry.session import map_concurrently, run_concurrently
from chartferry.sources.compaction import compact
from chartferry.sources.export import union_tables
from chartferry.streaming.feeds import (
    compaction_is_due,
    for_each_batch,
    filter_by_batch_keys,
    replay_as_stream,
)

UNDATED_QUARANTINE_PATH = "quarantine/undated_appointments"


def load_appointment_batch(run: Run, batch_df: DataFrame) -> None:
    """Append the batch's new appointments and quarantine those without a start time."""
    deduped_df = batch_df.dropDuplicates(["appointment_id"])

    def append_new_appointments() -> None:
        target = run.target
        key = F.col("appointment_id").cast("string")
        appointment_keys, patient_keys = run_concurrently(
            run.spark,
            lambda: _lookup_target_keys(
                batch_df, key, target["appointments"], "src_appointment_id"
            ),
            lambda: _lookup_target_keys(
                batch_df, "patient_id", target["patients"], "src_patient_id"
            ),
        )
        target_view = target.showing(
            appointments=appointment_keys, patients=patient_keys
        )
        dated_df = deduped_df.dropna(subset="start_at")
        new_df = pending_appointments(
            replace(run, target=target_view), dated_df, keys_like=batch_df
        )
        target.append("appointments", stage(new_df))

    def quarantine_undated() -> None:
        quarantine = run.target.report(UNDATED_QUARANTINE_PATH, "appointment_id")
        undated_df = deduped_df.filter("start_at IS NULL")
        if quarantine.versions():
            undated_df = filter_new_rows(
                undated_df, quarantine.read(batch_df.schema), "appointment_id"
            )
        quarantine.append(undated_df)

    run_concurrently(run.spark, append_new_appointments, quarantine_undated)


def load_patient_batch(run: Run, batch_df: DataFrame) -> None:
    """Append the batch's new patients and their child rows, pre-filtering the joined tables."""
    source = run.source
    patients = stage(batch_df.dropDuplicates(["patient_id"]))
    persons = stage(filter_by_batch_keys(patients, "person_id", source["person"]))
    related_dfs = {
        "address": filter_by_batch_keys(persons, "address_id", source["address"]),
        "person_ins_tie": filter_by_batch_keys(
            patients, "person_id", source["person_ins_tie"]
        ),
        "patient_allergy_tie": filter_by_batch_keys(
            patients, "patient_id", source["patient_allergy_tie"]
        ),
    }
    staged_dfs = dict(
        zip(related_dfs, map_concurrently(run.spark, stage, related_dfs.values()))
    )
    patient_keys = _lookup_target_keys(
        patients, "patient_id", run.target["patients"], "src_patient_id"
    )
    source_view = ChainMap({"patient": patients, "person": persons}, staged_dfs, source)
    load_patients(
        replace(
            run, source=source_view, target=run.target.showing(patients=patient_keys)
        )
    )


def _lookup_target_keys(
    batch_df: DataFrame, key: str | Column, target_df: DataFrame, lineage_col: str
) -> DataFrame:
    """Stage ``id`` and ``lineage_col`` for matching target rows, so the lookup runs only once."""
    return stage(
        filter_by_batch_keys(
            batch_df, key, target_df.select("id", lineage_col), lineage_col
        )
    )


def follow_appointments(
    run: Run, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that loads each source appointment exactly once."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_appointment_batch(run, batch_df)
        if compaction_is_due(batch_id, run.settings):
            compact_tables(run, ["appointments"])
            quarantine = run.target.report(UNDATED_QUARANTINE_PATH, "appointment_id")
            write_with_cleanup(quarantine, partial(compact, quarantine))

    return for_each_batch(
        feed, process_batch, f"{run.target.root}/streams/appointments", every
    )


def follow_patients(
    run: Run, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that loads patients and keeps their three child tables in sync."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_patient_batch(run, batch_df)
        if compaction_is_due(batch_id, run.settings):
            # Other streams read the patients table concurrently for lookups.
            compact_tables(run, ["patients", *PATIENT_CHILD_TABLES], has_readers=True)

    return for_each_batch(
        feed, process_batch, f"{run.target.root}/streams/patients", every
    )


def stream_appointment_load(spark: SparkSession, export_dir: str) -> DataFrame:
    """Replay exported appointments as a stream and return the inserted rows."""
    run = open_dry_run(spark, export_dir)
    follow_appointments(
        run, replay_as_stream(run.source["appointment"], "appointment_id")
    ).awaitTermination()
    return run.target.added("appointments").select(
        "src_appointment_id",
        "id",
        "patient_id",
        "appointment_date",
        "appointment_status_id",
    )


def stream_patient_load(spark: SparkSession, export_dir: str) -> DataFrame:
    """Replay exported patients as a stream and return inserted row counts per patient."""
    run = open_dry_run(spark, export_dir)
    follow_patients(
        run, replay_as_stream(run.source["patient"], "patient_id")
    ).awaitTermination()
    inserted_dfs = {name: run.target.added(name) for name in PATIENT_CHILD_TABLES}
    child_rows_by_patient = union_tables(
        inserted_dfs, PATIENT_CHILD_TABLES, "patient_id"
    ).groupBy(F.col("patient_id").alias("id"))
    child_counts = child_rows_by_patient.agg(
        *(
            F.count_if(F.col("target_table") == name).alias(name)
            for name in PATIENT_CHILD_TABLES
        )
    )
    return (
        run.target.added("patients")
        .join(child_counts, "id", "left")
        .groupBy("src_patient_id")
        .agg(
            F.min("id").alias("first_id"),
            F.min("display_name").alias("display_name"),
            F.count("*").alias("copies"),
            *(total(name).alias(name) for name in PATIENT_CHILD_TABLES),
        )
    )

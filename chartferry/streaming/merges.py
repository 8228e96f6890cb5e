"""Merge-on-read tables maintained from streams whose rows may arrive out of order.

Each micro-batch appends one row per updated key, and reads merge the rows for each key with an
aggregation. Compaction replaces the appended batches with the merged result.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartferry.plans.patient_contacts import (
    ELECTION_KEYS,
    election_candidates,
    remap_ties,
)
from chartferry.plans.upkeep import Outcome, write_with_cleanup
from chartferry.run import Run, open_dry_run
from chartferry.schema.table import parse_column_types
from chartferry.sources.versions import ADDED, StoredTable
from chartferry.streaming.feeds import (
    compaction_is_due,
    for_each_batch,
    filter_by_batch_keys,
    replay_as_stream,
    start,
)

DELETE = "delete"
# CDC feed schema. Each row holds the full appointment; a higher version is a later change.
APPOINTMENT_CHANGE_SCHEMA = (
    "appointment_id bigint, version int, operation string, patient_id bigint, "
    "start_at timestamp_ntz, appointmentstatus_id int, notes string"
)
_PRIMARY_CONTACT_SCHEMA = (
    "patient_id bigint, contact_type_id bigint, contact_id bigint, "
    "src_patient_contact_id bigint, links bigint"
)


def follow_appointment_changes(
    run: Run, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Apply a CDC feed of inserts, updates and deletes to the appointment staging table.

    Spark's state store holds the latest version of every appointment, and each micro-batch appends
    the ones it updated. Deletes are kept as tombstones so that an older, late-arriving change
    cannot restore a row. Replaying a batch is idempotent because it writes the same versions.
    """
    table = _get_stream_table(run, "appointment_changes")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(batch_df)
        if compaction_is_due(batch_id, run.settings):
            compact_merged_tables(run, ["appointment_changes"])

    writer = _get_latest_changes(feed).writeStream.outputMode("update")
    return start(writer.foreachBatch(write_batch), f"{table.folder}/progress", every)


def read_staged_appointments(run: Run) -> DataFrame:
    """Return the latest version of each staged appointment, excluding deleted ones."""
    changes = _get_stream_table(run, "appointment_changes").read(
        APPOINTMENT_CHANGE_SCHEMA
    )
    return (
        _get_latest_changes(changes)
        .filter(F.col("operation") != DELETE)
        .drop("operation")
    )


def follow_referral_ties(
    run: Run, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update :func:`primary_contacts` from a stream of source referral ties.

    Each micro-batch is remapped using the patients and contacts in the target at processing time.
    """
    table = _get_stream_table(run, "primary_contacts")

    def merge_batch(ties: DataFrame, batch_id: int) -> None:
        lookups = {
            "patients": filter_by_batch_keys(
                ties, "patient_id", run.target["patients"], "src_patient_id"
            ),
            "contacts": filter_by_batch_keys(
                ties, "referrals_id", run.target["contacts"], "src_referral_id"
            ),
        }
        links = election_candidates(remap_ties(ties, lookups), run.settings)
        if not table.has(label := f"batch-{batch_id}"):
            table.append(
                _get_primary_links(links.selectExpr("*", "1L AS links")), label
            )
        if compaction_is_due(batch_id, run.settings):
            compact_merged_tables(run, ["primary_contacts"])

    return for_each_batch(feed, merge_batch, f"{table.folder}/progress", every)


def primary_contacts(run: Run) -> DataFrame:
    """Return the lowest-id tie's contact and the tie count per target patient and contact type."""
    return _get_primary_links(
        _get_stream_table(run, "primary_contacts").read(_PRIMARY_CONTACT_SCHEMA)
    )


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    key_column, *value_columns = parse_column_types(APPOINTMENT_CHANGE_SCHEMA)
    latest = F.max(F.struct(*value_columns)).alias("latest")
    return changes.groupBy(key_column).agg(latest).select(key_column, "latest.*")


def _get_primary_links(links: DataFrame) -> DataFrame:
    first_link = F.min(F.struct("src_patient_contact_id", "contact_id")).alias("first")
    merged = links.groupBy(*ELECTION_KEYS).agg(
        first_link, F.sum("links").alias("links")
    )
    return merged.select("*", "first.*").select(
        *parse_column_types(_PRIMARY_CONTACT_SCHEMA)
    )


def _get_stream_table(run: Run, name: str) -> StoredTable:
    return run.target.table_at(f"streams/{name}")


_MERGE_SPECS = {
    "appointment_changes": (_get_latest_changes, APPOINTMENT_CHANGE_SCHEMA),
    "primary_contacts": (_get_primary_links, _PRIMARY_CONTACT_SCHEMA),
}


def compact_merged_tables(
    run: Run, names: Iterable[str] = tuple(_MERGE_SPECS)
) -> dict[str, Outcome]:
    """Compact the named stream tables to one row per key.

    Tombstones are kept and the result reuses the last batch's label, so replays stay idempotent.
    """

    def compact_table(name: str) -> None:
        (merge, ddl), table = _MERGE_SPECS[name], _get_stream_table(run, name)
        if (latest_version := table.versions()[-1]).kind == ADDED:
            table.replace(merge(table.read(ddl)), latest_version.label)

    existing_names = (name for name in names if _get_stream_table(run, name).versions())
    return {
        name: write_with_cleanup(
            _get_stream_table(run, name), partial(compact_table, name)
        )
        for name in existing_names
    }


def stream_primary_contacts(spark: SparkSession, export_dir: str) -> DataFrame:
    """Replay an export's referral ties as a stream and return the final primary contacts."""
    run = open_dry_run(spark, export_dir)
    ties = replay_as_stream(
        run.source["patient_referrals_tie"], "patient_referrals_tie_id"
    )
    follow_referral_ties(run, ties).awaitTermination()
    return primary_contacts(run)

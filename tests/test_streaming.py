"""Tests for streaming queries across restarts and micro-batch replays."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from chartferry.expected import expand_subqueries
from chartferry.operators.numbering import max_id
from chartferry.schema.source import SOURCE_TABLES
from chartferry.schema.table import parse_column_types
from chartferry.schema.target import PATIENT_CHILD_TABLES
from chartferry.sources.export import Export
from chartferry.streaming import loads, merges, monitors
from chartferry.streaming.feeds import read_parquet_stream
from tests.comparison import assert_matches_sql, to_multiset
from tests.exports import write_rows
from tests.failures import stop_at


class FileFeed:
    """A file-based streaming source to which tests write one Parquet file per micro-batch."""

    def __init__(self, run, folder: Path, ddl: str):
        folder.mkdir()
        self.folder = folder
        self.columns = parse_column_types(ddl)
        self.stream = read_parquet_stream(
            run.spark, str(folder), ddl, files_per_batch=1
        )

    def deliver(self, *rows: dict) -> None:
        file_index = len(list(self.folder.iterdir()))
        write_rows(self.folder / f"{file_index}.parquet", self.columns, list(rows))


def delete_last_commit(run) -> None:
    """Simulate a crash between writing a batch and committing it, so that Spark replays it."""
    streams_dir = Path(run.target.root.removeprefix("file:")) / "streams"
    last_commit = max(streams_dir.glob("**/commits/[0-9]"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_streaming_load_writes_each_dated_appointment_once(spark, awkward_export):
    loaded_df = loads.stream_appointment_load(spark, awkward_export)
    expected_sql = """
        SELECT src_appointment_id, patient_id, appointment_date, appointment_status_id
        FROM {{migrate_appointments}}
        WHERE appointment_date IS NOT NULL
          AND id NOT IN (SELECT id FROM target_record WHERE table_name = 'appointments')
    """
    assert_matches_sql(
        loaded_df.drop("id"), expand_subqueries(expected_sql), awkward_export
    )
    max_existing_id = max_id(Export(spark, awkward_export)["appointments"])
    assert sorted(row.id - max_existing_id for row in loaded_df.collect()) == list(
        range(1, loaded_df.count() + 1)
    )


def test_streaming_patient_load_matches_batch_load(spark, awkward_export):
    loaded_df = loads.stream_patient_load(spark, awkward_export)
    expected_sql = """
        SELECT src_patient_id, display_name, count(*) AS copies, copies AS medical_histories,
               copies AS personal_histories, copies AS episodes
        FROM {{migrate_patients}} GROUP BY src_patient_id, display_name
    """
    assert_matches_sql(
        loaded_df.drop("first_id"), expand_subqueries(expected_sql), awkward_export
    )
    next_id = max_id(Export(spark, awkward_export)["patients"]) + 1
    for row in loaded_df.orderBy("first_id").collect():
        assert row.first_id == next_id
        next_id += row.copies


def test_appointment_ids_are_stable_across_restarts_and_replays(make_run, tmp_path):
    run = make_run(appointments=[{"id": 10}])
    feed = FileFeed(run, tmp_path / "feed", SOURCE_TABLES["appointment"].ddl)
    early, late = (
        {"appointment_id": n, "start_at": datetime(2020, 1, n)} for n in (1, 9)
    )
    feed.deliver(late, late, {"appointment_id": 5})
    loads.follow_appointments(run, feed.stream).awaitTermination()
    delete_last_commit(run)
    feed.deliver(early, late)
    loads.follow_appointments(run, feed.stream).awaitTermination()
    loaded_df = run.target["appointments"].select("id", "src_appointment_id")
    assert to_multiset(loaded_df) == to_multiset([(10, None), (11, "9"), (12, "1")])
    quarantine_df = run.target.report("quarantine/undated_appointments").read()
    assert quarantine_df.select("appointment_id").collect() == [(5,)]


def test_child_tables_recover_after_mid_batch_crash(make_run, tmp_path):
    run = make_run(person=[{"person_id": 1}])
    feed = FileFeed(run, tmp_path / "feed", SOURCE_TABLES["patient"].ddl)
    feed.deliver({"patient_id": 72, "person_id": 1})
    with pytest.raises(StreamingQueryException), stop_at("episodes"):
        loads.follow_patients(run, feed.stream).awaitTermination()
    feed.deliver({"patient_id": 70, "person_id": 1})
    loads.follow_patients(run, feed.stream).awaitTermination()
    assert to_multiset(
        run.target["patients"].select("id", "src_patient_id")
    ) == to_multiset([(1, 72), (2, 70)])
    for child_table in PATIENT_CHILD_TABLES:
        assert to_multiset(
            run.target[child_table].select("id", "patient_id")
        ) == to_multiset([(1, 1), (2, 2)])


def test_merge_ignores_stale_changes_and_writes_only_keys_in_batch(make_run, tmp_path):
    def make_change(key, version, operation):
        return {"appointment_id": key, "version": version, "operation": operation}

    run, other_keys = make_run(), range(100, 1_100)
    feed = FileFeed(run, tmp_path / "feed", merges.APPOINTMENT_CHANGE_SCHEMA)
    inserts = (make_change(key, 1, "insert") for key in other_keys)
    feed.deliver(make_change(1, 2, "update"), make_change(2, 3, "delete"), *inserts)
    merges.follow_appointment_changes(run, feed.stream).awaitTermination()
    delete_last_commit(run)
    merges.follow_appointment_changes(run, feed.stream).awaitTermination()
    files_before = set(merges.read_staged_appointments(run).inputFiles())
    feed.deliver(
        make_change(1, 1, "insert"),
        make_change(2, 1, "insert"),
        make_change(3, 1, "insert"),
    )
    merges.follow_appointment_changes(run, feed.stream).awaitTermination()
    staged_df = merges.read_staged_appointments(run).select("appointment_id", "version")
    assert to_multiset(staged_df) == to_multiset(
        [(1, 2), (3, 1), *((key, 1) for key in other_keys)]
    )
    assert (
        run.spark.read.parquet(*set(staged_df.inputFiles()) - files_before).count() == 3
    )


def test_lowest_tie_id_is_primary_despite_late_arrival_and_replays_count_once(
    make_run, tmp_path
):
    run = make_run(
        patients=[{"id": 1, "src_patient_id": 70}],
        contacts=[
            {"id": n, "src_referral_id": n, "contact_type_id": 3} for n in (8, 9)
        ],
    )
    feed = FileFeed(run, tmp_path / "feed", SOURCE_TABLES["patient_referrals_tie"].ddl)
    feed.deliver({"patient_referrals_tie_id": 5, "patient_id": 70, "referrals_id": 8})
    merges.follow_referral_ties(run, feed.stream).awaitTermination()
    assert merges.primary_contacts(run).collect() == [(1, 3, 8, 5, 1)]
    delete_last_commit(run)
    feed.deliver({"patient_referrals_tie_id": 2, "patient_id": 70, "referrals_id": 9})
    merges.follow_referral_ties(run, feed.stream).awaitTermination()
    assert merges.primary_contacts(run).collect() == [(1, 3, 9, 2, 2)]


def test_file_match_join_state_survives_restart(make_run, tmp_path):
    run = make_run()
    attachment_feed = FileFeed(
        run, tmp_path / "register", SOURCE_TABLES["attached_file"].ddl
    )
    file_feed = FileFeed(run, tmp_path / "files", "file_path string, size_bytes bigint")
    attachment_feed.deliver(
        {"attached_file_id": 1, "hash": "aaaa"}, {"attached_file_id": 2, "hash": "cccc"}
    )
    file_feed.deliver({"file_path": "x/bbbb"}, {"file_path": "ccc/cccc"})
    monitors.start_file_match_stream(
        run, attachment_feed.stream, file_feed.stream
    ).awaitTermination()
    delete_last_commit(run)
    attachment_feed.deliver(
        {"attached_file_id": 3, "hash": "bbbb"}, {"attached_file_id": 4}
    )
    file_feed.deliver({"file_path": "aaa/aaaa"})
    monitors.start_file_match_stream(
        run, attachment_feed.stream, file_feed.stream
    ).awaitTermination()
    queued_df = monitors.copy_queue(run).select("attached_file_id", "in_place")
    assert to_multiset(queued_df) == to_multiset([(1, True), (2, True), (3, False)])


def test_only_files_with_hot_hashes_are_replicated_across_salt_buckets(
    make_run, tmp_path
):
    rows = [
        {"attached_file_id": n, "hash": "blank" if n % 2 else f"own{n}"}
        for n in range(100)
    ]
    run = make_run(attached_file=rows)
    attachment_feed = FileFeed(
        run, tmp_path / "register", SOURCE_TABLES["attached_file"].ddl
    )
    file_feed = FileFeed(run, tmp_path / "files", "file_path string, size_bytes bigint")
    attachment_feed.deliver(*rows)
    file_feed.deliver(
        *({"file_path": file_hash} for file_hash in {row["hash"] for row in rows})
    )
    query = monitors.start_file_match_stream(
        run, attachment_feed.stream, file_feed.stream
    )
    query.awaitTermination()
    assert to_multiset(
        monitors.copy_queue(run).select("attached_file_id")
    ) == to_multiset((n,) for n in range(100))
    (state,) = query.lastProgress.stateOperators
    num_salt_buckets = monitors.SALT_BUCKETS_PER_PARTITION * state.numShufflePartitions
    assert state.numRowsTotal == 100 + 50 + num_salt_buckets


def test_late_change_is_counted_once_on_its_event_date(make_run, tmp_path):
    def make_appointment(key, year):
        return {"appointment_id": key, "created": datetime(year, 1, 1)}

    run = make_run()
    feed = FileFeed(run, tmp_path / "feed", SOURCE_TABLES["appointment"].ddl)
    feed.deliver(make_appointment(1, 2016), make_appointment(2, 2024))
    monitors.follow_change_volume(run, feed.stream).awaitTermination()
    delete_last_commit(run)
    feed.deliver(make_appointment(3, 2016))
    monitors.follow_change_volume(run, feed.stream).awaitTermination()
    daily_counts_df = (
        run.target.report(monitors.CHANGE_VOLUME)
        .read()
        .select("change_date", "changed_rows")
    )
    assert to_multiset(daily_counts_df) == to_multiset(
        [(date(2016, 1, 1), 2), (date(2024, 1, 1), 1)]
    )


def with_compaction_every_two_batches(run):
    return replace(run, settings=replace(run.settings, batches_per_compaction=2))


def test_streaming_load_compacts_tables_and_stays_idempotent(make_run, tmp_path):
    run = with_compaction_every_two_batches(make_run(appointments=[{"id": 10}]))
    feed = FileFeed(run, tmp_path / "feed", SOURCE_TABLES["appointment"].ddl)
    for key in (9, 1):
        dated_row = {"appointment_id": key, "start_at": datetime(2020, 1, 1)}
        feed.deliver(dated_row, {"appointment_id": -key})
        loads.follow_appointments(run, feed.stream).awaitTermination()
    quarantine = run.target.report(loads.UNDATED_QUARANTINE_PATH)
    assert (
        len(run.target.stored("appointments").versions())
        == len(quarantine.versions())
        == 1
    )
    delete_last_commit(run)
    feed.deliver({"appointment_id": 5, "start_at": datetime(2020, 1, 1)})
    loads.follow_appointments(run, feed.stream).awaitTermination()
    loaded_df = run.target["appointments"].select("id", "src_appointment_id")
    assert to_multiset(loaded_df) == to_multiset(
        [(10, None), (11, "9"), (12, "1"), (13, "5")]
    )
    assert to_multiset(quarantine.read().select("appointment_id")) == to_multiset(
        [(-9,), (-1,)]
    )


def test_compacted_primary_contacts_do_not_double_count_replayed_ties(
    make_run, tmp_path
):
    contacts = [{"id": 8, "src_referral_id": 8, "contact_type_id": 3}]
    run = make_run(patients=[{"id": 1, "src_patient_id": 70}], contacts=contacts)
    run = with_compaction_every_two_batches(run)
    feed = FileFeed(run, tmp_path / "feed", SOURCE_TABLES["patient_referrals_tie"].ddl)
    for key in (5, 2):
        feed.deliver(
            {"patient_referrals_tie_id": key, "patient_id": 70, "referrals_id": 8}
        )
    merges.follow_referral_ties(run, feed.stream).awaitTermination()
    delete_last_commit(run)
    merges.follow_referral_ties(run, feed.stream).awaitTermination()
    assert merges.primary_contacts(run).collect() == [(1, 3, 8, 2, 2)]
    assert len(run.target.table_at("streams/primary_contacts").versions()) == 1


def test_change_log_compaction_preserves_tombstones(make_run, tmp_path):
    run = with_compaction_every_two_batches(make_run())
    feed = FileFeed(run, tmp_path / "feed", merges.APPOINTMENT_CHANGE_SCHEMA)
    for version, operation in ((3, "delete"), (1, "insert")):
        feed.deliver({"appointment_id": 1, "version": version, "operation": operation})
    merges.follow_appointment_changes(run, feed.stream).awaitTermination()
    changes_df = run.target.table_at("streams/appointment_changes").read()
    assert changes_df.select("version", "operation").collect() == [(3, "delete")]

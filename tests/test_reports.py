"""Tests for reports, using a synthetic practice dataset small enough to verify by hand."""

from datetime import datetime

import pytest

from chartferry.audits import integrity, preflight, reconciliation
from chartferry.documents.links import stored_files
from chartferry.documents.manifests import build_manifest_entries
from chartferry.documents.reports import reconcile_file_store
from chartferry.plans.dry_run import plan_migration
from chartferry.plans.patient_contacts import LINKS_TABLE, primary_contact_audit
from chartferry.run import open_dry_run
from tests.comparison import to_multiset
from tests.exports import stored_file, write_tables

REFERRAL_LINK_TABLE = "patient_referrals_tie"


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    """Write an export where patient 70 is loaded twice, 71 is pending and 72 has no person row."""

    def make_appointment(appointment_id, patient_id, start_hour, end_hour):
        timestamps = {
            "start_at": datetime(2020, 1, 1, start_hour),
            "end_at": datetime(2020, 1, 1, end_hour),
        }
        return {
            "appointment_id": appointment_id,
            "patient_id": patient_id,
            "resource_id": 1,
        } | timestamps

    link = {"patient_id": 1, "contact_id": 5, "contact_type_id": 3, "is_primary": 1}
    tables = {
        "person": [{"person_id": 1, "last_name": "Lee"}, {"person_id": 2}],
        "patient": [{"patient_id": 69 + n, "person_id": n} for n in (1, 2, 3)],
        "person_ins_tie": [
            {"person_id": 2, "insurance_id": n, "plan_id": 9 - n} for n in (4, 5)
        ],
        "patient_allergy_tie": [
            {"patient_id": 71, "allergy_description": text}
            for text in ("nuts", " nuts", "dust")
        ],
        "referrals": [{"referrals_id": 8}],
        REFERRAL_LINK_TABLE: [
            {f"{REFERRAL_LINK_TABLE}_id": n, "patient_id": 69 + n, "referrals_id": 8}
            for n in (1, 3)
        ],
        "appointment": [
            make_appointment(1, 70, 9, 11),
            make_appointment(2, 70, 10, 12),
            make_appointment(3, 71, 12, 13),
        ],
        "attached_file": [
            {"attached_file_id": n, "hash": c * 4} for n, c in enumerate("abc")
        ],
        "patient_photo": [{"attached_file_id": n, "patient_id": 70} for n in (0, 2)],
        "file_store": [
            stored_file(b"12", path) for path in ("aaa/aaaa", "x/bbbb", "zzz/zzzz")
        ],
        "patients": [
            {"id": 1, "src_patient_id": 70, "surname": "Lee"},
            {"id": 2, "src_patient_id": 70, "surname": "LEE"},
            {"id": 3, "src_patient_id": 99},
            {"id": 4},
        ],
        "contact_types": [{"id": 3}],
        "contacts": [{"id": 5, "src_referral_id": 8}],
        LINKS_TABLE: [{"id": 1, "src_patient_contact_id": 1} | link, {"id": 2} | link],
        "appointments": [
            {"id": 10, "src_appointment_id": "1", "patient_id": 2},
            {"id": 11, "src_appointment_id": "2", "patient_id": 77},
        ],
    }
    return write_tables(tmp_path_factory.mktemp("reports"), tables)


def test_reconciliation_accounts_for_every_key(spark, export):
    patients = reconciliation.reconcile_keys(spark, export).filter(
        "target_table = 'patients'"
    )
    assert patients.collect() == [("patients", 3, 2, 0, 1, 4, 1, 2, 1)]


def test_appointment_with_wrong_patient_is_not_counted_as_migrated(spark, export):
    chart_df = reconciliation.reconcile_patient_charts(spark, export).filter(
        "patient_id = 70"
    )
    assert chart_df.collect() == [(70, 2, 2, 1, 1, 1, 2, 0, False)]
    orphaned_df = integrity.target_integrity_report(spark, export)
    assert orphaned_df.collect() == [("appointments", 11, "patient_id", 77)]


def test_drift_is_detected_per_duplicate_target_row(spark, export):
    drift_df = reconciliation.detect_patient_drift(spark, export)
    assert drift_df.collect() == [(2, "surname", 70, "Lee", "LEE", True)]


def test_dropped_rows_report_first_applicable_reason(spark, export):
    dropped_files = [
        ("attached_file", 1, "no_owner"),
        ("attached_file", 2, "not_stored"),
    ]
    expected = [
        ("patient", 72, "no_person"),
        (REFERRAL_LINK_TABLE, 3, "no_patient"),
        *dropped_files,
    ]
    assert to_multiset(integrity.dropped_rows_report(spark, export)) == to_multiset(
        expected
    )


def test_adjacent_appointments_do_not_overlap(spark, export):
    assert to_multiset(preflight.appointment_clashes(spark, export)) == to_multiset(
        [(1, 1, 1), (2, 1, 1)]
    )


def test_patient_fan_out_is_forecast_as_insurances_times_allergies(spark, export):
    flattened_df = preflight.flatten_patients(spark, export).filter("patient_id = 71")
    assert flattened_df.collect() == [(71, 2, 3, 6, 4, 5, "dust; nuts")]
    forecast_df = plan_migration(spark, export).filter("has_work")
    expected = [
        ("patients", 4, 4, True, 6, 5, 10),
        ("appointments", 2, 11, True, 1, 14, 14),
    ]
    assert to_multiset(forecast_df) == to_multiset(expected)


def test_edited_links_can_leave_two_primary_contacts(spark, export):
    assert primary_contact_audit(spark, export).collect() == [(1, 3, 2, 2, 2, 2, 1)]


def test_file_store_reconciliation_is_bidirectional(spark, export):
    statuses = reconcile_file_store(spark, export).sort("hash").collect()
    assert [row.status for row in statuses] == [
        "ok",
        "misplaced",
        "missing",
        "unregistered",
    ]


def test_manifest_entries_read_materialized_links_instead_of_source_link_tables(
    spark, export
):
    run = open_dry_run(spark, export)
    entries = build_manifest_entries(run, stored_files(run, None))
    assert not [path for path in entries.inputFiles() if "source_tie" in path]
    assert to_multiset(
        entries.select("attached_file_id", "tgt_patient_id")
    ) == to_multiset([(0, 1), (0, 2)])

"""Tests for load side effects: audit columns, validation, idempotency and crash recovery."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from chartferry.operators.validation import RejectedRowError
from chartferry.plans import lists
from chartferry.plans.appointments import load_appointments, load_surgeries
from chartferry.plans.contacts import load_contacts
from chartferry.plans.dry_run import forecast_loads
from chartferry.plans.patient_contacts import LINKS_TABLE, elect_primaries
from chartferry.plans.patients import load_patients
from chartferry.schema.target import PATIENT_CHILD_TABLES
from chartferry.scratch import get_checkpoint_dir
from chartferry.settings import DRY_RUN_SETTINGS
from chartferry.sources import storage
from chartferry.sources.target import Target
from tests.comparison import to_multiset
from tests.failures import SimulatedCrash, prune_old_versions, stop_at

NOW = DRY_RUN_SETTINGS.run_time
EARLIER = datetime(2023, 10, 2)

# Synthetic test data, not a real person.
ANN = {
    "person_id": 1,
    "first_name": "Ann",
    "last_name": "Lee",
    "phone1": "home",
    "phone2": "work",
}
CHART = {"patient_id": 70, "person_id": 1}


def test_patient_load_writes_row_per_insurance_and_allergy_with_child_rows(make_run):
    run = make_run(
        person=[ANN],
        patient=[CHART, {"patient_id": 71, "person_id": 2}],
        person_ins_tie=[{"person_id": 1, "insurance_id": n} for n in (8, 9)],
        patient_allergy_tie=[
            {"patient_id": 70, "allergy_description": a} for a in "aab"
        ],
        patients=[{"id": 10, "surname": "Native"}],
        episodes=[{"id": 500, "patient_id": 11}],
    )
    inserted_df = load_patients(run).orderBy("id")
    assert inserted_df.select(
        "id", "primary_insurance_company_id", "allergies"
    ).collect() == [(11 + n, 8 + n // 3, "aab"[n % 3]) for n in range(6)]
    expected = {
        "home_phone": "home",
        "work_phone": "work",
        "display_first_sur_name": "Ann Lee",
        "doctor_id": 1,
        "shared_doctor": 1,
        "patient_type_id": 1,
        "deleted_user_id": 0,
        "created_at": NOW,
    }
    assert expected.items() <= inserted_df.first().asDict().items()
    assert run.target["patients"].filter("id = 10").first().surname == "Native"
    episodes = run.target.added("episodes").select(
        "id", "patient_id", "src_id", "created_user_id"
    )
    assert to_multiset(episodes) == to_multiset(
        (501 + n, 11 + n, 1, 1) for n in range(6)
    )


@pytest.mark.parametrize("table", ["patients", "personal_histories"])
def test_interrupted_patient_load_completes_on_rerun(make_run, table):
    run = make_run(person=[ANN], patient=[CHART, {"patient_id": 72, "person_id": 1}])
    with pytest.raises(SimulatedCrash), stop_at(table):
        load_patients(run, run.source["patient"].filter("patient_id = 70"))
    load_patients(replace(run, target=Target(run.spark, run.source, run.target.root)))
    assert to_multiset(
        run.target["patients"].select("id", "src_patient_id")
    ) == to_multiset([(1, 70), (2, 72)])
    for child in PATIENT_CHILD_TABLES:
        assert to_multiset(run.target[child].select("id", "patient_id")) == to_multiset(
            [(1, 1), (2, 2)]
        )


def test_rerun_after_pruning_child_table_does_not_duplicate_rows(make_run):
    run = make_run(person=[ANN], patient=[CHART])
    load_patients(run)
    run.target.replace("episodes", run.target["episodes"])
    prune_old_versions(run.target.stored("episodes"))
    load_patients(run)
    assert run.target["episodes"].select("id", "patient_id").collect() == [(1, 1)]


def test_invalid_row_fails_load_with_key_and_reason(make_run):
    run = make_run(
        referrals=[{"referrals_id": 7001}, {"referrals_id": 7002, "email": "x" * 256}]
    )
    strict_target = Target(run.spark, run.source, run.target.root, enforce_widths=True)
    message = r"contacts row 2 \(source key 7002\) rejected: too_long in column email"
    with pytest.raises(RejectedRowError, match=message):
        load_contacts(replace(run, target=strict_target))
    assert strict_target.stored("contacts").versions() == []


def test_append_rejects_missing_required_value_or_unknown_column(make_run):
    run = make_run()
    df = run.spark.range(4, 5)
    with pytest.raises(RejectedRowError, match="episodes row 4 rejected: missing"):
        run.target.append("episodes", df)
    with pytest.raises(ValueError, match="episodes has no column typo"):
        run.target.append("episodes", df.withColumn("typo", F.lit(1)))


def test_failed_write_leaves_previous_version_readable(make_run):
    run = make_run(
        ins_plan_type=[{"id": 3, "plan_type": "HMO", "description": "Basic"}]
    )
    before = to_multiset(lists.load_plans(run))
    failing_df = run.target["insurance_plans"].withColumn(
        "name", F.raise_error("disk full")
    )
    with pytest.raises(PySparkException, match="disk full"):
        run.target.replace("insurance_plans", failing_df)
    assert to_multiset(run.target["insurance_plans"]) == before
    assert to_multiset(lists.load_plans(run)) == before


def test_load_adds_missing_lineage_column_and_preserves_existing_columns(make_run):
    run = make_run(ins_plan_type=[{"id": 3, "plan_type": "HMO", "description": ""}])
    plans = run.spark.createDataFrame(
        [(4, "Own", "red")], "id bigint, name string, colour string"
    )
    target = Target(run.spark, {"insurance_plans": plans}, run.target.root)
    result_df = lists.load_plans(replace(run, target=target))
    expected = [(4, "Own", "red", None), (5, "HMO - ", None, "3")]
    assert to_multiset(
        result_df.select("id", "name", "colour", "src_plan_id")
    ) == to_multiset(expected)


def test_contacts_get_default_type_when_type_name_already_exists_in_target(make_run):
    run = make_run(
        contact_types=[{"id": 3, "name": "gp"}],
        referral_type=[
            {"id": 20, "a_description": " GP "},
            {"id": 21, "a_description": "Vet"},
        ],
        referrals=[{"referrals_id": n, "referral_type_id": 19 + n} for n in (1, 2)],
    )
    lists.load_contact_types(run)
    contacts = load_contacts(run).select(
        "src_referral_id", "contact_type_id", "is_archive"
    )
    assert to_multiset(contacts) == to_multiset([(1, 1, 0), (2, 4, 0)])


def test_surgical_appointment_loads_into_appointments_and_surgeries(make_run):
    start = datetime(2024, 1, 15, 9, 30, 0, 700)
    appointment = {
        "appointment_id": 1,
        "patient_id": 9,
        "appointment_type_id": 8,
        "start_at": start,
    }
    run = make_run(appointment=[appointment | {"appointmentstatus_id": 2}])
    run = replace(
        run,
        settings=replace(DRY_RUN_SETTINGS, surgery_type_id=8, service_hospital_id=77),
    )
    expected_time = datetime(1970, 2, 1, 9, 30)
    appointments = load_appointments(run).select(
        "patient_id", "start_time", "appointment_status_id", "service_location_id"
    )
    assert appointments.collect() == [(None, expected_time, 1, 5)]
    surgeries = load_surgeries(run).select(
        "admission_date", "surgery_date", "admission_time", "service_hospital_id"
    )
    assert surgeries.collect() == [(date(2024, 1, 15), "2024-01-15", expected_time, 77)]


def test_first_link_becomes_primary_and_edited_links_are_unchanged(make_run):
    def make_link(link_id, contact_id, contact_type_id, updated_at=EARLIER):
        foreign_keys = {
            "patient_id": 1,
            "contact_id": contact_id,
            "contact_type_id": contact_type_id,
        }
        return {
            "id": link_id,
            **foreign_keys,
            "is_primary": 1,
            "created_at": EARLIER,
            "updated_at": updated_at,
        }

    links = [
        make_link(1, 7, 3),
        make_link(2, 7, 3),
        make_link(3, 9, 3, updated_at=NOW),
        make_link(4, 5, 2),
        make_link(5, 6, 2),
    ]
    result_df = elect_primaries(make_run(**{LINKS_TABLE: links})).orderBy("id")
    assert [row.is_primary for row in result_df.collect()] == [1, 0, 1, 1, 1]
    assert result_df.filter("id = 2").first().updated_at == EARLIER


def test_forecast_writes_no_files(make_run):
    run = make_run(person=[ANN], patient=[CHART])
    checkpoint_glob = f"{get_checkpoint_dir(run.spark)}/*"
    before = storage.glob(run.spark, checkpoint_glob)
    assert forecast_loads(run).filter("has_work").collect() == [
        ("patients", 0, 0, True, 1, 1, 1)
    ]
    assert storage.glob(run.spark, checkpoint_glob) == before

"""Tests for pre-migration validation and quarantine of rejected rows."""

from dataclasses import replace
from datetime import datetime

import pytest

from chartferry.audits.rejects import screen_tables, split_rejected
from chartferry.operators.validation import RejectedRowError
from chartferry.plans.sound_records import TIES_TABLE, load_valid_records
from chartferry.schema.rules import ACCEPTANCE_RULES
from chartferry.schema.rules import Rules
from tests.comparison import to_multiset

# Synthetic test data. Name length limits count characters, not bytes.
PERSONS = [
    {"person_id": 1, "first_name": "é" * 255, "last_name": ""},
    {"person_id": 2, "first_name": "x" * 256},
]


def test_rejected_rows_are_quarantined_unmodified_with_all_reasons(make_run):
    run = make_run(person=PERSONS)
    rejects = screen_tables(run)
    (row,) = run.target.report("quarantine/person").read().collect()
    assert row.first_name == "x" * 256
    assert row.reasons == ["first_name: too_long", "last_name: missing"]
    accepted_df, rejected_df = split_rejected(
        run.source["person"], "person_id", rejects
    )
    assert to_multiset(accepted_df) + to_multiset(
        rejected_df.drop("reasons")
    ) == to_multiset(run.source["person"])


def test_strict_validation_fails_on_first_rejected_row(make_run):
    run = make_run(person=PERSONS)
    screen_tables(run, {"person": Rules(unique=("first_name",))}, strict=True)
    with pytest.raises(
        RejectedRowError, match="person row 2 rejected: missing in column last_name"
    ):
        screen_tables(run, {"person": Rules(required=("last_name",))}, strict=True)


def test_held_rows_are_loaded_after_patient_is_corrected(make_run):
    def make_tables(surname):
        appointment_fields = {"start_at": datetime(2020, 1, 1)}
        return {
            "person": [
                {"person_id": n, "first_name": "A", "last_name": name}
                for n, name in ((1, "B"), (2, surname))
            ],
            "patient": [{"patient_id": 70 + n, "person_id": n} for n in (1, 2)],
            "referrals": [{"referrals_id": 3}],
            TIES_TABLE: [
                {f"{TIES_TABLE}_id": n, "patient_id": 70 + n, "referrals_id": 3}
                for n in (2, 9)
            ],
            "appointment": [
                {"appointment_id": 1, "patient_id": 72} | appointment_fields,
                {"appointment_id": 2, "patient_id": 71},
                {"appointment_id": 3} | appointment_fields,
            ],
        }

    def load_and_get_outcomes(run, rules=ACCEPTANCE_RULES):
        outcomes_df = load_valid_records(run, rules).sort("table_name", "row_id")
        return [(row.outcome, row.target_id) for row in outcomes_df.collect()]

    def read_quarantine(name, *columns):
        return run.target.report(f"quarantine/{name}").read().select(*columns).collect()

    run = make_run(**make_tables(None))
    held = ("held", None)
    rejected = ("rejected", None)
    appointments = [held, rejected, ("loaded", 1)]
    patients = [("loaded", 1), rejected]
    assert load_and_get_outcomes(run) == [
        *appointments,
        *patients,
        held,
        ("dropped", None),
    ]
    reasons = read_quarantine("rejected_patient", "patient_id", "reasons")
    assert reasons == [(72, ["person.last_name: missing"])]
    assert read_quarantine("held_appointment", "appointment_id", "patient_id") == [
        (1, 72)
    ]

    corrected_run = replace(run, source=make_run(**make_tables("C")).source)
    appointments = [("loaded", 2), ("loaded", 3), ("present", 1)]
    patients = [("present", 1), ("loaded", 2)]
    lenient_rules = {"person": ACCEPTANCE_RULES["person"]}
    assert load_and_get_outcomes(corrected_run, lenient_rules) == [
        *appointments,
        *patients,
        ("loaded", 1),
        ("dropped", None),
    ]
    assert (
        read_quarantine("rejected_patient", "*")
        == read_quarantine(f"held_{TIES_TABLE}", "*")
        == []
    )
    assert run.target["appointments"].filter("id = 2").first().patient_id == 2

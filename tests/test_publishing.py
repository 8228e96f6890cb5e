"""Tests for recording a migration's changes and applying them to a database embedded in Spark."""

from datetime import datetime

import pytest

from chartferry.audits.changes import ChangeReplayError, record_changes
from chartferry.plans.lists import load_insurers, load_plans
from chartferry.plans.patient_contacts import LINKS_TABLE, elect_primaries
from chartferry.schema.names import TargetNames

INSURERS = "insurance_companies"
PLANS = "insurance_plans"
WRITTEN_TABLES = (INSURERS, PLANS, "patients", LINKS_TABLE)
TARGET_NAMES = TargetNames({"is_primary": "primary"})
AUDIT_TIMESTAMPS = dict.fromkeys(
    ("created_at", "updated_at"), datetime(2021, 3, 14, 2, 30, 0, 250_000)
)


def written(summary_df):
    return {
        table_name: counts
        for table_name, *counts in summary_df.collect()
        if any(counts)
    }


def test_record_changes_raises_when_replay_does_not_reproduce_table(make_run):
    run = make_run(titles=[{"id": 1}])
    run.target.replace("titles", run.target["titles"].union(run.target["titles"]))
    with pytest.raises(ChangeReplayError, match="titles"):
        record_changes(run)

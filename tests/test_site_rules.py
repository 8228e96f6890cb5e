"""Tests for site-specific settings on a target partly loaded by another tool. Data is synthetic."""

from datetime import date, datetime

import pytest
from chartferry.run import open_run
from chartferry.schema.target import TARGET_TABLES
from chartferry.settings import DRY_RUN_SETTINGS, Settings
from chartferry.sources.export import SchemaMismatch
from tests.exports import stored_file, write_rows, write_tables

NAMING_CONFIG = {"column_names": {"is_primary": "primary"}, "lineage_prefix": "old_"}


@pytest.fixture
def opened(spark, tmp_path):
    """Return a factory that opens a run with given settings on a target containing patient 70."""
    files = [stored_file(b"page"), stored_file(b"text")]
    source_rows = {
        "person": [{"person_id": 1}],
        "patient": [{"patient_id": key, "person_id": 1} for key in (70, 71)],
        "referrals": [{"referrals_id": 3}],
        "patient_referrals_tie": [
            {"patient_referrals_tie_id": 4, "patient_id": 70, "referrals_id": 3}
        ],
        "appointment": [
            {
                "appointment_id": n,
                "start_at": datetime(year, 1, 1),
                "appointmentstatus_id": n,
            }
            for n, year in ((1, 2030), (3, 2020), (6, 2020))
        ],
        "file_store": files,
        "attached_file": [
            {
                "attached_file_id": n,
                "file_name": name,
                "hash": files[n]["file_path"][4:],
            }
            for n, name in enumerate(["a.htm", "b.txt"])
        ],
        "image_attachments": [
            {"attached_file_id": n, "patient_id": 70} for n in (0, 1)
        ],
    }
    target_rows = {
        "patients": [{"id": 9, "old_patient_id": 70, "dob": date(1980, 1, 1)}]
    }
    for name, table in TARGET_TABLES.items():
        renamed = (
            c.replace("src_", "old_").replace("is_primary", "primary")
            for c in table.columns
        )
        columns = dict(zip(renamed, table.columns.values()))
        write_rows(
            tmp_path / "target" / f"{name}.parquet", columns, target_rows.get(name, [])
        )
    folders = (
        write_tables(tmp_path / "source", source_rows),
        f"{tmp_path}/target",
        f"{tmp_path}/out",
    )
    return lambda site: open_run(
        spark, *folders, Settings.from_values(DRY_RUN_SETTINGS.run_time, site)
    )


@pytest.mark.parametrize(
    ("site", "error", "message"),
    [
        ({"done": 5}, ValueError, "Unknown setting done"),
        ({"done_status": "5"}, ValueError, "needs a value like 4"),
        ({"scan_values": {"state": 1}}, ValueError, "no fixed value for: state"),
        ({"column_names": {"main": "x"}}, ValueError, "renamable column: main"),
        (
            NAMING_CONFIG | {"lineage_prefix": "odd_"},
            SchemaMismatch,
            "odd_insurer_id should be string",
        ),
        (
            {"lineage_prefix": "old_"},
            SchemaMismatch,
            "is_primary should be int but is absent",
        ),
    ],
)
def test_invalid_settings_fail_before_writing_output(
    opened, tmp_path, site, error, message
):
    with pytest.raises(error, match=message):
        opened(site)
    assert not (tmp_path / "out").exists()

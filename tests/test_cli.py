"""Tests for the CLI, using the shared test SparkSession."""

from datetime import date, datetime

import pytest

from chartferry.cli import main
from tests.exports import stored_file, write_tables


@pytest.fixture
def export(tmp_path):
    return write_tables(
        tmp_path / "export", {"referrals": [{"referrals_id": 4, "address_id": 17}]}
    )


def test_migrate_runs_selected_steps_with_given_settings(spark, export, tmp_path):
    path_args = [
        "--source",
        export,
        "--target",
        export,
        "--output",
        str(tmp_path / "out"),
    ]
    settings_args = ["--run-time", "2030-01-02T03:04", "--set", "user_id=9"]
    main(["migrate", *path_args, *settings_args, "--steps", "contacts"], spark)
    contacts_df = spark.read.parquet(f"{tmp_path}/out/tables/contacts/*-added")
    audit_rows = contacts_df.select(
        "src_referral_id", "created_user_id", "created_at"
    ).collect()
    assert audit_rows == [(4, 9, datetime(2030, 1, 2, 3, 4))]

    main(["report", "keys", *path_args, "--save", str(tmp_path / "keys")], spark)
    keys_df = spark.read.parquet(str(tmp_path / "keys")).filter("loaded_once = 1")
    assert [row.target_table for row in keys_df.collect()] == ["contacts"]


def test_compact_rewrites_only_tables_that_were_appended_to(spark, export, tmp_path):
    path_args = [
        "--source",
        export,
        "--target",
        export,
        "--output",
        str(tmp_path / "out"),
    ]
    main(["migrate", *path_args, "--steps", "contacts"], spark)
    main(["compact", *path_args], spark)
    main(["compact", *path_args], spark)
    version_dirs = sorted(tmp_path.glob("out/tables/*/0*"))
    assert [path.name for path in version_dirs] == [
        "000001-full",
        "000002-added",
        "000003-full",
    ]
    assert [
        row.src_referral_id
        for row in spark.read.parquet(str(version_dirs[-1])).collect()
    ] == [4]


def test_refresh_uses_run_date_and_reports_obsolete_versions(spark, tmp_path, capsys):
    appointment = {
        "id": 1,
        "appointment_date": date(2030, 1, 1),
        "appointment_status_id": 2,
    }
    export = write_tables(tmp_path / "export", {"appointments": [appointment]})
    path_args = [
        "--source",
        export,
        "--target",
        export,
        "--output",
        str(tmp_path / "out"),
    ]
    for run_date in ("2030-01-01", "2030-01-02"):
        main(["refresh", *path_args, "--run-time", run_date], spark)
    table_path = f"{tmp_path}/out/tables/appointments"
    assert f"no longer needed: {table_path}/000001-full" in capsys.readouterr().out
    assert (
        spark.read.parquet(f"{table_path}/000002-full").first().appointment_status_id
        == 4
    )


def test_rollback_requires_patient_files_and_quarantines_documents(
    spark, tmp_path, capsys
):
    # The patient and the file are synthetic.
    file = stored_file(b"scan")
    tables = {
        "person": [{"person_id": 1, "first_name": "A", "last_name": "B"}],
        "patient": [{"patient_id": 70, "person_id": 1}],
        "attached_file": [{"attached_file_id": 1, "hash": file["file_path"][4:]}],
        "patient_photo": [{"attached_file_id": 1, "patient_id": 70}],
    }
    export = write_tables(tmp_path / "export", tables)
    (tmp_path / "old").mkdir()
    (tmp_path / "old" / "misplaced").write_bytes(file["file_bytes"])
    (tmp_path / "site.json").write_text('{"scan_extensions": []}')
    run_args = ["--source", export, "--target", export, "--output", f"{tmp_path}/out"]
    run_args += ["--site", f"{tmp_path}/site.json"]
    file_root_args = [
        "--attachments",
        f"{tmp_path}/rebuilt",
        "--patient-files",
        f"{tmp_path}/charts",
    ]

    main(["rebuild", *run_args, f"{tmp_path}/old", f"{tmp_path}/rebuilt"], spark)
    assert "recovered" in capsys.readouterr().out
    main(["admit", *run_args], spark)
    main(
        ["migrate", *run_args, *file_root_args, "--steps", "manifests", "letter_files"],
        spark,
    )
    assert (tmp_path / "charts/1/letters/1.png").exists()
    with pytest.raises(SystemExit, match="needs --patient-files"):
        main(["repair", "roll-back", *run_args], spark)
    main(["repair", "roll-back", *run_args, *file_root_args], spark)
    assert not (tmp_path / "charts/1/letters/1.png").exists()
    assert (
        tmp_path / "charts-quarantine/from-1/1/letters/1.png"
    ).read_bytes() == b"scan"


def test_search_and_rehearse_print_their_results(spark, export, capsys):
    main(["search", "--export", export, "--value", "17"], spark)
    assert "address_id" in capsys.readouterr().out
    main(["rehearse", "contact_names", export], spark)
    assert "display" in capsys.readouterr().out


def test_list_prints_available_dry_runs(capsys):
    main(["list"])
    assert "migrate_patients" in capsys.readouterr().out


def test_rejects_unknown_setting(capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "migrate",
                "--source",
                "a",
                "--target",
                "b",
                "--output",
                "c",
                "--set",
                "dr=1",
            ]
        )
    assert "choose from user_id" in capsys.readouterr().err

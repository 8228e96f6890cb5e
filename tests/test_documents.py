"""Tests for manifests and loading documents from them. File names and contents are synthetic."""

import csv
import random
from datetime import date, datetime
from functools import reduce
from pathlib import Path

import pytest

from chartferry.documents.kinds import SCAN
from chartferry.documents.links import report_attachments, stored_files
from chartferry.documents.manifests import get_manifest_store, write_initial_manifests
from chartferry.documents.validation import import_edited_manifest
from chartferry.sources.files import unpack_files
from chartferry.sources.manifest import MANIFEST, ManifestStore
from tests.comparison import to_multiset
from tests.exports import stored_file

MORNING = datetime(2020, 1, 1, 9)
EVENING = datetime(2020, 1, 1, 18)


@pytest.fixture
def run(make_run):
    """Create a run where patient 70 has scans 1 and 2, letter 3, and file 4 (not in the store)."""
    files = [stored_file(bytes([n])) for n in range(1, 5)]
    filenames = ["a.pdf", "b.pdf", "c.doc", "d.pdf"]
    return make_run(
        file_store=[*files[:3], stored_file(b"nobody's")],
        attached_file=[
            {
                "attached_file_id": n,
                "file_name": filename,
                "hash": file["file_path"][4:],
            }
            for n, (filename, file) in enumerate(zip(filenames, files), start=1)
        ],
        image_attachments=[
            {"attached_file_id": n, "patient_id": 70, "dated_at": dated_at}
            for n in range(1, 5)
            for dated_at in (MORNING, EVENING)
        ],
        patient_photo=[{"attached_file_id": 2, "patient_id": 70, "dated_at": MORNING}],
        patients=[{"id": 8, "src_patient_id": 70}],
        scan_documents=[{"id": 100}],
    )


def test_manifest_deduplicates_files_by_date_and_link_source(run):
    manifest_df = write_initial_manifests(run).select(
        "manifest", "attached_file_id", "target_file"
    )
    expected = [("scan", 1, "101.pdf"), ("scan", 2, "102.pdf"), ("scan", 2, "103.pdf")]
    assert to_multiset(manifest_df) == to_multiset([*expected, ("letter", 3, "1.doc")])


def test_directory_audit_matches_exported_file_store_audit(run, tmp_path):
    export_report = to_multiset(report_attachments(run, stored_files(run, None)))
    unpack_files(run.source["file_store"], str(tmp_path))
    assert (
        to_multiset(report_attachments(run, stored_files(run, str(tmp_path))))
        == export_report
    )
    scans, letters, extensions = (
        to_multiset(run.target.report(f"attachment_{report_name}").read())
        for report_name in ("scans", "letters", "extensions")
    )
    assert scans + letters == export_report
    assert len(letters) == 1
    assert extensions == to_multiset([(".pdf", ".pdf"), (".doc", ".doc"), ("", ".png")])


def test_manifest_csv_round_trips_arbitrary_text(spark, tmp_path):
    rng = random.Random(5)
    fragments = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "NA",
        "null",
        "é😀",
        "\ufeff",
        "a",
    ]
    filenames = [
        "".join(rng.choices(fragments, k=rng.randint(1, 4))) for _ in range(1500)
    ]
    rows = [
        (n, 2**40, filename, "h", 1, date(2020, 1, 1), "t", filename, filename)
        for n, filename in enumerate([*filenames, "x" * 100_000, None])
    ]
    store = ManifestStore(spark, str(tmp_path))
    store.write("scan", spark.createDataFrame(rows, MANIFEST.ddl))
    assert to_multiset(store.read("scan")) == to_multiset(rows)


def test_edited_manifest_is_split_into_valid_and_quarantined_records(run, tmp_path):
    # Deliberately malformed records, saved with a BOM and CRLF to mimic a spreadsheet export.
    expected_verdicts = {
        ("1", "8", "2020-01-01", "1.pdf"): "ok",
        ("2", "8", "", "2.pdf"): "ok",
        ("3", "n/a", "0000-00-00", "3.pdf"): "bad_patient",
        ("4", "8", "1/2/2020", "4.pdf"): "bad_date",
        ("5", "8", "", "../5.pdf"): "bad_target",
        ("x", "8", "", "x.pdf"): "bad_target",
        ("6", "8", "", "6.pdf"): "duplicate_id",
        ("6", "9", "", "6.pdf"): "duplicate_id",
    }
    with open(tmp_path / "edited.csv", "w", newline="", encoding="utf-8-sig") as file:
        writer = csv.writer(file)
        writer.writerow(MANIFEST.columns)
        for record_id, patient_id, document_date, target_file in expected_verdicts:
            writer.writerow(
                [
                    record_id,
                    1,
                    'two\nlines, "NA"',
                    "h",
                    patient_id,
                    document_date,
                    "t",
                    ".pdf",
                    target_file,
                ]
            )

    validated_df = import_edited_manifest(run, SCAN, str(tmp_path / "edited.csv"))
    assert to_multiset(validated_df.select("id", "verdict")) == to_multiset(
        (r[0], v) for r, v in expected_verdicts.items()
    )
    accepted_df = (
        get_manifest_store(run)
        .read(SCAN.name)
        .select("id", "filename", "document_date")
    )
    filename = 'two\nlines, "NA"'
    assert to_multiset(accepted_df) == to_multiset(
        [(1, filename, date(2020, 1, 1)), (2, filename, None)]
    )
    (version,) = run.target.report("quarantine/scan_manifest").versions()
    (part_file,) = Path(version.path.removeprefix("file:")).glob("*.csv")
    quarantined = list(csv.DictReader(part_file.read_text().splitlines(keepends=True)))
    assert len(quarantined) == 6
    assert {"n/a", "0000-00-00", "bad_patient"} <= {
        v for row in quarantined for v in row.values()
    }


def test_correcting_quarantined_record_preserves_other_records(run, tmp_path):
    def write_edited_copy(version, dir_name, *replacements):
        part_files = sorted(Path(version.path.removeprefix("file:")).glob("*.csv"))
        (tmp_path / dir_name).mkdir()
        for part_file in part_files:
            text = reduce(
                lambda acc, replacement: acc.replace(*replacement),
                replacements,
                part_file.read_text(),
            )
            (tmp_path / dir_name / part_file.name).write_text(text)
        return str(tmp_path / dir_name)

    write_initial_manifests(run)
    store = get_manifest_store(run)
    quarantine = run.target.report("quarantine/scan_manifest")
    original_rows = to_multiset(store.read_with_owners(SCAN.name).drop("by_hand"))
    # Two deliberate typos.
    typos = ('"101","1"', '"101","x1"'), ("103.pdf", "130.pdf")
    validated_df = import_edited_manifest(
        run, SCAN, write_edited_copy(store.current(SCAN.name), "damaged", *typos)
    )
    assert dict(validated_df.select("id", "verdict").collect()) == {
        "101": "bad_file",
        "102": "ok",
        "103": "bad_target",
    }
    for step, (correct, typo) in enumerate(typos, start=1):
        assert store.read(SCAN.name).count() == step
        import_edited_manifest(
            run,
            SCAN,
            write_edited_copy(quarantine.versions()[-1], str(step), (typo, correct)),
        )
    assert (
        to_multiset(store.read_with_owners(SCAN.name).drop("by_hand")) == original_rows
    )
    assert run.spark.read.csv(quarantine.versions()[-1].path, header=True).count() == 0

"""Tests that no document is assigned to the wrong patient. Patients and files are synthetic."""

from dataclasses import replace
from pathlib import Path

import pytest

from chartferry.documents.copying import prepare_dry_run_roots
from chartferry.documents.kinds import SCAN
from chartferry.documents.store_repair import rebuild_file_store
from tests.comparison import to_multiset
from tests.exports import stored_file

STEPS = ["patients", "manifests", "scans", "scan_files"]


def make_practice_tables(*patient_ids, without_file=()):
    """Build source tables with one scan per patient, whose content is the patient's source key."""
    files = {
        key: stored_file(str(key).encode())
        for key in patient_ids
        if key not in without_file
    }
    return {
        "person": [{"person_id": key} for key in patient_ids],
        "patient": [{"patient_id": key, "person_id": key} for key in patient_ids],
        "file_store": list(files.values()),
        "attached_file": [
            {
                "attached_file_id": key,
                "file_name": "a.pdf",
                "hash": file["file_path"][4:],
            }
            for key, file in files.items()
        ],
        "patient_photo": [
            {"attached_file_id": key, "patient_id": key} for key in files
        ],
    }


def list_files_recursively(root):
    root_dir = Path(root.removeprefix("file:"))
    return {
        str(path.relative_to(root_dir)): path
        for path in root_dir.rglob("*")
        if path.is_file()
    }


def read_file_contents(root):
    return {
        name: path.read_text() for name, path in list_files_recursively(root).items()
    }


def assert_scans_match_owners(run, roots, expected_owners):
    """Assert that each scan row references its owner and the target has exactly those files."""
    source_keys = dict(run.target["patients"].select("id", "src_patient_id").collect())
    scans = (
        run.target[SCAN.table]
        .select("id", "patient_id", "src_attached_file_id")
        .collect()
    )
    assert (
        sorted(key for _, patient_id, key in scans if source_keys[patient_id] == key)
        == expected_owners
    )
    assert len(scans) == len(expected_owners)
    expected = {
        f"{patient_id}/scans/verified/{scan_id}.pdf": str(key)
        for scan_id, patient_id, key in scans
    }
    assert read_file_contents(roots.target) == expected


def test_rebuild_file_store_recovers_files_by_content_and_is_idempotent(make_run):
    intact, moved, truncated, missing = (
        stored_file(content) for content in (b"sound", b"", b"whole", b"gone")
    )
    hashes = [file["file_path"][4:] for file in (intact, moved, truncated, missing)]
    misplaced_files = [
        stored_file(b"", "b/.hidden"),
        stored_file(b"", "c"),
        stored_file(b"whole", "a b"),
    ]
    run = make_run(
        file_store=[
            intact,
            stored_file(b"who", truncated["file_path"]),
            *misplaced_files,
        ],
        attached_file=[
            {"attached_file_id": n, "hash": file_hash}
            for n, file_hash in enumerate([*hashes, "xyz", hashes[0]])
        ],
    )
    roots = prepare_dry_run_roots(run)
    before = read_file_contents(roots.source)
    outcomes = rebuild_file_store(run, roots.source, roots.target).sort(
        "attached_file_id"
    )
    kept_outcome = ("kept", intact["file_path"])
    other_outcomes = [
        ("recovered", "b/.hidden"),
        ("recovered", "a b"),
        ("lost", None),
        ("bad_hash", None),
    ]
    assert outcomes.select("action", "from_path").collect() == [
        kept_outcome,
        *other_outcomes,
        kept_outcome,
    ]
    restored = {
        file["file_path"]: file["file_bytes"].decode()
        for file in (intact, moved, truncated)
    }
    assert (read_file_contents(roots.target), read_file_contents(roots.source)) == (
        restored,
        before,
    )
    unused_df = run.target.report("rebuilt_store/unused").read()
    assert {row.file_path for row in unused_df.collect()} == {
        "c",
        truncated["file_path"],
    }

    inodes = [
        path.stat().st_ino for path in list_files_recursively(roots.target).values()
    ]
    assert to_multiset(
        rebuild_file_store(run, roots.source, roots.target)
    ) == to_multiset(outcomes)
    assert [
        path.stat().st_ino for path in list_files_recursively(roots.target).values()
    ] == inodes
    with pytest.raises(ValueError, match="must lie apart"):
        rebuild_file_store(run, roots.source, f"{roots.source}/new")

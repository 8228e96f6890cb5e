"""Tests for individual rules on hand-computed cases. File names and contents are synthetic."""

from datetime import datetime

import pytest
from chartferry.previews import numbers, rows, storage, updates, values
from chartferry.schema.target import TARGET_TABLES
from tests.comparison import to_multiset
from tests.exports import stored_file, write_tables

FILE_NAMES = ["no extension", "old.bak", "note.doc", "face.jpg", "unlinked"]


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    """Write an export where files 1-4 are attached to patient 70 and file 4 is also their photo."""
    files = [stored_file(name.encode()) for name in FILE_NAMES]
    patient_link = {"patient_id": 70, "dated_at": datetime(2020, 1, 1)}
    tables = {
        "file_store": files,
        "attached_file": [
            *(
                {
                    "attached_file_id": n,
                    "file_name": name,
                    "hash": file["file_path"][4:],
                }
                for n, (name, file) in enumerate(zip(FILE_NAMES, files), start=1)
            ),
            {"attached_file_id": 6, "file_name": "a.txt", "hash": None},
            {"attached_file_id": 7, "file_name": "b.pdf", "hash": ""},
        ],
        "image_attachments": [
            {"attached_file_id": n} | patient_link for n in range(1, 5)
        ],
        "patient_photo": [{"attached_file_id": 4} | patient_link],
        "patients": [{"id": 8, "src_patient_id": 70}],
        "scan_documents": [{"id": 10, "description": "native"}],
        "scan_categories": [{"id": 30, "name": "patient_photo"}],
        "letter_categories": [{"id": 50, "name": "image_attachment"}],
        "referrals": [{"referrals_id": 1, "referral_type_id": 1}, {"referrals_id": 2}],
        "referral_type": [{"id": 1, "a_description": "GP"}],
        "contact_types": [
            {"id": 1, "name": "General"},
            {"id": 9, "src_referral_type_id": 1},
        ],
        "appointment": [
            {"appointment_id": n, "patient_id": n % 2 or None} for n in range(1, 5)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("previews"), tables)


def test_files_are_classified_by_normalized_extension(spark, export):
    assert to_multiset(rows.classify_registered_files(spark, export)) == to_multiset(
        [
            ("scan", 1, "image_attachment", ".png"),
            ("scan", 2, "image_attachment", ".png"),
            ("letter", 3, "image_attachment", ".doc"),
            ("scan", 4, "image_attachment", ".png"),
            ("scan", 4, "patient_photo", ".jpg"),
            ("scan", 5, None, ".png"),
            ("letter", 6, None, ".txt"),
            ("scan", 7, None, ".pdf"),
        ]
    )


def test_letters_and_scans_use_separate_category_lookup_tables(spark, export):
    attachment_scans = [(n, "image_attachment", "scan", 31) for n in (1, 2, 4)]
    other_documents = [
        (3, "image_attachment", "letter", 50),
        (4, "patient_photo", "scan", 30),
    ]
    assert to_multiset(updates.get_document_categories(spark, export)) == to_multiset(
        attachment_scans + other_documents
    )


def test_referrer_without_type_gets_default_contact_type(spark, export):
    expected = [(1, 9, "", "", ""), (2, 1, "", "", "")]
    assert to_multiset(
        values.get_referrers_with_defaults(spark, export)
    ) == to_multiset(expected)


def test_max_id_of_empty_table_is_zero(spark, export):
    nonempty_max_ids = {"patients": 8, "contact_types": 9, "scan_documents": 10}
    nonempty_max_ids |= {"scan_categories": 30, "letter_categories": 50}
    max_ids = dict(numbers.highest_ids(spark, export).collect())
    assert max_ids == dict.fromkeys(TARGET_TABLES, 0) | nonempty_max_ids


def test_files_without_hash_are_reported_as_missing(spark, export):
    statuses = (
        storage.copy_registered_files(spark, export).sort("attached_file_id").collect()
    )
    assert [row.status for row in statuses] == ["copied"] * 5 + ["missing"] * 2


def test_visit_numbers_include_rows_with_null_patient_id(spark, export):
    expected = [(1, 1, 1), (3, 1, 2), (2, None, 1), (4, None, 2)]
    assert to_multiset(numbers.visit_numbers(spark, export)) == to_multiset(expected)

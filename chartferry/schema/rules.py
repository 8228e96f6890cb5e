"""Validation rules for data loaded into the target."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from chartferry.schema.table import TargetTable

SHORT_TEXT_CHARS = 255
LONG_TEXT_BYTES = 65_535


@dataclass(frozen=True)
class Rules:
    """Constraints on a table's columns. Nulls violate only ``required``.

    A column's length is limited either in characters or in bytes.
    """

    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    date_text: tuple[str, ...] = ()
    max_chars: Mapping[str, int] = field(default_factory=dict)
    max_bytes: Mapping[str, int] = field(default_factory=dict)


# Checked against the existing data before a migration starts.
ACCEPTANCE_RULES = {
    "person": Rules(
        required=("first_name", "last_name"),
        max_chars=dict.fromkeys(
            ("salute", "first_name", "last_name", "email"), SHORT_TEXT_CHARS
        ),
    ),
    "patient": Rules(
        required=("person_id",), max_bytes={"patient_notes": LONG_TEXT_BYTES}
    ),
    "appointment": Rules(required=("start_at",), max_bytes={"notes": LONG_TEXT_BYTES}),
    "attached_file": Rules(
        required=("hash",), max_chars={"file_name": SHORT_TEXT_CHARS}
    ),
    "surgeries": Rules(date_text=("surgery_date",)),
    "appointments": Rules(unique=("src_appointment_id",)),
    "contacts": Rules(unique=("src_referral_id",)),
}

_REQUIRED_INSERT_COLUMNS = {
    "titles": ("name",),
    "letter_categories": ("name",),
    "scan_categories": ("name",),
    "appointment_description_procedures": ("appointment_description_id",),
    "contacts": ("contact_type_id", "title_id"),
    "medical_histories": ("patient_id",),
    "personal_histories": ("patient_id",),
    "episodes": ("patient_id",),
    "patient_contact_details": ("patient_id", "contact_id"),
    "letters": ("patient_id", "letter_category_id"),
    "scan_documents": ("patient_id", "scan_category_id"),
}
_LONG_TEXT_COLUMNS = {
    "notes",
    "allergies",
    "appointment_notes",
    "surgery_notes",
    "src_hash",
}


def build_insert_rules(table: TargetTable, enforce_widths: bool) -> Rules:
    """Build the validation rules for rows inserted into ``table``.

    Width checks are optional because a practice can widen its columns; text is never truncated.
    """
    string_columns = [
        name for name, dtype in table.all_columns.items() if dtype == "string"
    ]
    checked_columns = string_columns if enforce_widths else []
    extra_required = _REQUIRED_INSERT_COLUMNS.get(table.name, ())
    return Rules(
        required=(
            "id",
            *table.lineage_columns,
            *extra_required,
            "created_at",
            "updated_at",
        ),
        max_chars={
            name: SHORT_TEXT_CHARS
            for name in checked_columns
            if name not in _LONG_TEXT_COLUMNS
        },
        max_bytes={
            name: LONG_TEXT_BYTES
            for name in checked_columns
            if name in _LONG_TEXT_COLUMNS
        },
    )

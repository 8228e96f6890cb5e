"""The target system's two document kinds: letters and scans."""

from collections.abc import Mapping
from dataclasses import dataclass

# Formats that the target displays natively. Anything else is classified as an editable letter.
VIEWABLE_EXTENSIONS = (
    ".pdf",
    ".jpg",
    ".jp2",
    ".jpeg",
    ".png",
    ".tif",
    ".tiff",
    ".html",
    ".htm",
)
# X-ray images are classified as scans in the manifests, but as letters in the audit.
XRAY_EXTENSION = ".dcm"
SCAN_EXTENSIONS = (*VIEWABLE_EXTENSIONS, XRAY_EXTENSION)


@dataclass(frozen=True)
class DocumentKind:
    """The target tables, folder and default column values for one kind of document."""

    name: str
    table: str
    categories: str
    category_column: str
    folder: str
    constants: Mapping[str, int | str]


# Target column defaults for a document that is visible and has never been sent.
_COMMON_DEFAULTS = {
    "mail_flag": 0,
    "sms_flag": 0,
    "fax_flag": 0,
    "letter_flag": 0,
    "patient_communication": "",
    "visible": 1,
    "ngupload": 0,
    "deleted_user_id": 0,
}

# Target column defaults for a completed, verified word-processor letter outside any workflow.
_LETTER_DEFAULTS = {
    "extension": "doc",
    "is_word_close": 0,
    "new": 0,
    "verified": 1,
    "printed": 0,
    "removed": 0,
    "completed": 1,
    "from_where": "",
    "external_id": 0,
    "type": "word",
    "active": 1,
    "workflow_state_id": 0,
    "clinic_workflow_id": 0,
    "available_editor_id": 2,
    "add_from_letter": 0,
    "status": 3,
    "temp_status": 0,
    "dictate_it_key": "0",
    "followup": 0,
    "dictate_it_followup": 0,
    "from_dictate_it": 0,
    "skip_printtray": 0,
    "emailed": 0,
    "finalize": 0,
}

# Target column defaults for a verified scan.
_SCAN_DEFAULTS = {
    "file_extension": ".pdf",
    "file_path": "",
    "status": 4,
    "is_imported": 0,
}

LETTER = DocumentKind(
    name="letter",
    table="letters",
    categories="letter_categories",
    category_column="letter_category_id",
    folder="letters",
    constants=_COMMON_DEFAULTS | _LETTER_DEFAULTS,
)
SCAN = DocumentKind(
    name="scan",
    table="scan_documents",
    categories="scan_categories",
    category_column="scan_category_id",
    folder="scans/verified",
    constants=_COMMON_DEFAULTS | _SCAN_DEFAULTS,
)
KINDS = (LETTER, SCAN)

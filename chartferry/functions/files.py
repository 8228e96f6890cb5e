"""Column expressions for file names, paths and formats."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_EXTENSION = ".png"
IMAGE_ATTACHMENT = "image_attachment"

# Extensions trusted on image attachments; anything else is assumed to be an image.
DOCUMENT_EXTENSIONS = (".pdf", ".doc", ".docx", ".dcm", ".rtf", ".htm", ".html")

# Magic bytes that identify each file format.
SIGNATURES = (
    ("pdf", b"%PDF"),
    ("png", b"\x89PNG"),
    ("jpg", b"\xff\xd8\xff"),
    ("tif", b"II*\x00"),
    ("tif", b"MM\x00*"),
    ("jp2", b"\x00\x00\x00\x0cjP"),
    ("doc", b"\xd0\xcf\x11\xe0"),
    ("docx", b"PK\x03\x04"),
    ("rtf", b"{\\rtf"),
)
DICOM_PREAMBLE_BYTES = 128


def base_name(path: Column) -> Column:
    """Return the last path component. In the source file store, this is the file's hash."""
    return F.substring_index(path, "/", -1)


def fallback_filename(name: Column, title: Column) -> Column:
    """Derive a filename from the note's title if ``name`` is empty, as it is for pasted images."""
    return F.when(name == "", F.concat(title, F.lit(DEFAULT_EXTENSION))).otherwise(name)


def file_extension(name: Column) -> Column:
    """Return the lowercase extension, including the dot, or an empty string if there is none.

    Both slashes and backslashes are treated as path separators, and leading dots are ignored.
    """
    filename = F.ltrim(F.substring_index(base_name(name), "\\", -1), F.lit("."))
    suffix = F.lower(F.concat(F.lit("."), F.substring_index(filename, ".", -1)))
    return F.when(filename.contains("."), suffix).otherwise("")


def repair_extension(
    extension: Column,
    source_table: Column,
    trusted: tuple[str, ...] = DOCUMENT_EXTENSIONS,
) -> Column:
    """Replace a missing extension, or an untrusted one on an image attachment, with the default."""
    is_untrusted = (source_table == IMAGE_ATTACHMENT) & ~extension.isin(list(trusted))
    return F.when((extension == "") | is_untrusted, DEFAULT_EXTENSION).otherwise(
        extension
    )


def target_filename(document_id: Column, extension: Column) -> Column:
    """Build ``<id><extension>``, since the target looks up a document's file by row id."""
    return F.concat(document_id.cast("string"), extension)


def sharded_path(file_hash: Column) -> Column:
    """Return a file's sharded path relative to the source root: ``abc/abcdef...``."""
    return F.concat(F.substring(file_hash, 1, 3), F.lit("/"), file_hash)


def is_at_sharded_path(path: Column) -> Column:
    """Check whether a stored file is at the sharded path the source expects."""
    return path == sharded_path(base_name(path))


def patient_file_path(patient_id: Column, folder: str, filename: Column) -> Column:
    """Return a file's path relative to the target root, or null if any part is null."""
    return F.concat(patient_id.cast("string"), F.lit(f"/{folder}/"), filename)


def content_format(content: Column) -> Column:
    """Detect a file's format from its signature, returning null if it is not recognised."""
    signature_matches = [
        F.when(F.substring(content, 1, len(signature)) == F.lit(signature), name)
        for name, signature in SIGNATURES
    ]
    is_html = F.decode(F.substring(content, 1, 5), "ISO-8859-1").rlike("(?i)<html")
    is_dicom = F.substring(content, DICOM_PREAMBLE_BYTES + 1, 4) == F.lit(b"DICM")
    return F.coalesce(
        *signature_matches, F.when(is_html, "html"), F.when(is_dicom, "dcm")
    )

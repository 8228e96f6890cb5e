"""Builders for small test exports. All names, details and file contents are synthetic."""

import hashlib
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from chartferry.sources.export import DECLARED_TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
}

Rows = dict[str, list[dict]]


def get_file_columns() -> dict[str, dict[str, str]]:
    """Return the column names and types for each file in a stacked export."""
    columns_by_file: dict[str, dict[str, str]] = {}
    for table in DECLARED_TABLES.values():
        discriminator = {"table_name": "string"} if table.stack else {}
        columns_by_file.setdefault(table.stack or table.name, discriminator).update(
            table.columns
        )
    return columns_by_file


def write_rows(path: Path, columns: dict[str, str], rows: list[dict]) -> None:
    """Write rows to one Parquet file, filling missing columns with null."""
    assert not {name for row in rows for name in row} - columns.keys()
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(export_dir: Path, tables: Rows) -> str:
    """Write an export and return its path. Tables omitted from ``tables`` are empty."""
    for file_name, columns in get_file_columns().items():
        stacked_rows = [
            {"table_name": name, **row}
            for name, rows in tables.items()
            if DECLARED_TABLES[name].stack == file_name
            for row in rows
        ]
        write_rows(
            export_dir / f"{file_name}.parquet",
            columns,
            tables.get(file_name, stacked_rows),
        )
    return str(export_dir)


def stored_file(content: bytes, path: str | None = None) -> dict:
    """Build a ``file_store`` row. ``path`` defaults to the sharded path of the content hash."""
    content_hash = hashlib.sha1(content).hexdigest()
    modified_at = datetime(2021, 3, 14, 2, 30, 0, 250_000)
    return {
        "file_path": path or f"{content_hash[:3]}/{content_hash}",
        "file_bytes": content,
        "modified_at": modified_at,
    }


_KEYS = [-5, 0, *range(1, 24), 27, 193, 67017, 1907, 2**40 + 3]
_TITLES = [
    "Dr.",
    "Dr",
    "dr",
    "Ph.D.",
    "Ph.D",
    "Ms. ",
    "\tMr\u00a0",
    "",
    " ",
    ".",
    "Señor",
    "Dr.\n",
]
_NAMES = [
    "Anna",
    "anna\t",
    "Ana",
    "Hanna",
    "Änna",
    "Bo",
    "Rob",
    "Robert",
    "Roberta",
    "",
    " ",
    "😀n",
]
_TEXTS = [
    *(
        "",
        " ",
        "NA",
        "null",
        "Café 50% dr.",
        'say "hi", \\',
        "two\nlines",
        "two\r\nlines",
        '""',
    ),
    *("Acme", "ACME  ", " acme", "acme\t", "Penicillin", "é" * 256, "\uffee", "😀"),
]
_FILE_NAMES = [
    *("", "NA", "a.PDF", "a.jpg", "b.docx", "c.dcm"),
    *(".hidden", "a.", "x 1.2.2019", "d.rtf", "e.txt"),
    *(
        'q "1", 2.doc',
        "in\\tray.x\\f",
        "dir.d/g",
        " lead.tiff",
        "h.pdf ",
        "i\nj.htm",
        "k.do\nc",
    ),
    *("l\r\nm.png", "n." + "x" * 300, "..o.jpeg", "#p.doc", "back\\"),
]
_CONTENTS = [
    *(
        b"",
        b"x",
        b"%PDF-1",
        b"%PDF-2",
        b"\x89PNG1",
        b"\xff\xd8\xff1",
        b"MM\x00*1",
        b"{\\rtf1 a}",
    ),
    *(
        b"<HtMl>",
        b"\x00" * 128 + b"DICM",
        b"PK\x03\x041",
        b"\xd0\xcf\x11\xe01",
        b"plain words",
    ),
]
_HASHES = [hashlib.sha1(content).hexdigest() for content in _CONTENTS]
# The first timestamp falls in a DST gap in the test session's time zone.
_TIMESTAMPS = [
    *(datetime(2021, 3, 14, 2, 30), datetime(2023, 12, 31, 23, 59, 59, 999_999)),
    *(
        datetime(2024, 1, 14, 23, 30) + timedelta(minutes=15 * step)
        for step in range(6)
    ),
    datetime(1969, 7, 20, 20, 17, 40, 500_000),
]
_VALUES_BY_COLUMN = {
    "salute": _TITLES,
    "professional_title": _TITLES,
    "file_name": _FILE_NAMES,
    "description": _FILE_NAMES,
    "hash": [*_HASHES, *_HASHES, "", _HASHES[2].upper(), "gone", "ab"],
    "src_hash": _HASHES[:4],
    "surgery_date": [
        "0000-00-00",
        "2023-02-30",
        "2024-1-20",
        " 2024-01-20",
        "2024-01-20",
        "",
    ],
    "appointment_type_id": [193, 193, 1, 2, 3, 999],
    "contact_type_id": [3, 3, 4, 11, 1],
    "resource_id": [1, 2],
    "is_primary": [0, 1, 2],
    **dict.fromkeys(("first_name", "middle_name", "last_name", "surname"), _NAMES),
    **dict.fromkeys(
        ("email", "emails"), ["a@b.test", " A@B.test\t", "c@d.test", "none", ""]
    ),
    **dict.fromkeys(
        ("phone3", "mobile"), ["555-0100", "(555) 01 00", "000-0000", "555", "n/a"]
    ),
}
_VALUES_BY_TYPE = {
    "bigint": [*_KEYS, *_KEYS[:8], *_KEYS[:8], 999],
    "int": [0, 1, 2, 3, 4],
    "string": _TEXTS,
    "date": [date(1900, 1, 1), date(1980, 2, 29), date(1980, 2, 29), date(2024, 1, 15)],
    "timestamp_ntz": _TIMESTAMPS,
    "decimal(12,2)": [Decimal("0.00"), Decimal("-12.50"), Decimal("9999999999.99")],
}


def generate_edge_case_tables(seed: int) -> Rows:
    """Generate tables with unique keys and dirty data in all other columns.

    Values are sampled from short lists, so most repeat, and any may be null. Rows in a stacked
    file also have values in other tables' columns, which readers must ignore.
    """
    rng = random.Random(seed)

    def sample_value(table_name: str, column: str, dtype: str) -> object:
        if rng.random() < (0.35 if column.startswith("src_") else 0.12):
            return None
        if (table_name, column) == ("titles", "name"):
            return rng.choice(_TITLES[:6])
        if column.startswith("src_") and column.endswith("_id") and dtype == "string":
            return rng.choice(
                [*map(str, _KEYS[:14]), "193", "007", " 13", "14.0", "+15", "", "x"]
            )
        return rng.choice(_VALUES_BY_COLUMN.get(column) or _VALUES_BY_TYPE[dtype])

    tables: Rows = {}
    for table in (
        table for table in DECLARED_TABLES.values() if table.name != "file_store"
    ):
        columns = get_file_columns()[table.stack or table.name]
        rows = [
            {
                name: sample_value(table.name, name, dtype)
                for name, dtype in columns.items()
            }
            for _ in range(9 if table.stack == "target_lookup" else 27)
        ]
        for row, key in zip(rows, rng.sample(_KEYS, len(rows))):
            row.pop("table_name", None)
            if table.stack != "source_tie":
                row[table.key] = key
            if "updated_at" in row and rng.random() < 0.7:
                row["updated_at"] = row["created_at"]
        tables[table.name] = rows + rows[:4] if table.stack == "source_tie" else rows

    edge_case_files = {
        f"_old/disk 2/{_HASHES[2]}": _CONTENTS[2],
        f"100%25/{_HASHES[-1]}": _CONTENTS[-1],
        f"{_HASHES[-2][:3]}/{_HASHES[-2]}": b"cut off",
        ".hidden/intact.gz": _CONTENTS[-2],
        "ab": b"in the root",
    }
    files = [
        *map(stored_file, _CONTENTS[:-2]),
        *(stored_file(c, p) for p, c in edge_case_files.items()),
    ]
    tables["file_store"] = [
        row | {"modified_at": rng.choice(_TIMESTAMPS[:3])} for row in files
    ]
    return tables

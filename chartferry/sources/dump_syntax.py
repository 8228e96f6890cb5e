"""Regex patterns and parsers for the statements, table definitions and literals in a MySQL dump.

A dump may contain raw bytes, so it is decoded as Latin-1, which maps each byte to one character.
This cannot cause false matches, since multi-byte UTF-8 characters never contain ASCII bytes. The
patterns use possessive quantifiers, so long values cannot overflow the stack.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartferry.sources import mysql

BYTE_PRESERVING_ENCODING = "ISO-8859-1"

IDENTIFIER_PATTERN = r"(?:`(?:[^`]|``)+`|[\w$\x80-\xff]+)"
_QUOTED_STRING_PATTERN = r"'(?:[^'\\]++|\\.|'')*+'"
_NUMBER_PATTERN = r"0x[0-9a-f]*+|[-+]?(?:\d++\.?\d*+|\.\d++)(?:e[-+]?\d++)?"
# Fast path for common cases of the two patterns above, tried first because it is cheaper to match.
_SIMPLE_LITERAL_PATTERN = r"\d++(?=[,)])|'[^'\\]*+'(?!')"
VALUE_PATTERN = rf"(?is:{_SIMPLE_LITERAL_PATTERN}|{_NUMBER_PATTERN}|(?:_binary ?|[bx])?{_QUOTED_STRING_PATTERN}|NULL)"
# Each row is anchored to the end of the previous one, so matching stops at the first malformed row.
ROW_PATTERN = rf"\G\(\s*+{VALUE_PATTERN}(?:\s*+,\s*+{VALUE_PATTERN})*+\s*+\)\s*+(?:,\s*+|;?\s*+\z)"
COMMENTS_PATTERN = r"(?s:\s++|(?:--|#)[^\n]*+|/\*.*?\*/)*+"
INSERT = (
    rf"(?i)\A(?:INSERT|REPLACE)(?:\s+IGNORE)?\s+INTO\s+({IDENTIFIER_PATTERN})"
    rf"\s*(\((?:{IDENTIFIER_PATTERN}|[\s,])*+\))?\s*VALUES\s*+"
)
CREATE = rf"(?i)\ACREATE\s+TABLE\s+(?:IF\s+NOT\s+EXISTS\s+)?({IDENTIFIER_PATTERN})\s*\("
DELIMITER_PATTERN = r"(?i)\ADELIMITER\b"
# Statements that neither define a table nor insert rows.
IGNORED_STATEMENT_PATTERN = (
    r"(?i)\A(?:;?\z|(?:SET|USE|DROP|LOCK|UNLOCK|ALTER|START|BEGIN|COMMIT|CHANGE|FLUSH)\b"
    r"|CREATE\s+(?:DATABASE|SCHEMA|VIEW|ALGORITHM)\b)"
)
# Detects an unterminated statement that runs into a following INSERT, REPLACE or CREATE TABLE.
EMBEDDED_STATEMENT_PATTERN = (
    r"(?i)(?:\n|;\s*)(?:(?:INSERT|REPLACE)(?:\s+IGNORE)?\s+INTO|CREATE\s+TABLE)\b"
)

_TOKEN_PATTERN = re.compile(r"`(?:[^`]|``)*`|'(?:[^'\\]|\\.)*'|[(),]|[^`'(),]+", re.S)
_INDEX_PATTERN = re.compile(
    r"(PRIMARY|UNIQUE|FULLTEXT|SPATIAL|FOREIGN|KEY|INDEX|CONSTRAINT|CHECK)[\s(]", re.I
)
_COLUMN_PATTERN = re.compile(
    rf"({IDENTIFIER_PATTERN})\s+(\w+)(?:\((\d+)(?:,\s*(\d+))?\))?(.*)", re.S
)
# Backslash escape sequences. Any other escaped character maps to itself.
_ESCAPES = {"0": "\0", "b": "\b", "n": "\n", "r": "\r", "t": "\t", "Z": "\x1a"}


class MalformedDump(ValueError):
    """The dump is truncated or contains something that cannot be imported unambiguously."""


@dataclass(frozen=True)
class Definition:
    """A table definition: columns with their Spark types, and the primary key (or first column)."""

    name: str
    columns: dict[str, str]
    key: list[str]
    generated: set[str]

    @classmethod
    def of(cls, statement: str) -> "Definition":
        """Parse a ``CREATE TABLE`` statement."""
        header = re.match(CREATE, statement)
        (table,), columns, key, generated = parse_identifiers(header[1]), {}, [], set()
        for clause in _items(statement[header.end() :], table):
            if _INDEX_PATTERN.match(clause):
                if pk_match := re.search(r"(?is)\bPRIMARY\s+KEY[^(]*\((.*)\)", clause):
                    key = parse_identifiers(
                        re.sub(r"(?i)\(\d+\)|\s(?:ASC|DESC)\b", "", pk_match[1])
                    )
                continue
            if not (column_match := _COLUMN_PATTERN.fullmatch(clause)):
                raise MalformedDump(
                    f"{table} has a column that cannot be read: {clause}"
                )
            (name,), modifiers = (
                parse_identifiers(column_match[1]),
                column_match[5].lower().split(),
            )
            type_args = [int(number) for number in column_match.group(3, 4) if number]
            columns[name] = mysql.spark_type(
                column_match[2].lower(), "unsigned" in modifiers, *type_args
            )
            if columns[name] is None:
                raise MalformedDump(
                    f"{table}.{name} has the unknown type {column_match[2]}"
                )
            if "primary" in modifiers:
                key = [name]
            if "generated" in modifiers:
                generated.add(name)
        return cls(table, columns, key or list(columns)[:1], generated)


def parse_identifiers(text: str) -> list[str]:
    """Extract the table or column names from a SQL fragment and unquote them."""
    identifiers = (
        name[1:-1] if name[0] == "`" else name
        for name in re.findall(IDENTIFIER_PATTERN, text)
    )
    return [decode_utf8(name.replace("``", "`")) for name in identifiers]


def decode_utf8(text: str) -> str:
    """Reinterpret dump text read as Latin-1 as UTF-8, replacing invalid bytes."""
    return text.encode(BYTE_PRESERVING_ENCODING).decode(errors="replace")


def parse_literal(literal: Column, dtype: str, place: str) -> Column:
    """Parse a SQL ``literal`` as ``dtype``. Invalid values raise an error that names ``place``."""
    value = F.coalesce(
        _parse_simple_literal(literal, dtype), _decode_literal(literal, dtype, place)
    )
    return F.when(literal != "NULL", value)


def _parse_simple_literal(literal: Column, dtype: str) -> Column:
    """Parse decimal numbers and ASCII strings without escapes, which covers nearly all literals."""
    if dtype not in ("string", "binary"):
        is_decimal = ((literal >= "1") & (literal < ":")) | (literal == "0")
        return F.when(is_decimal, literal.try_cast(dtype))
    byte_length = F.octet_length(literal)
    # locate() counts characters, so it equals the byte length only if every character is one byte.
    is_simple = literal.startswith("'") & (F.locate("'", literal, 2) == byte_length)
    text = literal.cast("binary").substr(F.lit(2), byte_length - 2)
    return F.when(is_simple & ~literal.contains("\\"), text.cast(dtype))


def _decode_literal(literal: Column, dtype: str, place: str) -> Column:
    prefix = F.lower(literal.substr(1, 2))
    digits = F.regexp_extract(literal, r"\A..(\w*)", 1)
    is_hex = prefix.isin("0x", "x'")
    if dtype in ("string", "binary"):
        after_quote = literal.substr(F.instr(literal, "'") + 1, F.length(literal))
        text = F.when(
            literal.endswith("'"),
            _unescaped(F.left(after_quote, F.length(after_quote) - 1)),
        )
        raw_bytes = F.encode(text.otherwise(literal), BYTE_PRESERVING_ENCODING)
        value = F.when(is_hex, F.unhex(digits)).otherwise(raw_bytes)
        if dtype == "string":
            value = F.try_validate_utf8(value.cast("string"))
    else:
        binary_hex = (
            F.hex(_decode_literal(literal, "binary", place))
            if dtype == "bigint"
            else F.lit("")
        )
        value = (
            F.when(is_hex, F.conv(digits, 16, 10))
            .when(prefix == "b'", F.conv(digits, 2, 10))
            .when(prefix == "_b", F.conv(binary_hex, 16, 10))
            .otherwise(F.btrim(literal, F.lit("'")))
            .try_cast(dtype)
        )
    expected_type = "UTF-8 text" if dtype == "string" else dtype
    error_message = F.concat(
        F.lit(f"{place} has a value that is no {expected_type}: "),
        literal.substr(1, 60),
    )
    return F.when(prefix != "nu", F.coalesce(value, F.raise_error(error_message)))


def _unescaped(text: Column) -> Column:
    def unescape_segment(segment: Column) -> Column:
        replacements = (
            (F.lit(f"\\{code}"), F.lit(char)) for code, char in _ESCAPES.items()
        )
        replaced = reduce(
            lambda acc, pair: F.replace(acc, *pair), replacements, segment
        )
        return F.regexp_replace(replaced, r"(?s)\\([^%_])|'(')", "$1$2")

    # Split on escaped backslashes first so that they cannot start another escape sequence.
    unescaped = F.array_join(
        F.transform(F.split(text, r"\\\\"), unescape_segment), "\\"
    )
    return F.when(text.contains("\\") | text.contains("'"), unescaped).otherwise(text)


def _items(body: str, table: str) -> Iterator[str]:
    """Yield column and index clauses up to the closing parenthesis, emptying string literals."""
    depth, clause = 0, ""
    for token in _TOKEN_PATTERN.findall(body):
        depth += (token == "(") - (token == ")")
        if depth < 0 or (depth == 0 and token == ","):
            yield clause.strip()
            if depth < 0:
                return
            clause = ""
        else:
            clause += "''" if token[0] == "'" else token
    raise MalformedDump(f"The definition of {table} is cut off")

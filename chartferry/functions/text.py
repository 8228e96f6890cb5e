"""Column expressions for cleaning and normalising titles, names and other free text."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Names(NamedTuple):
    given: Column
    display: Column


def clean_title(title: Column) -> Column:
    """Remove all dots from a title ending in one: ``Ph.D.`` becomes ``PhD``; ``Ph.D`` is unchanged."""
    return F.when(title.endswith("."), F.translate(title, ".", "")).otherwise(title)


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def strip_text(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Null becomes an empty string."""
    return F.regexp_replace(null_to_empty(text), r"(?U)\A\s+|(?<!\s)\s+\z", "")


def name_key(name: Column) -> Column:
    """Normalise a lookup list entry for matching by uppercasing it and trimming spaces."""
    return F.trim(F.upper(name))


def match_key(text: Column) -> Column:
    """Lowercase and trim a personal detail for matching, returning null if it is blank."""
    return F.nullif(F.btrim(F.lower(text), F.lit(" \t")), F.lit(""))


def email_key(email: Column) -> Column:
    """Normalise an email address for matching. Placeholders such as ``none`` become null."""
    return F.when(email.contains("@"), match_key(email))


def phone_key(phone: Column) -> Column:
    """Return a phone number's digits, or null if there are fewer than seven or all are zero."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when((F.length(digits) >= 7) & phone.rlike("[1-9]"), digits)


def lenient_names(first: Column, middle: Column, last: Column) -> Names:
    """Build a contact's given and display names. Null parts count as empty, so neither is null."""
    first = null_to_empty(first)
    middle = null_to_empty(middle)
    last = null_to_empty(last)
    return Names(
        given=F.trim(F.concat_ws(" ", first, middle)),
        display=F.trim(F.concat_ws(" ", first, middle, last)),
    )


def strict_names(first: Column, middle: Column, last: Column) -> Names:
    """Build a patient's given and display names. Nulls propagate, except from the middle name."""
    given = F.trim(F.concat(first, F.lit(" "), null_to_empty(middle)))
    return Names(given=given, display=F.concat(given, F.lit(" "), last))


def join_label(kind: Column, description: Column) -> Column:
    """Return ``kind - description``, or null if either is null."""
    return F.concat(kind, F.lit(" - "), description)

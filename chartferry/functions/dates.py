"""Column expressions for dates, timestamps and date-derived statuses."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default status codes for appointments and surgeries, the same in both systems.
BOOKED, CANCELLED, DONE = 1, 3, 4

TIME_ANCHOR = date(1970, 2, 1)
ZERO_DATE = "0000-00-00"
UNKNOWN_BIRTHDAY = "1900-01-01"


def timestamp_literal(moment: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, unaffected by time zone settings."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def date_of(moment: Column) -> Column:
    """Return the date part of a wall-clock timestamp."""
    return moment.cast("date")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact wall-clock difference in seconds. ``timestampdiff`` would apply a time zone."""
    return (end - start).cast("decimal(19,6)")


def anchor_time(moment: Column, anchor: date = TIME_ANCHOR) -> Column:
    """Combine the time of day, in whole seconds, with the fixed date the target uses for times."""
    date_parts = (F.lit(anchor.year), F.lit(anchor.month), F.lit(anchor.day))
    return F.make_timestamp_ntz(
        *date_parts, F.hour(moment), F.minute(moment), F.second(moment)
    )


def parse_date(text: Column) -> Column:
    """Parse a strict ``yyyy-mm-dd`` date, returning null for invalid values."""
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a date with an optional time as ``timestamp_ntz``, returning null for invalid values."""
    pattern = (
        r"\A(?!0000)[0-9]{4}(-[0-9]{2}){2}( [0-9]{2}(:[0-9]{2}){2}(\.[0-9]{1,6})?)?\z"
    )
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def repair_zero_date(text: Column, fallback: Column) -> Column:
    """Parse a date string, replacing the database's zero date with ``fallback``."""
    return F.when(text == ZERO_DATE, fallback).otherwise(parse_date(text))


def nullify_placeholder_birthday(birthday: Column) -> Column:
    """Replace the placeholder that staff enter for an unknown birthday with null."""
    return F.nullif(birthday, F.lit(UNKNOWN_BIRTHDAY).cast("date"))


def status_by_date(
    status: Column,
    day: Column,
    today: date,
    booked: int = BOOKED,
    done: int = DONE,
    cancelled: int = CANCELLED,
) -> Column:
    """Derive the status from the date: booked on or after ``today``, done before it.

    The status is unchanged if it is cancelled or null, or if the date is null.
    """
    derived_status = F.when(
        day >= F.lit(today.isoformat()).cast("date"), booked
    ).otherwise(done)
    return F.when((status != cancelled) & day.isNotNull(), derived_status).otherwise(
        status
    )

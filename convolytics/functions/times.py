"""Time helpers that give UTC results whatever the session time zone is."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# ISO-8601 date-time: T or space separator, optional fraction, optional Z or +hh:mm offset.
ISO_DATETIME_RE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$"


def utc_date(ts: Column) -> Column:
    """Calendar date of ``ts`` in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Hour of day (0-23) of ``ts`` in UTC."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def iso_weekday(ts: Column) -> Column:
    """ISO weekday of ``ts`` in UTC, 1 for Monday to 7 for Sunday (1970-01-01 was a Thursday)."""
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY))
    return (F.pmod(days + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def time_bucket(ts: Column, width_micros: int) -> Column:
    """Integer bucket number of ``ts`` for buckets of ``width_micros``."""
    return F.floor(F.unix_micros(ts) / F.lit(width_micros))


def parse_iso_utc(text: Column) -> Column:
    """Parse ISO-8601 date-time text; text without a zone is read as UTC; null when it does not parse."""
    s = F.regexp_replace(text, " ", "T")
    has_zone = s.rlike(r"(Z|[+-]\d{2}:?\d{2})$")
    s = F.when(has_zone, s).otherwise(F.concat(s, F.lit("Z")))
    s = F.regexp_replace(s, r"([+-]\d{2})(\d{2})$", "$1:$2")
    return F.when(text.rlike(ISO_DATETIME_RE), s.try_cast("timestamp"))


def parse_utc_literal(text: str) -> Column:
    """A timestamp literal from zone-less text such as ``2026-03-09T00:00:00``, read as UTC."""
    return parse_iso_utc(F.lit(text))


def utc_midnight(day: date) -> Column:
    """The start of a calendar date in UTC, as a timestamp literal."""
    return F.timestamp_micros(F.lit((day - date(1970, 1, 1)).days * MICROS_PER_DAY))


def week_start(ts: Column) -> Column:
    """Monday of the UTC week that holds ``ts``."""
    return F.date_sub(utc_date(ts), iso_weekday(ts) - F.lit(1))

"""Date and time column functions.

Match sheets type the match day in whatever format the scorer used.  Parsing tries an
ordered list of patterns and keeps the first that yields a real calendar date, so the
order encodes the preference (ISO first, then day-first, then month-first as a last
resort).  All arithmetic here is on dates or epoch numbers, never on the session time
zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted match-day formats, in order of preference.  ``yy`` means 20yy.
MATCH_DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy-MM-dd HH:mm:ss",
    "dd/MM/yyyy",
    "dd-MM-yyyy",
    "dd/MM/yy",
    "MM/dd/yyyy",
)

SECONDS_PER_DAY = 86_400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_mixed_dates(c: Column | str, formats: Sequence[str] = MATCH_DATE_FORMATS) -> Column:
    """Parse date text whose format varies by row into a ``date``.

    The text is trimmed, then each pattern is tried in order; the first one that parses
    the whole text into a valid calendar date wins (``31/02/2019`` fits none).  Text that
    fits no pattern, blank text and null give null.
    """
    text = strip_ws(c)
    return F.coalesce(*[F.to_date(F.try_to_timestamp(text, F.lit(fmt))) for fmt in formats])


def unparsed_date(c: Column | str, formats: Sequence[str] = MATCH_DATE_FORMATS) -> Column:
    """True when the text is present but no pattern reads it."""
    return _col(c).isNotNull() & parse_mixed_dates(c, formats).isNull()


def extract_year(c: Column | str) -> Column:
    return F.year(_col(c))


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end``.  For dates this is the calendar difference;
    for timestamps it counts whole 24-hour periods."""
    return F.timestamp_diff("DAY", _col(start), _col(end))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_DAY).cast("int"))


def offset_epoch_seconds(day: Column | str, hours: int) -> Column:
    """Unix seconds of ``hours`` o'clock UTC on ``day`` (a date); null stays null."""
    return (F.unix_date(_col(day)).cast("long") * SECONDS_PER_DAY + F.lit(hours * 3600)).cast("long")

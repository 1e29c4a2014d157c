"""Timestamp parsing and UTC formatting.

Jobs pin the session time zone to UTC (``charla.session.use_utc``), so dates
and texts derived from instants are UTC dates and texts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date and time: 'T' or space, optional fraction up to microseconds,
# optional zone 'Z' or +HH:MM / -HH:MM.  No zone means UTC.
ISO_INSTANT = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
)

# The date-and-time prefix of an ISO text, as a clock reader expects it.
ISO_DATETIME_PREFIX = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}"


def parse_instant(text: Column) -> Column:
    """The instant an ISO text names, or NULL (epoch numbers, junk, empty)."""
    return F.when(text.rlike(ISO_INSTANT), text.try_cast("timestamp"))


def utc_text(ts: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS[.fraction]' without trailing zeros, in UTC."""
    return ts.cast("string")


def day_start(day: Column) -> Column:
    """00:00 UTC of a date, as an instant."""
    return day.cast("timestamp")

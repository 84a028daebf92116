"""Strict ISO-8601 parsing for feed timestamps and request times.

Spark's string-to-timestamp cast is lenient (it accepts bare dates, bare times,
single-digit fields and surrounding blanks), so every parse first checks the text
against the accepted shape and only then casts in the UTC session.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, 'T' or one space, HH:MM, optional :SS with an optional 1-6 digit fraction,
# then optionally 'Z' or an offset of up to 23:59. \A and \z anchor the whole text.
ISO_TIMESTAMP_PATTERN = (
    r"\A(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,6})?)?)"
    r"(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?\z"
)

# Unix seconds written as 1 to 11 digits (accepted for request times only).
UNIX_SECONDS_PATTERN = r"\A\d{1,11}\z"


# An "HH:MM" time not followed by seconds; the cast needs explicit seconds before a zone.
_NO_SECONDS = r"\A(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2})(?!:)"


def parse_iso_timestamp(text: Column) -> Column:
    """UTC instant of an accepted ISO text; null for anything else or an impossible date."""
    part = lambda group: F.regexp_extract(text, ISO_TIMESTAMP_PATTERN, group)
    written = F.regexp_replace(part(1), _NO_SECONDS, "$1:00").try_cast("timestamp")
    # Spark's own zone parsing stops at 18 hours, so the offset is taken off as an interval.
    minutes = F.coalesce(part(3).try_cast("int") * 60 + part(4).try_cast("int"), F.lit(0))
    instant = written - F.make_dt_interval(mins=F.when(part(2) == "-", -minutes).otherwise(minutes))
    return F.when(text.rlike(ISO_TIMESTAMP_PATTERN) & F.year(written).between(1, 9999) & F.year(instant).between(1, 9999), instant)


def utc_instant(micros: int | None) -> datetime | None:
    """Microseconds since 1970 as an aware datetime, which means the same in every zone."""
    return None if micros is None else datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)


def parse_request_time(text: Column) -> Column:
    """ISO text as above, or Unix seconds; naive times are UTC, offsets are converted."""
    return F.when(text.rlike(UNIX_SECONDS_PATTERN), F.timestamp_seconds(text.cast("bigint"))).otherwise(
        parse_iso_timestamp(text)
    )


def normalize_hour(text: Column) -> Column:
    """The UTC hour a request time falls in, or null when the text is not accepted."""
    return F.date_trunc("hour", parse_request_time(text))

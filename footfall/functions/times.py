"""Conversions between epoch seconds, dates and log timestamp strings.

All values are interpreted as UTC, regardless of the session time zone.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY

# Month abbreviations used in web server logs.
MONTHS = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]


def period_index(t: Column, seconds: int) -> Column:
    """Return the index of the fixed-length period containing ``t``, counted from the epoch."""
    return F.floor(t / seconds)


def period_start(t: Column, seconds: int) -> Column:
    """Truncate ``t`` to the start of its fixed-length period."""
    return t - F.pmod(t, F.lit(seconds))


def epoch_date(t: Column) -> Column:
    """Convert epoch seconds to a date.

    Out-of-range values are clamped to the first day of year 1 or the last day of year 9999, so
    every timestamp has a date and the mapping is monotonic.
    """
    min_t = day_start_epoch(date.min)
    max_t = day_start_epoch(date.max)
    clamped_t = F.when(t < min_t, min_t).when(t > max_t, max_t).otherwise(t)
    return F.date_from_unix_date(period_index(clamped_t, DAY).cast("int"))


def date_of(t: int) -> date:
    """Convert epoch seconds to a date, like :func:`epoch_date` but for a Python integer."""
    days = min(max(t, day_start_epoch(date.min)), day_start_epoch(date.max)) // DAY
    return date(1970, 1, 1) + timedelta(days)


def day_start_epoch(day: date) -> int:
    """Return the start of a day in epoch seconds."""
    return (day - date(1970, 1, 1)).days * DAY


def week_start(t: Column) -> Column:
    """Return the Monday of the week containing ``t``."""
    day = epoch_date(t)
    return F.date_sub(day, F.weekday(day))


def format_epoch(t: Column) -> Column:
    """Format ``t`` as ``YYYY-MM-DD HH:MM:SS``."""
    timestamp = (
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        + F.expr("INTERVAL '1' SECOND") * t
    )
    return timestamp.cast("string")


def time_of_day(t: Column) -> Column:
    """Format ``t`` as ``HH:MM:SS``."""
    return F.substring_index(format_epoch(t), " ", -1)


def to_epoch(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` to epoch seconds, or null if malformed or not a valid time."""
    matched = F.regexp_extract(text, r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z", 0)
    return F.unix_seconds(F.concat(matched, F.lit("Z")).try_cast("timestamp_ltz"))


def date_first(log_time: Column) -> Column:
    """Reformat ``D/Mon/YYYY:HH:MM:SS +ZZZZ`` as ``YYYY-MM-DD HH:MM:SS``.

    The UTC offset is dropped without shifting the time. An unknown month becomes ``00``, for which
    :func:`to_epoch` returns null.
    """
    padded = F.lpad(
        F.substring_index(log_time, " ", 1), len("DD/Mon/YYYY:HH:MM:SS"), "0"
    )
    month = F.lpad(
        F.array_position(F.lit(MONTHS), padded.substr(4, 3)).cast("string"), 2, "0"
    )
    iso_date = F.concat_ws("-", padded.substr(8, 4), month, padded.substr(1, 2))
    return F.concat(iso_date, F.lit(" "), padded.substr(13, 8))


def parse_log_time(log_time: Column) -> Column:
    """Parse a server log's ``D/Mon/YYYY:HH:MM:SS +ZZZZ`` to epoch seconds, ignoring the offset."""
    return to_epoch(date_first(log_time))

"""Column expressions for timestamps and UTC calendar periods, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds, the resolution of Spark timestamps.
SECOND = 1_000_000
HOUR = 3_600 * SECOND
DAY = 24 * HOUR
WEEK = 7 * DAY

# 1970-01-05 was the first Monday after the Unix epoch.
_FIRST_MONDAY = 4 * DAY

_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_CLOCK = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_OFFSET = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"
_TIME_PATTERN = rf"\A{_DATE}(?:[ T]{_CLOCK}{_OFFSET}?)?\z"


def read_time(text: Column) -> Column:
    """Parse ``text`` as a timestamp, ignoring surrounding spaces. Malformed values become null.

    The accepted format is ``yyyy-MM-dd`` (midnight), optionally followed by a space or ``T`` and ``HH:mm:ss``,
    which may end in ``Z``, ``+HH:mm`` or ``-HH:mm``. Values without an offset are interpreted as UTC.
    """
    trimmed = F.trim(text)
    length = F.octet_length(trimmed)
    default_suffix = (
        F.when(length == len("yyyy-MM-dd"), " 00:00:00Z")
        .when(length == len("yyyy-MM-dd HH:mm:ss"), "Z")
        .otherwise("")
    )
    return F.when(
        trimmed.rlike(_TIME_PATTERN),
        F.concat(trimmed, default_suffix).try_cast("timestamp"),
    )


def shift(time: Column | str, micros: int) -> Column:
    """Add ``micros`` microseconds to ``time``."""
    return F.timestamp_micros(F.unix_micros(time) + micros)


def floor_to(time: Column | str, period: int) -> Column:
    """Truncate ``time`` to the start of its UTC second, hour, day or week. Weeks start on Monday."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(micros - F.pmod(micros - _FIRST_MONDAY, F.lit(period)))


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of ``time``."""
    days = F.unix_seconds(time) / (DAY // SECOND)
    return F.date_from_unix_date(F.floor(days).cast("int"))


def utc_text(time: Column | str) -> Column:
    """Format ``time`` as ``yyyy-MM-dd HH:mm:ss`` in UTC, truncating fractional seconds."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("SECOND", F.unix_seconds(time), epoch).cast("string")

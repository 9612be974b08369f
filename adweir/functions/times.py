"""UTC time buckets and ISO-8601 parsing."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from adweir.functions.text import matches_fully

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_INSTANT_PATTERN = (
    rf"(?!0000)\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?{_OFFSET_PATTERN}"
)
_DATE_PATTERN = r"(?!0000)(\d{4})(-?)(\d\d)\2(\d\d)"
_TIME_PATTERN = r"(\d\d)(?:(:?)(\d\d)(?:\6(\d\d)(?:[.,](\d+))?)?)?"
_DATETIME_PATTERN = rf"\A{_DATE_PATTERN}(?:[T ]{_TIME_PATTERN}({_OFFSET_PATTERN})?)?\z"

# Epoch seconds of 0001-01-01 and of the last second of 9999.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // MICROSECOND


def timestamp_literal(epoch_micros: int | None) -> Column:
    """Build a timestamp literal from epoch microseconds, avoiding Python time zone conversion."""
    return F.timestamp_micros(F.lit(epoch_micros).cast("bigint"))


def floor_timestamp(timestamp: Column | str, interval: timedelta) -> Column:
    """Truncate a timestamp to the start of its UTC interval, e.g. millisecond, minute or hour."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(interval)))
    )


def shift_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp, unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / DAY.total_seconds()).cast("int")
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in signed, fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def parse_instant(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss[.fraction]`` followed by ``Z`` or an offset; null if invalid.

    The format is checked first because Spark's cast also accepts a bare year or a time of day.
    """
    return F.when(matches_fully(text, _INSTANT_PATTERN), text.try_cast("timestamp"))


def parse_epoch_seconds(text: Column) -> Column:
    """Parse Unix epoch seconds into a timestamp; null outside the years 1 to 9999."""
    approx_seconds = text.try_cast("double")
    exact_micros = F.floor(text.try_cast("decimal(30,18)") * 1_000_000).cast("bigint")
    return F.timestamp_micros(
        F.when(F.abs(approx_seconds) < 1e-9, 0).when(
            approx_seconds.between(*_EPOCH_RANGE), exact_micros
        )
    )


def parse_iso_datetime(text: Column) -> Column:
    """Parse an ISO-8601 calendar date or datetime in extended or basic format; null if invalid.

    The time defaults to midnight and the offset defaults to UTC.
    """
    extended = F.regexp_replace(text, _DATETIME_PATTERN, r"$1-$3-$4T$5:$7:$8.$9\0$10")
    zero_filled = F.regexp_replace(extended, r"(?<=[T:])(?=[:.])", "00")
    with_offset = F.regexp_replace(zero_filled, r"\.\d+\z", "$0Z")
    return F.coalesce(
        parse_instant(text),
        F.when(text.rlike(_DATETIME_PATTERN), with_offset.try_cast("timestamp")),
    )

"""Timestamp parsing and date arithmetic, always in UTC regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    date_sub,
    floor,
    length,
    lit,
    regexp_extract,
    rpad,
    substr,
    timestamp_micros,
    timestamp_seconds,
    translate,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

from postingflow.functions.columns import let

MICROS_PER_HOUR = 3_600_000_000
_SECONDS_PER_DAY = 86_400

# The first second of year 1 and the last second of year 9999, in Unix epoch seconds.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799

_LOCAL_TIME = r"\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)?"
# The lookbehind allows a zone only after a time component, not after a bare date.
_ZONE = r"(?<=.{16})(?:Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)"
_MIDNIGHT = "0000-00-00T00:00:00"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a timestamp; null outside the years 1 to 9999."""
    return timestamp_seconds(
        when(seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), seconds)
    )


def _from_epoch_micros(instant: Column) -> Column:
    in_range = instant.between(
        _MIN_EPOCH_SECONDS * 1_000_000, _MAX_EPOCH_SECONDS * 1_000_000 + 999_999
    )
    return timestamp_micros(when(in_range, instant))


def _offset_micros(zone: Column) -> Column:
    """Convert '', 'Z', '+02', '-0330' or '-03:30' to microseconds; the last two are first parsed as the integer -330."""
    hhmm = rpad(translate(zone, ":Z", ""), 5, "0").try_cast("bigint")
    return ((hhmm / 100).cast("bigint") * 60 + hhmm % 100) * 60_000_000


def from_iso(text: Column, allow_zone: bool = True) -> Column:
    """Parse an ISO 8601 date or datetime as a timestamp, assuming UTC unless it specifies an offset.

    Any other input yields null. Spark's cast alone would accept a bare year and reject offsets beyond 18 hours.
    """

    def parse_timestamp(local_time: Column) -> Column:
        suffix_pos = length(local_time) + 1
        as_utc = concat(
            local_time, substr(lit(_MIDNIGHT), suffix_pos), lit("Z")
        ).try_cast("timestamp")
        return let(
            unix_micros(as_utc) - _offset_micros(substr(text, suffix_pos)),
            _from_epoch_micros,
        )

    zone_pattern = f"(?:{_ZONE})?" if allow_zone else ""
    return let(
        regexp_extract(text, rf"\A({_LOCAL_TIME}){zone_pattern}\z", 1), parse_timestamp
    )


def utc_date(timestamp: Column, shift: timedelta = timedelta()) -> Column:
    """Return the UTC calendar date of `timestamp` plus `shift`."""
    seconds = unix_seconds(timestamp) + int(shift.total_seconds())
    return date_from_unix_date(floor(seconds / _SECONDS_PER_DAY).cast("int"))


def week_start(timestamp: Column) -> Column:
    """Return the Monday of the UTC week containing `timestamp`."""
    day = utc_date(timestamp)
    return date_sub(day, weekday(day))

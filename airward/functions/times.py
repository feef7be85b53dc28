"""Date and time expressions whose results do not depend on the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    concat_ws,
    convert_timezone,
    date_from_unix_date,
    floor,
    lit,
    months_between,
    overlay,
    pmod,
    substring,
    timestamp_add,
    timestamp_micros,
    translate,
    unix_micros,
    when,
)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

DISPLAY_TIMEZONE = "America/Chicago"

# Accepted ISO-8601 formats.
_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
_LOCAL_TIME_PATTERN = _DATE_PATTERN + r"[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?"
_UTC_OFFSET_PATTERN = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)"


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact for any 64-bit value."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def period_number(instant: Column | str, period: timedelta) -> Column:
    """Return the number of whole periods between the Unix epoch and a timestamp."""
    return floor_div(unix_micros(instant), to_microseconds(period))


def period_start(period_index: Column, period: timedelta) -> Column:
    """Return the start timestamp of the period with the given index."""
    return timestamp_micros(period_index * to_microseconds(period))


def utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return period_start(period_number(instant, HOUR), HOUR)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(instant, DAY).cast("int"))


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the number of whole units from `start` to `end`, rounded towards negative infinity."""
    return floor_div(unix_micros(end) - unix_micros(start), to_microseconds(unit))


def age_in_years(born: Column, on: Column) -> Column:
    """Return the age in calendar years as of `on`, rounded down. Negative before the birth date."""
    return floor(months_between(on, born) / 12).cast("int")


def parse_date(text: Column) -> Column:
    """Parse a yyyy-mm-dd date, returning null if it is invalid."""
    return when(text.rlike(_DATE_PATTERN + r"\z"), text).try_cast("date")


def _add_missing_seconds(text: Column) -> Column:
    """Insert ':00' if seconds are missing, because Spark only parses a time zone after the seconds."""
    return when(substring(text, 17, 1) == ":", text).otherwise(
        overlay(text, lit(":00"), 17, 0)
    )


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Invalid input yields null."""
    with_seconds = _add_missing_seconds(text)
    return (
        when(
            text.rlike(_LOCAL_TIME_PATTERN + _UTC_OFFSET_PATTERN + r"\z"), with_seconds
        )
        .when(text.rlike(_LOCAL_TIME_PATTERN + r"\z"), concat(with_seconds, lit("Z")))
        .try_cast("timestamp")
    )


def parse_local_time(text: Column, zone: Column) -> Column:
    """Parse an ISO-8601 local time in a named time zone, returning null if either is invalid.

    Ambiguous or nonexistent times, such as at a DST transition, use the offset from before the transition.
    """
    is_valid_format = text.rlike(_LOCAL_TIME_PATTERN + r"\z") & zone.rlike(
        r"^[A-Za-z]\S*\z"
    )
    return when(
        is_valid_format, concat_ws(" ", _add_missing_seconds(text), zone)
    ).try_cast("timestamp")


def _format_local_time(instant: Column | str, zone: str) -> Column:
    """Format a timestamp in the given time zone as 'yyyy-mm-dd hh:mm:ss[.fraction]'."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_timestamp = timestamp_add("MICROSECOND", unix_micros(instant), epoch)
    return convert_timezone(lit("UTC"), lit(zone), utc_timestamp).cast("string")


def format_local_minute(instant: Column | str, zone: str = DISPLAY_TIMEZONE) -> Column:
    """Format a timestamp in the given time zone with minute precision, e.g. '2025-01-31 07:05'."""
    return substring(_format_local_time(instant, zone), 1, 16)


def second_text(instant: Column | str, zone: str = DISPLAY_TIMEZONE) -> Column:
    """Format a timestamp in the given time zone with second precision, e.g. '2025-01-31 07:05:09'."""
    return substring(_format_local_time(instant, zone), 1, 19)


def format_iso_timestamp(instant: Column | str) -> Column:
    """Format a timestamp as an ISO-8601 string in UTC, e.g. '2025-01-31T07:05:09.25+00:00'."""
    return concat(
        translate(_format_local_time(instant, "UTC"), " ", "T"), lit("+00:00")
    )

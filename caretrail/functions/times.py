"""Timestamp and date helpers. All use UTC, regardless of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_from_unix_date,
    dayofmonth,
    dayofweek,
    dayofyear,
    floor,
    lit,
    month,
    regexp_replace,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    try_add,
    try_multiply,
    unix_micros,
    unix_seconds,
    when,
    year,
)

from caretrail.functions.text import strip

# Epoch seconds for 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
SECONDS_PER_DAY = 86_400

# The app writes completion dates in two formats: 2026-03-01T10:00:00.000Z and 01/03/2026.
ISO_INSTANT = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z\z"
DAY_FIRST_DATE = r"^(\d\d)/(\d\d)/(?!0000)(\d{4})\z"


def in_utc(moment: datetime) -> datetime:
    """Convert ``moment`` to UTC. Naive datetimes are assumed to be in UTC already."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def instant(moment: datetime) -> Column:
    """Create a timestamp literal."""
    return lit(in_utc(moment).isoformat()).cast("timestamp")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; null outside years 1-9999 (e.g. milliseconds stored by mistake)."""
    return timestamp_seconds(
        when(seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), seconds)
    )


def from_epoch_parts(seconds: Column, nanoseconds: Column) -> Column:
    """Convert epoch seconds and nanoseconds to a timestamp truncated to microseconds; null outside years 1-9999."""
    fraction_micros = call_function("div", coalesce(nanoseconds, lit(0)), lit(1_000))
    micros = try_add(try_multiply(seconds, lit(MICROS_PER_SECOND)), fraction_micros)
    in_range = micros.between(
        MIN_EPOCH_SECONDS * MICROS_PER_SECOND,
        (MAX_EPOCH_SECONDS + 1) * MICROS_PER_SECOND - 1,
    )
    return timestamp_micros(when(in_range, micros))


def from_date_text(text: Column | str) -> Column:
    """Parse an ISO timestamp or a ``dd/MM/yyyy`` date (as midnight); null for any other format."""
    trimmed = strip(text)
    midnight = regexp_replace(trimmed, DAY_FIRST_DATE, "$3-$2-$1T00:00:00Z")
    iso = when(trimmed.rlike(ISO_INSTANT), trimmed).when(
        trimmed.rlike(DAY_FIRST_DATE), midnight
    )
    return iso.try_cast("timestamp")


def epoch_day(moment: Column | str) -> Column:
    """Return the number of UTC days since 1970-01-01."""
    return floor(unix_seconds(moment) / SECONDS_PER_DAY)


def utc_date(moment: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(epoch_day(moment).cast("int"))


def utc_week_start(moment: Column | str) -> Column:
    """Return the Monday of the UTC week containing the timestamp."""
    return trunc(utc_date(moment), "week")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days from ``start`` to ``end``; can be negative."""
    return epoch_day(end) - epoch_day(start)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from ``start`` to ``end``; can be negative."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_HOUR


def sunday_week(day: Column) -> Column:
    """Return the week of the year, with weeks starting on Sunday; days before the first Sunday are week 0."""
    return floor((dayofyear(day) + 7 - dayofweek(day)) / 7)


def age_in_years(birth_date: Column, as_of: date) -> Column:
    """Return the age in completed years as of the given date."""
    is_before_birthday = (
        month(birth_date) * 100 + dayofmonth(birth_date) > as_of.month * 100 + as_of.day
    )
    return as_of.year - year(birth_date) - is_before_birthday.cast("long")

"""Timestamp arithmetic that is independent of the session and system time zones."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)
HOURS_PER_WEEK = WEEK // HOUR
MICROS_PER_SECOND = 1_000_000

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_DATE_PATTERN = r"\A\d{4}-\d\d?-\d\d?"
_MINUTES_PATTERN = rf"{_DATE_PATTERN}[T ]\d\d?:\d\d?"
_SECONDS_PATTERN = rf"{_MINUTES_PATTERN}:\d\d?(?:\.\d*)?"
# Accepted timestamp formats, most common first, each with the suffix that makes its zone explicit.
_SUFFIX_BY_PATTERN = {
    rf"{_SECONDS_PATTERN}\z": "Z",
    rf"{_SECONDS_PATTERN} ?[A-Z+-]": "",
    rf"{_DATE_PATTERN}\z": "T00:00:00Z",
    rf"{_MINUTES_PATTERN}\z": ":00Z",
}


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return F.timestamp_micros(F.lit(to_micros(aware_dt - _EPOCH)))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO date or datetime, defaulting to UTC. Any other input returns null.

    The patterns reject values that a plain cast would misinterpret: a short number as a year, or
    a time of day as a timestamp on the current date.
    """
    trimmed = F.trim(text)
    suffix_col = F.coalesce(
        *(
            F.when(trimmed.rlike(pattern), suffix)
            for pattern, suffix in _SUFFIX_BY_PATTERN.items()
        )
    )
    return F.concat(trimmed, suffix_col).try_cast("timestamp")


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp in UTC so that it round-trips through `parse_iso_timestamp`."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_ntz = F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)
    return F.translate(utc_ntz.cast("string"), " ", "T")


def time_bucket(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the index of the timestamp's fixed-width bucket, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / interval.total_seconds())


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's week in UTC."""
    return F.trunc(utc_date(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return F.trunc(utc_date(timestamp), "month")


def hour_of_week(timestamp: Column | str, time_zone: str = "UTC") -> Column:
    """Return the hour of the week in `time_zone`, from 0 (Monday 00:00) to 167 (Sunday 23:00)."""
    hours_before_thursday = 3 * 24
    hour = time_bucket(F.from_utc_timestamp(timestamp, time_zone), HOUR)
    return F.pmod(hour + hours_before_thursday, F.lit(HOURS_PER_WEEK)).cast("int")


def shift_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    """Shift a timestamp by an exact duration, regardless of daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)

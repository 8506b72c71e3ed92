"""UTC date and time arithmetic that is independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Epoch seconds for 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799

_LOCAL_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?"
_ZONE_PATTERN = r"(Z|[+-]\d\d:\d\d)"


def utc(moment: datetime) -> datetime:
    """Convert `moment` to UTC. Naive datetimes are assumed to be in UTC."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def midnight(day: date) -> datetime:
    """Return the start of `day` in UTC."""
    return datetime.combine(day, time.min, UTC)


def micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta(microseconds=1)


def from_micros(count: int) -> datetime:
    """Convert microseconds since the Unix epoch to a UTC datetime."""
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(microseconds=count)


def month_of(day: date) -> int:
    """Return a date's month as a YYYYMM integer."""
    return day.year * 100 + day.month


def instant(moment: datetime) -> Column:
    """Return `moment` as a timestamp literal."""
    return F.lit(utc(moment))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of size `width` that contains `timestamp`."""
    return floor_div(F.unix_micros(timestamp), micros(width))


def bucket_start(bucket: Column, width: timedelta) -> Column:
    """Return the start timestamp of a `time_bucket`."""
    return F.timestamp_micros(bucket * micros(width))


def hour_start(timestamp: Column | str) -> Column:
    """Truncate `timestamp` to the UTC hour."""
    return bucket_start(time_bucket(timestamp, HOUR), HOUR)


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return F.pmod(time_bucket(timestamp, HOUR), F.lit(24)).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date."""
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def local_date(timestamp: Column | str, offset_seconds: Column) -> Column:
    """Return the calendar date in a time zone `offset_seconds` ahead of UTC."""
    offset_micros = offset_seconds.cast("long") * 1_000_000
    return utc_date(F.timestamp_micros(F.unix_micros(timestamp) + offset_micros))


def month_key(day: Column | str) -> Column:
    """Return a date column's month as a YYYYMM integer."""
    return F.year(day) * 100 + F.month(day)


def add_years(timestamp: Column | str, years: int) -> Column:
    """Add calendar years, keeping the UTC time of day. Feb 29 becomes Feb 28 in non-leap years."""
    epoch_days = F.unix_date(F.add_months(utc_date(timestamp), 12 * years)).cast("long")
    time_of_day = F.pmod(F.unix_micros(timestamp), F.lit(micros(DAY)))
    return F.timestamp_micros(epoch_days * micros(DAY) + time_of_day)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def from_epoch(seconds: Column, min_seconds: int = 0) -> Column:
    """Convert epoch seconds to a timestamp, or null if before `min_seconds` or after year 9999."""
    return F.timestamp_seconds(
        F.when(seconds.between(min_seconds, MAX_EPOCH_SECONDS), seconds)
    )


def parse_time(text: Column) -> Column:
    """Parse an ISO timestamp, assuming UTC if it has no offset. Other input yields null.

    The format is validated first because a plain cast also accepts strings like '2026' or '10:30'.
    """
    zoned_text = F.when(
        text.rlike(rf"{_LOCAL_TIME_PATTERN}\z"), F.concat(text, F.lit("Z"))
    ).when(text.rlike(rf"{_LOCAL_TIME_PATTERN}{_ZONE_PATTERN}\z"), text)
    return zoned_text.try_cast("timestamp")

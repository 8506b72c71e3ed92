"""Row filters on observations.

Every time filter compares `timestamp` with a literal to allow Parquet predicate pushdown. On
tables partitioned by month, it also filters on `month` to allow partition pruning.
"""

from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import times
from skyledger.functions.times import DAY

DEFAULT_RANGE = timedelta(days=30)

_TICK = timedelta(microseconds=1)


def filter_by_city(observations: DataFrame, city: str) -> DataFrame:
    """Return readings whose city name matches exactly, in any country."""
    return observations.where(F.col("city") == city)


def between(
    observations: DataFrame, start: datetime, end: datetime | None = None
) -> DataFrame:
    """Return readings from `start` to `end` inclusive. Without `end`, future readings are kept."""
    has_month_column = "month" in observations.columns
    predicate = F.col("timestamp") >= times.instant(start)
    if has_month_column:
        predicate &= F.col("month") >= times.month_of(times.utc(start))
    if end is not None:
        predicate &= F.col("timestamp") <= times.instant(end)
        if has_month_column:
            predicate &= F.col("month") <= times.month_of(times.utc(end))
    return observations.where(predicate)


def filter_trailing_window(
    observations: DataFrame, as_of: datetime, lookback: timedelta
) -> DataFrame:
    """Return readings strictly after `as_of - lookback`, including future ones."""
    return between(observations, times.utc(as_of) - lookback + _TICK)


def start_of_yesterday(as_of: datetime) -> datetime:
    """Return UTC midnight at the start of the day before `as_of`."""
    return times.midnight(times.utc(as_of).date() - DAY)


def filter_since_yesterday(observations: DataFrame, as_of: datetime) -> DataFrame:
    """Return readings from the start of yesterday onwards, including future ones."""
    return between(observations, start_of_yesterday(as_of))


def filter_date_range(
    observations: DataFrame,
    as_of: datetime,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return readings from `start` to `end` inclusive; by default today and the prior 30 days."""
    today = times.utc(as_of).date()
    return _filter_whole_days(
        observations, start or today - DEFAULT_RANGE, end or today
    )


def filter_by_dates(observations: DataFrame, dates: Collection[date]) -> DataFrame:
    """Return readings on any of the given UTC dates."""
    if not dates:
        return observations.where(F.lit(False))
    in_range = _filter_whole_days(observations, min(dates), max(dates))
    return in_range.where(times.utc_date("timestamp").isin(*dates))


def is_retained(as_of: datetime, years: int = 2) -> Column:
    """Return whether a reading is less than `years` calendar years old.

    The years are added to the reading's timestamp rather than subtracted from `as_of`; the two
    give different results around 29 February.
    """
    return times.add_years("timestamp", years) > times.instant(as_of)


def apply_retention(
    observations: DataFrame, as_of: datetime, years: int = 2
) -> DataFrame:
    """Return readings that are still within the retention period."""
    return observations.where(is_retained(as_of, years))


def get_time_bounds(df: DataFrame, column: str) -> tuple[datetime, datetime]:
    """Return a column's min and max timestamps for use as literals; both are the epoch if empty."""
    bounds = df.agg(F.unix_micros(F.min(column)), F.unix_micros(F.max(column))).first()
    return times.from_micros(bounds[0] or 0), times.from_micros(bounds[1] or 0)


def _filter_whole_days(observations: DataFrame, start: date, end: date) -> DataFrame:
    return between(
        observations, times.midnight(start), times.midnight(end) + (DAY - _TICK)
    )

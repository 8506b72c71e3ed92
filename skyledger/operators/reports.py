"""Reports for the query service: current weather, history, statistics and the city list.

"Current" has three meanings here: within the last hour (`current_conditions`), since yesterday's
midnight (`staging.latest_per_city`) and latest regardless of age (`latest_reading`).
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import times, weather
from skyledger.operators import filters
from skyledger.operators.newest import get_latest_readings

FRESHNESS_WINDOW = timedelta(hours=1)
STATS_WINDOW = timedelta(days=30)

CONDITION_FIELDS = (
    "temperature",
    "feels_like",
    "humidity",
    "pressure",
    "wind_speed",
    "weather_description",
    "timestamp",
    "sunrise",
    "sunset",
)

# Maps reading column names to snapshot table column names.
SNAPSHOT_COLUMN_NAMES = {
    "temperature": "current_temp",
    "humidity": "current_humidity",
    "pressure": "current_pressure",
    "wind_speed": "current_wind_speed",
    "timestamp": "last_updated",
}


def latest_reading(observations: DataFrame, city: str | None = None) -> DataFrame:
    """Return the latest reading for each city, or only for `city`, regardless of age."""
    if city is not None:
        observations = filters.filter_by_city(observations, city)
    latest = get_latest_readings(observations, ["city"], CONDITION_FIELDS)
    return latest.withColumnRenamed("timestamp", "observation_time")


def current_conditions(observations: DataFrame, as_of: datetime) -> DataFrame:
    """Return the latest reading for each city that reported within the last hour."""
    return latest_reading(
        filters.filter_trailing_window(observations, as_of, FRESHNESS_WINDOW)
    )


def current_weather(
    observations: DataFrame, as_of: datetime, city: str | None = None
) -> DataFrame:
    """Return the latest reading for `city`, or all current conditions if it is None or empty."""
    return (
        latest_reading(observations, city)
        if city
        else current_conditions(observations, as_of)
    )


def current_snapshot(observations: DataFrame, as_of: datetime) -> DataFrame:
    """Return the four snapshot metrics for each city that reported within the last hour."""
    return as_snapshot(
        filters.filter_trailing_window(observations, as_of, FRESHNESS_WINDOW)
    )


def is_fresh_at_load() -> Column:
    """Return whether a reading was less than an hour old when it was ingested."""
    return F.col("timestamp") > F.col("ingested_at") - FRESHNESS_WINDOW


def snapshot_per_load(observations: DataFrame) -> DataFrame:
    """Build a separate snapshot from each load's readings, as of its ingestion time."""
    return as_snapshot(observations.where(is_fresh_at_load()), ["ingested_at", "city"])


def as_snapshot(observations: DataFrame, keys: Sequence[str] = ("city",)) -> DataFrame:
    """Return the latest reading per key, using the snapshot table's column names."""
    latest = get_latest_readings(observations, keys, list(SNAPSHOT_COLUMN_NAMES))
    return latest.withColumnsRenamed(SNAPSHOT_COLUMN_NAMES)


def history_by_day(observations: DataFrame) -> DataFrame:
    """Aggregate temperature and humidity per city and UTC date."""
    return observations.groupBy("city", times.utc_date("timestamp").alias("date")).agg(
        F.avg("temperature").alias("avg_temp"),
        F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"),
        F.avg("humidity").alias("avg_humidity"),
        weather.precipitation_placeholder(),
    )


def daily_history(
    observations: DataFrame,
    city: str,
    as_of: datetime,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return a city's daily aggregates from `start` to `end` in date order, omitting empty days."""
    readings = filters.filter_date_range(
        filters.filter_by_city(observations, city), as_of, start, end
    )
    return history_by_day(readings).drop("city").orderBy("date")


def partial_aggregates(rain_terms: Sequence[str] = ("rain",)) -> list[Column]:
    """Build partial aggregates over readings that can be merged into multi-day statistics."""
    return [
        F.count("*").alias("readings"),
        F.sum("temperature").alias("temp_sum"),
        F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"),
        F.count_if(
            weather.contains_any(F.col("weather_description"), rain_terms)
        ).alias("rainy"),
    ]


def compute_daily_partials(
    observations: DataFrame, rain_terms: Sequence[str] = ("rain",)
) -> DataFrame:
    """Compute `partial_aggregates` per city and UTC date."""
    day = times.utc_date("timestamp").alias("date")
    return observations.groupBy("city", day).agg(*partial_aggregates(rain_terms))


def temperature_extremes() -> tuple[Column, Column]:
    """Aggregate daily partials into the coldest and warmest readings, each with its `date`.

    Ties are broken by the earliest date. Both results can be re-aggregated with `min`.
    """
    coldest = F.struct(F.col("min_temp").alias("rank"), "date")
    warmest = F.struct((-F.col("max_temp")).alias("rank"), "date")
    return F.min(coldest), F.min(warmest)


def city_stats(
    observations: DataFrame,
    as_of: datetime,
    city: str | None = None,
    rain_terms: Sequence[str] = ("rain",),
) -> DataFrame:
    """Compute trailing 30-day statistics for each city with readings, or only for `city`.

    `rainy_days` keeps its name for backward compatibility but counts readings that mention one of
    `rain_terms`. `rainy_dates` is the number of days with such a reading.
    """
    if city is not None:
        observations = filters.filter_by_city(observations, city)
    daily_partials = compute_daily_partials(
        filters.filter_trailing_window(observations, as_of, STATS_WINDOW), rain_terms
    )
    coldest, warmest = temperature_extremes()
    return daily_partials.groupBy("city").agg(
        F.count("*").alias("days_analyzed"),
        weather.round2(F.sum("temp_sum") / F.sum("readings")).alias("avg_temperature"),
        F.min("min_temp").alias("min_temp"),
        F.max("max_temp").alias("max_temp"),
        coldest["date"].alias("coldest_day"),
        warmest["date"].alias("warmest_day"),
        F.sum("rainy").alias("rainy_days"),
        F.count_if(F.col("rainy") > 0).alias("rainy_dates"),
    )


def list_cities(observations: DataFrame) -> DataFrame:
    """Return the distinct observed cities in ascending code point order."""
    return observations.select("city").distinct().orderBy("city")

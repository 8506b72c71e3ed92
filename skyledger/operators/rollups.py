"""Hourly and daily aggregates of observations. Duplicate and implausible readings are included."""

from datetime import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import times, weather
from skyledger.operators.newest import get_latest_readings
from skyledger.schemas import ARCHIVED_DAY, DAILY_FACT, HOURLY_ROLLUP

HOUR_KEY = ("city", "date", "hour")
DAY_KEY = ("city", "date")

# Maps each daily mean column to its source measure.
_DAILY_MEANS = {
    "avg_temp": "temperature",
    "avg_humidity": "humidity",
    "avg_pressure": "pressure",
    "avg_wind_speed": "wind_speed",
}


def hourly_rollup(observations: DataFrame, as_of: datetime) -> DataFrame:
    """Compute means, distinct descriptions and the row count per city, UTC date and hour."""
    return observations.groupBy(
        "city",
        times.utc_date("timestamp").alias("date"),
        times.hour_of_day("timestamp").alias("hour"),
    ).agg(
        F.avg("temperature").alias("avg_temperature"),
        F.avg("humidity").alias("avg_humidity"),
        weather.precipitation_placeholder(),
        F.avg("wind_speed").alias("wind_speed_avg"),
        F.sort_array(F.collect_set("weather_description")).alias("weather_conditions"),
        F.count("*").alias("record_count"),
        times.instant(as_of).alias("created_at"),
    )


def merge_rollups(
    fragments: DataFrame, averages: Literal["weighted", "sum"] = "weighted"
) -> DataFrame:
    """Merge partial rollup rows that share a city, date and hour.

    Means are weighted by `record_count` and are null where it sums to 0. `averages="sum"` sums
    the means instead, matching stores that sum every numeric column; use it only to reconcile
    with such a store.
    """
    if averages not in ("weighted", "sum"):
        raise ValueError(f"averages must be 'weighted' or 'sum', not {averages!r}")

    # Explode descriptions so each key buffers a distinct set rather than one array per fragment.
    # Sum metrics only on each fragment's first row to avoid double counting.
    exploded = fragments.select(
        "*", F.posexplode_outer("weather_conditions").alias("nth", "seen")
    )

    def sum_fragments(value: Column) -> Column:
        return F.sum(F.when(F.coalesce("nth", F.lit(0)) == 0, value))

    def mean(name: str) -> Column:
        if averages == "sum":
            return sum_fragments(F.col(name))
        weight = F.col("record_count")
        valid_mean = F.when(weight > 0, F.col(name))
        weighted = F.try_divide(
            sum_fragments(valid_mean * weight), sum_fragments(weight)
        )
        # Pass identical means through unchanged so repeated merges cause no floating-point drift.
        return F.when(
            F.min(valid_mean) == F.max(valid_mean), F.min(valid_mean)
        ).otherwise(weighted)

    merged = exploded.groupBy(*HOUR_KEY).agg(
        *[
            mean(name).alias(name)
            for name in ("avg_temperature", "avg_humidity", "wind_speed_avg")
        ],
        *[
            sum_fragments(F.col(name)).alias(name)
            for name in ("total_precipitation", "record_count")
        ],
        F.sort_array(F.collect_set("seen")).alias("weather_conditions"),
        F.max("created_at").alias("created_at"),
    )
    return merged.select(*HOURLY_ROLLUP.names)


def daily_fact(observations: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Compute means, extremes, the dominant condition and categories per city and UTC date."""
    daily = _summarise_days(observations, time_col, max_wind_speed=F.col("wind_speed"))
    categories = {
        "temperature_category": weather.temperature_category(F.col("avg_temp")),
        "humidity_category": weather.humidity_category(F.col("avg_humidity")),
    }
    return daily.withColumns(categories).select(*DAILY_FACT.names)


def daily_archive(observations: DataFrame, as_of: datetime) -> DataFrame:
    """Build long-term archive rows. Sunrise and sunset come from each day's latest reading."""
    flags = {
        f"days_with_{term}": weather.contains_any(
            F.col("weather_description"), [term]
        ).cast("int")
        for term in ("rain", "snow", "storm")
    }
    daily = _summarise_days(observations, "timestamp", **flags)
    with_date = observations.withColumn("date", times.utc_date("timestamp"))
    latest = get_latest_readings(with_date, DAY_KEY, ["sunrise", "sunset"])
    latest = latest.toDF("its_city", "its_date", "sunrise_time", "sunset_time")
    daily = daily.join(latest, F.expr("city <=> its_city AND date <=> its_date"))
    return daily.withColumns(
        {
            "total_precipitation": weather.precipitation_placeholder(),
            "weather_conditions": F.col("dominant_condition"),
            "updated_at": times.instant(as_of),
        }
    ).select(*ARCHIVED_DAY.names)


def _summarise_days(
    observations: DataFrame, time_col: str, **max_exprs: Column
) -> DataFrame:
    """Compute the aggregates shared by both daily tables, plus the maximum of each of `max_exprs`.

    Pre-aggregating by description finds the mode (ties go to the lowest value) without buffering
    all of a city-day's descriptions in memory.
    """
    max_exprs["max_temp"] = F.col("temperature")
    partial_aggs = observations.groupBy(
        "city", times.utc_date(time_col).alias("date"), "weather_description"
    ).agg(
        F.count("*").alias("readings"),
        F.min("temperature").alias("min_temp"),
        *[F.sum(measure).alias(measure) for measure in _DAILY_MEANS.values()],
        *[F.max(value).alias(name) for name, value in max_exprs.items()],
    )
    row_count = F.sum("readings")
    most_frequent = F.min(F.struct(-F.col("readings"), "weather_description"))
    return partial_aggs.groupBy(*DAY_KEY).agg(
        row_count.alias("observations_count"),
        F.min("min_temp").alias("min_temp"),
        most_frequent["weather_description"].alias("dominant_condition"),
        *[
            (F.sum(measure) / row_count).alias(name)
            for name, measure in _DAILY_MEANS.items()
        ],
        *[F.max(name).alias(name) for name in max_exprs],
    )

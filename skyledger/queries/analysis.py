"""Named queries for weather analysis: time series, summaries, climate, geospatial and ML models."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import (
    climate,
    clusters,
    forecasts,
    neighbours,
    payloads,
    regression,
    series,
    spatial,
    summaries,
)
from skyledger.queries.parameters import AS_OF, FORECAST_CUTOFF, RAIN_CUTOFF
from skyledger.sources.inputs import read_archive, read_observations, read_responses


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each place's temperatures to hourly intervals and fill short gaps."""
    return series.hourly_gap_fill(read_observations(spark, data_dir))


def rolling_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 24-hour temperature stats and 3-hour pressure change per place and hour."""
    return series.rolling_day_stats(read_observations(spark, data_dir))


def rain_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive rainy readings into episodes, matching descriptions in either language."""
    return series.rain_episodes(read_observations(spark, data_dir))


def daily_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily rain and snow from the raw responses."""
    return payloads.daily_precipitation(read_responses(spark, data_dir))


def local_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise day and night temperatures by place and local date."""
    return summaries.local_day_summary(read_observations(spark, data_dir))


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly statistics per city, with country subtotals and an overall total."""
    return summaries.monthly_summary(read_observations(spark, data_dir))


def daily_city_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three warmest and three coldest cities per country and day."""
    return summaries.daily_city_ranking(read_observations(spark, data_dir))


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wind frequency and speed by place and direction."""
    return summaries.wind_rose(read_observations(spark, data_dir))


def approx_temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate temperature percentiles per country and month."""
    return summaries.temperature_percentiles(read_observations(spark, data_dir))


def approx_reporting_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of reporting cities per day and over a trailing 30-day window."""
    return summaries.reporting_cities(read_observations(spark, data_dir))


def approx_load_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and worst-case latency from measurement to load, per data source and day."""
    return summaries.load_delay(read_observations(spark, data_dir))


def climate_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute climate normals per city and calendar month."""
    return climate.climate_normals(read_archive(spark, data_dir))


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each observed day's temperature deviation from the climate normal."""
    observations = read_observations(spark, data_dir)
    return climate.temperature_anomalies(observations, read_archive(spark, data_dir))


def record_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days that broke a city's temperature record for their calendar month."""
    return climate.record_days(read_archive(spark, data_dir))


def temperature_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cold spells and heat waves lasting at least three days."""
    return climate.temperature_spells(read_archive(spark, data_dir))


def degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute heating and cooling degree days per city and month."""
    return climate.degree_days(read_archive(spark, data_dir))


def smoothed_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exponentially smoothed baseline of each city's daily temperature."""
    return climate.smoothed_temperature(read_archive(spark, data_dir))


def nearby_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each place's three nearest neighbours within 50 km, as fallbacks for missing data."""
    return spatial.nearby_places(read_observations(spark, data_dir))


def neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which a place's temperature is an outlier relative to its neighbours."""
    return neighbours.neighbour_check(read_observations(spark, data_dir))


def temperature_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute current temperatures on a 0.25-degree latitude/longitude grid."""
    return spatial.temperature_grid(read_observations(spark, data_dir), AS_OF)


def weather_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group places into regions using the connected components of the neighbour graph."""
    return spatial.weather_regions(read_observations(spark, data_dir))


def freezing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group freezing conditions across neighbouring places and consecutive days into events."""
    return spatial.freezing_events(read_observations(spark, data_dir))


def fill_from_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing current temperatures by propagating values outward from reporting places."""
    return spatial.fill_from_neighbours(read_observations(spark, data_dir), AS_OF)


def feels_like_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress feels-like temperature on temperature, humidity and wind for each country."""
    return regression.fit_feels_like_model(read_observations(spark, data_dir))


def seasonal_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each city's annual temperature seasonality and long-term trend."""
    return regression.fit_seasonal_trends(read_archive(spark, data_dir))


def forecast_daily_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest one-day-ahead forecasts of each city's mean temperature."""
    return forecasts.forecast_daily_temperature(
        read_archive(spark, data_dir), FORECAST_CUTOFF
    )


def predict_rain_next_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the predicted probability that a place reports rain in the next hour."""
    return forecasts.predict_rain_next_hour(
        read_observations(spark, data_dir), RAIN_CUTOFF
    )


def weather_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group places into five clusters with similar weather."""
    return clusters.cluster_places_by_weather(read_observations(spark, data_dir))

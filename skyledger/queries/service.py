"""Named queries that answer query service requests, individually or for the whole request log."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import reports, requests
from skyledger.queries.parameters import CITY, AS_OF
from skyledger.sources.inputs import read_input, read_observations


def current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's latest reading from the last hour."""
    return reports.current_conditions(read_observations(spark, data_dir), AS_OF)


def current_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four main measurements for each city that reported in the last hour."""
    return reports.current_snapshot(read_observations(spark, data_dir), AS_OF)


def snapshot_per_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current conditions snapshot produced by each load."""
    return reports.snapshot_per_load(read_observations(spark, data_dir))


def latest_reading(
    spark: SparkSession, data_dir: str, city: str | None = None
) -> DataFrame:
    """Return each city's latest reading, regardless of age."""
    return reports.latest_reading(read_observations(spark, data_dir), city)


def daily_history(
    spark: SparkSession,
    data_dir: str,
    city: str = CITY,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return one city's daily temperature and humidity, ordered by date."""
    return reports.daily_history(
        read_observations(spark, data_dir), city, AS_OF, start, end
    )


def city_stats(
    spark: SparkSession,
    data_dir: str,
    city: str | None = None,
    rain_terms: Sequence[str] = ("rain",),
) -> DataFrame:
    """Compute 30-day statistics per city."""
    return reports.city_stats(
        read_observations(spark, data_dir), AS_OF, city, rain_terms
    )


def list_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all observed cities in ascending order."""
    return reports.list_cities(read_observations(spark, data_dir))


def answer_current_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each logged single-city lookup with the reading available at request time."""
    return requests.answer_current(*_read_requests_and_observations(spark, data_dir))


def answer_history_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each logged history request for its city and date range."""
    return requests.answer_history(*_read_requests_and_observations(spark, data_dir))


def answer_stats_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each logged statistics request over the preceding 30 days."""
    return requests.answer_stats(*_read_requests_and_observations(spark, data_dir))


def _read_requests_and_observations(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "api_requests"), read_observations(
        spark, data_dir
    )

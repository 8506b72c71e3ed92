"""Check approximate aggregates against exact results, within their documented error bounds."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.operators import summaries
from tests.builders import make_observations_df, reading, collect_sorted_tuples

START_EPOCH_SECONDS = 1_767_225_600


@pytest.fixture(scope="module")
def readings(spark):
    """Generate enough synthetic rows per group to force sketch compression."""
    event_seconds = START_EPOCH_SECONDS + F.floor(F.sqrt("id") / 10) * 2 * 86_400
    return spark.range(300_000, numPartitions=8).select(
        F.concat(F.lit("City "), F.pmod(F.hash("id"), 60_000)).alias("city"),
        F.lit("XA").alias("country"),
        F.lit("feed").alias("data_source"),
        (F.randn(1) * 10).alias("temperature"),
        F.timestamp_seconds(event_seconds).alias("timestamp"),
        F.timestamp_seconds(event_seconds + F.exp(F.randn(2) * 2) - 0.5).alias(
            "ingested_at"
        ),
    )


@pytest.fixture(scope="module")
def exact(readings):
    return readings.toArrow().to_pandas()


def assert_quantile(estimate, quantile, rank_error, population):
    assert estimate in population
    assert np.mean(population < estimate) <= quantile + rank_error
    assert np.mean(population <= estimate) >= quantile - rank_error


def test_temperature_percentiles(readings, exact):
    groups = exact.groupby(exact.timestamp.dt.strftime("%Y%m").astype(int)).temperature
    rows = summaries.temperature_percentiles(readings).collect()
    assert {row.month: row.readings for row in rows} == groups.size().to_dict()
    for row in rows:
        for estimate, quantile in [(row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)]:
            assert_quantile(
                estimate, quantile, 0.01, groups.get_group(row.month).to_numpy()
            )


def test_load_delay(readings, exact):
    delays = (exact.ingested_at - exact.timestamp) // timedelta(microseconds=1) / 1e6
    groups = delays.groupby(exact.ingested_at.dt.date)
    rows = summaries.load_delay(readings).collect()
    assert {row.load_date: row.readings for row in rows} == groups.size().to_dict()
    for row in rows:
        population = groups.get_group(row.load_date).to_numpy()
        assert row.max_delay == population.max()
        assert_quantile(row.p50_delay, 0.5, 0.002, population)
        assert_quantile(row.p99_delay, 0.99, 0.002, population)


def test_reporting_cities(readings, exact):
    dates = exact.timestamp.dt.date
    rows = summaries.reporting_cities(readings).collect()
    assert {row.date: row.readings for row in rows} == dates.value_counts().to_dict()
    for row in rows:
        for estimate, lookback_days in [(row.cities, 0), (row.cities_30d, 29)]:
            exact_count = exact.city[
                dates.between(row.date - timedelta(lookback_days), row.date)
            ].nunique()
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_reporting_cities_counts_empty_city_name(spark):
    counts_df = summaries.reporting_cities(make_observations_df(spark, reading("")))
    assert collect_sorted_tuples(counts_df, "readings", "cities", "cities_30d") == [
        (1, 1, 1)
    ]

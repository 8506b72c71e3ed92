"""Regression fits match NumPy, and trained models meet their accuracy targets on held-out rows."""

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.operators import climate, clusters, faults, forecasts, regression, skew
from skyledger.operators.newest import distinct_days
from skyledger.queries import analysis, checks
from skyledger.queries.parameters import FORECAST_CUTOFF, RAIN_CUTOFF
from skyledger.sources.inputs import read_input, read_observations
from tests import awkward
from tests.builders import (
    make_archive_row,
    at,
    parse_date,
    make_input_df,
    make_observations_df,
    reading,
    collect_sorted_tuples,
    values,
)
from tests.compare import assert_matches_sql, assert_same_rows, connect


@pytest.fixture(scope="module")
def stored(spark, sample_dir):
    return read_observations(spark, sample_dir)


@pytest.fixture(scope="module")
def archive(spark, sample_dir):
    return read_input(spark, sample_dir, "weather_history")


def fit_with_numpy(target, *features):
    design_matrix = np.column_stack([np.ones(len(target)), *features])
    coefficients = np.linalg.lstsq(design_matrix, target)[0]
    rmse = np.sqrt(np.mean((target - design_matrix @ coefficients) ** 2))
    return len(target), *map(float, coefficients), float(rmse)


def test_feels_like_model_matches_numpy(spark, sample_dir, stored):
    valid_pdf = (
        stored.toArrow()
        .to_pandas()
        .query("-50 <= temperature <= 50 and humidity <= 100")
    )
    expected = [
        (
            country,
            *fit_with_numpy(
                group.feels_like, group.temperature, group.humidity, group.wind_speed
            ),
        )
        for country, group in valid_pdf.groupby("country")
        if len(group) >= 30
    ]
    assert_same_rows(
        collect_sorted_tuples(analysis.feels_like_model(spark, sample_dir)), expected
    )


def test_rank_deficient_fit_returns_nulls(spark):
    rng, rows = random.Random(7), []
    for i in range(60):
        temp = rng.randrange(-80, 80) / 4
        humidity = rng.randrange(101)
        wind = rng.uniform(0, 9)
        base = reading(
            temperature=temp,
            humidity=humidity,
            wind_speed=wind,
            feels_like=1 + temp - 0.5 * wind,
        )
        rows += [
            base | {"country": "exact"},
            base | {"country": "constant", "wind_speed": 0.1},
            base | {"country": "zero", "temperature": 0.0},
            base | {"country": "collinear", "wind_speed": 0.3 * temp + 0.1 * humidity},
            base | {"country": "thin", "humidity": humidity if i < 29 else 101},
        ]
    fits = collect_sorted_tuples(
        regression.fit_feels_like_model(
            make_observations_df(spark, *rows).repartition(7)
        )
    )
    countries = ("collinear", "constant", "exact", "zero")
    assert [fit[:2] for fit in fits] == [(country, 60) for country in countries]
    assert fits.pop(2)[2:] == pytest.approx((1, 1, 0, -0.5, 0), abs=1e-6)
    assert [fit[2:] for fit in fits] == [(None,) * 5] * 3


def test_seasonal_trends_match_numpy(spark, sample_dir, archive):
    expected = []
    for city, city_pdf in distinct_days(archive).toArrow().to_pandas().groupby("city"):
        years = np.array(
            [(day - parse_date("2022-01-01")).days / 365.25 for day in city_pdf.date]
        )
        seasonal_terms = np.cos(2 * np.pi * years), np.sin(2 * np.pi * years)
        if len(city_pdf) >= 300:
            expected.append(
                (city, *fit_with_numpy(city_pdf.avg_temp, years, *seasonal_terms))
            )
    assert_same_rows(
        collect_sorted_tuples(analysis.seasonal_trends(spark, sample_dir)), expected
    )


@pytest.mark.parametrize("weight", [0.1, 0.999])
def test_exponential_smoothing_matches_recurrence_over_decades(spark, weight):
    rng = random.Random(8)
    rows = []
    expected = []
    level = None
    for i in range(9000):
        day = parse_date("1970-01-01") + timedelta(2 * i)
        avg_temp = rng.uniform(-30, 30)
        level = avg_temp if level is None else weight * avg_temp + (1 - weight) * level
        rows += [
            make_archive_row("Varied", day, avg_temp=avg_temp),
            make_archive_row("Constant", day, avg_temp=0.7),
        ]
        expected.append(("Varied", day, avg_temp, level))
    smoothed = collect_sorted_tuples(
        climate.smoothed_temperature(
            make_input_df(spark, "weather_history", rows), weight
        )
    )
    assert {row[3] for row in smoothed[:9000]} == {0.7}
    assert_same_rows(smoothed[9000:], expected)


def test_temperature_forecast_beats_persistence_baseline(spark, sample_dir, archive):
    avg_temps = {
        (city, day): temp
        for city, day, temp in collect_sorted_tuples(
            distinct_days(archive), "city", "date", "avg_temp"
        )
    }
    rows = collect_sorted_tuples(analysis.forecast_daily_temperature(spark, sample_dir))
    assert [row[:4] for row in rows] == [
        (city, day, avg_temp, avg_temps[city, day - timedelta(1)])
        for (city, day), avg_temp in avg_temps.items()
        if day >= FORECAST_CUTOFF and (city, day - timedelta(1)) in avg_temps
    ]
    actual, previous, predicted = np.array([row[2:] for row in rows]).T
    assert np.abs(predicted - actual).mean() <= 0.9 * np.abs(previous - actual).mean()


def test_temperature_forecast_has_no_data_leakage(archive):
    def collect_cutoff_forecasts(history_df):
        result_df = forecasts.forecast_daily_temperature(history_df, FORECAST_CUTOFF)
        return collect_sorted_tuples(
            result_df.where(F.col("date") == FORECAST_CUTOFF), "city", "predicted_temp"
        )

    temp_offset = F.when(F.col("date") >= FORECAST_CUTOFF, 25).otherwise(0)
    perturbed_forecasts = collect_cutoff_forecasts(
        archive.withColumn("avg_temp", F.col("avg_temp") + temp_offset)
    )
    assert perturbed_forecasts
    assert_same_rows(perturbed_forecasts, collect_cutoff_forecasts(archive))


def test_rain_model_beats_persistence_baseline(spark, sample_dir):
    hourly_sql = """
        SELECT city, country, date_trunc('hour', timestamp) AS hour_start,
            bool_or(regexp_matches(lower(weather_description), '(^| )(rain|дожд)')) AS rained
        FROM raw_weather
        GROUP BY 1, 2, 3
        WINDOW place AS (PARTITION BY city, country ORDER BY hour_start)
        QUALIFY hour_start >= '2026-02-21'
            AND lag(hour_start) OVER place = hour_start - INTERVAL 1 HOUR
    """
    result_df = analysis.predict_rain_next_hour(spark, sample_dir)
    row_count = assert_matches_sql(
        result_df.drop("probability"), hourly_sql, sample_dir
    )
    baseline_errors = len(
        connect(sample_dir).sql(f"{hourly_sql} AND rained <> lag(rained) OVER place")
    )
    rained, probability = np.array(
        collect_sorted_tuples(result_df, "rained", "probability"), dtype=float
    ).T
    assert 0 <= probability.min() and probability.max() <= 1
    assert np.mean((probability - rained) ** 2) < 0.8 * baseline_errors / row_count


def test_rain_forecast_has_no_data_leakage(stored):
    def collect_cutoff_forecasts(readings_df):
        result_df = forecasts.predict_rain_next_hour(readings_df, RAIN_CUTOFF)
        return collect_sorted_tuples(
            result_df.where(F.col("hour_start") == RAIN_CUTOFF).drop("rained")
        )

    in_test_period = F.col("timestamp") >= RAIN_CUTOFF
    rain_overrides = {
        "weather_description": F.lit("rain"),
        "clouds": F.lit(100),
        "humidity": F.lit(100),
    }
    perturbed_forecasts = collect_cutoff_forecasts(
        stored.where(~in_test_period).union(
            stored.where(in_test_period).withColumns(rain_overrides)
        )
    )
    assert perturbed_forecasts
    assert_same_rows(perturbed_forecasts, collect_cutoff_forecasts(stored))


def test_forecasts_fall_back_without_training_data(spark):
    history_rows = [
        make_archive_row("New", "2023-08-01", avg_temp=3.0),
        make_archive_row("New", "2023-08-02"),
    ]
    result_df = forecasts.forecast_daily_temperature(
        make_input_df(spark, "weather_history", history_rows), FORECAST_CUTOFF
    )
    assert values(result_df, "predicted_temp") == [3.0]

    rainy_rows = [
        reading("New", f"2026-02-22 0{hour}:10", weather_description="Rain")
        for hour in (1, 2)
    ]
    result_df = forecasts.predict_rain_next_hour(
        make_observations_df(spark, *rainy_rows), RAIN_CUTOFF
    )
    assert values(result_df, "probability") == pytest.approx([0.9])


def test_clusters_are_compact_and_assign_places_to_nearest_centroid(spark, sample_dir):
    averages_sql = """
        SELECT city, country, avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity,
            avg(wind_speed) AS avg_wind_speed
        FROM raw_weather
        WHERE temperature BETWEEN -50 AND 50 AND humidity BETWEEN 0 AND 100
        GROUP BY 1, 2
    """
    result_df = analysis.weather_clusters(spark, sample_dir)
    assert_matches_sql(result_df.drop("cluster"), averages_sql, sample_dir)
    data = np.array([row[2:] for row in collect_sorted_tuples(result_df)])
    scaled_features = (data[:, :3] - data[:, :3].mean(axis=0)) / data[:, :3].std(axis=0)
    labels = data[:, 3].astype(int)
    assert set(labels) == set(range(5))
    centroids = np.array(
        [scaled_features[labels == label].mean(axis=0) for label in range(5)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.95
    assert ((scaled_features - centroids[labels]) ** 2).sum() <= 0.6 * (
        scaled_features**2
    ).sum()


@pytest.mark.parametrize("distinct", [1, 3, 5, 6])
def test_cluster_count_is_capped_by_distinct_feature_vectors(spark, distinct):
    rows = [
        reading(f"P{n}", temperature=float(min(n, distinct - 1))) for n in range(40)
    ]
    assignments = set(
        collect_sorted_tuples(
            clusters.cluster_places_by_weather(make_observations_df(spark, *rows)).drop(
                "city"
            )
        )
    )
    assert len(assignments) == distinct
    assert {row[-1] for row in assignments} == set(range(min(distinct, 5)))


@pytest.mark.parametrize(
    "measure, error", [("temperature", 12), ("pressure", -70), ("wind_speed", 20)]
)
def test_detects_and_attributes_faults_injected_into_holdout_set(
    stored, measure, error
):
    is_holdout = F.pmod(F.hash("city", "timestamp"), 10) == 0
    models = faults.fit_fault_models(stored.where(~is_holdout))
    is_valid = F.expr("abs(temperature) < 50 AND humidity <= 100 AND pressure > 0")
    valid_df = stored.where(is_holdout & is_valid)
    faulty_df = valid_df.withColumn(measure, F.col(measure) + error)

    false_positive_flags = values(
        faults.compute_fault_scores(valid_df, models), "likely_fault"
    )
    scores_pdf = faults.compute_fault_scores(faulty_df, models).toArrow().to_pandas()
    attributed_pdf = scores_pdf[scores_pdf.suspect_measure == measure]
    assert np.mean(false_positive_flags) < 0.01
    assert scores_pdf.likely_fault.mean() > 0.95
    assert len(attributed_pdf) > 0.8 * len(scores_pdf)
    assert (
        attributed_pdf[measure] - attributed_pdf.expected_value
    ).median() == pytest.approx(error, rel=0.1)


def test_every_reading_gets_a_fault_score(spark, sample_dir, stored):
    scores_pdf = checks.sensor_fault_scores(spark, sample_dir).toArrow().to_pandas()
    assert (
        len(scores_pdf) == stored.count() and np.isfinite(scores_pdf.fault_score).all()
    )
    assert scores_pdf.query("temperature > 200 or pressure == 0").likely_fault.all()
    invalid_humidity_pdf = scores_pdf.query(
        "humidity > 100 and temperature < 200 and pressure > 0"
    )
    assert invalid_humidity_pdf.likely_fault.all() and set(
        invalid_humidity_pdf.suspect_measure
    ) == {"humidity"}

    degenerate_rows = [reading("Kelvin", temperature=283.25), *[reading("Stuck")] * 50]
    single_reading = reading("Once", at("2024-01-01"))
    scores_df = faults.compute_fault_scores(
        make_observations_df(spark, *degenerate_rows, single_reading)
    )
    assert set(collect_sorted_tuples(scores_df, "city", "likely_fault")) == {
        ("Kelvin", True),
        ("Once", False),
        ("Stuck", False),
    }


def test_fault_scores_are_unchanged_when_models_are_too_large_to_broadcast(
    spark, monkeypatch
):
    observations_df = make_observations_df(
        spark, *awkward.generate_tables(seed=6)["raw_weather"]
    )
    expected = collect_sorted_tuples(faults.compute_fault_scores(observations_df))
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    assert_same_rows(
        collect_sorted_tuples(faults.compute_fault_scores(observations_df)), expected
    )

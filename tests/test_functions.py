from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from skyledger.functions import geo, times, weather
from tests.builders import at, parse_date


def evaluate_column_function(spark, function, data_type, inputs):
    df = spark.createDataFrame(list(enumerate(inputs)), f"id int, x {data_type}")
    return [
        row.y
        for row in sorted(df.select("id", function(F.col("x")).alias("y")).collect())
    ]


def assert_function_cases(spark, function, data_type, cases):
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, data_type, cases)))
        == cases
    )


def test_parses_timestamp_strings(spark):
    cases = {
        "2026-01-05T10:00:00": at("2026-01-05 10:00"),
        "2026-01-05 10:00:00.5": at("2026-01-05 10:00:00.500"),
        "2026-01-05T10:00:00.000001Z": at("2026-01-05 10:00:00.000001"),
        "2026-01-05T01:00:00+03:00": at("2026-01-04 22:00"),
        "2024-02-29T23:30:00-00:30": at("2024-03-01 00:00"),
    }
    invalid = [
        "2026-02-29T10:00:00",
        "2026-01-05T10:00:60",
        "0000-01-05T10:00:00",
        "2026-01-05T10:00",
        "2026-01-05T10:00:00+0300",
        "2026-01-05T10:00:00 UTC",
        " 2026-01-05T10:00:00",
        "2026",
        "now",
        None,
    ]
    assert_function_cases(
        spark, times.parse_time, "string", cases | dict.fromkeys(invalid)
    )


def test_out_of_range_epoch_seconds_return_null(spark):
    cases = {
        0: 0,
        times.MAX_EPOCH_SECONDS: times.MAX_EPOCH_SECONDS,
        -1: None,
        times.MAX_EPOCH_SECONDS + 1: None,
    }
    assert_function_cases(
        spark,
        lambda x: F.unix_seconds(times.from_epoch(x)),
        "long",
        cases | {2**63 - 1: None},
    )


def test_dates_and_hours_use_utc_and_floor_pre_epoch_timestamps(spark):
    def extract_time_parts(timestamp):
        return F.struct(
            times.utc_date(timestamp),
            times.hour_of_day(timestamp),
            times.hour_start(timestamp),
        )

    cases = {
        at("2026-03-01 00:00"): (parse_date("2026-03-01"), 0, at("2026-03-01 00:00")),
        at("2026-02-28 23:59:59.999999"): (
            parse_date("2026-02-28"),
            23,
            at("2026-02-28 23:00"),
        ),
        at("1969-12-31 23:30"): (parse_date("1969-12-31"), 23, at("1969-12-31 23:00")),
    }
    assert_function_cases(spark, extract_time_parts, "timestamp", cases)


def test_add_years_preserves_time_of_day(spark):
    cases = {
        at("2024-02-29 06:00"): at("2026-02-28 06:00"),
        at("2022-02-28 18:00:00.5"): at("2024-02-28 18:00:00.5"),
    }
    assert_function_cases(spark, lambda x: times.add_years(x, 2), "timestamp", cases)


def test_naive_datetime_is_treated_as_utc():
    aware_datetime = datetime(2026, 1, 1, 3, tzinfo=timezone(timedelta(hours=3)))
    assert times.utc(at("2026-01-01")) == times.utc(aware_datetime)


def test_category_lower_bounds_are_inclusive(spark):
    temperature_cases = {
        -0.25: "freezing",
        0.0: "cold",
        10.0: "cool",
        29.75: "warm",
        30.0: "hot",
        None: None,
    }
    assert_function_cases(
        spark, weather.temp_category, "double", temperature_cases | {float("nan"): None}
    )
    assert_function_cases(
        spark, weather.temperature_category, "double", {-1.0: "Freezing", 20.0: "Warm"}
    )
    humidity_cases = {29.9: "Dry", 30.0: "Comfortable", 60.0: "Humid"}
    assert_function_cases(spark, weather.humidity_category, "double", humidity_cases)


def test_round2_matches_python_round(spark):
    numbers = [n / 1000 for n in range(-5000, 5001, 5)] + [1234567.125, 1e15]
    assert evaluate_column_function(spark, weather.round2, "double", numbers) == [
        round(n, 2) for n in numbers
    ]


def test_contains_any_matches_substrings_and_describes_rain_matches_words(spark):
    cases = {
        "light rain": (True, True),
        "Rain": (False, True),
        "snow grains": (True, False),
        "Местами Дождь": (False, True),
        "no\train": (True, False),
    }
    assert_function_cases(
        spark,
        lambda x: F.struct(weather.contains_any(x), weather.describes_rain(x)),
        "string",
        cases,
    )


def test_compass_sectors(spark):
    cases = {
        0: "unknown",
        22: "N",
        23: "NE",
        180: "S",
        337: "NW",
        338: "N",
        361: "unknown",
    }
    assert_function_cases(spark, weather.compass_sector, "int", cases)


def test_distance_across_antimeridian_and_pole(spark):
    def compute_distance(coords):
        return geo.great_circle_km(
            geo.point(coords[0], coords[1]), geo.point(coords[2], coords[3])
        )

    pairs = [
        [0.0, 179.5, 0.0, -179.5],
        [89.5, 0.0, 89.5, 180.0],
        [10.0, 20.0, 10.0, 20.0],
    ]
    assert evaluate_column_function(
        spark, compute_distance, "array<double>", pairs
    ) == pytest.approx([111.19493] * 2 + [0])

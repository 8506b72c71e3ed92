import json
from datetime import timedelta

from tests.builders import at, make_response_body, parse_date, reading, response


def timestamp_at_hour(hour_offset: float):
    return at("2024-03-10") + timedelta(hours=hour_offset)


def test_interval_of_exactly_two_hours_is_not_a_gap(expect):
    readings = [reading(when=timestamp_at_hour(n)) for n in (0, 2, 2, 4.25, 30.5)]
    readings.append(reading(when=timestamp_at_hour(3), country="XB"))
    expected = [
        (timestamp_at_hour(2), timestamp_at_hour(4.25), 1),
        (timestamp_at_hour(4.25), timestamp_at_hour(30.5), 25),
    ]
    expect(
        "observation_gaps",
        expected,
        "gap_start gap_end missing_hours",
        raw_weather=readings,
    )


def test_stuck_sensor_run_requires_six_distinct_readings(expect):
    readings = [
        *[reading("Alder", timestamp_at_hour(n)) for n in (0, 1, 2, 3, 4, 90)],
        reading("Alder", timestamp_at_hour(91), pressure=1011),
        *[reading("Birch", timestamp_at_hour(n)) for n in (0, 1, 2, 3, 4, 4)],
        *[reading("Cedar", timestamp_at_hour(n)) for n in range(7)],
        reading(
            "Cedar", timestamp_at_hour(3), humidity=1, ingested_at=timestamp_at_hour(50)
        ),
    ]
    expect(
        "stuck_sensor_runs",
        [("Alder", "XA", timestamp_at_hour(0), timestamp_at_hour(90), 6, 10.0)],
        raw_weather=readings,
    )


def test_outlier_must_exceed_five_mads_with_mad_floor_of_two(expect):
    temperatures_by_city = {
        "Alder": [0, 0, 0, 0, 0, 0, 10, -10.25],
        "Birch": [-4, -4, -2, 0, 2, 6, 26, 26.25],
        "Cedar": [0, 0, 0, 0, 0, 0, 99],
    }
    readings = [
        reading(city, timestamp_at_hour(n), temperature=value)
        for city, temperatures in temperatures_by_city.items()
        for n, value in enumerate(temperatures)
    ]
    expected = [("Alder", -10.25, 0.0, 0.0), ("Birch", 26.25, 1.0, 5.0)]
    columns = "city temperature median_temp mad"
    expect(
        "temperature_outliers", expected, columns, raw_weather=readings + readings[-3:]
    )


def test_gap_fill_interpolates_at_most_six_missing_hours(expect):
    observations = [(0, -1), (0.5, 1), (3, 50.25), (7, 14), (15, 50)]
    readings = [
        reading(when=timestamp_at_hour(n), temperature=value)
        for n, value in observations
    ]
    expected = [
        *[(timestamp_at_hour(n), 2.0 * n, 0 < n < 7) for n in range(8)],
        (timestamp_at_hour(15), 50.0, False),
    ]
    expect(
        "hourly_gap_fill",
        expected,
        "hour_start temperature filled",
        raw_weather=readings,
    )


def test_rolling_window_spans_24_clock_hours(expect):
    observations = [
        (0, 0, 1000),
        (0.5, 0, 0),
        (3, 6, 1004),
        (23.99, 2, 990),
        (24, 1, 990),
    ]
    readings = [
        reading(when=timestamp_at_hour(n), temperature=t, pressure=p)
        for n, t, p in observations
    ]
    expected = [
        (timestamp_at_hour(0), 2, 0.0, 0.0, None),
        (timestamp_at_hour(3), 3, 2.0, 0.0, 4.0),
        (timestamp_at_hour(23), 4, 2.0, 0.0, None),
        (timestamp_at_hour(24), 3, 3.0, 1.0, None),
    ]
    columns = "hour_start readings avg_temp min_temp pressure_change"
    expect("rolling_day_stats", expected, columns, raw_weather=readings)


def test_rain_episode_ends_at_dry_reading_or_gap_over_two_hours(expect):
    observations = [
        (0, "Rain"),
        (2, "небольшой ДОЖДЬ"),
        (4.25, "rainy"),
        (5, "snow grains"),
        (6, "rain"),
    ]
    readings = [
        reading(when=timestamp_at_hour(n), weather_description=text, wind_speed=n)
        for n, text in observations
    ]
    expected = [
        ("Alder", "XA", timestamp_at_hour(0), timestamp_at_hour(2), 2, 2.0),
        ("Alder", "XA", timestamp_at_hour(4.25), timestamp_at_hour(4.25), 1, 4.25),
        ("Alder", "XA", timestamp_at_hour(6), timestamp_at_hour(6), 1, 6.0),
    ]
    expect("rain_episodes", expected, raw_weather=readings * 2)


def test_daily_precipitation_uses_latest_reading_per_hour(expect):
    precipitation = [
        (1, {"rain": {"1h": 9}}),
        (1.5, {"rain": {"1h": 8}}),
        (1.5, {"rain": {"1h": 1.5}, "snow": {"1h": "some"}}),
        (2, {"snow": {"1h": 2}}),
        (24, {}),
    ]
    responses = [
        response(
            n,
            timestamp_at_hour(30),
            payload=json.dumps(
                make_response_body(reading(when=timestamp_at_hour(hour)), **amounts)
            ),
        )
        for n, (hour, amounts) in enumerate(precipitation)
    ]
    expected = [
        ("Alder", "XA", parse_date("2024-03-10"), 2, 1.5, 2.0, 3.5),
        ("Alder", "XA", parse_date("2024-03-11"), 1, 0.0, 0.0, 0.0),
    ]
    expect("daily_precipitation", expected, provider_responses=responses)


def test_local_day_applies_three_hour_utc_offset_and_counts_sunrise_as_night(expect):
    readings = [
        reading(when=timestamp_at_hour(n), temperature=n) for n in (6, 12, 18, 21)
    ]
    expected = [
        ("Alder", "XA", parse_date("2024-03-10"), 3, 6.0, 18.0, 12.0, 12.0),
        ("Alder", "XA", parse_date("2024-03-11"), 1, 21.0, 21.0, None, 21.0),
    ]
    expect("local_day_summary", expected, raw_weather=readings)


def test_monthly_subtotals_are_means_over_readings(expect):
    readings = [
        *[reading("Alder", timestamp_at_hour(0), temperature=0.0)] * 2,
        reading("Birch", timestamp_at_hour(24), temperature=3.0),
        reading("Alder", timestamp_at_hour(1), temperature=5.0, country="XB"),
    ]
    expected = [
        ("city", "XA", "Alder", 2, 1, 1, 0.0),
        ("city", "XA", "Birch", 1, 1, 1, 3.0),
        ("city", "XB", "Alder", 1, 1, 1, 5.0),
        ("country", "XA", None, 3, 2, 2, 1.0),
        ("country", "XB", None, 1, 1, 1, 5.0),
        ("all", None, None, 4, 3, 2, 2.0),
    ]
    columns = "level country city readings places days_observed avg_temp"
    expect("monthly_summary", expected, columns, raw_weather=readings)


def test_warmest_and_coldest_rankings_break_ties_by_name_ascending(expect):
    mean_by_city = {"b": 5.0, "C": 5.0, "d": 1.0, "e": 50.0, "f": 50.25}
    readings = [
        reading(city, temperature=value) for city, value in mean_by_city.items()
    ]
    rankings = {"warmest": "eCb", "coldest": "dCb"}
    expected = [
        (side, rank, city)
        for side in rankings
        for rank, city in enumerate(rankings[side], start=1)
    ]
    expect("daily_city_ranking", expected, "side position city", raw_weather=readings)


def test_wind_rose_at_sector_boundaries(expect):
    bearings = [0, 361, 338, 360, 1, 22, 23, 337]
    readings = [
        reading(wind_direction=bearing, wind_speed=n)
        for n, bearing in enumerate(bearings)
    ]
    sectors = [
        ("unknown", 2, 0.25, 0.5, 1.0),
        ("N", 4, 0.5, 3.5, 5.0),
        ("NE", 1, 0.125, 6.0, 6.0),
        ("NW", 1, 0.125, 7.0, 7.0),
    ]
    expect(
        "wind_rose",
        [("Alder", "XA", *sector) for sector in sectors],
        raw_weather=readings,
    )

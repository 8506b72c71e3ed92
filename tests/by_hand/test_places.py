"""Spatial tests using locations on the equator, where 50 km is just under 0.45 degrees."""

import math

from tests.builders import at, parse_date, reading

KM_PER_DEGREE = 6371 * math.pi / 180
NOW = "2026-02-28 12:00"
CHAIN_LONGITUDES = {"a": 179.8, "b": -179.8, "c": -179.4, "d": -179.0, "far": -178.55}


def make_equator_reading(
    city: str, longitude: float, observed_at: str = NOW, temperature: float = 10.0
) -> dict:
    return reading(
        city, observed_at, latitude=0.0, longitude=longitude, temperature=temperature
    )


def test_nearby_places_returns_three_nearest_with_ties_broken_by_name(expect):
    readings = [make_equator_reading(city, 0.0) for city in "abcd"] + [
        make_equator_reading("e", 0.4),
        make_equator_reading("far", 0.85),
    ]
    neighbours_by_city = {"a": "bcd", "b": "acd", "c": "abd", "d": "abc", "e": "abc"}
    expected = [
        (city, rank, neighbour, 0.4 * KM_PER_DEGREE * (city == "e"))
        for city, neighbours in neighbours_by_city.items()
        for rank, neighbour in enumerate(neighbours, start=1)
    ]
    expect(
        "nearby_places",
        expected,
        "city position neighbour_city distance_km",
        raw_weather=readings,
    )


def test_regions_connect_transitively_across_antimeridian(expect):
    readings = [
        make_equator_reading(city, longitude)
        for city, longitude in CHAIN_LONGITUDES.items()
    ]
    expected = [*[(city, "a", 4) for city in "abcd"], ("far", "far", 1)]
    expect(
        "weather_regions",
        expected,
        "city region_city region_size",
        raw_weather=readings,
    )


def test_neighbour_fill_propagates_one_hop_per_round(expect):
    readings = [
        make_equator_reading(city, longitude, "2026-02-28 11:30")
        for city, longitude in CHAIN_LONGITUDES.items()
    ]
    readings += [
        make_equator_reading("a", 179.8, temperature=t) for t in (0.0, 2.0, 99.0)
    ]
    readings.append(make_equator_reading("a2", 179.9, temperature=4.0))
    expected = [
        ("a", 1.0, 0),
        ("a2", 4.0, 0),
        ("b", 2.5, 1),
        ("c", 2.5, 2),
        ("d", 2.5, 3),
    ]
    expected.append(("far", None, None))
    expect(
        "fill_from_neighbours",
        expected,
        "city temperature fill_round",
        raw_weather=readings,
    )


def test_spatial_outlier_requires_two_neighbours_and_deviation_over_eight_degrees(
    expect,
):
    temperatures_by_hour = {"10:00": [0, 2, 9], "11:00": [0, 2, 9.25], "12:00": [0, 40]}
    readings = [
        make_equator_reading(city, n / 10, f"2026-02-28 {hour}", temperature)
        for hour, temperatures in temperatures_by_hour.items()
        for n, (city, temperature) in enumerate(zip("abc", temperatures))
    ]
    expected = [("c", "XA", at("2026-02-28 11:00"), 9.25, 1.0, 2)]
    expect("neighbour_check", expected, raw_weather=readings)


def test_freezing_events_link_neighbours_only_on_same_day(expect):
    observations = [("b", 1, -1), ("b", 2, -2), ("a", 2, -5), ("a", 3, 0), ("c", 3, -3)]
    readings = [
        make_equator_reading(city, CHAIN_LONGITUDES[city], f"2024-01-0{day}", t)
        for city, day, t in observations
    ]
    expected = [
        (parse_date("2024-01-01"), "b", "XA", parse_date("2024-01-02"), 2, 3, -5.0),
        (parse_date("2024-01-03"), "c", "XA", parse_date("2024-01-03"), 1, 1, -3.0),
    ]
    expect("freezing_events", expected, raw_weather=readings)


def test_temperature_grid_covers_nodes_within_50_km(expect):
    readings = [
        make_equator_reading("a", 180.0, temperature=2.0),
        make_equator_reading("b", -180.0, temperature=4.0),
    ]
    readings.append(make_equator_reading("stale", 180.0, "2026-02-28 11:30"))
    expected = [
        (row, column, 2, 3.0) for row in (-1, 0, 1) for column in (719, -720, -719)
    ]
    expect("temperature_grid", expected, raw_weather=readings)


def test_former_position_distance_is_measured_from_latest_position(expect):
    readings = [
        make_equator_reading("a", 2.0, "2024-01-01"),
        make_equator_reading("a", 2.0, "2024-01-05"),
        make_equator_reading("a", 1.0),
    ]
    expected = [
        ("a", "XA", 0.0, 2.0, at("2024-01-01"), at("2024-01-05"), 2, KM_PER_DEGREE)
    ]
    expect("former_positions", expected, raw_weather=readings)

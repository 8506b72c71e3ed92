import pytest

from skyledger.operators import filters, records, reports, rollups, staging
from tests.builders import (
    at,
    parse_date,
    make_observations_df,
    reading,
    collect_sorted_tuples,
    values,
)

CLOCK = at("2024-03-10 12:00")

MEASURES = ("temperature", "humidity", "pressure", "wind_speed", "weather_description")
ROWS = [
    ("Alder", "2024-03-10 11:30:00", 10.0, 60, 1010, 4.0, "light rain"),
    ("Alder", "2024-03-10 11:30:00", 12.0, 50, 1012, 6.0, "light rain"),
    ("Alder", "2024-03-10 06:00:00", -4.0, 70, 1008, 2.0, "clear sky"),
    ("Alder", "2024-03-08 18:00:00", -4.0, 29, 1000, 1.0, "snow"),
    ("Birch", "2024-03-10 11:00:00", 20.0, 30, 1020, 0.0, "Rain"),
    ("Cedar", "2024-03-09 00:00:00", 30.0, 100, 990, 9.0, "небольшой дождь"),
    ("Dogwood", "2024-03-08 23:59:59", 0.0, 0, 1005, 3.0, "thunderstorm with rain"),
    ("Dogwood", "2024-02-09 12:00:00", -50.0, 59, 1030, 5.0, "snow"),
    ("Elm", "2022-03-10 12:00:00", 50.0, 10, 1001, 7.0, "clear sky"),
]


@pytest.fixture(scope="module")
def stored(spark):
    rows = [
        reading(city, timestamp, **dict(zip(MEASURES, measurements)))
        for city, timestamp, *measurements in ROWS
    ]
    return make_observations_df(spark, *rows)


def test_reading_exactly_one_hour_old_is_not_current(stored):
    current_df = reports.current_conditions(stored, CLOCK)
    assert collect_sorted_tuples(current_df, "city", "temperature", "humidity") == [
        ("Alder", 12.0, 50)
    ]
    assert collect_sorted_tuples(reports.current_snapshot(stored, CLOCK)) == [
        ("Alder", 12.0, 50, 1012, 6.0, at("2024-03-10 11:30"))
    ]


@pytest.mark.parametrize(
    "city, expected",
    [("Elm", ["Elm"]), ("elm", []), ("", ["Alder"]), (None, ["Alder"])],
)
def test_current_weather_filters_by_city_if_given_else_by_freshness(
    stored, city, expected
):
    assert values(reports.current_weather(stored, CLOCK, city), "city") == expected


def test_latest_reading_breaks_ties_by_ingestion_time_before_measures(spark):
    corrected_row = reading(temperature=1.0, ingested_at=at("2024-03-10 11:45"))
    observations_df = make_observations_df(
        spark, reading(temperature=9.0), corrected_row
    )
    assert values(reports.latest_reading(observations_df), "temperature") == [1.0]


def test_staging_starts_at_yesterdays_midnight(stored):
    staged_df = staging.latest_per_city(stored, CLOCK)
    assert values(staged_df, "city") == ["Alder", "Birch", "Cedar"]
    assert (
        values(rollups.daily_fact(staged_df, staging.STAGED_TIME), "observations_count")
        == [1] * 3
    )


def test_history_is_in_date_order_and_skips_empty_days(stored):
    assert reports.daily_history(stored, "Alder", CLOCK).collect() == [
        (parse_date("2024-03-08"), -4.0, -4.0, -4.0, 29.0, 0.0),
        (parse_date("2024-03-10"), 6.0, -4.0, 12.0, 60.0, 0.0),
    ]


@pytest.mark.parametrize(
    "start, end, expected",
    [
        (None, None, ["2024-02-09", "2024-03-08"]),
        (parse_date("2024-02-10"), parse_date("2024-03-08"), ["2024-03-08"]),
        (
            parse_date("0001-01-01"),
            parse_date("9999-12-31"),
            ["2024-02-09", "2024-03-08"],
        ),
        (parse_date("2024-03-09"), parse_date("2024-02-01"), []),
    ],
)
def test_history_date_range_is_inclusive(stored, start, end, expected):
    history_df = reports.daily_history(stored, "Dogwood", CLOCK, start, end)
    assert values(history_df, "date") == [parse_date(date_str) for date_str in expected]


def test_city_stats_counts_rainy_readings_and_breaks_ties_by_earliest_date(stored):
    march_dates = {day: parse_date(f"2024-03-{day:02d}") for day in (8, 9, 10)}
    assert collect_sorted_tuples(reports.city_stats(stored, CLOCK)) == [
        ("Alder", 2, 3.5, -4.0, 12.0, march_dates[8], march_dates[10], 2, 1),
        ("Birch", 1, 20.0, 20.0, 20.0, march_dates[10], march_dates[10], 0, 0),
        ("Cedar", 1, 30.0, 30.0, 30.0, march_dates[9], march_dates[9], 0, 0),
        ("Dogwood", 1, 0.0, 0.0, 0.0, march_dates[8], march_dates[8], 1, 1),
    ]


def test_city_stats_accepts_city_filter_and_custom_rain_terms(stored):
    stats_df = reports.city_stats(stored, CLOCK, "Cedar", ["rain", "дожд"])
    assert collect_sorted_tuples(stats_df, "city", "rainy_days") == [("Cedar", 1)]
    assert reports.city_stats(stored, CLOCK, "Elm").isEmpty()


def test_cities_are_sorted_by_code_point(spark):
    names = ["b", "", "Я", "B", " b", "\U0001d400", "Ａ", "b"]
    cities_df = reports.list_cities(make_observations_df(spark, *map(reading, names)))
    assert [row.city for row in cities_df.collect()] == sorted(set(names))


def test_daily_fact(stored):
    daily_rows = collect_sorted_tuples(rollups.daily_fact(stored))
    expected_metrics = (6.0, -4.0, 12.0, 60.0, 1010.0, 4.0, 6.0)
    assert len(daily_rows) == 7
    assert daily_rows[1] == (
        "Alder",
        parse_date("2024-03-10"),
        *expected_metrics,
        "light rain",
        3,
        "Cold",
        "Humid",
    )


def test_retention_drops_reading_exactly_two_years_old(stored):
    assert values(stored.exceptAll(filters.apply_retention(stored, CLOCK)), "city") == [
        "Elm"
    ]


def test_daytime_excludes_sunrise_and_sunset(stored):
    night_df = records.enrich(stored).where("NOT is_daytime")
    assert collect_sorted_tuples(
        night_df, "city", "temperature_f", "temp_category"
    ) == [
        ("Alder", 24.8, "freezing"),
        ("Alder", 24.8, "freezing"),
        ("Cedar", 86.0, "hot"),
        ("Dogwood", 32.0, "cold"),
    ]

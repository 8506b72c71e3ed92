from datetime import timedelta

from tests.builders import make_archive_row, at, parse_date, reading


def make_daily_rows(
    start_date: str, temperatures: list[float], city: str = "Alder"
) -> list[dict]:
    """Build consecutive daily archive rows with the given means and min/max at +/- 1 degree."""
    return [
        make_archive_row(
            city,
            parse_date(start_date) + timedelta(n),
            avg_temp=t,
            min_temp=t - 1,
            max_temp=t + 1,
        )
        for n, t in enumerate(temperatures)
    ]


def test_normals_interpolate_percentiles_over_latest_revisions(expect):
    revised = make_archive_row("Alder", "2022-01-09", avg_temp=20, days_with_rain=1)
    superseded = revised | {"avg_temp": 99, "updated_at": at("2022-01-09")}
    history = [*make_daily_rows("2021-01-30", [0, 10]), revised, superseded]
    expected = [("Alder", 1, 3, 2, 10.0, 2.0, 18.0, -1.0, 15.0, 1 / 3)]
    expect("climate_normals", expected, weather_history=history)


def test_anomaly_requires_twenty_archived_days(expect):
    history = (
        make_daily_rows("2020-03-01", [3, 5] * 10)
        + make_daily_rows("2020-03-13", [4] * 20, "Birch") * 2
    )
    readings = [reading(temperature=t) for t in (-50.0, 50.0, 50.25)] + [
        reading("Birch")
    ]
    expected = [("Alder", 0.0, 4.0, -4.0), ("Birch", 10.0, None, None)]
    tables = dict(weather_history=history, raw_weather=readings)
    expect(
        "temperature_anomalies", expected, "city avg_temp normal_temp anomaly", **tables
    )


def test_record_day_requires_28_prior_days_in_calendar_month_and_excludes_ties(expect):
    history = make_daily_rows("2021-01-01", [0] * 27 + [5, 6, 6, -1, 40])
    history.append(make_archive_row("Alder", "2022-01-01", min_temp=-3, max_temp=8))
    expected = [
        ("Alder", parse_date("2021-01-29"), "high", 7.0, 6.0),
        ("Alder", parse_date("2021-01-31"), "low", -2.0, -1.0),
        ("Alder", parse_date("2022-01-01"), "high", 8.0, 7.0),
        ("Alder", parse_date("2022-01-01"), "low", -3.0, -2.0),
    ]
    expect("record_days", expected, weather_history=history)


def test_temperature_spell_spans_year_boundary_but_not_missing_day(expect):
    history = make_daily_rows("2021-12-30", [-1, -4, -0.25, 0, -1, -1, 30, 31, 30])
    history += make_daily_rows("2022-01-09", [35, 35])
    expected = [
        (
            "Alder",
            parse_date("2021-12-30"),
            parse_date("2022-01-01"),
            "Freezing",
            3,
            -5.0,
        ),
        ("Alder", parse_date("2022-01-05"), parse_date("2022-01-07"), "Hot", 3, 32.0),
    ]
    expect("temperature_spells", expected, weather_history=history)


def test_degree_days_use_base_temperature_of_eighteen(expect):
    expected = [("Alder", 202101, 3, 8.0, 2.5), ("Alder", 202102, 1, 20.0, 0.0)]
    expect(
        "degree_days",
        expected,
        weather_history=make_daily_rows("2021-01-29", [10, 18, 20.5, -2]) * 2,
    )

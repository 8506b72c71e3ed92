from tests.builders import at, parse_date, reading

REQUESTED_AT = "2024-03-31 12:00"


def make_request(
    request_id, route, city="Alder", when=REQUESTED_AT, start=None, end=None
) -> dict:
    return {
        "request_id": request_id,
        "requested_at": at(when),
        "route": route,
        "city": city,
        "start_date": start and parse_date(start),
        "end_date": end and parse_date(end),
    }


def test_current_request_returns_latest_reading_ingested_as_of_request_time(expect):
    def make_ingested_reading(observed_at, ingest_time, temperature):
        return reading(
            "Alder",
            observed_at,
            temperature=temperature,
            ingested_at=at(f"2024-03-31 {ingest_time}"),
        )

    readings = [
        make_ingested_reading("2020-01-01", "10:00", 1.0),
        make_ingested_reading("2024-04-02", "12:00", 2.0),
        make_ingested_reading("2024-04-02", "12:00", 3.0),
        make_ingested_reading("2024-03-31", "13:00", 4.0),
    ]
    request_times = ["09:59:59", "10:00", "11:59:59", "12:00", "14:00"]
    requests = [
        make_request(n, "current", when=f"2024-03-31 {time}")
        for n, time in enumerate(request_times)
    ]
    requests += [
        requests[3],
        make_request(5, "current", "alder"),
        make_request(6, "current", ""),
    ]
    expected = [(0, None), (1, 1.0), (2, 1.0), (3, 3.0), (4, 3.0), (5, None)]
    tables = dict(raw_weather=readings, api_requests=requests)
    expect("answer_current_requests", expected, "request_id temperature", **tables)


def test_history_request_returns_whole_days_with_default_thirty_day_lookback(expect):
    timestamps = [
        "02-29 23:59",
        "03-01 00:00",
        "03-31 06:00",
        "03-31 23:59",
        "04-01 00:00",
    ]
    readings = [
        reading(when=f"2024-{timestamp}", temperature=float(n))
        for n, timestamp in enumerate(timestamps)
    ]
    requests = [
        *[make_request(1, "history")] * 2,
        make_request(2, "history", start="2024-04-01", end="2024-04-01"),
        make_request(3, "history", start="2024-03-31", end="2024-03-01"),
        make_request(4, "history", city=None),
    ]
    expected = [
        (1, parse_date("2024-03-01"), 1.0, 1.0, 1.0, 60.0, 0.0),
        (1, parse_date("2024-03-31"), 2.5, 2.0, 3.0, 60.0, 0.0),
        (2, parse_date("2024-04-01"), 4.0, 4.0, 4.0, 60.0, 0.0),
    ]
    expect(
        "answer_history_requests", expected, raw_weather=readings, api_requests=requests
    )


def test_thirty_day_stats_window_excludes_start_and_includes_request_time(expect):
    readings = [
        reading(when="2024-03-01 12:00", temperature=-40.0),
        reading(
            when="2024-03-01 12:00:01",
            temperature=0.0,
            weather_description="light rain",
        ),
        reading(when="2024-03-10", temperature=0.25, weather_description="Rain"),
        reading(when="2024-03-31", temperature=0.0, weather_description="snow grains"),
        reading(when=REQUESTED_AT, temperature=0.25, country="XB"),
        reading(when="2024-03-31 12:00:01", temperature=40.0),
    ]
    requests = [*[make_request(1, "stats")] * 2, make_request(2, "stats", "Birch")]
    # The mean is exactly 0.125, so half-even rounding gives 0.12.
    expected = [
        (1, "Alder", 3, 0.12, parse_date("2024-03-01"), parse_date("2024-03-10"), 2)
    ]
    expect(
        "answer_stats_requests", expected, raw_weather=readings, api_requests=requests
    )


def test_unknown_city_suggests_most_frequent_stored_spelling(expect):
    readings = [reading("ALDER"), reading("Alder"), reading("Alder")]
    names = [" alder", " alder", "Alder", "Birch", "", None]
    requests = [make_request(n, "current", name) for n, name in enumerate(names)] * 2
    expected = [
        (" alder", 2, at(REQUESTED_AT), "Alder"),
        ("Birch", 1, at(REQUESTED_AT), None),
    ]
    expect(
        "unknown_city_requests", expected, raw_weather=readings, api_requests=requests
    )


def test_snapshots_are_computed_as_of_current_time_or_each_load(expect):
    first_load = at("2026-02-28 12:00")
    second_load = at("2026-02-28 12:30")
    readings = [
        reading("Alder", "2026-02-28 11:30", ingested_at=first_load),
        reading("Alder", "2026-02-28 11:30", ingested_at=second_load),
        reading("Birch", "2026-03-01", ingested_at=first_load, temperature=9.0),
        reading("Birch", "2026-03-01", ingested_at=second_load, temperature=2.0),
        reading(
            "Birch",
            "2026-03-01",
            ingested_at=second_load,
            temperature=1.0,
            country="XB",
        ),
    ]
    expect(
        "current_snapshot", [("Birch", 1.0)], "city current_temp", raw_weather=readings
    )
    expected = [
        (first_load, "Alder", 10.0),
        (first_load, "Birch", 9.0),
        (second_load, "Birch", 1.0),
    ]
    expect(
        "snapshot_per_load",
        expected,
        "ingested_at city current_temp",
        raw_weather=readings,
    )

from tests.builders import (
    make_archive_row,
    at,
    parse_date,
    message,
    reading,
    record,
    response,
)

NOON = at("2024-03-10 12:00")
ONE = at("2024-03-10 13:00")


def make_poll_locations(*cities) -> list[dict]:
    return [{"city": city, "country": "XA"} for city in cities]


def test_duplicate_readings_distinguishes_reloads_from_conflicts(expect):
    readings = [
        *[reading("Alder")] * 2,
        reading("Alder", ingested_at=NOON, data_source="mesh"),
        reading("Birch"),
        reading("Birch", country="XB"),
        reading("birch"),
    ]
    expected = [("Alder", 3, 2, 1, 1), ("Birch", 2, 1, 2, 2)]
    columns = "city row_count loads countries variants"
    expect("duplicate_readings", expected, columns, raw_weather=readings)


def test_city_names_are_normalized_for_whitespace_case_and_unicode_form(expect):
    composed, decomposed = "Café", " CAFÉ"
    readings = [reading(name) for name in (composed, decomposed, "Cafe")]
    readings += [reading(composed, country="X")] * 2
    expected = [
        (decomposed, "XA", "café", 1, 2, decomposed),
        (composed, "XA", "café", 1, 2, decomposed),
        (composed, "X", "café", 2, 2, composed),
    ]
    expect("ambiguous_city_names", expected, raw_weather=readings)


def test_ingest_audit_counts_each_response_in_one_category(expect):
    two_pm = at("2024-03-10 14:00")
    responses = [
        response(1, NOON, reading(temperature=-50.0, humidity=100)),
        response(2, NOON, http_status=None),
        response(3, NOON, reading("Birch"), http_status=400),
        response(4, NOON, http_status=399, payload="{}"),
        response(5, ONE, reading(None, temperature=50.25)),
        response(6, two_pm, reading(humidity=101), http_status=500),
    ]
    expected = [
        (NOON, 4, 1, 1, 1, 1, 0, 0, "passed"),
        (ONE, 1, 0, 0, 0, 1, 1, 2, "blocked"),
        (two_pm, 1, 0, 1, 0, 0, 0, 1, "empty"),
    ]
    locations = make_poll_locations("Alder", "Birch", "Birch", None)
    expect(
        "ingest_run_audit",
        expected,
        provider_responses=responses,
        poll_locations=locations,
    )


def test_location_freshness_at_threshold_boundaries(expect):
    timestamps = [
        "01-29 12:30",
        "01-29 13:00",
        "01-29 13:59",
        "02-28 12:30",
        "02-28 13:00",
    ]
    readings = [
        *[reading("Alder", f"2026-{timestamp}") for timestamp in timestamps],
        reading("Birch", "2026-02-28 11:30"),
        reading("Cedar", "2026-02-27"),
        reading("Dogwood", "2026-02-26 23:59:59"),
    ]
    expected = [
        ("Alder", True, "current", 2),
        ("Birch", False, "recent", 1),
        ("Cedar", False, "recent", 1),
        ("Dogwood", False, "stale", 1),
        ("Elm", True, "never", 0),
    ]
    tables = dict(
        raw_weather=readings,
        poll_locations=make_poll_locations("Alder", "Elm", "Elm", None),
    )
    expect("location_freshness", expected, "city listed status hours_covered", **tables)


def test_feed_quality_report_counts_failures_by_month(expect):
    readings = [
        reading(when="2024-03-31 23:59:59", humidity=101, temperature=50.0),
        reading(when="2024-03-01", humidity=100, temperature=283.0),
        reading(when="2024-03-01", humidity=255, pressure=0, icon="10D"),
    ]
    failure_counts = [("temperature", 1), ("humidity", 2), ("pressure", 1), ("icon", 1)]
    expected = [(202403, column, failures, 3) for column, failures in failure_counts]
    expect(
        "feed_quality_report",
        expected,
        "month column_name failures readings",
        raw_weather=readings,
    )


def test_icons_must_match_exactly(expect):
    readings = [reading(when=NOON, icon=icon) for icon in ("50n", "05d", "10D", "", "")]
    readings.append(reading(when=ONE, icon=""))
    expected = [("", 3, NOON, ONE), ("05d", 1, NOON, NOON), ("10D", 1, NOON, NOON)]
    expect("unexpected_values", expected, raw_weather=readings)


def test_archive_reconciliation_uses_only_latest_revision(expect):
    revised = make_archive_row(
        "Alder", "2024-03-10", avg_temp=4.0, updated_at=at("2024-04-01")
    )
    history = [
        make_archive_row("Alder", "2024-03-10"),
        revised,
        make_archive_row("Alder", "2024-03-09"),
    ]
    readings = [reading(temperature=1.0), reading(temperature=2.0), reading("Birch")]
    expected = [("Alder", parse_date("2024-03-10"), 4.0, 1.5, 2, -2.5)]
    expect(
        "reconcile_archive_with_store",
        expected,
        weather_history=history,
        raw_weather=readings,
    )


def test_backfill_dry_run_reports_failed_rule_per_record(expect):
    backlog = [
        record(1, 1),
        record(1, 2, clouds=256),
        record(2, 1),
        record(2, 2, humidity=101),
    ]
    expected = [
        (1, 1, "stored", None),
        (1, 2, "quarantined", "between:clouds"),
        (2, 1, "blocked", None),
        (2, 2, "blocked", "between:humidity"),
    ]
    expect("backfill_outcomes", expected, fetched_records=backlog)


def test_message_delay_of_zero_to_ten_minutes_is_on_time(expect):
    delays = [-0.001, 0, 600, 600.001]
    messages = [
        message(n, None, "2024-03-10 12:30", delay) for n, delay in enumerate(delays)
    ]
    messages.append(message(4, "Alder", ONE, 0, timestamp="soon"))
    expected = [(NOON, 4, 0, 1, 2, 1, 600.001), (ONE, 1, 1, 0, 0, 0, None)]
    expect("late_message_report", expected, weather_messages=messages)


def test_stream_reconciliation_covers_only_message_arrival_hours(expect):
    messages = [
        message(0, "Alder", "2024-03-10 11:59", 600),
        message(1, "Alder", "2024-03-10 12:10", temperature=1.0),
        message(2, "Alder", "2024-03-10 12:59", 120, temperature=2.0),
        message(3, "Birch", "2024-03-10 12:30", temperature=None),
    ]
    readings = [
        reading(when=f"2024-03-10 {time}") for time in ("12:00", "13:59:59", "14:00")
    ]
    expected = [
        ("Alder", NOON, 2, 1, 1.5, 10.0, -8.5),
        ("Alder", ONE, 0, 1, None, 10.0, None),
    ]
    expect(
        "reconcile_stream_with_store",
        expected,
        weather_messages=messages,
        raw_weather=readings,
    )


def test_running_averages_accumulate_by_arrival_hour(expect):
    messages = [
        message(0, "Alder", NOON, 0, temperature=None),
        message(1, "Alder", NOON, 3600, temperature=1.0, humidity=30),
        message(2, "Alder", ONE, temperature=2.0, humidity=None),
        message(3, None, ONE),
    ]
    expected = [
        (NOON, "Alder", None, 60.0, 2.0, 1),
        (ONE, "Alder", 1.5, 45.0, 2.0, 3),
        (ONE, None, 10.0, 60.0, 2.0, 1),
    ]
    expect("running_average_history", expected, weather_messages=messages)

"""Tests for polling, using stubbed HTTP calls with a dummy URL and API key."""

import io
import json
import urllib.error
import urllib.parse
import urllib.response
import uuid
from collections import Counter
from datetime import timedelta

import pytest

from skyledger.plans import fetch, ingest
from skyledger.sources.inputs import read_input
from skyledger.sources.provider import LiveProvider, RecordedProvider
from skyledger.sources.warehouse import Warehouse
from tests.builders import (
    at,
    make_response_body,
    make_input_df,
    reading,
    response,
    collect_sorted_tuples,
    values,
)
from tests.stops import stopped_at

API_KEY = "made up/key"
RUN_TIMES = [at("2024-03-10 12:00"), at("2024-03-10 13:00")]


def make_locations_df(spark, *cities):
    return make_input_df(
        spark, "poll_locations", [{"city": city, "country": "XA"} for city in cities]
    )


def make_fake_provider(calls_dir):
    """Create a provider that logs each request in `calls_dir` and fails for selected cities."""
    payload = json.dumps(make_response_body()).encode()

    def open_url(url, timeout):
        query = dict(urllib.parse.parse_qsl(urllib.parse.urlsplit(url).query))
        (calls_dir / f"{uuid.uuid4()}.call").write_text(
            json.dumps(query | {"timeout": timeout})
        )
        if query["q"].startswith("Slow"):
            raise TimeoutError(f"no reply from {url}")
        if query["q"].startswith("Flaky") and not (calls_dir / "recovered").exists():
            (calls_dir / "recovered").touch()
            raise urllib.error.HTTPError(url, 503, "Busy", {}, io.BytesIO())
        if (calls_dir / "outage").exists() and query["q"].startswith("Birch"):
            raise urllib.error.HTTPError(url, 503, "Busy", {}, io.BytesIO())
        if query["q"].startswith("Nowhere"):
            raise urllib.error.HTTPError(
                url, 404, "Not Found", {}, io.BytesIO(url.encode())
            )
        return urllib.response.addinfourl(io.BytesIO(payload), {}, url, 200)

    return LiveProvider(
        "https://provider.invalid", API_KEY, tasks=2, pauses=[0, 0], open_url=open_url
    )


def test_failures_are_isolated_per_location_and_do_not_leak_api_key(
    spark, tmp_path, target
):
    provider = make_fake_provider(tmp_path)
    locations_df = make_locations_df(spark, "Ёлки & Co", "Slow", "Nowhere")
    responses_df = fetch.fetch_payloads(locations_df, provider, RUN_TIMES[:1], target)
    assert collect_sorted_tuples(
        responses_df, "city", "outcome", "http_status", "payload"
    ) == [
        ("Nowhere", "http_error", 404, None),
        ("Slow", "transport_error", None, None),
        ("Ёлки & Co", "ok", 200, json.dumps(make_response_body())),
    ]
    assert "made" not in str(responses_df.collect()) + repr(provider)
    assert "TimeoutError" in values(responses_df, "error")[-1]


def test_retries_only_transient_failures(spark, tmp_path, target):
    locations_df = make_locations_df(spark, "Flaky", "Nowhere", "Slow")
    responses_df = fetch.fetch_payloads(
        locations_df, make_fake_provider(tmp_path), RUN_TIMES[:1], target
    )
    assert collect_sorted_tuples(responses_df, "city", "http_status")[:2] == [
        ("Flaky", 200),
        ("Nowhere", 404),
    ]
    call_counts = Counter(
        json.loads(path.read_text())["q"] for path in tmp_path.glob("*.call")
    )
    assert call_counts == {"Flaky,XA": 2, "Nowhere,XA": 1, "Slow,XA": 3}


def test_fetches_each_location_once_per_run_even_on_rerun(spark, tmp_path, target):
    locations_df = make_locations_df(spark, "Alder", "Alder", "", None)
    fetch.fetch_payloads(
        locations_df, make_fake_provider(tmp_path), RUN_TIMES[:1], target
    )
    fetch.fetch_payloads(locations_df, make_fake_provider(tmp_path), RUN_TIMES, target)

    calls = [json.loads(path.read_text()) for path in tmp_path.glob("*.call")]
    assert sorted(call.pop("q") for call in calls) == [
        ",XA",
        ",XA",
        "Alder,XA",
        "Alder,XA",
    ]
    assert (
        calls
        == [{"units": "metric", "lang": "ru", "appid": API_KEY, "timeout": 10}] * 4
    )
    responses_df = read_input(spark, target, "provider_responses")
    assert ingest.load_runs(responses_df, target).rows_inserted == 4


def test_failed_locations_are_retried_after_outage_and_loaded_once(
    spark, tmp_path, target
):
    def fetch_and_load():
        responses_df = fetch.fetch_payloads(
            locations_df, make_fake_provider(tmp_path), RUN_TIMES[:1], target, retries=1
        )
        report = ingest.load_runs(
            read_input(spark, target, "provider_responses"), target
        )
        return (
            collect_sorted_tuples(responses_df, "city", "http_status"),
            report.rows_inserted,
            report.rows_quarantined,
        )

    locations_df = make_locations_df(spark, "Alder", "Birch", "Nowhere")
    (tmp_path / "outage").touch()
    assert fetch_and_load() == (
        [("Alder", 200), ("Birch", 503), ("Nowhere", 404)],
        1,
        2,
    )
    (tmp_path / "outage").unlink()
    assert fetch_and_load() == ([("Birch", 200), ("Nowhere", 404)], 1, 1)
    assert fetch_and_load() == ([], 0, 0)
    stored_rows = collect_sorted_tuples(
        read_input(spark, target, "raw_weather"), "city", "ingested_at"
    )
    assert stored_rows == [("Alder", RUN_TIMES[0]), ("Birch", at("2024-03-10 12:05"))]


@pytest.mark.parametrize(("pause", "stop"), [(None, 2), (timedelta(microseconds=1), 4)])
def test_retries_resume_after_crash_with_one_batch_per_attempt(
    spark, target, pause, stop
):
    overrides_by_city = {
        "Alder": [{}, {"payload": "never asked for"}],
        "Birch": [{"http_status": 500}, {"payload": "<html>"}, {}],
        "Cedar": [
            {"http_status": None},
            {"payload": json.dumps(make_response_body(reading(humidity=101)))},
        ],
        "Dogwood": [{"http_status": 429}, {}],
        "Elm": [{"http_status": 500}] * 4 + [{}],
    }
    attempts = [
        (city, overrides)
        for city, city_overrides in overrides_by_city.items()
        for overrides in city_overrides
    ]
    rows = [
        response(n, RUN_TIMES[0], reading(city), **overrides)
        for n, (city, overrides) in enumerate(attempts)
    ]
    provider = RecordedProvider(
        make_input_df(spark, "provider_responses", rows), turns=4
    )
    poll_args = (
        make_locations_df(spark, *overrides_by_city, "Fir"),
        provider,
        RUN_TIMES[:1],
        target,
    )

    with stopped_at(Warehouse, "publish", stop):
        fetch.poll_and_load(*poll_args, pause=pause)
    assert collect_sorted_tuples(
        fetch.poll_and_load(*poll_args, pause=pause), "city", "attempts", "status"
    ) == [
        ("Alder", 1, "stored"),
        ("Birch", 3, "stored"),
        ("Cedar", 2, "blocked"),
        ("Dogwood", 2, "blocked"),
        ("Elm", 4, "failed"),
        ("Fir", 4, "failed"),
    ]
    stored_rows = collect_sorted_tuples(
        read_input(spark, target, "raw_weather"), "city", "ingested_at"
    )
    assert stored_rows == [("Alder", RUN_TIMES[0]), ("Birch", at("2024-03-10 12:10"))]


def test_recorded_provider_replays_responses(spark, target):
    recorded_responses = [
        response(3, RUN_TIMES[0], payload="first try"),
        response(
            1, RUN_TIMES[0], payload="second try", fetched_at=at("2024-03-10 12:01")
        ),
        response(
            2, RUN_TIMES[0], payload="third try", fetched_at=at("2024-03-10 12:01")
        ),
        response(
            4,
            RUN_TIMES[1],
            reading("Birch"),
            http_status=None,
            error="GET /?appid=k3y&q=B",
        ),
        response(5, RUN_TIMES[1], reading("Unlisted")),
    ]
    provider = RecordedProvider(
        make_input_df(spark, "provider_responses", recorded_responses)
    )
    locations_df = make_locations_df(spark, "Alder", "Birch")
    responses_df = fetch.fetch_payloads(locations_df, provider, provider.runs(), target)
    assert collect_sorted_tuples(
        responses_df, "run_at", "city", "outcome", "payload", "error"
    ) == [
        (RUN_TIMES[0], "Alder", "ok", "third try", None),
        (RUN_TIMES[0], "Birch", "no_reply", None, None),
        (RUN_TIMES[1], "Alder", "no_reply", None, None),
        (RUN_TIMES[1], "Birch", "transport_error", None, "GET /?appid=***&q=B"),
    ]
    assert fetch.fetch_payloads(
        locations_df, provider, provider.runs(), target, retries=0
    ).isEmpty()

"""Tests for parsing provider responses and messages, using synthetic and mostly invalid payloads."""

import json

import pytest

from skyledger.operators import messages, payloads
from skyledger.schemas import MESSAGE, READING
from tests.builders import (
    at,
    make_response_body,
    make_input_df,
    message,
    reading,
    response,
    collect_sorted_tuples,
)

VALID_PAYLOAD = json.dumps(make_response_body())


def make_payload_override(**fields) -> dict:
    return {"payload": json.dumps(make_response_body(**fields))}


REJECTION_CASES = [
    ({}, None),
    ({"http_status": 399, "city": None}, None),
    ({"payload": f"\n {VALID_PAYLOAD}\n"}, None),
    (
        make_payload_override(
            weather=[*make_response_body()["weather"], "mist"], extra=[[{}]]
        ),
        None,
    ),
    ({"http_status": None}, "transport_error"),
    ({"http_status": 400}, "http_error"),
    ({"payload": None}, "bad_json"),
    ({"payload": VALID_PAYLOAD[:-1]}, "bad_json"),
    ({"payload": VALID_PAYLOAD + VALID_PAYLOAD}, "bad_json"),
    ({"payload": VALID_PAYLOAD + "}"}, "bad_json"),
    ({"payload": VALID_PAYLOAD + ',"more":1'}, "bad_json"),
    ({"payload": f"{VALID_PAYLOAD},{VALID_PAYLOAD}"}, "bad_json"),
    ({"payload": VALID_PAYLOAD + "]}"}, "bad_json"),
    ({"payload": VALID_PAYLOAD + '],"more":[1'}, "bad_json"),
    ({"payload": "7"}, "bad_json"),
    ({"payload": '""'}, "bad_json"),
    ({"payload": f"[{VALID_PAYLOAD}]"}, "bad_json"),
    ({"payload": VALID_PAYLOAD.replace('"', "'")}, "bad_json"),
    ({"payload": VALID_PAYLOAD.replace("10.0", "NaN")}, "bad_json"),
    (make_payload_override(weather=[], main=None), "no_condition"),
    ({"payload": "{}"}, "bad_field"),
    ({"payload": VALID_PAYLOAD.replace("10.0", '"NaN"')}, "bad_field"),
    ({"payload": VALID_PAYLOAD.replace("main", "Main")}, "bad_field"),
    (make_payload_override(dt=None), "bad_field"),
    (make_payload_override(dt=1.7e9), "bad_field"),
    (make_payload_override(timezone="3600"), "bad_field"),
    (make_payload_override(timezone=10**30), "bad_field"),
    (make_payload_override(main=[{"temp": 1}], coord=""), "bad_field"),
    (make_payload_override(weather=[{"description": 1, "icon": "01d"}]), "bad_field"),
    (make_payload_override(dt=1_710_070_200_000), "bad_time"),
    (make_payload_override(sys={"sunrise": -1, "sunset": 0}), "bad_time"),
    (make_payload_override(dt=10**19), "bad_time"),
    (make_payload_override(sys={"sunrise": 0, "sunset": -(10**60)}), "bad_time"),
    (make_payload_override(dt=10**19, timezone=None), "bad_field"),
    (make_payload_override(dt=1e19), "bad_field"),
    (make_payload_override(dt=str(10**19)), "bad_field"),
]


def test_each_response_is_flattened_or_rejected_with_first_failure_reason(spark):
    rows = [
        response(n, "2024-03-10 12:00", **overrides)
        for n, (overrides, _) in enumerate(REJECTION_CASES)
    ]
    responses_df = make_input_df(spark, "provider_responses", rows)
    rejected = collect_sorted_tuples(
        payloads.rejected_payloads(responses_df), "response_id", "reason"
    )
    flattened = [
        (row.response_id, None)
        for row in payloads.flatten_payloads(responses_df).collect()
    ]
    assert sorted(rejected + flattened) == [
        (n, reason) for n, (_, reason) in enumerate(REJECTION_CASES)
    ]


def test_reading_round_trips_through_json(spark):
    original = reading(
        weather_description=' "снег"\\\n\U0001f328 ' * 5000, temperature=-0.25
    )
    responses_df = make_input_df(
        spark, "provider_responses", [response(1, "2024-03-10 12:00", original)]
    )
    assert collect_sorted_tuples(
        payloads.flatten_payloads(responses_df), *READING.names
    ) == [tuple(original[name] for name in READING.names)]


@pytest.mark.parametrize("bearing", [{}, {"deg": None}, {"deg": "90"}, {"deg": 90.5}])
def test_missing_or_non_integer_wind_direction_defaults_to_zero(spark, bearing):
    response_row = response(
        1, "2024-03-10 12:00", **make_payload_override(wind=bearing | {"speed": 4})
    )
    flattened_df = payloads.flatten_payloads(
        make_input_df(spark, "provider_responses", [response_row])
    )
    assert collect_sorted_tuples(flattened_df, "wind_speed", "wind_direction") == [
        (4.0, 0)
    ]


def test_parse_messages_nulls_invalid_fields_and_preserves_valid_fields(spark):
    cases = {
        b'{"city":" \\u0410 ","temperature":3,"x":{"city":1}}': {
            "city": " А ",
            "temperature": 3.0,
        },
        b'{"city":7,"humidity":55.5,"pressure":"990","wind_speed":1e1}': {
            "wind_speed": 10.0
        },
        b'{"City":"A","humidity":2147483648,"pressure":-5}': {"pressure": -5},
        b'{"timestamp":1704110400}': {"timestamp": at("2024-01-01 12:00")},
        b'{"timestamp":-60}': {"timestamp": at("1969-12-31 23:59")},
        b'{"timestamp":"2024-01-01T15:00:00+03:00"}': {
            "timestamp": at("2024-01-01 12:00")
        },
        b'{"timestamp":"1704110400","city":""}': {"city": ""},
        b'{"timestamp":1704110400.0}': {},
        b'{"timestamp":99999999999999999}': {},
        b'{"city":"A\xff"}': {},
        b'{"city":"A","temp': {},
        b'[{"city":"A"}]': {},
        b"": {},
        None: {},
    }
    rows = [
        message(n, None, "2024-01-01") | {"value": value}
        for n, value in enumerate(cases)
    ]
    parsed_df = messages.parse_messages(make_input_df(spark, "weather_messages", rows))
    assert collect_sorted_tuples(parsed_df, "msg_offset", *MESSAGE.names) == [
        (n, *map(fields.get, MESSAGE.names)) for n, fields in enumerate(cases.values())
    ]


def test_field_profile_counts_duplicate_path_once_per_response(spark):
    bodies = [
        '{"rain.1h": 1, "rain": {"1h": 2, "more": {"deep": 1}}}',
        '{"rain": null}',
        "[1]",
    ]
    rows = [response(n, f"2024-03-1{n}", payload=text) for n, text in enumerate(bodies)]
    profile_df = payloads.profile_payload_fields(
        make_input_df(spark, "provider_responses", rows)
    )
    assert collect_sorted_tuples(
        profile_df, "path", "json_type", "responses", "last_run"
    ) == [
        ("rain", "null", 1, at("2024-03-11")),
        ("rain", "object", 1, at("2024-03-10")),
        ("rain.1h", "number", 1, at("2024-03-10")),
        ("rain.more", "object", 1, at("2024-03-10")),
    ]

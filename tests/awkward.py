"""Generate random input tables rich in edge cases: ties, boundary values, nulls and malformed text.

All data is synthetic, and the malformed JSON is intentional. Values come from short lists and
timestamps from a coarse grid, so rows often tie or fall exactly on a boundary.
"""

import json
import random
from datetime import timedelta

from tests.builders import (
    make_archive_row,
    at,
    make_response_body,
    parse_date,
    to_epoch_seconds,
    message,
    reading,
    record,
    response,
)

CLOCK = at("2026-02-28 12:30")
MINUTE = timedelta(minutes=1)
DAY = timedelta(days=1)

# Includes the NFC and NFD forms of one name, a non-BMP character and one near the end of the BMP.
PLACES = [
    ("Tessovra", "XA", 47.0, 8.0),
    ("Tessovra", "XB", 47.0, 8.0),
    ("tessovra ", "XA", 47.21, 8.33),
    ("Café", "XA", 47.52, 8.61),
    ("Café", "XA", 47.83, 8.94),
    ("Дожделен", "XB", -16.5, 179.93),
    ("\U0001d400 Point", "XB", -16.6, -179.9),
    ("Ａ Point", "XB", -16.43, -179.77),
    ("", "XC", 89.9, 10.0),
    ("O'Pole", "XC", 89.83, -150.0),
    ("Lonely", "", -33.0, 100.0),
]
CITIES = [place[0] for place in PLACES]
TEMPERATURES = [-50.25, -50.0, -12.5, -0.25, 0.0, 9.75, 10.0, 20.0, 30.0, 50.0, 283.25]
DESCRIPTIONS = [
    "light rain",
    "Rain",
    "snow grains",
    "Местами ДОЖДЬ",
    "snowstorm",
    "",
    " rain ",
]
TIMESTAMP_STRINGS = [
    "2026-01-05T10:00:00",
    "2026-01-05 06:00:00.25",
    "2026-01-05T23:30:00-03:30",
    "2026-01-05T10:00:00Z",
    "2026-02-30T10:00:00",
    "2026-01-05T24:00:00",
    "2026-01-05T10:00:00.1234567",
    "2026-01-05T10:00:00\n",
    "2026-01-05",
    "",
    None,
]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    readings = _generate_readings(rng)
    poll_locations = [*PLACES[:9], PLACES[0], ("New", "XA"), (None, "XA"), ("A", None)]
    return {
        "raw_weather": readings,
        "poll_locations": [
            {"city": city, "country": country} for city, country, *_ in poll_locations
        ],
        "provider_responses": _generate_responses(rng, readings),
        "fetched_records": _generate_records(rng),
        "weather_messages": _generate_messages(rng),
        "rollup_fragments": _generate_fragments(rng),
        "weather_history": _generate_archive(rng),
        "api_requests": _generate_requests(rng),
    }


def _generate_readings(rng: random.Random) -> list[dict]:
    end_times = [
        CLOCK + 60 * MINUTE,
        CLOCK - 29 * DAY,
        CLOCK - 14 * DAY,
        at("2024-03-01 06:00"),
    ]
    rows = []
    for index, (city, country, latitude, longitude) in enumerate(PLACES):
        location = {"country": country, "latitude": latitude, "longitude": longitude}
        gap_minutes = [10, 30, 30, 60, 60] + ([120, 130, 420, 480] if index else [])
        for end_time in end_times:
            # Every third location stops reporting early.
            timestamp = end_time - (
                200 * index * MINUTE if index % 3 == 2 else 0 * MINUTE
            )
            measures = {}
            for _ in range(60):
                if not measures or rng.random() < 0.4:
                    measures = _generate_measures(rng)
                for _ in range(rng.choice([1, 1, 1, 1, 2, 3])):
                    rows.append(
                        reading(
                            city,
                            timestamp,
                            **location,
                            **measures,
                            **_generate_extra_fields(rng, timestamp),
                        )
                    )
                timestamp -= rng.choice(gap_minutes) * MINUTE
    relocated_rows = [
        reading("Lonely", "2024-01-01", country="", latitude=-33.5 + n % 2)
        for n in range(3)
    ]
    return rows + rng.sample(rows, 100) + relocated_rows


def _generate_measures(rng: random.Random) -> dict:
    use_narrow_range = rng.random() < 0.75
    return {
        "temperature": rng.choice(
            [-3.0, -1.25, 0.5] if use_narrow_range else TEMPERATURES
        ),
        "humidity": rng.choice([0, 29, 30, 60, 100, 101]),
        "pressure": rng.choice([0, 990, 1010, 1030]),
        "wind_speed": rng.choice([0.0, 2.5, 11.0]),
    }


def _generate_extra_fields(rng: random.Random, timestamp) -> dict:
    return {
        "feels_like": rng.choice([-4.0, 1.5]),
        "wind_direction": rng.choice([0, 1, 22, 23, 180, 337, 338, 360, 361]),
        "weather_description": rng.choice(DESCRIPTIONS),
        "icon": rng.choice(["01d", "50n", "10D", "", "05d"]),
        "sunrise": rng.choice([at("1970-01-01"), timestamp, timestamp - 60 * MINUTE]),
        "sunset": rng.choice([timestamp, timestamp + 60 * MINUTE]),
        "timezone": rng.choice([-43200, 0, 20700]),
        "data_source": rng.choice(["polled", "mesh"]),
        "ingested_at": timestamp + rng.choice([-30, 0, 0, 30, 60, 3000]) * MINUTE,
    }


def _generate_responses(rng: random.Random, readings: list[dict]) -> list[dict]:
    rows = []
    for hour in range(12):
        run_at = at("2026-02-28 04:00") + 60 * hour * MINUTE
        candidates = [
            row for row in readings if abs(row["timestamp"] - run_at) <= 130 * MINUTE
        ]
        for values in rng.choices(candidates, k=20):
            if hour % 4 != 3:
                values = values | {
                    "temperature": max(-50.0, min(50.0, values["temperature"])),
                    "humidity": min(100, values["humidity"]),
                }
            overrides = {
                "payload": _generate_payload(rng, values),
                "fetched_at": run_at + rng.choice([0, 10]) * MINUTE,
                "http_status": (
                    503 if hour == 5 else rng.choice([*[200] * 12, 399, 400, None])
                ),
            }
            if rng.random() < 0.05:
                overrides["city" if hour == 7 else "country"] = None
            rows.append(response(len(rows), run_at, values, **overrides))
    return rows


def _generate_payload(rng: random.Random, values: dict) -> str | None:
    valid_body = make_response_body(values)
    variants = [
        {"weather": []},
        {"weather": [*valid_body["weather"], 7]},
        {"weather": [{"description": 5, "icon": "01d"}]},
        {"weather": valid_body["weather"][0]},
        {"wind": {"speed": 4}},
        {"wind": {"speed": 4.5, "deg": "north"}},
        {"wind": {"speed": "4.5"}},
        {"clouds": {"all": 75.0}},
        {"timezone": 2**31},
        {"dt": valid_body["dt"] * 1000},
        {"dt": -1, "main": None},
        {"sys": {"sunrise": -1, "sunset": 0}},
        {"rain": {"1h": 1.25}, "snow": {"1h": 2}},
        {"rain": {"1h": "lots"}, "snow": None},
        {"Extra": {"deep": {"er": 1}, "flag": True, "none": None, "list": []}},
    ]
    random_value = rng.random()
    if random_value < 0.1:
        text = json.dumps(valid_body)
        return rng.choice(
            [None, "", "<html>", "null", f"[{text}]", text[:-1], text + "}", "{}"]
        )
    body = valid_body | rng.choice(variants) if random_value < 0.5 else valid_body
    return json.dumps(
        body, indent=rng.choice([None, 2]), ensure_ascii=random_value < 0.7
    )


def _generate_records(rng: random.Random) -> list[dict]:
    edge_cases = [
        *[{name: None} for name in reading()],
        *[
            {name: text}
            for name in ("timestamp", "sunrise", "sunset")
            for text in TIMESTAMP_STRINGS
        ],
        *[{"temperature": value} for value in TEMPERATURES],
        *[{"humidity": value} for value in (-1, 0, 100, 101)],
        *[{"clouds": value} for value in (-1, 255, 256)],
        *[
            {name: value}
            for name in ("pressure", "wind_direction")
            for value in (-1, 65535, 65536)
        ],
    ]
    all_cases = [
        *edge_cases,
        *[rng.choice(edge_cases) | rng.choice(edge_cases) for _ in range(100)],
    ]
    rng.shuffle(all_cases)
    return [
        record(index // 4, index % 4, **overrides)
        for index, overrides in enumerate(all_cases)
    ]


def _generate_messages(rng: random.Random) -> list[dict]:
    rows = []
    for offset in range(900):
        event_time = CLOCK - rng.randrange(120) * 5 * MINUTE
        delay = rng.choice([0, 0, 300, 300, 600, 600.001, 7200, 7201, -1, -86400])
        timestamp_variants = [
            event_time.isoformat(),
            to_epoch_seconds(event_time),
            f"{event_time + 180 * MINUTE}+03:00",
        ]
        fields = {
            "temperature": rng.choice(TEMPERATURES),
            "timestamp": rng.choice(timestamp_variants),
        }
        if rng.random() < 0.25:
            name = rng.choice(
                ["temperature", "humidity", "pressure", "wind_speed", "timestamp"]
            )
            fields[name] = rng.choice([None, "7", 55.5, True, {}, "2026-02-28"])
        city = rng.choice([*CITIES[:4], *CITIES[7:9], None, 7])
        row = message(2 * offset, city, event_time, delay, rng.randrange(3), **fields)
        if rng.random() < 0.08:
            payload = row["value"]
            row["value"] = rng.choice(
                [None, b"", payload[:-1], b"[%s]" % payload, payload + b" x", b"\xff"]
            )
        rows.append(row)
        if rng.random() < 0.2:
            redelivered_at = row["arrived_at"] + rng.choice([0, 5, 60]) * MINUTE
            rows.append(
                row | {"msg_offset": 2 * offset + 1, "arrived_at": redelivered_at}
            )
    return rows


def _generate_fragments(rng: random.Random) -> list[dict]:
    rows = [
        {
            "city": rng.choice(CITIES),
            "date": parse_date("2023-11-30") + rng.randrange(2) * DAY,
            "hour": rng.choice([0, 12, 23]),
            "avg_temperature": rng.uniform(-20, 20),
            "avg_humidity": rng.choice([0.1, 70.0]),
            "total_precipitation": rng.choice([0.0, 0.3]),
            "wind_speed_avg": rng.uniform(0, 9),
            "weather_conditions": rng.choices(DESCRIPTIONS, k=rng.randrange(4)),
            "record_count": rng.choice([0, 0, 1, 3]),
            "created_at": at("2023-12-02") + rng.randrange(3) * DAY,
        }
        for _ in range(130)
    ]
    return rows + rows[:20]


def _generate_archive(rng: random.Random) -> list[dict]:
    rows = []
    for city in CITIES[1:5]:
        avg_temp = 0.0
        for day in [
            parse_date(f"{year}-12-20") + n * DAY
            for year in (2022, 2023)
            for n in range(75)
        ]:
            avg_temp = (
                rng.choice([-5.0, -0.25, 0.0, 30.0]) if rng.random() < 0.3 else avg_temp
            )
            for _ in range(
                rng.choices([0, 1, 2], [3 if city != CITIES[4] else 40, 20, 3])[0]
            ):
                degrees_below = rng.randrange(9)
                degrees_above = rng.randrange(9)
                extremes = {
                    "min_temp": avg_temp - degrees_below,
                    "max_temp": avg_temp + degrees_above,
                }
                revision = {"updated_at": at("2024-06-01") + rng.randrange(2) * DAY}
                rain = {"days_with_rain": rng.randrange(2)}
                rows.append(
                    make_archive_row(
                        city, day, avg_temp=avg_temp, **extremes, **revision, **rain
                    )
                )
    return rows


def _generate_requests(rng: random.Random) -> list[dict]:
    dates = [
        None,
        None,
        parse_date("0001-01-01"),
        parse_date("2026-01-29"),
        parse_date("2026-02-27"),
        parse_date("9999-12-31"),
    ]
    rows = [
        {
            "request_id": request_id - 100,
            "requested_at": CLOCK - rng.randrange(-3, 200) * 10 * MINUTE,
            "route": rng.choice(["current", "history", "stats", "cities"]),
            "city": rng.choice([*CITIES, "Tessovra", "Nowhere", None]),
            "start_date": rng.choice(dates),
            "end_date": rng.choice(dates),
        }
        for request_id in range(600)
    ]
    return rows + rows[:40]

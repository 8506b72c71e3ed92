"""Builders for small test inputs. All names, measurements and messages are synthetic."""

import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.sources.inputs import SCHEMAS


def at(text: str) -> datetime:
    """Parse a UTC timestamp as a naive datetime, matching what Spark returns."""
    return datetime.fromisoformat(text)


def parse_date(text: str) -> date:
    return date.fromisoformat(text)


def to_epoch_seconds(timestamp: datetime) -> int:
    return int(timestamp.replace(tzinfo=UTC).timestamp())


def reading(
    city: str = "Alder", when: str | datetime = "2024-03-10 11:30", **changes
) -> dict:
    timestamp = at(when) if isinstance(when, str) else when
    midnight = datetime.combine(timestamp.date(), datetime.min.time())
    return {
        "city": city,
        "country": "XA",
        "latitude": 50.5,
        "longitude": 30.25,
        "temperature": 10.0,
        "feels_like": 9.0,
        "humidity": 60,
        "pressure": 1010,
        "wind_speed": 3.5,
        "wind_direction": 90,
        "clouds": 75,
        "weather_description": "clear sky",
        "icon": "01d",
        "timestamp": timestamp,
        "sunrise": midnight + timedelta(hours=6),
        "sunset": midnight + timedelta(hours=18),
        "timezone": 10800,
        "data_source": "openweathermap",
        "ingested_at": timestamp,
    } | changes


def make_response_body(values: dict | None = None, **changes) -> dict:
    """Build the provider's JSON body for a reading. `changes` overrides top-level fields."""
    values = values or reading()
    return {
        "coord": {"lat": values["latitude"], "lon": values["longitude"]},
        "main": {
            "temp": values["temperature"],
            "feels_like": values["feels_like"],
            "humidity": values["humidity"],
            "pressure": values["pressure"],
        },
        "wind": {"speed": values["wind_speed"], "deg": values["wind_direction"]},
        "clouds": {"all": values["clouds"]},
        "weather": [
            {"description": values["weather_description"], "icon": values["icon"]}
        ],
        "dt": to_epoch_seconds(values["timestamp"]),
        "sys": {
            "sunrise": to_epoch_seconds(values["sunrise"]),
            "sunset": to_epoch_seconds(values["sunset"]),
        },
        "timezone": values["timezone"],
    } | changes


def response(
    response_id: int, run: str | datetime, values: dict | None = None, **changes
) -> dict:
    values = values or reading()
    run_at = at(run) if isinstance(run, str) else run
    return {
        "response_id": response_id,
        "run_at": run_at,
        "city": values["city"],
        "country": values["country"],
        "fetched_at": run_at + timedelta(seconds=5),
        "http_status": 200,
        "error": None,
        "payload": json.dumps(make_response_body(values)),
    } | changes


def record(batch_id: int, record_no: int, **changes) -> dict:
    values = reading()
    timestamp_strings = {
        name: values[name].isoformat() for name in ("timestamp", "sunrise", "sunset")
    }
    return (
        values
        | timestamp_strings
        | {"batch_id": batch_id, "record_no": record_no}
        | changes
    )


def message(
    offset: int,
    city: str | None,
    when: str | datetime,
    delay: float = 1,
    shard: int = 0,
    **fields,
) -> dict:
    """Build a raw message that arrived `delay` seconds after its event time."""
    event_time = at(when) if isinstance(when, str) else when
    payload = {
        "city": city,
        "temperature": 10.0,
        "humidity": 60,
        "pressure": 1010,
        "wind_speed": 2.0,
        "timestamp": event_time.isoformat(),
    } | fields
    return {
        "shard": shard,
        "msg_offset": offset,
        "arrived_at": event_time + timedelta(seconds=delay),
        "value": json.dumps(payload).encode(),
    }


def make_archive_row(city: str, day: str | date, **changes) -> dict:
    day = parse_date(day) if isinstance(day, str) else day
    midnight = datetime.combine(day, datetime.min.time())
    return {
        "city": city,
        "date": day,
        "avg_temp": 10.0,
        "min_temp": 5.0,
        "max_temp": 15.0,
        "total_precipitation": 1.5,
        "avg_humidity": 60.0,
        "avg_wind_speed": 3.0,
        "sunrise_time": midnight + timedelta(hours=6),
        "sunset_time": midnight + timedelta(hours=18),
        "weather_conditions": "clear sky",
        "days_with_rain": 0,
        "days_with_snow": 0,
        "days_with_storm": 0,
        "updated_at": midnight + timedelta(days=1),
    } | changes


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name]))


def make_input_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from `rows` with the schema of the input table `table_name`."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def make_observations_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_input_df(spark, "raw_weather", list(rows))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write input tables to `folder` in the layout the named queries expect."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), folder / f"{table_name}.parquet"
        )
    return str(folder)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` (all by default) as tuples in ascending order, nulls first."""
    rows = [tuple(row) for row in df.select(*columns or ["*"]).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def values(df: DataFrame, column: str) -> list:
    """Collect one column's values in ascending order."""
    return [row[0] for row in collect_sorted_tuples(df, column)]

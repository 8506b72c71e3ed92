"""Warehouse table definitions: schemas, partitioning and sort order."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from skyledger import schemas
from skyledger.functions.times import HOUR, month_key, time_bucket, utc_date
from skyledger.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    struct,
)
from skyledger.sources.warehouse import Table

_CHECK_SCHEMA = struct(rule=STRING, column_name=STRING, failures=LONG)


def _month_of(timestamp_column: str) -> Callable[[], Column]:
    return lambda: month_key(utc_date(timestamp_column))


def _hour_of(timestamp_column: str) -> Callable[[], Column]:
    return lambda: time_bucket(timestamp_column, HOUR).cast("int")


def _per_city_table(name: str, value_schema: StructType) -> Table:
    schema = struct([*struct(city=STRING), *value_schema])
    return Table(name, schema, "part", lambda: F.lit(0), ["city"], in_ranges=False)


def _verdict_schema(**batch_fields: DataType) -> StructType:
    return struct(
        **batch_fields, records=LONG, checks=ArrayType(_CHECK_SCHEMA), status=STRING
    )


OBSERVATIONS = Table(
    "raw_weather",
    schemas.OBSERVATION,
    "month",
    _month_of("timestamp"),
    ["city", "timestamp"],
)

HOURLY_ROLLUP = Table(
    "hourly_rollup",
    schemas.HOURLY_ROLLUP,
    "month",
    lambda: month_key("date"),
    ["city", "date", "hour"],
)

ARCHIVE = Table(
    "weather_history",
    schemas.ARCHIVED_DAY,
    "year",
    lambda: F.year("date"),
    ["city", "date"],
)

DAILY_FACT = Table(
    "daily_fact",
    schemas.DAILY_FACT,
    "month",
    lambda: month_key("date"),
    ["city", "date"],
)

LATEST_FACT = replace(DAILY_FACT, name="latest_fact")

RESPONSES = Table(
    "provider_responses",
    struct(schemas.RESPONSE, request_key=STRING, outcome=STRING, attempt=INT),
    "month",
    _month_of("run_at"),
)

# Every validated batch has a recorded result, which also prevents it from being loaded twice.
RUN_VERDICTS = Table(
    "run_verdicts",
    _verdict_schema(run_at=TIMESTAMP, attempt=INT),
    "month",
    _month_of("run_at"),
)

# Tracks each run's responses at merge time. A run is merged again if its responses change.
MERGED_RUNS = Table(
    "merged_runs",
    struct(run_at=TIMESTAMP, replies=STRING),
    "month",
    _month_of("run_at"),
)

# Tracks which batches of fragments have been ingested into each date of the hourly rollup.
ROLLUP_INGESTIONS = Table(
    "rollup_deliveries",
    struct(delivery=STRING, date=DATE),
    "month",
    lambda: month_key("date"),
)

BATCH_VALIDATION_RESULTS = Table(
    "batch_verdicts",
    _verdict_schema(batch_id=LONG, checked_at=TIMESTAMP),
    "month",
    _month_of("checked_at"),
)

REJECTED_RESPONSES = Table(
    "rejected_responses",
    struct(schemas.RESPONSE, reason=STRING),
    "month",
    _month_of("run_at"),
)

REJECTED_RECORDS = Table(
    "rejected_records",
    struct(schemas.RECORD, reason=STRING, checked_at=TIMESTAMP),
    "month",
    _month_of("checked_at"),
)

STAGING_TESTS = Table(
    "staging_tests",
    struct(_CHECK_SCHEMA, passed=BOOLEAN, checked_at=TIMESTAMP),
    "month",
    _month_of("checked_at"),
)

AVERAGE_HISTORY = Table(
    "running_average_history",
    struct(
        batch_hour=TIMESTAMP,
        city=STRING,
        avg_temperature=DOUBLE,
        avg_humidity=DOUBLE,
        avg_wind_speed=DOUBLE,
        messages=LONG,
    ),
    "month",
    _month_of("batch_hour"),
    ["city", "batch_hour"],
)

# Partitioned by hour so that a micro-batch rewrites little more than the open windows.
WINDOW_AVERAGES = Table(
    "window_averages",
    struct(
        city=STRING,
        window_start=TIMESTAMP,
        messages=LONG,
        avg_temperature=DOUBLE,
        avg_humidity=DOUBLE,
        avg_wind_speed=DOUBLE,
    ),
    "epoch_hour",
    _hour_of("window_start"),
    ["city", "window_start"],
    in_ranges=False,
)

# Partitioned by end hour, so a session moves to later partitions until it closes.
SESSIONS = Table(
    "reporting_sessions",
    struct(city=STRING, started_at=TIMESTAMP, ended_at=TIMESTAMP, messages=LONG),
    "epoch_hour",
    _hour_of("ended_at"),
    ["city", "started_at"],
    in_ranges=False,
)

RUNNING_AVERAGES = _per_city_table(
    "running_averages",
    struct(
        avg_temperature=DOUBLE,
        avg_humidity=DOUBLE,
        avg_wind_speed=DOUBLE,
        batch_id=LONG,
    ),
)

# The snapshot's measures and sort keys. Field order sets the precedence for the latest reading.
_SNAPSHOT_SCHEMA = struct(
    last_updated=TIMESTAMP,
    ingested_at=TIMESTAMP,
    country=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    current_temp=DOUBLE,
    feels_like=DOUBLE,
    current_humidity=INT,
    current_pressure=INT,
    current_wind_speed=DOUBLE,
)

SNAPSHOT = _per_city_table("current_snapshot", _SNAPSHOT_SCHEMA)

# A city's latest message: the sort keys first, then its temperature category and value.
_LATEST_MESSAGE_SCHEMA = struct(
    timestamp=TIMESTAMP,
    earliness=LONG,
    low_shard=LONG,
    low_offset=LONG,
    band=STRING,
    temperature=DOUBLE,
)

CATEGORY_STATE = _per_city_table("band_leads", struct(lead=_LATEST_MESSAGE_SCHEMA))

TABLES_BY_NAME = {
    table.name: table
    for table in (
        OBSERVATIONS,
        HOURLY_ROLLUP,
        ARCHIVE,
        DAILY_FACT,
        LATEST_FACT,
        RESPONSES,
        RUN_VERDICTS,
        MERGED_RUNS,
        ROLLUP_INGESTIONS,
        BATCH_VALIDATION_RESULTS,
        REJECTED_RESPONSES,
        REJECTED_RECORDS,
        STAGING_TESTS,
        AVERAGE_HISTORY,
        WINDOW_AVERAGES,
        SESSIONS,
        RUNNING_AVERAGES,
        SNAPSHOT,
        CATEGORY_STATE,
    )
}

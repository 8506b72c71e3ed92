"""Prepare flat readings for storage: parse timestamps, enrich, apply defaults and validate."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import times, weather
from skyledger.operators.quality import (
    INGEST_RULES,
    Between,
    NotNull,
    violates_any_rule,
    first_violated_rule,
)
from skyledger.schemas import READING

TIME_COLUMNS = ("timestamp", "sunrise", "sunset")

# Observation table constraints: non-null columns and unsigned 8- or 16-bit integer ranges.
STORAGE_RULES = (
    *[NotNull(name) for name in READING.names if name != "data_source"],
    Between("humidity", 0, 255),
    Between("pressure", 0, 65_535),
    Between("wind_direction", 0, 65_535),
    Between("clouds", 0, 255),
)


def parse_times(records: DataFrame) -> DataFrame:
    """Parse the `TIME_COLUMNS` strings as timestamps. Invalid values become null without error."""
    return records.withColumns(
        {name: times.parse_time(F.col(name)) for name in TIME_COLUMNS}
    )


def enrich(readings: DataFrame) -> DataFrame:
    """Add `temperature_f`, `is_daytime` and `temp_category`."""
    temperature = F.col("temperature")
    return readings.withColumns(
        {
            "temperature_f": weather.fahrenheit(temperature),
            "is_daytime": weather.is_daytime(*map(F.col, TIME_COLUMNS)),
            "temp_category": weather.temp_category(temperature),
        }
    )


def apply_defaults(readings: DataFrame, loaded_at: datetime | Column) -> DataFrame:
    """Fill null `data_source` values with the default and set `ingested_at` to the load time."""
    return readings.withColumns(
        {
            "data_source": F.coalesce("data_source", F.lit(weather.DEFAULT_SOURCE)),
            "ingested_at": (
                loaded_at if isinstance(loaded_at, Column) else times.instant(loaded_at)
            ),
        }
    )


def storage_rejection_reason() -> Column:
    """Return why a record cannot be stored, or null if it can. Expects unparsed time strings."""
    timestamp_errors = [
        F.when(times.parse_time(F.col(name)).isNull(), f"valid_time:{name}")
        for name in TIME_COLUMNS
    ]
    return F.coalesce(first_violated_rule(STORAGE_RULES), *timestamp_errors)


def classify_load_outcomes(records: DataFrame) -> DataFrame:
    """Classify each record's expected load outcome as 'stored', 'quarantined' or 'blocked'.

    `reason` is the record's own first violation, so it shows what to fix in a blocked batch.
    """
    blocked_batches = records.where(violates_any_rule()).select(
        "batch_id", F.lit(True).alias("blocked")
    )
    reason = F.coalesce(first_violated_rule(INGEST_RULES), storage_rejection_reason())
    outcome = (
        F.when(F.col("blocked"), "blocked")
        .when(F.col("reason").isNotNull(), "quarantined")
        .otherwise("stored")
    )
    return (
        records.select("batch_id", "record_no", reason.alias("reason"))
        .join(blocked_batches.distinct(), "batch_id", "left")
        .select("batch_id", "record_no", outcome.alias("outcome"), "reason")
    )

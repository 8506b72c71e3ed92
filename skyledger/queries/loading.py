"""Named queries for ingesting readings: polling, parsing, enriching and loading."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import messages, payloads, records
from skyledger.plans import fetch, ingest
from skyledger.queries.parameters import AS_OF
from skyledger.schemas import MESSAGE, PLACE_KEY
from skyledger.session import new_work_path
from skyledger.sources import tables
from skyledger.sources.inputs import (
    read_input,
    read_messages,
    read_observations,
    read_responses,
)
from skyledger.sources.provider import RecordedProvider
from skyledger.sources.warehouse import Warehouse, read_table


def fetch_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll every listed location for each run using recorded responses, and land the results."""
    provider = RecordedProvider(read_input(spark, data_dir, "provider_responses"))
    locations = read_input(spark, data_dir, "poll_locations")
    landed_df = fetch.fetch_payloads(
        locations, provider, provider.runs(), new_work_path(spark, "fetch")
    )
    return landed_df.select(
        "run_at", *PLACE_KEY, "request_key", "outcome", "http_status", "payload"
    )


def flatten_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid provider response into one typed reading."""
    return payloads.flatten_payloads(read_responses(spark, data_dir))


def rejected_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine responses that yield no reading and return them with their rejection reasons."""
    rejected_df = payloads.rejected_payloads(read_responses(spark, data_dir))
    warehouse = Warehouse(spark, new_work_path(spark, "quarantine"))
    quarantined_df = warehouse.append(tables.REJECTED_RESPONSES, rejected_df)
    warehouse.publish()
    return quarantined_df.select("response_id", "run_at", *PLACE_KEY, "reason")


def enrich_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse record timestamps and add Fahrenheit, a daytime flag and a temperature category."""
    enriched_df = records.enrich(
        records.parse_times(read_input(spark, data_dir, "fetched_records"))
    )
    input_columns = [
        "batch_id",
        "record_no",
        "city",
        "temperature",
        *records.TIME_COLUMNS,
    ]
    return enriched_df.select(
        *input_columns, "temperature_f", "is_daytime", "temp_category"
    )


def backfill_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the backfill, classifying each record as stored, quarantined or blocked."""
    return records.classify_load_outcomes(
        read_input(spark, data_dir, "fetched_records")
    )


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each topic message into six typed fields, with nulls for unparseable values."""
    parsed_df = messages.parse_messages(read_messages(spark, data_dir))
    return parsed_df.select("shard", "msg_offset", *MESSAGE.names)


def hourly_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every hourly run into an empty warehouse and return the observation table."""
    target = new_work_path(spark, "ingest")
    ingest.ingest(read_responses(spark, data_dir), target, AS_OF)
    return read_table(spark, target, tables.OBSERVATIONS)


def ingest_and_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the runs on top of stored readings and return the hourly rollup for affected dates."""
    target = new_work_path(spark, "ingest")
    ingest.append_observations(
        read_observations(spark, data_dir), target, mark_stale=False
    )
    ingest.ingest(read_responses(spark, data_dir), target, AS_OF, needs_country=False)
    return read_table(spark, target, tables.HOURLY_ROLLUP).drop("created_at")


def load_fetched_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty warehouse from fetched records and return the observation table."""
    target = new_work_path(spark, "backfill")
    ingest.load_records(read_input(spark, data_dir, "fetched_records"), target, AS_OF)
    return read_table(spark, target, tables.OBSERVATIONS)

"""Named queries for data quality checks and feed health monitoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.weather import ICON_CODES
from skyledger.operators import (
    audits,
    faults,
    messages,
    payloads,
    quality,
    series,
    spatial,
    staging,
)
from skyledger.queries.parameters import AS_OF
from skyledger.sources.inputs import (
    read_archive,
    read_input,
    read_messages,
    read_observations,
    read_responses,
)


def quality_gate_report(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[quality.RowRule] = quality.INGEST_RULES,
) -> DataFrame:
    """Validate each batch of fetched records against `rules` and report which can be loaded."""
    return quality.build_quality_gate_report(
        read_input(spark, data_dir, "fetched_records"), "batch_id", rules
    )


def staging_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six data tests on the staging model."""
    staging_df = staging.latest_per_city(read_observations(spark, data_dir), AS_OF)
    return quality.evaluate_rules(staging_df, quality.STAGING_RULES)


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored readings that violate each rule, by feed and month."""
    return audits.feed_quality(read_observations(spark, data_dir))


def unexpected_values(
    spark: SparkSession,
    data_dir: str,
    column: str = "icon",
    accepted: Sequence = ICON_CODES,
) -> DataFrame:
    """Find values of `column` that are not in `accepted`. Checks icon codes by default."""
    return quality.unexpected_values(
        read_observations(spark, data_dir), column, accepted
    )


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (city, timestamp) keys, distinguishing repeated loads from conflicts."""
    return audits.duplicate_readings(read_observations(spark, data_dir))


def ambiguous_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city names that per-city reports wrongly merge across countries or split by spelling."""
    return audits.ambiguous_city_names(read_observations(spark, data_dir))


def unknown_city_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List requested city names that have no match, with the stored spelling they may refer to."""
    requests = read_input(spark, data_dir, "api_requests")
    return audits.unknown_city_requests(requests, read_observations(spark, data_dir))


def former_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each location's previous coordinates and their distance from the current ones."""
    return spatial.former_positions(read_observations(spark, data_dir))


def ingest_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each hourly run's failures, missed location count and whether it could be loaded."""
    responses = read_responses(spark, data_dir)
    return audits.run_audit(responses, read_input(spark, data_dir, "poll_locations"))


def location_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each location as current, stale, never seen or no longer listed."""
    locations = read_input(spark, data_dir, "poll_locations")
    return audits.location_freshness(
        locations, read_observations(spark, data_dir), AS_OF
    )


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the provider's payload fields, reporting their types and when they first appeared."""
    return payloads.profile_payload_fields(read_responses(spark, data_dir))


def late_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message lateness per hour against a ten-minute threshold."""
    return messages.late_message_report(read_messages(spark, data_dir))


def reconcile_stream_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the message feed with the stored readings, by city and hour."""
    raw_messages = read_messages(spark, data_dir)
    return messages.reconcile_with_store(
        raw_messages, read_observations(spark, data_dir)
    )


def reconcile_archive_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """List archived days that a refresh from stored readings would overwrite, with new values."""
    observations = read_observations(spark, data_dir)
    return audits.reconcile_archive(read_archive(spark, data_dir), observations)


def observation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than two hours in each location's time series, for backfilling."""
    return series.observation_gaps(read_observations(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive readings with identical measurements at each location."""
    return series.stuck_sensor_runs(read_observations(spark, data_dir))


def temperature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperature outliers relative to other readings for the same location and day."""
    return series.temperature_outliers(read_observations(spark, data_dir))


def sensor_fault_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each reading for inconsistent measurements and identify the likely faulty one."""
    return faults.compute_fault_scores(read_observations(spark, data_dir))

"""Observation table maintenance: retention, deduplication, upserts and compaction."""

import math
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import times
from skyledger.functions.columns import checksum
from skyledger.operators import filters, payloads, quality, records
from skyledger.operators.newest import (
    deduplicate_with_counts,
    distinct_readings,
    max_row_per_key,
)
from skyledger.operators.skew import bloom_prefilter
from skyledger.plans import aggregates, current, staleness
from skyledger.plans.horizon import Horizon
from skyledger.schemas import INT, LONG, OBSERVATION, READING, READING_KEY, struct
from skyledger.session import checkpoint, run_concurrently, checkpoint_to_parquet
from skyledger.sources.tables import MERGED_RUNS, OBSERVATIONS
from skyledger.sources.warehouse import (
    Table,
    WriteMetrics,
    Warehouse,
    count_files_per_partition,
)

# A few hundred megabytes of readings per file.
ROWS_PER_FILE = 5_000_000
# Maximum number of hours in an IN filter. Affects performance only, never the result.
_MAX_LISTED_HOURS = 2_000

# Non-key columns of a reading that come from the provider's response.
_VALUE_COLUMNS = [
    name for name in READING.names if name not in (*READING_KEY, "data_source")
]


@dataclass(frozen=True)
class DeduplicationReport:
    """Counts of the rows read, kept and removed during deduplication."""

    rows_read: int
    rows_kept: int
    rows_removed: int


def expire_observations(
    spark: SparkSession, target: str, as_of: datetime, years: int = 2
) -> DataFrame:
    """Delete readings at least `years` calendar years old and return a summary per month.

    Only the partition containing the cutoff can be partially expired, so at most one is rewritten.
    Earlier partitions are dropped and later ones are unchanged. Stale aggregates are refreshed
    first, since they cannot be recomputed for expired dates.
    """
    if years < 1:
        raise ValueError(f"A retention of {years} years would empty the table.")
    aggregates.refresh_stale_dates(spark, target, as_of)
    store = Warehouse.existing(spark, target)
    horizon = Horizon(times.utc(as_of), years)
    cutoff_month = times.month_of(horizon.last_date())
    affected_months = {
        month for month in store.partitions(OBSERVATIONS) if month <= cutoff_month
    }
    expired = (
        store.read(OBSERVATIONS, affected_months)
        .where(~horizon.retains())
        .select("month")
    )
    store.drop(OBSERVATIONS, affected_months - {cutoff_month})
    store.remove(OBSERVATIONS, ~horizon.retains(), {cutoff_month})
    horizon.record(store)
    store.publish()

    retained = store.read(OBSERVATIONS).select("month", "timestamp")
    combined = retained.unionByName(expired, allowMissingColumns=True)
    return combined.groupBy("month").agg(
        F.count("timestamp").alias("rows_kept"),
        F.count_if(F.isnull("timestamp")).alias("rows_expired"),
        F.min("timestamp").alias("oldest_kept"),
    )


def deduplicate_observations(
    spark: SparkSession, target: str, imported: DataFrame | None = None
) -> DeduplicationReport:
    """Deduplicate the observation table, keeping the latest version of each reading.

    Any `imported` observations are merged in during the rewrite; the import is idempotent.
    Derived tables include duplicates in their counts, so changed dates are marked stale for the
    next aggregate refresh, and the daily fact table is fully rebuilt on its next update.
    """
    store = (
        Warehouse.existing(spark, target)
        if imported is None
        else Warehouse(spark, target)
    )
    observations = store.read(OBSERVATIONS).select(*OBSERVATION.names)
    if imported is not None:
        observations = observations.unionByName(imported.select(*OBSERVATION.names))
    metrics = WriteMetrics(
        "copies",
        read=F.sum("copies"),
        kept=F.count("*"),
        changed=staleness.collect_dates(
            F.col("copies") > 1 if imported is None else None
        ),
    )
    sort_columns = [OBSERVATIONS.partition, *OBSERVATIONS.sort_by, "country"]

    def repartition_by_range(df: DataFrame) -> DataFrame:
        return OBSERVATIONS.shape(df, "copies").repartitionByRange(*sort_columns)

    readings = deduplicate_with_counts(observations, repartition_by_range, sort_columns)
    store.replace(OBSERVATIONS, readings, tally=metrics, arranged=True)
    staleness.mark_dates_stale(store, metrics.figures.get("changed", ""))
    staleness.set_load_watermark(store, None)
    store.publish()
    rows_read, rows_kept = (metrics.figures.get(name, 0) for name in ("read", "kept"))
    return DeduplicationReport(rows_read, rows_kept, rows_read - rows_kept)


def upsert_readings(responses: DataFrame, target: str) -> DataFrame:
    """Upsert readings from `responses` by place and timestamp, and return the changed rows.

    Each row's `action` is 'inserted' or 'updated'. Readings identical to the stored ones are
    ignored, and unchanged partitions are not rewritten. Responses that are unusable or violate an
    ingest rule are skipped individually, as are readings past the retention cutoff. Previously
    merged runs are decoded again only if they have responses as recent as an unmerged run's first.
    """
    store = Warehouse(responses.sparkSession, target)
    key_columns = list(READING_KEY)
    runs, pending = _find_unmerged_runs(store, responses)
    valid = (
        payloads.filter_usable_responses(pending)
        .dropna(subset=key_columns)
        .where(~quality.violates_any_rule())
    )
    if horizon := Horizon.of(store):
        valid = valid.where(horizon.retains())
    latest = max_row_per_key(valid, key_columns, ["fetched_at", "response_id"])
    incoming = records.apply_defaults(latest, F.col("fetched_at")).select(
        *OBSERVATION.names
    )
    incoming = checkpoint_to_parquet(incoming, "incoming")

    time_bounds = filters.get_time_bounds(incoming, "timestamp")
    stored_in_range = filters.between(store.read(OBSERVATIONS), *time_bounds)
    candidates = bloom_prefilter(stored_in_range, incoming.select(*key_columns))
    values = F.struct(*_VALUE_COLUMNS)
    stored_values = F.col("stored")
    existing = distinct_readings(candidates, _VALUE_COLUMNS).select(
        *key_columns, values.alias("stored")
    )
    action = F.when(stored_values.isNull(), "inserted").when(
        stored_values != values, "updated"
    )
    compared = incoming.join(existing, key_columns, "left").select(
        *OBSERVATION.names, action.alias("action")
    )
    changes = checkpoint_to_parquet(compared.dropna(subset="action"), "changes")
    time_predicate = F.col("timestamp").between(*time_bounds) & _build_hour_predicate(
        changes
    )
    metrics = staleness.change_metrics()
    run_concurrently(
        store.spark,
        lambda: store.upsert(
            OBSERVATIONS, changes, key_columns, time_predicate, metrics
        ),
        lambda: store.append(MERGED_RUNS, runs),
        lambda: current.apply_inserts(store, changes),
    )
    staleness.record_changes(store, metrics)
    store.publish()
    return changes


def compact(
    spark: SparkSession, target: str, table: Table, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Compact each partition that has more files than `rows_per_file` requires.

    Hourly appends create many small files. Compaction changes no rows, and a second run is a no-op.
    Return each partition's row and file counts before and after.
    """
    if rows_per_file < 1:
        raise ValueError("A file must hold at least one row.")
    store = Warehouse.existing(spark, target)
    existing = store.read(table)
    row_counts = _count_rows_per_partition(existing, table)
    file_counts = count_files_per_partition(existing)
    files_needed = {
        partition: math.ceil(count / rows_per_file)
        for partition, count in row_counts.items()
    }
    if to_compact := {
        partition: n
        for partition, n in files_needed.items()
        if file_counts[partition] > n
    }:
        store.refile(table, existing, to_compact)
        store.publish()
    compacted = store.read(table, to_compact)
    stats = {
        "rows_before": row_counts,
        "rows_after": row_counts | _count_rows_per_partition(compacted, table),
        "files_before": file_counts,
        "files_after": {**file_counts, **count_files_per_partition(compacted)},
    }
    partitions = sorted(row_counts)
    columns = {
        name: [counts[partition] for partition in partitions]
        for name, counts in stats.items()
    }
    schema = struct(**{table.partition: INT}, **dict.fromkeys(stats, LONG))
    return spark.createDataFrame(
        pa.table({table.partition: partitions} | columns), schema
    )


def _build_hour_predicate(readings: DataFrame) -> Column:
    """Build a predicate covering all `readings`. A late reading adds one hour, not a whole range."""
    hour = times.time_bucket("timestamp", times.HOUR)
    hours = [
        row[0] for row in readings.select(hour).distinct().take(_MAX_LISTED_HOURS + 1)
    ]
    return hour.isin(*hours) if len(hours) <= _MAX_LISTED_HOURS else F.lit(True)


def _count_rows_per_partition(df: DataFrame, table: Table) -> dict[int, int]:
    return dict(df.groupBy(table.partition).count().collect())


def _find_unmerged_runs(
    store: Warehouse, responses: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the new or changed runs, and all responses fetched since their earliest response.

    Responses from other runs are included so a late-arriving run cannot overwrite a correction.
    """
    fetched = responses.dropna(subset=["run_at", "fetched_at"])
    response_checksum = checksum("response_id", "fetched_at")
    runs = checkpoint(
        fetched.groupBy("run_at")
        .agg(
            response_checksum.alias("replies"), F.min("fetched_at").alias("first_reply")
        )
        .join(store.read(MERGED_RUNS), ["run_at", "replies"], "left_anti")
    )
    earliest_micros = runs.agg(F.unix_micros(F.min("first_reply"))).first()[0]
    # A literal bound allows predicate pushdown, so the scan skips the payloads of earlier runs.
    lower_bound = F.timestamp_micros(F.lit(earliest_micros).cast("long"))
    return runs, fetched.where(F.col("fetched_at") >= lower_bound)

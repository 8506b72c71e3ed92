"""Load hourly runs and backlogs of flat records into the observation table.

Each load commits its validation results, quarantined rows and readings together. Batches that
already have a validation result are skipped, so loads are idempotent across failures and reruns.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import times
from skyledger.operators import filters, payloads, quality, records
from skyledger.plans import aggregates, current, staleness
from skyledger.schemas import RECORD, RESPONSE
from skyledger.session import checkpoint, run_concurrently, checkpoint_to_parquet
from skyledger.sources import tables
from skyledger.sources.warehouse import Table, WriteMetrics, Warehouse

# Key of the responses validated and loaded as one batch. External responses count as attempt 1.
RUN_BATCH_KEY = ("run_at", "attempt")
RETRY_INTERVAL = timedelta(minutes=5)


@dataclass(frozen=True)
class LoadReport:
    """Row and batch counts for one load. Rule violations are in the validation result tables."""

    rows_inserted: int = 0
    rows_quarantined: int = 0
    batches_passed: int = 0
    batches_blocked: int = 0
    batches_empty: int = 0


def ingest(
    responses: DataFrame,
    target: str,
    as_of: datetime,
    runs: Collection[datetime] | None = None,
    rules: Sequence[quality.RowRule] = quality.INGEST_RULES,
    needs_country: bool = True,
) -> LoadReport:
    """Load pending runs, then refresh the hourly and daily aggregates for the affected dates.

    Also completes the refresh of any earlier call that was interrupted between the two steps.
    """
    report = load_runs(responses, target, runs, rules, needs_country)
    aggregates.refresh_stale_dates(responses.sparkSession, target, as_of)
    return report


def load_runs(
    responses: DataFrame,
    target: str,
    runs: Collection[datetime] | None = None,
    rules: Sequence[quality.RowRule] = quality.INGEST_RULES,
    needs_country: bool = True,
) -> LoadReport:
    """Load provider responses for `runs` (default: all), one batch per run and attempt.

    Unusable responses are quarantined without blocking their batch. A reading that violates any
    of the `rules` blocks its whole batch; other batches still load. Rules may also reference the
    derived columns from `records.enrich`, which are not stored. If `needs_country` is true,
    readings with a null country are also quarantined.
    """
    store = Warehouse(responses.sparkSession, target)
    decoded = records.enrich(
        payloads.decode_responses(_get_pending_responses(store, responses, runs))
    )
    null_country_reason = F.when(
        F.isnull("country") & F.lit(needs_country), "not_null:country"
    )
    decoded = decoded.withColumns(
        {
            "batch": F.struct(*RUN_BATCH_KEY),
            "usable": payloads.is_usable(),
            "reason": F.coalesce("reason", null_country_reason),
        }
    )
    is_usable = F.col("usable")
    is_storable = F.isnull("reason")
    # Parse each payload only once, and keep the raw payload only for quarantined rows.
    decoded = decoded.withColumn("payload", F.when(~is_storable, F.col("payload")))
    decoded = checkpoint_to_parquet(decoded, "replies")

    validation_results = quality.validate_batches(
        decoded, "batch", rules, is_usable
    ).select("*", "batch.*")
    validation_results = store.append(tables.RUN_VERDICTS, validation_results)
    accepted = _exclude_blocked_batches(
        decoded.where(is_usable), validation_results, *RUN_BATCH_KEY
    )
    observations = records.apply_defaults(accepted.where(is_storable), load_time())
    rejected = decoded.where(~is_usable).unionByName(accepted.where(~is_storable))
    return _commit_load(
        store, validation_results, observations, tables.REJECTED_RESPONSES, rejected
    )


def load_time() -> Column:
    """Return a response's logical load time: its run time plus `RETRY_INTERVAL` per retry."""
    return F.col("run_at") + (F.col("attempt") - 1) * F.lit(RETRY_INTERVAL)


def load_records(
    backlog: DataFrame, target: str, as_of: datetime, retry_blocked: bool = False
) -> LoadReport:
    """Load flat records, one batch per `batch_id`, using `as_of` as the load time.

    Each record is blocked with its whole batch, quarantined for violating the table's constraints,
    or stored. Affected dates are marked stale for the next aggregate refresh. With `retry_blocked`,
    batches that have only ever been blocked are revalidated, for example after a data fix.
    """
    store = Warehouse(backlog.sparkSession, target)
    checked_at = times.instant(as_of)
    processed_batches = store.read(tables.BATCH_VALIDATION_RESULTS)
    if retry_blocked:
        processed_batches = processed_batches.where(F.col("status") != "blocked")
    pending = checkpoint(
        backlog.select(*RECORD.names)
        .join(processed_batches, "batch_id", "left_anti")
        .withColumns(
            {"reason": records.storage_rejection_reason(), "checked_at": checked_at}
        )
    )
    validation_results = store.append(
        tables.BATCH_VALIDATION_RESULTS,
        quality.validate_batches(pending, "batch_id").withColumn(
            "checked_at", checked_at
        ),
    )
    accepted = _exclude_blocked_batches(pending, validation_results, "batch_id")
    is_storable = F.col("reason").isNull()
    observations = records.apply_defaults(
        records.parse_times(accepted.where(is_storable)), as_of
    )
    rejected = accepted.where(~is_storable)
    return _commit_load(
        store, validation_results, observations, tables.REJECTED_RECORDS, rejected
    )


def append_observations(
    observations: DataFrame, target: str, mark_stale: bool = True
) -> int:
    """Append already processed observations unchanged, e.g. for an import. Return the row count.

    If `mark_stale` is false, the derived tables are assumed to include them already.
    """
    store = Warehouse(observations.sparkSession, target)
    metrics = staleness.change_metrics()
    _insert(store, observations, metrics)
    if mark_stale:
        staleness.record_changes(store, metrics)
    store.publish()
    return metrics.figures.get("readings", 0)


def _get_pending_responses(
    store: Warehouse, responses: DataFrame, runs: Collection[datetime] | None
) -> DataFrame:
    """Return the responses in `runs` whose batch has no validation result yet."""
    run_at, first_attempt = F.col("run_at"), F.lit(1)
    attempt = F.coalesce("attempt", first_attempt).alias("attempt")
    if "attempt" not in responses.columns:
        responses = responses.withColumn("attempt", first_attempt)
    responses = responses.select(*RESPONSE.names, attempt)
    if runs is not None:
        responses = responses.where(run_at.isin(*map(times.utc, runs)))
    if not store.folders(tables.RUN_VERDICTS):
        return responses
    processed_batches = store.read(tables.RUN_VERDICTS).select(run_at, attempt)
    pending = responses.join(processed_batches, list(RUN_BATCH_KEY), "left_anti")
    # Literal bounds allow predicate pushdown, so the scan skips the payloads of earlier runs.
    return pending.where(run_at.between(*filters.get_time_bounds(pending, "run_at")))


def _exclude_blocked_batches(
    df: DataFrame, validation_results: DataFrame, *batch_key: str
) -> DataFrame:
    return df.join(
        validation_results.where(F.col("status") == "blocked"),
        list(batch_key),
        "left_anti",
    )


def _insert(store: Warehouse, observations: DataFrame, metrics: WriteMetrics) -> None:
    current.apply_inserts(
        store, store.append(tables.OBSERVATIONS, observations, metrics)
    )


def _commit_load(
    store: Warehouse,
    validation_results: DataFrame,
    observations: DataFrame,
    quarantine_table: Table,
    rejected: DataFrame,
) -> LoadReport:
    """Write the observations and rejected rows, and commit them with the validation results."""
    insert_metrics = staleness.change_metrics()
    quarantine_metrics = WriteMetrics(rows=F.count("*"))
    *_, status_counts = run_concurrently(
        store.spark,
        lambda: _insert(store, observations, insert_metrics),
        lambda: store.append(quarantine_table, rejected, quarantine_metrics),
        lambda: validation_results.groupBy("status").count().collect(),
    )
    inserted = staleness.record_changes(store, insert_metrics)
    quarantined = quarantine_metrics.figures.get("rows", 0)
    store.publish()
    batch_counts = {f"batches_{status}": count for status, count in status_counts}
    return LoadReport(inserted, quarantined, **batch_counts)

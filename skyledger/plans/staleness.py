"""Track which derived data needs refreshing after changes to the observation table.

This metadata is committed together with each change, so pending refreshes survive a restart.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions import times
from skyledger.sources.warehouse import WriteMetrics, Warehouse

_STALE_DATES_KEY = "stale_dates"
_LOAD_WATERMARK_KEY = "daily_fact_loaded_until"


def change_metrics() -> WriteMetrics:
    """Create the write metrics required by `record_changes`."""
    return WriteMetrics(
        readings=F.count("*"),
        dates=collect_dates(),
        loaded=F.min(F.unix_micros("ingested_at")),
    )


def collect_dates(condition: Column | None = None) -> Column:
    """Aggregate the distinct dates of readings matching `condition`, for `mark_dates_stale`."""
    reading_date = times.utc_date("timestamp")
    dates = F.collect_set(
        reading_date if condition is None else F.when(condition, reading_date)
    )
    return F.array_join(dates.cast("array<string>"), " ")


def record_changes(store: Warehouse, metrics: WriteMetrics) -> int:
    """Record the inserted or updated readings described by `metrics` and return their count.

    Their dates are marked stale for the next aggregate refresh. If they fall at or before the daily
    fact table's load watermark, e.g. when an old run is loaded late, it is rewound to include them.
    """
    if not metrics.figures:
        return 0
    mark_dates_stale(store, metrics.figures["dates"])
    if watermark := get_load_watermark(store):
        set_load_watermark(
            store, min(watermark, times.from_micros(metrics.figures["loaded"] - 1))
        )
    return metrics.figures["readings"]


def mark_dates_stale(store: Warehouse, dates: str) -> None:
    """Mark the space-separated `dates` as needing a refresh of the hourly rollup and archive."""
    store.marks[_STALE_DATES_KEY] = sorted(
        {*store.marks.get(_STALE_DATES_KEY, []), *dates.split()}
    )


def pop_stale_dates(store: Warehouse) -> list[date]:
    """Remove and return the stale dates. The removal is committed when `store` is published."""
    return [
        date.fromisoformat(iso_date)
        for iso_date in store.marks.pop(_STALE_DATES_KEY, [])
    ]


def get_load_watermark(store: Warehouse) -> datetime | None:
    """Return the load time up to which the daily fact table is complete, or None if unset."""
    iso_timestamp = store.marks.get(_LOAD_WATERMARK_KEY)
    return datetime.fromisoformat(iso_timestamp) if iso_timestamp else None


def set_load_watermark(store: Warehouse, watermark: datetime | None) -> None:
    """Set the daily fact table's watermark. None forces a full rebuild on the next update."""
    store.marks[_LOAD_WATERMARK_KEY] = watermark.isoformat() if watermark else None

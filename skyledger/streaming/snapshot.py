"""Maintain the current conditions snapshot as observations are inserted."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import filters, reports
from skyledger.plans.current import get_latest_entries
from skyledger.sources.tables import SNAPSHOT
from skyledger.streaming import sources
from skyledger.streaming.run import Run, Stream
from skyledger.streaming.sinks import ChangeLog

_SNAPSHOT_TO_READING_NAMES = {
    snapshot_col: reading_col
    for reading_col, snapshot_col in reports.SNAPSHOT_COLUMN_NAMES.items()
}
_READING_COLUMNS = [
    _SNAPSHOT_TO_READING_NAMES.get(name, name) for name in SNAPSHOT.schema.names
]


def start_snapshot(
    spark: SparkSession,
    source: str,
    change_log: ChangeLog,
    run: Run,
    clock: Callable[[], datetime] = lambda: datetime.now(UTC),
) -> Stream:
    """Write each batch's latest reading per city, within an hour of `clock()`, to `change_log`.

    `source` is an append-only directory of observations or a warehouse. For a warehouse, only
    published loads are read.
    """
    write_batch = change_log.writer(spark, SNAPSHOT)

    def filter_fresh_readings(readings: DataFrame) -> DataFrame:
        return filters.filter_trailing_window(
            readings, clock(), reports.FRESHNESS_WINDOW
        ).select(*_READING_COLUMNS)

    def write_latest_entries(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(get_latest_entries(filter_fresh_readings(batch_df)), batch_id)

    # The clock only advances, so rows that are stale at startup can be filtered out in the scan.
    return sources.start_insert_stream(
        spark, source, run, filter_fresh_readings, write_latest_entries
    )


def read_snapshot(spark: SparkSession, change_log: ChangeLog) -> DataFrame:
    """Return the current row per city. A late-arriving older reading never replaces a newer one."""
    return change_log.current(spark, SNAPSHOT).select(
        "city", *reports.SNAPSHOT_COLUMN_NAMES.values()
    )

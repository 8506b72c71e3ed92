"""Streaming query configuration and monitoring: checkpoints, triggers, watermarks and salting."""

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skyledger.functions import times
from skyledger.sources.files import Folder

MAX_OUT_OF_ORDER_DELAY = timedelta(minutes=1)
HOT_CITY_SALT_BUCKETS = 64

# Spark retains progress for the last 100 batches, which take longer than this interval to run.
_POLL_INTERVAL_SECONDS = 5
_HOT_CITIES_FILE = "busy_cities.json"
_DROPPED_ROWS_FILE = "rows_left_out.txt"


class RowsOutOfOrder(RuntimeError):
    """Raised when valid rows are read after the watermark has already evicted their state."""


class Stream:
    """A running `StreamingQuery` that fails instead of silently dropping rows.

    If the watermark has dropped a row, waiting on the query stops it and raises `RowsOutOfOrder`.
    The error is persisted in `checkpoint` and re-raised on every start, so a restart cannot hide it.
    """

    def __init__(self, writer: DataStreamWriter, checkpoint: Folder):
        if checkpoint.has(_DROPPED_ROWS_FILE):
            raise RowsOutOfOrder(checkpoint.read(_DROPPED_ROWS_FILE))
        self._query: StreamingQuery = writer.start()
        self._checkpoint = checkpoint

    def __getattr__(self, name: str):
        return getattr(self._query, name)

    def awaitTermination(self, timeout: int | None = None) -> bool:
        """Wait for termination, or for `timeout` seconds. Return whether the query terminated."""
        while True:
            try:
                terminated = self._query.awaitTermination(
                    timeout or _POLL_INTERVAL_SECONDS
                )
            finally:
                self._check()
            if terminated or timeout:
                return terminated

    def processAllAvailable(self) -> None:
        """Block until all available source data has been processed."""
        try:
            self._query.processAllAvailable()
        finally:
            self._check()

    def _check(self) -> None:
        for progress in self._query.recentProgress:
            if any(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            ):
                error_message = (
                    f"Batch {progress.batchId} left out rows that were read too far out of order. "
                    "To count them, replay the source into a new sink and checkpoint. "
                    f"To go on without them, remove {self._checkpoint.path}/{_DROPPED_ROWS_FILE}."
                )
                if not self._checkpoint.has(_DROPPED_ROWS_FILE):
                    self._checkpoint.create(_DROPPED_ROWS_FILE, error_message)
                self._query.stop()
                raise RowsOutOfOrder(error_message)


@dataclass(frozen=True)
class Run:
    """Configuration for one streaming query. Restarting with the same `checkpoint` resumes it.

    `every` is the trigger interval. If unset, the query processes the available data and stops.
    `disorder` is how far out of arrival order rows may be read, e.g. when one shard lags behind
    another. Joins and deduplication salt the messages of `busy_cities` to reduce skew.
    """

    checkpoint: str
    every: timedelta | None = None
    disorder: timedelta = MAX_OUT_OF_ORDER_DELAY
    busy_cities: Collection[str] = ()

    def as_first_started(self, spark: SparkSession) -> "Run":
        """Return a copy with the checkpoint's hot cities, persisting them on the first start.

        Join state is keyed by salt, so the list cannot change across restarts.
        """
        checkpoint_dir = Folder(spark, self.checkpoint)
        if not checkpoint_dir.has(_HOT_CITIES_FILE):
            checkpoint_dir.create(
                _HOT_CITIES_FILE, json.dumps(sorted(self.busy_cities))
            )
        return replace(
            self, busy_cities=json.loads(checkpoint_dir.read(_HOT_CITIES_FILE))
        )

    def timely(
        self,
        stream: DataFrame,
        max_delay: timedelta,
        event_time_col: str = "timestamp",
        arrival_time_col: str = "arrived_at",
    ) -> DataFrame:
        """Apply `filter_on_time_rows` and set a watermark.

        A watermark alone drops a late row only if an earlier batch advanced it, and one future-dated
        row would advance it too far. Filtering on each row's delay is independent of batch
        boundaries. The watermark trails every row that can still pass, so it only evicts state.
        """
        on_time_df = filter_on_time_rows(
            stream, max_delay, event_time_col, arrival_time_col
        )
        return on_time_df.withWatermark(
            event_time_col, format_interval(max_delay + self.disorder)
        )

    def message_part(self) -> Column:
        """Return a message's salt bucket within its city, for use as an additional key."""
        return F.pmod(F.hash("shard", "msg_offset"), self._parts()).alias("part")

    def every_part(self) -> Column:
        """Explode to one row per salt bucket of the city, for the other side of a salted join."""
        return F.explode(F.sequence(F.lit(0), self._parts() - 1))

    def append(
        self, df: DataFrame, path: str, partition_cols: Sequence[str] = ()
    ) -> Stream:
        """Append a stream to a Parquet table with exactly-once semantics."""
        writer = (
            self._writer(df)
            .partitionBy(*partition_cols)
            .format("parquet")
            .option("path", path)
        )
        return Stream(writer, Folder(df.sparkSession, self.checkpoint))

    def each_batch(
        self,
        df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> Stream:
        """Start a query that calls `write_batch` with each micro-batch and its batch ID."""
        writer = self._writer(df).outputMode(mode).foreachBatch(write_batch)
        return Stream(writer, Folder(df.sparkSession, self.checkpoint))

    def _parts(self) -> Column:
        return F.when(
            F.col("city").isin(*self.busy_cities), HOT_CITY_SALT_BUCKETS
        ).otherwise(1)

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        writer = df.writeStream.option("checkpointLocation", self.checkpoint)
        if self.every is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=format_interval(self.every))


def filter_on_time_rows(
    df: DataFrame,
    max_delay: timedelta,
    event_time_col: str = "timestamp",
    arrival_time_col: str = "arrived_at",
) -> DataFrame:
    """Keep rows with a non-null city that arrived 0 to `max_delay` after their event time."""
    delay = times.seconds_between(event_time_col, arrival_time_col)
    return df.dropna(subset="city").where(delay.between(0, max_delay.total_seconds()))


def format_interval(duration: timedelta) -> str:
    """Format `duration` as an interval string for watermarks, windows and triggers."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"

"""Idempotent change log sinks. A batch that Spark retries after a restart adds no duplicates."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.plans import per_city
from skyledger.schemas import LONG, conform_to_schema, struct
from skyledger.session import cached
from skyledger.sources.database import read_jdbc_partitioned
from skyledger.sources.files import Folder
from skyledger.sources.warehouse import Table, Warehouse, read_table

BatchWriter = Callable[[DataFrame, int], None]

_LAST_BATCH_KEY = "last_batch"


def make_idempotent_writer(
    warehouse: Warehouse, apply_batch: BatchWriter
) -> BatchWriter:
    """Wrap `apply_batch` to publish its changes with the batch ID and skip published batches."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > warehouse.marks.get(_LAST_BATCH_KEY, -1):
            apply_batch(batch_df, batch_id)
            warehouse.marks[_LAST_BATCH_KEY] = batch_id
            warehouse.publish()

    return write_batch


class ChangeLog(Protocol):
    """An append-only table of each micro-batch's changes, with a `batch_id` column."""

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a batch's rows unless they have already been written."""

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read all entries, with the columns of `schema` plus `batch_id`."""

    def writer(self, spark: SparkSession, table: Table) -> BatchWriter:
        """Return a batch writer for one stream run. `table` defines which entries supersede others."""

    def current(self, spark: SparkSession, table: Table) -> DataFrame:
        """Return the entries that have not been superseded."""


@dataclass(frozen=True)
class FolderLog:
    """A Parquet change log with one directory per batch, visible only once fully written.

    `path` is also a warehouse that holds the current entries as a table.
    """

    path: str

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        log_dir = Folder(batch_df.sparkSession, self.path)
        batch_dir = f"batch_id={batch_id}"
        if log_dir.has(batch_dir):
            # The batch must still be evaluated for Spark to commit the streaming state.
            batch_df.write.format("noop").mode("append").save()
            return
        with log_dir.drafting(batch_dir) as staging_path:
            batch_df.write.parquet(staging_path)

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        batch_glob = f"{self.path}/batch_id=*"
        reader = spark.read.schema(struct(schema, batch_id=LONG))
        if not Folder(spark, batch_glob).exists():
            return reader.parquet()
        return reader.option("basePath", self.path).parquet(batch_glob)

    def writer(self, spark: SparkSession, table: Table) -> BatchWriter:
        warehouse = Warehouse(spark, self.path)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.write(batch_df, batch_id)
            entries = self.read_batch(spark, batch_df.schema, batch_id)
            per_city.update(
                warehouse, table, entries.withColumn("batch_id", F.lit(batch_id))
            )
            warehouse.publish()

        return write_batch

    def current(self, spark: SparkSession, table: Table) -> DataFrame:
        return read_table(spark, self.path, table)

    def read_batch(
        self, spark: SparkSession, schema: StructType, batch_id: int
    ) -> DataFrame:
        """Read one batch without listing the other batch directories."""
        return spark.read.schema(schema).parquet(f"{self.path}/batch_id={batch_id}")


@dataclass(frozen=True)
class JdbcLog:
    """A change log in a database table, which is created if it does not exist.

    A retried batch inserts only the rows whose `key` was not written by an earlier attempt.
    `options` are passed to Spark's JDBC source, e.g. credentials or `numPartitions` to limit connections.
    """

    url: str = field(repr=False)
    table: str
    key: Sequence[str] = ("city",)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            batch_df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        ) as entries:
            self._append(entries.limit(0))
            log_df = batch_df.sparkSession.read.options(**self.options).jdbc(
                self.url, self.table
            )
            existing_df = log_df.where(F.col("batch_id") == batch_id)
            join_conditions = [
                entries[name].eqNullSafe(existing_df[name]) for name in self.key
            ]
            self._append(entries.join(existing_df, join_conditions, "left_anti"))

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        entries = read_jdbc_partitioned(
            spark, self.url, self.table, "batch_id", self.options
        )
        return conform_to_schema(entries, struct(schema, batch_id=LONG))

    def writer(self, spark: SparkSession, table: Table) -> BatchWriter:
        return self.write

    def current(self, spark: SparkSession, table: Table) -> DataFrame:
        return per_city.get_latest_per_city(table, self.read(spark, table.schema))

    def _append(self, df: DataFrame) -> None:
        df.write.options(**self.options).jdbc(self.url, self.table, mode="append")

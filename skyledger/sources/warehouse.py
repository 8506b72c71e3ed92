"""Partitioned Parquet tables with copy-on-write updates and atomic manifest commits.

Overwriting Parquet in place loses rows if the job fails, and retrying an append duplicates them.
Instead, Spark writes every change to a new folder, and the job commits by publishing a small
manifest that lists the active folders:

    <root>/raw_weather/write=append-<id>/month=202602/part-....parquet
    <root>/_manifests/0000000007.json

Readers see the previous version until the commit, so a failed job has no visible effect. This
module never deletes files; `unused_folders` lists the paths eligible for external cleanup.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.operators.skew import fits_broadcast, bloom_prefilter
from skyledger.schemas import INT, STRING, conform_to_schema, struct
from skyledger.session import configure
from skyledger.sources.catalog import Mirror, Namespace
from skyledger.sources.files import Folder

MANIFESTS_DIR = "_manifests"

_NULL_PARTITION = "=__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Table:
    """A table definition: schema, integer partition column and sort order within files."""

    name: str
    schema: StructType
    partition: str
    partition_value: Callable[[], Column]
    sort_by: Sequence[str] = ()
    # Range partitioning needs a sampling pass, which is not worth it for small streaming writes.
    in_ranges: bool = True

    def folder_columns(self) -> list[str]:
        """Return the two partition columns encoded in a row's folder path."""
        return ["write", self.partition]

    def stored_schema(self) -> StructType:
        """Return the table schema with the `folder_columns` appended."""
        return struct(self.schema, write=STRING, **{self.partition: INT})

    def shape(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Conform `df` to the table schema plus `extra_columns`, and add the partition column."""
        schema = struct([*self.schema, *[df.schema[name] for name in extra_columns]])
        return conform_to_schema(df, schema).withColumn(
            self.partition, self.partition_value()
        )

    def arrange(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Conform `df` to the table schema and repartition it to write few, evenly sized files."""
        df = self.shape(df, *extra_columns)
        if not (self.sort_by and self.in_ranges):
            return df.hint("rebalance", self.partition)
        return self.cut_into_ranges(df)

    def cut_into_ranges(self, df: DataFrame, *num_partitions: int) -> DataFrame:
        """Range-partition `df` in table sort order. Spark chooses `num_partitions` if omitted.

        This gives each file its own key range and splits a skewed month or city evenly. The source
        partition ID is the last range key, so large runs of duplicate keys are split as well.
        """
        return (
            df.withColumn("_origin", F.spark_partition_id())
            .repartitionByRange(
                *num_partitions, self.partition, *self.sort_by, "_origin"
            )
            .drop("_origin")
        )


class WriteMetrics:
    """Aggregate metrics collected during a write to avoid a second scan.

    Aggregates may reference `extra_columns`, which are not persisted. After the write, `figures`
    maps each metric name to its value, or is empty if no rows were written.
    """

    def __init__(self, *extra_columns: str, **aggregates: Column):
        self.further_columns = extra_columns
        self.aggregates = [
            aggregate.alias(name) for name, aggregate in aggregates.items()
        ]
        self.figures: dict = {}


class ConcurrentUpdate(RuntimeError):
    """Raised when another job commits first. Nothing was published, so it is safe to retry."""


class Warehouse:
    """A snapshot of the tables under `root`, latest or at `version`, plus uncommitted changes.

    `marks` holds small JSON metadata, such as job progress, that is committed together with the
    tables. Concurrent steps may share an instance as long as they use different tables.
    """

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        self._manifests = Folder(spark, f"{self.root}/{MANIFESTS_DIR}")
        name = (
            _manifest_name(version) if version else self._manifests.last_name("*.json")
        )
        manifest = json.loads(self._manifests.read(name)) if name else {}
        self.version: int = manifest.get("version", 0)
        self.marks: dict = manifest.get("marks", {})
        self._folders: dict[str, list[str]] = manifest.get("folders", {})
        self._appended: dict[str, list[str]] = {}

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Open an existing warehouse, raising rather than treating a mistyped path as empty."""
        warehouse = cls(spark, root)
        if not warehouse.version:
            raise FileNotFoundError(f"{root} is not a warehouse.")
        return warehouse

    def publish(self) -> None:
        """Commit all pending changes atomically, then sync the registered catalog tables."""
        manifest = {
            "version": self.version + 1,
            "marks": self.marks,
            "appended": self._appended,
            "folders": self._folders,
        }
        try:
            self._manifests.create(
                _manifest_name(self.version + 1), json.dumps(manifest, indent=1)
            )
        except FileExistsError as exc:
            raise ConcurrentUpdate(f"{self.root} changed while this job ran.") from exc
        self.version, self._appended = self.version + 1, {}
        for name, folders in self._folders.items():
            if (mirror := Mirror(self.spark, f"{self.root}/{name}")).exists():
                mirror.show(folders)

    def register(self, table: Table, namespace: Namespace, name: str) -> str:
        """Register a published table as a catalog view and return its fully qualified name.

        The view reflects later commits from any job that uses the same catalog.
        """
        mirror = Mirror(self.spark, self.location(table))
        if not mirror.exists():
            mirror.create(table.stored_schema(), table.folder_columns())
        mirror.show(self.folders(table))
        columns = ", ".join(
            f"`{column}`" for column in [*table.schema.names, table.partition]
        )
        return namespace.publish_view(name, f"SELECT {columns} FROM {mirror.view}")

    def read(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read all or selected partitions, with the partition column. Empty if never written."""
        return self._scan(table, self.folders(table, partitions))

    def partitions(self, table: Table) -> set[int]:
        """Return the values of the non-empty partitions."""
        return set(map(_parse_partition_value, self.folders(table)))

    def folders(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> list[str]:
        """Return the active folders, relative to `location`."""
        active = self._folders.get(table.name, [])
        return [
            folder
            for folder in active
            if partitions is None or _parse_partition_value(folder) in partitions
        ]

    def unused_folders(self, table: Table) -> list[str]:
        """Return the paths of superseded folders and those written by a job but not committed."""
        base = Folder(self.spark, self.location(table))
        active = set(self.folders(table))
        written = [
            name
            for write_dir in base.names("write=*")
            for name in self._written(table, write_dir)
        ]
        return [f"{base.path}/{folder}" for folder in written if folder not in active]

    def location(self, table: Table) -> str:
        """Return the table's base path."""
        return f"{self.root}/{table.name}"

    def appended_since(self, table: Table, version: int) -> DataFrame:
        """Return the rows appended by commits after `version`, excluding rewrites."""
        if not version:
            return self.read(table)
        return self._scan(table, self._appended_folders(table, version))

    def split_at(self, table: Table, version: int) -> tuple[DataFrame, DataFrame]:
        """Split the table into rows from folders appended after `version` and all other rows."""
        active = set(self.folders(table))
        appended = set(self._appended_folders(table, version))
        return self._scan(table, sorted(active & appended)), self._scan(
            table, sorted(active - appended)
        )

    def append(
        self, table: Table, df: DataFrame, tally: WriteMetrics | None = None
    ) -> DataFrame:
        """Append `df`, creating the table if needed, and return the written rows."""
        return self._scan(table, self._write_arranged(table, df, "append", (), tally))

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection[int] | None = None,
        tally: WriteMetrics | None = None,
        arranged: bool = False,
    ) -> DataFrame:
        """Overwrite `partitions`, or the whole table, with `df` and return the written rows.

        Set `arranged` to skip the shuffle if `df` is already conformed and range-partitioned.
        """
        superseded = self.folders(table, partitions)
        new_folders = self._write_arranged(
            table, df, "rewrite", superseded, tally, arranged
        )
        return self._scan(table, new_folders)

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        key_columns: Sequence[str],
        key_filter: Column | None = None,
        tally: WriteMetrics | None = None,
    ) -> DataFrame:
        """Upsert `df` on `key_columns` and return the written rows.

        Only folders with matching keys are rewritten, with no shuffle if the keys can be broadcast.
        All incoming keys must satisfy `key_filter`; existing rows that do not are never shuffled.
        """
        existing_folders = self.folders(table)
        new_folders = self._write_arranged(table, df, "append", (), tally)
        partitions = set(map(_parse_partition_value, new_folders))
        written_df = self._scan(table, new_folders)
        if candidates := [
            folder
            for folder in existing_folders
            if _parse_partition_value(folder) in partitions
        ]:
            key_filter = F.lit(True) if key_filter is None else key_filter
            self._remove_keys(
                table, candidates, written_df.select(*key_columns), key_filter
            )
        return written_df

    def refile(self, table: Table, df: DataFrame, max_files: Mapping[int, int]) -> None:
        """Compact `df`, rewriting each partition in `max_files` into at most that many files."""
        partition = F.col(table.partition)
        single_file_df = df.where(
            partition.isin(*[value for value in max_files if max_files[value] == 1])
        )
        multi_file_dfs = [
            table.cut_into_ranges(df.where(partition == value), num_files)
            for value, num_files in max_files.items()
            if num_files > 1
        ]
        compacted_df = reduce(
            DataFrame.union, multi_file_dfs, single_file_df.repartition(partition)
        )
        self._write(table, compacted_df, "rewrite", self.folders(table, max_files))

    def remove(
        self, table: Table, condition: Column, partitions: Collection[int]
    ) -> None:
        """Delete rows matching `condition` from `partitions`, rewriting only affected folders."""
        candidates = self.folders(table, partitions)
        if affected_folders := self._holding(
            table, candidates, lambda df: df.where(condition)
        ):
            remaining_df = self._scan(table, affected_folders).where(
                ~condition.eqNullSafe(True)
            )
            self._write(table, remaining_df, "rewrite", affected_folders)

    def drop(self, table: Table, partitions: Collection[int]) -> None:
        """Drop whole partitions as a metadata-only operation."""
        self._folders[table.name] = [
            folder
            for folder in self.folders(table)
            if _parse_partition_value(folder) not in partitions
        ]

    def _appended_folders(self, table: Table, version: int) -> list[str]:
        manifest_names = map(_manifest_name, range(version + 1, self.version + 1))
        appends = [
            json.loads(self._manifests.read(name))["appended"]
            for name in manifest_names
        ]
        return [
            folder for appended in appends for folder in appended.get(table.name, [])
        ]

    def _remove_keys(
        self,
        table: Table,
        candidates: Sequence[str],
        keys: DataFrame,
        key_filter: Column,
    ) -> None:
        can_broadcast = fits_broadcast(keys)

        def join_with_keys(df: DataFrame, how: str) -> DataFrame:
            return df.join(
                F.broadcast(keys) if can_broadcast else keys, keys.columns, how
            )

        def find_matching_rows(df: DataFrame) -> DataFrame:
            filtered_df = df.where(key_filter)
            return join_with_keys(
                filtered_df if can_broadcast else bloom_prefilter(filtered_df, keys),
                "semi",
            )

        affected_folders = self._holding(table, candidates, find_matching_rows)
        if not affected_folders:
            return
        df = self._scan(table, affected_folders)
        if can_broadcast:
            remaining_df = join_with_keys(df, "anti")
        else:
            unmatched_df = table.arrange(join_with_keys(df.where(key_filter), "anti"))
            remaining_df = unmatched_df.unionByName(
                df.where(~key_filter.eqNullSafe(True))
            )
        self._write(table, remaining_df, "rewrite", affected_folders)

    def _holding(
        self,
        table: Table,
        folders: Sequence[str],
        filter_fn: Callable[[DataFrame], DataFrame],
    ) -> list[str]:
        """Return the `folders` that contain at least one row selected by `filter_fn`."""
        if not folders:
            return []
        matched_df = filter_fn(self._scan_with_write(table, folders)).select(
            *table.folder_columns()
        )
        names = [
            f"write={write_id}/{table.partition}={value}"
            for write_id, value in matched_df.distinct().collect()
        ]
        return sorted(names)

    def _write_arranged(
        self,
        table: Table,
        df: DataFrame,
        operation: str,
        superseded: Collection[str],
        tally: WriteMetrics | None,
        arranged: bool = False,
    ) -> list[str]:
        extra_columns = () if tally is None else tally.further_columns
        df = df if arranged else table.arrange(df, *extra_columns)
        if tally is None:
            return self._write(table, df, operation, superseded)
        # Observe after repartitioning, or the range sampling pass would double-count the rows.
        observation = Observation()
        observed_df = df.observe(observation, *tally.aggregates).drop(*extra_columns)
        new_folders = self._write(table, observed_df, operation, superseded)
        tally.figures = observation.get if new_folders else {}
        return new_folders

    def _write(
        self,
        table: Table,
        df: DataFrame,
        operation: str,
        superseded: Collection[str] = (),
    ) -> list[str]:
        """Write `df` to new folders that replace `superseded`, and return the new folders."""
        write_dir = f"write={operation}-{uuid.uuid4().hex}"
        sorted_df = df.sortWithinPartitions(table.partition, *table.sort_by)
        sorted_df.write.partitionBy(table.partition).parquet(
            f"{self.location(table)}/{write_dir}"
        )
        new_folders = self._written(table, write_dir)
        if any(folder.endswith(_NULL_PARTITION) for folder in new_folders):
            raise ValueError(
                f"{table.name} cannot hold rows whose {table.partition} is unknown."
            )
        removed = set(superseded)
        self._folders[table.name] = [
            f for f in self.folders(table) if f not in removed
        ] + new_folders
        if operation == "append":
            self._appended.setdefault(table.name, []).extend(new_folders)
        return new_folders

    def _written(self, table: Table, write_dir: str) -> list[str]:
        folder = Folder(self.spark, f"{self.location(table)}/{write_dir}")
        return [f"{write_dir}/{name}" for name in folder.names(f"{table.partition}=*")]

    def _scan(self, table: Table, folders: Sequence[str]) -> DataFrame:
        return self._scan_with_write(table, folders).drop("write")

    def _scan_with_write(self, table: Table, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(table.stored_schema())
        if not folders:
            return reader.parquet().limit(0)
        base = self.location(table)
        return reader.option("basePath", base).parquet(
            *[f"{base}/{name}" for name in folders]
        )


def read_table(spark: SparkSession, root: str, table: Table) -> DataFrame:
    """Read a published table with only its declared columns."""
    return Warehouse(spark, root).read(table).drop(table.partition)


def count_files_per_partition(df: DataFrame) -> Counter[int]:
    """Count the files in each table partition of a DataFrame returned by `Warehouse.read`."""
    return Counter(
        _parse_partition_value(file.rpartition("/")[0]) for file in df.inputFiles()
    )


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"


def _parse_partition_value(folder: str) -> int:
    return int(folder.rpartition("=")[2])

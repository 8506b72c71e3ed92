"""Register tables and views in the Spark catalog for SQL users and dashboards.

All tables created here are external, so the catalog never deletes data files.
"""

import hashlib
from collections.abc import Collection, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from skyledger.sources.files import Folder

# Namespace for the objects that back the published views of warehouse tables.
MIRRORS = "skyledger_mirrors"


class Namespace:
    """A catalog namespace, created with its location under `root` if it does not exist."""

    def __init__(self, spark: SparkSession, name: str, root: str):
        self.spark = spark
        self.name = _quote_identifier(name)
        location = self._location(f"{root}/{name}")
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.name} {location}")

    def publish_view(self, name: str, query: str) -> str:
        """Create a view or atomically redefine it as `query`. Return its qualified name."""
        view = f"{self.name}.{_quote_identifier(name)}"
        catalog = self.spark.catalog
        table_type = (
            catalog.getTable(view).tableType if catalog.tableExists(view) else None
        )
        if table_type == "EXTERNAL":
            self.spark.sql(f"DROP TABLE {view}")
        elif table_type not in (None, "VIEW"):
            raise ValueError(f"{view} exists and is not an external table or a view.")
        self.spark.sql(
            f"{'ALTER' if table_type == 'VIEW' else 'CREATE'} VIEW {view} AS {query}"
        )
        return view

    def publish_files(
        self, name: str, schema: StructType, path: str, partition_by: Sequence[str] = ()
    ) -> str:
        """Create an external Parquet table or update its location. Return its qualified name."""
        table = f"{self.name}.{_quote_identifier(name)}"
        location = self._location(path)
        if not self.spark.catalog.tableExists(table):
            partitioning = (
                f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
            )
            columns = schema.toDDL()
            self.spark.sql(
                f"CREATE TABLE {table} ({columns}) USING parquet {partitioning} {location}"
            )
        elif self.spark.catalog.getTable(table).tableType == "EXTERNAL":
            self.spark.sql(f"ALTER TABLE {table} SET {location}")
        else:
            raise ValueError(f"{table} exists and is not an external table.")
        return table

    def _location(self, path: str) -> str:
        # The catalog would resolve a relative path against its own directory.
        return f"LOCATION {_quote_string(Folder(self.spark, path).absolute())}"


class Mirror:
    """A view over a subset of the partitions under `location`, updated atomically.

    Two backing tables alternate in a blue-green swap: the inactive table's partitions are updated,
    then the view is switched to it. Readers never see a partial update, even after an interruption.
    Names are derived from `location`, so any job can find the mirror of a table that it modifies.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._location = Folder(spark, location).absolute()
        self._name = f"table_{hashlib.sha256(self._location.encode()).hexdigest()[:16]}"
        self._sides = [f"{self._name}_a", f"{self._name}_b"]
        self.view = f"{MIRRORS}.{self._name}"

    def exists(self) -> bool:
        """Return whether the view exists in this session's catalog."""
        return self.spark.catalog.tableExists(self.view)

    def create(self, schema: StructType, partition_by: Sequence[str]) -> None:
        """Create the view and its backing tables, with no partitions registered yet."""
        namespace = Namespace(self.spark, MIRRORS, self._location.rpartition("/")[0])
        for name in self._sides:
            table = namespace.publish_files(name, schema, self._location, partition_by)
        namespace.publish_view(self._name, f"SELECT * FROM {table}")

    def show(self, partitions: Collection[str]) -> None:
        """Switch the view to expose exactly `partitions`, given as paths like `a=1/b=2`."""
        view_ddl = self.spark.sql(f"SHOW CREATE TABLE {self.view}").collect()[0][0]
        inactive_table = next(
            f"{MIRRORS}.{name}" for name in self._sides if name not in view_ddl
        )
        existing = {
            row[0]
            for row in self.spark.sql(f"SHOW PARTITIONS {inactive_table}").collect()
        }
        if to_drop := _partition_clauses(existing - set(partitions)):
            self.spark.sql(f"ALTER TABLE {inactive_table} DROP {', '.join(to_drop)}")
        if to_add := _partition_clauses(set(partitions) - existing):
            self.spark.sql(f"ALTER TABLE {inactive_table} ADD {' '.join(to_add)}")
        self.spark.sql(f"ALTER VIEW {self.view} AS SELECT * FROM {inactive_table}")


def _partition_clauses(partitions: Collection[str]) -> list[str]:
    """Convert partition paths such as `a=1/b=2` to SQL PARTITION clauses."""
    clauses = []
    for partition in sorted(partitions):
        pairs = [segment.split("=") for segment in partition.split("/")]
        spec = ", ".join(
            f"{column} = {_quote_string(value)}" for column, value in pairs
        )
        clauses.append(f"PARTITION ({spec})")
    return clauses


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"

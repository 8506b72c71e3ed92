"""Readers that load input datasets from any supported source with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.session import configure
from skyledger.sources import tables
from skyledger.sources.database import read_jdbc_partitioned
from skyledger.sources.files import Folder
from skyledger.sources.warehouse import MANIFESTS_DIR, Warehouse

CATALOG_PREFIX = "table:"
JDBC_PREFIX = "jdbc:"

SCHEMAS = {
    "raw_weather": schemas.OBSERVATION,
    "poll_locations": schemas.LOCATION,
    "provider_responses": schemas.RESPONSE,
    "fetched_records": schemas.RECORD,
    "weather_messages": schemas.RAW_MESSAGE,
    "rollup_fragments": schemas.HOURLY_ROLLUP,
    "weather_history": schemas.ARCHIVED_DAY,
    "api_requests": schemas.REQUEST,
}

# Range partition column for each JDBC read. `poll_locations` has none: it has only string columns.
_JDBC_PARTITION_COLUMNS = {
    "raw_weather": "timestamp",
    "provider_responses": "fetched_at",
    "fetched_records": "batch_id",
    "weather_messages": "arrived_at",
    "rollup_fragments": "date",
    "weather_history": "date",
    "api_requests": "requested_at",
}


def read_input(
    spark: SparkSession, source: str, name: str, **options: str
) -> DataFrame:
    """Read the input dataset `name`, passing `options` to the Spark reader. `source` is one of:

    - `table:<identifier>`, a table or view in the catalog;
    - a `jdbc:` URL of a database with a table called `name`;
    - the root of a warehouse written by the jobs;
    - a directory containing `<name>.parquet`;
    - a direct path to the Parquet file or directory.
    """
    schema = SCHEMAS[name]
    reader = configure(spark).read.options(**options)
    if source.startswith(CATALOG_PREFIX):
        return schemas.conform_to_schema(
            reader.table(source.removeprefix(CATALOG_PREFIX)), schema
        )
    if source.startswith(JDBC_PREFIX):
        df = read_jdbc_partitioned(
            spark, source, name, _JDBC_PARTITION_COLUMNS.get(name), options
        )
        return schemas.conform_to_schema(df, schema)
    if name in tables.TABLES_BY_NAME and is_warehouse(spark, source):
        return Warehouse(spark, source).read(tables.TABLES_BY_NAME[name])
    return reader.schema(schema).parquet(resolve_parquet_path(spark, source, name))


def read_observations(spark: SparkSession, source: str, **options: str) -> DataFrame:
    """Read the observation table from any source supported by `read_input`."""
    return read_input(spark, source, tables.OBSERVATIONS.name, **options)


def read_archive(spark: SparkSession, source: str, **options: str) -> DataFrame:
    """Read the daily archive."""
    return read_input(spark, source, tables.ARCHIVE.name, **options)


def read_responses(spark: SparkSession, source: str, **options: str) -> DataFrame:
    """Read the provider responses, partitioned for parallel parsing."""
    return ensure_min_partitions(
        read_input(spark, source, tables.RESPONSES.name, **options)
    )


def read_messages(spark: SparkSession, source: str, **options: str) -> DataFrame:
    """Read the retained messages, partitioned for parallel parsing."""
    return ensure_min_partitions(
        read_input(spark, source, "weather_messages", **options)
    )


def ensure_min_partitions(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition `df` to the default parallelism if it has fewer partitions than that.

    JSON compresses so well that even a small split can be expensive to parse. A stream has no
    partition count to inspect, so pass `like`, a batch read of the files present at startup.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (df if like is None else like).rdd.getNumPartitions()
    id_columns = [
        f"`{field.name}`" for field in df.schema if field.dataType == schemas.LONG
    ]
    return (
        df.repartition(parallelism, *id_columns)
        if 0 < num_partitions < parallelism
        else df
    )


def is_warehouse(spark: SparkSession, path: str) -> bool:
    """Return whether a job has published tables under `path`."""
    return Folder(spark, path).has(MANIFESTS_DIR)


def resolve_parquet_path(spark: SparkSession, source: str, name: str) -> str:
    """Return `<source>/<name>.parquet` if it exists, otherwise `source` itself.

    Rejects a directory of other datasets, since reading it with this schema would yield null rows.
    """
    folder = Folder(spark, source)
    if not folder.exists():
        raise FileNotFoundError(f"{source} does not exist.")
    if folder.has(f"{name}.parquet"):
        return f"{folder.path}/{name}.parquet"
    if folder.has(MANIFESTS_DIR) or any(
        folder.has(f"{other}.parquet") for other in SCHEMAS
    ):
        raise FileNotFoundError(f"{source} holds other tables, but not {name}.")
    return folder.path

"""Streaming sources: the message topic, append-only directories and warehouse loads."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.session import configure
from skyledger.sources import inputs, tables
from skyledger.sources.warehouse import MANIFESTS_DIR, Warehouse
from skyledger.streaming.run import Run, Stream

TOPIC = "weather-data"

# Per-core limits for each micro-batch, so a backlog is processed in batches of bounded size.
BYTES_PER_CORE = 128 * 2**20
ROWS_PER_CORE = 1_000_000

# Sort columns that define the arrival order of the two JSON feeds.
ARRIVAL_ORDER = {
    "weather_messages": ("arrived_at", "shard", "msg_offset"),
    "provider_responses": ("fetched_at", "response_id"),
}


def read_topic(
    spark: SparkSession, servers: str, topic: str = TOPIC, **options: str
) -> DataFrame:
    """Subscribe to a Kafka topic, from the latest offsets by default. Requires the Kafka connector."""
    defaults = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": ROWS_PER_CORE * spark.sparkContext.defaultParallelism,
    }
    reader = configure(spark).readStream.format("kafka").options(**defaults | options)
    return from_kafka(reader.load())


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to raw messages. The topic should use `LogAppendTime` timestamps."""
    return records.select(
        F.col("partition").cast("long").alias("shard"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("arrived_at"),
        "value",
    )


def read_files(
    spark: SparkSession, source: str, name: str, **options: str
) -> DataFrame:
    """Stream the existing and newly added files of the input `name`.

    Files are processed as they are discovered, so use this for order-independent jobs only.
    Order-sensitive jobs need `replay.replay_in_order`.
    """
    if name in tables.TABLES_BY_NAME and inputs.is_warehouse(spark, source):
        raise ValueError(
            f"{source} holds unpublished files too. Stream its loads, or replay it."
        )
    existing_df = inputs.read_input(spark, source, name)
    # Use a glob so the path can also be a single file, which a file stream otherwise rejects.
    parent, separator, basename = inputs.resolve_parquet_path(
        spark, source, name
    ).rpartition("/")
    path_glob = f"{parent}{separator}{{{basename}}}"
    if "maxFilesPerTrigger" not in options:
        cores = spark.sparkContext.defaultParallelism
        options = {"maxBytesPerTrigger": BYTES_PER_CORE * cores} | options
    reader = spark.readStream.schema(inputs.SCHEMAS[name])
    stream = reader.options(recursiveFileLookup=True, **options).parquet(path_glob)
    return (
        inputs.ensure_min_partitions(stream, like=existing_df)
        if name in ARRIVAL_ORDER
        else stream
    )


def start_insert_stream(
    spark: SparkSession,
    source: str,
    run: Run,
    narrow: Callable[[DataFrame], DataFrame],
    take: Callable[[DataFrame, int], None],
) -> Stream:
    """Call `take` with the existing observations in `source`, then with each batch of inserts.

    `narrow` filters the rows and selects the columns to read. For a warehouse, the manifests are
    streamed instead of the data files, so unpublished loads are never read and rewrites such as
    compaction are not mistaken for inserts.
    """
    if not inputs.is_warehouse(spark, source):
        return run.each_batch(
            narrow(read_files(spark, source, tables.OBSERVATIONS.name)), take
        )

    def process_manifests(versions: DataFrame, batch_id: int) -> None:
        min_version, max_version = versions.agg(
            F.min("version"), F.max("version")
        ).first()
        warehouse = Warehouse(spark, source, max_version)
        since_version = min_version - 1 if batch_id else 0
        take(
            narrow(warehouse.appended_since(tables.OBSERVATIONS, since_version)),
            batch_id,
        )

    reader = configure(spark).readStream.schema("version long")
    manifests = reader.json(
        f"{source.rstrip('/')}/{MANIFESTS_DIR}/*.json", multiLine=True
    )
    return run.each_batch(manifests, process_manifests)

"""Spark session configuration and helpers for checkpointing, caching and concurrent execution."""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Loops and micro-batches repeat the same plans, so they can reuse the generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}

SQL_DEFAULTS = {
    # Spark's default, INT96, has no statistics, so timestamp filters could not prune row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep the last value of a duplicate JSON key instead of failing to parse the document.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Merge a hot city's session windows within each partition before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

LOCAL_DEFAULTS = {
    # 1 MB of shuffle data holds about 50,000 readings, enough to parallelize across a few cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # On local disk, the default manager spawns several processes per streaming state file.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}

LOCAL_PARALLELISM_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
)

CLUSTER_DEFAULTS = {
    # Streaming state grows with the number of cities, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a configured session. If `master` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("skyledger").config(
        map=STARTUP_CONFIG | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's defaults without overriding settings already set on the session."""
    if _is_local(spark):
        cores = spark.sparkContext.defaultParallelism
        mode_defaults = LOCAL_DEFAULTS | dict.fromkeys(
            LOCAL_PARALLELISM_KEYS, str(cores)
        )
    else:
        mode_defaults = CLUSTER_DEFAULTS
    for key, value in (SQL_DEFAULTS | mode_defaults).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset. It then gets a temporary folder that
    lasts until the process ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not _is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="skyledger-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame, purpose: str) -> DataFrame:
    """Checkpoint `rows` as Parquet, which suits large results whose readers need only a subset."""
    spark = rows.sparkSession
    path = new_work_path(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_tables(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `checkpoint_to_parquet` whose files are deleted on context exit."""
    scratch_dir = new_work_path(spark, purpose)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(hadoop_path)

    def materialize(rows: DataFrame) -> DataFrame:
        table_path = f"{scratch_dir}/{uuid.uuid4().hex}"
        rows.write.parquet(table_path, compression="zstd")
        return spark.read.schema(rows.schema).parquet(table_path)

    try:
        yield materialize
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse until the context exits. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so that straggler tasks do not leave cores idle.

    Returns results in argument order. If a step fails, its error is raised after all steps finish.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")

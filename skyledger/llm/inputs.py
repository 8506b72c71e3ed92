"""Read text tables stored as `<table>.parquet` in an input folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.tasks import SLICE_BYTES
from skyledger.session import configure
from skyledger.sources.inputs import ensure_min_partitions

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_for_text(spark: SparkSession) -> SparkSession:
    """Configure the session, capping Arrow batches at `SLICE_BYTES` unless a limit is already set."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, SLICE_BYTES)
    return configure(spark)


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table without enforcing a schema."""
    return configure_for_text(spark).read.parquet(_table_path(folder, table_name))


def read_texts(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Like `read_table`, but partition even a small file across all cores for costly per-row work."""
    return ensure_min_partitions(read_table(spark, folder, table_name))


def table_version(spark: SparkSession, folder: str, table_name: str) -> str:
    """Hash the paths, sizes and modification times of the table's files without opening them."""
    files = spark.read.load(
        _table_path(folder, table_name), "binaryFile", recursiveFileLookup=True
    )
    return str(
        files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[
            0
        ]
    )


def _table_path(folder: str, table_name: str) -> str:
    return f"{folder.rstrip('/')}/{table_name}.parquet"

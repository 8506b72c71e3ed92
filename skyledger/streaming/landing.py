"""Streaming ingestion of raw messages into validated and deduplicated tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import times
from skyledger.operators import quality
from skyledger.operators.messages import parse_messages
from skyledger.schemas import INT, MESSAGE, RAW_MESSAGE, STRING, struct
from skyledger.streaming.run import Run, Stream

MESSAGE_RULES = (*quality.INGEST_RULES, quality.NotNull("timestamp"))
DEDUP_WINDOW = timedelta(hours=2)

_LANDING_SCHEMA = struct(
    [*RAW_MESSAGE, *MESSAGE], reason=STRING, status=STRING, month=INT
)


def start_landing(messages: DataFrame, target: str, run: Run) -> Stream:
    """Land valid messages by month, and quarantine invalid ones with their raw payload and reason.

    Both go to one table partitioned by `status`, so one commit routes each message to exactly one.
    """
    is_valid = F.col("reason").isNull()
    partition_time = F.when(is_valid, F.col("timestamp")).otherwise(F.col("arrived_at"))
    classified_df = (
        parse_messages(messages)
        .withColumn("reason", quality.first_violated_rule(MESSAGE_RULES))
        .withColumns(
            {
                "value": F.when(~is_valid, F.col("value")),
                "status": F.when(is_valid, "landed").otherwise("quarantined"),
                "month": times.month_key(times.utc_date(partition_time)),
            }
        )
    )
    return run.append(classified_df, target, ["status", "month"])


def read_landed(spark: SparkSession, target: str) -> DataFrame:
    """Read the valid messages as typed columns."""
    return _read_by_status(spark, target, "landed").select(
        "shard", "msg_offset", *MESSAGE.names, "month"
    )


def read_quarantined(spark: SparkSession, target: str) -> DataFrame:
    """Read the raw quarantined messages, each with the first rule it violated."""
    return _read_by_status(spark, target, "quarantined").select(
        *RAW_MESSAGE.names, "reason"
    )


def start_deduplication(
    messages: DataFrame, target: str, run: Run, dedup_window: timedelta = DEDUP_WINDOW
) -> Stream:
    """Append readings deduplicated within `dedup_window`, regardless of payload formatting."""
    readings = run.timely(parse_messages(messages), dedup_window)
    # Deduplicate with a salt first, so a burst of duplicates cannot overload one task. The second
    # stage alone determines the output, so the set of hot cities can change between restarts.
    salted_df = readings.select(*MESSAGE.names, run.message_part()).dropDuplicates()
    return run.append(salted_df.select(*MESSAGE.names).dropDuplicates(), target)


def read_deduplicated(spark: SparkSession, target: str) -> DataFrame:
    """Read the deduplicated readings written so far."""
    return spark.read.schema(MESSAGE).parquet(target)


def _read_by_status(spark: SparkSession, target: str, status: str) -> DataFrame:
    return (
        spark.read.schema(_LANDING_SCHEMA)
        .parquet(target)
        .where(F.col("status") == status)
    )

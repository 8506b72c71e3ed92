"""Publish readings inserted into the observations table to the message topic."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.messages import encode_message
from skyledger.schemas import MESSAGE
from skyledger.streaming import sources
from skyledger.streaming.run import Run, Stream
from skyledger.streaming.sinks import FolderLog

# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_OFFSETS_PER_BATCH = 2**33


@dataclass(frozen=True)
class FolderTopic:
    """A file-based topic of raw messages for streams to read. Writes are idempotent per batch."""

    path: str

    def send(self, messages: DataFrame, batch_id: int) -> None:
        """Write messages with one shard per partition and offsets that increase across batches."""
        offset_in_batch = F.monotonically_increasing_id() % _OFFSETS_PER_BATCH
        records = messages.select(
            F.spark_partition_id().cast("long").alias("shard"),
            (offset_in_batch + batch_id * _OFFSETS_PER_BATCH).alias("msg_offset"),
            F.current_timestamp().alias("arrived_at"),
            "value",
        )
        FolderLog(self.path).write(records, batch_id)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once delivery: a batch retried after a restart is resent."""

    servers: str
    topic: str = sources.TOPIC
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def send(self, messages: DataFrame, batch_id: int) -> None:
        """Send messages without a key, so a hot city is spread across all Kafka partitions."""
        topic_options = {"kafka.bootstrap.servers": self.servers, "topic": self.topic}
        messages.write.format("kafka").options(**topic_options, **self.options).save()


def start_producer(
    spark: SparkSession, source: str, topic: FolderTopic | KafkaTopic, run: Run
) -> Stream:
    """Publish one message for each existing or newly inserted reading in `source`."""

    def send_batch(readings: DataFrame, batch_id: int) -> None:
        topic.send(readings.select(encode_message().alias("value")), batch_id)

    return sources.start_insert_stream(
        spark, source, run, lambda df: df.select(*MESSAGE.names), send_batch
    )

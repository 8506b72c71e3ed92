"""Stream-stream join that reconciles polled readings with the message stream."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import times
from skyledger.operators.messages import parse_messages
from skyledger.operators.payloads import filter_usable_responses
from skyledger.schemas import DOUBLE, LONG, STRING, TIMESTAMP, struct
from skyledger.streaming.run import Run, Stream

TOLERANCE = timedelta(minutes=5)
WATERMARK_DELAY = timedelta(hours=2)
JOIN_TIME_BUCKET = timedelta(minutes=30)

MATCH_SCHEMA = struct(
    response_id=LONG,
    shard=LONG,
    msg_offset=LONG,
    city=STRING,
    poll_time=TIMESTAMP,
    message_time=TIMESTAMP,
    difference=DOUBLE,
)


def start_matching(
    responses: DataFrame,
    messages: DataFrame,
    target: str,
    run: Run,
    tolerance: timedelta = TOLERANCE,
    watermark_delay: timedelta = WATERMARK_DELAY,
) -> Stream:
    """Join each polled reading to messages from the same city within `tolerance` of its timestamp.

    The join key includes the city and a time bucket, which limits comparisons to nearby messages
    and distributes a city's state across tasks. Cities that were hot keys when the query first
    started are also salted within each bucket.
    """
    run = run.as_first_started(messages.sparkSession)
    poll_time = F.col("poll_time")
    earliest = poll_time - tolerance
    latest = poll_time + tolerance
    buckets = F.sequence(
        times.time_bucket(earliest, JOIN_TIME_BUCKET),
        times.time_bucket(latest, JOIN_TIME_BUCKET),
    )

    usable_responses = filter_usable_responses(responses).withColumnRenamed(
        "timestamp", "poll_time"
    )
    polls = (
        run.timely(usable_responses, watermark_delay, "poll_time", "fetched_at")
        .select(
            "response_id", "city", "poll_time", F.col("temperature").alias("polled")
        )
        .withColumn("slot", F.explode(buckets))
        .withColumn("part", run.every_part())
    )
    parsed_messages = parse_messages(messages).withColumnRenamed(
        "timestamp", "message_time"
    )
    readings = run.timely(
        parsed_messages.dropna(subset="temperature"), watermark_delay, "message_time"
    ).select(
        "shard",
        "msg_offset",
        "city",
        "message_time",
        "temperature",
        times.time_bucket("message_time", JOIN_TIME_BUCKET).alias("slot"),
        run.message_part(),
    )

    # The time range must be in the join condition so that Spark can use it to evict old state.
    key_conditions = [
        polls[name] == readings[name] for name in ("city", "slot", "part")
    ]
    matched_df = (
        polls.join(
            readings, [*key_conditions, F.col("message_time").between(earliest, latest)]
        )
        .drop(readings["city"])
        .withColumn("difference", F.col("temperature") - F.col("polled"))
    )
    return run.append(matched_df.select(*MATCH_SCHEMA.names), target)


def read_matches(spark: SparkSession, target: str) -> DataFrame:
    """Read the matched poll-message pairs written so far."""
    return spark.read.schema(MATCH_SCHEMA).parquet(target)

"""Message parsing and batch reports over the topic's retained messages."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import strict_json, times
from skyledger.functions.columns import with_pushdown_barrier
from skyledger.operators import filters, skew
from skyledger.schemas import MESSAGE_BODY

AVERAGED_FIELDS = ("temperature", "humidity", "wind_speed")
LATENESS_THRESHOLD = timedelta(minutes=10)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse the JSON in `value` and add its six fields to a batch or streaming DataFrame.

    A missing or mistyped field becomes null without affecting the others. If the payload is not a
    UTF-8 JSON object, all six are null.
    """
    body = F.col("body")
    epoch_timestamp = times.from_epoch(F.col("seconds"), times.MIN_EPOCH_SECONDS)
    fields = {name: body[name] for name in MESSAGE_BODY.names} | {
        "city": strict_json.json_string(body["city"]),
        "timestamp": F.coalesce(epoch_timestamp, times.parse_time(F.col("time_text"))),
    }
    text = F.try_validate_utf8(F.col("value").cast("string"))
    return (
        strict_json.with_json(messages, "body", text, MESSAGE_BODY)
        .withColumns(
            {
                "seconds": strict_json.json_integer(body["timestamp"]),
                "time_text": body["timestamp"].cast("string"),
            }
        )
        .select(*messages.columns, with_pushdown_barrier(**fields))
    )


def encode_message() -> Column:
    """Serialise a reading to message bytes that round-trip losslessly through `parse_messages`."""
    time_options = {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timeZone": "UTC",
    }
    options = time_options | {"ignoreNullFields": "false"}
    return F.to_json(F.struct(*MESSAGE_BODY.names), options).cast("binary")


def busy_cities(messages: DataFrame) -> list[str]:
    """Return the hot keys: cities with more retained messages than one task should process."""
    if messages.count() <= skew.ROWS_PER_TASK:
        return []
    city = F.get_json_object(F.col("value").cast("string"), "$.city").alias("city")
    counts = messages.select(city).dropna().groupBy("city").count()
    hot_keys = counts.where(F.col("count") > skew.ROWS_PER_TASK).orderBy(
        F.desc("count")
    )
    return [row.city for row in hot_keys.take(skew.MAX_HOT_KEYS)]


def average_aggregates() -> list[Column]:
    """Return aggregates for mean temperature, humidity and wind speed, each ignoring nulls."""
    return [F.avg(name).alias(f"avg_{name}") for name in AVERAGED_FIELDS]


def running_average_history(messages: DataFrame) -> DataFrame:
    """Reconstruct the running-average log, assuming one micro-batch per arrival hour."""
    batches = (
        parse_messages(messages)
        .groupBy(times.hour_start("arrived_at").alias("batch_hour"), "city")
        .agg(
            F.count("*").alias("messages"),
            *[F.sum(name).alias(f"{name}_sum") for name in AVERAGED_FIELDS],
            *[F.count(name).alias(f"{name}_count") for name in AVERAGED_FIELDS],
        )
    )

    def running_sum(name: str) -> Column:
        return F.sum(name).over(Window.partitionBy("city").orderBy("batch_hour"))

    means = [
        F.try_divide(running_sum(f"{name}_sum"), running_sum(f"{name}_count")).alias(
            f"avg_{name}"
        )
        for name in AVERAGED_FIELDS
    ]
    return batches.select(
        "batch_hour", "city", *means, running_sum("messages").alias("messages")
    )


def late_message_report(
    messages: DataFrame, threshold: timedelta = LATENESS_THRESHOLD
) -> DataFrame:
    """Count messages per arrival hour: no timestamp, early, on time or later than `threshold`."""
    delays = parse_messages(messages).select(
        times.hour_start("arrived_at").alias("arrival_hour"),
        times.seconds_between("timestamp", "arrived_at").alias("delay"),
    )
    delay = F.col("delay")
    return delays.groupBy("arrival_hour").agg(
        F.count("*").alias("messages"),
        F.count_if(delay.isNull()).alias("untimed"),
        F.count_if(delay < 0).alias("early"),
        F.count_if(delay.between(0, threshold.total_seconds())).alias("on_time"),
        F.count_if(delay > threshold.total_seconds()).alias("late"),
        F.max(delay).alias("max_delay_seconds"),
    )


def reconcile_with_store(messages: DataFrame, observations: DataFrame) -> DataFrame:
    """Compare stream and store counts and mean temperatures per city and hour the topic covers."""
    start, end = filters.get_time_bounds(messages, "arrived_at")
    start = start.replace(minute=0, second=0, microsecond=0)
    end = end.replace(minute=59, second=59, microsecond=999_999)

    def prepare_source(readings: DataFrame, source_name: str) -> DataFrame:
        return filters.between(readings, start, end).select(
            "city",
            times.hour_start("timestamp").alias("hour_start"),
            F.col("temperature").alias(source_name),
        )

    stream_readings = parse_messages(messages).dropna(subset=["city", "temperature"])
    combined = prepare_source(stream_readings, "stream").unionByName(
        prepare_source(observations, "store"), allowMissingColumns=True
    )
    return combined.groupBy("city", "hour_start").agg(
        F.count("stream").alias("stream_count"),
        F.count("store").alias("store_count"),
        F.avg("stream").alias("stream_temp"),
        F.avg("store").alias("store_temp"),
        (F.avg("stream") - F.avg("store")).alias("difference"),
    )

"""Running averages and ten-minute tumbling window averages over the message stream."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.messages import (
    LATENESS_THRESHOLD,
    average_aggregates,
    parse_messages,
)
from skyledger.schemas import DOUBLE, STRING, struct
from skyledger.session import cached
from skyledger.sources.tables import RUNNING_AVERAGES, WINDOW_AVERAGES
from skyledger.sources.warehouse import Warehouse, read_table
from skyledger.streaming.run import Run, Stream, format_interval
from skyledger.streaming.sinks import ChangeLog

WINDOW_DURATION = timedelta(minutes=10)

AVERAGES_SCHEMA = struct(
    city=STRING, avg_temperature=DOUBLE, avg_humidity=DOUBLE, avg_wind_speed=DOUBLE
)


def running_averages(messages: DataFrame) -> DataFrame:
    """Compute per-city averages over all messages. Messages with a null city form one group.

    There is no watermark, so late messages are always included and state is never evicted.
    """
    return parse_messages(messages).groupBy("city").agg(*average_aggregates())


def start_running_averages(
    messages: DataFrame, change_log: ChangeLog, run: Run
) -> Stream:
    """Append the per-city averages updated by each micro-batch to `change_log`."""
    write_batch = change_log.writer(messages.sparkSession, RUNNING_AVERAGES)
    return run.each_batch(running_averages(messages), write_batch, "update")


def read_running_averages(spark: SparkSession, change_log: ChangeLog) -> DataFrame:
    """Read the latest averages for each city from the change log."""
    return change_log.current(spark, RUNNING_AVERAGES).drop("batch_id")


def start_window_averages(
    messages: DataFrame,
    target: str,
    run: Run,
    window_duration: timedelta = WINDOW_DURATION,
    watermark_delay: timedelta = LATENESS_THRESHOLD,
) -> Stream:
    """Upsert averages per city and event-time window, dropping messages past `watermark_delay`."""
    windowed_df = (
        run.timely(parse_messages(messages), watermark_delay)
        .groupBy("city", F.window("timestamp", format_interval(window_duration)))
        .agg(F.count("*").alias("messages"), *average_aggregates())
        .withColumn("window_start", F.col("window.start"))
    )
    warehouse = Warehouse(messages.sparkSession, target)
    columns = WINDOW_AVERAGES.schema.names

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df.select(*columns)) as updates_df:
            # This action evaluates every partition, so state is committed even for an empty batch.
            hours = updates_df.agg(
                F.collect_set(WINDOW_AVERAGES.partition_value())
            ).first()[0]
            if hours:
                existing_df = warehouse.read(WINDOW_AVERAGES, hours)
                unchanged_df = existing_df.join(
                    updates_df, ["city", "window_start"], "anti"
                ).select(*columns)
                warehouse.replace(
                    WINDOW_AVERAGES, unchanged_df.union(updates_df), hours
                )
                warehouse.publish()

    return run.each_batch(windowed_df, upsert_batch, "update")


def read_window_averages(spark: SparkSession, target: str) -> DataFrame:
    """Read the averages for all windows, including those still open."""
    return read_table(spark, target, WINDOW_AVERAGES)

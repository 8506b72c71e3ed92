"""Sessionize each city's messages into periods of continuous activity."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions import times
from skyledger.operators.messages import LATENESS_THRESHOLD, parse_messages
from skyledger.session import cached
from skyledger.sources.tables import SESSIONS
from skyledger.sources.warehouse import Warehouse, read_table
from skyledger.streaming.run import Run, Stream, filter_on_time_rows
from skyledger.streaming.sinks import make_idempotent_writer

SESSION_GAP = timedelta(minutes=30)


def start_sessions(
    messages: DataFrame,
    target: str,
    run: Run,
    max_gap: timedelta = SESSION_GAP,
    max_delay: timedelta = LATENESS_THRESHOLD,
) -> Stream:
    """Maintain a table of open and closed sessions. A gap longer than `max_gap` ends a session.

    The table is the only state. Each batch is merged with the stored sessions it could extend, so
    messages may arrive in any order. Only partitions from the first affected hour on are rewritten.
    """
    warehouse = Warehouse(messages.sparkSession, target)

    def upsert_sessions(batch_df: DataFrame, _: int) -> None:
        with cached(_build_partial_sessions(batch_df, max_gap)) as partial_sessions:
            first_hour_expr = times.time_bucket(
                F.min("started_at") - max_gap, times.HOUR
            )
            first_hour = partial_sessions.agg(first_hour_expr).first()[0]
            if first_hour is None:
                return
            affected_hours = {
                hour for hour in warehouse.partitions(SESSIONS) if hour >= first_hour
            }
            existing_df = warehouse.read(SESSIONS, affected_hours).select(
                *partial_sessions.columns
            )
            warehouse.replace(
                SESSIONS,
                _merge_sessions(existing_df.union(partial_sessions), max_gap),
                affected_hours,
            )

    on_time_df = filter_on_time_rows(parse_messages(messages), max_delay)
    return run.each_batch(
        on_time_df.select("city", "timestamp"),
        make_idempotent_writer(warehouse, upsert_sessions),
    )


def read_sessions(spark: SparkSession, target: str) -> DataFrame:
    """Read all sessions. Each city's latest session may still be open."""
    return read_table(spark, target, SESSIONS)


def _build_partial_sessions(messages: DataFrame, max_gap: timedelta) -> DataFrame:
    """Pre-aggregate by city and time bucket. A bucket is too short to contain a session gap."""
    grouped = messages.groupBy(
        "city", times.time_bucket("timestamp", max_gap).alias("slot")
    )
    return grouped.agg(
        F.min("timestamp").alias("started_at"),
        F.max("timestamp").alias("ended_at"),
        F.count("*").alias("messages"),
    ).drop("slot")


def _merge_sessions(partial_sessions: DataFrame, max_gap: timedelta) -> DataFrame:
    city_window = Window.partitionBy("city").orderBy("started_at")
    previous_end = F.max("ended_at").over(
        city_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "after_break", F.col("started_at") > previous_end + max_gap
        )
        .withColumn("session", F.count_if("after_break").over(city_window))
        .groupBy("city", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("messages").alias("messages"),
        )
    )

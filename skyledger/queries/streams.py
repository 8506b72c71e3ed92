"""Named queries that run a streaming job over retained input and return the sink's contents.

Order-sensitive jobs replay their input in arrival order. The others read the input files
directly.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.messages import busy_cities, parse_messages
from skyledger.queries.parameters import AS_OF
from skyledger.schemas import MESSAGE, RAW_MESSAGE
from skyledger.session import run_concurrently, new_work_path
from skyledger.sources.inputs import ensure_min_partitions, read_archive, read_input
from skyledger.streaming import (
    alerts,
    averages,
    landing,
    matching,
    producer,
    sessions,
    snapshot,
)
from skyledger.streaming.replay import replay_in_order
from skyledger.streaming.run import Run
from skyledger.streaming.sinks import FolderLog
from skyledger.streaming.sources import read_files


def stream_running_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's mean temperature, humidity and wind speed over the whole stream."""
    sink, run = _create_run(spark, "averages")
    messages = read_files(spark, data_dir, "weather_messages")
    averages.start_running_averages(messages, FolderLog(sink), run).awaitTermination()
    return averages.read_running_averages(spark, FolderLog(sink))


def stream_window_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute city averages in ten-minute event-time windows, allowing ten minutes of lateness."""
    sink, run = _create_run(spark, "windows")
    averages.start_window_averages(
        _replay(spark, data_dir), sink, run
    ).awaitTermination()
    return averages.read_window_averages(spark, sink)


def stream_current_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current conditions table from a stream of inserted observations."""
    sink, run = _create_run(spark, "snapshot")
    snapshot.start_snapshot(
        spark, data_dir, FolderLog(sink), run, lambda: AS_OF
    ).awaitTermination()
    return snapshot.read_snapshot(spark, FolderLog(sink))


def stream_publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every stored reading to a topic and return the messages a consumer would read."""
    sink, run = _create_run(spark, "topic")
    producer.start_producer(
        spark, data_dir, producer.FolderTopic(sink), run
    ).awaitTermination()
    messages = parse_messages(
        ensure_min_partitions(FolderLog(sink).read(spark, RAW_MESSAGE))
    )
    return messages.select(messages["value"].cast("string"), *MESSAGE.names)


def stream_land_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land valid messages in a typed table and return it. Invalid messages are quarantined."""
    sink, run = _create_run(spark, "landing")
    messages = read_files(spark, data_dir, "weather_messages")
    landing.start_landing(messages, sink, run).awaitTermination()
    return landing.read_landed(spark, sink)


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed readings, dropping resent messages."""
    sink, run = _create_run(spark, "distinct", _find_hot_cities(spark, data_dir))
    landing.start_deduplication(_replay(spark, data_dir), sink, run).awaitTermination()
    return landing.read_deduplicated(spark, sink)


def stream_category_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event whenever a city's temperature category changes."""
    sink, run = _create_run(spark, "bands")
    alerts.start_category_changes(
        _replay(spark, data_dir), sink, run
    ).awaitTermination()
    return alerts.read_category_changes(spark, sink)


def stream_departure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on each streamed temperature six or more degrees from the city's monthly normal."""
    sink, run = _create_run(spark, "departures", _find_hot_cities(spark, data_dir))
    messages = read_files(spark, data_dir, "weather_messages")
    archive = read_archive(spark, data_dir)
    alerts.start_anomaly_alerts(messages, archive, sink, run).awaitTermination()
    return alerts.read_anomaly_alerts(spark, sink)


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each city's messages so that outages appear as gaps between sessions."""
    sink, run = _create_run(spark, "sessions")
    sessions.start_sessions(_replay(spark, data_dir), sink, run).awaitTermination()
    return sessions.read_sessions(spark, sink)


def stream_match_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each polled reading to the messages within five minutes of it by event time."""
    sink, run = _create_run(spark, "matches", _find_hot_cities(spark, data_dir))
    polls, messages = run_concurrently(
        spark,
        lambda: _replay(spark, data_dir, "provider_responses"),
        lambda: _replay(spark, data_dir),
    )
    matching.start_matching(polls, messages, sink, run).awaitTermination()
    return matching.read_matches(spark, sink)


def _create_run(
    spark: SparkSession, purpose: str, busy: Collection[str] = ()
) -> tuple[str, Run]:
    work_dir = new_work_path(spark, purpose)
    return f"{work_dir}/sink", Run(f"{work_dir}/checkpoint", busy_cities=busy)


def _find_hot_cities(spark: SparkSession, data_dir: str) -> list[str]:
    return busy_cities(read_input(spark, data_dir, "weather_messages"))


def _replay(
    spark: SparkSession, data_dir: str, name: str = "weather_messages"
) -> DataFrame:
    return replay_in_order(spark, data_dir, name, new_work_path(spark, "replay"))

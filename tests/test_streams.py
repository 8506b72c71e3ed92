"""Test that streaming results are unaffected by batch boundaries, restarts and batch retries."""

import json
from datetime import timedelta
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from skyledger.operators.messages import parse_messages
from skyledger.plans import fetch, ingest, upkeep
from skyledger.queries import plain_sql
from skyledger.schemas import MESSAGE, RAW_MESSAGE, STRING, struct
from skyledger.sources.files import Folder
from skyledger.sources.provider import RecordedProvider
from skyledger.sources.tables import (
    OBSERVATIONS,
    RESPONSES,
    RUNNING_AVERAGES,
    SNAPSHOT,
    WINDOW_AVERAGES,
)
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming import (
    alerts,
    averages,
    landing,
    matching,
    producer,
    replay,
    sessions,
    snapshot,
    sources,
)
from skyledger.streaming.averages import AVERAGES_SCHEMA
from skyledger.streaming.run import RowsOutOfOrder, Run
from skyledger.streaming.sinks import FolderLog, JdbcLog
from tests import awkward
from tests.builders import (
    make_arrow_table,
    at,
    make_input_df,
    message,
    make_observations_df,
    reading,
    response,
    collect_sorted_tuples,
    values,
)
from tests.settings import settings
from tests.stops import stopped_at

TABLES = awkward.generate_tables(seed=4)
ARRIVAL_ORDER = {
    "weather_messages": lambda row: (
        row["arrived_at"],
        row["shard"],
        row["msg_offset"],
    ),
    "provider_responses": lambda row: row["fetched_at"],
    "raw_weather": lambda row: row["wind_direction"],
}


class StreamHarness:
    """Manage the input directories, sink and checkpoint for one streaming query."""

    def __init__(self, spark, base_dir: Path):
        self.spark, self.folder = spark, base_dir
        self.sink = str(base_dir / "sink")
        self.run = Run(str(base_dir / "checkpoint"), busy_cities=["Tessovra"])
        self.log = FolderLog(self.sink)

    def arrive(self, table_name: str, rows: list[dict]) -> None:
        input_dir = self.folder / table_name
        input_dir.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(table_name, rows),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )

    def inbox(self, table_name: str = "weather_messages") -> str:
        return str(self.folder / table_name)

    def stream(self, table_name: str = "weather_messages"):
        return sources.read_files(self.spark, self.inbox(table_name), table_name)

    def replay(
        self, source: str, table_name: str = "weather_messages", batches: int = 1
    ):
        return replay.replay_in_order(
            self.spark, source, table_name, str(self.folder / "work"), batches
        )

    def delivered(self, stream_df, column: str) -> list[list]:
        """Run the stream and return the values of `column` for each new micro-batch."""
        batches = []
        query = self.run.each_batch(
            stream_df, lambda df, _: batches.append(values(df, column))
        )
        query.awaitTermination()
        return batches

    def forget_last_commit(self) -> None:
        """Delete the last checkpoint commit to simulate a crash between sink write and commit."""
        commits_dir = Path(self.run.checkpoint) / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / filename).unlink(missing_ok=True)


JOBS = {
    "stream_running_averages": (
        lambda rig: averages.start_running_averages(rig.stream(), rig.log, rig.run),
        lambda rig: averages.read_running_averages(rig.spark, rig.log),
    ),
    "stream_window_averages": (
        lambda rig: averages.start_window_averages(rig.stream(), rig.sink, rig.run),
        lambda rig: averages.read_window_averages(rig.spark, rig.sink),
    ),
    "stream_current_snapshot": (
        lambda rig: snapshot.start_snapshot(
            rig.spark, rig.inbox(OBSERVATIONS.name), rig.log, rig.run, clock
        ),
        lambda rig: snapshot.read_snapshot(rig.spark, rig.log),
    ),
    "stream_land_messages": (
        lambda rig: landing.start_landing(rig.stream(), rig.sink, rig.run),
        lambda rig: landing.read_landed(rig.spark, rig.sink),
    ),
    "stream_deduplicate": (
        lambda rig: landing.start_deduplication(rig.stream(), rig.sink, rig.run),
        lambda rig: landing.read_deduplicated(rig.spark, rig.sink),
    ),
    "stream_category_changes": (
        lambda rig: alerts.start_category_changes(rig.stream(), rig.sink, rig.run),
        lambda rig: alerts.read_category_changes(rig.spark, rig.sink),
    ),
    "stream_departure_alerts": (
        lambda rig: alerts.start_anomaly_alerts(
            rig.stream(), archive(rig.spark), rig.sink, rig.run
        ),
        lambda rig: alerts.read_anomaly_alerts(rig.spark, rig.sink),
    ),
    "stream_reporting_sessions": (
        lambda rig: sessions.start_sessions(rig.stream(), rig.sink, rig.run),
        lambda rig: sessions.read_sessions(rig.spark, rig.sink),
    ),
    "stream_match_polls": (
        lambda rig: matching.start_matching(
            rig.stream("provider_responses"), rig.stream(), rig.sink, rig.run
        ),
        lambda rig: matching.read_matches(rig.spark, rig.sink),
    ),
}
WATERMARKED_JOBS = {
    "stream_window_averages",
    "stream_deduplicate",
    "stream_match_polls",
}


def clock():
    return awkward.CLOCK


def archive(spark):
    return make_input_df(spark, "weather_history", TABLES["weather_history"])


@pytest.fixture
def rig(spark, tmp_path):
    # Disable trailing no-data micro-batches so that the batch a test retries contains rows.
    with settings(spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}):
        yield StreamHarness(spark, tmp_path)


@pytest.mark.parametrize("sink", ["folder", "database"])
def test_change_log_records_updated_cities_once_per_batch(spark, rig, database, sink):
    log = rig.log if sink == "folder" else JdbcLog(database, "averages")
    batches = [
        [("a", 10, "12:00"), (None, 0, "12:01")],
        [("a", 20, "13:00")],
        [(None, 4, "13:01")],
        [("a", 60, "11:00")],
    ]
    for batch in batches:
        rows = [
            message(0, city, f"2024-01-01 {time}", temperature=t)
            for city, t, time in batch
        ]
        rig.arrive("weather_messages", rows)
        averages.start_running_averages(rig.stream(), log, rig.run).awaitTermination()
        rig.forget_last_commit()

    assert collect_sorted_tuples(
        log.read(spark, AVERAGES_SCHEMA), "batch_id", "city", "avg_temperature"
    ) == [
        (0, None, 0.0),
        (0, "a", 10.0),
        (1, "a", 15.0),
        (2, None, 2.0),
        (3, "a", 30.0),
    ]
    assert values(averages.read_running_averages(spark, log), "avg_temperature") == [
        2.0,
        30.0,
    ]


def test_jdbc_retry_completes_partially_written_batch(spark, database):
    log = JdbcLog(database, "averages")
    log.write(spark.createDataFrame([("a",), (None,)], "city string"), 7)
    log.write(spark.createDataFrame([("a",), ("b",), (None,)], "city string"), 7)
    assert collect_sorted_tuples(log.read(spark, struct(city=STRING))) == [
        (None, 7),
        ("a", 7),
        ("b", 7),
    ]


def test_quarantine_preserves_raw_message_bytes(spark, rig):
    rows = [
        message(0, "a", "2024-01-01", temperature=None, humidity=100),
        # Synthetic payload that is not valid UTF-8.
        message(1, "a", "2024-01-01") | {"value": b"\x8b\xff"},
        message(2, "a", "2024-01-01", humidity=101),
        message(3, "a", "2024-01-01", timestamp="pending"),
    ]
    rig.arrive("weather_messages", rows)
    landing.start_landing(rig.stream(), rig.sink, rig.run).awaitTermination()
    assert values(landing.read_landed(spark, rig.sink), "msg_offset") == [0]
    assert collect_sorted_tuples(
        landing.read_quarantined(spark, rig.sink), "msg_offset", "value", "reason"
    ) == [
        (1, rows[1]["value"], "not_null:city"),
        (2, rows[2]["value"], "between:humidity"),
        (3, rows[3]["value"], "not_null:timestamp"),
    ]


def test_snapshot_stream_reads_only_published_loads_and_ignores_compaction(
    spark, rig, target
):
    def append_reading(time, temperature):
        row = reading("Alder", f"2026-02-28 {time}", temperature=temperature)
        ingest.append_observations(make_observations_df(spark, row), target)

    append_reading("12:20", 1.0)
    with stopped_at(Warehouse, "publish"):
        append_reading("12:25", 8.0)
    run = Run(rig.run.checkpoint, every=timedelta(milliseconds=100))
    query = snapshot.start_snapshot(spark, target, rig.log, run, clock)
    try:
        query.processAllAvailable()
        with stopped_at(Warehouse, "publish"):
            append_reading("12:26", 9.0)
        append_reading("12:10", 2.0)
        upkeep.compact(spark, target, OBSERVATIONS)
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(rig.log.read(spark, SNAPSHOT.schema), "current_temp") == [1.0, 2.0]
    assert values(snapshot.read_snapshot(spark, rig.log), "current_temp") == [1.0]


@pytest.mark.parametrize("store", ["sets times", "cannot set times"])
@pytest.mark.parametrize("first_part", [0, 99_994])
def test_replay_delivers_all_rows_in_order(spark, rig, monkeypatch, store, first_part):
    original_write = DataFrameWriter.parquet

    def write_with_higher_part_numbers(writer, path):
        original_write(writer, path)
        for file in list(Path(path).glob("part-*")):
            _, part_number, suffix = file.name.split("-", 2)
            file.rename(
                file.with_name(f"part-{first_part + int(part_number):05d}-{suffix}")
            )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_higher_part_numbers)
    if store == "cannot set times":
        monkeypatch.setattr(Folder, "date_in_order", lambda *_: False)
    rig.arrive("weather_messages", TABLES["weather_messages"])
    batches = rig.delivered(rig.replay(rig.inbox(), batches=4), "arrived_at")
    assert len(batches) == 4
    assert sum(batches, []) == sorted(
        row["arrived_at"] for row in TABLES["weather_messages"]
    )


def test_replay_processes_each_new_file_once_after_failure(spark, tmp_path):
    rig = StreamHarness(spark, tmp_path / "a folder")
    rig.folder.mkdir()
    for offset, failure_point in enumerate(
        [(Folder, "create"), (Folder, "date_in_order")]
    ):
        rig.arrive("weather_messages", [message(offset, "a", "2024-01-01")])
        with stopped_at(*failure_point):
            rig.replay(rig.inbox())
        assert rig.delivered(rig.replay(rig.inbox()), "msg_offset") == [[offset]]
    assert rig.delivered(rig.replay(rig.inbox()), "msg_offset") == []


def test_retried_fetch_is_replayed_once(spark, rig, target):
    locations_df = make_input_df(
        spark, "poll_locations", [{"city": "Alder", "country": "XA"}]
    )
    for response_id, run_time in enumerate(
        [at("2024-03-10 12:00"), at("2024-03-10 13:00")]
    ):
        provider = RecordedProvider(
            make_input_df(
                spark, "provider_responses", [response(response_id, run_time)]
            )
        )
        with stopped_at(Warehouse, "publish"):
            fetch.fetch_payloads(locations_df, provider, [run_time], target)
        fetch.fetch_payloads(locations_df, provider, [run_time], target)
        upkeep.compact(spark, target, RESPONSES)
        assert rig.delivered(rig.replay(target, RESPONSES.name), "response_id") == [
            [response_id]
        ]
    with pytest.raises(ValueError, match="unpublished"):
        sources.read_files(spark, target, RESPONSES.name)


@pytest.mark.parametrize("name", sorted(WATERMARKED_JOBS))
def test_stream_fails_if_watermark_drops_late_row(rig, name):
    start_query, _ = JOBS[name]

    def process_batch(event_time):
        rig.arrive("weather_messages", [message(0, "Alder", event_time)])
        rig.arrive(
            "provider_responses", [response(0, event_time, reading(when=event_time))]
        )
        start_query(rig).awaitTermination()

    process_batch("2024-01-02 12:00")
    process_batch("2024-01-02 12:01")
    with pytest.raises(RowsOutOfOrder, match="Batch 2"):
        process_batch("2024-01-01 12:00")
    with pytest.raises(RowsOutOfOrder, match="Batch 2"):
        start_query(rig)


def test_category_change_stream_reports_out_of_order_messages(rig):
    start_query, read_output = JOBS["stream_category_changes"]
    batches = [
        [
            message(0, "Alder", "2024-01-02 12:00"),
            message(1, "Birch", "2024-01-02 12:00"),
        ],
        [
            message(0, "Alder", "2024-01-02 11:00", shard=1, temperature=35.0),
            message(1, "Cedar", "2024-01-02 11:00", shard=1),
            message(2, "Birch", "2024-01-02 11:00", delay=4_000, temperature=35.0),
            message(3, "Birch", "2024-01-02 13:00", temperature=-5.0),
        ],
    ]
    for batch in batches:
        rig.arrive("weather_messages", batch)
        start_query(rig).awaitTermination()
    out_of_order_df = alerts.read_out_of_order_messages(rig.spark, rig.sink)
    assert collect_sorted_tuples(out_of_order_df) == [
        (1, "Alder", at("2024-01-02 11:00"), 35.0)
    ]
    assert collect_sorted_tuples(read_output(rig), "city", "temperature") == [
        ("Birch", -5.0)
    ]


@pytest.mark.parametrize("name", ["stream_deduplicate", "stream_match_polls"])
@pytest.mark.parametrize("busy_lists", [([], ["Alder"]), (["Alder"], [])])
def test_restart_with_different_hot_keys_does_not_drop_or_duplicate_rows(
    rig, name, busy_lists
):
    (start_query, read_output), event_time = JOBS[name], "2024-01-02 12:00"
    for run_index, hot_keys in enumerate(busy_lists):
        messages = [
            message(n, "Alder", event_time, shard=run_index, humidity=n)
            for n in range(100)
        ]
        rig.arrive("weather_messages", messages)
        rig.arrive(
            "provider_responses",
            [response(run_index, event_time, reading(when=event_time))],
        )
        rig.run = Run(rig.run.checkpoint, busy_cities=hot_keys)
        start_query(rig).awaitTermination()
    rows = collect_sorted_tuples(read_output(rig))
    assert len(rows) == len(set(rows)) == (100 if name == "stream_deduplicate" else 400)


def test_sessions_merge_regardless_of_message_order(spark, rig):
    for time in ("13:00", "15:00", "12:00", "12:30", "13:30:01"):
        rig.arrive("weather_messages", [message(0, "a", f"2024-01-01 {time}")])
        sessions.start_sessions(rig.stream(), rig.sink, rig.run).awaitTermination()
    assert collect_sorted_tuples(
        sessions.read_sessions(spark, rig.sink), "ended_at", "messages"
    ) == [
        (at("2024-01-01 13:00"), 3),
        (at("2024-01-01 13:30:01"), 1),
        (at("2024-01-01 15:00"), 1),
    ]


def test_reading_latest_rows_does_not_scan_all_batches(spark, rig):
    write_batch = rig.log.writer(spark, RUNNING_AVERAGES)
    for batch_id, city in enumerate("abaaac"):
        write_batch(
            spark.createDataFrame([(city, float(batch_id), 0.0, 0.0)], AVERAGES_SCHEMA),
            batch_id,
        )
    latest_df = averages.read_running_averages(spark, rig.log)
    assert collect_sorted_tuples(latest_df, "city", "avg_temperature") == [
        ("a", 4.0),
        ("b", 1.0),
        ("c", 5.0),
    ]
    assert (
        len(latest_df.inputFiles()) <= 2
        and rig.log.read(spark, AVERAGES_SCHEMA).count() == 6
    )


def test_stored_table_has_one_row_per_city_after_each_batch(spark, rig):
    write_batch = rig.log.writer(spark, RUNNING_AVERAGES)
    for batch_id in (0, 1, 1):
        write_batch(
            spark.createDataFrame([("a", float(batch_id), 0.0, 0.0)], AVERAGES_SCHEMA),
            batch_id,
        )
        stored_df = Warehouse(spark, rig.log.path).read(RUNNING_AVERAGES)
        assert collect_sorted_tuples(stored_df, "city", "avg_temperature") == [
            ("a", float(batch_id))
        ]


def test_lagging_shard_loses_no_rows_within_allowed_lateness(spark, rig):
    run = Run(rig.run.checkpoint, disorder=timedelta(hours=1))
    for shard, time in [(0, "12:50"), (0, "13:00"), (1, "12:05")]:
        rig.arrive(
            "weather_messages", [message(0, "a", f"2024-01-01 {time}", shard=shard)]
        )
        averages.start_window_averages(rig.stream(), rig.sink, run).awaitTermination()
    assert values(averages.read_window_averages(spark, rig.sink), "messages") == [
        1,
        1,
        1,
    ]


def test_window_table_does_not_accumulate_folders_or_list_manifests_per_batch(
    spark, rig
):
    for time in ("12:05", "12:15"):
        rig.arrive("weather_messages", [message(0, "a", f"2024-01-01 {time}")])
    stream_df = sources.read_files(
        spark, rig.inbox(), "weather_messages", maxFilesPerTrigger="1"
    )
    with mock.patch.object(
        Folder, "last_name", autospec=True, side_effect=Folder.last_name
    ) as spy:
        averages.start_window_averages(stream_df, rig.sink, rig.run).awaitTermination()
    assert spy.call_count == 1 and Warehouse(spark, rig.sink).version == 2
    assert len(Warehouse(spark, rig.sink).folders(WINDOW_AVERAGES)) == 1
    assert values(averages.read_window_averages(spark, rig.sink), "messages") == [1, 1]


def test_change_log_is_empty_before_first_batch(spark, rig):
    assert averages.read_running_averages(spark, rig.log).collect() == []


def test_readings_are_published_exactly_once_and_round_trip(spark, rig):
    edge_case_row = reading(
        '"Ё"\n', "2024-03-10 11:30:00.000001", temperature=0.1 + 0.2, wind_speed=1e-9
    )
    rows = [*TABLES["raw_weather"], edge_case_row]
    topic = producer.FolderTopic(rig.sink)
    for batch_index in range(2):
        rig.arrive("raw_weather", rows[batch_index::2])
        producer.start_producer(
            spark, rig.inbox("raw_weather"), topic, rig.run
        ).awaitTermination()
        rig.forget_last_commit()

    published_df = parse_messages(rig.log.read(spark, RAW_MESSAGE))
    assert collect_sorted_tuples(published_df, *MESSAGE.names) == collect_sorted_tuples(
        make_observations_df(spark, *rows), *MESSAGE.names
    )
    assert len(set(collect_sorted_tuples(published_df, "shard", "msg_offset"))) == len(
        rows
    )
    assert list(json.loads(published_df.first().value)) == MESSAGE.names

    log = FolderLog(str(rig.folder / "averages"))
    run = Run(str(rig.folder / "consumer"))
    messages_df = sources.read_files(spark, rig.sink, "weather_messages")
    averages.start_running_averages(messages_df, log, run).awaitTermination()
    assert averages.read_running_averages(spark, log).count() == len(
        {row["city"] for row in rows}
    )


def test_kafka_records_are_converted_to_raw_messages(spark):
    kafka_df = spark.createDataFrame(
        [(None, b"{}", "weather-data", 3, 41, at("2024-01-01"), 1)],
        "key binary, value binary, topic string, partition int, offset long,"
        " timestamp timestamp, timestampType int",
    )
    converted_df = sources.from_kafka(kafka_df)
    assert converted_df.schema == RAW_MESSAGE
    assert collect_sorted_tuples(converted_df) == [(3, 41, at("2024-01-01"), b"{}")]


def test_kafka_sink_forwards_custom_options():
    messages_df = mock.Mock()
    options = {"kafka.compression.type": "zstd"}
    producer.KafkaTopic("broker.invalid:9092", options=options).send(
        messages_df, batch_id=0
    )
    base_options = {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "topic": "weather-data",
    }
    expected = mock.call.write.format("kafka").options(**base_options, **options).save()
    assert messages_df.mock_calls == expected.call_list()


def test_kafka_source_defaults_to_latest_offsets_and_bounded_batches(spark):
    kafka_df = spark.createDataFrame(
        [], "partition int, offset long, timestamp long, value binary"
    )
    with mock.patch.object(SparkSession, "readStream") as mock_reader:
        mock_options = mock_reader.format.return_value.options
        mock_options.return_value.load.return_value = kafka_df
        assert (
            sources.read_topic(spark, "broker.invalid:9092").columns
            == RAW_MESSAGE.names
        )
        sources.read_topic(
            spark, "broker.invalid:9092", "other", startingOffsets="earliest"
        )

    mock_reader.format.assert_called_with("kafka")
    default_options, custom_options = (
        call.kwargs for call in mock_options.call_args_list
    )
    assert default_options == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "weather-data",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": sources.ROWS_PER_CORE
        * spark.sparkContext.defaultParallelism,
    }
    assert custom_options == default_options | {
        "subscribe": "other",
        "startingOffsets": "earliest",
    }

"""Check that full-table jobs avoid unnecessary shuffles and sorts."""

import pytest
from pyspark.sql import functions as F

from skyledger.operators import (
    audits,
    neighbours,
    reports,
    requests,
    rollups,
    series,
    skew,
)
from skyledger.plans import upkeep
from skyledger.queries.upkeep import merge_new_readings
from skyledger.sources.inputs import read_observations
from skyledger.sources.tables import OBSERVATIONS
from skyledger.sources.warehouse import read_table
from tests.builders import (
    at,
    to_epoch_seconds,
    make_input_df,
    make_observations_df,
    reading,
    response,
    collect_sorted_tuples,
    write_tables,
)
from tests.settings import settings
from tests.work import measured

CITIES, HOURS = 500, 600
ROWS = CITIES * HOURS
SORTED_BYTES = 1500 * ROWS


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write synthetic hourly readings starting on 2024-03-01 for clusters of five nearby cities."""
    folder = tmp_path_factory.mktemp("readings")
    city = F.col("id") % CITIES
    hour = F.floor(F.col("id") / CITIES)
    column_overrides = {
        "city": F.concat(F.lit("City "), city),
        "longitude": F.floor(city / 5) * 1.5 + city % 5 * 0.01,
        "temperature": F.when(F.col("id") == 0, 30.0).otherwise(hour % 7),
        "feels_like": F.hash("id") / 2**28,
        "timestamp": F.timestamp_seconds(
            to_epoch_seconds(at("2024-03-01")) + hour * 3600
        ),
    }
    df = spark.range(ROWS, numPartitions=1).crossJoin(
        F.broadcast(make_observations_df(spark, reading()))
    )
    df = (
        df.withColumns(column_overrides)
        .withColumn("ingested_at", F.col("timestamp"))
        .drop("id")
    )
    df.write.parquet(str(folder / "raw_weather.parquet"))
    return folder


@pytest.fixture
def readings(spark, folder):
    return read_observations(spark, str(folder))


@pytest.fixture
def nothing_fits_a_broadcast(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def wide_readings(spark, readings):
    """Yield readings with padded descriptions so that a full sort needs `SORTED_BYTES`."""
    description = F.rpad("weather_description", SORTED_BYTES // ROWS, ".")
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
    ):
        yield readings.withColumn("weather_description", description)


def test_deduplication_shuffles_table_once(spark, readings, target):
    with measured(spark) as metrics:
        assert (
            upkeep.deduplicate_observations(spark, target, readings).rows_kept == ROWS
        )
    assert ROWS <= metrics.shuffled_rows < 1.1 * ROWS


def test_skewed_duplicates_are_aggregated_before_shuffle(spark, target, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 50)
    corrected = reading(temperature=1.0, ingested_at=at("2024-03-11"))
    df = make_observations_df(
        spark, *[reading()] * 2000, corrected, reading("Birch"), reading("Birch")
    )
    with measured(spark) as metrics:
        report = upkeep.deduplicate_observations(spark, target, df)
    assert (
        report == upkeep.DeduplicationReport(2003, 2, 2001)
        and metrics.shuffled_rows < 500
    )
    deduplicated_rows = collect_sorted_tuples(
        read_table(spark, target, OBSERVATIONS), "city", "temperature"
    )
    assert deduplicated_rows == [("Alder", 1.0), ("Birch", 10.0)]


@pytest.mark.parametrize("words", [1, skew.SCREEN_WORDS])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words
):
    monkeypatch.setattr(skew, "SCREEN_WORDS", words)
    df = spark.range(5000).select(F.nullif(F.col("id") % 2500, F.lit(0)).alias("key"))
    keys_df = df.where("key IS NULL OR key < 100")
    filtered_df = skew.bloom_prefilter(df, keys_df.select(F.col("key").cast("int")))
    assert collect_sorted_tuples(filtered_df) == collect_sorted_tuples(
        df if words == 1 else keys_df
    )


def test_merge_does_not_shuffle_unchanged_rows(spark, folder, nothing_fits_a_broadcast):
    incoming = [reading("City 1", "2024-03-01"), reading("Cedar", "2024-03-30")]
    responses = [response(n, "2024-03-30 12:00", row) for n, row in enumerate(incoming)]
    with measured(spark) as metrics:
        merged_df = merge_new_readings(
            spark, write_tables(folder, provider_responses=responses)
        )
        action_counts = collect_sorted_tuples(merged_df.groupBy("action").count())
    assert action_counts == [("inserted", 1), ("kept", ROWS - 1), ("updated", 1)]
    assert metrics.shuffled_rows < 1.1 * ROWS


def test_stuck_sensor_detection_shuffles_once(spark, readings):
    with measured(spark) as metrics:
        assert collect_sorted_tuples(series.stuck_sensor_runs(readings)) == []
    assert metrics.shuffled_rows < 1.1 * ROWS


def test_duplicate_audit_shuffles_full_rows_only_for_duplicates(
    spark, readings, nothing_fits_a_broadcast
):
    duplicate_df = make_observations_df(
        spark, reading("City 1", "2024-03-01", country="XB")
    )
    with measured(spark) as metrics:
        duplicates = collect_sorted_tuples(
            audits.duplicate_readings(readings.unionByName(duplicate_df))
        )
    assert duplicates == [("City 1", at("2024-03-01"), 2, 1, 2, 2)]
    assert metrics.shuffled_rows < 1.1 * ROWS


def test_hours_far_from_outlier_candidates_are_not_reshuffled(
    spark, readings, monkeypatch
):
    # Allow broadcasting per-location tables, but not tables that grow with the number of hours.
    monkeypatch.setattr(skew, "fits_broadcast", lambda df: "hour" not in df.columns)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), measured(
        spark
    ) as metrics:
        outliers = collect_sorted_tuples(neighbours.neighbour_check(readings))
    assert outliers == [("City 0", "XA", at("2024-03-01"), 30.0, 0.0, 4)]
    assert metrics.shuffled_rows < 2.2 * ROWS


def test_rain_episode_detection_shuffles_once(spark, readings):
    rain_fields = {"weather_description": "light rain", "ingested_at": at("2024-04-01")}
    wind_speeds = {"2024-03-02 01:00": 2.0, "2024-03-02 02:00": 1.0}
    corrections = [
        reading("City 1", timestamp, wind_speed=speed, **rain_fields)
        for timestamp, speed in wind_speeds.items()
    ]
    with measured(spark) as metrics:
        episodes = collect_sorted_tuples(
            series.rain_episodes(
                readings.unionByName(make_observations_df(spark, *corrections))
            )
        )
    assert episodes == [("City 1", "XA", *map(at, wind_speeds), 2, 2.0)]
    assert metrics.shuffled_rows < 1.1 * ROWS


def test_lookups_avoid_full_sort(spark, wide_readings):
    base_request = {"route": "current", "city": "City 1"}
    request_times = [at("2024-03-01"), at("2024-03-25")]
    request_rows = [
        base_request | {"request_id": n, "requested_at": timestamp}
        for n, timestamp in enumerate(request_times)
    ]
    with measured(spark) as metrics:
        result_df = requests.answer_current(
            make_input_df(spark, "api_requests", request_rows), wide_readings
        )
        assert (
            sorted(row.observation_time for row in result_df.collect()) == request_times
        )
    assert metrics.memory < 0.8 * SORTED_BYTES


def test_latest_reading_avoids_full_sort(spark, wide_readings):
    with measured(spark) as metrics:
        latest_times = [
            row.observation_time
            for row in reports.latest_reading(wide_readings).collect()
        ]
    assert latest_times == [at("2024-03-25 23:00")] * CITIES
    assert metrics.memory < 0.8 * SORTED_BYTES


def test_daily_archive_avoids_full_sort(spark, wide_readings):
    with measured(spark) as metrics:
        archive_df = rollups.daily_archive(wide_readings, at("2024-04-01"))
        sunrise_counts = collect_sorted_tuples(
            archive_df.groupBy("sunrise_time").count()
        )
    assert sunrise_counts == [(reading()["sunrise"], ROWS // 24)]
    assert metrics.memory < 0.8 * SORTED_BYTES

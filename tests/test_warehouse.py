from datetime import timedelta
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skyledger.operators import skew
from skyledger.plans import ingest
from skyledger.schemas import OBSERVATION, READING_KEY
from skyledger.sources.inputs import read_observations
from skyledger.sources.tables import OBSERVATIONS
from skyledger.sources.warehouse import ConcurrentUpdate, Table, Warehouse, read_table
from tests.builders import (
    at,
    make_observations_df,
    reading,
    collect_sorted_tuples,
    values,
    write_tables,
)
from tests.settings import settings

JANUARY = reading("Alder", "2024-01-31 23:59:59")
FEBRUARY = reading("Alder", "2024-02-01")


def test_changes_are_visible_to_other_readers_only_after_publish(spark, target):
    warehouse = Warehouse(spark, target)
    warehouse.append(OBSERVATIONS, make_observations_df(spark, JANUARY, FEBRUARY))
    warehouse.marks["reached"] = "февраль"
    assert values(warehouse.read(OBSERVATIONS), "month") == [202401, 202402]
    assert read_table(spark, target, OBSERVATIONS).isEmpty()

    warehouse.publish()
    assert read_table(spark, target, OBSERVATIONS).count() == 2
    assert Warehouse(spark, target).marks == {"reached": "февраль"}


def test_stale_writer_is_rejected_after_concurrent_update(spark, target):
    stale_writer = Warehouse(spark, target)
    stale_writer.append(OBSERVATIONS, make_observations_df(spark, JANUARY))
    ingest.append_observations(make_observations_df(spark, FEBRUARY), target)
    with pytest.raises(ConcurrentUpdate):
        stale_writer.publish()
    assert Warehouse(spark, target).partitions(OBSERVATIONS) == {202402}


def test_upsert_rewrites_only_affected_partitions_without_deleting_files(spark, target):
    ingest.append_observations(
        make_observations_df(spark, JANUARY, FEBRUARY, FEBRUARY | {"city": "Birch"}),
        target,
    )
    warehouse = Warehouse(spark, target)
    pre_upsert_df, (january_folder, february_folder) = warehouse.read(
        OBSERVATIONS
    ), warehouse.folders(OBSERVATIONS)
    warehouse.upsert(
        OBSERVATIONS,
        make_observations_df(spark, FEBRUARY | {"humidity": 1}),
        READING_KEY,
    )
    warehouse.publish()

    assert collect_sorted_tuples(
        warehouse.read(OBSERVATIONS), "month", "city", "humidity"
    ) == [
        (202401, "Alder", 60),
        (202402, "Alder", 1),
        (202402, "Birch", 60),
    ]
    assert warehouse.folders(OBSERVATIONS, {202401}) == [january_folder]
    assert warehouse.unused_folders(OBSERVATIONS) == [
        f"{warehouse.location(OBSERVATIONS)}/{february_folder}"
    ]
    assert values(pre_upsert_df, "humidity") == [60] * 3


def test_upsert_and_remove_rewrite_only_folders_with_matching_rows(spark, target):
    warehouse = Warehouse(spark, target)
    for city in ("Alder", "Birch", "Cedar"):
        warehouse.append(
            OBSERVATIONS, make_observations_df(spark, JANUARY | {"city": city})
        )
    alder_folder, *other_folders = warehouse.folders(OBSERVATIONS)

    corrected_row = JANUARY | {"city": "Birch", "humidity": 1}
    warehouse.upsert(
        OBSERVATIONS, make_observations_df(spark, corrected_row), READING_KEY
    )
    warehouse.remove(OBSERVATIONS, F.col("city") == "Cedar", {202401})
    assert collect_sorted_tuples(warehouse.read(OBSERVATIONS), "city", "humidity") == [
        ("Alder", 60),
        ("Birch", 1),
    ]
    assert set(warehouse.folders(OBSERVATIONS)) & {alder_folder, *other_folders} == {
        alder_folder
    }


def test_heavily_duplicated_rows_are_distributed_across_write_tasks(spark):
    duplicates_df = spark.range(8000, numPartitions=8).select(
        *[F.lit(value).alias(name) for name, value in JANUARY.items()]
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_sizes_df = (
            OBSERVATIONS.arrange(duplicates_df).groupBy(F.spark_partition_id()).count()
        )
        assert max(values(partition_sizes_df, "count")) <= 2000


def test_rows_with_null_timestamp_are_rejected(spark, target):
    with pytest.raises(ValueError, match="month is unknown"):
        ingest.append_observations(
            make_observations_df(spark, JANUARY | {"timestamp": None}), target
        )
    assert read_table(spark, target, OBSERVATIONS).isEmpty()


def test_read_observations_raises_if_folder_contains_only_other_tables(spark, tmp_path):
    folder = write_tables(tmp_path, poll_locations=[{"city": "Alder", "country": "XA"}])
    with pytest.raises(FileNotFoundError, match="raw_weather"):
        read_observations(spark, folder)


def test_files_are_sorted_by_city_and_timestamp_with_min_max_statistics(spark, target):
    rows = [
        reading(f"City {n * 7 % 5}", at("2024-01-20") + timedelta(hours=n * 37 % 500))
        for n in range(500)
    ]
    assert ingest.append_observations(make_observations_df(spark, *rows), target) == 500
    files = list(Path(target).glob("raw_weather/*/month=*/*.parquet"))
    assert {path.parent.name for path in files} == {"month=202401", "month=202402"}
    for path in files:
        parquet_file = pq.ParquetFile(path)
        sort_keys = [
            (row["city"], row["timestamp"]) for row in parquet_file.read().to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)
        assert parquet_file.schema_arrow.names == OBSERVATION.names
        timestamp_column = parquet_file.metadata.row_group(0).column(
            OBSERVATION.names.index("timestamp")
        )
        assert timestamp_column.statistics.has_min_max


def test_read_observations_returns_same_rows_for_all_source_types(
    spark, tmp_path, target, database
):
    expected_df = make_observations_df(spark, JANUARY, FEBRUARY)
    folder = write_tables(tmp_path / "tables", raw_weather=[JANUARY, FEBRUARY])
    ingest.append_observations(expected_df, target)
    expected_df.createOrReplaceTempView("some_observations")
    expected_df.write.jdbc(database, "raw_weather")

    sources = [
        folder,
        f"{folder}/raw_weather.parquet",
        target,
        "table:some_observations",
        database,
    ]
    for source in sources:
        assert collect_sorted_tuples(
            read_observations(spark, source), *OBSERVATION.names
        ) == collect_sorted_tuples(expected_df)


def test_jdbc_read_uses_balanced_range_partitions(spark, database):
    rows = [reading(when=at("2024-01-01") + timedelta(hours=n)) for n in range(400)]
    make_observations_df(spark, *rows, JANUARY | {"timestamp": None}).write.jdbc(
        database, "raw_weather"
    )
    for options, num_partitions in [
        ({}, spark.sparkContext.defaultParallelism),
        ({"numPartitions": 2}, 2),
    ]:
        sizes = read_observations(spark, database, **options).groupBy(
            F.spark_partition_id()
        )
        sizes = values(sizes.count(), "count")
        assert (
            sum(sizes) == 401
            and len(sizes) == num_partitions
            and max(sizes) <= 400 / num_partitions + 5
        )


def test_non_broadcast_upsert_shuffles_only_rows_in_time_range(
    spark, target, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    rows = [
        reading(city, f"2024-01-{n}")
        for city in ("Alder", "Birch")
        for n in range(10, 30)
    ]
    warehouse = Warehouse(spark, target)
    time_filter = F.col("timestamp") >= at("2024-01-29")
    warehouse.append(OBSERVATIONS, make_observations_df(spark, *rows))
    updates_df = make_observations_df(spark, rows[-1] | {"humidity": 1})
    with mock.patch.object(
        Table, "arrange", autospec=True, side_effect=Table.arrange
    ) as spy:
        warehouse.upsert(OBSERVATIONS, updates_df, READING_KEY, time_filter)
    assert [call.args[1].count() for call in spy.call_args_list] == [1, 1]
    assert values(warehouse.read(OBSERVATIONS), "humidity") == [1] + [60] * 39

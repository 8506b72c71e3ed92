from functools import reduce

import pytest
from pyspark.sql import DataFrame

from skyledger.operators import rollups
from skyledger.plans import aggregates
from skyledger.sources.tables import ARCHIVE, HOURLY_ROLLUP
from skyledger.sources.warehouse import Warehouse, read_table
from tests import awkward
from tests.builders import (
    make_archive_row,
    at,
    parse_date,
    make_input_df,
    make_observations_df,
    reading,
    collect_sorted_tuples,
    values,
)
from tests.compare import assert_same_rows
from tests.stops import stopped_at

CLOCK = at("2024-03-11 04:00")


def union_partial_rollups(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, [rollups.hourly_rollup(df, CLOCK) for df in dfs])


def test_merging_partial_rollups_matches_full_rollup_and_is_idempotent(spark):
    rows = awkward.generate_tables(seed=2)["raw_weather"]
    fragments_df = union_partial_rollups(
        [make_observations_df(spark, *rows[n::3]) for n in range(3)]
    )
    merged_df = spark.createDataFrame(rollups.merge_rollups(fragments_df).toArrow())
    assert_same_rows(
        collect_sorted_tuples(merged_df),
        collect_sorted_tuples(
            union_partial_rollups([make_observations_df(spark, *rows)])
        ),
    )
    assert collect_sorted_tuples(
        rollups.merge_rollups(merged_df)
    ) == collect_sorted_tuples(merged_df)


def test_merge_uses_weighted_means_unless_sum_is_requested(spark, target):
    fragments_df = union_partial_rollups(
        [
            make_observations_df(spark, reading()),
            make_observations_df(spark, *[reading(temperature=20.0)] * 3),
        ]
    )
    assert values(rollups.merge_rollups(fragments_df, "sum"), "avg_temperature") == [
        30.0
    ]
    with pytest.raises(ValueError):
        rollups.merge_rollups(fragments_df, "median")
    for _ in range(2):
        aggregates.merge_rollup_fragments(fragments_df, target)
    stored_df = read_table(spark, target, HOURLY_ROLLUP)
    assert collect_sorted_tuples(stored_df, "avg_temperature", "record_count") == [
        (17.5, 4)
    ]


def test_refresh_overwrites_only_requested_dates(spark, target):
    initial_rows = [
        reading(city, f"2024-03-{n} 10:00")
        for city in ("Alder", "Birch")
        for n in (10, 11)
    ]
    aggregates.refresh_hourly_rollup(
        make_observations_df(spark, *initial_rows), target, CLOCK
    )
    updated_df = make_observations_df(
        spark, *[row | {"temperature": 0.0} for row in initial_rows[:2]]
    )
    aggregates.refresh_hourly_rollup(
        updated_df, target, CLOCK, [parse_date("2024-03-11")]
    )
    assert collect_sorted_tuples(
        read_table(spark, target, HOURLY_ROLLUP), "city", "date", "avg_temperature"
    ) == [
        ("Alder", parse_date("2024-03-10"), 10.0),
        ("Alder", parse_date("2024-03-11"), 0.0),
        ("Birch", parse_date("2024-03-10"), 10.0),
    ]


def test_archive_refresh_preserves_other_days_and_years_across_crashes_and_reruns(
    spark, target
):
    history = [
        make_archive_row("Alder", day)
        for day in ("2023-06-01", "2024-03-09", "2024-03-10")
    ]
    aggregates.import_archive(
        make_input_df(spark, "weather_history", history * 2), target
    )
    prior_year_folders = Warehouse(spark, target).folders(ARCHIVE, {2023})
    observations_df = make_observations_df(
        spark, reading(temperature=-2.0, weather_description="snowstorm")
    )

    with stopped_at(Warehouse, "publish"):
        aggregates.refresh_daily_archive(observations_df, target, CLOCK)
    assert values(read_table(spark, target, ARCHIVE), "avg_temp") == [10.0] * 3

    for _ in range(2):
        aggregates.refresh_daily_archive(observations_df, target, CLOCK)
    assert collect_sorted_tuples(
        read_table(spark, target, ARCHIVE), "date", "avg_temp", "days_with_storm"
    ) == [
        (parse_date("2023-06-01"), 10.0, 0),
        (parse_date("2024-03-09"), 10.0, 0),
        (parse_date("2024-03-10"), -2.0, 1),
    ]
    assert Warehouse(spark, target).folders(ARCHIVE, {2023}) == prior_year_folders


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_merging_batches_is_order_independent_and_idempotent(spark, target, order):
    rows = awkward.generate_tables(seed=2)["rollup_fragments"]
    batches = [
        make_input_df(spark, "rollup_fragments", rows[offset::2]) for offset in order
    ]
    for batch_df in [*batches, batches[0]]:
        aggregates.merge_rollup_fragments(batch_df, target)
    expected_df = rollups.merge_rollups(make_input_df(spark, "rollup_fragments", rows))
    assert_same_rows(
        collect_sorted_tuples(read_table(spark, target, HOURLY_ROLLUP)),
        collect_sorted_tuples(expected_df),
    )


def test_identical_fragments_are_merged_once_per_file_or_batch_id(
    spark, tmp_path, target
):
    fragment_df = union_partial_rollups([make_observations_df(spark, reading())])
    input_path = str(tmp_path / "inbox")
    for _ in range(2):
        fragment_df.write.mode("append").parquet(input_path)
        aggregates.merge_rollup_fragments(spark.read.parquet(input_path), target)
    with stopped_at(Warehouse, "publish"):
        aggregates.merge_rollup_fragments(fragment_df, target, "monday")
    for batch_id in ("monday", "tuesday", "monday"):
        aggregates.merge_rollup_fragments(fragment_df, target, batch_id)
    assert values(read_table(spark, target, HOURLY_ROLLUP), "record_count") == [4]

    aggregates.refresh_hourly_rollup(
        make_observations_df(spark, reading()), target, CLOCK
    )
    aggregates.merge_rollup_fragments(fragment_df, target, "monday")
    assert values(read_table(spark, target, HOURLY_ROLLUP), "record_count") == [2]

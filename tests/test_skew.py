"""Skew-aware operators that split hot keys return the same rows as naive single-pass versions."""

import itertools
import random
import re
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skyledger.functions.times import time_bucket
from skyledger.operators import proximity, requests, skew, spatial
from skyledger.operators.scans import find_consecutive_runs, running_totals
from skyledger.session import checkpoint
from tests.builders import (
    at,
    make_observations_df,
    reading,
    collect_sorted_tuples,
    values,
)
from tests.settings import settings

LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def facts(spark):
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 7 > 0, F.col("id") % 50)
    value = F.nullif(F.hash("id") % 9, F.lit(0))
    return spark.range(2000).withColumns({"key": key, "value": value})


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, facts, how):
    lookup_rows = [(0, "a"), (0, "b"), (3, "c"), (None, "d")]
    lookup_df = spark.createDataFrame(lookup_rows, "key long, x string")
    salted_df = skew.salted_join(
        facts, lookup_df, ["key"], ["id"], rows_per_salt=10, how=how
    )
    assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(
        facts.join(lookup_df, "key", how)
    )


def test_only_hot_keys_get_multiple_salt_buckets(facts):
    num_buckets = skew.salt_buckets_per_key(facts, ["key"], rows_per_part=100)
    hot_keys_df = facts.select("key", num_buckets).where(num_buckets > 1).distinct()
    assert collect_sorted_tuples(hot_keys_df) == [(None, 2), (0, 10)]


def test_salted_join_matches_lookup_key_of_narrower_type(spark, facts):
    lookup_df = spark.createDataFrame([(0, "a")], "key int, x string")
    assert (
        skew.salted_join(facts, lookup_df, ["key"], ["id"], rows_per_salt=10).count()
        == 1000
    )


def test_broadcast_threshold_uses_byte_size_not_row_count(spark):
    assert skew.fits_broadcast(spark.range(100_000))
    assert not skew.fits_broadcast(
        spark.range(40).select(F.array(F.repeat(F.lit("x"), 2**20)))
    )


def test_requests_for_same_city_and_day_are_spread_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 50)
    requests_df = spark.range(4000).toDF("request_id")
    requests_df = requests_df.withColumns(
        {"city": F.lit("Alder"), "requested_at": F.lit(at("2024-03-20"))}
    )
    with settings(spark, LARGE_INPUT_CONF):
        joined_df = requests._aggregate_full_days(
            requests_df, make_observations_df(spark, reading())
        )
        partition_sizes = values(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 1000


def test_next_hop_uses_broadcast_join_for_small_frontier(spark, capsys):
    places_df = spatial.locate_places(
        make_observations_df(spark, reading(), reading("B", latitude=50.6))
    )
    points_df = checkpoint(places_df.groupBy("point").count())
    cell_sizes = proximity.choose_cell_sizes(points_df.select("point"), 50)
    sources_df = checkpoint(
        proximity.blocks_in_reach(points_df, points_df.select("point"), 50, cell_sizes)
    )
    with settings(spark, LARGE_INPUT_CONF):
        spatial._compute_next_hop(
            sources_df, points_df.withColumn("temperature", F.lit(1.0)), cell_sizes
        ).explain()
    assert re.findall(r"\w+Join", capsys.readouterr().out) == ["BroadcastHashJoin"]


@pytest.mark.parametrize("width", [1, 64, 5000])
def test_running_totals_match_window_aggregation(facts, width):
    aggregations = {"value": F.sum, "id": F.max}
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = facts.select(
        "*",
        *[
            agg_func(name).over(preceding_window)
            for name, agg_func in aggregations.items()
        ],
    )
    args = (facts, ["key"], F.floor(F.col("id") / width), ["id"], aggregations)
    assert collect_sorted_tuples(running_totals(*args)) == collect_sorted_tuples(
        expected_df
    )
    row_filter = F.col("value") == 3
    assert collect_sorted_tuples(
        running_totals(*args, row_filter)
    ) == collect_sorted_tuples(expected_df.where(row_filter))


@pytest.mark.parametrize("bucket_minutes", [1, 20, 100_000])
@pytest.mark.parametrize("max_gap", [None, timedelta(minutes=3)])
@pytest.mark.parametrize("shortest", [1, 4])
def test_consecutive_runs_are_independent_of_bucket_size(
    spark, bucket_minutes, max_gap, shortest
):
    rng = random.Random(5)
    rows = []
    expected_runs = []
    for key in "ab":
        timestamp, state = at("1969-12-31 20:00"), 0
        for index in range(400):
            gap = timedelta(minutes=rng.choice([1, 1, 1, 2, 3, 4]))
            previous_state = state
            state = rng.randrange(3) if rng.random() < 0.25 else state
            timestamp += gap
            rows.append((key, timestamp, state, rng.random()))
            if index == 0 or state != previous_state or (max_gap and gap > max_gap):
                expected_runs.append([])
            expected_runs[-1].append(rows[-1])

    readings_df = spark.createDataFrame(
        rows, "key string, timestamp timestamp, s int, peak double"
    )
    bucket = time_bucket("timestamp", timedelta(minutes=bucket_minutes))
    meets_min_length = F.col("readings") >= shortest
    runs_df = find_consecutive_runs(
        readings_df, ["key"], bucket, F.col("s"), meets_min_length, max_gap, ["peak"]
    )
    assert collect_sorted_tuples(runs_df) == sorted(
        (keys[0], states[0], timestamps[0], timestamps[-1], len(timestamps), max(peaks))
        for keys, timestamps, states, peaks in itertools.starmap(zip, expected_runs)
        if len(timestamps) >= shortest
    )

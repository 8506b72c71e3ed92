"""Neighbour searches match an all-pairs comparison for dense, coincident and near-threshold points."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from skyledger.operators import components, proximity
from skyledger.queries import named_queries, plain_sql
from tests.awkward import CLOCK
from tests.builders import reading, collect_sorted_tuples, write_tables
from tests.compare import assert_matches_sql
from tests.settings import settings

SPATIAL_QUERIES = [
    "nearby_places",
    "neighbour_check",
    "temperature_grid",
    "weather_regions",
    "freezing_events",
    "fill_from_neighbours",
]


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    rng = random.Random(6)

    def generate_points(count, latitude, longitude, max_offset):
        offsets = [
            [rng.uniform(-max_offset, max_offset) for _ in range(2)]
            for _ in range(count)
        ]
        return [
            (latitude + dlat, (longitude + dlon + 180) % 360 - 180)
            for dlat, dlon in offsets
        ]

    active_points = [
        *generate_points(120, 48, 11, 0.002),
        *generate_points(150, 48, 11, 1.2),
        *[(48.001, 11.001)] * 20,
        *generate_points(50, -20, 180, 0.7),
        *[(rng.uniform(89.3, 90), rng.uniform(-180, 180)) for _ in range(30)],
        (90.0, 0.0),
        (-90.0, 17.0),
    ]
    # Pairs of dense clusters whose closest points are just under or just over 50 km apart.
    for pair_index, lon_gap in enumerate([0.47, 0.48, 0.49, 0.50, 0.51, 0.52]):
        active_points += generate_points(
            15, 0, 30 * pair_index, 0.03
        ) + generate_points(15, 0, 30 * pair_index + lon_gap, 0.03)
    stale_points = [(48.0, 12.5 + 0.6 * hop + 0.001 * hop**2) for hop in range(6)]
    stale_points += generate_points(5, -60, 0, 0.1)

    rows = []
    for i, (latitude, longitude) in enumerate(active_points + stale_points):
        for hours_ago in (0, 24, 48, 72):
            if hours_ago == 72 or (i < len(active_points) and rng.random() < 0.6):
                temperature = rng.choice(
                    [*[-2.0, -0.25, 1.0] * 3, 5.75, 6.0, 7.75, 8.0, -30.0]
                )
                overrides = {
                    "latitude": latitude,
                    "longitude": longitude,
                    "temperature": temperature,
                }
                rows.append(
                    reading(f"P{i}", CLOCK - timedelta(hours=hours_ago), **overrides)
                )
    return write_tables(tmp_path_factory.mktemp("crowded"), raw_weather=rows)


@pytest.mark.parametrize("name", SPATIAL_QUERIES)
def test_spatial_query_matches_sql_on_dense_points(
    spark, crowded_dir, monkeypatch, name
):
    monkeypatch.setattr(proximity, "CROWD", 5)
    monkeypatch.setattr(proximity, "MAX_COMPARISONS", 25)
    result_df = named_queries()[name](spark, crowded_dir)
    assert assert_matches_sql(result_df, plain_sql()[name], crowded_dir) > 0


def test_connected_components_labels_long_chains_across_partitions(spark):
    # Link each ID to ID - 3 to form three chains, and hash the IDs to randomize node order.
    nodes_df = spark.range(30_000).select("id", F.xxhash64("id").alias("node"))
    edges_df = nodes_df.where("id >= 3").select(
        F.col("node").alias("a"), F.xxhash64(F.col("id") - 3)
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        labels_df = components.connected_components(edges_df.toDF("a", "b"))
    by_component = nodes_df.join(labels_df, "node").groupBy("component")
    sizes_df = by_component.agg(
        F.collect_set(F.col("id") % 3).alias("chain"), F.count("*").alias("size")
    )
    assert collect_sorted_tuples(sizes_df, "chain", "size") == [
        ([0], 10_000),
        ([1], 10_000),
        ([2], 10_000),
    ]

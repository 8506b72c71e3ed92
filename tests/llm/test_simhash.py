import itertools
import random

import pytest

from skyledger.llm import simhash
from skyledger.operators import skew
from skyledger.operators.components import connected_components
from tests.builders import collect_sorted_tuples, values
from tests.compare import assert_same_rows
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def generate_near_duplicates() -> list[tuple]:
    rng, texts = random.Random(2), []
    for _ in range(12):
        words = generate_text(rng, 400).split()
        for _ in range(8):
            words[rng.randrange(400)] = "changed"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    return list(enumerate(texts))


ROWS = generate_near_duplicates() + EDGE_CASE_ROWS


@pytest.mark.parametrize(("width", "radius"), [(3, 3), (1, 0), (5, 6)])
def test_clusters_match_brute_force_comparison(spark, width, radius):
    result_df = simhash.find_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, ROWS)), width, radius
    )
    expected = plain.near_duplicates(ROWS, width, radius)
    assert_same_rows(
        collect_sorted_tuples(result_df, "doc_id", "fingerprint", "component_id"),
        expected,
    )


@pytest.mark.parametrize(
    ("lane_size", "tile_size"), [(10_000, 10_000), (1, 7), (0.001, 10_000)]
)
def test_banding_and_tiling_preserve_connected_components(
    spark, monkeypatch, lane_size, tile_size
):
    monkeypatch.setattr(simhash, "LANE_SIZE", lane_size)
    monkeypatch.setattr(simhash, "TILE_SIZE", tile_size)
    monkeypatch.setattr(simhash, "LINKS_HELD", 50)
    rng, fingerprints = random.Random(3), {0, 7, 2**64 - 1, 2**63 - 1}
    for n in range(400):
        # A third of the base fingerprints share their low 32 bits, which skews the band buckets.
        base_fingerprint = rng.getrandbits(32) << 32 | (
            0 if n % 3 == 0 else rng.getrandbits(32)
        )
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints |= {base_fingerprint, base_fingerprint ^ flip_mask}
    signed_fingerprints = [(bits + 2**63) % 2**64 - 2**63 for bits in fingerprints]

    edges_df = simhash.find_similarity_edges(
        spark.createDataFrame(zip(signed_fingerprints), "bits long"), 3
    )
    clusters_df = (
        connected_components(edges_df).groupBy("component").agg({"node": "collect_set"})
    )
    expected = [
        cluster
        for cluster in plain.cluster_fingerprints(signed_fingerprints, 3)
        if len(cluster) > 1
    ]
    assert sorted(sorted(nodes) for _, nodes in clusters_df.collect()) == sorted(
        map(sorted, expected)
    )


@pytest.mark.parametrize(
    ("count", "lanes"), [(0, 1), (60_000, 1), (10**6, 4), (3 * 10**10, 10)]
)
def test_band_masks_bound_bucket_size_and_tolerate_three_bit_flips(count, lanes):
    masks = simhash._build_band_masks(count, 3)
    assert len(masks) == lanes
    assert all(count / 2 ** mask.bit_count() <= 4 * simhash.LANE_SIZE for mask in masks)
    for flip_mask in map(
        sum, itertools.combinations([1 << bit for bit in range(64)], 3)
    ):
        assert not all(flip_mask & mask for mask in masks)


def test_prunes_tile_pairs_when_popcount_difference_exceeds_radius(spark):
    cells = [(0, 30, 2), (0, 33, 1), (0, 34, 1), (1, 30, 1)]
    pairs_df = simhash._candidate_tile_pairs(
        spark.createDataFrame(cells, ["lane", "weight", "parts"]), 3
    )
    assert collect_sorted_tuples(
        pairs_df.where("left.lane = 0"), "left.weight", "right.weight"
    ) == [
        *[(30, 30)] * 3,
        *[(30, 33)] * 2,
        (33, 33),
        (33, 34),
        (34, 34),
    ]


def test_dense_cluster_does_not_emit_all_pairs(spark):
    dense_df = spark.range(2**11).toDF("bits")
    assert simhash.find_similarity_edges(dense_df, 3).count() < 8 * 2**11


def test_clusters_stay_connected_when_edges_are_partially_recomputed(
    spark, monkeypatch
):
    original_spanning_forests = simhash._spanning_forests

    def build_shuffled_forests(edges):
        # A retried task may receive its tiles in a different order.
        edge_list = list(edges)
        return original_spanning_forests(
            random.Random().sample(edge_list, len(edge_list))
        )

    monkeypatch.setattr(simhash, "_spanning_forests", build_shuffled_forests)
    monkeypatch.setattr(simhash, "TILE_SIZE", 50)
    monkeypatch.setattr(simhash, "LINKS_HELD", 200)
    rng = random.Random(4)
    base_fingerprints = [rng.getrandbits(55) << 8 for _ in range(300)]
    chains = [base + 2**n - 1 for base in base_fingerprints for n in range(8)]
    edges_df = simhash.find_similarity_edges(
        spark.createDataFrame(zip(chains), "bits long"), 1
    )

    first_half, second_half = (
        collect_sorted_tuples(edges_df.where(f"pmod(hash(a, b), 2) = {n}"))
        for n in (0, 1)
    )
    combined_df = spark.createDataFrame(first_half + second_half, edges_df.schema)
    assert (
        values(connected_components(combined_df).groupBy("component").count(), "count")
        == [8] * 300
    )


def test_dedup_keeps_one_row_per_cluster_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 2)
    docs_df = with_conflicting_columns(make_documents_df(spark, ROWS))
    deduped_df = simhash.drop_near_duplicates(docs_df)
    representatives = {row for row in plain.near_duplicates(ROWS) if row[0] == row[2]}
    assert deduped_df.columns == docs_df.columns and len(representatives) < 80
    assert_same_rows(
        collect_sorted_tuples(deduped_df, "doc_id"),
        [row[:1] for row in representatives],
    )


def test_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(make_documents_df(spark, [])).isEmpty()

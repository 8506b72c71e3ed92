"""Near-duplicate detection with SimHash, using an exact, tiled comparison of fingerprints.

A tile is a bounded set of distinct fingerprints with the same popcount. The Hamming distance between
two fingerprints is at least the difference of their popcounts, so tile pairs whose popcounts differ
by more than the radius are skipped. The rest are compared exhaustively by XOR and popcount in NumPy.

Comparing all tile pairs would still be quadratic, so the 64 bits are split into blocks, of which
near-duplicates differ in at most `radius`. Fingerprints are bucketed by bands of bits taken from the
remaining blocks, and tiles are built within each bucket (the `lane` column). Bands widen as the
number of fingerprints grows, which keeps the work proportional to the input. Banding misses no
matches, and a skewed bucket is distributed across the cluster by tile pair.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.rows import apply_dedup_decisions, dedup_sort_key, text_key
from skyledger.llm.tasks import per_text
from skyledger.operators.components import connected_components
from skyledger.operators.skew import lookup_join
from skyledger.session import checkpoint_to_parquet

SEED = 42

# Target fingerprints per band bucket and per tile. These affect performance only, never the result.
LANE_SIZE = 16_384
TILE_SIZE = 16_384

# Number of shingles or comparisons per batch, and number of edges a task buffers.
BATCH_SIZE = 2**16
LINKS_HELD = 2**20


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Cluster texts that are connected by fingerprints within Hamming distance `radius`.

    Returns one row per input row: `doc_id`, `fingerprint` (16 hex digits), `component_id` (the
    smallest id in the connected component) and `kept`, true for exactly one row per component.

    Texts are split on ASCII whitespace and A to Z are lowercased. A text with fewer than
    `shingle_words` words is a single shingle. A null or blank text gets fingerprint zero and is
    matched like any other. Null ids rank last. Other columns are ignored, and empty input gives an
    empty result.
    """
    return _mark_duplicates(documents, shingle_words, radius).drop("text_key")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as `kept`, with all columns unchanged."""
    return apply_dedup_decisions(
        documents, _mark_duplicates(documents, shingle_words, radius)
    )


def fingerprint(shingle_words: int = 3) -> Column:
    """Compute the SimHash of `text`: the bits set in more than half of its shingles' XXH64 hashes."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def compute_fingerprints(texts: list[bytes]):
        return [(_simhash(text.lower().split(), shingle_words),) for text in texts]

    return per_text(compute_fingerprints, "bits long")["bits"]


def find_similarity_edges(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return edges (`a`, `b`) that connect all distinct `bits` values within `radius` of each other.

    Each task reduces its edges to a spanning forest, so a dense cluster of near-duplicates does not
    emit every pair. `fingerprints` is read three times and should be materialized.
    """
    if not 0 <= radius < 64:
        raise ValueError("The radius must be from 0 to 63 bits.")
    masks = map(F.lit, _build_band_masks(fingerprints.count(), radius))
    band_keys = F.array(
        *[F.xxhash64(mask, mask.bitwiseAND(F.col("bits"))) for mask in masks]
    )
    banded_df = fingerprints.select(
        "bits", F.bit_count("bits").alias("weight"), F.explode(band_keys).alias("lane")
    )
    group_keys = ["lane", "weight"]
    tile_counts = banded_df.groupBy(*group_keys).agg(
        F.ceil(F.count("*") / TILE_SIZE).alias("parts")
    )
    tile_counts = checkpoint_to_parquet(tile_counts, "tile-counts")
    tiles = checkpoint_to_parquet(
        lookup_join(banded_df, tile_counts, group_keys, ["bits"])
        .groupBy(*group_keys, F.pmod(F.xxhash64("bits"), "parts").alias("part"))
        .agg(F.collect_list("bits").alias("bits"))
        .select(F.struct(*group_keys, "part").alias("tile"), "bits"),
        "tiles",
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile_pairs = (pair for batch in batches for pair in zip(*batch.columns))
        edge_batches = (
            edges
            for left, right in tile_pairs
            for edges in _find_close_pairs(
                left.values.to_numpy(), right.values.to_numpy(), radius
            )
        )
        for forest in _spanning_forests(edge_batches):
            yield pa.record_batch(list(forest), ["a", "b"])

    forests = (
        _candidate_tile_pairs(tile_counts, radius)
        .join(tiles.toDF("left", "left_bits"), "left")
        .join(tiles.toDF("right", "right_bits"), "right")
        .select("left_bits", "right_bits")
        .mapInArrow(compare_tiles, "a long, b long")
    )
    # A retried task may produce a different forest. A shuffle could mix edges from both attempts
    # and lose connectivity, whereas a checkpoint commits the complete output of a single attempt.
    return checkpoint_to_parquet(forests, "links")


def _mark_duplicates(
    documents: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    fingerprints = documents.select(
        "doc_id", text_key().alias("text_key"), fingerprint(shingle_words).alias("bits")
    )
    fingerprints = checkpoint_to_parquet(
        fingerprints.withColumn("row", F.monotonically_increasing_id()), "fingerprints"
    )
    distinct_df = fingerprints.groupBy("bits").agg(
        F.min(dedup_sort_key("row")).alias("first"), F.count("*").alias("copies")
    )
    distinct_df = checkpoint_to_parquet(distinct_df, "distinct-fingerprints")

    components = connected_components(
        find_similarity_edges(distinct_df.select("bits"), radius)
    )
    clustered_df = checkpoint_to_parquet(
        distinct_df.join(components, F.col("bits") == F.col("node"), "left")
        .where(F.col("node").isNotNull() | (F.col("copies") > 1))
        .select("bits", "first", F.coalesce("component", "bits").alias("component")),
        "linked-fingerprints",
    )
    canonical_df = clustered_df.groupBy("component").agg(F.min("first").alias("leader"))
    canonical_lookup = lookup_join(
        clustered_df,
        checkpoint_to_parquet(canonical_df, "leaders"),
        ["component"],
        ["bits"],
    )
    canonical_lookup = checkpoint_to_parquet(
        canonical_lookup.select("bits", "leader"), "led-fingerprints"
    )
    return lookup_join(
        fingerprints, canonical_lookup, ["bits"], ["row"], "left"
    ).select(
        "doc_id",
        F.format_string("%016x", "bits").alias("fingerprint"),
        F.coalesce("leader.doc_id", "doc_id").alias("component_id"),
        (F.coalesce("leader.row", "row") == F.col("row")).alias("kept"),
        "text_key",
    )


def _simhash(words: list[bytes], shingle_words: int) -> int:
    shifted = [
        itertools.islice(words, n, None) for n in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), itertools.repeat(SEED)
    )
    hashes = np.fromiter(hashes, "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _build_band_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Build bit masks such that any two fingerprints within `radius` match under at least one."""
    band_width = math.ceil(math.log2(max(num_fingerprints / LANE_SIZE, 1)))

    def build_masks(num_blocks: int) -> list[int]:
        block_sets = itertools.combinations(range(num_blocks), num_blocks - radius)
        bands = (
            [bit for bit in range(63) if bit % num_blocks in blocks]
            for blocks in block_sets
        )
        return [sum(1 << bit for bit in band[:band_width]) for band in bands]

    def estimate_comparisons(masks: list[int]) -> float:
        return sum(num_fingerprints / 2 ** mask.bit_count() for mask in masks)

    return min(
        [[0], *map(build_masks, range(radius + 1, radius + 4))],
        key=estimate_comparisons,
    )


def _candidate_tile_pairs(tile_counts: DataFrame, radius: int) -> DataFrame:
    """Return the unique tile pairs in each band bucket whose popcounts are within `radius`."""
    tiles = tile_counts.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    tile_key = F.struct("lane", "weight", "part")
    candidate_weight = F.explode(F.sequence("weight", F.col("weight") + radius))
    left_df = tiles.select(
        tile_key.alias("left"), "lane", candidate_weight.alias("other_weight")
    )
    right_df = tiles.select(
        tile_key.alias("right"), "lane", F.col("weight").alias("other_weight")
    )
    pairs = left_df.join(right_df, ["lane", "other_weight"])
    return pairs.where(F.col("left") <= F.col("right")).select("left", "right")


def _find_close_pairs(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Compare two tiles in chunks that fit the CPU cache, yielding matches as (2, n) arrays."""
    unsigned_left = left.view(np.uint64)
    unsigned_right = right.view(np.uint64)
    chunk_size = max(1, BATCH_SIZE // len(right))
    for start in range(0, len(left), chunk_size):
        distances = np.bitwise_count(
            unsigned_left[start : start + chunk_size, None] ^ unsigned_right
        )
        if distances.min() <= radius:
            rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
            pairs = np.stack([left[start + rows], right[columns]])
            yield pairs[:, pairs[0] != pairs[1]]


def _spanning_forests(links: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Reduce each buffer of `LINKS_HELD` edges to at most one per node, preserving connectivity."""
    buffer, num_edges = [], 0
    for edges in filter(np.size, links):
        buffer.append(edges)
        num_edges += edges.shape[1]
        if num_edges >= LINKS_HELD:
            yield _spanning_forest(np.hstack(buffer))
            buffer, num_edges = [], 0
    if buffer:
        yield _spanning_forest(np.hstack(buffer))


def _spanning_forest(links: np.ndarray) -> np.ndarray:
    nodes, endpoints = np.unique(links.ravel(), return_inverse=True)
    src, dst = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return np.stack([nodes, nodes[root]])[:, nodes != nodes[root]]

"""Score texts with a probabilistic suffix tree trained on the full corpus.

Texts are split on ASCII whitespace, A to Z are lowercased, and one end token is appended to each
text. Words and n-grams are keyed by a 64-bit hash; the probability of any collision among a billion
keys is about 1 in 37.

The root of the tree is the add-one smoothed distribution over the full vocabulary. Each pass over
the corpus extends the contexts by one word. The tree grows with the corpus, so counting, pruning
and storage are all distributed. Only the most frequent entries are broadcast; the rest are
shuffle-joined to the texts' keys, one subset of the texts per pass. Intermediate tables and shuffle
files are deleted as soon as they have been used.
"""

import functools
import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import bundles, suffix_tree
from skyledger.llm.rows import with_fields
from skyledger.llm.suffix_tree import FIXED_POINT_UNIT, WEIGHT_FIELDS
from skyledger.llm.tasks import (
    per_text,
    release_memory,
    broadcast_model,
    iter_text_slices,
    utf8_bytes,
)
from skyledger.session import scratch_tables, new_work_path, checkpoint_to_parquet

# Number of keys a task buffers before writing to the shuffle. Wider entries use a fraction of this.
KEYS_AT_ONCE = 4_000_000

# Approximate bytes of text per batch. Bounded because n-grams take many times the text's memory.
TEXT_BYTES_PER_BATCH = 2**17

# Maximum number of broadcast entries and maximum Bloom filter size. These affect performance only,
# never the result.
HEAD_ENTRIES = 2_000_000
MAX_SCREEN_BYTES = 32 * 2**20

# Target number of entries per shuffle bucket.
ENTRIES_PER_BUCKET = 250_000

# A larger tree shuffles more of each text's keys, so scoring is split into more passes.
BUCKETS_PER_SHARE = 20
MAX_SHARES = 8

_ROWS_PER_BATCH = 100_000
_BYTE_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64).view(
    np.int64
)
_POSITION_MULTIPLIER = 0x2545F4914F6CDD1D
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class TreeModel:
    """A fitted tree, stored as bundled `suffix_tree.weights`, with contexts up to `depth` words."""

    bundled: DataFrame
    buckets: int
    depth: int
    tokens: int
    distinct_tokens: int

    @property
    def weights(self) -> DataFrame:
        """One row per `key`, with its `count`, and its `log_count` and `gain` as log10 values."""
        return _explode_entries(self.bundled).withColumns(
            {name: F.col(name) * FIXED_POINT_UNIT for name in ("log_count", "gain")}
        )


def fit_tree(
    documents: DataFrame,
    max_depth: int = 3,
    min_context_count: int = 2,
    min_gram_count: int = 2,
    min_divergence: float = 0.02,
    discount: float = 1.25,
) -> TreeModel:
    """Fit a tree with contexts of up to `max_depth` words on every full `text`, duplicates included.

    A context is a candidate if it occurs at least `min_context_count` times, regardless of corpus
    size. It stores the words that follow it at least `min_gram_count` times. `discount` is
    subtracted from each of their counts, and all other words back off to the context's suffix. A
    null text contributes only an end token. Empty input gives a model that scores every text 0.
    """
    if min_gram_count < 2 or not 0 < discount < 2:
        raise ValueError("`min_gram_count` must reach 2 and `discount` be in (0, 2).")
    spark = documents.sparkSession
    texts = documents.select(utf8_bytes().alias("text"))

    def build_level(ngrams: np.ndarray, prev_level: np.ndarray) -> np.ndarray:
        return suffix_tree.build_next_level(
            ngrams, prev_level, min_context_count, discount, min_divergence
        )

    with _eager_shuffle_cleanup(spark), scratch_tables(spark, "n-grams") as materialize:
        vocabulary = materialize(_count_words(texts))
        size_aggs = F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
        num_tokens, vocab_size = vocabulary.agg(*size_aggs).first()
        # There are far fewer repeated n-grams than tokens: at most half as many in any level.
        num_buckets = num_tokens // (4 * ENTRIES_PER_BUCKET) + 1

        frequent_words = vocabulary.where(F.col("count") >= min_gram_count)
        prev_level = _build_root_level(
            frequent_words, num_tokens + vocab_size + 1, num_buckets
        )
        levels, num_entries = [], vocab_size
        for depth in range(1, max_depth + 1):
            with scratch_tables(spark, "counts") as materialize_counts:
                prev_level = materialize_counts(prev_level)
                bloom_filter = broadcast_model(spark, _KeyBloomFilter(prev_level))
                counts = _count_longer_ngrams(texts, bloom_filter, depth, num_tokens)
                counts = materialize_counts(
                    _filter_frequent_ngrams(counts, min_gram_count, num_buckets)
                )
                bloom_filter.destroy()
                ngrams = bundles.join_buckets(
                    counts, prev_level, suffix_tree.inheriting, num_buckets
                )
                level = materialize(
                    bundles.join_buckets(ngrams, prev_level, build_level, num_buckets)
                )
            if not (level_size := bundles.count(level)):
                break
            levels.append(level)
            num_entries += level_size
            prev_level = _map_level(
                level,
                lambda chunk: suffix_tree.to_keyed_level(chunk, discount),
                num_buckets,
            )

        for depth in reversed(range(1, len(levels))):
            parents = _map_level(
                levels[depth], suffix_tree.retained_parents, num_buckets
            )
            required = bundles.join_buckets(
                levels[depth - 1], parents, suffix_tree.needed, num_buckets
            )
            levels[depth - 1] = levels[depth - 1].union(materialize(required))
        num_buckets, tree_path = num_entries // ENTRIES_PER_BUCKET + 1, new_work_path(
            spark, "tree"
        )
        _aggregate_weights(vocabulary, levels, num_buckets).write.parquet(
            tree_path, compression="zstd"
        )
    bundled = spark.read.schema(bundles.SCHEMA).parquet(tree_path)
    return TreeModel(bundled, num_buckets, len(levels), num_tokens, vocab_size)


def score_texts(documents: DataFrame, model: TreeModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each input row.

    `score` is the log10 probability of the full `text`, with each token conditioned on the longest
    context that is a suffix of the preceding tokens. `base_score` uses only the root distribution,
    and `n_known` counts the tokens seen in training. A null text is treated as empty. Rows with null
    or duplicate ids are scored independently, other columns are ignored, and empty input gives an
    empty result.
    """
    spark = documents.sparkSession
    log_total = math.log10(model.tokens + model.distinct_tokens + 1)
    base_score = (
        F.col("log_counts") + F.col("rare_log_counts")
    ) * FIXED_POINT_UNIT - F.col("n_tokens") * log_total
    pass_results = []
    with _eager_shuffle_cleanup(spark):
        histogram = _count_histogram(model.bundled)
        common_scores = _score_common_keys(model, histogram)
        num_passes = _choose_num_passes(model, histogram)
        assigned_pass = F.pmod(F.xxhash64("doc_id"), F.lit(num_passes))
        for pass_id in range(num_passes):
            texts = documents.select("doc_id", "text").where(assigned_pass == pass_id)
            partial_scores = with_fields(texts, common_scores).drop("text")
            with scratch_tables(spark, "partial-scores") as materialize:
                partial_scores = materialize(
                    partial_scores.withColumn("row", F.monotonically_increasing_id())
                )
                final_scores = (
                    partial_scores.join(
                        _score_rare_keys(partial_scores, model), "row", "left"
                    )
                    .fillna(0, ["n_found", "rare_log_counts", "rare_gain"])
                    .select(
                        "doc_id",
                        "n_tokens",
                        (F.col("n_common") + F.col("n_found")).alias("n_known"),
                        base_score.alias("base_score"),
                        (
                            base_score
                            + (F.col("gain") + F.col("rare_gain")) * FIXED_POINT_UNIT
                        ).alias("score"),
                    )
                )
                pass_results.append(checkpoint_to_parquet(final_scores, "scores"))
    return functools.reduce(DataFrame.union, pass_results)


def _choose_num_passes(model: TreeModel, histogram: dict[int, int]) -> int:
    """Choose the number of scoring passes.

    Every pass shuffles the full tree, so a pass should not have far fewer keys than the tree does.
    """
    threshold = _broadcast_count_threshold(histogram)
    shuffled_keys = sum(
        count * num_entries
        for count, num_entries in histogram.items()
        if count <= threshold
    )
    max_useful_passes = shuffled_keys // max(sum(histogram.values()), 1) + 1
    return min(model.buckets // BUCKETS_PER_SHARE + 1, max_useful_passes, MAX_SHARES)


def _score_common_keys(model: TreeModel, histogram: dict[int, int]) -> Column:
    """Sum each text's broadcast weights and collect the `rare` keys left for the shuffle join."""
    spark = model.bundled.sparkSession
    depth = model.depth
    common_lookup = _broadcast_common_entries(
        _explode_entries(model.bundled, _broadcast_count_threshold(histogram))
    )
    release_memory()
    bloom_filter = broadcast_model(spark, _KeyBloomFilter(model.bundled))

    def score_tokens(hashes: np.ndarray, starts: np.ndarray) -> Iterator[tuple]:
        key_index, weights = common_lookup.value
        positions = np.arange(len(hashes))
        sums = np.zeros((2, len(hashes)), np.int64)
        all_keys = []
        is_rare = np.zeros((depth + 1, len(hashes)), bool)
        for level, (keys, is_valid) in enumerate(
            suffix_tree.iter_ngram_keys(hashes, starts, depth)
        ):
            # An n-gram is in the tree only if its suffix is, so excluded positions stay excluded.
            positions = positions.compress(
                is_valid[positions] & bloom_filter.value.may_hold(keys[positions])
            )
            entry_indices = key_index.get_indexer(keys[positions])
            hits = np.flatnonzero(entry_indices >= 0)
            for field_sums, field_weights in zip(
                sums, weights.take(entry_indices[hits], 0).T
            ):
                field_sums[positions[hits]] += field_weights
            is_rare[level, positions] = entry_indices < 0
            all_keys.append(keys)
        split_points = np.add.reduceat(is_rare.sum(0), starts).cumsum()[:-1]
        rare_keys = np.column_stack(all_keys).compress(is_rare.T.ravel())
        return zip(
            np.diff(starts, append=len(hashes)).tolist(),
            np.add.reduceat(sums[0] > 0, starts).tolist(),
            *np.add.reduceat(sums, starts, 1, np.float64).tolist(),
            [text_keys.tobytes() for text_keys in np.split(rare_keys, split_points)],
        )

    def score_common_entries(texts: list[bytes]) -> Iterator[tuple]:
        return itertools.chain.from_iterable(
            itertools.starmap(score_tokens, _iter_token_hashes(texts))
        )

    schema = "n_tokens long, n_common long, log_counts double, gain double, rare binary"
    return per_text(score_common_entries, schema)


def _broadcast_common_entries(common_entries: DataFrame) -> Broadcast:
    """Broadcast an index of the keys in `common_entries`, with each key's log count and gain."""
    keys, *weight_columns = map(
        np.asarray, common_entries.drop("count").toArrow().columns
    )
    lookup = pd.Index(keys, copy=False), np.column_stack(weight_columns)
    return common_entries.sparkSession.sparkContext.broadcast(lookup)


def _score_rare_keys(partial_scores: DataFrame, model: TreeModel) -> DataFrame:
    """Join the `rare` keys to the tree and sum the matched weights for each `row`.

    A task keeps one bucket of the tree in memory and streams any number of probe keys against it.
    Most tasks produce a partial sum for most texts, so these sums are bundled too.
    """
    num_buckets = model.buckets
    columns = ["row", "n_found", "rare_log_counts", "rare_gain"]
    num_row_buckets = (
        partial_scores.agg(F.sum("n_tokens")).first()[0] or 0
    ) // ENTRIES_PER_BUCKET + 1

    def explode_rare_keys(batch: pa.RecordBatch) -> np.ndarray:
        keys = batch["rare"].to_pylist()
        row_ids = np.repeat(
            batch["row"].to_numpy(), [len(key_bytes) // 8 for key_bytes in keys]
        )
        return np.stack([np.frombuffer(b"".join(keys), np.int64), row_ids])

    def pack_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in bundles.coalesce_parts(
            map(explode_rare_keys, batches), KEYS_AT_ONCE
        ):
            yield from bundles.pack_entries(entries, entries[0], num_buckets)

    def unpack_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        return zip(
            batch["bucket"].to_pylist(),
            batch["asks"].to_pylist(),
            bundles.unpack_entries(batch),
        )

    def probe_tree(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        rows = itertools.chain.from_iterable(map(unpack_rows, batches))
        for _, bucket_rows in itertools.groupby(rows, lambda row: row[0]):
            tree_entries = [np.empty((len(WEIGHT_FIELDS), 0), np.int64)]
            key_index = None
            for _, is_probe, entries in bucket_rows:
                if not is_probe:
                    tree_entries.append(entries)
                    continue
                if key_index is None:
                    tree_entries = np.hstack(tree_entries)
                    key_index = pd.Index(tree_entries[0])
                keys, row_ids = entries
                indices = key_index.get_indexer(keys)
                row_ids = row_ids[indices >= 0]
                indices = indices[indices >= 0]
                log_counts, gains = tree_entries[2:].take(indices, 1)
                matches = np.stack([row_ids, log_counts > 0, log_counts, gains])
                yield bundles.sum_by_key(matches, row_ids, 3)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for matches in bundles.coalesce_parts(probe_tree(batches), KEYS_AT_ONCE // 4):
            sums = bundles.sum_by_key(matches, matches[0], 3)
            yield from bundles.pack_entries(
                sums, suffix_tree.xxhash64(sums[0]), num_row_buckets
            )

    def merge_partial_sums(bucket: pa.Table) -> pa.Table:
        sums = bundles.unpacked(bucket)
        return pa.table(list(bundles.sum_by_key(sums, sums[0], 3)), columns)

    probes = partial_scores.select("row", "rare").mapInArrow(
        pack_probes, bundles.SCHEMA
    )
    return (
        model.bundled.withColumn("asks", F.lit(False))
        .union(probes.withColumn("asks", F.lit(True)))
        .repartition("bucket")
        .sortWithinPartitions("bucket", "asks")
        .mapInArrow(compute_partial_sums, bundles.SCHEMA)
        .groupBy("bucket")
        .applyInArrow(merge_partial_sums, _build_long_schema(columns))
    )


class _KeyBloomFilter:
    """A Bloom filter of the keys in bundled `rows`, used to drop most misses before a shuffle."""

    _SHIFTS = (0, 6, 12, 18)
    _PIECES = 32

    def __init__(self, rows: DataFrame):
        num_words = min(bundles.count(rows) // 5 + 1, MAX_SCREEN_BYTES // 8)
        shifts = self._SHIFTS
        num_segments = min(self._PIECES, num_words)

        def build_partial_filter(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            words = np.zeros(num_words, np.int64)
            for keys, *_ in map(bundles.unpacked, batches):
                masks = np.bitwise_or.reduce(
                    [1 << ((keys >> shift) & 63) for shift in shifts]
                )
                np.bitwise_or.at(words, bundles.assign_buckets(keys, num_words), masks)
            for segment_id, segment in enumerate(np.array_split(words, num_segments)):
                yield bundles.to_record_batch([segment_id], [segment[np.newaxis]])

        def merge_segments(partials: pa.Table) -> pa.Table:
            segment = functools.reduce(np.bitwise_or, bundles.unpack_entries(partials))
            return pa.table(
                bundles.to_record_batch([partials["bucket"][0].as_py()], [segment])
            )

        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        partial_filters = rows.coalesce(parallelism).mapInArrow(
            build_partial_filter, bundles.SCHEMA
        )
        merged = (
            partial_filters.groupBy("bucket")
            .applyInArrow(merge_segments, bundles.SCHEMA)
            .toArrow()
        )
        segments = dict(
            zip(merged["bucket"].to_pylist(), bundles.unpack_entries(merged))
        )
        self._words = np.hstack(
            [segments[segment_id][0] for segment_id in range(num_segments)]
        )

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test `keys` for membership. No false negatives; false positives rise as the filter fills."""
        words = self._words[bundles.assign_buckets(keys, len(self._words))]
        all_bits_set = 1
        for shift in self._SHIFTS:
            all_bits_set &= words >> ((keys >> shift) & 63)
        return all_bits_set.astype(bool)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as each job ends. The block must materialize all results."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _iter_token_hashes(
    texts: Iterable[bytes],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield token hashes and each text's start offset in batches, never splitting a text."""
    batch, batch_bytes = [], 0
    for text in texts:
        batch.append(text)
        if (batch_bytes := batch_bytes + len(text) + 1) >= TEXT_BYTES_PER_BATCH:
            yield _hash_tokens(batch)
            batch, batch_bytes = [], 0
    if batch:
        yield _hash_tokens(batch)


def _hash_tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize `texts` and return the token hashes and each text's start offset.

    A token's hash is the sum of the hashes of its 8-byte blocks. The end token is the empty word.
    """
    joined = b" ".join([b"", *texts, b" " * 8]).lower()
    codes = np.frombuffer(joined, np.uint8)
    blocks = np.ndarray(len(joined) - 7, "<i8", joined, strides=1)

    def hash_blocks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        masked_blocks = (
            blocks[positions] & _BYTE_PREFIX_MASKS[np.minimum(bytes_left, 8)]
        )
        return suffix_tree.xxhash64(masked_blocks ^ bytes_left * _POSITION_MULTIPLIER)

    is_whitespace = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    token_starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    hashes = hash_blocks(token_starts, lengths)
    long_tokens = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_tokens] - 1) // 8
    token_idx = np.repeat(long_tokens, extra_blocks)
    offsets = 8 * (
        np.arange(1, len(token_idx) + 1)
        - np.repeat(extra_blocks.cumsum() - extra_blocks, extra_blocks)
    )
    np.add.at(
        hashes,
        token_idx,
        hash_blocks(token_starts[token_idx] + offsets, lengths[token_idx] - offsets),
    )

    text_ends = np.searchsorted(
        token_starts, np.cumsum([len(text) + 1 for text in texts])
    )
    text_starts = np.append(0, text_ends[:-1]) + np.arange(len(texts))
    return (
        np.insert(hashes, text_ends, suffix_tree.xxhash64(np.zeros(1, np.int64))),
        text_starts,
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return _iter_token_hashes(
        text
        for batch in batches
        for chunk in iter_text_slices(batch["text"])
        for text in chunk
    )


def _count_words(texts: DataFrame) -> DataFrame:
    """Return the `count` of each token `key`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (hashes[np.newaxis] for hashes, _ in _tokenize_batches(batches))
        for hashes in bundles.coalesce_parts(chunks, KEYS_AT_ONCE):
            counts = pa.table(
                list(np.unique(hashes, return_counts=True)), ["key", "count"]
            )
            yield from counts.to_batches(_ROWS_PER_BATCH)

    partial_counts = texts.mapInArrow(
        count_partition, _build_long_schema(["key", "count"])
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def _build_root_level(
    word_counts: DataFrame, total: int, num_buckets: int
) -> DataFrame:
    """Convert word counts to the `suffix_tree.to_keyed_level` layout, with add-one probabilities."""

    def to_root_entries(batch: pa.RecordBatch) -> np.ndarray:
        keys, counts = map(np.asarray, batch.columns)
        return np.stack(
            [keys, np.zeros_like(keys), counts, ((counts + 1) / total).view(np.int64)]
        )

    return bundles.map_batches(
        word_counts, to_root_entries, num_buckets, KEYS_AT_ONCE // 4
    )


def _count_longer_ngrams(
    texts: DataFrame, bloom_filter: Broadcast, depth: int, tokens: int
) -> DataFrame:
    """Count the n-grams whose suffix and context both pass `bloom_filter`.

    Returns each task's partial counts as bundled (suffix, context, count) entries.
    """
    num_buckets = tokens // ENTRIES_PER_BUCKET + 1

    def extract_ngrams(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        *_, (keys, is_valid) = suffix_tree.iter_ngram_keys(hashes, starts, depth - 1)
        is_candidate = suffix_tree.adjacent_pair_mask(
            is_valid & bloom_filter.value.may_hold(keys), starts, depth
        )
        ends = np.flatnonzero(is_candidate)
        return np.stack([keys[ends], keys[ends - 1], np.ones_like(ends)])

    def pack_ngrams(grams: np.ndarray) -> Iterator[pa.RecordBatch]:
        return bundles.pack_entries(
            grams, suffix_tree.pair_ids(grams[1], grams[0]), num_buckets
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = itertools.starmap(extract_ngrams, _tokenize_batches(batches))
        for packed in map(
            pack_ngrams,
            map(_sum_ngram_counts, bundles.coalesce_parts(chunks, KEYS_AT_ONCE // 2)),
        ):
            yield from packed

    return texts.mapInArrow(count_partition, bundles.SCHEMA)


def _sum_ngram_counts(grams: np.ndarray) -> np.ndarray:
    return bundles.sum_by_key(grams, suffix_tree.pair_ids(grams[1], grams[0]), 1)


def _filter_frequent_ngrams(
    partial_counts: DataFrame, min_count: int, num_buckets: int
) -> DataFrame:
    """Keep the n-grams whose `partial_counts` sum to at least `min_count`, bucketed by suffix."""

    def sum_and_filter(grams: np.ndarray) -> np.ndarray:
        grams = _sum_ngram_counts(grams)
        return grams.compress(grams[2] >= min_count, 1)

    return bundles.reduce_buckets(partial_counts, sum_and_filter, num_buckets)


def _map_level(
    level: DataFrame, transform: Callable[[np.ndarray], np.ndarray], num_buckets: int
) -> DataFrame:
    """Apply `transform` to each batch of `level` and bucket the resulting entries by key."""
    buffer_size = KEYS_AT_ONCE // 4
    return bundles.map_batches(
        level,
        lambda batch: transform(bundles.unpacked(batch)),
        num_buckets,
        buffer_size,
    )


def _aggregate_weights(
    vocabulary: DataFrame, levels: list[DataFrame], num_buckets: int
) -> DataFrame:
    """Sum the weights of the root and all other levels by key."""

    def to_root_weights(batch: pa.RecordBatch) -> np.ndarray:
        return suffix_tree.root_weights(*map(np.asarray, batch.columns))

    root_weights = bundles.map_batches(
        vocabulary, to_root_weights, num_buckets, KEYS_AT_ONCE // 4
    )
    level_weights = [
        _map_level(level, suffix_tree.weights, num_buckets) for level in levels
    ]
    weights = functools.reduce(DataFrame.union, level_weights, root_weights)
    return bundles.reduce_buckets(
        weights, lambda entries: bundles.sum_by_key(entries, entries[0], 2), num_buckets
    )


def _explode_entries(bundled: DataFrame, threshold: int = 0) -> DataFrame:
    """Return one row for each tree entry whose count exceeds `threshold`."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in map(bundles.unpacked, batches):
            yield pa.record_batch(
                list(entries.compress(entries[1] > threshold, 1)), WEIGHT_FIELDS
            )

    return bundled.mapInArrow(unpack, _build_long_schema(WEIGHT_FIELDS))


def _count_histogram(bundled: DataFrame) -> dict[int, int]:
    """Map each count to the number of tree entries with that count."""
    columns = ["count", "entries"]

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in map(bundles.unpacked, batches):
            yield pa.record_batch(
                list(np.unique(entries[1], return_counts=True)), columns
            )

    # Safe to collect: a level's counts sum to at most the token count, so few values are distinct.
    return dict(
        bundled.mapInArrow(build_histograms, _build_long_schema(columns))
        .groupBy("count")
        .sum("entries")
        .collect()
    )


def _broadcast_count_threshold(histogram: dict[int, int]) -> int:
    """Return the smallest count that at most `HEAD_ENTRIES` entries exceed, given their histogram."""
    remaining = HEAD_ENTRIES
    for count, num_entries in sorted(histogram.items(), reverse=True):
        if (remaining := remaining - num_entries) < 0:
            return count
    return 0


def _build_long_schema(columns: list[str]) -> str:
    return ", ".join(f"{name} long" for name in columns)

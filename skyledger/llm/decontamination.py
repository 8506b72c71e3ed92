"""Detect and remove benchmark contamination in training texts using a suffix automaton.

Words are runs of ASCII letters, digits and any non-ASCII characters, with A to Z lowercased. The
benchmark's automaton is broadcast and every text is streamed through it once, tracking the longest
match at each word. A match counts once it has `min_length` words or covers `min_coverage` of an
item. The texts are not shuffled.

A benchmark larger than `bytes_per_automaton` is split into shards of that size, with identical
results. Tasks build one automaton per shard and checkpoint it to the shared folder. Regardless of
the shard count, this takes only one extra scan of the texts: a Bloom filter selects candidates, and
only those are streamed through the checkpointed automata.
"""

import hashlib
import itertools
import math
import pickle
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.llm.automaton import ItemAutomaton, merge_range, window_width
from skyledger.llm.rows import temp_column_name, with_fields, with_struct
from skyledger.llm.screen import WindowBloomFilter, merge_segments
from skyledger.llm.sharding import assign_shards
from skyledger.llm.tasks import per_text, broadcast_model, iter_text_slices, utf8_bytes
from skyledger.llm.words import only_words
from skyledger.operators.skew import broadcast_if_small
from skyledger.session import checkpoint_to_parquet

BYTES_PER_AUTOMATON = 4 * 2**20

# The Bloom filter matches the benchmark's size, up to this limit. Affects performance, not results.
MAX_SCREEN_BYTES = 128 * 2**20

_SEGMENT_SCHEMA = "start long, bits binary, widths array<int>"
_PARTIAL_MATCH_FIELDS = "ranges: array<array<int>>, item_ids: array<string>"
_MATCH_SCHEMA = """
    n_words long, n_hit long, item_ids array<string>,
    spans array<struct<start_word: int, end_word: int, start_byte: int, end_byte: int>>
"""


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_length: int = 10,
    min_coverage: float = 1.0,
    bytes_per_automaton: int = BYTES_PER_AUTOMATON,
) -> DataFrame:
    """Add columns describing the overlap of each full `text` with the `text` of `benchmark` items.

    The new columns are `n_words`, `n_hit` (the number of matched words), `item_ids` (as sorted
    strings) and `spans` (the matched ranges as zero-based, end-exclusive word and UTF-8 byte
    offsets).

    Null and empty texts have no words, and items without words match nothing. Items sharing an
    `item_id` are listed once; an item with a null id still matches but is not listed. Every row
    keeps its other columns; columns with the same name as an output are replaced. Either DataFrame
    may be empty.
    """
    final_automaton, shard_automata, bloom_filter = _build_automata(
        benchmark, min_length, min_coverage, bytes_per_automaton
    )

    def match_batch(
        texts: list[bytes], batch_matches: list[list[dict] | None]
    ) -> Iterator[tuple]:
        for text, partial_matches in zip(texts, batch_matches):
            yield _matches(text, final_automaton.value, partial_matches)

    temp_col = temp_column_name()
    matches = per_text(match_batch, _MATCH_SCHEMA, utf8_bytes(), F.col(temp_col))
    return with_fields(
        _with_partial_matches(documents, temp_col, shard_automata, bloom_filter),
        matches,
    ).drop(temp_col)


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    min_length: int = 10,
    min_coverage: float = 1.0,
    max_hit_share: float = 0.5,
    bytes_per_automaton: int = BYTES_PER_AUTOMATON,
) -> DataFrame:
    """Remove the spans reported by `find_contamination` from each `text`.

    A row is dropped if more than `max_hit_share` of its words match, or if removing a span creates
    a new match from the surrounding words. Uncontaminated rows, including those with null or empty
    text, are unchanged.
    """
    final_automaton, shard_automata, bloom_filter = _build_automata(
        benchmark, min_length, min_coverage, bytes_per_automaton
    )

    def remove_spans(
        texts: list[bytes], batch_matches: list[list[dict] | None]
    ) -> Iterator[tuple]:
        for text, partial_matches in zip(texts, batch_matches):
            n_words, n_hit, _, spans = _matches(
                text, final_automaton.value, partial_matches
            )
            if not spans:
                yield None, True
                continue
            offsets = [
                0,
                *itertools.chain.from_iterable(span[2:] for span in spans),
                len(text),
            ]
            cleaned = b"".join(
                text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
            )
            yield cleaned, n_hit <= max_hit_share * n_words and not _matches(
                cleaned, final_automaton.value
            )[1]

    temp_col = temp_column_name()
    cleaned_text = F.col(temp_col)["rest"].cast("string")
    result = per_text(
        remove_spans, "rest binary, stays boolean", utf8_bytes(), F.col(temp_col)
    )
    rows = with_struct(
        _with_partial_matches(documents, temp_col, shard_automata, bloom_filter),
        temp_col,
        result,
    )
    rows = rows.where(F.col(temp_col)["stays"])
    if shard_automata is not None:
        # Removing a span can also create a new match in one of the shard automata.
        modified_texts = checkpoint_to_parquet(
            rows.select(cleaned_text.alias("text")).dropna(), "remainders"
        )
        new_matches = broadcast_if_small(
            _find_matches_by_digest(modified_texts, shard_automata).select("digest")
        )
        rows = rows.join(
            new_matches, F.sha2(cleaned_text, 256) == new_matches["digest"], "left_anti"
        )
    return rows.withColumn("text", F.coalesce(cleaned_text, "text")).drop(temp_col)


def _build_automata(
    benchmark: DataFrame, min_length: int, min_coverage: float, shard_bytes: int
) -> tuple[Broadcast, DataFrame | None, Broadcast | None]:
    """Build one automaton per `shard_bytes` bytes of benchmark items, to within one item.

    Returns the broadcast automaton for the final pass, a checkpointed DataFrame of shard automata
    and their Bloom filter. If the benchmark fits in one automaton, the last two are None. Otherwise
    all automata are checkpointed and the final-pass automaton is empty.
    """
    if min_length < 1 or not 0 < min_coverage <= 1:
        raise ValueError("`min_length` must be positive and `min_coverage` in (0, 1].")
    items = benchmark.select(
        F.col("item_id").cast("string"), utf8_bytes().alias("text")
    )
    item_bytes = (
        F.octet_length("text") + F.coalesce(F.octet_length("item_id"), F.lit(0)) + 1
    )
    spark = benchmark.sparkSession
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0

    if total_bytes <= shard_bytes:
        tokenized = _tokenize_items(items.toArrow())
        return (
            broadcast_model(spark, ItemAutomaton(tokenized, min_length, min_coverage)),
            None,
            None,
        )

    def build_shard_automaton(shard: pa.Table) -> pa.Table:
        automaton = ItemAutomaton(_tokenize_items(shard), min_length, min_coverage)
        return pa.table({"automaton": [cloudpickle.dumps(automaton)]})

    num_shards = math.ceil(total_bytes / shard_bytes)
    shards = assign_shards(items, num_shards, item_bytes, ["item_id"]).repartition(
        num_shards, "shard"
    )
    automata = shards.groupBy("shard").applyInArrow(
        build_shard_automaton, "automaton binary"
    )
    bloom_filter = _build_bloom_filter(
        shards, min(total_bytes, MAX_SCREEN_BYTES), min_length, min_coverage
    )
    empty_automaton = ItemAutomaton([], min_length, min_coverage)
    return (
        broadcast_model(spark, empty_automaton),
        checkpoint_to_parquet(automata, "automata"),
        broadcast_model(spark, bloom_filter),
    )


def _tokenize_items(items: pa.Table) -> list[tuple[str, list[bytes]]]:
    return [
        (item["item_id"], only_words(item["text"]).split())
        for item in items.to_pylist()
    ]


def _build_bloom_filter(
    shards: DataFrame, num_bytes: int, min_length: int, min_coverage: float
) -> WindowBloomFilter:
    """Build a Bloom filter of `num_bytes` bytes over all items by merging per-shard filters."""
    schema = to_arrow_schema(StructType.fromDDL(_SEGMENT_SCHEMA))

    def build_shard_filter(shard: pa.Table) -> pa.Table:
        shard_filter = WindowBloomFilter(num_bytes)
        texts = [words for _, words in _tokenize_items(shard)]
        shard_filter.add(
            texts, [window_width(words, min_length, min_coverage) for words in texts]
        )
        return pa.Table.from_pylist(list(shard_filter.segments()), schema)

    def merge_segment_group(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        merged = merge_segments(
            segment for batch in batches for segment in batch.to_pylist()
        )
        yield pa.RecordBatch.from_pylist([merged], schema)

    bloom_filter = WindowBloomFilter(num_bytes)
    segments = shards.groupBy("shard").applyInArrow(build_shard_filter, _SEGMENT_SCHEMA)
    for segment in (
        segments.groupBy("start")
        .applyInArrow(merge_segment_group, _SEGMENT_SCHEMA)
        .collect()
    ):
        bloom_filter.absorb(*segment)
    return bloom_filter


def _matches(
    text: bytes, automaton: ItemAutomaton, partial_matches: list[dict] | None = None
) -> tuple:
    """Search `text` with `automaton`, merge in `partial_matches` and return a `_MATCH_SCHEMA` row."""
    normalised = only_words(text)
    words = normalised.split()
    ranges, item_ids = automaton.search(words)
    if partial_matches:
        item_ids.update(*[match["item_ids"] for match in partial_matches])
        all_ranges = itertools.chain(
            ranges, *[match["ranges"] for match in partial_matches]
        )
        ranges = []
        for start, end in sorted(all_ranges, key=lambda bounds: bounds[1]):
            merge_range(ranges, start, end)
    starts = (
        [word.start() for word in re.finditer(rb"[^ ]+", normalised)] if ranges else []
    )
    spans = [(a, b, starts[a], starts[b - 1] + len(words[b - 1])) for a, b in ranges]
    return len(words), sum(b - a for a, b in ranges), sorted(item_ids - {None}), spans


def _with_partial_matches(
    documents: DataFrame,
    output_col: str,
    automata: DataFrame | None,
    bloom_filter: Broadcast | None,
) -> DataFrame:
    """Add `output_col`, an array of each automaton's matches in the text, or null if none match."""
    if automata is None:
        return documents.withColumn(
            output_col, F.lit(None).cast(f"array<struct<{_PARTIAL_MATCH_FIELDS}>>")
        )
    digest_col = temp_column_name()
    matches = _find_matches_by_digest(
        _find_candidate_texts(documents, bloom_filter), automata
    ).toDF(digest_col, output_col)
    join_condition = F.sha2(utf8_bytes(), 256) == F.col(digest_col)
    return documents.join(broadcast_if_small(matches), join_condition, "left").drop(
        digest_col
    )


def _find_candidate_texts(documents: DataFrame, bloom_filter: Broadcast) -> DataFrame:
    """Return a checkpointed DataFrame of the `text` values that pass `bloom_filter`."""

    def flag_candidates(texts: list[bytes]) -> Iterator[tuple[bool]]:
        return zip(
            bloom_filter.value.suspects([only_words(text).split() for text in texts])
        )

    flagged = with_fields(
        documents.select("text"), per_text(flag_candidates, "suspect boolean")
    )
    return checkpoint_to_parquet(flagged.where("suspect").select("text"), "suspects")


def _find_matches_by_digest(documents: DataFrame, automata: DataFrame) -> DataFrame:
    """Search each text with all checkpointed `automata` and group the matches by text `digest`."""
    schema_ddl = f"digest string, found struct<{_PARTIAL_MATCH_FIELDS}>"
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def bundle_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            texts for batch in batches for texts in iter_text_slices(batch["text"])
        ):
            yield pa.record_batch({"texts": [texts]})

    def search_texts(texts: list[bytes], automaton: ItemAutomaton) -> Iterator[dict]:
        for text in set(texts):
            ranges, item_ids = automaton.search(only_words(text).split())
            if ranges:
                digest = hashlib.sha256(text).hexdigest()
                yield {"digest": digest, "found": (ranges, sorted(item_ids - {None}))}

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, automaton in zip(batch["texts"], batch["automaton"]):
                matches = search_texts(
                    texts.as_py(), pickle.loads(automaton.as_buffer())
                )
                yield pa.RecordBatch.from_pylist(list(matches), schema)

    bundles = documents.select(utf8_bytes().alias("text")).mapInArrow(
        bundle_texts, "texts array<binary>"
    )
    # Each task reads its partition of both sides directly, so neither is shuffled or broadcast.
    pairs = bundles.crossJoin(automata.hint("shuffle_replicate_nl"))
    matches = pairs.mapInArrow(search_batches, schema_ddl).distinct()
    matches_by_digest = matches.groupBy("digest").agg(
        F.collect_list("found").alias("found")
    )
    return checkpoint_to_parquet(matches_by_digest, "benchmark-matches")

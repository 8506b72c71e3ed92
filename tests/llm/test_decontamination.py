import os
import random

import pytest
from pyspark.sql import functions as F

from skyledger.llm.automaton import ItemAutomaton, window_width
from skyledger.llm.decontamination import (
    BYTES_PER_AUTOMATON,
    decontaminate,
    find_contamination,
)
from skyledger.llm.screen import WindowBloomFilter
from skyledger.llm.words import only_words
from tests.builders import collect_sorted_tuples
from tests.compare import assert_same_rows
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_BENCHMARK_ITEMS,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
)


def random_rows(
    rng: random.Random, num_rows: int, max_words: int, alphabet: str
) -> list[tuple]:
    return [
        (n, " ".join(rng.choices(alphabet, k=rng.randint(2, max_words))))
        for n in range(num_rows)
    ]


@pytest.mark.parametrize("seed", range(40))
def test_automaton_matches_reference_implementation(seed):
    rng = random.Random(seed)
    items = random_rows(rng, rng.randint(1, 9), 25, "abc")
    rows = random_rows(rng, 30, 60, "aabbccd")
    ngram_size = rng.randint(1, 8)
    coverage = rng.choice([0.3, 0.7, 1.0])
    tokenized_items = [(str(item_id), text.encode().split()) for item_id, text in items]
    automaton = ItemAutomaton(tokenized_items, ngram_size, coverage)
    for (_, text), (_, _, expected_positions, expected_ids) in zip(
        rows, plain.find_benchmark_overlap(rows, items, ngram_size, coverage)
    ):
        spans, item_ids = automaton.search(text.encode().split())
        assert [
            position for span in spans for position in range(*span)
        ] == expected_positions
        assert sorted(item_ids) == expected_ids


@pytest.mark.parametrize("seed", range(20))
def test_bloom_filter_has_no_false_negatives_and_is_exact_unless_saturated(seed):
    rng = random.Random(seed)
    items = [*random_rows(rng, 8, 12, "abcdef"), (8, "")]
    rows = [*random_rows(rng, 100, 12, "abcdef"), (100, ""), (101, "a")]
    expected = [
        bool(positions)
        for _, _, positions, _ in plain.find_benchmark_overlap(rows, items, 4, 1.0)
    ]

    def flag_candidates(size: int) -> list[bool]:
        bloom_filter = WindowBloomFilter(size)
        tokenized_items = [text.encode().split() for _, text in items]
        for batch in (tokenized_items[:3], [], tokenized_items[3:]):
            bloom_filter.add(batch, [window_width(words, 4, 1.0) for words in batch])
        return bloom_filter.suspects([text.encode().split() for _, text in rows])

    assert flag_candidates(1_000) == expected
    assert all(
        is_candidate
        for is_candidate, has_match in zip(flag_candidates(20), expected)
        if has_match
    )


def test_documents_are_scanned_twice_regardless_of_automaton_count(spark):
    rng = random.Random(7)
    read_count = spark.sparkContext.accumulator(0)
    items = [(n, generate_text(rng, 30)) for n in range(12)]

    @F.udf("string")
    def count_reads(text):
        read_count.add(1)
        return text

    docs_df = make_documents_df(
        spark, items + [(n, generate_text(rng, 200)) for n in range(12, 50)]
    )
    docs_df = docs_df.withColumn("text", count_reads.asNondeterministic()("text"))
    matches_df = find_contamination(
        docs_df, table(spark, "benchmark", items), bytes_per_automaton=400
    )
    assert collect_sorted_tuples(matches_df, "doc_id", "item_ids") == [
        (n, [str(n)] * (n < 12)) for n in range(50)
    ]
    assert read_count.value == 2 * 50


def test_large_benchmark_is_not_collected_to_driver(spark, monkeypatch):
    rng, driver_pid = random.Random(7), os.getpid()
    items = [(n, generate_text(rng, 30)) for n in range(12)]

    def tokenize_on_executor_only(text):
        if os.getpid() == driver_pid:
            raise AssertionError("An item was collected.")
        return only_words(text)

    monkeypatch.setattr(
        "skyledger.llm.decontamination.only_words", tokenize_on_executor_only
    )
    monkeypatch.setattr("skyledger.llm.screen.SEGMENT_BYTES", 300)
    tables = make_documents_df(spark, items), table(spark, "benchmark", items)
    matches_df = find_contamination(*tables, bytes_per_automaton=400)
    assert collect_sorted_tuples(matches_df, "doc_id", "n_hit", "item_ids") == [
        (n, 30, [str(n)]) for n in range(12)
    ]


@pytest.mark.parametrize("limit", [BYTES_PER_AUTOMATON, 200])
def test_matches_are_independent_of_benchmark_sharding(spark, limit):
    rng = random.Random(5)
    items = random_rows(rng, 12, 30, "abc") + EDGE_CASE_BENCHMARK_ITEMS
    rows = random_rows(rng, 60, 50, "abc")
    rows += EDGE_CASE_ROWS
    tables = with_conflicting_columns(
        make_documents_df(spark, rows)
    ), with_conflicting_columns(table(spark, "benchmark", items))
    matches = find_contamination(*tables, 6, bytes_per_automaton=limit).collect()

    def get_matched_positions(row):
        return [
            position
            for span in row.spans
            for position in range(span.start_word, span.end_word)
        ]

    assert all(row.n_hit == len(get_matched_positions(row)) for row in matches)
    actual = [
        (row.doc_id, row.n_words, get_matched_positions(row), row.item_ids)
        for row in matches
    ]
    assert_same_rows(actual, plain.find_benchmark_overlap(rows, items, 6, 1.0))


@pytest.mark.parametrize("limit", [BYTES_PER_AUTOMATON, 20])
def test_removes_contaminated_spans_and_preserves_clean_rows(spark, limit):
    benchmark_df = table(
        spark, "benchmark", [(1, "what is two plus two"), (2, "né ici")]
    )
    contaminated_rows = [
        (1, "Où ça? WHAT is two, plus... Il est né ici, dit-on sans fin."),
        (2, "so what is two plus two"),
        (3, "a b c d e f né what is two plus ici g"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, contaminated_rows + EDGE_CASE_ROWS)
    )
    clean_df = decontaminate(docs_df, benchmark_df, 4, bytes_per_automaton=limit)
    assert clean_df.columns == docs_df.columns
    expected = [(1, "Où ça? ... Il est , dit-on sans fin."), *EDGE_CASE_ROWS]
    assert_same_rows(collect_sorted_tuples(clean_df, "doc_id", "text"), expected)


def test_handles_long_text_with_many_contaminated_spans(spark):
    docs_df = make_documents_df(spark, [(1, "keep these three, cut this. " * 100_000)])
    clean_df = decontaminate(docs_df, table(spark, "benchmark", [(1, "Cut this")]))
    assert collect_sorted_tuples(clean_df, "text") == [
        ("keep these three, . " * 100_000,)
    ]


def test_handles_empty_tables(spark):
    benchmark_df = table(spark, "benchmark", EDGE_CASE_BENCHMARK_ITEMS)
    empty_benchmark_df = table(spark, "benchmark", [])
    assert decontaminate(make_documents_df(spark, []), benchmark_df).collect() == []
    assert decontaminate(
        make_documents_df(spark, EDGE_CASE_ROWS), empty_benchmark_df
    ).count() == len(EDGE_CASE_ROWS)

import math
import random
import tracemalloc
from collections import Counter, defaultdict

import pytest

from skyledger.llm import scoring, tasks
from tests.builders import collect_sorted_tuples
from tests.compare import assert_same_rows
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, with_conflicting_columns

SETTINGS = dict(
    min_context_count=35, min_gram_count=6, min_divergence=0.02, discount=0.7
)


def generate_markov_texts(seed: int, count: int) -> list[tuple]:
    """Texts in which `c` mostly follows `a b`, and `e` follows `d`. All else is chance."""
    rng, rows = random.Random(seed), []
    for n in range(count):
        words = []
        for _ in range(rng.randrange(120)):
            due = (
                "c"
                if words[-2:] == ["a", "b"]
                else "e" if words[-1:] == ["d"] else None
            )
            chance = rng.choice([*"aabbcdefg", f"rare{rng.randrange(2000)}"])
            words.append(due if due and rng.random() < 0.9 else chance)
        rows.append((n, " ".join(words)))
    return rows


class ReferenceContextTree:
    """The same model, with dictionaries and recursion."""

    def __init__(
        self, rows, depth, min_context_count, min_gram_count, min_divergence, discount
    ):
        self.depth = depth
        self.discount = discount
        self.after = defaultdict(Counter)
        for history, token in (
            event for _, text in rows for event in self.events(text)
        ):
            for start in range(len(history) + 1):
                self.after[history[start:]][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.after.items()
        }
        self.listed = {
            context: {word: n for word, n in counts.items() if n >= min_gram_count}
            for context, counts in self.after.items()
            if context and self.totals[context] >= min_context_count
        }
        self.backoffs = {}
        passed = [
            context
            for context in self.listed
            if self.divergence(context) > min_divergence
        ]
        self.states = {
            context[start:] for context in passed for start in range(len(context))
        }

    def events(self, text):
        tokens = ("", *plain.tokens(text))
        return [
            (tokens[max(n - self.depth, 0) : n], tokens[n])
            for n in range(1, len(tokens))
        ]

    def probability(self, context, word):
        if not context:
            return (self.after[()][word] + 1) / (
                self.totals[()] + len(self.after[()]) + 1
            )
        if word in self.listed[context]:
            return (self.listed[context][word] - self.discount) / self.totals[context]
        if context not in self.backoffs:
            self.backoffs[context] = self.rest(context, context) / self.rest(
                context, context[1:]
            )
        return self.backoffs[context] * self.probability(context[1:], word)

    def rest(self, context, under):
        return 1 - sum(self.probability(under, word) for word in self.listed[context])

    def divergence(self, context):
        total = self.totals[context]
        listed = self.listed[context]
        cells = [(n, self.probability(context[1:], word)) for word, n in listed.items()]
        cells.append((total - sum(listed.values()), self.rest(context, context[1:])))
        gain = sum(n * math.log(n / total / expected) for n, expected in cells if n)
        return (gain - len(listed) * math.log(total) / 2) / total

    def score(self, text):
        def longest_state(history):
            return (
                history
                if not history or history in self.states
                else longest_state(history[1:])
            )

        chances = (
            self.probability(longest_state(past), word)
            for past, word in self.events(text)
        )
        return math.fsum(map(math.log10, chances))


TRAINING_ROWS = generate_markov_texts(1, 300) + EDGE_CASE_ROWS[:-2]


@pytest.fixture(scope="module")
def model(spark):
    return scoring.fit_tree(
        with_conflicting_columns(make_documents_df(spark, TRAINING_ROWS)), 3, **SETTINGS
    )


def test_scores_equal_those_of_a_plain_tree(spark, model):
    rows = generate_markov_texts(2, 40) + EDGE_CASE_ROWS
    tree = ReferenceContextTree(TRAINING_ROWS, 3, **SETTINGS)
    assert {("a", "b"), ("b",), ("d",)} <= tree.states and len(tree.states) < 10
    bases = plain.compute_unigram_scores(TRAINING_ROWS, rows)
    expected = [(*base, tree.score(text)) for base, (_, text) in zip(bases, rows)]
    scored = scoring.score_texts(
        with_conflicting_columns(make_documents_df(spark, rows)), model
    )
    assert_same_rows(collect_sorted_tuples(scored), expected)


def test_every_state_has_a_proper_distribution():
    tree = ReferenceContextTree(TRAINING_ROWS, 3, **SETTINGS)
    for state in [(), *tree.states]:
        words = [*tree.after[()], "never seen"]
        assert sum(tree.probability(state, word) for word in words) == pytest.approx(1)


def test_contexts_help_on_unseen_texts_but_not_on_shuffled_ones(spark, model):
    def gain(rows):
        scored = scoring.score_texts(make_documents_df(spark, rows), model)
        return scored.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0]

    rng = random.Random(1)
    unseen = generate_markov_texts(3, 50)
    words = [text.split() for _, text in unseen]
    shuffled = [(n, " ".join(rng.sample(own, len(own)))) for n, own in enumerate(words)]
    assert gain(unseen) > 0.04 and gain(shuffled) < 0


def test_counts_do_not_depend_on_how_much_a_task_holds(spark, model, monkeypatch):
    monkeypatch.setattr(scoring, "KEYS_AT_ONCE", 100)
    monkeypatch.setattr("skyledger.llm.tasks.SLICE_BYTES", 500)
    again = scoring.fit_tree(
        make_documents_df(spark, TRAINING_ROWS).repartition(3), 3, **SETTINGS
    )
    assert again.depth == model.depth
    assert collect_sorted_tuples(
        again.weights, "key", "count"
    ) == collect_sorted_tuples(model.weights, "key", "count")
    assert_same_rows(
        collect_sorted_tuples(again.weights), collect_sorted_tuples(model.weights)
    )


def test_a_rare_context_is_learned_however_large_the_corpus(spark):
    training = [(n, "x " * 10_000) for n in range(100)] + [(100, "open sesame")] * 4
    fitted = scoring.fit_tree(make_documents_df(spark, training))
    scored = scoring.score_texts(
        make_documents_df(spark, training[-1:]), fitted
    ).first()
    assert scored.score == pytest.approx(math.log10(2.75 / 104 * (2.75 / 4) ** 2))


@pytest.mark.parametrize(
    "head_entries, screen_bytes", [(0, 8), (300, scoring.MAX_SCREEN_BYTES)]
)
def test_entries_beyond_the_broadcast_count_in_full(
    spark, monkeypatch, head_entries, screen_bytes
):
    monkeypatch.setattr(scoring, "HEAD_ENTRIES", head_entries)
    monkeypatch.setattr(scoring, "MAX_SCREEN_BYTES", screen_bytes)
    rows = generate_markov_texts(2, 40) + EDGE_CASE_ROWS
    tree = ReferenceContextTree(TRAINING_ROWS, 3, 2, 2, 0.02, 1.25)
    bases = plain.compute_unigram_scores(TRAINING_ROWS, rows)
    expected = [(*base, tree.score(text)) for base, (_, text) in zip(bases, rows)]
    fitted = scoring.fit_tree(make_documents_df(spark, TRAINING_ROWS))
    assert_same_rows(
        collect_sorted_tuples(
            scoring.score_texts(make_documents_df(spark, rows), fitted)
        ),
        expected,
    )


@pytest.mark.parametrize("training", [[], [(1, None)], [(1, "a a")]])
def test_hardly_any_training(spark, training):
    tiny = scoring.fit_tree(make_documents_df(spark, training))
    rows = [(1, "a b"), (2, None)]
    expected = [
        (*base, base[-1]) for base in plain.compute_unigram_scores(training, rows)
    ]
    assert_same_rows(
        collect_sorted_tuples(
            scoring.score_texts(make_documents_df(spark, rows), tiny)
        ),
        expected,
    )
    assert scoring.score_texts(make_documents_df(spark, []), tiny).isEmpty()


def test_only_the_tree_and_the_scores_stay_on_disk(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("skyledger.session.shared_folder", lambda _: str(tmp_path))
    texts = make_documents_df(spark, generate_markov_texts(4, 10))
    assert scoring.score_texts(texts, scoring.fit_tree(texts, 1)).count() == 10
    assert {path.name.split("-")[0] for path in tmp_path.iterdir()} == {
        "tree",
        "scores",
    }


def test_scores_do_not_depend_on_buckets_and_shares(spark, model, monkeypatch):
    texts = make_documents_df(spark, generate_markov_texts(2, 40) + EDGE_CASE_ROWS)
    expected = collect_sorted_tuples(scoring.score_texts(texts, model))
    small = dict(
        HEAD_ENTRIES=5, ENTRIES_PER_BUCKET=200, BUCKETS_PER_SHARE=1, MAX_SHARES=3
    )
    for name, value in small.items():
        monkeypatch.setattr(scoring, name, value)
    fitted = scoring.fit_tree(make_documents_df(spark, TRAINING_ROWS), 3, **SETTINGS)
    assert fitted.buckets > 3
    assert collect_sorted_tuples(scoring.score_texts(texts, fitted)) == expected


def test_scoring_a_slice_of_texts_takes_little_memory(spark, model, monkeypatch):
    scorers = []

    def noted(work, fields):
        scorers.append(work)
        return tasks.per_text(work, fields)

    monkeypatch.setattr(scoring, "per_text", noted)
    scoring.score_texts(make_documents_df(spark, []), model)
    text = b"a b c d e " * 100
    texts = [text] * (tasks.SLICE_BYTES // len(text))
    alone = list(scorers[0]([text]))
    tracemalloc.start()
    try:
        together = list(scorers[0](texts))
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert together == alone * len(texts)
    assert peak < 4 * tasks.SLICE_BYTES


def test_a_large_tree_is_kept_whole_in_small_rows(spark, monkeypatch):
    monkeypatch.setattr(scoring, "HEAD_ENTRIES", 100)
    rows = [(n, " ".join(f"the w{n}-{k}" for k in range(100))) for n in range(60)]
    tree = ReferenceContextTree(rows * 3, 3, 2, 2, 0.02, 1.25)
    bases = plain.compute_unigram_scores(rows * 3, rows)
    expected = [(*base, tree.score(text)) for base, (_, text) in zip(bases, rows)]
    fitted = scoring.fit_tree(make_documents_df(spark, rows * 3))
    assert_same_rows(
        collect_sorted_tuples(
            scoring.score_texts(make_documents_df(spark, rows), fitted)
        ),
        expected,
    )
    assert fitted.bundled.selectExpr("max(length(bundle))").first()[0] < 2**18


def test_words_are_told_apart_by_every_byte_and_its_place(spark):
    # Made up for the test: words with control characters, and words that differ in one place.
    words = [
        "a" * n + end for n in range(26) for end in ("b", "\0", "\x08", "\x0e", "é")
    ]
    words += ["12345678abcdefgh", "abcdefgh12345678", "a" * 999 + "b", "b" + "a" * 999]
    training = [(1, "\x0b".join(words[::2]))]
    rows = [(n, f"\r{word.upper()}\t{word}") for n, word in enumerate(words)]
    fitted = scoring.fit_tree(make_documents_df(spark, training), 0)
    expected = [
        (*base, base[-1]) for base in plain.compute_unigram_scores(training, rows)
    ]
    assert_same_rows(
        collect_sorted_tuples(
            scoring.score_texts(make_documents_df(spark, rows), fitted)
        ),
        expected,
    )

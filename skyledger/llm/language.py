"""Language identification with unigram models that marginalise over all segmentations of a text.

Each language has its own probability distribution over a fixed, public vocabulary of subword
pieces. The forward algorithm computes a text's likelihood over all possible segmentations. Pieces
never span whitespace, so the likelihood factorises over words and a task scores each distinct word
once. Probabilities are trained with expectation maximisation (EM), one Spark job per iteration.
"""

import itertools
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.lattice import (
    LONGEST_WORD,
    PROBABILITY_FLOOR,
    Lattice,
    PieceTrie,
    score_words,
)
from skyledger.llm.rows import temp_column_name, with_fields, with_struct
from skyledger.llm.tasks import (
    per_text,
    release_memory,
    broadcast_model,
    iter_text_slices,
    utf8_bytes,
)
from skyledger.session import checkpoint_to_parquet

UNDETERMINED = "und"

# Limits the broadcast size: a model uses eight bytes per (language, piece) pair.
MAX_LANGUAGES = 256

# Additive smoothing pseudocount, applied to every piece in every language.
PRIOR_COUNT = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """Unigram `probabilities` with one row per language and one column per piece in `trie`."""

    languages: list[str]
    trie: PieceTrie
    probabilities: np.ndarray


def fit_languages(
    labelled_df: DataFrame,
    pieces: list[bytes],
    texts_per_language: int = 2_000,
    n_iter: int = 3,
) -> LanguageModel:
    """Fit piece probabilities on the `text` and `lang` columns, skipping rows with a null `lang`.

    Languages with more than `texts_per_language` distinct texts are downsampled to roughly that
    many by text hash. Texts are deduplicated, and runs of more than 60 bytes without whitespace
    are split into several words. Empty input produces a model with no languages.
    """
    spark = labelled_df.sparkSession
    texts = labelled_df.select(
        F.col("lang").cast("string"), utf8_bytes().alias("text")
    ).dropna()
    distinct_count = F.approx_count_distinct("text")
    text_counts = dict(
        texts.groupBy("lang").agg(distinct_count).take(MAX_LANGUAGES + 1)
    )
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {MAX_LANGUAGES} values.")

    languages = sorted(text_counts)
    trie = PieceTrie(pieces)
    counts = np.zeros((len(languages), len(trie.pieces)))
    if languages:
        fractions = [
            texts_per_language / text_counts[language] for language in languages
        ]
        words_df = checkpoint_to_parquet(
            _sample_word_counts(texts, languages, fractions), "language-words"
        )
        trie_bc = broadcast_model(spark, trie)
        for _ in range(n_iter):
            counts = _expected_counts(words_df, trie_bc, _normalise_counts(counts))
    return LanguageModel(languages, trie, _normalise_counts(counts))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of the full `text`, and its `score` from 0 to 1.

    The score is the posterior over all languages plus a uniform background model, so it is near 0
    for a script that no language uses. Ties are broken by language name. Null texts and texts with
    no letters get `und` with score 0, as do all texts if the model has no languages. The
    likelihood is exact for words of any length.

    Input columns are preserved unless an output column has the same name. Requires no shuffle.
    """
    model_bc = broadcast_model(documents.sparkSession, model)

    def predict(texts: list[bytes]) -> Iterator[tuple[str, float]]:
        for log_posteriors in _log_posteriors(texts, model_bc.value):
            if np.isfinite(log_posteriors).any():
                yield model_bc.value.languages[log_posteriors.argmax()], np.exp(
                    log_posteriors.max()
                )
            else:
                yield UNDETERMINED, 0.0

    return with_fields(documents, per_text(predict, "lang_pred string, score double"))


def keep_languages(
    documents: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Filter to rows whose scores for `languages` sum to at least `min_score`.

    Defaults to all trained languages, so a text that is ambiguous between two of them is kept.
    Texts that are null, have no letters or match no language are dropped. If the model has no
    languages, the default is to keep every text that contains a letter.
    """
    if languages is None and not model.languages:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    model_bc = broadcast_model(documents.sparkSession, model)
    temp_col = temp_column_name()
    mask = np.array(
        [languages is None or lang in languages for lang in model.languages], bool
    )

    def score(texts: list[bytes]) -> Iterator[tuple[float]]:
        return zip(
            np.exp(_log_posteriors(texts, model_bc.value)[:, mask]).sum(axis=1).tolist()
        )

    scored_df = with_struct(documents, temp_col, per_text(score, "score double"))
    return scored_df.where(F.col(temp_col)["score"] >= min_score).drop(temp_col)


def _words(text: bytes) -> list[bytes]:
    return text.decode(errors="replace").lower().encode().split()


def _split_into_word_chunks(text: bytes) -> list[bytes]:
    words = _words(text)
    if max(map(len, words), default=0) <= LONGEST_WORD:
        return words
    return [
        w[i : i + LONGEST_WORD] for w in words for i in range(0, len(w), LONGEST_WORD)
    ]


def _sample_word_counts(
    texts: DataFrame, languages: list[str], fractions: list[float]
) -> DataFrame:
    """Sample the given fraction of each language's distinct texts and count their words."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, batch in _split_by_language(batches):
            for chunk in iter_text_slices(batch["text"]):
                if counts := Counter(
                    itertools.chain.from_iterable(map(_split_into_word_chunks, chunk))
                ):
                    columns = [
                        [language] * len(counts),
                        list(counts),
                        list(counts.values()),
                    ]
                    yield pa.record_batch(columns, ["language", "word", "count"])
        release_memory()

    language_index = F.array_position(F.lit(languages), F.col("lang")) - 1
    hash_fraction = F.pmod(F.xxhash64("text"), F.lit(2**40)) / 2**40
    num_partitions = texts.sparkSession.sparkContext.defaultParallelism
    return (
        texts.select(language_index.alias("language"), "text")
        .where(hash_fraction < F.lit(fractions)[F.col("language")])
        .distinct()
        .repartition(num_partitions)
        .mapInArrow(count_words, "language long, word binary, count long")
        .groupBy("language", "word")
        .agg(F.sum("count").alias("count"))
    )


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for language in pc.unique(batch["language"]).to_pylist():
            yield language, batch.filter(pc.equal(batch["language"], language))


def _expected_counts(
    words_df: DataFrame, trie_bc, probabilities: np.ndarray
) -> np.ndarray:
    """Run one E-step, collecting at most one row per (language, piece) pair."""
    probs_bc = broadcast_model(words_df.sparkSession, probabilities)

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros_like(probs_bc.value)
        for language, batch in _split_by_language(batches):
            lattice = Lattice(batch["word"].to_pylist(), trie_bc.value)
            word_counts = batch["count"].to_numpy()
            counts[language] += lattice.expected_counts(
                probs_bc.value[language], word_counts
            )
        nonzero = np.nonzero(counts)
        yield pa.record_batch(
            [*nonzero, counts[nonzero]], ["language", "piece", "count"]
        )

    totals = (
        words_df.mapInArrow(run_e_step, "language long, piece long, count double")
        .groupBy("language", "piece")
        .sum("count")
        .toArrow()
    )
    languages, pieces, sums = (column.to_numpy() for column in totals.columns)
    counts = np.zeros_like(probabilities)
    counts[languages, pieces] = sums
    return counts


def _normalise_counts(counts: np.ndarray) -> np.ndarray:
    smoothed = counts + PRIOR_COUNT
    return np.maximum(smoothed / smoothed.sum(axis=1, keepdims=True), PROBABILITY_FLOOR)


def _log_posteriors(texts: list[bytes], model: LanguageModel) -> np.ndarray:
    """Return log posteriors of shape (texts, languages), with -inf for texts with no letters."""
    log_probs = _log_likelihoods(texts, model)
    log_probs -= log_probs.max(axis=1, keepdims=True)
    log_posteriors = log_probs[:, :-1] - np.logaddexp.reduce(
        log_probs, axis=1, keepdims=True
    )
    has_letter = [
        any(map(str.isalpha, text.decode(errors="replace"))) for text in texts
    ]
    return np.where(np.array(has_letter)[:, None], log_posteriors, -np.inf)


def _log_likelihoods(texts: list[bytes], model: LanguageModel) -> np.ndarray:
    """Return log likelihoods of shape (texts, languages + 1), with the uniform model last."""
    words = pa.array(
        map(_words, texts), pa.large_list(pa.large_binary()), size=len(texts)
    )
    text_indices = pc.list_parent_indices(words).to_numpy()
    encoded = words.flatten().dictionary_encode()
    vocab_size = len(model.trie.pieces)
    candidates = np.vstack([model.probabilities, np.full(vocab_size, 1 / vocab_size)])
    word_scores = score_words(encoded.dictionary, model.trie, candidates)
    codes = encoded.indices.to_numpy()
    sums = [
        np.bincount(text_indices, scores.take(codes), len(texts))
        for scores in word_scores
    ]
    return np.column_stack(sums).astype(float)

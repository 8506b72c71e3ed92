"""Detect licence notices with a paragraph classifier and confirm them against templates.

A multinomial logistic regression over sparse word n-grams assigns each paragraph a probability for
every licence family and an unknown class. It is trained on synthetic notices embedded in corpus
prose and calibrated on held-out examples. A prediction is confirmed only if the paragraph also
contains most of the word bigrams in one of the predicted family's templates.

Model size depends only on the templates, and scanning requires no shuffle.
"""

import itertools
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import licence_templates as wording
from skyledger.llm.licence_templates import (
    FAMILIES,
    PROPRIETARY,
    LicenceFamily,
    templates,
)
from skyledger.llm.rows import text_key, text_or_empty, with_fields
from skyledger.llm.tasks import per_text, broadcast_model
from skyledger.llm.words import only_words

UNKNOWN = "unknown"

MAX_NGRAM_LENGTH = 3
EXAMPLES_PER_FAMILY = 300

# A line break ends a paragraph unless it falls inside a sentence, as in hard-wrapped text.
_PARAGRAPH_PATTERN = re.compile(rb"[^\n]+(?:(?:(?<=[A-Za-z,])\n|\n(?=[a-z]))[^\n]+)*")

_RESULT_SCHEMA = """
    licence string, probability double, licences array<string>,
    notices array<struct<
        paragraph: int, family: string, probability: double, similarity: double, confirmed: boolean
    >>
"""


class Notice(NamedTuple):
    """A paragraph's predicted licence family and its similarity to the closest template."""

    paragraph: int
    family: str
    probability: float
    similarity: float
    confirmed: bool


class NgramVectorizer:
    """Builds a word n-gram vocabulary from phrases and encodes paragraphs as binary features."""

    def __init__(self, phrases: list[bytes]):
        words = sorted({word for phrase in phrases for word in _words(phrase)})
        self._numbers = {word: word_id for word_id, word in enumerate(words, start=1)}
        self._grams = pd.Index(np.unique(self._keys(phrases)[1]))

    def __len__(self) -> int:
        return len(self._grams)

    def present_in(self, paragraphs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted row and column indices of the sparse paragraph-by-n-gram matrix."""
        rows, keys = self._keys(paragraphs)
        columns = self._grams.get_indexer(keys)
        return np.divmod(
            np.unique((rows * len(self) + columns)[columns >= 0]), len(self)
        )

    def _keys(self, paragraphs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each known-word n-gram's row and key. ID 0 marks unknown words and row ends."""
        word_ids, row_ends = [], []
        for paragraph in paragraphs:
            word_ids.extend(
                map(self._numbers.get, _words(paragraph), itertools.repeat(0))
            )
            word_ids.append(0)
            row_ends.append(len(word_ids))
        word_ids = np.array(word_ids, np.int64)
        starts = [np.flatnonzero(word_ids)]
        keys = [word_ids[word_ids > 0]]
        for length in range(1, MAX_NGRAM_LENGTH):
            next_ids = word_ids[starts[-1] + length]
            starts.append(starts[-1][next_ids > 0])
            keys.append((keys[-1] * (len(self._numbers) + 1) + next_ids)[next_ids > 0])
        return np.searchsorted(
            row_ends, np.concatenate(starts), "right"
        ), np.concatenate(keys)


@dataclass(frozen=True)
class LicenceModel:
    """A calibrated classifier (class 0 is unknown) with each family's templates as bigram sets."""

    classes: list[str]
    features: NgramVectorizer
    weights: np.ndarray
    intercepts: np.ndarray
    templates: dict[str, list[frozenset]]

    def probabilities(self, paragraphs: list[bytes]) -> np.ndarray:
        """Return one row of class probabilities per paragraph."""
        return _softmax(
            _compute_logits(self.features, self.weights, paragraphs) + self.intercepts
        )

    def similarity(self, paragraph: bytes, family: str) -> float:
        """Return the highest fraction of any `family` template's bigrams found in `paragraph`."""
        bigrams = _word_bigrams(paragraph)
        return max(
            len(template & bigrams) / len(template)
            for template in self.templates[family]
        )


def fit_licences(
    documents: DataFrame,
    families: dict[str, LicenceFamily] = FAMILIES,
    max_paragraphs: int = 2_000,
    seed: int = 0,
) -> LicenceModel:
    """Train on synthetic notices for `families` and up to `max_paragraphs` from `documents`.

    Paragraphs are sampled by a hash of `text`. Those that resemble a template are excluded, and
    the rest serve as examples of ordinary prose. Training also works on an empty table.
    """
    bigrams_by_family = {
        name: [_word_bigrams(template.encode()) for template in templates(family)]
        for name, family in families.items()
    }
    all_bigrams = frozenset().union(
        *itertools.chain.from_iterable(bigrams_by_family.values())
    )
    prose = [
        paragraph
        for paragraph in _sample_paragraphs(documents, max_paragraphs)
        if not _resembles_any_template(
            _word_bigrams(paragraph) & all_bigrams, bigrams_by_family
        )
    ]
    examples = list(_generate_examples(families, prose or [b""], random.Random(seed)))
    vectorizer = NgramVectorizer([phrase for _, phrase, _ in examples])
    held_out = examples[::4]
    del examples[::4]

    weights, intercepts = _fit_logistic_regression(
        documents.sparkSession, vectorizer, examples
    )
    labels, _, paragraphs = zip(*held_out)
    logits = _compute_logits(vectorizer, weights, paragraphs) + intercepts
    temperature, offsets = _fit_calibration(logits, np.array(labels))
    weights = weights / temperature
    intercepts = intercepts / temperature + offsets
    return LicenceModel(
        [UNKNOWN, *families], vectorizer, weights, intercepts, bigrams_by_family
    )


def scan_licences(
    documents: DataFrame,
    model: LicenceModel,
    min_probability: float = 0.25,
    min_similarity: float = 0.85,
) -> DataFrame:
    """Classify every paragraph of the full `text` and add licence detection columns.

    `notices` lists every family that reaches `min_probability` in a paragraph, confirmed or not.
    `licences` lists the confirmed families. `licence` and `probability` describe the most likely
    of these, with licence grants taking precedence over proprietary notices. If none is confirmed,
    `licence` is `unknown` and `probability` is that class's minimum across paragraphs, or 1 for a
    null or empty text.

    Input columns are preserved unless an output column has the same name. Empty input produces
    empty output.
    """
    model_bc = broadcast_model(documents.sparkSession, model)

    def scan(texts: list[bytes]) -> Iterator[tuple]:
        docs = [
            _PARAGRAPH_PATTERN.findall(text.replace(b"\r\n", b"\n")) for text in texts
        ]
        batch_probs = model_bc.value.probabilities(
            list(itertools.chain.from_iterable(docs))
        )
        for paragraphs, probs in zip(
            docs, np.split(batch_probs, np.cumsum([*map(len, docs)]))
        ):
            notices = []
            for row, column in np.argwhere(probs[:, 1:] >= min_probability).tolist():
                family = model_bc.value.classes[column + 1]
                prob = probs[row, column + 1]
                similarity = model_bc.value.similarity(paragraphs[row], family)
                notices.append(
                    Notice(row, family, prob, similarity, similarity >= min_similarity)
                )
            yield *_summarise_notices(notices, probs[:, 0].min(initial=1)), notices

    return with_fields(documents, per_text(scan, _RESULT_SCHEMA))


def _summarise_notices(
    notices: list[Notice], unknown_prob: float
) -> tuple[str, float, list[str]]:
    confirmed = [notice for notice in notices if notice.confirmed]
    if not confirmed:
        return UNKNOWN, unknown_prob, []
    best = max(
        confirmed, key=lambda notice: (notice.family != PROPRIETARY, notice.probability)
    )
    return (
        best.family,
        best.probability,
        sorted({notice.family for notice in confirmed}),
    )


def _words(text: bytes) -> list[bytes]:
    return only_words(text).replace(b"licenc", b"licens").split()


def _word_bigrams(text: bytes) -> frozenset:
    return frozenset(itertools.pairwise(_words(text)))


def _resembles_any_template(
    bigrams: frozenset, bigrams_by_family: dict[str, list[frozenset]]
) -> bool:
    candidates = itertools.chain.from_iterable(bigrams_by_family.values())
    return bool(bigrams) and any(
        2 * len(tmpl & bigrams) > len(tmpl) for tmpl in candidates
    )


def _sample_paragraphs(documents: DataFrame, limit: int) -> list[bytes]:
    """Sample one line, truncated to 2,000 bytes, from each of up to `limit` texts."""
    lines = F.split(text_or_empty(), "\n")
    line = F.get(lines, F.pmod(F.hash("text"), F.size(lines))).cast("binary")
    hash_fraction = F.pmod(text_key(), F.lit(2**40)) / 2**40
    sampled_df = documents.where(hash_fraction < limit / max(documents.count(), 1))
    lines_df = sampled_df.select(F.substring(line, 1, 2_000).alias("line")).distinct()
    return [bytes(row.line) for row in lines_df.orderBy(F.xxhash64("line")).take(limit)]


def _generate_examples(
    families: dict[str, LicenceFamily], prose: list[bytes], rng: random.Random
) -> Iterator[tuple[int, bytes, bytes]]:
    """Yield training examples as (class label, phrase, paragraph containing the phrase)."""

    def generate_notice(template: str) -> bytes:
        prefix = [rng.choice(wording.SUBJECTS)]
        if template.startswith("under"):
            prefix.append(rng.choice(wording.VERBS))
        words = template.split()
        if len(words) > 12 and rng.random() < 0.5:
            del words[rng.randrange(8)]
        return " ".join([*prefix, *words, rng.choice(wording.ENDINGS)]).encode()

    def embed_in_prose(label: int, phrase: bytes) -> tuple[int, bytes, bytes]:
        before, after = (
            rng.choice(prose) if rng.random() < 0.3 else b"" for _ in range(2)
        )
        return label, phrase, b" ".join([before, phrase, after])

    for label, family in enumerate(families.values(), start=1):
        for template in rng.choices(templates(family), k=EXAMPLES_PER_FAMILY):
            yield embed_in_prose(label, generate_notice(template))

    other_licences = templates(wording.OTHER_LICENCES)
    for phrase in rng.choices(
        [*wording.HARD_NEGATIVES, *other_licences], k=4 * EXAMPLES_PER_FAMILY
    ):
        yield embed_in_prose(0, generate_notice(phrase))
    for paragraph in [*prose, *[b""] * EXAMPLES_PER_FAMILY]:
        yield 0, b"", paragraph


def _fit_logistic_regression(
    spark: SparkSession,
    vectorizer: NgramVectorizer,
    examples: list[tuple[int, bytes, bytes]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the classifier, returning (classes, features) weights and per-class intercepts."""
    labels, _, paragraphs = zip(*examples)
    rows, columns = vectorizer.present_in(paragraphs)
    feature_ids = np.split(columns, np.searchsorted(rows, range(1, len(labels))))
    vectors = [
        SparseVector(len(vectorizer), ids, np.ones(len(ids))) for ids in feature_ids
    ]
    train_df = spark.createDataFrame(list(zip(labels, vectors)), ["label", "features"])
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=40
    )
    # The training set is small, so more partitions would only add overhead to each iteration.
    model = estimator.fit(train_df.coalesce(1))
    return model.coefficientMatrix.toArray(), model.interceptVector.toArray()


def _fit_calibration(
    logits: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Grid-search the temperature and unknown-class offset that minimise held-out log loss.

    As in Platt scaling, targets are smoothed by one pseudo-example. Otherwise, a perfectly
    classified held-out set would push every probability to 0 or 1.
    """
    one_hot = np.eye(logits.shape[1])
    smoothing = 1 / (np.bincount(labels)[labels, None] + 2)
    targets = (1 - smoothing) * one_hot[labels] + smoothing / len(one_hot)

    def log_loss(candidate: tuple[float, float]) -> float:
        temperature, offset = candidate
        return -(
            targets * np.log(_softmax(logits / temperature + offset * one_hot[0]))
        ).sum()

    grid = itertools.product(np.geomspace(0.25, 4, 17), np.linspace(-3, 3, 13))
    temperature, offset = min(grid, key=log_loss)
    return temperature, offset * one_hot[0]


def _compute_logits(
    vectorizer: NgramVectorizer, weights: np.ndarray, paragraphs: list[bytes]
) -> np.ndarray:
    rows, columns = vectorizer.present_in(paragraphs)
    return np.column_stack(
        [np.bincount(rows, coef[columns], len(paragraphs)) for coef in weights]
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)

"""A word-level probabilistic suffix tree: contexts, divergence tests and probabilities.

The tree is stored as one table per level. Level 0 holds single words. Each higher level holds
recurring n-grams, each of which pairs two entries of the previous level: its context (all but the
last word) and its suffix (all but the first). Entries of one level are the contexts of the next.

Spark groups the entries into `bundles`, and these functions process one group or batch at a time.
Probabilities are passed as float64 values reinterpreted as int64.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd

# Weights are integer multiples of this unit, so scores do not depend on summation order.
FIXED_POINT_UNIT = 2.0**-32
WEIGHT_FIELDS = ["key", "count", "log_count", "gain"]

_XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)
_XXH64_SEED = 42


class Level(NamedTuple):
    """The n-grams of one tree level after the divergence test, as parallel arrays.

    `total` is the context's count and `parent` is the context's own suffix. `backoff` is the weight
    of words not listed under the context. For a listed word, `gain` cancels the backoff and
    replaces the probability inherited from the parent with the word's own. `leads` flags the first
    n-gram of each context.
    """

    context: np.ndarray
    suffix: np.ndarray
    count: np.ndarray
    parent: np.ndarray
    total: np.ndarray
    retained: np.ndarray
    leads: np.ndarray
    backoff: np.ndarray
    gain: np.ndarray

    def where(self, mask: np.ndarray) -> "Level":
        """Return the n-grams for which `mask` is non-zero."""
        indices = np.flatnonzero(mask)
        return self._make(field[indices] for field in self)


def inheriting(counted: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Return each n-gram's context, suffix and count, and its suffix's probability in `shorter`."""
    keys, _, _, probabilities = shorter
    indices = pd.Index(keys).get_indexer(counted[0])
    suffix, context, count = counted.compress(indices >= 0, 1)
    return np.stack([context, suffix, count, probabilities[indices[indices >= 0]]])


def build_next_level(
    ngrams: np.ndarray,
    shorter: np.ndarray,
    min_context_count: int,
    discount: float,
    min_divergence: float,
) -> np.ndarray:
    """Smooth the output of `inheriting` and test each context for divergence.

    `ngrams` must include every n-gram of the contexts it covers. A context is `retained` if the
    Kullback-Leibler divergence of its next-word distribution from its parent's exceeds
    `min_divergence` nats, after a BIC penalty for each listed word.
    """
    keys, parents, totals, _ = shorter.compress(shorter[2] >= min_context_count, 1)
    indices = pd.Index(keys).get_indexer(ngrams[0])
    # Sort so that floating-point sums are deterministic regardless of input order.
    order = np.lexsort([ngrams[1], indices])[np.count_nonzero(indices < 0) :]
    (context, suffix, count, parent_prob), indices = (
        ngrams.take(order, 1),
        indices[order],
    )
    parent_prob = parent_prob.view(np.float64)
    total = totals[indices]

    def sum_by_context(values: np.ndarray) -> np.ndarray:
        return np.bincount(indices, values)[indices]

    probability = (count - discount) / total
    unlisted_count = total - sum_by_context(count)
    unlisted_mass = 1 - sum_by_context(parent_prob)
    penalised_log_ratio = (
        sum_by_context(count * np.log(count / (total * parent_prob)))
        + unlisted_count
        * np.log(np.maximum(unlisted_count, 1) / (total * unlisted_mass))
        - sum_by_context(np.ones_like(count)) * np.log(total) / 2
    )
    backoff = (1 - sum_by_context(probability)) / unlisted_mass
    level = Level(
        *[context, suffix, count, parents[indices], total],
        retained=penalised_log_ratio > min_divergence * total,
        leads=np.diff(indices, prepend=-1) > 0,
        backoff=_quantise_log_weight(backoff),
        gain=_quantise_log_weight(probability / (parent_prob * backoff)),
    )
    return np.stack(level)


def to_keyed_level(entries: np.ndarray, discount: float) -> np.ndarray:
    """Convert a level into the next level's input: key, suffix, count and last-word probability."""
    level = Level(*entries)
    probability = ((level.count - discount) / level.total).view(np.int64)
    return np.stack(
        [
            _ngram_keys(level.context, level.suffix),
            level.suffix,
            level.count,
            probability,
        ]
    )


def retained_parents(entries: np.ndarray) -> np.ndarray:
    """Return the distinct suffixes of a level's retained contexts."""
    level = Level(*entries)
    return pd.unique(level.parent.compress(level.retained & level.leads))[np.newaxis]


def needed(entries: np.ndarray, parents: np.ndarray) -> np.ndarray:
    """Return the n-grams whose context does not diverge but is a parent of a retained context.

    They are marked as retained too, so that the retained contexts form a tree.
    """
    level = Level(*entries)
    level = level.where(
        (level.retained == 0) & pd.Index(level.context).isin(parents[0])
    )
    return np.stack(level._replace(retained=np.ones_like(level.retained)))


def root_weights(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the `weights` of unigrams. `log_count` is a word's contribution at the root."""
    return np.stack(
        [keys, counts, _quantise_log_weight(counts + 1), np.zeros_like(keys)]
    )


def weights(entries: np.ndarray) -> np.ndarray:
    """Return the score per occurrence of each `key`, for retained contexts, in `FIXED_POINT_UNIT`s.

    A key has one `gain` as a listed n-gram and another, its backoff, as a state. Summed over a text
    together with `root_weights`, they give its score under the longest matching states.
    """
    level = Level(*entries)
    retained = level.where(level.retained)
    states = retained.where(retained.leads)
    keys = np.hstack([_ngram_keys(retained.context, retained.suffix), states.context])
    counts = np.hstack([retained.count, states.total])
    return np.stack(
        [keys, counts, np.zeros_like(keys), np.hstack([retained.gain, states.backoff])]
    )


def iter_ngram_keys(
    words: np.ndarray, starts: np.ndarray, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the key of the n-gram ending at each word and a validity mask, for levels 0-`depth`."""
    keys, exists = words, np.ones(len(words), bool)
    yield keys, exists
    for level in range(1, depth + 1):
        keys = _ngram_keys(np.roll(keys, 1), keys)
        exists = adjacent_pair_mask(exists, starts, level)
        yield keys, exists


def adjacent_pair_mask(mask: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Flag the positions where `mask` selects both an n-gram and its predecessor.

    The context of a text's first word is limited to a single end token.
    """
    pair_mask = np.roll(mask, 1) & mask
    if depth > 1:
        pair_mask[starts] = False
    return pair_mask


def pair_ids(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return each n-gram's unhashed ID, which can be used instead of its key within one level."""
    return (contexts << 1) ^ suffixes


def xxhash64(values: np.ndarray) -> np.ndarray:
    """Return the XXH64 hash of each eight-byte value. Distinct values never collide."""
    p1, p2, p3, p4, p5 = _XXH64_PRIMES
    keys = values.view(np.uint64) * p2
    keys = ((keys << 31) | (keys >> 33)) * p1 ^ (_XXH64_SEED + p5 + 8)
    keys = ((keys << 27) | (keys >> 37)) * p1 + p4
    keys = (keys ^ (keys >> 33)) * p2
    keys = (keys ^ (keys >> 29)) * p3
    return (keys ^ (keys >> 32)).view(np.int64)


def _ngram_keys(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the 64-bit key of each n-gram."""
    return xxhash64(pair_ids(contexts, suffixes))


def _quantise_log_weight(factor: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(factor) / FIXED_POINT_UNIT).astype(np.int64)

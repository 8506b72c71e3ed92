"""Vectorised forward-backward algorithm over all subword segmentations of a batch of words."""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Piece probabilities are clipped to the floor and scaled once per byte, so the probability of a
# word of up to LONGEST_WORD bytes, plus its leading space, fits in a double.
LONGEST_WORD = 60
PROBABILITY_FLOOR = 1e-10
_SCALE = 1e5

# Number of bytes an unscaled forward sum can advance after normalisation without underflow.
_WINDOW = 16

# Batch sizes in words and bytes, chosen to keep the arrays in the CPU cache.
MAX_WORDS_PER_LATTICE = 16_384
BYTES_PER_BLOCK = 4_096 * _WINDOW

_WORD_TERMINATOR = ord("\n")


class PieceTrie:
    """Prefix tree of vocabulary pieces. Includes all single bytes, so any word can be segmented."""

    def __init__(self, pieces: list[bytes]):
        byte_pieces = (bytes([byte]) for byte in range(256))
        self.pieces = sorted(
            piece for piece in {*pieces, *byte_pieces} if _is_valid_piece(piece)
        )
        prefixes = {
            piece[: end + 1] for piece in self.pieces for end in range(len(piece))
        }
        nodes = {prefix: node for node, prefix in enumerate([b"", *sorted(prefixes)])}
        self._edges = pd.Index(
            [nodes[path[:-1]] * 256 + path[-1] for path in nodes if path]
        )
        self.piece_at = np.full(len(nodes), -1, np.int32)
        self.piece_at[[nodes[piece] for piece in self.pieces]] = range(len(self.pieces))
        self.lengths = np.array([len(piece) for piece in self.pieces])
        self.scales = _SCALE**self.lengths

    def arcs(
        self, data: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Yield (start offsets, length, piece IDs) for the matches at `starts`, shortest first.

        `data` must end with a newline, a sentinel that appears in no piece.
        """
        nodes, length = np.zeros(len(starts), np.int64), 0
        while len(starts):
            nodes = self._edges.get_indexer(nodes * 256 + data[starts + length]) + 1
            length += 1
            active = np.flatnonzero(nodes)
            starts, nodes = starts[active], nodes[active]
            pieces = self.piece_at[nodes]
            matches = np.flatnonzero(pieces >= 0)
            if len(matches):
                yield starts[matches], length, pieces[matches]


def _is_valid_piece(piece: bytes) -> bool:
    body = piece.removeprefix(b" ")
    return piece == b" " or (body.split() == [body] and len(body) <= LONGEST_WORD)


class Lattice:
    """Segmentation lattice of all piece matches in `words`, with each word prefixed by `lead`.

    Words must contain no newlines and be at most `LONGEST_WORD` bytes long. They are concatenated
    into one buffer, and each step processes the same position in every word.
    """

    def __init__(self, words: list[bytes], trie: PieceTrie, lead: bytes = b" "):
        data = np.frombuffer(lead + (b"\n" + lead).join(words) + b"\n", np.uint8)
        self._size, self._scales = len(data), trie.scales
        self._ends = np.flatnonzero(data == _WORD_TERMINATOR)[: len(words)]
        self._starts = np.append(0, self._ends + 1)[:-1]
        self._arcs = []
        positions = self._starts
        while len(positions):
            self._arcs.extend(trie.arcs(data, positions))
            positions = positions[data[positions + 1] != _WORD_TERMINATOR] + 1

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return the natural log of each word's probability, summed over its segmentations."""
        totals = self._forward(probabilities * self._scales)[self._ends]
        return np.log(totals) - (self._ends - self._starts) * math.log(_SCALE)

    def expected_counts(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting segmentations by their posteriors."""
        weights = probabilities * self._scales
        forward = self._forward(weights)
        # Expected number of paths through each position, propagated backwards along the arcs.
        flow = np.zeros(self._size)
        flow[self._ends] = word_counts
        counts = np.zeros(len(weights))
        for starts, length, pieces in reversed(self._arcs):
            ends = starts + length
            arc_counts = flow[ends] * (
                forward[starts] * weights[pieces] / forward[ends]
            )
            flow[starts] += arc_counts
            np.add.at(counts, pieces, arc_counts)
        return counts

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        forward = np.zeros(self._size)
        forward[self._starts] = 1
        for starts, length, pieces in self._arcs:
            np.add.at(
                forward[length:], starts, forward.take(starts) * weights.take(pieces)
            )
        return forward


def score_words(
    words: pa.Array, trie: PieceTrie, models: np.ndarray, lead: bytes = b" "
) -> np.ndarray:
    """Compute `Lattice.log_likelihoods` for words of any length, with one output row per model."""
    scores = np.empty((len(models), len(words)))
    is_long = pc.binary_length(words).to_numpy() > LONGEST_WORD
    short_indices = np.flatnonzero(~is_long)
    for start in range(0, len(short_indices), MAX_WORDS_PER_LATTICE):
        batch_indices = short_indices[start : start + MAX_WORDS_PER_LATTICE]
        lattice = Lattice(words.take(batch_indices).to_pylist(), trie, lead)
        scores[:, batch_indices] = [lattice.log_likelihoods(model) for model in models]

    long_words = words.filter(is_long).to_pylist()
    if long_words and lead:
        scores[:, is_long] = _score_by_segments(long_words, trie, models)
    elif long_words:
        scores[:, is_long] = np.column_stack(
            [_score_in_windows(w, trie, models) for w in long_words]
        )
    return scores


def _score_by_segments(words: list[bytes], trie: PieceTrie, models: np.ndarray) -> list:
    """Score long words by splitting at boundaries no piece spans, where the likelihood factorises.

    Scripts written without spaces produce few distinct segments, and each is scored only once.
    """
    text = b" " + b" ".join(words) + b"\n"
    data = np.frombuffer(text, np.uint8)
    size = len(text) - 1
    max_ends = np.zeros(size, np.int32)
    for block in _iter_block_indices(size):
        for starts, length, _ in trie.arcs(data, block):
            max_ends[starts] = starts + length
    np.maximum.accumulate(max_ends, out=max_ends)
    offsets = np.append(
        np.int32(0), max_ends[max_ends == np.arange(1, size + 1, dtype=np.int32)]
    )

    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(text)]
    segments = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    scores = score_words(segments.dictionary, trie, models, lead=b"")
    codes = segments.indices.to_numpy()
    word_starts = np.flatnonzero(data[offsets[:-1]] == ord(" "))
    return [
        np.add.reduceat(model_scores[codes], word_starts) for model_scores in scores
    ]


def _score_in_windows(
    segment: bytes, trie: PieceTrie, models: np.ndarray
) -> np.ndarray:
    """Run the forward pass on a long, unsplittable segment, normalising every `_WINDOW` bytes."""
    data = np.frombuffer(segment + b"\n", np.uint8)
    width = _WINDOW + trie.lengths.max()
    forward_states = [[1.0] + [0.0] * width for _ in models]
    scores = np.zeros(len(models))
    for block in _iter_block_indices(len(segment)):
        offsets, pieces = np.hstack(
            [(pos, ids) for pos, _, ids in trie.arcs(data, block)]
        )
        order = np.argsort(offsets, kind="stable")
        starts = offsets[order] % _WINDOW
        pieces = pieces[order]
        starts, ends = starts.tolist(), (starts + trie.lengths[pieces]).tolist()
        sizes = [
            np.bincount((pos - block[0]) // _WINDOW).tolist()
            for pos in (offsets, block)
        ]
        for model_index, forward in enumerate(forward_states):
            arcs = zip(starts, ends, models[model_index, pieces].tolist())
            norms = []
            for num_arcs, step in zip(*sizes):
                for start, end, weight in itertools.islice(arcs, num_arcs):
                    forward[end] += forward[start] * weight
                norms.append(norm := max(forward[step:]))
                forward[:] = [value / norm for value in forward[step:]] + [0.0] * step
            scores[model_index] += np.log(norms).sum()
    return scores


def _iter_block_indices(size: int) -> Iterator[np.ndarray]:
    return (
        np.arange(i, min(i + BYTES_PER_BLOCK, size))
        for i in range(0, size, BYTES_PER_BLOCK)
    )

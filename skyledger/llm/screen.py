"""A Bloom filter over test-item n-grams that rules out most uncontaminated texts in one pass."""

import itertools
import zlib
from collections.abc import Collection, Iterable, Iterator, Sequence

import numpy as np
import xxhash

# Filters are sent between tasks in segments of this size.
SEGMENT_BYTES = 2**20

_NUM_PROBES = 12
_STEP, *_MULTIPLIERS = (
    np.uint64(xxhash.xxh64_intdigest(b"", seed) | 1) for seed in range(_NUM_PROBES + 1)
)


class WindowBloomFilter:
    """A Bloom filter of `size` bytes over sliding windows of words.

    Every text that contains an added window is flagged. False positives rise as the filter fills.
    """

    def __init__(self, size: int):
        self._bits = np.zeros(size, np.uint8)
        self._widths: set[int] = set()

    def add(self, items: Sequence[list[bytes]], widths: Sequence[int]) -> None:
        """Add each item's windows, using its entry in `widths` as the window size in words."""
        self._widths.update(widths)
        for width, hashes, item_indices in _hash_windows(items, set(widths)):
            window_hashes = hashes[np.array(widths)[item_indices] == width]
            for multiplier in _MULTIPLIERS:
                np.bitwise_or.at(self._bits, *self._places(window_hashes * multiplier))

    def segments(self) -> Iterator[dict]:
        """Serialize the filter as segments with a `start` offset, compressed `bits` and `widths`."""
        for start in range(0, len(self._bits), SEGMENT_BYTES):
            bits = zlib.compress(self._bits[start : start + SEGMENT_BYTES], 1)
            yield {"start": start, "bits": bits, "widths": sorted(self._widths)}

    def absorb(self, start: int, bits: bytes, widths: Iterable[int]) -> None:
        """Merge one of another filter's `segments` into this filter."""
        self._widths.update(widths)
        segment_bits = np.frombuffer(zlib.decompress(bits), np.uint8)
        self._bits[start : start + len(segment_bits)] |= segment_bits

    def suspects(self, texts: Sequence[list[bytes]]) -> list[bool]:
        """Return whether each tokenized text may contain an added window."""
        is_candidate = np.zeros(len(texts), bool)
        for _, hashes, text_indices in _hash_windows(texts, self._widths):
            for multiplier in _MULTIPLIERS:
                byte_indices, masks = self._places(hashes * multiplier)
                hits = np.flatnonzero(self._bits[byte_indices] & masks)
                hashes = hashes[hits]
                text_indices = text_indices[hits]
            is_candidate[text_indices] = True
        return is_candidate.tolist()

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map the upper 32 bits of each hash to a byte index and a bit mask."""
        return (hashes >> 35) % len(self._bits), (1 << ((hashes >> 32) & 7)).astype(
            np.uint8
        )


def merge_segments(segments: Iterable[dict]) -> dict:
    """Merge `segments` with bitwise OR. They must cover the same range of equally sized filters."""
    bits, widths = 0, set()
    for segment in segments:
        bits |= np.frombuffer(zlib.decompress(segment["bits"]), np.uint8)
        widths.update(segment["widths"])
    return segment | {"bits": zlib.compress(bits, 1), "widths": sorted(widths)}


def _hash_windows(
    texts: Sequence[list[bytes]], widths: Collection[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each width with the hash and text index of every window of that many words."""
    words = itertools.chain.from_iterable(texts)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)
    text_indices = np.repeat(
        np.arange(len(texts)), np.fromiter(map(len, texts), np.int64)
    )
    window_hashes = np.zeros(len(word_hashes) + 1, np.uint64)
    for width in range(1, max(widths, default=0) + 1):
        window_hashes = window_hashes[:-1] * _STEP + word_hashes[width - 1 :]
        if width in widths:
            valid_starts = np.flatnonzero(
                text_indices[: len(window_hashes)] == text_indices[width - 1 :]
            )
            yield width, window_hashes[valid_starts], text_indices[valid_starts]

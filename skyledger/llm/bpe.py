"""Byte-pair encoding and decoding with a published vocabulary and merge list.

Each word starts as a doubly linked list of byte symbols. A priority queue holds the ranks of the
candidate merges of adjacent symbols; entries invalidated by an earlier merge are skipped when
popped. Decoding concatenates vocabulary strings.

Only normalisation and pre-tokenization are delegated to the `tokenizers` library, because its
Unicode tables define what counts as a letter. Ids are packed as little-endian unsigned 32-bit
integers, the format training loaders read: `numpy.frombuffer(token_ids, "<u4")`. No shuffle is
required.
"""

import itertools
import json
import re
import struct
from collections.abc import Callable
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.llm.rows import with_fields
from skyledger.llm.tasks import per_text, broadcast_model

# Per-worker size limit for each token cache: one for words, one for spans (words with punctuation).
MAX_CACHE_BYTES = 24 * 2**20

_REMOVED = -1


def encode(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `token_ids` and `n_tokens` for each full `text`, without adding special tokens.

    `tokenizer_path` is the JSON file of a byte-level BPE tokenizer. Null or empty text produces no
    tokens. Special token strings in the text are encoded as those tokens, and invalid UTF-8 is read
    as U+FFFD. All rows, including duplicates, keep their other columns; columns with the same name
    as an output are replaced. Empty input produces empty output.
    """
    codec = broadcast_model(documents.sparkSession, Codec(tokenizer_path))

    def encode_batch(texts: list[bytes]) -> pa.RecordBatch:
        return pa.record_batch(_with_token_counts(codec.value.encode_all(texts)))

    return with_fields(
        documents, per_text(encode_batch, "token_ids binary, n_tokens long")
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode `token_ids` into a `decoded` column, treating null as empty and skipping unknown ids.

    A tokenizer with a byte-level decoder restores the bytes. One without a decoder returns its
    vocabulary strings, separated by spaces.
    """
    codec = broadcast_model(encoded.sparkSession, Codec(tokenizer_path))

    def decode_batch(sequences: list[bytes]) -> pa.RecordBatch:
        return pa.record_batch({"decoded": codec.value.decode_all(sequences)})

    ids = F.coalesce("token_ids", F.lit(b""))
    return with_fields(encoded, per_text(decode_batch, "decoded string", ids))


def round_trip(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Apply `encode` and then `decode` in a single pass."""
    codec = broadcast_model(documents.sparkSession, Codec(tokenizer_path))

    def round_trip_batch(texts: list[bytes]) -> pa.RecordBatch:
        encoded = codec.value.encode_all(texts)
        return pa.record_batch(
            _with_token_counts(encoded) | {"decoded": codec.value.decode_all(encoded)}
        )

    return with_fields(
        documents,
        per_text(round_trip_batch, "token_ids binary, n_tokens long, decoded string"),
    )


class Codec:
    """A batch encoder and decoder loaded from a tokenizer file, and about the size of that file."""

    def __init__(self, path: str):
        spec_json = Path(path).read_text("utf-8")
        spec = json.loads(spec_json)
        _validate_tokenizer_spec(spec)
        model = spec["model"]
        tokenizer = Tokenizer.from_str(spec_json)
        vocabulary = model["vocab"]
        alphabet = _byte_alphabet()
        word_suffix = model.get("end_of_word_suffix") or ""

        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._drops_space = (
            len(self._pre_tokenizer.pre_tokenize_str(" \t\n\v\f\r")) == 0
        )
        added_tokens = {
            token["id"]: token["content"].encode() for token in spec["added_tokens"]
        }
        self._added = {
            content: struct.pack("<I", id_) for id_, content in added_tokens.items()
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        alternatives = b"|".join(map(re.escape, longest_first)) or b"(?!)"
        self._added_pattern = re.compile(b"(%s)" % alternatives)

        self._inner_ids = {symbol: vocabulary[symbol] for symbol in alphabet}
        self._final_ids = {
            symbol: vocabulary[symbol + word_suffix] for symbol in alphabet
        }
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merges = [
            (vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs
        ]
        self._ranks = {merge[:2]: rank for rank, merge in enumerate(self._merges)}
        self._span_memo = _TokenCache(pa.binary())
        self._word_memo = _TokenCache(pa.string())

        id_to_bytes = {id_: token.encode() for token, id_ in vocabulary.items()}
        if spec["decoder"]:
            id_to_bytes = {
                id_: bytes(map(alphabet.get, token))
                for token, id_ in vocabulary.items()
            }
        id_to_bytes |= added_tokens
        # All out-of-range ids map to one extra null entry at the end.
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.binary()
        )
        self._separator = b"" if spec["decoder"] else b" "

    def encode_all(self, texts: list[bytes]) -> list[bytes]:
        """Encode UTF-8 texts as packed token ids."""
        spans = pa.array(
            map(self._spans, texts), pa.list_(pa.binary()), size=len(texts)
        )
        return _concat_token_ids(
            spans, self._span_memo.get(spans.values, self._encode_spans)
        ).to_pylist()

    def decode_all(self, sequences: list[bytes]) -> list[str]:
        """Decode sequences of packed token ids into texts."""
        ids = np.minimum(
            np.frombuffer(b"".join(sequences), "<u4"), len(self._spellings) - 1
        )
        tokens = self._spellings.take(ids)
        unknown_indices = pc.indices_nonzero(tokens.is_null()).to_numpy()
        offsets = np.cumsum([0, *map(len, sequences)]) // 4
        offsets -= unknown_indices.searchsorted(offsets)
        token_lists = pa.ListArray.from_arrays(offsets, tokens.drop_null())
        texts = pc.binary_join(token_lists, self._separator).to_pylist()
        return [text.decode(errors="replace") for text in texts]

    def _spans(self, text: bytes) -> list[bytes]:
        """Split text into spans that encode independently: added tokens and the text between."""
        parts = self._added_pattern.split(text)
        if not self._drops_space:
            return parts
        spans = ([part] if part in self._added else part.split() for part in parts)
        return list(itertools.chain.from_iterable(spans))

    def _encode_spans(self, spans: list[bytes]) -> pa.Array:
        words = pa.array(
            map(self._words, spans), pa.list_(pa.string()), size=len(spans)
        )
        bpe_ids = _concat_token_ids(
            words, self._word_memo.get(words.values, self._encode_words)
        )
        return pc.coalesce(pa.array(map(self._added.get, spans), pa.binary()), bpe_ids)

    def _words(self, span: bytes) -> list[str]:
        text = span.decode(errors="replace")
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        return [word for word, _ in self._pre_tokenizer.pre_tokenize_str(text)]

    def _encode_words(self, words: list[str]) -> pa.Array:
        return pa.array(map(self._encode_word, words), pa.binary(), size=len(words))

    def _encode_word(self, word: str) -> bytes:
        ids = self._merge(
            [*map(self._inner_ids.__getitem__, word[:-1]), self._final_ids[word[-1]]]
        )
        return struct.pack(f"<{len(ids)}I", *ids)

    def _merge(self, symbols: list[int]) -> list[int]:
        """Apply merges in O(n log n), lowest rank first, breaking ties from left to right."""
        get_rank, merges = self._ranks.get, self._merges
        ranks = map(get_rank, itertools.pairwise(symbols))
        queue = [(rank, left) for left, rank in enumerate(ranks) if rank is not None]
        heapify(queue)
        # One sentinel serves as both index -1 and the end of the list, avoiding bounds checks.
        symbols.append(_REMOVED)
        next_index = list(range(1, len(symbols) + 1))
        prev_index = list(range(-1, len(symbols) - 1))
        while queue:
            rank, left = heappop(queue)
            first, second, merged = merges[rank]
            right = next_index[left]
            if symbols[left] != first or symbols[right] != second:
                continue
            before = prev_index[left]
            after = next_index[right]
            symbols[left], symbols[right] = merged, _REMOVED
            next_index[left], prev_index[after] = after, left
            if (rank := get_rank((symbols[before], merged))) is not None:
                heappush(queue, (rank, before))
            if (rank := get_rank((merged, symbols[after]))) is not None:
                heappush(queue, (rank, left))
        return [symbol for symbol in symbols if symbol != _REMOVED]


class _TokenCache:
    """Caches packed token ids by key, in two flat arrays totalling at most `MAX_CACHE_BYTES`."""

    def __init__(self, key_type: pa.DataType):
        self._keys = pa.array([], key_type)
        self._ids = pa.array([], pa.binary())

    def get(self, keys: pa.Array, compute: Callable[[list], pa.Array]) -> pa.Array:
        """Return the token ids for `keys`, calling `compute` on the distinct cache misses."""
        requested = keys.dictionary_encode()
        hits = pc.index_in(self._keys, requested.dictionary)
        positions = np.full(len(requested.dictionary), -1)
        positions[hits.drop_null().to_numpy()] = pc.indices_nonzero(hits.is_valid())
        misses = np.flatnonzero(positions < 0)
        positions[misses] = len(self._keys) + np.arange(len(misses))

        new_keys = requested.dictionary.take(misses)
        all_ids = pa.concat_arrays([self._ids, compute(new_keys.to_pylist())])
        all_keys = pa.concat_arrays([self._keys, new_keys])
        # Evict the newest entries first, since frequent words tend to be cached early.
        num_retained = len(all_keys)
        while (
            all_keys[:num_retained].nbytes + all_ids[:num_retained].nbytes
            > MAX_CACHE_BYTES
        ):
            num_retained = num_retained * 3 // 4
        self._keys, self._ids = all_keys[:num_retained], all_ids[:num_retained]
        return all_ids.take(positions).take(requested.indices)


def _concat_token_ids(lists: pa.ListArray, ids: pa.Array) -> pa.Array:
    """Concatenate the packed `ids` of the elements of each list."""
    return pc.binary_join(pa.ListArray.from_arrays(lists.offsets, ids), b"")


def _with_token_counts(encoded: list[bytes]) -> dict[str, list]:
    return {"token_ids": encoded, "n_tokens": [len(ids) // 4 for ids in encoded]}


def _byte_alphabet() -> dict[str, int]:
    """Map each character of the byte-level alphabet to its byte.

    Visible bytes use their own code point; the rest get consecutive code points from U+0100.
    """
    visible = [byte for byte in range(0x21, 0x100) if chr(byte).isprintable()]
    invisible = sorted(set(range(0x100)) - set(visible))
    remapped = {chr(code): byte for code, byte in enumerate(invisible, start=0x100)}
    return {chr(byte): byte for byte in visible} | remapped


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    step_types = [
        step.get("type") for step in pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    ]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    unsupported_flags = ["single_word", "lstrip", "rstrip"] + ["normalized"] * bool(
        spec["normalizer"]
    )
    if (
        model.get("type") != "BPE"
        or "ByteLevel" not in step_types
        or any(model.get(option) for option in unsupported_options)
        or (spec["decoder"] and spec["decoder"]["type"] != "ByteLevel")
        or any(
            token[flag] for token in spec["added_tokens"] for flag in unsupported_flags
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")

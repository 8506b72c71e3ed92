"""Reference implementations of the operators, written for simplicity rather than speed."""

import base64
import hashlib
import math
import re
import struct
import zlib
from collections import Counter, defaultdict

import xxhash
from tokenizers import Tokenizer

from tests.llm.corpus import ascii_lower, nulls_last, tokenize_on_whitespace


def assign_fold(doc_id: int | None, num_folds: int) -> int | None:
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % num_folds


def simhash(text: str | None, shingle_size: int = 3) -> int:
    words = tokenize_on_whitespace(text)
    starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[n : n + shingle_size]).encode(), 42)
        for n in starts
    ]
    bit_columns = zip(*[f"{value:064b}" for value in hashes])
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def cluster_fingerprints(fingerprints: list[int], max_distance: int) -> list[set[int]]:
    unvisited, components = set(fingerprints), []
    while unvisited:
        component = [unvisited.pop()]
        for current in component:
            neighbours = {
                other
                for other in unvisited
                if ((current ^ other) % 2**64).bit_count() <= max_distance
            }
            component.extend(neighbours)
            unvisited -= neighbours
        components.append(set(component))
    return components


def near_duplicates(
    rows: list[tuple], shingle_size: int = 3, max_distance: int = 3
) -> list[tuple]:
    ids_by_fingerprint = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_fingerprint[simhash(text, shingle_size)].append(doc_id)
    result = []
    for component in cluster_fingerprints(list(ids_by_fingerprint), max_distance):
        component_id = min(
            (
                doc_id
                for fingerprint in component
                for doc_id in ids_by_fingerprint[fingerprint]
            ),
            key=nulls_last,
        )
        result += [
            (doc_id, f"{fingerprint:016x}", component_id)
            for fingerprint in component
            for doc_id in ids_by_fingerprint[fingerprint]
        ]
    return result


def find_benchmark_overlap(
    rows: list[tuple], items: list[tuple], ngram_size: int, coverage: float
) -> list[tuple]:
    """Return each document's ID, word count, matched word positions and matched item IDs."""

    def extract_words(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := extract_words(text):
            width = min(ngram_size, math.ceil(coverage * len(words)))
            for start in range(len(words) - width + 1):
                item_ids_by_ngram[words[start : start + width]].add(item_id)
    widths = set(map(len, item_ids_by_ngram))
    result = []
    for doc_id, text, *_ in rows:
        words = extract_words(text)
        matched_positions = set()
        matched_ids = set()
        for width in widths:
            for start in range(len(words) - width + 1):
                if (ngram := words[start : start + width]) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + width))
                    matched_ids |= item_ids_by_ngram[ngram]
        result.append(
            (
                doc_id,
                len(words),
                sorted(matched_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return result


def round_trip_with_tokenizer(path: str, rows: list[tuple]) -> list[tuple]:
    """Return each document's ID, packed token IDs, token count and decoded text."""
    tokenizer = Tokenizer.from_file(path)
    encodings = tokenizer.encode_batch(
        [row[1] or "" for row in rows], add_special_tokens=False
    )
    return [
        (
            row[0],
            struct.pack(f"<{len(encoding.ids)}I", *encoding.ids),
            len(encoding.ids),
            tokenizer.decode(encoding.ids, skip_special_tokens=False),
        )
        for row, encoding in zip(rows, encodings)
    ]


def tokens(text: str | None) -> list[str]:
    return [*tokenize_on_whitespace(text), ""]


def compute_unigram_scores(
    training_rows: list[tuple], rows: list[tuple]
) -> list[tuple]:
    """Return each document's ID, total and known token counts, and add-one log10 probability."""
    counts = Counter(token for row in training_rows for token in tokens(row[1]))
    smoothed_total = counts.total() + len(counts) + 1
    counts_per_doc = [
        (row[0], [counts[token] for token in tokens(row[1])]) for row in rows
    ]
    return [
        (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            math.fsum(math.log10((n + 1) / smoothed_total) for n in token_counts),
        )
        for doc_id, token_counts in counts_per_doc
    ]


def build_archive_records(pages: list[tuple]) -> list[tuple]:
    """Return each page's ID, payload size, payload digest, record type and referenced page ID."""
    ids_by_payload = defaultdict(list)
    for page_id, _, html in pages:
        ids_by_payload[(html or "").encode()].append(page_id)
    result = []
    for payload, page_ids in ids_by_payload.items():
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        canonical_id = max(
            page_ids, key=lambda page_id: (page_id is not None, page_id or 0)
        )
        for page_id in page_ids:
            type_and_reference = (
                ("response", None)
                if page_id == canonical_id
                else ("revisit", canonical_id)
            )
            result.append((page_id, len(payload), digest, *type_and_reference))
    return result


def listed(url: str | None, rules) -> tuple:
    """Return the URL's host and path, the longest matching rule and that rule's verdict."""
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = ascii_lower(host), slash + path
    matches = [
        (rule.host + rule.path, rule.verdict)
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        *max(matches, key=lambda match: len(match[0]), default=(None, None)),
    )

"""Shuffle small integer entries in packed bundles, since per-row overhead would exceed their size.

Within a task, entries are a 2D array with one row per field. In a DataFrame, each row holds a
`bundle` of `size` entries whose keys share a `bucket`. Keys are hashes, so buckets are balanced.
The key is the first field unless keys are passed separately.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.tasks import release_memory

SCHEMA = "bucket int, size int, bundle binary"

# The JVM copies each bundle several times, so large bundles inflate heap usage.
MAX_INTEGERS_PER_BUNDLE = 30_000


def coalesce_parts(
    parts: Iterable[np.ndarray], min_entries: int
) -> Iterator[np.ndarray]:
    """Concatenate consecutive `parts` into chunks of at least `min_entries`, plus any remainder."""

    def flush() -> np.ndarray:
        entries = np.hstack(buffer)
        buffer.clear()
        return entries

    buffer, num_buffered = [], 0
    for part in parts:
        buffer.append(part)
        if (num_buffered := num_buffered + part.shape[1]) >= min_entries:
            num_buffered = 0
            yield flush()
    if num_buffered:
        yield flush()
    release_memory()


def sum_by_key(
    entries: np.ndarray, keys: np.ndarray, num_sum_fields: int
) -> np.ndarray:
    """Return one entry per key, summing the last `num_sum_fields` fields.

    The other fields must be determined by the key.
    """
    order, starts = _group_keys(keys)
    first_indices = order[starts]
    sums = np.empty((len(entries), len(starts)), np.int64)
    for field in range(len(entries) - num_sum_fields):
        sums[field] = entries[field][first_indices]
    for field in range(-num_sum_fields, 0):
        np.add.reduceat(entries[field][order], starts, out=sums[field])
    return sums


def assign_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Return each key's bucket. Buckets are key ranges, so sorted keys are already in bucket order."""
    return ((keys >> 32) + 2**31) * num_buckets >> 32


def pack_entries(
    entries: np.ndarray, keys: np.ndarray, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Bucket `entries` by `keys` and yield record batches of packed bundles."""
    bucket_ids = assign_buckets(keys, num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    chunk_size = MAX_INTEGERS_PER_BUNDLE // len(entries)
    for offset in range(0, len(order), chunk_size):
        indices = order[offset : offset + chunk_size]
        starts = _run_starts(bucket_ids[indices])
        yield to_record_batch(
            bucket_ids[indices[starts]], np.hsplit(entries.take(indices, 1), starts[1:])
        )


def to_record_batch(
    bucket_ids: Sequence[int], parts: Sequence[np.ndarray]
) -> pa.RecordBatch:
    """Build a record batch with one row for each bucket id and its entries in `parts`."""
    columns = {
        "bucket": np.array(bucket_ids, np.int32),
        "size": np.array([part.shape[1] for part in parts], np.int32),
        "bundle": pa.array([part.tobytes() for part in parts], pa.binary()),
    }
    return pa.record_batch(columns)


def unpack_entries(rows: pa.RecordBatch | pa.Table) -> Iterator[np.ndarray]:
    """Yield the entries of each row as an array."""
    for bundle, size in zip(rows["bundle"], rows["size"].to_numpy()):
        yield np.frombuffer(bundle.as_buffer(), np.int64).reshape(-1, size)


def unpacked(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Return the entries of all rows as a single array. Requires at least one row."""
    return np.concatenate(list(unpack_entries(rows)), 1)


def count(rows: DataFrame) -> int:
    """Return the total number of entries across all bundles."""
    return rows.agg(F.sum("size")).first()[0] or 0


def map_batches(
    rows: DataFrame,
    map_fn: Callable[[pa.RecordBatch], np.ndarray],
    num_buckets: int,
    buffer_size: int,
) -> DataFrame:
    """Map each batch of `rows` to entries, buffering `buffer_size` entries before bundling them."""

    def map_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in coalesce_parts(map(map_fn, batches), buffer_size):
            yield from pack_entries(entries, entries[0], num_buckets)

    return rows.mapInArrow(map_and_pack, SCHEMA)


def reduce_buckets(
    rows: DataFrame, reduce_fn: Callable[[np.ndarray], np.ndarray], num_buckets: int
) -> DataFrame:
    """Apply `reduce_fn` to the entries of each bucket and bundle the results."""

    def reduce_bucket(bucket: pa.Table) -> pa.Table:
        return _to_arrow_table(reduce_fn(unpacked(bucket)), num_buckets)

    return rows.groupBy("bucket").applyInArrow(reduce_bucket, SCHEMA)


def join_buckets(
    rows: DataFrame,
    other_rows: DataFrame,
    join_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    num_buckets: int,
) -> DataFrame:
    """Apply `join_fn` to each bucket present in both DataFrames and bundle the results."""

    def join_bucket(left: pa.Table, right: pa.Table) -> pa.Table:
        if not (len(left) and len(right)):
            return pa.table(to_record_batch([], []))
        return _to_arrow_table(join_fn(unpacked(left), unpacked(right)), num_buckets)

    cogrouped = rows.groupBy("bucket").cogroup(other_rows.groupBy("bucket"))
    return cogrouped.applyInArrow(join_bucket, SCHEMA)


def _to_arrow_table(entries: np.ndarray, num_buckets: int) -> pa.Table:
    return pa.Table.from_batches(
        pack_entries(entries, entries[0], num_buckets), to_record_batch([], []).schema
    )


def _group_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort `keys` and each distinct key's start offset in that order."""
    # Sorting keys with their indices in the low bits is faster than `argsort`, and leaves few keys
    # out of order.
    index_mask = 2 ** len(keys).bit_length() - 1
    approx_order = np.sort(keys & ~index_mask | np.arange(len(keys))) & index_mask
    keys = keys[approx_order]
    exact_order = np.argsort(keys, kind="stable")
    return approx_order[exact_order], _run_starts(keys[exact_order])


def _run_starts(values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)

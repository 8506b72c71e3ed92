"""Helpers for running Python functions over texts in Spark tasks, in size-bounded slices."""

import itertools
import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import skyledger.llm
from skyledger.llm.rows import text_or_empty

# Approximate amount of text a task processes at once. A longer text is still processed whole.
SLICE_BYTES = 4 * 2**20

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(skyledger.llm)


class _PickledWithCode:
    """Wrapper that serialises a value with its class definitions and unpickles as that value."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a `model` of bounded size. Each worker loads it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_PickledWithCode(model))


def utf8_bytes(col_name: str = "text") -> Column:
    """Cast a text column to binary, treating null as empty."""
    return text_or_empty(col_name).cast("binary")


def iter_text_slices(texts: pa.Array) -> Iterator[list[bytes]]:
    """Split a batch of binary texts into consecutive lists of about `SLICE_BYTES` each."""
    return (texts[row_slice].to_pylist() for row_slice in _parts(texts))


def per_text(
    func: Callable[..., Iterable[tuple] | pa.RecordBatch],
    schema_ddl: str,
    *columns: Column
) -> Column:
    """Apply `func` as an Arrow UDF and return a struct column with the fields in `schema_ddl`.

    `func` receives one list per input column and returns one row per text. The first column must be
    binary and non-null. By default the only input is the `text` column as bytes.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for arrays in (batch.flatten() for batch in batches):
            for row_slice in _parts(arrays[0]):
                rows = func(*[array[row_slice].to_pylist() for array in arrays])
                if isinstance(rows, pa.RecordBatch):
                    yield rows.to_struct_array().cast(arrow_type)
                else:
                    yield pa.array(list(rows), arrow_type)
        release_memory()

    return process_batches(F.struct(*(columns or [utf8_bytes()])))


def release_memory() -> None:
    """Release unused Arrow memory at the end of a task, since other jobs reuse the worker."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _parts(texts: pa.Array) -> Iterator[slice]:
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((sizes.cumsum() - sizes) // SLICE_BYTES, prepend=-1)
    ).tolist()
    return itertools.starmap(slice, itertools.pairwise([*starts, len(texts)]))

"""Connected components by iterative graph contraction."""

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.session import checkpoint

# Number of Arrow batches a task holds in memory at once: two million edges by default.
BATCHES_PER_CHUNK = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `component`, given `edges` with integer endpoints `a` and `b`.

    In each iteration, every task merges the nodes connected within its partition, and edges that
    still span different components move on to the next iteration. Each component is labelled with
    a random member, which shrinks even a long chain by a constant factor per iteration. Nodes with
    only self-loops are omitted.
    """
    mappings = []
    edges = _normalise_edges(edges)
    while not edges.isEmpty():
        mapping = checkpoint(_merge_local_components(edges, seed=len(mappings)))
        mappings.append(mapping)
        edges = _normalise_edges(relabel(relabel(edges, "a", mapping), "b", mapping))
    if not mappings:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))

    # Later mappings are smaller, so compose them in reverse order.
    labels = mappings.pop()
    while mappings:
        labels = checkpoint(relabel(mappings.pop(), "component", labels))
    return labels


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component. Unlabelled nodes are left unchanged."""
    lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    joined = df.join(lookup, column, "left").withColumn(
        column, F.coalesce("_label", column)
    )
    return joined.select(*df.columns)


def _normalise_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return checkpoint(ordered.where(F.col("a") != F.col("b")).distinct())


def _merge_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash member of all the local components that contain it."""
    hashes = {f"lot_{endpoint}": F.xxhash64(endpoint, F.lit(seed)) for endpoint in "ab"}
    # Nodes with close IDs tend to be connected, so range partitioning keeps most of a component in
    # one task. The second key splits a high-degree node's edges across partitions.
    local_labels = (
        edges.repartitionByRange("a", "b")
        .withColumns(hashes)
        .mapInArrow(_make_local_components_fn(), "node long, component long, lot long")
    )
    return local_labels.groupBy("node").agg(
        F.min_by("component", "lot").alias("component")
    )


def _make_local_components_fn() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Build the `mapInArrow` function, nested so that workers don't need this package installed."""

    def find_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(itertools.islice(batches, BATCHES_PER_CHUNK)):
            edges = pa.Table.from_batches(chunk)
            endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
            hashes = np.concatenate(
                [edges["lot_a"].to_numpy(), edges["lot_b"].to_numpy()]
            )
            # Hashing a single long is collision-free, so each unique hash identifies one node.
            hashes, first_index, inverse = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            a, b = np.split(inverse, 2)
            root = np.arange(len(hashes))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root[root] != root).any():
                    root = root[root]
            nodes = endpoints[first_index]
            yield pa.record_batch(
                {"node": nodes, "component": nodes[root], "lot": hashes[root]}
            )

    return find_components

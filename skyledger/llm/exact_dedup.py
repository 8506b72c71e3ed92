"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame operations.

Each input partition is sorted into one run of distinct digests. Each round merges the runs whose
ids differ only in their last base-`fan_in` digit, forming a binomial tree for base 2 and a multiway
tree for higher bases. Every run is partitioned across tasks by digest, so the last round has the
same parallelism as the first and no task holds an entire run.

Texts are read once and never shuffled, and a run holds one entry per distinct text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import with_pushdown_barrier
from skyledger.llm.rows import (
    apply_dedup_decisions,
    dedup_sort_key,
    text_key,
    text_or_empty,
)
from skyledger.operators.skew import lookup_join
from skyledger.session import checkpoint_to_parquet

# Matches runs of ASCII whitespace except a single space, which is already normalised.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"

# To guard against digest collisions, the length and an independent checksum must also match.
_DEDUP_KEYS = ["digest", "length", "checksum"]


def find_exact_duplicates(documents: DataFrame, fan_in: int = 8) -> DataFrame:
    """Group texts that are identical after collapsing each run of ASCII whitespace to one space.

    Returns one row per input row: `doc_id`, `keep_id` (the group's smallest id), `group_size`,
    `kept` and `text_sha256`, the digest of the normalised text.

    Null text is treated as empty, and null ids sort last. Exactly one row per group is kept, even
    if the smallest id is duplicated. Other columns are ignored. Empty input produces empty output.
    """
    return _mark_duplicates(documents, fan_in).drop("text_key")


def drop_exact_duplicates(documents: DataFrame, fan_in: int = 8) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, with all columns unchanged."""
    return apply_dedup_decisions(documents, _mark_duplicates(documents, fan_in))


def _mark_duplicates(documents: DataFrame, fan_in: int) -> DataFrame:
    if fan_in < 2:
        raise ValueError("A merge needs at least two runs.")
    digests = checkpoint_to_parquet(_compute_digests(documents), "digests")
    duplicate_groups = checkpoint_to_parquet(
        _tree_merge(digests, fan_in).where(F.col("copies") > 1), "copies"
    )
    return lookup_join(digests, duplicate_groups, _DEDUP_KEYS, ["row"], "left").select(
        "doc_id",
        F.coalesce("first.doc_id", "doc_id").alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        (F.coalesce("first.row", "row") == F.col("row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "text_key",
    )


def _compute_digests(documents: DataFrame) -> DataFrame:
    """Compute each row's digest and run id. Row and run ids are stable only once materialised."""
    normalised = F.regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE_PATTERN, " ")
    texts = documents.select(
        "doc_id", with_pushdown_barrier(normalised=normalised, text_key=text_key())
    )
    return texts.select(
        "doc_id",
        "text_key",
        _digest(F.col("normalised")).alias("digest"),
        F.octet_length("normalised").alias("length"),
        F.xxhash64("normalised").alias("checksum"),
        F.monotonically_increasing_id().alias("row"),
        F.spark_partition_id().alias("run"),
    )


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _tree_merge(digests: DataFrame, fan_in: int) -> DataFrame:
    """Merge all runs and return each distinct text's `first` row and number of `copies`."""
    max_run_id = digests.agg(F.max("run")).first()[0] or 0
    runs = digests.select(
        "run",
        *_DEDUP_KEYS,
        dedup_sort_key("row").alias("first"),
        F.lit(1).cast("long").alias("copies")
    )
    while True:
        runs = _merge_round(runs, fan_in)
        max_run_id = max_run_id // fan_in
        if max_run_id == 0:
            return runs.drop("run")


def _merge_round(runs: DataFrame, fan_in: int) -> DataFrame:
    """Merge each group of `fan_in` sorted runs into its parent run.

    `min` over a struct uses sort-based aggregation, so on both sides of the exchange Spark
    processes entries in digest order and holds only one text's entries at a time.
    """
    return (
        runs.withColumn("run", F.floor(F.col("run") / fan_in))
        .groupBy("run", *_DEDUP_KEYS)
        .agg(F.min("first").alias("first"), F.sum("copies").alias("copies"))
    )

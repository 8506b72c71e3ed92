"""Hot key detection and skew-resistant joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

# A key with more rows than this is a hot key: too large for a single task.
ROWS_PER_TASK = 1_000_000
# Any key outside the 1,000 largest holds under 0.1% of the rows and needs no salting.
MAX_HOT_KEYS = 1_000
MAX_SALT_BUCKETS = 100_000
# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLE_ROWS_PER_TASK = 1_000

BROADCAST_BYTES = 32 * 2**20
# Bloom filter size in 64-bit words. The filter stays selective up to about 20 million keys.
SCREEN_WORDS = 2**21

_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampType)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of `rows` is at most `BROADCAST_BYTES`.

    This triggers a Spark action, so `rows` should come from files or a checkpoint.
    """
    var_width_cols = [
        field.name
        for field in rows.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    contents = F.concat_ws("", *[F.col(name).cast("string") for name in var_width_cols])
    total_bytes = rows.agg(
        F.sum(F.octet_length(contents) + 8 * (len(rows.columns) + 1))
    ).first()[0]
    return (total_bytes or 0) <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if `rows` is small enough. Larger inputs fall back to a shuffle join.

    Adaptive query execution makes the same choice, but only after also shuffling the large side.
    """
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def bloom_prefilter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep rows that may match `keys` on its columns. Callers must remove the false positives.

    Matching is null-safe. The keys are broadcast as a Bloom filter of bounded size, so `rows` is
    never shuffled. The false positive rate grows with the number of keys.
    """
    dtypes = dict(rows.dtypes)
    digest = F.xxhash64(*[F.col(key).cast(dtypes[key]) for key in keys.columns])
    word_index = F.pmod(F.shiftright("_digest", 18), F.lit(SCREEN_WORDS))
    mask = F.expr(
        " | ".join(f"shiftleft(1L, int((_digest >> {n}) & 63))" for n in (0, 6, 12))
    )
    digests = keys.select(digest.alias("_digest"))
    bloom_filter = digests.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return (
        rows.withColumn("_digest", digest)
        .join(F.broadcast(bloom_filter), word_index == F.col("_word"))
        .where(F.col("_bits").bitwiseAND(mask) == mask)
        .drop("_digest", "_word", "_bits")
    )


def salt_buckets_per_key(
    rows: DataFrame, keys: Sequence[str], rows_per_part: int | None = None
) -> Column:
    """Return an expression for the number of salt buckets per key, which is 1 unless it is hot.

    Keys are counted eagerly. The bucket count affects only partitioning, never query results.
    """
    key_hash = F.xxhash64(
        *[F.col(name).cast(rows.schema[name].dataType) for name in keys]
    )
    required_buckets = F.ceil(F.count("*") / (rows_per_part or ROWS_PER_TASK))
    hot_keys = dict(
        rows.groupBy(key_hash)
        .agg(F.least(required_buckets, F.lit(MAX_SALT_BUCKETS)).alias("parts"))
        .where(F.col("parts") > 1)
        .orderBy(F.desc("parts"))
        .take(MAX_HOT_KEYS)
    )
    if not hot_keys:
        return F.lit(1)
    bucket_counts = F.map_from_arrays(
        F.lit(list(hot_keys)).cast("array<long>"), F.lit(list(hot_keys.values()))
    )
    return F.when(key_hash.isin(*hot_keys), bucket_counts[key_hash]).otherwise(1)


def is_hot_key(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate that is true for keys with too many rows for a single task."""
    return salt_buckets_per_key(rows, keys) > 1


def is_hot_key_sampled(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Estimate `is_hot_key` from a sample, for high-cardinality keys that are nearly unique."""
    sample_threshold = min(_SAMPLE_ROWS_PER_TASK, ROWS_PER_TASK)
    sample = rows.select(*keys).sample(sample_threshold / ROWS_PER_TASK, seed=0)
    return salt_buckets_per_key(sample, keys, sample_threshold) > 1


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    rows_per_salt: int | None = None,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join, salting each hot key in `facts` into buckets of `rows_per_salt` rows.

    `salt_cols` names columns that vary within a key. The salt also includes the partition ID to
    distribute exact duplicates. Only the `lookup` rows for hot keys are replicated.
    """
    num_buckets = salt_buckets_per_key(facts, keys, rows_per_salt)
    salted_facts = facts.withColumn(
        "_salt", F.pmod(F.hash(*salt_cols, F.spark_partition_id()), num_buckets)
    )
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join skewed `facts` to a materialised `lookup`: broadcast if it fits, else `salted_join`."""
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(keys), how)
    return salted_join(facts, lookup, keys, salt_cols, how=how)

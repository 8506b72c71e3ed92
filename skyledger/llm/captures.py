"""Assemble web archive (WARC) records into one nested row per capture.

Crawlers differ in the direction of their `WARC-Concurrent-To` references, and may write the records
of one capture to different files. Links are therefore treated as undirected and joined across all
files. Those joins carry only identifiers; each response is shuffled once, when grouped by capture.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.skew import salt_buckets_per_key
from skyledger.session import checkpoint_to_parquet

# Approximate limit on the number of request and metadata records nested in one row.
NESTED_RECORDS = 10_000

_RESPONSE, _REQUEST, _METADATA = range(3)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group `records` into rows of `capture_id`, `response`, `requests`, `metadata` and `copies`.

    `records` must have `record_id`, `type` and `concurrent_to`. All its columns are nested, so drop
    the payloads first unless they are needed. `response` is the response or revisit record. A
    request is assigned to its linked response, and metadata to its linked response or else to its
    request's capture; ties are broken by smallest id. An unlinked request or metadata record forms
    a capture with a null response. Records of other types or with a null id are dropped.

    Records are deduplicated by id, and `copies` counts the occurrences of the response. A capture
    exceeding `NESTED_RECORDS` is split across additional rows with a null response. Order within
    the arrays is unspecified. Empty input produces empty output.
    """
    ranked = records.select(
        "record_id",
        "concurrent_to",
        _record_type_rank().alias("rank"),
        F.struct("*").alias("record"),
    )
    ranked = checkpoint_to_parquet(
        ranked.dropna(subset=["record_id", "rank"]), "records"
    )
    capture_ids = checkpoint_to_parquet(_owners(ranked), "record-owners")

    rank, record = F.col("rank"), F.col("record")
    responses = ranked.where(rank == _RESPONSE).withColumn(
        "capture_id", F.col("record_id")
    )
    non_responses = (
        ranked.where(rank != _RESPONSE)
        .dropDuplicates(["record_id"])
        .join(capture_ids, "record_id", "left")
        .withColumn("capture_id", F.coalesce("capture_id", "record_id"))
    )
    num_salt_buckets = salt_buckets_per_key(capture_ids, ["capture_id"], NESTED_RECORDS)
    salt = F.when(
        rank != _RESPONSE, F.pmod(F.xxhash64("record_id"), num_salt_buckets)
    ).otherwise(0)
    return (
        responses.unionByName(non_responses)
        .groupBy("capture_id", salt.alias("part"))
        .agg(
            F.first(F.when(rank == _RESPONSE, record), ignorenulls=True).alias(
                "response"
            ),
            F.collect_list(F.when(rank == _REQUEST, record)).alias("requests"),
            F.collect_list(F.when(rank == _METADATA, record)).alias("metadata"),
            F.count_if(rank == _RESPONSE).alias("copies"),
        )
        .drop("part")
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add `original`, the capture that holds a revisit's payload, if it is present in `captures`."""
    captures = checkpoint_to_parquet(captures.drop("original"), "captures")
    response_type = F.col("response.type")
    originals = captures.where(response_type == "response").select(
        F.struct("*").alias("original")
    )
    # Both sides are plain scans, so AQE can split partitions skewed by an often revisited original.
    revisits = captures.where(response_type == "revisit").join(
        originals, F.col("response.refers_to") == F.col("original.capture_id"), "left"
    )
    non_revisits = captures.where(~response_type.eqNullSafe("revisit"))
    return revisits.unionByName(non_revisits, allowMissingColumns=True)


def _record_type_rank() -> Column:
    record_type = F.col("type")
    return (
        F.when(record_type.isin("response", "revisit"), _RESPONSE)
        .when(record_type == "request", _REQUEST)
        .when(record_type == "metadata", _METADATA)
    )


def _owners(ranked: DataFrame) -> DataFrame:
    """Map each `record_id` linked to a higher-priority (lower `rank`) record to its `capture_id`."""
    node = F.struct("rank", "record_id")
    links = ranked.select(
        node.alias("one"), F.explode("concurrent_to").alias("record_id")
    )
    targets = checkpoint_to_parquet(
        ranked.groupBy("record_id").agg(F.min("rank").alias("rank")), "record-ids"
    )
    parents = (
        links.join(targets, "record_id")
        .where(F.col("one.rank") != F.col("rank"))
        .groupBy(F.greatest("one", node)["record_id"].alias("record_id"))
        .agg(F.min(F.least("one", node))["record_id"].alias("parent"))
    )
    parents = checkpoint_to_parquet(parents, "record-parents")
    return parents.join(parents.toDF("parent", "grandparent"), "parent", "left").select(
        "record_id", F.coalesce("grandparent", "parent").alias("capture_id")
    )

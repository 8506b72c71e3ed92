"""Column and row handling that the text operators share. All of it runs inside the JVM."""

import string
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.skew import fits_broadcast
from skyledger.session import checkpoint_to_parquet


def text_or_empty(name: str = "text") -> Column:
    """The column as a string, with the empty string for null."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """`text` with A to Z in lower case and every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def temp_column_name() -> str:
    """A name for a working column that clashes with none of the caller's."""
    return f"_{uuid.uuid4().hex}"


def with_struct(rows: DataFrame, name: str, fields: Column) -> DataFrame:
    """Add the struct `fields` as column `name`, computed once however often it is read.

    Filters and projections copy an ordinary expression into each use, but stop at a generator.
    """
    return rows.withColumn(name, F.explode(F.array(fields)))


def with_fields(rows: DataFrame, fields: Column) -> DataFrame:
    """Add each field of the struct `fields` as a column, in place of any of the same name."""
    name = temp_column_name()
    rows = with_struct(rows, name, fields)
    return (
        rows.drop(*rows.schema[name].dataType.names).select("*", f"{name}.*").drop(name)
    )


def text_key() -> Column:
    """A hash of the text, which tells apart rows that share a `doc_id`."""
    return F.xxhash64(text_or_empty())


def dedup_sort_key(*tie_breaks: str) -> Column:
    """Orders rows by `doc_id`, those without one last, and then by `tie_breaks`."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", *tie_breaks)


def apply_dedup_decisions(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """The `documents` that `decisions` keep, with all their columns.

    `decisions` has `doc_id`, `text_key` and `kept` for each document. Only the rows that go are
    joined, so the texts are not shuffled while those fit in a broadcast. Of rows with the same id
    and text, one stays if any is kept.
    """
    name = temp_column_name()
    identity = F.struct("doc_id", text_key().alias("text_key"))
    affected = checkpoint_to_parquet(
        decisions.groupBy(F.struct("doc_id", "text_key").alias(name))
        .agg(
            F.bool_or("kept").alias("one_stays"), F.bool_and("kept").alias("untouched")
        )
        .where(~F.col("untouched")),
        "dropped-documents",
    )
    keyed = documents.withColumn(name, identity)
    kept = keyed.join(_with_hash_join_hint(affected.select(name)), name, "left_anti")
    repeated = affected.where("one_stays").select(name)
    if not repeated.isEmpty():
        copies = keyed.join(_with_hash_join_hint(repeated), name, "left_semi")
        kept = kept.union(copies.dropDuplicates([name]))
    return kept.drop(name)


def _with_hash_join_hint(keys: DataFrame) -> DataFrame:
    """Broadcast `keys` if they fit. Else each task hashes its share, so that no text is sorted."""
    return F.broadcast(keys) if fits_broadcast(keys) else keys.hint("shuffle_hash")

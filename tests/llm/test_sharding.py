import itertools
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skyledger.llm.sharding import assign_shards, write_shards
from tests.builders import collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, with_conflicting_columns
from tests.settings import settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def text_size():
    return F.octet_length("text")


@pytest.mark.parametrize("shards", [1, 7, 2000])
def test_shard_assignment_matches_global_cumulative_sum(spark, shards):
    rng = random.Random(shards)
    sizes = [rng.choice([0, 1, 5, 40, 300]) for _ in range(1000)]
    docs_df = make_documents_df(
        spark, [(n, "x" * size) for n, size in enumerate(sizes)]
    ).repartition(5)
    with settings(spark, NO_COALESCE_CONF):
        sharded_df = assign_shards(docs_df, shards, text_size())

    offsets = list(itertools.accumulate(sizes, initial=0))
    expected = []

    def get_expected_shard(n):
        return min(
            (2 * offsets[n] + sizes[n]) * shards // (2 * offsets[-1]), shards - 1
        )

    for shard, doc_ids in itertools.groupby(range(1000), get_expected_shard):
        doc_ids = list(doc_ids)
        expected += [
            (n, shard, n - doc_ids[0], offsets[n] - offsets[doc_ids[0]])
            for n in doc_ids
        ]
    assert (
        collect_sorted_tuples(sharded_df, "doc_id", "shard", "slot", "byte_offset")
        == expected
    )


def test_colocates_small_groups_and_splits_skewed_group(spark):
    texts = ["hot one"] * 400 + [f"group {n % 80}" for n in range(800)] + ["x" * 90]
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    with settings(spark, NO_COALESCE_CONF):
        sharded_df = assign_shards(docs_df, 16, text_size(), group=F.col("text"))
    shard_counts_df = sharded_df.groupBy("text").agg(
        F.count_distinct("shard").alias("shards")
    )
    assert collect_sorted_tuples(shard_counts_df.where("shards > 1"), "text") == [
        ("hot one",)
    ]
    shard_sizes_df = sharded_df.groupBy("shard").agg(F.sum(text_size()))
    mean_size = sum(map(len, texts)) / 16
    assert all(abs(size - mean_size) <= 90 for _, size in shard_sizes_df.collect())


def test_edge_case_rows_get_contiguous_slots(spark):
    docs_df = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    sharded_df = assign_shards(docs_df, 3, text_size(), group=F.col("text"))
    assert collect_sorted_tuples(
        sharded_df, "doc_id", "text", "size"
    ) == collect_sorted_tuples(docs_df, "doc_id", "text", "size")
    for _, shard_rows in itertools.groupby(
        collect_sorted_tuples(sharded_df, "shard", "slot"), lambda row: row[0]
    ):
        slots = [slot for _, slot in shard_rows]
        assert slots == list(range(len(slots)))


def test_written_shards_preserve_document_order(spark, tmp_path):
    texts = [f"text {n}" for n in range(500)]
    docs_df = make_documents_df(spark, list(enumerate(texts))).repartition(5)
    with settings(spark, NO_COALESCE_CONF):
        write_shards(assign_shards(docs_df, 3, text_size()), str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    assert len(files) > len({file.parent for file in files}) == 3
    assert [
        text for file in files for text in pq.read_table(file)["text"].to_pylist()
    ] == texts


def test_handles_empty_and_zero_byte_input_and_rejects_zero_shards(spark):
    assert assign_shards(make_documents_df(spark, []), 4, text_size()).isEmpty()
    zero_byte_df = assign_shards(
        make_documents_df(spark, [(1, None), (2, "")]), 4, text_size()
    )
    assert collect_sorted_tuples(zero_byte_df, "doc_id", "shard", "slot") == [
        (1, 0, 0),
        (2, 0, 1),
    ]
    with pytest.raises(ValueError):
        assign_shards(make_documents_df(spark, []), 0, text_size())

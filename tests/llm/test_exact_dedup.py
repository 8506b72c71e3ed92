import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from skyledger.llm import exact_dedup
from skyledger.operators import skew
from tests.builders import collect_sorted_tuples, values
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    nulls_last,
    with_conflicting_columns,
)
from tests.settings import settings

RNG = random.Random(1)
SPACES = ["", " ", "  ", "\t", " \r\n", "\u00a0"]
ROWS = EDGE_CASE_ROWS + [
    (
        n,
        RNG.choice(SPACES).join(
            ["a", "hot" if n % 3 == 0 else str(RNG.randrange(40)), ""]
        ),
    )
    for n in RNG.sample(range(600), 600)
]


def expected_dedup_rows(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=nulls_last)
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, ids[0], len(ids), n == 0, digest) for n, doc_id in enumerate(ids)
        )


@pytest.mark.parametrize(("runs", "fan_in"), [(1, 8), (11, 2), (20, 4)])
def test_duplicate_groups_are_independent_of_partitioning_and_fan_in(
    spark, runs, fan_in
):
    docs_df = with_conflicting_columns(make_documents_df(spark, ROWS)).repartition(runs)
    assert_same_rows(
        collect_sorted_tuples(exact_dedup.find_exact_duplicates(docs_df, fan_in)),
        expected_dedup_rows(ROWS),
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_digest", lambda text: F.lit(b"same"))
    result_df = exact_dedup.find_exact_duplicates(
        make_documents_df(spark, ROWS), 2
    ).drop("text_sha256")
    assert_same_rows(
        collect_sorted_tuples(result_df), [row[:4] for row in expected_dedup_rows(ROWS)]
    )


@pytest.mark.parametrize("broadcast_bytes", [skew.BROADCAST_BYTES, -1])
def test_dedup_keeps_one_row_per_group_and_preserves_columns(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 20)
    docs_df = with_conflicting_columns(make_documents_df(spark, ROWS))
    deduped_df = exact_dedup.drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        collect_sorted_tuples(deduped_df, "doc_id"),
        [row[:1] for row in expected_dedup_rows(ROWS) if row[3]],
    )
    assert set(values(deduped_df, "kept")) == {"theirs"}


@pytest.mark.parametrize(("fan_in", "rounds"), [(2, 4), (4, 2), (15, 2), (16, 1)])
def test_tree_merge_uses_sort_aggregates_and_balances_final_partitions(
    spark, capsys, fan_in, rounds
):
    docs_df = spark.range(12_000, numPartitions=16)
    docs_df = docs_df.selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', string(id)) AS text"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        merged_df = exact_dedup._tree_merge(
            exact_dedup._compute_digests(docs_df), fan_in
        )
        merged_df.explain()
        partition_sizes = values(
            merged_df.groupBy(F.spark_partition_id()).agg(F.count("first")),
            "count(first)",
        )
    plan_nodes = re.findall(r"\w+Aggregate|Exchange", capsys.readouterr().out)
    assert plan_nodes == ["SortAggregate", "Exchange", "SortAggregate"] * rounds
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1300


def test_handles_empty_input_and_rejects_invalid_fan_in(spark):
    assert exact_dedup.drop_exact_duplicates(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        exact_dedup.find_exact_duplicates(make_documents_df(spark, []), fan_in=1)

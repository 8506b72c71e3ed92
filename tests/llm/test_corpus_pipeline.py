import random
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skyledger.llm.vocabularies import TOKENIZER, tokenizer_file
from skyledger.sources.files import Folder
from tests.builders import collect_sorted_tuples, values
from tests.compare import assert_same_rows
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    write_tables,
)
from tests.stops import stopped_at

RNG = random.Random(6)
BENCHMARK_ITEM = generate_text(RNG, 30)
CLEAN_DOCUMENTS = [
    (n, generate_text(RNG, 1500, lang), lang) for n, lang in enumerate([*SYLLABLES] * 3)
]
BEFORE = generate_text(RNG, 50)
AFTER = generate_text(RNG, 50)
INJECTED_DOCUMENTS = [
    (20, "12 + 34 = 46", "aa"),
    (21, CLEAN_DOCUMENTS[0][1].replace(" ", "\n"), "aa"),
    (22, f"{CLEAN_DOCUMENTS[1][1]} ung", "bb"),
    (23, BENCHMARK_ITEM.upper(), "aa"),
    (24, f"{BEFORE} ({BENCHMARK_ITEM}) {AFTER}", None),
]


@pytest.fixture
def folder(tmp_path, tokenizer_dir):
    return write_tables(
        tmp_path,
        documents=CLEAN_DOCUMENTS + INJECTED_DOCUMENTS,
        benchmark=[(1, BENCHMARK_ITEM)],
    )


def test_each_stage_drops_only_its_target_document(spark, folder):
    docs_df = make_documents_df(spark, CLEAN_DOCUMENTS + INJECTED_DOCUMENTS).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    for (_, stage), dropped_id in zip(corpus_pipeline.STAGES, [20, 21, 22, 23]):
        filtered_df = spark.createDataFrame(stage(spark, docs_df, folder).toArrow())
        assert filtered_df.dtypes == docs_df.dtypes
        assert values(filtered_df, "doc_id") == [
            doc_id for doc_id in values(docs_df, "doc_id") if doc_id != dropped_id
        ]
        docs_df = filtered_df
    assert docs_df.where("n_chars != length(text)").isEmpty()


def test_interrupted_run_resumes_and_outputs_tokenized_clean_documents(
    spark, folder, target
):
    clean_rows = [*CLEAN_DOCUMENTS, (24, f"{BEFORE} () {AFTER}")]
    expected = [
        row[:3]
        for row in plain.round_trip_with_tokenizer(
            tokenizer_file(TOKENIZER), clean_rows
        )
    ]
    # Interrupt after publishing both inputs' version markers and stage one, but before stage two.
    with stopped_at(Folder, "publish", 4):
        corpus_pipeline.run(spark, folder, target)
    with mock.patch.object(
        corpus_pipeline.language, "fit_languages", side_effect=AssertionError
    ):
        result_df = corpus_pipeline.run(spark, folder, target)
    assert_same_rows(
        collect_sorted_tuples(result_df, "doc_id", "token_ids", "n_tokens"), expected
    )


@pytest.mark.parametrize(
    "changed",
    [{"documents": CLEAN_DOCUMENTS}, {"benchmark": [(1, BENCHMARK_ITEM), (2, AFTER)]}],
)
def test_resume_fails_when_inputs_have_changed(spark, folder, target, changed):
    with mock.patch.object(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[3:4]):
        corpus_pipeline.run(spark, folder, target)
        write_tables(Path(folder), **changed)
        with pytest.raises(
            ValueError, match=f"another version of {next(iter(changed))}"
        ):
            corpus_pipeline.run(spark, folder, target)


@pytest.mark.parametrize(
    ("number", "kept"), [(0, 10), (1, 11), (2, 10), (3, 15), (4, 15)]
)
def test_stages_handle_edge_case_rows_and_empty_tables(spark, folder, number, kept):
    _, stage = corpus_pipeline.STAGES[number]
    labelled_rows = [(*row, f"own {n}") for n, row in enumerate(EDGE_CASE_ROWS)]
    assert (
        stage(
            spark,
            with_conflicting_columns(make_documents_df(spark, labelled_rows)),
            folder,
        ).count()
        == kept
    )
    assert stage(spark, make_documents_df(spark, []), folder).collect() == []

"""Turn raw documents into training tokens: filter, deduplicate, decontaminate and tokenize.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages except the last preserve the input schema, including any extra columns. Empty input produces
empty output. Identical rows are treated the same way and count as duplicates in the deduplication
stages, where null text is treated as empty and null IDs sort last.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import bpe, decontamination, exact_dedup, language, simhash
from skyledger.llm.inputs import (
    configure_for_text,
    read_table,
    read_texts,
    table_version,
)
from skyledger.llm.rows import temp_column_name
from skyledger.llm.vocabularies import (
    LANGUAGE_PIECES,
    TOKENIZER,
    read_pieces,
    tokenizer_file,
)
from skyledger.session import build_session, new_work_path
from skyledger.sources.files import Folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages labeled in `lang`.

    Rows with a null `lang` are classified by their text like any other row. If no rows are
    labeled, only documents without letters are dropped.
    """
    configure_for_text(spark)
    model = language.fit_languages(docs, read_pieces(tokenizer_file(LANGUAGE_PIECES)))
    return language.keep_languages(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest `doc_id`."""
    configure_for_text(spark)
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest `doc_id` in each connected component of SimHash near-duplicates."""
    configure_for_text(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in the `benchmark` table and drop heavily contaminated documents.

    `n_chars` is recomputed for shortened texts. All other rows, including those with null text,
    are unchanged.
    """
    original_bytes_col = temp_column_name()
    sized_df = docs.withColumn(original_bytes_col, F.octet_length("text"))
    clean_df = decontamination.decontaminate(
        sized_df, read_table(spark, sf_dir, "benchmark")
    )
    if "n_chars" in docs.columns:
        new_length = F.when(
            F.octet_length("text") < F.col(original_bytes_col), F.length("text")
        )
        clean_df = clean_df.withColumn("n_chars", F.coalesce(new_length, "n_chars"))
    return clean_df.drop(original_bytes_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token IDs, with SHA-256 hashes of the IDs and the decoded text.

    Null text produces no tokens.
    """
    configure_for_text(spark)
    return bpe.round_trip(docs, tokenizer_file(TOKENIZER)).select(
        "doc_id",
        "n_tokens",
        "token_ids",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the final stage's output.

    Each stage's output is committed on completion as `<name>.parquet` under `target`, which
    defaults to a new work directory. Stages with existing output are skipped, so an interrupted
    run can resume. Raises `ValueError` if an input table has changed since the first run, because
    resuming would produce stale tokens.
    """
    output_dir = Folder(spark, target or new_work_path(spark, "corpus"))
    for table in ("documents", "benchmark"):
        _check_input_version(output_dir, table, table_version(spark, sf_dir, table))
    docs = read_texts(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not output_dir.has(f"{name}.parquet"):
            with output_dir.drafting(f"{name}.parquet") as staging_path:
                stage(spark, docs, sf_dir).write.parquet(staging_path)
        docs = read_table(spark, output_dir.path, name)
    return docs


def _check_input_version(output_dir: Folder, table: str, version: str) -> None:
    """Record an input table's `version` on the first run and raise if it differs on a later one."""
    version_file = f"_{table}.version"
    if not output_dir.has(version_file):
        output_dir.create(version_file, version)
    elif output_dir.read(version_file) != version:
        raise ValueError(
            f"{output_dir.path} was made from another version of {table}; use a new one."
        )


def main() -> None:
    """Run the pipeline from the command line or with `spark-submit`."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "source", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("target", help="the folder for the results of the stages")
    args = parser.parse_args()
    tokens_df = run(build_session(), args.source, args.target)
    doc_count, token_count = tokens_df.agg(F.count("*"), F.sum("n_tokens")).first()
    print(f"{doc_count} documents, {token_count or 0} tokens")


if __name__ == "__main__":
    main()

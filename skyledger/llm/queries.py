"""Named queries that each apply one text operator to full tables in a Parquet input directory."""

from datetime import UTC, datetime
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (
    bpe,
    captures,
    decontamination,
    exact_dedup,
    language,
    licences,
    scoring,
    sharding,
    simhash,
    url_filter,
    warc,
)
from skyledger.llm.inputs import read_table, read_texts
from skyledger.llm.rows import text_or_empty
from skyledger.llm.url_filter import ALLOW, BLOCK, ListedRule
from skyledger.llm.vocabularies import (
    LANGUAGE_PIECES,
    TOKENIZER,
    read_pieces,
    tokenizer_file,
)
from skyledger.session import new_work_path

SHARDS = 16

# Pages have no timestamp, so use a fixed capture time to keep the archives reproducible.
CAPTURED_AT = datetime(2026, 1, 1, tzinfo=UTC)

URL_LIST = (
    ListedRule(ALLOW, "org", "/"),
    ListedRule(BLOCK, "example.org", "/es/"),
    ListedRule(BLOCK, "example.org", "/en/1"),
    ListedRule(ALLOW, "com", "/fr/"),
    ListedRule(BLOCK, "com", "/de/"),
)


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect each document's licence families and the paragraphs that declare them."""
    documents = read_texts(spark, sf_dir, "documents")
    scanned_df = licences.scan_licences(documents, licences.fit_licences(documents))
    return scanned_df.select("doc_id", "licence", "probability", "licences", "notices")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write pages to WARC archives with payload deduplication, then read them back."""
    archive_dir = new_work_path(spark, "archives")
    warc.write_archives(read_table(spark, sf_dir, "pages"), archive_dir, CAPTURED_AT)
    link_cols = "record_id", "type", "concurrent_to", "refers_to"
    payload_cols = "payload_bytes", "payload_digest"
    records_df = warc.read_records(spark, archive_dir).select(
        *link_cols, *payload_cols, "fields"
    )
    resolved_df = captures.resolve_revisits(captures.assemble_captures(records_df))

    def extract_page_id(metadata_col: str) -> Column:
        return F.get(metadata_col, 0)["fields"][warc.PAGE_ID_FIELD].cast("long")

    return resolved_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    ).select(
        extract_page_id("metadata").alias("page_id"),
        *[
            F.coalesce("original.response", "response")[name].alias(name)
            for name in payload_cols
        ],
        F.col("response.type").alias("record_type"),
        extract_page_id("original.metadata").alias("refers_to"),
        "capture_id",
        F.size("requests").alias("n_requests"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on four of five folds."""
    documents = read_texts(spark, sf_dir, "documents").withColumn(
        "held_out", _assign_fold(5) == 0
    )
    pieces = read_pieces(tokenizer_file(LANGUAGE_PIECES))
    model = language.fit_languages(documents.where(~F.col("held_out")), pieces)
    predictions_df = language.identify_languages(documents, model)
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score")


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    tokenized_df = bpe.round_trip(
        read_texts(spark, sf_dir, "documents"), tokenizer_file(TOKENIZER)
    )
    return tokenized_df.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def text_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log probability with a suffix tree trained on six of seven folds."""
    documents = read_texts(spark, sf_dir, "documents")
    is_held_out = _assign_fold(7) == 2
    model = scoring.fit_tree(documents.where(~is_held_out))
    return scoring.score_texts(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to positions in shards balanced by byte size, ordered by text hash."""
    text = text_or_empty()
    sizes_df = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    return sharding.assign_shards(
        sizes_df, SHARDS, F.col("size"), group=F.col("text_hash")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "byte_offset",
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page using `URL_LIST`, falling back to rules mined from its results."""
    pages_df = read_table(spark, sf_dir, "pages").select("page_id", "url")
    mined_rules = url_filter.mine_rules(
        url_filter.apply_listed_rules(pages_df, URL_LIST)
    )
    return url_filter.classify_urls(pages_df, URL_LIST, mined_rules).drop("url")


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return exact_dedup.find_exact_duplicates(read_table(spark, sf_dir, "documents"))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages and summarise matched items."""
    overlap_df = decontamination.find_contamination(
        read_texts(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate cluster."""
    return simhash.find_near_duplicates(read_texts(spark, sf_dir, "documents"))


def get_reference_sql(name: str) -> str:
    """Return the equivalent DuckDB SQL for `exact_duplicates` or `benchmark_overlap`."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")


def _assign_fold(num_folds: int) -> Column:
    """Assign a fold by hashing `doc_id`. Null IDs get -1, so they are always used for training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % num_folds, F.lit(-1))

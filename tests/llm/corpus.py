"""Small text tables for tests. All texts, URLs and pages are synthetic."""

import random
import re
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}

SYLLABLES = {
    "aa": "th er on an re he in ed nd ha ly wh",
    "bb": "sch ung keit ver ge ü ä ß ch ein tz pf",
    "cc": "ción ado ñ que ll rr ez os ga bo í ja",
    "dd": "ст но ов ка ли пр ый ж щ ть ро де",
}

LONG_TEXT = " ".join(f"w{n * n % 1009}" for n in range(60_000))

# Nulls, ties, duplicate rows and IDs, unusual characters, and very long texts and words.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\v\f\r"),
    (903, "One"),
    (904, "one  TWO"),
    (905, "same row twice over"),
    (905, "same row twice over"),
    (905, "the same id with another text"),
    (None, "same row twice over"),
    (None, "a row without an id"),
    (None, None),
    (
        -7,
        "İstanbul ΟΔΟΣ Straße e\u0301 中文 🙂 a\u00a0b\u2003c\x1cd\x85e \x00 it's 3.14",
    ),
    (906, "12345 ?!"),
    (907, LONG_TEXT),
    (908, "x" * 70_000),
]

EDGE_CASE_BENCHMARK_ITEMS = [
    (100, None),
    (101, "?!"),
    (102, "Row, twice"),
    (102, "Row, twice"),
    (9, "row twice"),
    (None, "without an id"),
    (103, "Straße E\u0301 中文"),
    (104, " ".join(LONG_TEXT.split()[-30:])),
]

EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "HTTP://WWW.Example.ORG/es/É?x=://com/de/",
    "https://example.org/ES/",
    "https://example.org/en/12",
    "https://example.org/en/2#/es/",
    "https://notexample.org/es/",
    "https://example.org",
    "https://example.org?/es/",
    "https://example.org:8080/es/",
    "https://É.com/de/\nmore",
    "https://com/fr/",
    "https://telecom/de/",
    "https://a.example/" + "/".join(map(str, range(5_000))),
]

# Output and intermediate column names used by the operators, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = """
    row key count bits digest run first copies kept keep_id fingerprint component_id score lang_pred
    n_tokens token_ids decoded n_words n_hit spans item_ids shard slot size group offset host path
    rule verdict tokens basket licence notices payload original content text_key rare held_out
    SCORE a.b
""".split()


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    schema = SCHEMAS[name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with the schema of table `name`. Omitted trailing columns are null."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, "documents", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[F.lit("theirs").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[tuple]:
    columns = pq.read_table(
        f"{data_dir}/{name}.parquet", columns=SCHEMAS[name].names
    ).to_pydict()
    return list(zip(*columns.values()))


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def tokenize_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def nulls_last(value) -> tuple:
    return value is None, value or 0

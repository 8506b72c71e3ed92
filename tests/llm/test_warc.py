"""Tests for WARC archives. All pages and records are synthetic; some are deliberately malformed."""

import gzip
import zlib
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from skyledger.llm import captures, warc
from skyledger.sources.files import Folder
from tests.builders import collect_sorted_tuples, values
from tests.llm.corpus import table, with_conflicting_columns
from tests.settings import settings
from tests.stops import stopped_at

CAPTURE_TIME = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
WARC_LIKE_PAYLOAD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 1\r\n\r\n\r\n\r"
)
PAGES = [
    (1, "https://a.example/one?x=1#top", "<p>é\x00</p>"),
    (2, "https://a.example/two", "<p>é\x00</p>"),
    (3, "https://ü.example/a b\r\nInjected: 1", WARC_LIKE_PAYLOAD),
    (4, None, None),
    (5, "", ""),
    (6, "https://a.example/long", "long page\n" * 2_000_000),
    (None, "https://a.example/unnamed", "unnamed\r\n"),
]


def record(
    kind: str, name: str, *concurrent_ids: str, block: bytes = b"", length=None
) -> bytes:
    lines = ["WARC/1.0", f"warc-type: {kind}", f"WARC-Record-ID: {name}"]
    lines += [
        f"WARC-Concurrent-To:\r\n  {concurrent_id}" for concurrent_id in concurrent_ids
    ]
    lines.append(f"Content-Length: {len(block) if length is None else length}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def collect_nested_ids(captures_df):
    return collect_sorted_tuples(
        captures_df.select(
            "capture_id",
            "response.record_id",
            F.sort_array("requests.record_id"),
            F.sort_array("metadata.record_id"),
            "copies",
        )
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("warc") / "archives")
    warc.write_archives(
        with_conflicting_columns(table(spark, "pages", PAGES)), path, CAPTURE_TIME, 1
    )
    return path


def test_payloads_round_trip_through_captures(spark, folder):
    records_df = with_conflicting_columns(
        warc.read_records(spark, folder).withColumnRenamed("payload", "body")
    )
    resolved_df = captures.resolve_revisits(
        captures.assemble_captures(records_df.drop("SCORE"))
    )
    result_df = resolved_df.select(
        F.col("metadata")[0]["fields"][warc.PAGE_ID_FIELD].cast("long"),
        F.coalesce("original.response.body", "response.body"),
        "response.type",
        F.size("requests"),
    )
    assert set(collect_sorted_tuples(result_df)) == {
        (page_id, (html or "").encode(), "revisit" if page_id == 1 else "response", 1)
        for page_id, _, html in PAGES
    }
    request = resolved_df.where("response.type = 'revisit'").first().requests[0]
    assert request.http_head == "GET /one?x=1 HTTP/1.1\r\nHost: a.example"
    assert request.date == "2024-05-06T07:08:09Z"


def test_writes_one_gzip_member_per_well_formed_record(folder):
    count = 0
    for path in Path(folder).glob("[!._]*"):
        assert path.name.endswith(".warc.gz")
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
            assert (
                decompressor.eof
                and header.startswith(b"WARC/1.1\r\n")
                and b"\nInjected" not in header
            )
            assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
            remaining = decompressor.unused_data
            count = count + 1
    assert count == 3 * len(PAGES)


def test_interrupted_write_exposes_no_archives_and_can_be_retried(
    spark, tmp_path, target
):
    pages_df = table(
        spark, "pages", [(n, "https://a.example/", str(n)) for n in range(20)]
    )
    with stopped_at(Folder, "publish", 2):
        warc.write_archives(pages_df.repartition(4), target, CAPTURE_TIME)
    assert warc.read_records(spark, str(tmp_path)).isEmpty()

    warc.write_archives(pages_df, target, CAPTURE_TIME)
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, target, CAPTURE_TIME)
    assert warc.read_records(spark, str(tmp_path)).count() == 3 * 20


def test_decodes_chunked_transfer_encoding(spark, tmp_path):
    chunked_header = (
        b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\nServer: none\r\n\r\n"
    )
    chunks = b"3;note=x\r\n<p>\r\nA\r\n\r\n\r\n0\r\nabc\r\n0\r\nTrailer: 1\r\n\r\n"
    blocks = {
        "cut short": chunked_header + chunks[:20],
        "in chunks": chunked_header + chunks,
        "joined by the crawler": chunked_header + b"<p>abc",
        "only alike": b"HTTP/1.1 200 OK\r\n\r\n" + chunks,
    }
    header_replacement = b"WARC/1.0", b"WARC/1.0\r\nContent-Type: application/http"
    records = [
        record("response", name, block=blocks[name]).replace(*header_replacement)
        for name in blocks
    ]
    (tmp_path / "chunked.warc").write_bytes(b"".join(records))
    assert collect_sorted_tuples(
        warc.read_records(spark, str(tmp_path)), "record_id", "payload"
    ) == [
        ("cut short", chunks[:20]),
        ("in chunks", b"<p>\r\n\r\n0\r\nabc"),
        ("joined by the crawler", b"<p>abc"),
        ("only alike", chunks),
    ]


def test_resolves_concurrent_to_links_in_both_directions_and_across_files(
    spark, tmp_path
):
    first_file_records = [
        record("warcinfo", "info"),
        record("response", "a", block=b"\xff\xfe"),
        record("response", "a", block=b"\xff\xfe"),
        record("response", "b", "b-request"),
        record("metadata", "b-note", "b-request"),
        record("request", "lost-request", "gone"),
        record("revisit", "c", "a"),
    ]
    second_file_records = [
        *[record("request", "a-request", "a")] * 2,
        record("metadata", "a-note", "c", "a", "a-request"),
        record("metadata", "a-other", "a"),
        record("request", "b-request"),
        record("metadata", "lost-note", "lost-request"),
    ]
    (tmp_path / "first.warc").write_bytes(b"".join(first_file_records))
    (tmp_path / "second.warc.gz").write_bytes(
        gzip.compress(b"".join(second_file_records))
    )
    captures_df = captures.assemble_captures(warc.read_records(spark, str(tmp_path)))
    assert collect_nested_ids(captures_df) == [
        ("a", "a", ["a-request"], ["a-note", "a-other"], 2),
        ("b", "b", ["b-request"], ["b-note"], 1),
        ("c", "c", [], [], 1),
        ("lost-request", None, ["lost-request"], ["lost-note"], 0),
    ]
    assert captures_df.where("capture_id = 'a'").first().response.payload == b"\xff\xfe"
    assert values(captures.resolve_revisits(captures_df), "original") == [None] * 4


def test_oversized_capture_is_split_across_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(captures, "NESTED_RECORDS", 10)
    metadata_records = [record("metadata", f"note-{n}", "a") for n in range(100)]
    (tmp_path / "crowded.warc").write_bytes(
        b"".join([record("response", "a"), *metadata_records])
    )
    rows = collect_nested_ids(
        captures.assemble_captures(warc.read_records(spark, str(tmp_path)))
    )
    metadata_counts = [len(row[3]) for row in rows]
    assert sum(metadata_counts) == 100 and max(metadata_counts) < 25
    assert [row[1] for row in rows].count("a") == 1


def test_large_uncompressed_file_is_not_split(spark, tmp_path):
    block = WARC_LIKE_PAYLOAD.encode() * 20
    records = [record("response", f"{n:03}", block=block) for n in range(200)]
    (tmp_path / "large.warc").write_bytes(b"".join(records))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        actual = collect_sorted_tuples(
            warc.read_records(spark, str(tmp_path)), "record_id", "payload"
        )
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "4096"
    assert actual == [(f"{n:03}", block) for n in range(200)]


@pytest.mark.parametrize(
    ("length", "error"), [(90_000, "wrong length"), (10**7, "cut off")]
)
def test_overstated_content_length_does_not_drop_subsequent_records(
    spark, tmp_path, length, error
):
    valid_records = [
        record("response", f"{n:03}", block=b"x" * 1_000) for n in range(200)
    ]
    records = [record("response", "greedy", block=b"x", length=length), *valid_records]
    (tmp_path / "damaged.warc").write_bytes(b"".join(records))
    actual = collect_sorted_tuples(
        warc.read_records(spark, str(tmp_path)), "record_id", "error"
    )
    assert actual == [*[(f"{n:03}", None) for n in range(200)], ("greedy", error)]


def test_reader_recovers_after_malformed_records(spark, tmp_path):
    parts = [
        b"stray\r\nlines\r\n",
        record("response", "short", block=b"longer than it says", length=3),
        record("response", "sound", block=b"fine"),
        record("response", "unsized", block=b"x", length="many"),
        record("response", ""),
        record("response", "cut", block=b"x", length=500),
    ]
    (tmp_path / "damaged.warc.gz").write_bytes(b"".join(map(gzip.compress, parts)))
    assert collect_sorted_tuples(
        warc.read_records(spark, str(tmp_path)), "record_id", "error", "payload"
    ) == [
        (None, "not a record", None),
        ("", "no identifier", None),
        ("cut", "cut off", None),
        ("short", "wrong length", None),
        ("sound", None, b"fine"),
        ("unsized", "no usable length", None),
    ]

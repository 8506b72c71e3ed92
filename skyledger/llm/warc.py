"""Reader and writer for web archives in the WARC 1.1 format.

I/O goes through Spark's built-in text source and sink, so archives can be stored on any file system
that Spark supports, and task retries leave no partial or duplicate files.
"""

import base64
import functools
import hashlib
import io
import itertools
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.llm.tasks import SLICE_BYTES, utf8_bytes
from skyledger.operators.skew import lookup_join
from skyledger.session import run_concurrently, checkpoint_to_parquet
from skyledger.sources.files import Folder

PAGE_ID_FIELD = "page-id"

RECORD_SCHEMA = """
    file string, record_id string, type string, target_uri string, date string,
    concurrent_to array<string>, refers_to string, headers map<string, string>,
    http_head string, fields map<string, string>,
    payload binary, payload_bytes long, payload_digest string, error string
"""

_BLANK_LINE = b"\r\n\r\n"
_WARC_FIELDS_CONTENT_TYPE = "application/warc-fields"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HOST_AND_TARGET_PATTERN = re.compile(r"(?:[^:/?#]+://([^/?#]*))?/?([^#]*)")
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"^transfer-encoding:.*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]{1,8})[ \t]*(?:;.*)?\r?\n")
_RENAMING_THREADS = 16

# These settings make a scan use one task per file, regardless of file size.
_NO_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": 2**40,
    "spark.sql.files.openCostInBytes": 2**40,
}


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    compression_level: int = 1,
) -> None:
    """Write `page_id`, `url` and `html` to a new `output_dir`, one `.warc.gz` file per task.

    Each row becomes a request, a response and a metadata record holding its ID. The records are
    linked by `WARC-Concurrent-To` and compressed individually. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the largest ID, then URL, stores the payload
    and the others get revisit records.

    Null HTML is written as empty, a null URL becomes `about:blank` and a null ID sorts lowest.
    Duplicate rows produce duplicate records. Other columns are ignored, and empty input produces no
    records.

    The directory is published only once it is complete, so an interrupted write is safe to retry.
    """
    spark = pages.sparkSession
    parent_path, _, name = Folder(spark, output_dir).absolute().rpartition("/")
    parent = Folder(spark, f"{parent_path}/")
    if parent.has(name):
        raise FileExistsError(output_dir)

    df = pages.select(
        "page_id", F.col("url").cast("string"), utf8_bytes("html").alias("payload")
    )
    df = df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    originals = (
        df.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where(F.col("copies") > 1)
    )
    df = lookup_join(
        df,
        checkpoint_to_parquet(originals, "originals"),
        ["content"],
        ["page_id"],
        "left",
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            captures = (
                _build_capture_records(date=date, **page) for page in batch.to_pylist()
            )
            compressed = [
                _gzip_members(records, compression_level)[:-1] for records in captures
            ]
            yield pa.record_batch([pa.array(compressed, pa.binary())], ["value"])

    # The sink's NUL line separator restores the zero byte cut from each row's last gzip member.
    members = df.select("page_id", "url", "payload", "original").mapInArrow(
        encode_batches, "value binary"
    )
    with parent.drafting(name) as staging_path:
        members.select(F.col("value").cast("string")).write.text(
            staging_path, "none", lineSep="\0"
        )
        _rename_archive_files(spark, staging_path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the `.warc.gz` and `.warc` files under `path` into one `RECORD_SCHEMA` row per record.

    `payload` is the record block without its HTTP headers, with any chunked encoding decoded. Its
    size and unprefixed base32 SHA-1 are computed, not copied from a header. Keys in `headers` and
    `fields` are lowercased. A corrupt section produces one row with an `error`, and parsing resumes
    at the next record, even if an incorrect length overran it. Corrupt gzip data fails the job.

    Tasks stream files record by record, so file size is not limited by task memory.
    """

    def read_segments(session: SparkSession, pattern: str) -> DataFrame:
        separator = _BLANK_LINE.decode()
        reader = session.read.options(pathGlobFilter=pattern, recursiveFileLookup=True)
        segment = F.concat("value", F.lit(separator)).cast("binary")
        return reader.text(path, lineSep=separator).select(
            "_metadata.file_path", segment
        )

    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for file_path, file_rows in itertools.groupby(rows, key=lambda row: row[0]):
            stream = io.BufferedReader(
                _ConcatenatedStream(segment for _, segment in file_rows), 2**16
            )
            buffer, buffered_bytes = [], 0
            for record in _parse_records(stream):
                buffer.append(record | {"file": file_path})
                buffered_bytes += 1024 + record.get("payload_bytes", 0)
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    # Neither file type is split, so one task receives all of a file's segments in order.
    gzip_records = read_segments(spark, "*.warc.gz").mapInArrow(parse_batches, schema)
    return gzip_records.union(
        read_segments(_create_no_split_session(spark), "*.warc").mapInArrow(
            parse_batches, schema
        )
    )


def _create_no_split_session(spark: SparkSession) -> SparkSession:
    """Create a session configured like `spark` whose scans never split files, in any query plan."""
    session = spark.newSession()
    conf_overrides = spark.conf.getAll.items() - session.conf.getAll.items()
    for key, value in (dict(conf_overrides) | _NO_SPLIT_CONF).items():
        session.conf.set(key, value)
    return session


def _build_capture_records(
    page_id, url: str | None, payload: bytes, original: dict | None, date: str
):
    """Yield the request, response (or revisit) and metadata records for one page."""
    digest, uri = _sha1(payload), _encode_uri(url)

    def build_record_id(record_type: str, page_id=page_id, url=url) -> str:
        name = f"{record_type} {date} {page_id} {digest} {url!a}"
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"

    def build_record(
        record_type: str, record_id: str, headers: dict[str, str], block: bytes
    ) -> bytes:
        warc_headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
        }
        warc_headers |= {
            "WARC-Target-URI": uri,
            **headers,
            "Content-Length": len(block),
        }
        lines = "".join(
            [f"{name}: {value}\r\n" for name, value in warc_headers.items()]
        )
        return b"WARC/1.1\r\n%s\r\n%s%s" % (lines.encode(), block, _BLANK_LINE)

    response_id = build_record_id("response")
    host, target = _HOST_AND_TARGET_PATTERN.match(uri).groups("")
    request = f"GET /{target} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    concurrent_to = {"WARC-Concurrent-To": response_id}
    request_type = {"Content-Type": "application/http; msgtype=request"}
    yield build_record(
        "request", build_record_id("request"), concurrent_to | request_type, request
    )

    http_head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http_head += b"Content-Length: %d\r\n\r\n" % len(payload)
    headers = {
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if original in (None, {"page_id": page_id, "url": url}):
        yield build_record("response", response_id, headers, http_head + payload)
    else:
        headers["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        headers["WARC-Refers-To"] = build_record_id("response", **original)
        headers["WARC-Refers-To-Target-URI"] = _encode_uri(original["url"])
        headers["WARC-Refers-To-Date"] = date
        yield build_record("revisit", response_id, headers, http_head)

    fields = (
        b""
        if page_id is None
        else f"{PAGE_ID_FIELD}: {quote(str(page_id))}\r\n".encode()
    )
    fields_type = {"Content-Type": _WARC_FIELDS_CONTENT_TYPE}
    yield build_record(
        "metadata", build_record_id("metadata"), concurrent_to | fields_type, fields
    )


def _encode_uri(url: str | None) -> str:
    """Percent-encode any characters in `url` that could break a header line."""
    return quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;=")


def _sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _gzip_members(records: Iterable[bytes], level: int) -> bytes:
    """Compress each record as a separate gzip member.

    The last record is far smaller than 16 MB, so its size trailer ends in a zero byte.
    """
    return b"".join([zlib.compress(record, level, wbits=31) for record in records])


def _rename_archive_files(spark: SparkSession, path: str) -> None:
    folder = Folder(spark, path)
    names = folder.names("part-*.txt")

    def rename_files(offset: int) -> None:
        for name in names[offset::_RENAMING_THREADS]:
            folder.publish(name, f"{name.removesuffix('.txt')}.warc.gz")

    run_concurrently(
        spark, *[functools.partial(rename_files, n) for n in range(_RENAMING_THREADS)]
    )


class _ConcatenatedStream(io.RawIOBase):
    """A readable stream over an iterator of byte strings."""

    def __init__(self, segments: Iterator[bytes]):
        self._pieces = filter(None, segments)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        remaining = self._rest or memoryview(next(self._pieces, b""))
        size = min(len(buffer), len(remaining))
        buffer[:size], self._rest = remaining[:size], remaining[size:]
        return size

    def put_back(self, data: bytes) -> None:
        """Push `data` back onto the stream so that it is read next."""
        self._rest = memoryview(data + self._rest)


def _parse_records(stream: io.BufferedReader) -> Iterator[dict]:
    skipping = False
    for line in stream:
        if line.startswith(b"WARC/"):
            record = _parse_record(stream)
            skipping = "error" in record
            yield record
        elif line.strip() and not skipping:
            skipping = True
            yield {"error": "not a record"}


def _parse_record(stream: io.BufferedReader) -> dict:
    header_pairs = _parse_header_fields(
        b"".join(itertools.takewhile(bytes.strip, stream))
    )
    headers = dict(header_pairs)
    record = {
        "record_id": headers.get("warc-record-id"),
        "type": headers.get("warc-type"),
        "target_uri": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "concurrent_to": [
            value for name, value in header_pairs if name == "warc-concurrent-to"
        ],
        "refers_to": headers.get("warc-refers-to"),
        "headers": headers,
    }
    length = headers.get("content-length", "")
    if not length.isdecimal() or len(length) > 9:
        return record | {"error": "no usable length"}
    block = stream.read(int(length))
    terminator = stream.readline()
    if len(block) < int(length) or terminator.strip():
        # The bytes read may contain valid records, so push them back, followed by the read buffer.
        stream.raw.put_back(block + terminator + stream.read1())
        return record | {
            "error": "cut off" if len(block) < int(length) else "wrong length"
        }
    if not record["record_id"]:
        return record | {"error": "no identifier"}

    content_type = headers.get("content-type", "").lower()
    if content_type.startswith("application/http"):
        http_head, block, *_ = *re.split(rb"\r?\n\r?\n", block, maxsplit=1), b""
        record["http_head"] = http_head.decode("latin-1")
        if _CHUNKED_ENCODING_PATTERN.search(http_head):
            block = _decode_chunked_body(block)
    elif content_type.startswith(_WARC_FIELDS_CONTENT_TYPE):
        record["fields"] = dict(_parse_header_fields(block))
    return record | {
        "payload": block,
        "payload_bytes": len(block),
        "payload_digest": _sha1(block),
    }


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body, or return it unchanged if it is malformed or truncated."""
    stream, chunks = io.BytesIO(body), []
    while size_match := _CHUNK_SIZE_PATTERN.fullmatch(stream.readline()):
        size = int(size_match[1], 16)
        if size == 0:
            return b"".join(chunks)
        chunks.append(stream.read(size))
        if stream.readline().strip():
            break
    return body


def _parse_header_fields(lines: bytes) -> list[tuple[str, str]]:
    """Parse `name: value` pairs from `lines`, unfolding indented continuation lines."""
    unfolded = re.sub(
        r"\n[ \t]+", " ", lines.decode(errors="replace").replace("\r\n", "\n")
    )
    parts = [line.partition(":") for line in unfolded.split("\n")]
    return [
        (name.strip().lower(), value.strip()) for name, colon, value in parts if colon
    ]

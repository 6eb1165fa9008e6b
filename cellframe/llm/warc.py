"""Read and write web archives (WARC 1.1) with one gzip member per record.

The reader needs no index. Each file is divided into byte-range splits. A task scans its split for
the gzip magic bytes, decodes each candidate to verify that it is a record boundary, and then reads
every record that starts inside the split, even if it extends past the end of the split.
"""

import base64
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, nullif, sha1
from pyspark.sql.pandas.types import from_arrow_schema

from cellframe.llm.batches import CHUNK_BYTES, ROW_OVERHEAD_BYTES, split_batches
from cellframe.llm.columns import null_to_empty
from cellframe.llm.files import create_file, open_file
from cellframe.operators.skew import join_broadcast_or_salted
from cellframe.session import get_target_parallelism
from cellframe.sources.storage import JobOutput

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_FORMAT = 16 + zlib.MAX_WBITS
COMPRESSION_LEVEL = 3
# Maximum number of bytes that Deflate stores verbatim before it inserts a block header.
MAX_STORED_BLOCK_BYTES = 2**16 - 1
READ_BYTES, DECODE_BYTES = 2**20, 2**13

BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to": pa.int64(),
        "stated_bytes": pa.int64(),
        "stated_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    *,
    output_dir: str | None = None,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 2**30,
) -> DataFrame:
    """Write one record per ``page_id, url, html`` row and return the archives' ``path, length``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as a response and the others as revisits of it. Rows that tie for that id are all
    responses. A NULL html becomes an empty payload, and payloads are never truncated. A NULL id or
    URL is omitted from the header, and whitespace and control characters in a URL are
    percent-encoded. Other columns are ignored, and empty input produces no archives.

    The result is stored as the table ``manifest``. It lists only files from successful tasks, so
    read the archives through the manifest rather than by listing the directory.
    """
    output = JobOutput(pages.sparkSession, "warc", output_dir)
    archive_dir = output.path("archives")
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            chunk.to_pylist() for chunk in split_batches(batches, column="payload")
        )
        members = (_encode_member(date, **row) for row in rows)
        for first_member in members:
            path = f"{archive_dir}/{uuid.uuid4().hex}.warc.gz"
            length = 0
            with create_file(path) as file:
                for member in chain([first_member], members):
                    length += file.write(member)
                    if length >= archive_bytes:
                        break
            yield pa.record_batch({"path": [path], "length": [length]})

    records = _with_revisits(pages, min_revisit_bytes)
    return output.write(
        "manifest", records.mapInArrow(write_partition, "path string, length bigint")
    )


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """List the ``path, length`` of archives that have no manifest, without reading their content."""
    return spark.read.format("binaryFile").load(pattern).select("path", "length")


def read_archives(archives: DataFrame, *, split_bytes: int = 2**23) -> DataFrame:
    """Read the ``path, length`` files in splits of ``split_bytes`` and return one row per record.

    ``payload`` is the body without its HTTP header, or NULL for a revisit. ``stated_bytes`` and
    ``stated_digest`` (a hex SHA-1) are the values the headers declare for the full payload. Missing
    fields are NULL. A record that cannot be decoded produces a row of type ``damaged``, and reading
    resumes at the next verified record boundary.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(split["path"]) as file:
                for offset, record in WarcReader(file).owned(
                    split["at"], split["at"] + split_bytes
                ):
                    rows.append(
                        {
                            "path": split["path"],
                            "offset": offset,
                            **_record_to_row(record),
                        }
                    )
                    buffered_bytes += ROW_OVERHEAD_BYTES + (
                        len(record.block) if record else 0
                    )
                    if buffered_bytes >= 4 * CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    split_offsets = expr(f"explode(sequence(0L, length - 1, {split_bytes:d}L))").alias(
        "at"
    )
    splits = archives.where("length > 0").select("path", split_offsets)
    repartitioned = splits.repartition(
        get_target_parallelism(archives.sparkSession), "path", "at"
    )
    return repartitioned.mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))


class WarcRecord(NamedTuple):
    """A record's header fields (keyed by lowercase name), its block, and the next member's offset."""

    fields: dict[str, str]
    block: bytes
    end: int


class WarcReader:
    """Finds and decodes the records in an open WARC file."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._buffer, self._buffer_start = b"", 0

    def owned(self, start: int, stop: int) -> Iterator[tuple[int, WarcRecord | None]]:
        """Yield ``(offset, record)`` for each record that starts in a split; ``None`` if corrupt.

        The next split cannot verify the boundaries of records just before corrupt data, so this
        split, which knows their offsets, reads those as well.
        """
        offset = self._scan(start, stop) if start else 0
        while offset < self._size and (
            offset < stop or not self._is_certain_start(offset)
        ):
            record = self._decode(offset)
            yield offset, record
            offset = record.end if record else self._scan(offset + 1, stop)

    def _scan(self, start: int, stop: int) -> int:
        """Return the first verified record boundary in a range, or the file size if there is none."""
        for window_start in range(start, min(stop, self._size), DECODE_BYTES):
            window = self._read(
                window_start,
                min(DECODE_BYTES, stop - window_start) + len(GZIP_MAGIC) - 1,
            )
            for candidate in re.finditer(GZIP_MAGIC, window):
                if self._is_certain_start(window_start + candidate.start()):
                    return window_start + candidate.start()
        return self._size

    def _is_certain_start(self, candidate: int) -> bool:
        """Check that consecutive records decode from this offset far enough to rule out nesting.

        An archive nested in a payload is incompressible, so its members are stored verbatim and
        decode successfully. However, they cannot span more than one stored block or reach the end
        of the file.
        """
        offset = candidate
        while offset < self._size and offset - candidate <= MAX_STORED_BLOCK_BYTES:
            if not (record := self._decode(offset)):
                return False
            offset = record.end
        return True

    def _decode(self, offset: int) -> WarcRecord | None:
        """Decode the record at ``offset``; ``None`` if its version, checksum or length is invalid."""
        decoder = zlib.decompressobj(GZIP_FORMAT)
        content = bytearray()
        while not decoder.eof:
            compressed = self._read(offset, DECODE_BYTES)
            offset += len(compressed)
            try:
                content += decoder.decompress(compressed)
            except zlib.error:
                return None
            if not compressed or not b"WARC/1.".startswith(content[:7]):
                return None
        fields, body = _split_header(bytes(content))
        length = _parse_int64(fields.get("content-length"))
        if length is None or body[length:] != BLANK_LINE:
            return None
        return WarcRecord(fields, body[:length], offset - len(decoder.unused_data))

    def _read(self, offset: int, length: int) -> bytes:
        length = min(length, self._size - offset)
        if not 0 <= offset - self._buffer_start <= len(self._buffer) - length:
            self._buffer, self._buffer_start = (
                self._file.read_at(READ_BYTES, offset),
                offset,
            )
        return self._buffer[
            offset - self._buffer_start : offset - self._buffer_start + length
        ]


def _with_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Set ``refers_to`` to each duplicate's canonical page id. Groups digests, not payloads."""
    payload = null_to_empty("html").cast("binary").alias("payload")
    records = pages.select(col("page_id").cast("bigint"), "url", payload)
    records = records.withColumn("digest", sha1("payload"))
    canonical_pages = (
        records.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("refers_to"), count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    joined = join_broadcast_or_salted(
        records, canonical_pages, ["digest"], ["page_id", "url"], "left"
    )
    return joined.withColumn("refers_to", nullif("refers_to", "page_id"))


def _encode_member(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    refers_to: int | None,
) -> bytes:
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(date, page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": url
        and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _encode_header("HTTP/1.1 200 OK", http_headers)
    if refers_to is None:
        block += payload
    else:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(date, refers_to, digest)
        fields["WARC-Refers-To-Page-ID"] = refers_to
    header = _encode_header("WARC/1.1", fields | {"Content-Length": len(block)})
    return zlib.compress(header + block + BLANK_LINE, COMPRESSION_LEVEL, GZIP_FORMAT)


def _record_id(date: str, page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{date} {page_id} {digest}').urn}>"


def _encode_header(start_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + BLANK_LINE


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, body


def _record_to_row(record: WarcRecord | None) -> dict:
    if record is None:
        return {"record_type": "damaged"}
    get_field = record.fields.get
    is_http = get_field("content-type", "").startswith("application/http")
    http_headers, payload = (
        _split_header(record.block) if is_http else ({}, record.block)
    )
    return {
        "record_type": get_field("warc-type"),
        "page_id": _parse_int64(get_field("warc-page-id")),
        "url": get_field("warc-target-uri"),
        "date": get_field("warc-date"),
        "refers_to": _parse_int64(get_field("warc-refers-to-page-id")),
        "stated_bytes": _parse_int64(http_headers.get("content-length")),
        "stated_digest": _sha1_digest_to_hex(get_field("warc-payload-digest", "")),
        "payload": None if get_field("warc-type") == "revisit" else payload,
    }


def _parse_int64(text: str | None) -> int | None:
    is_number = text and re.fullmatch(r"-?[0-9]{1,19}", text)
    return int(text) if is_number and -(2**63) <= int(text) < 2**63 else None


def _sha1_digest_to_hex(labelled_digest: str) -> str | None:
    match = re.fullmatch(r"(?i)sha1:(?:([a-z2-7]{32})|([0-9a-f]{40}))", labelled_digest)
    return match and (
        base64.b32decode(match[1].upper()).hex() if match[1] else match[2].lower()
    )

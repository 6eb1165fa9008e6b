"""The pages, URLs and corrupt archives in these tests are synthetic."""

import gzip
import hashlib

import pyarrow as pa
import pytest

from cellframe.llm import warc
from tests.llm.corpus import edge_case_texts, random_text
from tests.support import create_df


def pages(spark, rows):
    df = create_df(spark, rows, "page_id bigint, url string, html string")
    return df.selectExpr(
        "*", "1 AS payload", "2 AS digest", "3 AS refers_to"
    ).repartition(3)


def make_gzip_member(block, level=6):
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n" % len(
        block
    )
    return gzip.compress(header + block + b"\r\n\r\n", level)


def read_blocks_by_range(data, split_bytes):
    records_by_split = (
        warc.WarcReader(pa.BufferReader(data)).owned(start, start + split_bytes)
        for start in range(0, len(data), split_bytes)
    )
    return [
        record and record.block for records in records_by_split for _, record in records
    ]


def test_round_trip_with_small_splits(spark, rng, tmp_path):
    htmls = [
        *edge_case_texts(),
        "a\r\n\r\nWARC/1.1\r\n",
        *(random_text(rng, 200) for _ in range(300)),
    ]
    rows = [(n - 3, f"http://example.org/é{n}", html) for n, html in enumerate(htmls)]
    pages_df = pages(spark, rows)
    manifest = warc.write_archives(
        pages_df, output_dir=str(tmp_path), archive_bytes=10**5
    )
    records = warc.read_archives(manifest, split_bytes=7001).collect()

    def expected_record(page_id, url, html):
        payload = (html or "").encode()
        return page_id, url, payload, len(payload), hashlib.sha1(payload).hexdigest()

    actual = [
        (r.page_id, r.url, r.payload, r.stated_bytes, r.stated_digest) for r in records
    ]
    assert sorted(actual) == [expected_record(*row) for row in rows]
    files = list((tmp_path / "archives").iterdir())
    assert len(files) > 3 and all(
        gzip.decompress(f.read_bytes())[:8] == b"WARC/1.1" for f in files
    )
    archives_df = warc.list_archives(spark, f"{tmp_path}/archives")
    assert warc.read_archives(archives_df).count() == len(rows)


@pytest.mark.usefixtures("no_broadcast")
def test_large_duplicate_payloads_become_revisits_of_max_page_id(spark):
    large, small = "é" * 500, "x" * 999
    rows = [
        (1, None, large),
        (7, "u", large),
        (7, "u", large),
        (None, "a b\r\nX: y", large),
    ]
    rows += [(2, "u", small), (3, "u", small)]
    records = warc.read_archives(warc.write_archives(pages(spark, rows))).orderBy(
        "page_id"
    )
    actual = records.select(
        "page_id", "url", "record_type", "refers_to", "stated_bytes"
    )
    assert actual.collect() == [
        (None, "a%20b%0D%0AX:%20y", "revisit", 7, 1000),
        (1, None, "revisit", 7, 1000),
        (2, "u", "response", None, 999),
        (3, "u", "response", None, 999),
        (7, "u", "response", None, 1000),
        (7, "u", "response", None, 1000),
    ]


@pytest.mark.parametrize("split", [1, 2, 50, 10**6])
def test_each_record_is_read_exactly_once_for_any_split_size(split):
    blocks = [b"", b"\x1f\x8b\x08" * 9, b"last"]
    assert (
        read_blocks_by_range(
            b"".join(make_gzip_member(block, 0) for block in blocks), split
        )
        == blocks
    )


@pytest.mark.parametrize("split", [997, 30_000, 70_001])
def test_archive_nested_in_payload_is_not_parsed_as_records(rng, split):
    nested_archive = b"".join(make_gzip_member(rng.randbytes(900)) for _ in range(150))
    blocks = [b"before", nested_archive, nested_archive[:4000], b"after"]
    assert (
        read_blocks_by_range(
            b"".join(make_gzip_member(block, 0) for block in blocks), split
        )
        == blocks
    )


@pytest.mark.parametrize("split", [5003, 90_000, 10**6])
def test_corrupt_record_does_not_affect_other_records(rng, split):
    blocks = [rng.randbytes(1000) for _ in range(300)]
    members = [make_gzip_member(block) for block in blocks]
    members[120] = members[120][:500] + b"\0\0\0\0" + members[120][504:]
    members[-1] = members[-1][:-9]
    expected = [*blocks[:120], None, *blocks[121:-1], None]
    assert read_blocks_by_range(b"".join(members), split) == expected


def test_handles_empty_input(spark):
    assert warc.read_archives(warc.write_archives(pages(spark, []))).collect() == []

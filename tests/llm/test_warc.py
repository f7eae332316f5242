"""Tests that archives are valid WARC and that chunked writes and reads round-trip exactly."""

import base64
import gzip
import hashlib
import io
import tracemalloc
from collections import defaultdict
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from starmart.llm.warc import (
    extract_archived_pages,
    deduplicate_and_sort_chunks,
    build_page_chunks,
    read_archives,
    warc_round_trip,
    write_archives,
)
from starmart.llm.warc_records import WarcError, read_records, write_records
from starmart.sql_definitions import build_sql_query
from tests.llm.support import create_documents_df, prose
from tests.support import assert_same_rows, run_duckdb_query

PAGES_SCHEMA = "page_id long, url string, html string"
# Synthetic record that simulates the output of a third-party WARC writer.
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:x:1>\r\n"
    b"WARC-Date: 2020-01-01T00:00:00Z\r\nContent-Length: %d\r\n\r\n"
)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_sample_pages_match_sql_reference(spark, sample_dir):
    pages_cte = f"WITH pages AS (FROM '{sample_dir}/pages.parquet')"
    expected = run_duckdb_query(
        sample_dir, f"{pages_cte} FROM ({build_sql_query('warc_round_trip')})"
    )
    assert_same_rows(warc_round_trip(spark, sample_dir), expected)


def test_edge_case_pages_round_trip_with_revisits_and_running_digests(spark, tmp_path):
    long_text = prose(1, 150_000, "cc")
    warc_like_text = "\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n"
    rows = [
        (1, None, None),
        (2, "http://example.org/a b\r\nWARC-Type: x", ""),
        (3, "http://example.org/ü", long_text),
        (4, "", long_text),
        (None, "", long_text),
        *[(5, "http://example.org/", warc_like_text)] * 2,
    ]
    archive_dir = str(tmp_path / "a folder")
    assert (
        write_archives(
            build_page_chunks(
                create_documents_df(spark, rows, PAGES_SCHEMA), chunk_bytes=999
            ),
            archive_dir,
        )
        == 7
    )
    chunks_df = read_archives(spark, archive_dir, chunk_bytes=100_001)

    empty, large, small = (
        (len(p), digest(p)) for p in (b"", long_text.encode(), warc_like_text.encode())
    )
    responses = [(2, *empty), (4, *large), (5, *small), (5, *small)]
    revisits = [
        (1, *empty, "revisit", 2),
        (3, *large, "revisit", 4),
        (None, *large, "revisit", 4),
    ]
    expected = [(*row, "response", None) for row in responses] + revisits
    assert_same_rows(extract_archived_pages(chunks_df), expected)

    payloads, urls = defaultdict(bytes), {}
    for chunk in sorted(
        chunks_df.filter("page_id < 5").collect(), key=lambda row: row.chunk_no
    ):
        payloads[chunk.page_id] += chunk.data
        urls[chunk.page_id] = chunk.url
        assert len(chunk.data) <= 100_001
        assert chunk.running_digest == digest(payloads[chunk.page_id])
    assert payloads == {1: b"", 2: b"", 3: b"", 4: long_text.encode()}
    assert (
        urls[1] == "about:blank"
        and urls[2] == "http://example.org/a%20b%0D%0AWARC-Type:%20x"
    )


def test_out_of_order_chunks_produce_standard_warc_layout(spark, tmp_path):
    pages_df = create_documents_df(
        spark, [(n, "http://example.org/", "<p>hi</p>") for n in (1, 2)], PAGES_SCHEMA
    )
    chunks_df = build_page_chunks(
        pages_df, datetime(2025, 1, 2, tzinfo=UTC), 10, chunk_bytes=2
    )
    first_page_df = chunks_df.filter("page_id = 1")
    write_archives(
        deduplicate_and_sort_chunks(
            first_page_df.union(first_page_df).orderBy(F.rand(1))
        ),
        str(tmp_path),
    )
    (archive_path,) = tmp_path.glob("*.warc.gz")
    lines = gzip.decompress(archive_path.read_bytes()).decode().split("\r\n")
    assert lines.pop(2).startswith("WARC-Record-ID: <urn:uuid:")
    assert lines == [
        "WARC/1.1",
        "WARC-Type: response",
        "WARC-Date: 2025-01-02T00:00:00Z",
        "WARC-Target-URI: http://example.org/",
        "WARC-Page-ID: 1",
        f"WARC-Payload-Digest: sha1:{digest(b'<p>hi</p>')}",
        "Content-Type: application/http; msgtype=response",
        "Content-Length: 68",
        "",
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        *["", "<p>hi</p>", "", ""],
    ]
    with pytest.raises(FileExistsError):
        write_archives(chunks_df, str(tmp_path))

    # Corrupt the payload to trigger a digest mismatch.
    archive_path.write_bytes(
        gzip.compress(
            gzip.decompress(archive_path.read_bytes()).replace(b"hi<", b"ho<")
        )
    )
    with pytest.raises(
        PythonException, match="warc.gz: the payload .* does not match its digest"
    ):
        read_archives(spark, str(tmp_path)).collect()


def test_copying_third_party_archive_preserves_http_messages(spark, tmp_path):
    # Synthetic HTTP messages.
    request_headers = b"GET /gone HTTP/1.1\r\nHost: example.org\r\n\r\n"
    response_headers = (
        b"HTTP/1.0 404 Not Found\r\nContent-Encoding: gzip\r\nX-Name: \xe9\r\n\r\n"
    )
    records = [
        (b"request", b"application/http; msgtype=request", request_headers),
        (
            b"response",
            b"application/http; msgtype=response",
            response_headers + gzip.compress(b"gone"),
        ),
        (b"response", b"text/dns", b"example.org. 60 IN A 192.0.2.1"),
    ]
    suffix_template = b"Content-Type: %s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
    suffixes = [
        suffix_template % (content_type, len(block), block)
        for _, content_type, block in records
    ]
    prefix_template = b"WARC/1.0\r\nWARC-Type: %s\r\nWARC-Record-ID: <urn:x:%d>\r\n"
    prefixes = [
        prefix_template % (record_type, n)
        for n, (record_type, _, _) in enumerate(records)
    ]
    (source_dir := tmp_path / "source").mkdir()
    (source_dir / "crawl.warc").write_bytes(
        b"".join(a + b for a, b in zip(prefixes, suffixes))
    )

    chunks_df = read_archives(spark, str(source_dir), chunk_bytes=7)
    write_archives(chunks_df, str(tmp_path / "copy"))
    (copy_path,) = (tmp_path / "copy").glob("*.warc.gz")
    assert all(suffix in gzip.decompress(copy_path.read_bytes()) for suffix in suffixes)
    expected_statuses = [("urn:x:0", None), ("urn:x:1", 404), ("urn:x:2", None)]
    assert_same_rows(
        chunks_df.select("record_id", "http_status").distinct(), expected_statuses
    )


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive_dir = str(tmp_path / "archives")
    assert (
        write_archives(
            build_page_chunks(create_documents_df(spark, [], PAGES_SCHEMA)), archive_dir
        )
        == 0
    )
    assert extract_archived_pages(read_archives(spark, archive_dir)).collect() == []


def test_copies_large_record_with_bounded_memory(tmp_path):
    size = 40 << 20
    source = io.BytesIO(gzip.compress(THIRD_PARTY_WARC % size + bytes(size), 1))
    tracemalloc.start()
    with open(tmp_path / "copy.warc.gz", "wb") as copy_file:
        write_records(
            (chunk for chunk, _ in read_records(gzip.open(source), 1 << 16)), copy_file
        )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 2 << 20
    with gzip.open(tmp_path / "copy.warc.gz") as copy_file:
        ((chunk, running_digest),) = read_records(copy_file, size)
    assert (chunk.record_id, running_digest) == ("urn:x:1", digest(bytes(size)))


def test_rejects_incomplete_records():
    with pytest.raises(WarcError, match="3 of 5 bytes"):
        list(read_records(io.BytesIO(THIRD_PARTY_WARC % 5 + b"abc"), 2))
    chunks = [
        chunk
        for chunk, _ in read_records(io.BytesIO(THIRD_PARTY_WARC % 5 + b"abcde"), 2)
    ]
    with pytest.raises(WarcError, match="chunk 1 of urn:x:1"):
        write_records(chunks[::2], io.BytesIO())

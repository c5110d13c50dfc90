"""Tests for WARC archives: lossless round trips, revisit records and corruption handling."""

import base64
import gzip
import hashlib
import io
import random

import pytest

from tests.llm.texts import EDGE_CASE_TEXTS, documents, random_text
from tickloom.llm.corpus import read_corpus
from tickloom.llm.queries import warc_round_trip
from tickloom.llm.warc import list_archives, read_archives, write_archives
from tickloom.llm.warc_format import encode_gzip_member, read_records

PAGES_SCHEMA = "page_id long, url string, html string"


def sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def resource(payload: bytes) -> bytes:
    headers = {"WARC-Type": "resource", "WARC-Payload-Digest": f"sha1:{sha1(payload)}"}
    return encode_gzip_member(headers, payload, 1)


def make_corrupt_record(old: bytes, new: bytes) -> bytes:
    """A deliberately corrupted record, made up for the test, in a sound gzip member."""
    return gzip.compress(gzip.decompress(resource(b"middle")).replace(old, new))


def test_sample_pages_round_trip(spark, sample_corpus):
    pages = sorted(read_corpus(spark, sample_corpus, "pages").collect())
    payloads = [(page.page_id, page.html.encode()) for page in pages]
    expected = [
        (page_id, len(html), sha1(html), "response", None, None)
        for page_id, html in payloads
    ]
    assert (
        sorted(map(tuple, warc_round_trip(spark, sample_corpus).collect())) == expected
    )


@pytest.mark.parametrize("min_bytes", [0, 5])
def test_edge_case_pages_round_trip_with_duplicates_as_revisits(
    spark, small_tasks, tmp_path, min_bytes
):
    texts = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
        random_text(0, 300_000),
    ] * 2
    urls = [
        None,
        "http://a.example/é x\r\nWARC-Type: forged",
        "http://a.example/?q=%20#top",
    ]
    rows = [(9 - i, urls[i % 3], text) for i, text in enumerate(texts)]
    pages = documents(spark, [*rows, (None, None, "x")], PAGES_SCHEMA)
    folder = tmp_path / "web 100%"
    write_archives(pages, str(folder), min_revisit_bytes=min_bytes)
    records = (
        read_archives(list_archives(spark, str(folder))).orderBy("page_id").collect()
    )

    original_ids = {}
    for record, (page_id, _, html) in zip(records, reversed(rows), strict=True):
        payload = (html or "").encode()
        original_id = (
            original_ids.setdefault(payload, page_id)
            if len(payload) >= min_bytes
            else page_id
        )
        expected = (
            ("response", None, payload)
            if original_id == page_id
            else ("revisit", original_id, None)
        )
        assert (record.record_type, record.refers_to, record.payload) == expected
        assert (record.payload_bytes, record.payload_digest) == (
            len(payload),
            sha1(payload),
        )
        assert (record.page_id, record.error) == (page_id, None)
    escaped_url = "http://a.example/%C3%A9%20x%0D%0AWARC-Type:%20forged"
    assert {record.url for record in records} == {"about:blank", escaped_url, urls[2]}

    archive = (folder / records[3].path.rpartition("/")[2]).read_bytes()
    header = gzip.decompress(archive[records[3].offset :]).partition(b"\r\n\r\n")[0]
    assert (
        header.startswith(b"WARC/1.1\r\n") and records[3].record_id.encode() in header
    )
    with pytest.raises(FileExistsError):
        write_archives(pages, str(folder))


@pytest.mark.parametrize("copies", [0, 2])
def test_empty_input_and_duplicate_rows_round_trip(spark, tmp_path, copies):
    archives = write_archives(
        documents(spark, [(1, "u", "h")] * copies, PAGES_SCHEMA), str(tmp_path)
    )
    assert [row.payload for row in read_archives(archives).collect()] == [b"h"] * copies


@pytest.mark.parametrize(
    ("damaged", "complaint"),
    [
        (make_corrupt_record(b"middle", b"muddle"), "block digest"),
        (
            make_corrupt_record(b"Payload-Digest: sha1:", b"Payload-Digest: sha1:A"),
            "payload digest",
        ),
        (make_corrupt_record(b"Length: 6", b"Length: 5"), "Content-Length"),
        (make_corrupt_record(b"Length: 6", b"Length: 99"), "Content-Length"),
        (make_corrupt_record(b"WARC/1.1", b"HTTP/1.1"), "WARC header"),
        (resource(b"middle")[:-8] + bytes(8), "incorrect data check"),
        (resource(b"middle")[:40], ""),
        (random.Random(0).randbytes(50_000), "header check"),
    ],
    ids=["block", "payload", "short", "long", "foreign", "checksum", "cut", "noise"],
)
def test_reader_reports_corruption_once_and_continues(damaged, complaint):
    first, corrupt, last = read_records(
        io.BytesIO(resource(b"first") + damaged + resource(b"last"))
    )
    assert (first.payload, first.error, last.payload, last.error) == (
        b"first",
        None,
        b"last",
        None,
    )
    assert complaint in corrupt.error and corrupt.offset == len(resource(b"first"))


def test_reads_complete_records_from_truncated_archive():
    complete, truncated = read_records(
        io.BytesIO(resource(bytes(5_000_000)) + resource(b"last")[:-3])
    )
    assert complete.payload == bytes(5_000_000) and "ends within" in truncated.error

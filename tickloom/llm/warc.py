"""Write web pages to WARC archives and read them back.

Tasks stream the archives through Arrow's file systems, so the folder may be on a shared mount, on
HDFS or in an object store.
"""

import io
import os
import re
import string
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    regexp_extract,
    sha2,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.llm.corpus import text_or_empty
from tickloom.llm.warc_format import (
    Record,
    digest,
    encode_header_block,
    encode_gzip_member,
    read_records,
)
from tickloom.operators.joins import lookup_join
from tickloom.session import shuffle_partitions
from tickloom.storage import list_child_names, qualify_uri, make_checkpointer

_PAGE_URN = "urn:x-page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_CHARACTERS = string.punctuation.replace("<", "").replace(">", "")
_BYTES_PER_RECORD = 512
_BATCH_BYTES = 2**23
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to_id": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
    archive_bytes: int = 2**28,
    gzip_level: int = 4,
) -> DataFrame:
    """Write one WARC record per page to a new folder and return the ``path`` of each archive.

    The payload is ``html`` encoded as UTF-8, and ``date`` is the capture time. Identical payloads
    of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ``page_id``
    becomes a response record, and the others become revisit records that refer to it and store no
    payload. Each archive holds up to about ``archive_bytes`` before compression. Archives get their
    final name only once complete, and a retried task overwrites the same file, so executor loss
    leaves no partial or duplicate records.

    Null html becomes an empty payload, a null url becomes ``about:blank``, and invalid URI
    characters are percent-encoded. Rows with a null ``page_id`` are dropped, duplicate input rows
    are each written, and other columns are ignored.
    """
    spark = pages.sparkSession
    if list_child_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty.")
    checkpoint = make_checkpointer(spark, "warc-index")
    payload = text_or_empty("html").cast("binary")
    hashed_pages = pages.where(col("page_id").isNotNull()).select(
        col("page_id").cast("long").alias("page_id"),
        coalesce(col("url").cast("binary"), lit(b"about:blank")).alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("content"),
    )
    payload_stats = checkpoint(
        hashed_pages.groupBy("content", length("payload").alias("size")).agg(
            F.min("page_id").alias("original"), count("*").alias("pages")
        )
    )
    total_bytes = (
        payload_stats.agg(
            F.sum(col("size") + col("pages") * _BYTES_PER_RECORD)
        ).first()[0]
        or 0
    )
    duplicates = payload_stats.where(
        (col("pages") > 1) & (col("size") >= min_revisit_bytes)
    )
    records = (
        lookup_join(
            hashed_pages,
            duplicates.select("content", "original"),
            ["content"],
            "page_id",
            "left",
        )
        .select("page_id", "url", "payload", "original")
        .repartition(
            max(shuffle_partitions(spark), total_bytes // archive_bytes + 1), "page_id"
        )
        .sortWithinPartitions("page_id")
    )
    write_partition = partial(
        _write_archive, qualify_uri(spark, folder), date, gzip_level
    )
    return checkpoint(records.mapInArrow(write_partition, "path string, records long"))


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.warc.gz`` file under ``folder``."""
    options = {"pathGlobFilter": "*.warc.gz", "recursiveFileLookup": True}
    return (
        spark.read.format("binaryFile").options(**options).load(folder).select("path")
    )


def read_archives(archives: DataFrame) -> DataFrame:
    """Read each archive in the ``path`` column in a single pass, returning one row per record.

    Block and payload digests are verified. A digest mismatch or corrupt byte range produces a row
    with an ``error`` instead of failing the job. ``payload`` is the HTTP body as stored. Revisit
    records have no payload, but report the original's ``payload_bytes`` and ``payload_digest``.
    ``page_id`` and ``refers_to`` are populated for records written by :func:`write_archives`.
    """

    def extract_page_id(id_column: str):
        return regexp_extract(id_column, f"^<{_PAGE_URN}(-?[0-9]+)>$", 1).try_cast(
            "long"
        )

    paths = (
        archives.select("path")
        .dropna()
        .repartition(shuffle_partitions(archives.sparkSession))
    )
    records = paths.mapInArrow(_read_archives, from_arrow_schema(_RECORD_SCHEMA))
    return records.withColumns(
        {
            "page_id": extract_page_id("record_id"),
            "refers_to": extract_page_id("refers_to_id"),
        }
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(), os.path.normpath(re.sub("^file:/*", "/", uri))
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@"))


def _write_archive(
    folder: str, date: str, gzip_level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
    members = (
        _encode_page_record(*(value.as_py() for value in row), date, gzip_level)
        for row in rows
    )
    if (first_member := next(members, None)) is None:
        return
    filesystem, output_dir = _resolve_filesystem(folder)
    filename = f"part-{TaskContext.get().partitionId():05}.warc.gz"
    temp_path = f"{output_dir}/.{uuid.uuid4().hex}.open"
    record_count = 1
    filesystem.create_dir(output_dir)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as archive:
        archive.write(first_member)
        for record_count, member in enumerate(members, 2):
            archive.write(member)
    filesystem.move(temp_path, f"{output_dir}/{filename}")
    yield pa.record_batch({"path": [f"{folder}/{filename}"], "records": [record_count]})


def _encode_page_record(
    page_id: int,
    url: bytes,
    payload: bytes,
    original_id: int | None,
    date: str,
    gzip_level: int,
) -> bytes:
    is_revisit = original_id not in (None, page_id)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{_PAGE_URN}{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=_URI_CHARACTERS),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
    }
    if is_revisit:
        headers |= {
            "WARC-Refers-To": f"<{_PAGE_URN}{original_id}>",
            "WARC-Profile": _REVISIT_PROFILE,
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_head = encode_header_block("HTTP/1.1 200 OK", http_headers)
    return encode_gzip_member(
        headers, http_head if is_revisit else http_head + payload, gzip_level
    )


def _read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        filesystem, resolved_path = _resolve_filesystem(path)
        with io.BufferedReader(
            filesystem.open_input_file(resolved_path), _BATCH_BYTES
        ) as archive:
            yield from _to_record_batches(
                _record_to_row(path, record) for record in read_records(archive)
            )


def _record_to_row(path: str, record: Record) -> dict:
    get_header = record.headers.get
    payload = None if get_header("warc-type") == "revisit" else record.payload
    length_match = re.fullmatch(
        "[0-9]{1,18}", record.http_headers.get("content-length", "")
    )
    return {
        "path": path,
        "offset": record.offset,
        "record_id": get_header("warc-record-id"),
        "record_type": get_header("warc-type"),
        "url": get_header("warc-target-uri"),
        "date": get_header("warc-date"),
        "refers_to_id": get_header("warc-refers-to"),
        "payload_digest": get_header("warc-payload-digest", "").partition(":")[2]
        or None,
        "payload_bytes": (
            len(payload)
            if payload is not None
            else length_match and int(length_match[0])
        ),
        "payload": payload,
        "error": record.error,
    }


def _to_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row["payload"] or b"") + _BYTES_PER_RECORD
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)

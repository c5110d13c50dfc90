"""Encode and parse WARC 1.1 records, with one gzip member per record."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 2**14
_INFLATE_BYTES = 2**20
_MAX_HEADER_BYTES = 2**24


class Record(NamedTuple):
    """A parsed WARC record with lowercase header names and any parsing or validation error."""

    offset: int
    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes | None
    error: str | None


class _CorruptMemberError(ValueError):
    """Raised when a gzip member cannot be parsed as exactly one complete record."""


def digest(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of ``content``."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_header_block(start_line: str, headers: Mapping[str, object]) -> bytes:
    """Encode a WARC or HTTP header block, including the terminating blank line."""
    lines = [start_line, *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def encode_gzip_member(
    headers: Mapping[str, object], block: bytes, gzip_level: int
) -> bytes:
    """Encode a record as one gzip member, adding the block's length and digest to the headers."""
    block_headers = {
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    record = (
        encode_header_block("WARC/1.1", {**headers, **block_headers})
        + block
        + _BLANK_LINE
    )
    return zlib.compress(record, gzip_level, _GZIP_WBITS)


def read_records(archive: BinaryIO) -> Iterator[Record]:
    """Read an archive sequentially, keeping one record in memory at a time.

    Each corrupt byte range yields one error record, and reading resumes at the next valid member.
    """
    reader = _GzipMemberReader(archive)
    is_recovering = False
    while reader.next_member():
        offset = reader.member_offset
        try:
            headers, block = _read_headers_and_block(reader)
        except (_CorruptMemberError, zlib.error) as exc:
            if not is_recovering:
                yield Record(offset, {}, {}, None, str(exc))
            is_recovering = True
            reader.skip_to_next_magic()
        else:
            is_recovering = False
            yield _verify_record(offset, headers, block)


class _GzipMemberReader:
    """Streaming reader that decompresses consecutive gzip members on demand."""

    def __init__(self, archive: BinaryIO):
        self._archive, self._input = archive, b""

    def next_member(self) -> bool:
        self._input = self._input or self._archive.read(_READ_BYTES)
        self.member_offset = self._archive.tell() - len(self._input)
        self._inflater, self._output = zlib.decompressobj(_GZIP_WBITS), bytearray()
        return bool(self._input)

    def read(self, size: int) -> bytes:
        """Read the next ``size`` decompressed bytes, or fewer at the end of the member."""
        while len(self._output) < size and self._inflate():
            pass
        data = bytes(self._output[:size])
        del self._output[:size]
        return data

    def read_head(self) -> bytes:
        """Read a header block, up to and including the next blank line."""
        while (end := self._output.find(_BLANK_LINE)) < 0:
            if len(self._output) > _MAX_HEADER_BYTES or not self._inflate():
                raise _CorruptMemberError("the record's header does not end")
        return self.read(end + len(_BLANK_LINE))

    def skip_to_next_magic(self) -> None:
        self._archive.seek(self.member_offset + 1)
        buffer = self._input = b""
        while chunk := self._archive.read(_READ_BYTES):
            buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
            if (start := buffer.find(_GZIP_MAGIC)) >= 0:
                self._input = buffer[start:]
                return

    def _inflate(self) -> bool:
        if self._inflater.eof:
            return False
        compressed = self._input or self._archive.read(_READ_BYTES)
        if not compressed:
            raise _CorruptMemberError("the archive ends within a record")
        self._output += self._inflater.decompress(compressed, _INFLATE_BYTES)
        at_member_end = self._inflater.eof
        self._input = (
            self._inflater.unused_data
            if at_member_end
            else self._inflater.unconsumed_tail
        )
        return True


def _read_headers_and_block(reader: _GzipMemberReader) -> tuple[dict[str, str], bytes]:
    header_block = reader.read_head()
    headers = _parse_headers(header_block)
    length = headers.get("content-length", "")
    if (
        not header_block.startswith(b"WARC/")
        or not length.isdecimal()
        or len(length) > 18
    ):
        raise _CorruptMemberError("the member does not start with a WARC header")
    block = reader.read(int(length))
    if reader.read(len(_BLANK_LINE) + 1) != _BLANK_LINE:
        raise _CorruptMemberError("the member does not end where Content-Length says")
    return headers, block


def _parse_headers(header_block: bytes) -> dict[str, str]:
    unfolded = (
        header_block.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, colon, value in fields if colon}


def _verify_record(offset: int, headers: dict[str, str], block: bytes) -> Record:
    http_head, payload = b"", block
    if headers.get("content-type", "").startswith("application/http"):
        http_head, _, payload = block.partition(_BLANK_LINE)
    # Revisit and truncated records lack the full payload, so their payload digest cannot be checked.
    has_full_payload = (
        headers.get("warc-type") != "revisit" and "warc-truncated" not in headers
    )
    error = None
    if not _digest_matches(headers.get("warc-block-digest"), block):
        error = "the block digest does not match"
    elif has_full_payload and not _digest_matches(
        headers.get("warc-payload-digest"), payload
    ):
        error = "the payload digest does not match"
    return Record(offset, headers, _parse_headers(http_head), payload, error)


def _digest_matches(labelled_digest: str | None, content: bytes) -> bool:
    if labelled_digest is None:
        return True
    algorithm, _, expected = labelled_digest.lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    actual = hashlib.new(algorithm, content).digest()
    actual_base32 = base64.b32encode(actual).decode().lower().rstrip("=")
    return expected.rstrip("=") in (actual_base32, actual.hex())

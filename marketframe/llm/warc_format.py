"""WARC file format (ISO 28500): serialize records and recover valid ones from corrupt files."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

BLANK_LINE = b"\r\n\r\n"

# Larger lengths are treated as corrupt, so that one wrong digit can't exhaust a task's memory.
MAX_RECORD_BYTES = 1 << 30

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_MAX_START_MARKER_BYTES = len(b"WARC/1.1\r\n")
_MAX_HEADER_BYTES = 1 << 22
_CHUNK_BYTES = 1 << 13


class Record(NamedTuple):
    """A validated record, with its byte range or that of its enclosing gzip member."""

    offset: int
    length: int
    headers: dict[str, str]
    payload: bytes


class CorruptRange(NamedTuple):
    """A byte range containing no valid record, with its first validation error."""

    offset: int
    length: int
    reason: str


class _CorruptRecordError(Exception):
    pass


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def serialize_record(
    headers: Mapping[str, object], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialize a record, adding its content length and block digest.

    The output is a single gzip member, or uncompressed if `gzip_level` is None.
    """
    computed = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    fields = (f"{k}: {v}" for k, v in {**headers, **computed}.items() if v is not None)
    record = b"".join(
        ["\r\n".join(["WARC/1.1", *fields]).encode(), BLANK_LINE, block, BLANK_LINE]
    )
    return (
        record if gzip_level is None else zlib.compress(record, gzip_level, _GZIP_WBITS)
    )


def scan_records(
    file: BinaryIO, max_bytes: int = MAX_RECORD_BYTES
) -> Iterator[Record | CorruptRange]:
    """Yield a seekable file's valid records and corrupt ranges, which together cover every byte.

    After a validation error, scanning resumes at the next valid gzip member or uncompressed record.
    The search starts one byte into the corrupt record, since its declared length may be wrong.
    """
    size, offset, corrupt_range = file.seek(0, io.SEEK_END), 0, None
    while offset < size:
        try:
            records, end = _read_at(file, offset, size, max_bytes)
        except _CorruptRecordError as error:
            corrupt_range = corrupt_range or CorruptRange(offset, 0, str(error))
            offset = _find_next_record_start(file, offset + 1, size)
            continue
        if corrupt_range:
            yield corrupt_range._replace(length=offset - corrupt_range.offset)
        yield from (Record(offset, end - offset, *record) for record in records)
        offset, corrupt_range = end, None
    if corrupt_range:
        yield corrupt_range._replace(length=size - corrupt_range.offset)


def _find_next_record_start(file: BinaryIO, offset: int, size: int) -> int:
    for start in range(offset, size, _CHUNK_BYTES):
        file.seek(start)
        if match := _RECORD_START.search(
            file.read(_CHUNK_BYTES + _MAX_START_MARKER_BYTES)
        ):
            return start + match.start()
    return size


def _read_at(
    file: BinaryIO, offset: int, size: int, max_bytes: int
) -> tuple[list[tuple], int]:
    """Read one uncompressed record or gzip member, and return the records and the end offset."""
    file.seek(offset)
    is_gzip = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    file.seek(offset)
    if not is_gzip:
        return [_read_record(file, size, max_bytes)], file.tell()
    content = _inflate_member(file, max_bytes)
    member = io.BytesIO(content)
    records = [_read_record(member, len(content), max_bytes)]
    while member.tell() < len(content):
        records.append(_read_record(member, len(content), max_bytes))
    return records, file.tell()


def _inflate_member(file: BinaryIO, max_bytes: int) -> bytes:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    while not decompressor.eof:
        if not (chunk := file.read(_CHUNK_BYTES)):
            raise _CorruptRecordError("the gzip member is cut off")
        try:
            content += decompressor.decompress(chunk)
        except zlib.error as error:
            raise _CorruptRecordError("the gzip member is corrupt") from error
        if len(content) > max_bytes:
            raise _CorruptRecordError("the record is too large")
    file.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return bytes(content)


def _read_record(
    file: BinaryIO, size: int, max_bytes: int
) -> tuple[dict[str, str], bytes]:
    headers = _read_headers(file)
    if "warc-type" not in headers or "warc-record-id" not in headers:
        raise _CorruptRecordError("a mandatory header is missing")
    if not re.fullmatch(r"[0-9]{1,18}", headers.get("content-length", "")):
        raise _CorruptRecordError("the content length is unreadable")
    length = int(headers["content-length"])
    if file.tell() + length + len(BLANK_LINE) > size:
        raise _CorruptRecordError("the record is cut off")
    if length > max_bytes:
        raise _CorruptRecordError("the record is too large")
    block = file.read(length)
    if file.read(len(BLANK_LINE)) != BLANK_LINE:
        raise _CorruptRecordError("the record doesn't end where its length says")
    _check_digest(headers, "warc-block-digest", block)

    is_http = headers.get("content-type", "").startswith("application/http")
    http_header, _, payload = (
        block.partition(BLANK_LINE) if is_http else (b"", b"", block)
    )
    # For revisit, partial and chunked records, the payload digest doesn't cover the stored bytes.
    is_partial = "warc-truncated" in headers or "warc-segment-number" in headers
    if not (
        headers["warc-type"] == "revisit"
        or is_partial
        or b"chunked" in http_header.lower()
    ):
        _check_digest(headers, "warc-payload-digest", payload)
    return headers, payload


def _read_headers(file: BinaryIO) -> dict[str, str]:
    """Parse the header fields after the version line, lowercasing their names."""
    if not _VERSION_LINE.fullmatch(file.read(_MAX_START_MARKER_BYTES)):
        raise _CorruptRecordError("there is no version line")
    headers = {}
    name = None
    remaining_bytes = _MAX_HEADER_BYTES
    while (line := file.readline(remaining_bytes)) != b"\r\n":
        remaining_bytes -= len(line)
        text = line.decode(errors="replace")
        if name and text.startswith((" ", "\t")):
            headers[name] += f" {text.strip()}"
            continue
        name, colon, value = text.partition(":")
        name = name.lower()
        # A duplicate WARC-Type means these headers were truncated and run into the next record's.
        if (
            not colon
            or not text.endswith("\r\n")
            or (name == "warc-type" and name in headers)
        ):
            raise _CorruptRecordError("a header line is malformed")
        headers[name] = value.strip()
    return headers


def _check_digest(headers: dict[str, str], header_name: str, data: bytes) -> None:
    algorithm, _, expected = headers.get(header_name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        encoded_digests = (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        )
        if expected.rstrip("=") not in encoded_digests:
            raise _CorruptRecordError(f"{header_name} doesn't match")

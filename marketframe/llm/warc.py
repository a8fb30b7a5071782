"""Write web pages to WARC archives and read them back, skipping corrupt records.

Tasks stream the files through PyArrow, so the folder must be accessible to all executors and
supported by PyArrow: a mounted path, HDFS, S3 or Google Cloud Storage.
"""

import io
import logging
import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marketframe.files import Folder
from marketframe.llm.batches import SLICE_BYTES
from marketframe.llm.documents import text_or_empty
from marketframe.llm.steps import join_with_salting, workspace, write_step
from marketframe.llm.warc_format import (
    BLANK_LINE,
    MAX_RECORD_BYTES,
    CorruptRange,
    Record,
    serialize_record,
    scan_records,
    sha1_base32,
)

log = logging.getLogger(__name__)

_ARCHIVE_GLOB = "*.{warc,warc.gz}"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_BUFFER_BYTES = 1 << 20

_LOCATION_FIELDS = {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
_CONTENT_FIELDS = {
    "record_type": pa.string(),
    "page_id": pa.int64(),
    "url": pa.string(),
    "refers_to": pa.int64(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
    "payload": pa.binary(),
    "headers": pa.map_(pa.string(), pa.string()),
}
_SCAN_SCHEMA = pa.schema(_LOCATION_FIELDS | _CONTENT_FIELDS | {"reason": pa.string()})


@dataclass(frozen=True)
class ArchiveContents:
    """Parsed contents of an archive folder. Both tables start with `file`, `offset` and `length`.

    `records` has the `record_type`, `url`, `payload` and all `headers` of each valid record, plus
    the `page_id` and `refers_to` page ID when present. A revisit's `payload` is empty, but its
    `payload_bytes` and Base32 SHA-1 `payload_digest` describe the original payload.
    `gaps` is the quarantine log: the skipped byte ranges, each with a `reason`.
    """

    records: DataFrame
    gaps: DataFrame


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    gzip_level: int | None = 3,
) -> int:
    """Write one WARC record per row (`page_id`, `url`, `html`) and return the record count.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest ID is
    written as a response and the others as revisits of it. Null IDs sort last, and ties are broken
    by URL. Rows that match in all three columns produce identical records. A null `html` becomes
    an empty payload, and a null URL is written as `about:blank`. Whitespace and control characters
    in URLs are percent-encoded.

    Each partition writes one temporary file and renames it on completion, so tasks are safe to
    retry. Empty input writes no files. The folder must not already contain archives.
    """
    target = Folder(pages.sparkSession, folder)
    if target.matching(_ARCHIVE_GLOB):
        raise FileExistsError(f"{target.path} already holds archives")
    location = target.path
    suffix = ".warc" if gzip_level is None else ".warc.gz"
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    fs, path = _resolve_filesystem(location)
    fs.create_dir(path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        if (first_row := next(rows, None)) is None:
            return
        fs, path = _resolve_filesystem(location)
        temp_path = f"{path}/.draft-{uuid4().hex}"
        record_count = 0
        with fs.open_output_stream(temp_path, buffer_size=_BUFFER_BYTES) as file:
            for row in chain([first_row], rows):
                file.write(
                    serialize_record(*_build_page_record(date, **row), gzip_level)
                )
                record_count += 1
        fs.move(temp_path, f"{path}/part-{TaskContext.get().partitionId():06d}{suffix}")
        yield pa.record_batch({"records": [record_count]})

    page_id = F.col("page_id").cast("long")
    page = F.struct(
        page_id.isNull().alias("unnamed"), page_id.alias("id"), text_or_empty("url")
    )
    payload = text_or_empty("html").cast("binary")
    rows = pages.select(
        page.alias("page"), payload.alias("payload"), F.sha1(payload).alias("sha1")
    )
    with workspace(pages.sparkSession):
        groups = rows.groupBy("sha1").agg(
            F.count("*").alias("count"), F.min("page").alias("first")
        )
        is_revisit = (F.col("page") != F.col("first")) & (
            F.length("payload") >= min_revisit_bytes
        )
        records = join_with_salting(rows, write_step(groups), "sha1", "page").select(
            "page", "payload", F.when(is_revisit, F.col("first")).alias("original")
        )
        counts = write_step(records.mapInArrow(write_partition, "records long"))
        return counts.agg(F.sum("records")).first()[0] or 0


def read_archives(
    spark: SparkSession, folder: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> ArchiveContents:
    """Recursively read a folder's `.warc` and `.warc.gz` files. Corrupt data never fails the job.

    Each record's gzip checksum, version line, headers, length and digests are validated. Invalid
    bytes are logged and quarantined up to the next valid record. A task loads one gzip member into
    memory at a time, so files should use the standard layout of one member per record. The results
    are not cached, so every action rereads the files.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for location in (
            path for batch in batches for path in batch["path"].to_pylist()
        ):
            for row in _scan_archive(location, max_record_bytes):
                rows.append(row)
                buffered_bytes += row["length"] + len(row.get("payload", b""))
                if buffered_bytes > SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)

    read_options = {"pathGlobFilter": _ARCHIVE_GLOB, "recursiveFileLookup": "true"}
    files = (
        spark.read.format("binaryFile")
        .options(**read_options)
        .load(folder)
        .select("path")
    )
    scan_results = files.mapInArrow(read_partition, from_arrow_schema(_SCAN_SCHEMA))
    return ArchiveContents(
        records=scan_results.where("reason is null").drop("reason"),
        gaps=scan_results.where("reason is not null").select(
            *_LOCATION_FIELDS, "reason"
        ),
    )


def _build_page_record(
    date: str, page: dict, payload: bytes, original: dict | None
) -> tuple[dict, bytes]:
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest := sha1_base32(payload), date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Page-ID": page["id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(payload) + BLANK_LINE
    if not original:
        return headers, http_header + payload
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, digest, date),
        "WARC-Refers-To-Target-URI": _target_uri(original),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original["id"],
    }
    return headers | revisit_headers, http_header


def _record_id(page: dict, digest: str, date: str) -> str:
    name = f"{date} {page['id']} {digest} {page['url']}"
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict) -> str:
    return (
        re.sub(r"[\s\x00-\x1f\x7f]", lambda match: quote(match[0]), page["url"])
        or "about:blank"
    )


def _scan_archive(location: str, max_record_bytes: int) -> Iterator[dict]:
    fs, path = _resolve_filesystem(location)
    with io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES) as file:
        for entry in scan_records(file, max_record_bytes):
            location_fields = {
                "file": location,
                "offset": entry.offset,
                "length": entry.length,
            }
            if isinstance(entry, CorruptRange):
                log.warning(
                    "%s: quarantined from byte %d, %d bytes: %s", location, *entry
                )
                yield location_fields | {"reason": entry.reason}
            else:
                yield location_fields | _record_to_row(entry)


def _record_to_row(record: Record) -> dict:
    headers, payload = record.headers, record.payload
    if headers["warc-type"] == "revisit":
        size = _parse_int(headers.get("warc-payload-length", ""))
        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    else:
        size, digest = len(payload), sha1_base32(payload)
    return {
        "record_type": headers["warc-type"],
        "page_id": _parse_int(headers.get("warc-page-id", "")),
        "url": headers.get("warc-target-uri"),
        "refers_to": _parse_int(headers.get("warc-refers-to-page-id", "")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
        "headers": headers,
    }


def _parse_int(text: str) -> int | None:
    is_int64 = re.fullmatch(r"-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
    return int(text) if is_int64 else None


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and path."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", location), safe="/:@"))

"""Test WARC reading and writing with synthetic pages and deliberately corrupted archives."""

import gzip
import io
from collections import Counter
from datetime import UTC, datetime
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketframe.llm.warc import read_archives, write_archives
from marketframe.llm.warc_format import (
    CorruptRange,
    Record,
    serialize_record,
    scan_records,
    sha1_base32,
)

CAPTURED_AT = datetime(2025, 6, 26, tzinfo=UTC)
PAGES_SCHEMA = "page_id long, url string, html string"
PAYLOADS = [
    b"first",
    b"",
    b"WARC/1.1\r\nlooks like a record \x1f\x8b\x08",
    b"x" * 20_000,
    b"last",
]

gzip_levels = st.sampled_from([None, 1, 6])


def records(level):
    headers = {"WARC-Type": "resource", "WARC-Record-ID": "<urn:example:1>"}
    return [serialize_record(headers, payload, level) for payload in PAYLOADS]


def recover_payloads_and_gaps(data: bytes) -> tuple[list[bytes], list[CorruptRange]]:
    entries = list(scan_records(io.BytesIO(data)))
    lengths = {x.offset: x.length for x in entries}
    assert [0, *accumulate(lengths.values())] == [*lengths, len(data)]
    payloads = [x.payload for x in entries if isinstance(x, Record)]
    return payloads, [x for x in entries if isinstance(x, CorruptRange)]


@given(gzip_levels, st.integers(0, 4), st.floats(0.01, 0.99))
def test_truncated_record_does_not_affect_other_records(level, index, keep_fraction):
    parts = records(level)
    parts[index] = parts[index][: 1 + int(keep_fraction * (len(parts[index]) - 2))]
    payloads, (gap,) = recover_payloads_and_gaps(b"".join(parts))
    assert payloads == PAYLOADS[:index] + PAYLOADS[index + 1 :]
    assert (gap.offset, gap.length) == (len(b"".join(parts[:index])), len(parts[index]))


@given(gzip_levels, st.integers(0, 5), st.binary(min_size=1) | st.just(b"\0" * 8190))
def test_invalid_bytes_between_records_are_quarantined(level, index, invalid_bytes):
    parts = records(level)
    payloads, (gap,) = recover_payloads_and_gaps(
        b"".join([*parts[:index], invalid_bytes, *parts[index:]])
    )
    assert payloads == PAYLOADS and gap.length == len(invalid_bytes)


@pytest.mark.parametrize(
    ("level", "old", "new", "reason"),
    [
        (None, b"first", b"fir5t", "warc-block-digest doesn't match"),
        (
            None,
            b"Length: 5",
            b"Length: 500",
            "the record doesn't end where its length says",
        ),
        (None, b"Length: 5", b"Length: 99999999", "the record is cut off"),
        (None, b"Length: 5", b"Length: five", "the content length is unreadable"),
        (None, b"WARC/1.1", b"WARC/7.1", "there is no version line"),
        (0, b"first", b"fir5t", "the gzip member is corrupt"),
    ],
)
def test_each_validation_reports_failure_reason(level, old, new, reason):
    payloads, (gap,) = recover_payloads_and_gaps(
        b"".join(records(level)).replace(old, new, 1)
    )
    assert (payloads, gap.reason) == (PAYLOADS[1:], reason)


def test_recovers_record_from_uncompressed_gzip_member_with_truncated_checksum():
    first, *others = records(0)
    assert recover_payloads_and_gaps(b"".join([first[:-6], *others]))[0] == PAYLOADS


def test_reads_file_compressed_as_single_gzip_member():
    assert recover_payloads_and_gaps(gzip.compress(b"".join(records(None)))) == (
        PAYLOADS,
        [],
    )


def test_pages_round_trip(spark, tmp_path, as_on_a_cluster):
    large_html = "<p>ü</p>\r\n\r\n" * 300_000
    output_dir = str(tmp_path / "a 100% odd name")
    rows = [(n, f"https://example.org/{n}", "<p>hot</p>") for n in range(10, 400)]
    rows += [(None, None, "<p>hot</p>"), (1, "a\r\nWARC-Type: b", None), (2, "", "")]
    rows += [(3, "u", large_html)]
    rows += [
        (4, "u", "same row"),
        (4, "u", "same row"),
        (4, "v", "same row"),
        (None, "u", "alone"),
    ]
    pages = spark.createDataFrame(rows, PAGES_SCHEMA).withColumns(
        {"page": F.lit(1), "count": F.lit(1)}
    )

    assert write_archives(pages, output_dir, CAPTURED_AT) == len(rows)
    archives = read_archives(spark, output_dir)
    result = archives.records.collect()

    def make_expected_row(page_id, html, refers_to=None):
        payload = html.encode()
        record_type = "response" if refers_to is None else "revisit"
        stored_payload = payload if refers_to is None else b""
        return (
            page_id,
            record_type,
            refers_to,
            len(payload),
            sha1_base32(payload),
            stored_payload,
        )

    expected = [make_expected_row(n, "<p>hot</p>", 10) for n in [*range(11, 400), None]]
    expected += [
        make_expected_row(10, "<p>hot</p>"),
        make_expected_row(1, ""),
        make_expected_row(2, "", 1),
    ]
    expected += [
        make_expected_row(3, large_html),
        make_expected_row(None, "alone"),
        make_expected_row(4, "same row", 4),
    ]
    expected += [make_expected_row(4, "same row")] * 2
    columns = (
        "page_id record_type refers_to payload_bytes payload_digest payload".split()
    )
    assert Counter(tuple(row[name] for name in columns) for row in result) == Counter(
        expected
    )

    response_ids = {
        row.headers["warc-record-id"] for row in result if row.record_type == "response"
    }
    assert {
        row.headers["warc-refers-to"] for row in result if row.refers_to
    } < response_ids
    assert archives.gaps.isEmpty()
    with pytest.raises(FileExistsError):
        write_archives(pages, output_dir, CAPTURED_AT)


def test_corrupt_files_return_valid_records_and_report_gaps(spark, tmp_path):
    compressed = records(6)
    uncompressed = records(None)
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join([compressed[0], compressed[1][:-9], *compressed[2:]])
    )
    (tmp_path / "b.warc").write_bytes(b"".join(uncompressed)[:-3])
    archives = read_archives(spark, str(tmp_path))
    assert archives.records.count() == 8
    assert [
        (gap.offset, gap.length) for gap in archives.gaps.orderBy("file").collect()
    ] == [
        (len(compressed[0]), len(compressed[1]) - 9),
        (len(b"".join(uncompressed[:4])), len(uncompressed[4]) - 3),
    ]


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = spark.createDataFrame(
        [(n, "u", "ab" if n < 2 else "abc") for n in range(4)], PAGES_SCHEMA
    )
    write_archives(
        pages, str(tmp_path), CAPTURED_AT, min_revisit_bytes=3, gzip_level=None
    )
    result = read_archives(spark, str(tmp_path)).records.orderBy("page_id").collect()
    assert [row.refers_to for row in result] == [None, None, None, 2]


def test_empty_input_round_trip(spark, tmp_path):
    assert (
        write_archives(
            spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / "new"), CAPTURED_AT
        )
        == 0
    )
    assert read_archives(spark, str(tmp_path / "new")).records.collect() == []

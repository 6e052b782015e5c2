"""Tests for WARC reading and writing. All pages, URLs and corrupt archives are synthetic."""

import hashlib
import struct
from collections import Counter
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from flockmap.llm import queries, queries_sql
from flockmap.llm.warc import read_warc, resolve_revisits, write_warc
from flockmap.llm.warc_format import compress_archive, read_archive
from flockmap.sources.models import create_small_dataframe
from tests.llm.corpora import generate_text
from tests.support.compare import assert_matches_sql

PAGE_SCHEMA = "page_id bigint, url string, html string"
RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nwarc-date:2020-02-03T04:05:06Z\r\n"
    b"WARC-Record-ID: <urn:example:1>\r\nWARC-Target-URI: http://example.org/\r\n"
    b"X-Note: folded\r\n\tline\r\nWARC-Block-Digest: sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)


def build_skippable_frame(magic, content):
    return struct.pack("<II", magic, len(content)) + content


def test_reads_archives_with_compressed_uncompressed_or_no_dictionary():
    header, frame = compress_archive([RECORD])
    assert header[:4] == b"\x5d\x2a\x4d\x18"
    dictionary = zstandard.decompress(header[8:])
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    assert decompressor.decompress(frame) == RECORD and next(read_archive(frame)).error

    raw_header = build_skippable_frame(0x184D2A5D, dictionary)
    extension = build_skippable_frame(0x184D2A50, b"ignored")
    for prefix, body in (
        (header, frame),
        (raw_header, frame),
        (b"", zstandard.compress(RECORD)),
    ):
        records = list(read_archive(prefix + body + extension + body))
        assert [record.offset for record in records] == [
            len(prefix),
            len(prefix + body + extension),
        ]
        assert {(r.payload, r.headers["x-note"]) for r in records} == {
            (b"hello", "folded line")
        }


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        (b"WARC/1.0", b"WARC/9", "version"),
        (b"Length: 5", b"Length: 4", "content-length"),
        (b"Length: 5", b"Length: five", "content-length"),
        (b"hello\r\n\r\n", b"hello", "content-length"),
        (b"hello\r\n\r\n", b"hello\r\n\r\n" + RECORD, "content-length"),
        (b"hello", b"jello", "digest"),
        (b"WARC-Record-ID", b"Other", "warc-record-id"),
        (b"WARC-Target-URI", b"Other", "warc-target-uri"),
        (b"X-Note:", b"no colon", "malformed"),
        (b"04:05:06Z", b"noon", "warc-date"),
    ],
)
def test_reports_invalid_record_and_continues_reading(old, new, complaint):
    invalid, valid = read_archive(
        b"".join(compress_archive([RECORD.replace(old, new), RECORD]))
    )
    assert complaint in invalid.error and (valid.payload, valid.error) == (
        b"hello",
        None,
    )


def test_corrupt_frames_raise_in_strict_mode_and_are_reported_otherwise(spark, folder):
    header, first, second, third = compress_archive([RECORD] * 3)
    corrupt_frame = first[:-1] + bytes([first[-1] ^ 1])
    Path(folder, "damaged.warc.zst").write_bytes(
        header + corrupt_frame + second + third[:-3]
    )
    actual = read_warc(spark, folder, strict=False).collect()
    assert [(row.error is None, row.url) for row in actual] == [
        (False, None),
        (True, "http://example.org/"),
        (False, None),
    ]
    with pytest.raises(
        PythonException, match=f"damaged.warc.zst at byte {len(header)}"
    ):
        read_warc(spark, folder).collect()


def test_pages_round_trip_with_duplicates_as_revisits(spark, folder):
    large = "é" * 50
    small = "x" * 99
    nested = RECORD.decode() + generate_text(50_000, 1)
    expected = [
        (5, large, "response", None),
        *((page_id, large, "revisit", 5) for page_id in (5, None, *range(100, 400))),
        *((page_id, small, "response", None) for page_id in (1, 2, 2)),
        (3, None, "response", None),
        (3, nested, "response", None),
        (None, "", "response", None),
    ]
    urls = {1: None, 2: "http://example.org/a b\r\nWARC-Type: x"}
    rows = [
        (page_id, urls.get(page_id, "http://example.org/é"), html)
        for page_id, html, *_ in expected
    ]
    extra_columns = dict.fromkeys(["row", "payload", "digest", "original"], F.lit(0))
    pages_df = create_small_dataframe(spark, rows, PAGE_SCHEMA).withColumns(
        extra_columns
    )
    archives = write_warc(pages_df, folder, archive_bytes=20_000).collect()
    assert len(archives) > 5 and sum(row.n_records for row in archives) == len(rows)

    records_df = read_warc(spark, folder)
    responses = records_df.filter("record_type = 'response'").collect()
    assert Counter(bytes(row.payload).decode() for row in responses) == Counter(
        html or "" for _, html, record_type, _ in expected if record_type == "response"
    )
    assert {row.url for row in responses} == {
        "about:blank",
        "http://example.org/é",
        "http://example.org/a%20b%0D%0AWARC-Type:%20x",
    }
    assert Counter(
        row[:5] for row in resolve_revisits(records_df).collect()
    ) == Counter(
        (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            record_type,
            refers_to,
        )
        for page_id, html, record_type, refers_to in expected
        for payload in [(html or "").encode()]
    )


def test_empty_input_writes_no_records(spark, folder):
    write_warc(create_small_dataframe(spark, [], PAGE_SCHEMA), folder)
    assert resolve_revisits(read_warc(spark, folder)).collect() == []


def test_job_matches_reference_sql(spark, study):
    assert_matches_sql(
        queries.web_archive(spark, study), queries_sql.PAGE_RECORDS, study
    )

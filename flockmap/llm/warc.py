"""Write web pages to Zstandard WARC archives, and read those archives as a DataFrame."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flockmap.llm.corpus import BATCH_BYTES, join_groups, map_partitions
from flockmap.llm.warc_format import (
    WarcError,
    compress_archive,
    format_record,
    read_archive,
)
from flockmap.operators.blocks import Columns, as_columns
from flockmap.session import checkpoint, checkpoint_parquet
from flockmap.sources import files
from flockmap.sources.task_files import get_part_file_name, open_atomic_output

SUFFIX = ".warc.zst"
ARCHIVE_BYTES = 64 << 20
MIN_REVISIT_BYTES = 100

# The standard WARC profile for revisit records with an unchanged payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_INVALID_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")
_RECORD_SCHEMA = "file string, offset bigint, headers map<string, string>, payload binary, error string"
_HEADER_BYTES = 1024


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime = datetime.fromtimestamp(0, UTC),
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per row of ``page_id, url, html`` into a new or empty folder, and return
    each ``file`` with its ``n_records``. An archive holds about ``archive_bytes``, uncompressed.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id is
    written as a response and the rest, including duplicates of its row, as revisits. Null HTML
    becomes an empty payload, a null id sorts last and is omitted from the headers, a null or empty
    URL becomes ``about:blank``, and spaces and control characters in URLs are percent-encoded.
    """
    spark = pages.sparkSession
    folder = files.create_empty_folder(spark, folder)
    page_id = F.col("page_id").cast("bigint")
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    row_key = F.struct(
        page_id.isNull(), page_id.alias("page_id"), F.xxhash64("url", payload)
    )
    keyed = pages.select(
        row_key.alias("row"),
        "url",
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )

    candidates = checkpoint(
        keyed.filter(F.length("payload") >= min_revisit_bytes).drop("payload")
    )
    digest_groups = candidates.groupBy("digest").agg(
        F.count("*").alias("group_rows"),
        F.min(F.struct("row", "url")).alias("original"),
    )
    duplicates = join_groups(
        candidates, digest_groups.filter("group_rows > 1"), ["digest"]
    )
    originals = duplicates.select("row", "original").distinct()
    occurrence = F.row_number().over(Window.partitionBy("row").orderBy("url"))
    records = keyed.withColumn("repeat", occurrence).join(originals, "row", "left")

    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_partition = partial(_write_archives, folder, date, archive_bytes)
    manifest = checkpoint(
        map_partitions(records, write_partition, "file string, n_records bigint")
    )
    files.write_bytes(spark, f"{folder}/{files.SUCCESS_MARKER}", b"")
    return manifest


def read_warc(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read the ``.warc.zst`` files at ``path`` as one row per record: ``file``, ``offset``,
    ``headers``, ``payload`` (without HTTP headers), ``error``, and common headers as columns.

    Each task holds the compressed archive and a bounded batch of records in memory. A corrupt
    record fails the job if ``strict`` is set, and otherwise yields a row with its ``error``.
    """
    archives = spark.read.format("binaryFile").load(path, pathGlobFilter=f"*{SUFFIX}")
    read = partial(_read_archives, strict)
    headers = F.col("headers")
    return map_partitions(
        archives.select("path", "content"), read, _RECORD_SCHEMA
    ).withColumns(
        {
            "record_type": headers["warc-type"],
            "record_id": headers["warc-record-id"],
            "url": headers["warc-target-uri"],
            "page_id": headers["warc-page-id"].try_cast("bigint"),
        }
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve revisit records to their original responses.

    Returns one row per response or revisit: ``page_id``, the ``payload_bytes`` and SHA-256
    ``payload_digest`` of the full payload, ``record_type``, the page that a revisit ``refers_to``,
    and ``url``. A revisit's resolved columns are null if its response is not in ``records``.
    """
    is_response = F.col("record_type") == "response"
    join_key = F.when(is_response, F.col("record_id")).otherwise(
        F.col("headers")["warc-refers-to"]
    )
    payload_metadata = F.struct(
        "page_id",
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    captures = records.filter("record_type IN ('response', 'revisit')").select(
        "page_id",
        "record_type",
        "url",
        join_key.alias("holder"),
        F.when(is_response, payload_metadata).alias("own"),
    )
    captures = checkpoint_parquet(captures, "captures")
    originals = captures.groupBy("holder").agg(
        F.count("*").alias("group_rows"), F.min("own").alias("held")
    )
    return join_groups(captures.drop("own"), originals, ["holder"], "left").select(
        "page_id",
        "held.payload_bytes",
        "held.payload_digest",
        "record_type",
        F.when(~is_response, F.col("held.page_id")).alias("refers_to"),
        "url",
    )


def _write_archives(
    folder: str, date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    pages = chain.from_iterable(batch.to_struct_array() for batch in batches)
    records = (_format_page_record(page.as_py(), date) for page in pages)
    for index, group in enumerate(
        _batch_by_size(((x, len(x)) for x in records), archive_bytes)
    ):
        with open_atomic_output(
            folder, file_name := get_part_file_name(index, SUFFIX)
        ) as stream:
            stream.writelines(compress_archive(group))
        yield [[f"{folder}/{file_name}"], [len(group)]]


def _format_page_record(page: dict[str, Any], date: str) -> bytes:
    original = page["original"]
    record_id = _record_id(page["row"], page["repeat"])
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Page-ID": page["row"]["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = _HTTP_HEAD % len(page["payload"])
    if original is None or (original_id := _record_id(original["row"], 1)) == record_id:
        return format_record(headers, http_head + page["payload"])
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original_id,
        "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return format_record(headers, http_head)


def _record_id(row_key: dict[str, Any], occurrence: int) -> str:
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_OID, repr((*row_key.values(), occurrence))).urn}>"
    )


def _target_uri(url: str | None) -> str:
    return _INVALID_URL_CHARS.sub(
        lambda match: f"%{ord(match[0]):02X}", url or "about:blank"
    )


def _read_archives(
    strict: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    def iter_sized_rows() -> Iterator[tuple[tuple, int]]:
        for path, content in chain.from_iterable(
            zip(*batch.columns) for batch in batches
        ):
            file_path = path.as_py()
            for record in read_archive(content.as_py()):
                if record.error and strict:
                    raise WarcError(
                        f"{file_path} at byte {record.offset}: {record.error}"
                    )
                yield (file_path, *record), _HEADER_BYTES + len(record.payload or b"")

    return map(as_columns, _batch_by_size(iter_sized_rows(), BATCH_BYTES))


def _batch_by_size[T](
    sized_items: Iterable[tuple[T, int]], target_size: int
) -> Iterator[list[T]]:
    """Batch consecutive items, flushing each batch once its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item, size in sized_items:
        batch.append(item)
        if (batch_size := batch_size + size) >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch

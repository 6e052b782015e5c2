"""Encode and decode WARC 1.1 records in Zstandard frames, per the IIPC ``.warc.zst`` specification.

A file may begin with a skippable frame that holds an optionally compressed dictionary. Each record
follows as one frame, so it can be decoded independently from its offset.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import zstandard

# Magic numbers of skippable frames, one of which identifies the dictionary frame.
_SKIPPABLE_MAGIC_RANGE = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_FRAME_HEADER = struct.Struct("<II")

_VERSIONS = ("WARC/1.0", "WARC/1.1")
_REQUIRED_HEADERS = ("warc-record-id", "warc-date", "warc-type", "content-length")
_REQUIRED_HEADERS_BY_TYPE = {
    "response": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "request": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_FIELD_PATTERN = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):(.*)")
_DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_BLANK_LINE = b"\r\n\r\n"

DICTIONARY_BYTES = 32 << 10
_DICTIONARY_SAMPLES = 256
_SAMPLE_BYTES = _FEED_BYTES = 16 << 10


class WarcError(ValueError):
    """Raised when an archive or one of its records is malformed."""


class Record(NamedTuple):
    """A record with lowercase header names. Corrupt records have only ``offset`` and ``error``."""

    offset: int
    headers: dict[str, str] | None = None
    payload: bytes | None = None
    error: str | None = None


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting null headers and setting Content-Length from ``block``."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join([_VERSIONS[-1], *lines]).encode()
        + _BLANK_LINE
        + block
        + _BLANK_LINE
    )


def compress_archive(records: Sequence[bytes], level: int = 3) -> Iterator[bytes]:
    """Yield a dictionary frame trained on ``records``, then one compressed frame per record."""
    sampled = (
        records[n * len(records) // _DICTIONARY_SAMPLES]
        for n in range(_DICTIONARY_SAMPLES)
    )
    prefixes = [record[:_SAMPLE_BYTES] for record in sampled]
    dictionary = zstandard.train_dictionary(
        DICTIONARY_BYTES, prefixes, k=256, d=8, level=level
    )
    payload = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary.as_bytes()
    )
    yield _FRAME_HEADER.pack(_DICTIONARY_FRAME_MAGIC, len(payload)) + payload
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    yield from map(compressor.compress, records)


def read_archive(content: bytes) -> Iterator[Record]:
    """Yield every record in an archive. After a corrupt frame, reading resumes at the next one."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(content):
        end = None
        try:
            magic, size = _FRAME_HEADER.unpack_from(content, offset)
            if magic not in _SKIPPABLE_MAGIC_RANGE:
                record_bytes, end = _decode_frame(decompressor, content, offset)
                yield Record(offset, *parse_record(record_bytes))
            elif offset + _FRAME_HEADER.size + size > len(content):
                raise WarcError("a skippable frame is cut short")
            else:
                end = offset + _FRAME_HEADER.size + size
                if offset == 0 and magic == _DICTIONARY_FRAME_MAGIC:
                    decompressor = _create_decompressor(
                        content[_FRAME_HEADER.size : end]
                    )
        except (WarcError, zstandard.ZstdError, struct.error) as error:
            yield Record(offset, error=str(error))
        offset = end or content.find(zstandard.FRAME_HEADER, offset + 1)
        if offset < 0:
            return


def parse_record(record_bytes: bytes) -> tuple[dict[str, str], bytes]:
    """Parse exactly one record into headers and payload, validating its length and digests."""
    head, _, body = record_bytes.partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split(
        "\r\n"
    )
    if version not in _VERSIONS:
        raise WarcError(f"unknown version {version[:20]!r}")
    fields = [_FIELD_PATTERN.fullmatch(line) for line in lines]
    if not all(fields):
        raise WarcError("a header line is malformed")
    headers = {field[1].lower(): field[2].strip(" \t") for field in fields}
    for name in (
        *_REQUIRED_HEADERS,
        *_REQUIRED_HEADERS_BY_TYPE.get(headers.get("warc-type"), ()),
    ):
        if not headers.get(name):
            raise WarcError(f"the header {name} is missing")
    if not _DATE_PATTERN.fullmatch(headers["warc-date"]):
        raise WarcError("warc-date is not a UTC time")
    block = body.removesuffix(_BLANK_LINE)
    if len(block) == len(body) or headers["content-length"].lstrip("0") != str(
        len(block) or ""
    ):
        raise WarcError("content-length does not match the frame")

    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    _verify_digest(headers, "warc-block-digest", block)
    if headers["warc-type"] != "revisit" and "warc-truncated" not in headers:
        _verify_digest(headers, "warc-payload-digest", payload)
    return headers, payload


def _create_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary, _ = _decode_frame(zstandard.ZstdDecompressor(), dictionary, 0)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _decode_frame(
    decompressor: zstandard.ZstdDecompressor, content: bytes, offset: int
) -> tuple[bytes, int]:
    """Decompress the frame at ``offset`` and return its content and end offset."""
    stream, chunks = decompressor.decompressobj(), []
    while not stream.eof:
        if not (compressed := content[offset : offset + _FEED_BYTES]):
            raise WarcError("a frame is cut short")
        chunks.append(stream.decompress(compressed))
        offset += len(compressed)
    return b"".join(chunks), offset - len(stream.unused_data)


def _verify_digest(
    headers: Mapping[str, str], header_name: str, content: bytes
) -> None:
    algorithm, _, expected = headers.get(header_name, "").lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        if expected != digest.hex():
            if expected.rstrip("=") != base64.b32encode(digest).decode().lower().rstrip(
                "="
            ):
                raise WarcError(f"{header_name} does not match")

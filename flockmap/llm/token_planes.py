"""Store token ids on disk as compressed bit or byte planes.

The high bits of token ids are heavily skewed and the low bits are nearly uniform, so they compress
better separately. A *store* is a folder of shard files plus an ``index`` table, which is written
last and lists each shard's documents and global token offset. The shard layout is (little-endian):

* one checksummed Zstandard frame per block of ``block_ids`` ids and per plane, lowest plane first;
* the chunk index: the offset of every frame, and of the index itself, as unsigned 64-bit integers;
* the trailer: the number of ids (64 bits), ``block_ids`` (32), the number of planes and the bits
  per plane (16 each), and the eight magic bytes ``IDPLANES``.

Any range of ids can therefore be read by decompressing only the blocks that it overlaps.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flockmap.functions.arrays import chunk_slices, slices_by_size, to_list_array
from flockmap.llm.corpus import (
    select_keyed_bytes,
    map_partitions,
    text_slices,
    with_offsets,
)
from flockmap.llm.word_cache import WordCache
from flockmap.operators.blocks import Columns
from flockmap.session import checkpoint
from flockmap.sources import files
from flockmap.sources.task_files import (
    open_file,
    get_part_file_name,
    open_atomic_output,
)

_MAGIC = b"IDPLANES"
_TRAILER = struct.Struct("<QIHH8s")
_SHARD_SCHEMA = "file string, n_ids bigint, doc_ids array<bigint>, lengths array<int>"
_SPACING_PROBE = b" One  two's,\tthree.\r\n\n 4 5\x0b\x0c-six "
_WORDS_PER_SEQUENCE = 256
_IDS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class PlaneFormat:
    """Shard format options. ``plane_bits`` is 8 for byte planes and 1 for bit planes. A shard holds
    whole documents and rolls over once it reaches ``shard_ids`` ids."""

    plane_bits: int = 8
    block_ids: int = 1 << 16
    shard_ids: int = 1 << 23
    level: int = 3

    def __post_init__(self) -> None:
        if self.plane_bits not in (1, 8) or min(self.block_ids, self.shard_ids) < 1:
            raise ValueError(
                "Planes have 1 or 8 bits, and blocks and shards at least one id"
            )


class Shard:
    """Random-access reader for the token ids in an open shard file."""

    def __init__(self, file: pa.NativeFile):
        end = file.size() - _TRAILER.size
        if end < 0 or not (trailer := file.read_at(_TRAILER.size, end)).endswith(
            _MAGIC
        ):
            raise ValueError("The file is not a complete token shard")
        self.n_ids, self._block_ids, self._n_planes, self._plane_bits, _ = (
            _TRAILER.unpack(trailer)
        )
        index_bytes = 8 * (math.ceil(self.n_ids / self._block_ids) * self._n_planes + 1)
        self._offsets = np.frombuffer(
            file.read_at(index_bytes, end - index_bytes), "<u8"
        ).tolist()
        self._file = file
        self._decoder = zstandard.ZstdDecompressor()

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the ids at positions ``[start, stop)``, relative to the start of the shard."""
        if not 0 <= start < stop <= self.n_ids:
            raise IndexError(f"The shard has {self.n_ids} ids, not {start} to {stop}")
        first_block, offset = divmod(start, self._block_ids)
        blocks = map(self._block, range(first_block, math.ceil(stop / self._block_ids)))
        return np.concatenate(list(blocks))[offset : offset + stop - start]

    def _block(self, block_index: int) -> np.ndarray:
        ids = np.zeros(
            min(self._block_ids, self.n_ids - block_index * self._block_ids), "<u4"
        )
        for plane in range(self._n_planes):
            frame_index = block_index * self._n_planes + plane
            start, stop = self._offsets[frame_index : frame_index + 2]
            content = self._decoder.decompress(self._file.read_at(stop - start, start))
            plane_values = np.frombuffer(content, np.uint8)
            if self._plane_bits == 1:
                plane_values = np.unpackbits(plane_values, count=len(ids))
            ids |= plane_values.astype(np.uint32) << plane * self._plane_bits
        return ids


def write_shard(stream: pa.NativeFile, ids: np.ndarray, layout: PlaneFormat) -> None:
    """Write unsigned 32-bit ids as a shard, using as many planes as the largest id requires."""
    compressor = zstandard.ZstdCompressor(level=layout.level, write_checksum=True)
    shifts = range(0, int(ids.max(initial=1)).bit_length(), layout.plane_bits)
    frame_sizes = [0]
    for block in chunk_slices(len(ids), layout.block_ids):
        for shift in shifts:
            plane_values = (ids[block] >> shift).astype(np.uint8)
            plane = (
                np.packbits(plane_values & 1)
                if layout.plane_bits == 1
                else plane_values
            )
            frame_sizes.append(stream.write(compressor.compress(plane)))
    stream.write(np.cumsum(frame_sizes).astype("<u8").tobytes())
    stream.write(
        _TRAILER.pack(
            len(ids), layout.block_ids, len(shifts), layout.plane_bits, _MAGIC
        )
    )


def write_tokens(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    by_word: bool = False,
    layout: PlaneFormat = PlaneFormat(),
) -> None:
    """Tokenize each document, append ``end_id``, and write a store in ascending ``doc_id`` order.

    ``folder`` must be new or empty. Null or empty text encodes to just ``end_id``. Rows with
    duplicate ids are all written, ordered deterministically by their text, and null ids sort last.
    ``by_word`` tokenizes each distinct word once, which is several times faster, but is rejected
    if the tokenizer encodes whitespace. The text is shuffled once; token ids are never shuffled.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    probe = pa.array([_SPACING_PROBE])
    if by_word and _get_encoder(definition, True)(probe) != _get_encoder(
        definition, False
    )(probe):
        raise ValueError(
            "This tokenizer encodes white space, so it cannot be applied by word"
        )
    if not 0 <= end_id < 2**32:
        raise ValueError("end_id must be an unsigned 32-bit integer")
    folder = files.create_empty_folder(documents.sparkSession, folder)
    sorted_df = (
        select_keyed_bytes(documents)
        .repartitionByRange("row")
        .sortWithinPartitions("row")
    )
    write_partition = partial(
        _write_shards, folder, definition, by_word, end_id, layout
    )
    shards = checkpoint(map_partitions(sorted_df, write_partition, _SHARD_SCHEMA))
    with_offsets(shards, ["file"], start=F.col("n_ids")).write.parquet(
        f"{folder}/index"
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read a store as one row per document: ``doc_id``, ``start`` (global token offset),
    ``n_tokens``, and ``ids`` (packed little-endian unsigned 32-bit integers)."""
    index = spark.read.parquet(f"{folder}/index")
    # Each small index row expands to a whole shard, so use one task per row.
    shards = index.repartition(max(index.count(), 1))
    read = partial(_read_shards, files.qualify_path(spark, folder))
    return map_partitions(
        shards, read, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: str, by_word: bool) -> Callable[[pa.Array], pa.ListArray]:
    """Return a text-to-token-ids encoder. Workers reuse it and its word cache across tasks."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: pa.Array) -> pa.ListArray:
        strings = [text.decode(errors="replace") for text in texts.to_pylist()]
        ids = []
        lengths = np.zeros(len(strings), np.int64)
        for span in chunk_slices(len(strings), _WORDS_PER_SEQUENCE if by_word else 1):
            tokens = tokenizer.encode(
                strings[span], is_pretokenized=True, add_special_tokens=False
            )
            ids.append(tokens.ids)
            np.add.at(lengths[span], np.array(tokens.word_ids, np.int64), 1)
        return to_list_array(np.fromiter(chain.from_iterable(ids), np.uint32), lengths)

    def encode_by_word(cache: WordCache, texts: pa.Array) -> pa.ListArray:
        words = pc.ascii_split_whitespace(texts.view(pa.string()))
        ids = cache.look_up(words.flatten().view(pa.binary()))
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    return partial(encode_by_word, WordCache(encode_texts)) if by_word else encode_texts


def _write_shards(
    folder: str,
    definition: str,
    by_word: bool,
    end_id: int,
    layout: PlaneFormat,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    encode = _get_encoder(definition, by_word)

    def iter_shard_buffers() -> Iterator[list[tuple[pa.Array, np.ndarray, np.ndarray]]]:
        buffer = []
        for batch in chain.from_iterable(map(text_slices, batches)):
            encoded = encode(batch["text"])
            lengths = encoded.value_lengths().to_numpy()
            ids = np.insert(encoded.flatten().to_numpy(), np.cumsum(lengths), end_id)
            buffer.append((batch["row"].field("doc_id"), lengths + 1, ids))
            if sum(len(ids) for *_, ids in buffer) >= layout.shard_ids:
                yield buffer
                buffer = []
        if buffer:
            yield buffer

    for shard_index, buffer in enumerate(iter_shard_buffers()):
        doc_ids, lengths, ids = zip(*buffer)
        file_name, lengths = get_part_file_name(shard_index, ".planes"), np.concatenate(
            lengths
        )
        with open_atomic_output(folder, file_name) as stream:
            write_shard(stream, np.concatenate(ids), layout)
        columns = pa.concat_arrays(doc_ids), lengths
        list_columns = (to_list_array(column, [len(lengths)]) for column in columns)
        yield [[file_name], [lengths.sum()], *list_columns]


def _read_shards(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for entry in chain.from_iterable(batch.to_struct_array() for batch in batches):
        lengths = entry["lengths"].values.to_numpy().astype(np.int64)
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        with open_file(folder, entry["file"].as_py()) as file:
            shard = Shard(file)
            for span in slices_by_size(lengths, _IDS_PER_BATCH):
                starts = offsets[span]
                ids = np.split(
                    shard.read(starts[0], offsets[span.stop]), starts[1:] - starts[0]
                )
                yield [
                    entry["doc_ids"].values[span],
                    entry["start"].as_py() + starts,
                    lengths[span],
                    [doc_tokens.tobytes() for doc_tokens in ids],
                ]

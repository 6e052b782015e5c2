import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flockmap.llm import queries
from flockmap.llm.token_planes import (
    PlaneFormat,
    Shard,
    read_tokens,
    write_shard,
    write_tokens,
)
from flockmap.llm.word_cache import WordCache
from flockmap.queries.tables import read_table
from flockmap.session import override_settings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    nulls_last_key,
    generate_text,
)

WORD_TOKENIZER_PATH = queries.get_tokenizer_path(queries.WORD_TOKENIZER)
BYTE_BPE_TOKENIZER_PATH = queries.get_tokenizer_path("byte_bpe_50k.json")


def serialize_shard(ids, layout=PlaneFormat()):
    stream = pa.BufferOutputStream()
    write_shard(stream, np.array(ids, np.uint32), layout)
    return stream.getvalue().to_pybytes()


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2**32 - 1), min_size=1), st.sampled_from([1, 8]), st.data()
)
def test_any_shard_range_round_trips(ids, plane_bits, data):
    shard = Shard(
        pa.BufferReader(serialize_shard(ids, PlaneFormat(plane_bits, block_ids=5)))
    )
    start = data.draw(st.integers(0, len(ids) - 1))
    stop = data.draw(st.integers(start + 1, len(ids)))
    assert shard.read(start, stop).tolist() == ids[start:stop]


def test_corruption_is_detected_and_other_blocks_remain_readable():
    ids = np.random.default_rng(0).integers(0, 50_000, 300).tolist()
    # Simulate corruption by flipping a bit and truncating the last byte.
    content = bytearray(serialize_shard(ids, PlaneFormat(block_ids=100)))
    content[30] ^= 1
    shard = Shard(pa.BufferReader(bytes(content)))
    assert shard.read(100, 300).tolist() == ids[100:]
    with pytest.raises(zstandard.ZstdError):
        shard.read(0, 1)
    with pytest.raises(ValueError, match="complete"):
        Shard(pa.BufferReader(bytes(content[:-1])))


@pytest.mark.parametrize("capacity", [0, 1000])
def test_word_cache_returns_same_values_when_full(capacity):
    cache = WordCache(
        lambda words: pa.array(map(len, words.to_pylist()), pa.int32()), capacity
    )
    for words in ([b"a", b"bcd", b"a"], [], [b"ef", b"", b"bcd"]):
        assert cache.look_up(pa.array(words, pa.binary())).to_pylist() == list(
            map(len, words)
        )


@pytest.mark.parametrize(
    ("tokenizer_path", "by_word", "plane_bits"),
    [(WORD_TOKENIZER_PATH, True, 8), (BYTE_BPE_TOKENIZER_PATH, False, 1)],
)
def test_edge_case_rows_round_trip_in_id_order(
    spark, folder, tokenizer_path, by_word, plane_bits
):
    # Synthetic text with unusual whitespace, a standalone combining accent and a literal special token.
    edge_case_text = "it 's it's e ́ é a b c\x1cd 12 3 <|endoftext|>x " + "z" * 3000
    rows = [
        *((n * 7 % 40, generate_text(n, n)) for n in range(40)),
        (50, generate_text(40_000, 1)),
        (51, edge_case_text),
    ]
    rows += EDGE_CASE_ROWS
    layout = PlaneFormat(plane_bits, block_ids=1000, shard_ids=100)
    small_task_settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    with override_settings(spark, small_task_settings):
        df = create_documents_df(spark, rows)
        write_tokens(df, f"{folder}/a b", tokenizer_path, 1, by_word, layout)
    actual = sorted(
        read_tokens(spark, f"{folder}/a b").collect(), key=lambda row: row.start
    )

    tokenizer = Tokenizer.from_file(tokenizer_path)
    assert Counter(
        (row.doc_id, *np.frombuffer(row.ids, "<u4")) for row in actual
    ) == Counter(
        (row[0], *tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 1)
        for row in rows
    )
    assert [row.doc_id for row in actual] == sorted(
        (row[0] for row in rows), key=nulls_last_key
    )
    lengths = [len(row.ids) // 4 for row in actual]
    assert [(row.start + row.n_tokens, row.n_tokens) for row in actual] == list(
        zip(np.cumsum(lengths), lengths)
    )


def test_empty_input_writes_empty_store_and_overwrite_fails(spark, folder):
    write_tokens(create_documents_df(spark, []), folder, WORD_TOKENIZER_PATH, 1)
    assert read_tokens(spark, folder).collect() == []
    with pytest.raises(FileExistsError):
        write_tokens(
            create_documents_df(spark, EDGE_CASE_ROWS), folder, WORD_TOKENIZER_PATH, 1
        )


def test_by_word_rejects_tokenizer_that_encodes_whitespace(spark, folder):
    with pytest.raises(ValueError, match="white space"):
        write_tokens(
            create_documents_df(spark, []),
            folder,
            BYTE_BPE_TOKENIZER_PATH,
            1,
            by_word=True,
        )


def test_job_matches_reference_tokenizer(spark, study):
    tokenizer = Tokenizer.from_file(WORD_TOKENIZER_PATH)
    expected = []
    offset = 0
    for row in read_table(spark, study, "documents").orderBy("doc_id").collect():
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1]
        expected.append(
            (row.doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        )
        offset += len(ids)
    assert sorted(map(tuple, queries.token_store(spark, study).collect())) == expected

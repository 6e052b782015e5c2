import random
import struct
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from flockmap.llm import queries
from flockmap.llm.piece_lattice import Vocabulary
from flockmap.llm.sentence_pieces import decode_pieces, encode_pieces, segmentations
from flockmap.queries.tables import read_table
from flockmap.sources.models import create_small_dataframe
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_text

MODEL_PATH = queries.get_tokenizer_path(queries.PIECE_MODEL)


def reference_n_best_scores(vocabulary, text, n_best):
    """Return the top ``n_best`` scores by dynamic programming over all prefixes of the full text."""
    piece_scores = {
        vocabulary.surfaces[i].decode(): vocabulary.scores[i]
        for i in vocabulary.ordinary
    }
    text, best = f" {text}" if text else "", [[0.0]]
    for end in range(1, len(text) + 1):
        byte_fallback_score = vocabulary.scores.min() * len(text[end - 1].encode())
        edges = {
            start: piece_scores.get(text[start:end])
            for start in range(max(end - 16, 0), end)
        }
        edges[end - 1] = edges[end - 1] or byte_fallback_score
        totals = [
            prefix_score + score
            for start, score in edges.items()
            if score
            for prefix_score in best[start]
        ]
        best.append(sorted(totals, reverse=True)[:n_best])
    return best[-1]


def serialize_unigram_model(scores):
    """Serialize pieces with their scores and types as a SentencePiece model protobuf."""
    entries = [
        ("<unk>", 0.0, 2),
        *((piece, score, 1) for piece, score in scores.items()),
    ]
    content = b""
    for piece, score, piece_type in entries:
        encoded = piece.encode()
        entry = (
            bytes([0x0A, len(encoded)])
            + encoded
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        )
        content += bytes([0x0A, len(entry)]) + entry
    return content


def encode_texts(spark, texts, model_path, n_best):
    encoded_df = encode_pieces(
        create_documents_df(spark, list(enumerate(texts))), model_path, n_best
    )
    for row in encoded_df.withColumn("paths", segmentations()).collect():
        scores = [row.score, *(alternative.score for alternative in row.alternatives)]
        yield texts[row.doc_id], row.paths, scores


@pytest.mark.parametrize("n_best", [1, 4, 25])
def test_n_best_paths_match_full_lattice_search(spark, n_best):
    vocabulary = Vocabulary(Path(MODEL_PATH).read_bytes())
    processor = SentencePieceProcessor(MODEL_PATH)
    texts = [
        generate_text(300, 1),
        "then " * 30,
        "a",
        "aaaaaaa" * 40,
        " " * 40,
        *(r[1] for r in EDGE_CASE_ROWS),
    ]
    for text, paths, scores in encode_texts(spark, texts, MODEL_PATH, n_best):
        assert scores == pytest.approx(
            reference_n_best_scores(vocabulary, text, n_best), abs=1e-8
        )
        assert scores == pytest.approx(
            [vocabulary.scores[ids].sum() for ids in paths], abs=1e-8
        )
        assert len(set(map(tuple, paths))) == len(paths)
        assert {processor.decode(ids) for ids in paths} == {text or ""}


@pytest.mark.parametrize("across_words", [[], ["a▁b", "b▁"]])
def test_unigram_n_best_matches_sentencepiece(spark, folder, across_words):
    rng = random.Random(0)
    word_pieces = {
        "".join(parts) for parts in product(["", "▁"], *[["", "a", "b"]] * 3)
    } - {""}
    pieces = sorted(word_pieces) + across_words
    model = serialize_unigram_model({piece: -rng.uniform(1, 9) for piece in pieces})
    Path(folder, "unigram.model").write_bytes(model)
    processor = SentencePieceProcessor(model_proto=model)
    scores = Vocabulary(model).scores
    texts = ["abba baab", "ab  ba bab", "a?b aab", "b"]
    for text, paths, _ in encode_texts(spark, texts, f"{folder}/unigram.model", 6):
        expected = processor.nbest_encode_as_ids(text, 6)
        np.testing.assert_allclose(
            *([scores[ids].sum() for ids in x] for x in (paths, expected))
        )
        assert paths[0] == expected[0]


def test_edge_case_and_long_texts_round_trip(spark):
    rows = [*EDGE_CASE_ROWS, (1, generate_text(100_000, 1)), (2, "漢字かな" * 2000)]
    encoded_df = encode_pieces(create_documents_df(spark, rows), MODEL_PATH).cache()
    assert encoded_df.filter("NOT round_trip OR n_pieces != size(ids)").isEmpty()
    decoded = decode_pieces(encoded_df, MODEL_PATH).collect()
    assert Counter(map(tuple, decoded)) == Counter(
        (row[0], row[1] or "") for row in rows
    )
    encoded_df.unpersist()


def test_flags_lossy_encoding_and_unknown_ids(spark):
    (lossy_row,) = encode_pieces(
        create_documents_df(spark, [(1, "a▁b")]), MODEL_PATH
    ).collect()
    assert not lossy_row.round_trip
    rows = [(1, None), (2, [1, *lossy_row.ids, 2]), (3, [*lossy_row.ids, 10**6, None])]
    decoded_df = decode_pieces(
        create_small_dataframe(spark, rows, "doc_id bigint, ids array<int>"), MODEL_PATH
    )
    assert [row.text for row in sorted(decoded_df.collect())] == [
        "",
        "a b",
        "a b ⁇  ⁇ ",
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_or_null_input_produces_no_token_ids(spark, rows):
    actual = encode_pieces(create_documents_df(spark, rows), MODEL_PATH).collect()
    assert list(map(tuple, actual)) == [(1, 0, [], 0.0, [], True)] * len(rows)


def test_sentencepiece_decodes_job_output(spark, study):
    processor = SentencePieceProcessor(MODEL_PATH)
    actual = (
        queries.sentence_pieces(spark, study)
        .select("doc_id", "ids")
        .toArrow()
        .to_pylist()
    )
    assert {row["doc_id"]: processor.decode(row["ids"]) for row in actual} == {
        row.doc_id: row.text or ""
        for row in read_table(spark, study, "documents").collect()
    }

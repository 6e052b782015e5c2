"""N-best SentencePiece encoding and decoding of whole texts, without a shuffle.

Pieces never cross word boundaries, so a text's lattice is the concatenation of its word lattices,
and each task runs the forward pass once per distinct word. The ``n`` best paths can differ from the
best path only in the ``n - 1`` words with the smallest margin between their top two paths, so the
A* search is restricted to those words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flockmap.llm.corpus import map_partitions, text_slices, text_or_empty
from flockmap.llm.piece_lattice import Lattice, Vocabulary
from flockmap.llm.word_cache import WordCache
from flockmap.operators.blocks import Columns, map_batches

N_BEST = 4

_EDITS = "array<struct<start: int, length: int, ids: array<int>>>"
_SCHEMA = (
    "doc_id bigint, n_pieces int, ids array<int>, score double, "
    f"alternatives array<struct<score: double, edits: {_EDITS}>>, round_trip boolean"
)

_load_vocabulary = lru_cache(maxsize=1)(Vocabulary)


def encode_pieces(
    documents: DataFrame, model_path: str, n_best: int = N_BEST
) -> DataFrame:
    """Encode each document into its n-best SentencePiece segmentations.

    Returns ``doc_id``, the best segmentation (``n_pieces``, ``ids`` and log probability ``score``),
    up to ``n_best - 1`` ``alternatives``, and ``round_trip``, which is true if decoding the ids
    reproduces the text.

    Alternatives are stored as edits to ``ids``; use :func:`segmentations` to apply them. A null or
    empty text has no ids, a score of 0 and no alternatives. The round trip fails only when the
    model is lossy: through normalization, unknown characters, or treating U+2581 as a space. With
    a BPE model the ids are valid but may differ from those produced by greedy merging.
    """
    if n_best < 1:
        raise ValueError("n_best must be positive")
    texts = documents.select("doc_id", text_or_empty().cast("binary").alias("text"))
    return map_partitions(
        texts,
        partial(_encode_partition, Path(model_path).read_bytes(), n_best),
        _SCHEMA,
    )


def segmentations() -> Column:
    """Return the ids of every segmentation in an :func:`encode_pieces` row, best first."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["start"] + edit["length"] + 1, F.size(ids))
        return F.concat(F.slice(ids, 1, edit["start"]), edit["ids"], suffix)

    def expand_alternative(alternative: Column) -> Column:
        return F.aggregate(F.reverse(alternative["edits"]), F.col("ids"), apply_edit)

    return F.concat(F.array("ids"), F.transform("alternatives", expand_alternative))


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` into ``doc_id`` and ``text``.

    Null arrays decode to empty text, control ids are dropped, and unknown or null ids decode to
    U+2047.
    """
    decode = partial(_decode_batch, Path(model_path).read_bytes())
    return map_batches(
        encoded.select("doc_id", "ids"), decode, "doc_id bigint, text string"
    )


def _decode_batch(model_proto: bytes, batch: pa.RecordBatch) -> Columns:
    texts = _load_vocabulary(model_proto).decode(batch["ids"])
    return [batch["doc_id"], [text.decode(errors="replace") for text in texts]]


def _encode_partition(
    model_proto: bytes, n_best: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    vocabulary = _load_vocabulary(model_proto)
    cache = WordCache(lambda words: Lattice(vocabulary, words).best_paths())
    for batch in chain.from_iterable(map(text_slices, batches)):
        texts = batch["text"].to_pylist()
        words = vocabulary.words(texts)
        word_piece_ids, word_scores, margins = cache.look_up(words.values).flatten()
        ids = pa.ListArray.from_arrays(
            word_piece_ids.offsets.take(words.offsets), word_piece_ids.values
        )
        scores_by_text = np.split(
            word_scores.to_numpy(), words.offsets[1:-1].to_numpy()
        )
        scores = [text_scores.sum() for text_scores in scores_by_text]
        alt_paths = _next_best_paths(
            vocabulary, words, word_piece_ids, margins.to_numpy(), n_best - 1
        )
        alternatives = [
            [(score - score_gap, edits) for score_gap, edits in paths]
            for score, paths in zip(scores, alt_paths)
        ]
        round_trip = [
            decoded == text for decoded, text in zip(vocabulary.decode(ids), texts)
        ]
        yield [
            batch["doc_id"],
            ids.value_lengths(),
            ids,
            scores,
            alternatives,
            round_trip,
        ]


def _next_best_paths(
    vocabulary: Vocabulary,
    words: pa.ListArray,
    word_piece_ids: pa.ListArray,
    margins: np.ndarray,
    n_paths: int,
) -> Iterator[list[tuple[float, list[tuple]]]]:
    """Yield up to ``n_paths`` alternatives per text as (score gap, edits) relative to the best."""
    spans = list(pairwise(words.offsets.to_pylist()))
    candidate_idx = [
        a + np.sort(np.argsort(margins[a:b], kind="stable")[:n_paths]) for a, b in spans
    ]
    lattice = Lattice(vocabulary, words.values.take(np.concatenate(candidate_idx)))
    piece_offsets = word_piece_ids.offsets.to_numpy()
    word_offset = 0
    for (text_start, _), word_idx in zip(spans, candidate_idx):
        starts = (piece_offsets[word_idx] - piece_offsets[text_start]).tolist()
        (_, best_path), *alt_paths = islice(
            lattice.paths(word_offset, len(word_idx)), n_paths + 1
        )
        word_offset += len(word_idx)
        yield [
            (
                score_gap,
                [
                    (start, len(old), new)
                    for start, old, new in zip(starts, best_path, path)
                    if new != old
                ],
            )
            for score_gap, path in alt_paths
        ]

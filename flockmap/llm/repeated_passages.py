"""Passage-level deduplication using a sparse suffix array.

A *window* is ``min_words`` consecutive words. Each window selects a minimizer: the position whose
next ``core_words`` words (the *core*) have the smallest hash. Identical windows select the same
position and adjacent windows usually share one, so only the suffixes at these *anchors* are needed,
about one in eighteen. An anchor's *context* is the span covered by its windows.

1. Filter out anchors whose core occurs only once, using just the hash.
2. Deduplicate contexts and fetch the words only for the first occurrence of each.
3. Bucket the suffixes by core, sort them, and compare neighbors to extend each match to the right.
   Sort the reversed prefixes to extend it to the left. Two windows are identical if both
   extensions reach the window boundaries.
4. For skewed cores, fall back to a dense array: each window is its own key, so duplicates are
   aggregated before the shuffle and no single task receives the whole group.

Every repeated window is found, even if its occurrences are not adjacent in suffix order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockmap.functions.arrays import (
    mix_bits,
    indices_within_groups,
    run_starts,
    to_numpy,
)
from flockmap.llm.corpus import (
    ROW_KEY_FIELD,
    join_groups,
    select_keyed_bytes,
    map_text_batches,
)
from flockmap.operators.blocks import Columns, as_columns, map_slots
from flockmap.session import checkpoint_parquet

SUFFIXES_PER_BUCKET = 40_000

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_ANCHOR_SCHEMA = (
    f"{ROW_KEY_FIELD}, start int, n_windows int, lead int, core bigint, digest bigint"
)
# A mark labels a run of windows beginning at ``start`` as belonging to a shared anchor, as first
# occurrences, or as unique. A window is repeated if it is shared and not unique.
_SHARED, _FIRST, _UNIQUE = range(3)
_MARK_SCHEMA = f"{ROW_KEY_FIELD}, start int, n_windows int, kind int"
_SPANS = "array<struct<first_word: int, n_words: int>>"
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, repeated_words bigint, removed_words bigint, "
    f"repeated_spans {_SPANS}, removed_spans {_SPANS}, text binary"
)


@dataclass(frozen=True)
class PassageSettings:
    """Passage deduplication settings. Only ``min_words`` affects the result.

    ``crowd`` is the skew threshold: cores with more anchors than this use the dense fallback.
    """

    min_words: int = 50
    core_words: int = 16
    crowd: int = 2048

    def __post_init__(self) -> None:
        if not 1 <= self.core_words < self.min_words:
            raise ValueError("core_words must be positive and smaller than min_words")

    @property
    def reach(self) -> int:
        """The maximum offset of an anchor within its window, in words."""
        return self.min_words - self.core_words


def remove_repeated_passages(
    documents: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words``, duplicate spans and deduplicated ``text``.

    A word is *repeated* if it is in a window that also occurs elsewhere, in any document, and
    *removed* if that window occurs earlier: under a smaller id, or earlier in the same text. Both
    are reported as word counts and as spans. Matching is case-sensitive and ignores differences in
    whitespace between words. Texts shorter than a window are unchanged, and null texts become
    empty. Rows with the same id and text count as repeats of each other, but neither is earlier.
    """
    texts = select_keyed_bytes(documents)
    anchors = checkpoint_parquet(
        map_text_batches(texts, partial(_extract_anchors, settings), _ANCHOR_SCHEMA),
        "anchors",
    )
    shared_cores = (
        anchors.groupBy("core")
        .agg(F.count("*").alias("group_rows"))
        .filter("group_rows > 1")
    )
    shared_anchors = checkpoint_parquet(
        join_groups(anchors, shared_cores, ["core"]), "shared-anchors"
    )

    first_occurrence = F.min(F.struct("row", "start", "n_windows", "lead")).alias(
        "first"
    )
    n_copies = F.count("*").alias("copies")
    contexts = shared_anchors.groupBy("core", "group_rows", "digest").agg(
        first_occurrence, n_copies
    )
    contexts = contexts.select("first.*", "core", "group_rows", "copies")
    is_skewed = F.col("group_rows") > settings.crowd
    n_partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(n_partitions, shared_anchors.count() // SUFFIXES_PER_BUCKET)
    marks = (
        shared_anchors.selectExpr("row", "start", "n_windows", f"{_SHARED} AS kind")
        .union(
            _mark_sparse_windows(
                _join_items_to_texts(texts, contexts.filter(~is_skewed)),
                n_buckets,
                settings,
            )
        )
        .union(
            _mark_dense_windows(
                _join_items_to_texts(texts, contexts.filter(is_skewed)), settings
            )
        )
    )
    deduplicated = map_text_batches(
        _join_items_to_texts(texts, marks, "left"),
        partial(_remove_passages_from_batch, settings),
        _RESULT_SCHEMA,
    )
    return deduplicated.withColumn("text", F.col("text").cast("string"))


def _join_items_to_texts(
    texts: DataFrame, items: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each text to an array of its ``items``, which holds at most a few entries per word.

    Within a job, all of these joins reuse the same shuffle of ``texts``.
    """
    items_agg = F.collect_list(F.struct(*items.drop("row").columns)).alias("items")
    return texts.join(items.groupBy("row").agg(items_agg).hint("merge"), "row", how)


def _mark_sparse_windows(
    requests: DataFrame, n_buckets: int, settings: PassageSettings
) -> DataFrame:
    def extract_contexts(batch: pa.RecordBatch) -> Columns:
        rows = []
        for row_key, anchor, words in _iter_anchor_contexts(batch, settings):
            anchor_fields = anchor["start"], anchor["lead"], anchor["copies"]
            rows.append(
                (anchor["core"] % n_buckets, row_key, *anchor_fields, b" ".join(words))
            )
        return as_columns(rows)

    schema = (
        f"slot int, {ROW_KEY_FIELD}, start int, lead int, copies bigint, context binary"
    )
    suffixes = map_text_batches(
        _deduplicate_requests(requests), extract_contexts, schema
    )
    compare_suffixes = partial(_compare_suffixes, settings)
    return map_slots(
        suffixes, n_buckets, compare_suffixes, _MARK_SCHEMA, slots_per_task=1
    )


def _mark_dense_windows(requests: DataFrame, settings: PassageSettings) -> DataFrame:
    window_size = settings.min_words

    def hash_batch(batch: pa.RecordBatch) -> Columns:
        def hash_windows(words: list[bytes]) -> list[bytes]:
            windows = (
                words[i : i + window_size] for i in range(len(words) - window_size + 1)
            )
            return list(map(xxhash.xxh3_128_digest, map(b" ".join, windows)))

        contexts = _iter_anchor_contexts(batch, settings)
        rows = [
            (row_key, anchor["start"], anchor["copies"], hash_windows(words))
            for row_key, anchor, words in contexts
        ]
        return as_columns(rows)

    schema = f"{ROW_KEY_FIELD}, start int, copies bigint, digests array<binary>"
    windows = map_text_batches(
        _deduplicate_requests(requests), hash_batch, schema
    ).selectExpr("row", "start", "copies", "posexplode(digests) AS (shift, digest)")
    window_groups = windows.groupBy("digest").agg(
        F.expr("min(struct(row, start + shift AS start)) AS first"),
        F.sum("copies").alias("copies"),
    )
    kind_expr = (
        f"explode(IF(copies = 1, array({_FIRST}, {_UNIQUE}), array({_FIRST}))) AS kind"
    )
    return window_groups.selectExpr("first.*", "1 AS n_windows", kind_expr)


def _deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Keep one request per row key, since duplicate rows are already counted in ``copies``."""
    row_number = F.expr("row_number() OVER (PARTITION BY row ORDER BY row)")
    return requests.withColumn("repeat", row_number).filter("repeat = 1")


def _extract_anchors(settings: PassageSettings, batch: pa.RecordBatch) -> Columns:
    """Return each anchor's row key, first window position, window count, offset within the first
    window, core hash and context hash."""
    texts = batch["text"].to_pylist()
    hashes_by_text = [
        np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)
        for text in texts
    ]
    lengths = np.array([len(text_hashes) for text_hashes in hashes_by_text])
    word_hashes = np.concatenate(
        [*hashes_by_text, np.zeros(settings.min_words, np.uint64)]
    )

    core_hashes = np.zeros(len(word_hashes) - settings.core_words + 1, np.uint64)
    for offset in range(settings.core_words):
        core_hashes *= _HASH_BASE
        core_hashes += word_hashes[offset : offset + len(core_hashes)]
    core_hashes = mix_bits(core_hashes)
    # Pack the position into the low bits so the sliding minimum also gives the leftmost argmin.
    sliding_min = core_hashes & ~_POSITION_MASK | np.arange(
        len(core_hashes), dtype=np.uint64
    )
    width = 1
    while step := min(width, settings.reach + 1 - width):
        sliding_min = np.minimum(sliding_min[:-step], sliding_min[step:])
        width = width + step

    window_counts = np.maximum(lengths - settings.min_words + 1, 0)
    text_idx = np.repeat(np.arange(len(texts)), window_counts)
    start = indices_within_groups(window_counts)
    window_pos = (np.cumsum(lengths) - lengths)[text_idx] + start
    anchor_pos = (sliding_min[window_pos] & _POSITION_MASK).astype(np.int64)
    first_idx = run_starts(anchor_pos)
    n_windows = np.diff(first_idx, append=len(anchor_pos))
    window_pos = window_pos[first_idx]
    anchor_pos = anchor_pos[first_idx]
    spans = zip(
        window_pos.tolist(), (window_pos + n_windows + settings.min_words - 1).tolist()
    )
    digests = np.array(
        [xxhash.xxh3_64_intdigest(word_hashes[a:b]) for a, b in spans], np.uint64
    )
    hashes = (core_hashes[anchor_pos].view(np.int64), digests.view(np.int64))
    return [
        batch["row"].take(text_idx[first_idx]),
        start[first_idx],
        n_windows,
        anchor_pos - window_pos,
        *hashes,
    ]


def _iter_anchor_contexts(
    batch: pa.RecordBatch, settings: PassageSettings
) -> Iterator[tuple[dict, dict, list[bytes]]]:
    """Yield the row key, anchor and context words for each requested anchor."""
    for document in batch.to_pylist():
        words = document["text"].split()
        for anchor in document["items"]:
            stop = anchor["start"] + anchor["n_windows"] + settings.min_words - 1
            yield document["row"], anchor, words[anchor["start"] : stop]


def _compare_suffixes(settings: PassageSettings, _: int, rows: pa.Table) -> Columns:
    """Mark the first-occurrence windows and the unique windows in one bucket."""
    sort_keys = ["row.unnumbered", "row.doc_id", "row.variant", "start"]
    rows = rows.take(
        pc.sort_indices(rows.flatten(), [(key, "ascending") for key in sort_keys])
    )
    start, anchor_offset, n_copies = (
        to_numpy(rows[name]) for name in ("start", "lead", "copies")
    )
    contexts = pc.split_pattern(rows["context"].combine_chunks(), " ")
    lengths = contexts.value_lengths().to_numpy()
    encoded = contexts.flatten().dictionary_encode()

    # One row per suffix, aligned on the anchor and padded with a per-row sentinel that never matches.
    max_offset = settings.reach
    suffix_idx = np.arange(len(rows))
    word_matrix = np.repeat(
        ~suffix_idx[:, None].astype(np.int32), max_offset + settings.min_words, axis=1
    )
    col_idx = np.repeat(max_offset - anchor_offset, lengths) + indices_within_groups(
        lengths
    )
    word_matrix[np.repeat(suffix_idx, lengths), col_idx] = pc.rank(
        encoded.dictionary
    ).take(encoded.indices)
    right_lcp = _LcpIndex(word_matrix[:, max_offset:])
    left_lcp = _LcpIndex(word_matrix[:, max_offset - 1 :: -1])

    is_first, is_unique = np.zeros((2, len(rows), max_offset + 3), np.int8)
    for offset in range(max_offset + 1):
        valid_idx = np.flatnonzero(
            (offset <= anchor_offset)
            & (anchor_offset - offset + settings.min_words <= lengths)
        )
        window_keys = left_lcp.classes(offset) * len(rows) + right_lcp.classes(
            settings.min_words - offset
        )
        _, first_idx, group_ids = np.unique(
            window_keys[valid_idx], return_index=True, return_inverse=True
        )
        positions = (
            valid_idx[first_idx],
            anchor_offset[valid_idx[first_idx]] - offset + 1,
        )
        is_first[positions], is_unique[positions] = (
            1,
            np.bincount(group_ids, n_copies[valid_idx]) == 1,
        )

    marks = []
    for flags, kind in ((is_first, _FIRST), (is_unique, _UNIQUE)):
        boundary_rows, boundaries = np.nonzero(np.diff(flags))
        row_idx = boundary_rows[::2]
        run_start = boundaries[::2]
        run_end = boundaries[1::2]
        marks.append(
            [
                row_idx,
                start[row_idx] + run_start,
                run_end - run_start,
                np.full(len(row_idx), kind),
            ]
        )
    row_idx, *columns = np.concatenate(marks, axis=1)
    return [rows["row"].take(row_idx), *columns]


class _LcpIndex:
    """Sort ranks and longest common prefix (LCP) array for a set of word sequences."""

    def __init__(self, sequences: np.ndarray):
        order = np.lexsort(sequences.T[::-1])
        is_equal = sequences[order[1:]] == sequences[order[:-1]]
        self.rank = np.argsort(order)
        self.matched = np.logical_and.accumulate(is_equal, axis=1).sum(axis=1)

    def classes(self, n_words: int) -> np.ndarray:
        """Return an equivalence class id for each sequence, based on its first ``n_words`` words."""
        return np.concatenate([[0], np.cumsum(self.matched < n_words)])[self.rank]


def _remove_passages_from_batch(
    settings: PassageSettings, batch: pa.RecordBatch
) -> Columns:
    results, window_size = [], settings.min_words
    for text, marks in zip(batch["text"].to_pylist(), batch["items"]):
        if marks.is_valid:
            results.append(
                _remove_passages_from_text(
                    text, *map(to_numpy, marks.values.flatten()), window_size
                )
            )
        else:
            results.append((len(text.split()), 0, 0, [], [], text))
    return [batch["row"].field("doc_id"), *as_columns(results)]


def _remove_passages_from_text(
    text: bytes,
    start: np.ndarray,
    n_windows: np.ndarray,
    kind: np.ndarray,
    min_words: int,
) -> tuple[Any, ...]:
    data = np.frombuffer(b" " + text, np.uint8)
    is_whitespace = (data == 32) | (data >= 9) & (data <= 13)
    word_offsets = np.append(
        np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(text)
    )

    def build_span_mask(starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        start_counts = np.bincount(starts, minlength=len(word_offsets))
        end_counts = np.bincount(starts + lengths, minlength=len(word_offsets))
        return np.cumsum(start_counts - end_counts) > 0

    def build_window_mask(mark_kind: int) -> np.ndarray:
        return build_span_mask(start[kind == mark_kind], n_windows[kind == mark_kind])

    def find_span_boundaries(excluded_kind: int) -> np.ndarray:
        word_mask = build_span_mask(
            np.flatnonzero(
                build_window_mask(_SHARED) & ~build_window_mask(excluded_kind)
            ),
            min_words,
        )
        return np.flatnonzero(np.diff(word_mask, prepend=False))

    boundaries = find_span_boundaries(_UNIQUE), find_span_boundaries(_FIRST)
    spans = [
        [(a, b - a) for a, b in bounds.reshape(-1, 2).tolist()] for bounds in boundaries
    ]
    retained_offsets = [0, *word_offsets[boundaries[1]].tolist(), len(text)]
    retained_text = b"".join(
        text[a:b] for a, b in zip(retained_offsets[::2], retained_offsets[1::2])
    )
    return (
        len(word_offsets) - 1,
        *(sum(n for _, n in span_list) for span_list in spans),
        *spans,
        retained_text,
    )

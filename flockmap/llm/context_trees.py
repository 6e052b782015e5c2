"""A byte-level language model using context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is predicted bit by bit, and each of the 255 binary decisions has its own context tree
over the preceding bytes. A node's Krichevsky-Trofimov probability ``Pe`` depends only on its counts
of zeros and ones, and its weighted probability is ``Pw = (Pe + product of the children's Pw) / 2``.
Training is therefore order-independent and only needs n-gram counts, which Spark aggregates. A bit
is predicted by mixing the estimates along its context path, weighting each node by ``Pe / 2 Pw``.

Subtrees are partitioned by the last two bytes of context and weighted independently in tasks. Only
the top levels above them, a fixed-size table, are collected to the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockmap.functions.arrays import run_starts, to_list_array, to_numpy
from flockmap.llm.token_tables import CHUNK_BYTES, TokenizerSpec
from flockmap.operators.blocks import Columns, block_count, map_slots
from flockmap.session import checkpoint_parquet

DEPTH = 4
MAX_DEPTH = 6
GRAMS_PER_TASK = 250_000

_END_MARKER = b"\n"
_TOP_LEVELS = 2
_TOP_LEVEL_GRAMS = 1 << 16
_EVIDENCE_COLUMNS = [f"evidence{bit}" for bit in range(8)]
_LOG_GAMMA_TABLE_SIZE = 1 << 14


@dataclass(frozen=True)
class ContextTrees:
    """A fitted context-tree weighting model.

    ``counts`` holds the training n-gram counts, keyed by an integer that packs a byte followed by
    its context, most recent byte first. For each byte bigram, ``crown[bit]`` holds the offset and
    factor that the top two levels apply to a subtree's probability to get the final probability.
    """

    counts: DataFrame
    crown: np.ndarray
    depth: int

    @classmethod
    def fit(cls, documents: DataFrame, depth: int = DEPTH) -> ContextTrees:
        """Fit the model on the full text of every document, with contexts of up to ``depth`` bytes.

        Texts are normalized by lowercasing ASCII letters, joining words with single spaces and
        appending an end marker. With no training data, every bit has probability 0.5.
        """
        if not _TOP_LEVELS <= depth <= MAX_DEPTH:
            raise ValueError(f"depth must be {_TOP_LEVELS} to {MAX_DEPTH}")
        counts = checkpoint_parquet(_ngram_tokenizer(depth).count(documents), "grams")
        sum_columns = ["count", *_EVIDENCE_COLUMNS]
        schema = ", ".join(["key bigint", *(f"{name} double" for name in sum_columns)])
        summaries = map_slots(
            *_partition_by_subtree(counts, depth),
            partial(_summarize_subtrees, depth),
            schema,
        )
        bigram_totals = (
            summaries.groupBy("key")
            .agg(*(F.sum(name) for name in sum_columns))
            .toArrow()
        )
        dense = np.zeros((len(sum_columns), _TOP_LEVEL_GRAMS))
        dense[:, to_numpy(bigram_totals["key"])] = [
            to_numpy(column) for column in bigram_totals.columns[1:]
        ]
        top_weights = [
            _compute_tree_weights(
                np.arange(_TOP_LEVEL_GRAMS), dense[0], 1, bit, _TOP_LEVELS, evidence
            )[:2]
            for bit, evidence in enumerate(dense[1:])
        ]
        return cls(counts, np.array(top_weights), depth)

    def score(self, documents: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
        """Return ``row``, ``doc_id``, ``score`` and ``bits_per_byte`` for each document.

        ``score`` is the log10 probability and ``bits_per_byte`` the average code length. The end
        marker counts as a byte, so empty texts are scored too. Scoring does not update the model,
        so documents do not affect each other's scores.
        """
        tokenizer = _ngram_tokenizer(self.depth)
        query_ngrams = tokenizer.count(documents).selectExpr("key", "0L AS count")
        ngrams = (
            self.counts.union(query_ngrams)
            .groupBy("key")
            .agg(F.sum("count").alias("count"))
        )
        subtrees = _partition_by_subtree(
            checkpoint_parquet(ngrams, "grams"), self.depth
        )
        predict = partial(_predict, self.depth, self.crown)
        # Checkpoint to avoid two Python operators in one task, which would double its workers.
        predictions = checkpoint_parquet(
            map_slots(*subtrees, predict, "key bigint, value double"), "predictions"
        )
        scores = tokenizer.sum_per_document(
            documents, predictions, {"score": np.positive}, chunk_bytes
        )
        bits_per_byte = -F.col("score") * math.log2(10) / F.col("n_tokens")
        return scores.select(
            "row", "row.doc_id", "score", bits_per_byte.alias("bits_per_byte")
        )


def _ngram_tokenizer(depth: int) -> TokenizerSpec:
    return TokenizerSpec(partial(_extract_ngrams, depth), "bigint")


def _extract_ngrams(depth: int, texts: pa.BinaryArray) -> pa.ListArray:
    """Extract one n-gram per byte of normalized text, left-padding the context with end markers."""
    normalized = [
        b" ".join(text.lower().split()) + _END_MARKER for text in texts.to_pylist()
    ]
    lengths = np.array([len(text) for text in normalized])
    data = (_END_MARKER * depth).join([b"", *normalized, bytes(8)])
    # The sliding windows are little-endian, so the most recent byte is the most significant.
    windows = np.ndarray(len(data) - 8 - depth, "<i8", data, strides=(1,))
    text_mask = np.ones(len(windows), bool)
    text_mask[np.cumsum(lengths + depth)[:, None] - 1 - np.arange(depth)] = False
    ngrams = windows[text_mask]
    ngrams &= (1 << 8 * (depth + 1)) - 1
    return to_list_array(ngrams, lengths)


def _partition_by_subtree(ngrams: DataFrame, depth: int) -> tuple[DataFrame, int]:
    n_slots = block_count(ngrams.count(), GRAMS_PER_TASK)
    last_two_bytes = f"key >> {8 * (depth - _TOP_LEVELS)} & 65535"
    slot = F.expr(f"int(pmod(xxhash64({last_two_bytes}), {n_slots}))")
    return ngrams.withColumn("slot", slot), n_slots


def _summarize_subtrees(depth: int, _: int, rows: pa.Table) -> Columns:
    """Sum the counts and the subtrees' log ``Pw`` by byte bigram."""
    ngrams = to_numpy(rows["key"])
    counts = to_numpy(rows["count"])
    bigrams, inverse = np.unique(ngrams >> 8 * (depth - 1), return_inverse=True)
    evidence = (
        _compute_tree_weights(ngrams, counts, depth, bit, depth - 1)[2]
        for bit in range(8)
    )
    return [
        bigrams,
        np.bincount(inverse, counts),
        *(np.bincount(inverse, log_pw) for log_pw in evidence),
    ]


def _predict(depth: int, crown: np.ndarray, _: int, rows: pa.Table) -> Columns:
    """Return the log10 probability of each n-gram's last byte given its context."""
    ngrams = to_numpy(rows["key"])
    counts = to_numpy(rows["count"])
    log_probs = np.zeros(len(ngrams))
    for bit, top_weights in enumerate(crown):
        offset, factor = top_weights[:, ngrams >> 8 * (depth - 1)]
        log_probs += np.log10(
            offset
            + factor * _compute_tree_weights(ngrams, counts, depth, bit, depth - 1)[0]
        )
    return [ngrams, log_probs]


def _compute_tree_weights(
    ngrams: np.ndarray,
    counts: np.ndarray,
    depth: int,
    bit: int,
    n_levels: int,
    evidence: np.ndarray | None = None,
) -> np.ndarray:
    """Compute the tree weights for one bit, bottom-up from ``depth`` for ``n_levels`` levels.

    Returns an offset, a factor and an evidence term per n-gram. The probability of its bit is
    ``offset + factor * p``, where ``p`` is the probability from the deeper levels. The evidence
    terms of a node's n-grams sum to its log ``Pw``. If ``evidence`` is None, the deepest nodes are
    treated as leaves.
    """
    paths = (ngrams >> 8 * depth + 8 - bit) << 8 * depth | ngrams & (1 << 8 * depth) - 1
    order = np.argsort(paths)
    paths = paths[order]
    counts = counts[order].astype(np.int64)
    is_one = ngrams[order] >> 8 * depth + 7 - bit & 1
    offset = 0.0
    factor = 1.0
    child_evidence = None if evidence is None else evidence[order]
    for level in range(n_levels):
        starts = run_starts(paths >> 8 * level)
        node = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(paths)))
        total = np.add.reduceat(counts, starts)
        ones = np.add.reduceat(counts * is_one, starts)
        log_pw = log_pe = _log_kt(total - ones, ones)
        weight = np.ones(len(starts))
        if child_evidence is not None:
            children_log_pw = np.add.reduceat(child_evidence, starts)
            log_pw = np.logaddexp(log_pe, children_log_pw) - math.log(2)
            weight = 0.5 + 0.5 * np.tanh((log_pe - children_log_pw) / 2)
        estimate = (np.stack([total - ones, ones])[is_one, node] + 0.5) / (
            total[node] + 1
        )
        offset += weight[node] * (estimate - offset)
        factor *= 1 - weight[node]
        child_evidence = np.zeros(len(paths))
        child_evidence[starts] = log_pw
    result = np.empty((3, len(paths)))
    result[:, order] = offset, factor, child_evidence
    return result


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the log Krichevsky-Trofimov probability of a sequence with the given bit counts."""
    log_numerator = _log_gamma_of_half(2 * zeros + 1) + _log_gamma_of_half(2 * ones + 1)
    return (
        log_numerator - _log_gamma_of_half(2 * (zeros + ones + 1)) - math.log(math.pi)
    )


def _log_gamma_of_half(doubled: np.ndarray) -> np.ndarray:
    values = _log_gamma_table()[np.minimum(doubled, _LOG_GAMMA_TABLE_SIZE) - 1]
    exceeds_table = doubled > _LOG_GAMMA_TABLE_SIZE
    values[exceeds_table] = [
        math.lgamma(n / 2) for n in doubled[exceeds_table].tolist()
    ]
    return values


@cache
def _log_gamma_table() -> np.ndarray:
    return np.array([math.lgamma(n / 2) for n in range(1, _LOG_GAMMA_TABLE_SIZE + 1)])

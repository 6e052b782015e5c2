"""Unigram word model, used as a language model baseline and to count out-of-vocabulary words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from flockmap.llm.token_tables import CHUNK_BYTES, TokenizerSpec
from flockmap.session import checkpoint_parquet

SMOOTHING = 0.5


def _tokenize_words(texts: pa.BinaryArray) -> pa.ListArray:
    """Split into ASCII-lowercased words. An appended space adds an empty end-of-document token."""
    padded = pc.binary_join_element_wise(texts, b"", b" ").view(pa.string())
    words = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(pc.ascii_lower(padded)))
    return words.view(pa.list_(pa.binary()))


_WORD_TOKENIZER = TokenizerSpec(_tokenize_words, "binary")


@dataclass(frozen=True)
class WordFrequencies:
    """Token counts from the training corpus, kept in a distributed DataFrame."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int

    @classmethod
    def fit(cls, documents: DataFrame) -> WordFrequencies:
        counts = checkpoint_parquet(_WORD_TOKENIZER.count(documents), "words")
        return cls(
            counts, *counts.selectExpr("coalesce(sum(count), 0)", "count(*)").first()
        )

    def score(self, documents: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
        """Return each document's ``row``, ``n_tokens`` (including the end token), ``n_known``
        (in-vocabulary tokens), and log10 probability as ``score``. Smoothing treats all
        out-of-vocabulary words as one extra vocabulary entry."""
        total = self.n_tokens + SMOOTHING * (self.n_distinct + 1)
        terms = {
            "n_known": np.sign,
            "score": lambda count: np.log10((count + SMOOTHING) / total),
        }
        lookup_table = self.counts.selectExpr("key", "double(count) AS value")
        sums = _WORD_TOKENIZER.sum_per_document(
            documents, lookup_table, terms, chunk_bytes
        )
        return sums.selectExpr("row", "n_tokens", "bigint(n_known) AS n_known", "score")

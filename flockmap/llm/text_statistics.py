"""Document-level text quality features for any language with whitespace-delimited words."""

from __future__ import annotations

import operator
import string
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_PUNCTUATION = ".,;:?'\"()-"
_SENTENCE_ENDS = (b".", b"!", b"?", b'"')


def _ascii_codes(characters: str) -> np.ndarray:
    return np.frombuffer(characters.encode("ascii"), np.uint8)


_BYTE_CLASSES = {
    "lower_share": _ascii_codes(string.ascii_lowercase),
    "upper_share": _ascii_codes(string.ascii_uppercase),
    "digit_share": _ascii_codes(string.digits),
    "punctuation_share": _ascii_codes(_PUNCTUATION),
    "symbol_share": np.setdiff1d(
        _ascii_codes(string.punctuation), _ascii_codes(_PUNCTUATION)
    ),
    "non_ascii_share": np.arange(128, 256),
}


class TextStatistics(NamedTuple):
    """Quality features of one text. All fields are 0 for an empty text.

    The ``*_share`` fields are fractions of the text's bytes, words or non-blank lines.
    """

    n_words: float
    mean_word_bytes: float
    one_byte_word_share: float
    distinct_word_share: float
    top_word_share: float
    stutter_share: float
    repeated_trigram_share: float
    mean_line_words: float
    repeated_line_share: float
    ended_line_share: float
    byte_entropy: float
    lower_share: float
    upper_share: float
    digit_share: float
    punctuation_share: float
    symbol_share: float
    non_ascii_share: float


def compute_text_statistics(text: bytes) -> TextStatistics:
    """Compute the statistics for one UTF-8 encoded text."""
    words = text.split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    n_words = len(words) or 1
    n_lines = len(lines) or 1
    n_trigrams = max(len(words) - 2, 0)
    word_counts = Counter(words)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / (
        len(text) or 1
    )
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    n_distinct_trigrams = len(set(zip(words, words[1:], words[2:])))
    return TextStatistics(
        n_words=len(words),
        mean_word_bytes=word_lengths.sum() / n_words,
        one_byte_word_share=np.count_nonzero(word_lengths == 1) / n_words,
        distinct_word_share=len(word_counts) / n_words,
        top_word_share=(max(word_counts.values(), default=1) - 1) / n_words,
        stutter_share=sum(map(operator.eq, words, words[1:])) / n_words,
        repeated_trigram_share=(n_trigrams - n_distinct_trigrams) / (n_trigrams or 1),
        mean_line_words=len(words) / n_lines,
        repeated_line_share=(len(lines) - len(set(lines))) / n_lines,
        ended_line_share=sum(line.endswith(_SENTENCE_ENDS) for line in lines) / n_lines,
        byte_entropy=abs(nonzero_freqs @ np.log2(nonzero_freqs)),
        **{name: byte_freqs[codes].sum() for name, codes in _BYTE_CLASSES.items()},
    )


def text_statistics(text: Column) -> Column:
    """Compute a struct of :class:`TextStatistics` fields from a non-null string column."""
    field_names = TextStatistics._fields

    @F.arrow_udf(", ".join(f"{name} double" for name in field_names))
    def statistics(texts: pa.Array) -> pa.Array:
        features = np.array(
            [compute_text_statistics(text.as_py()) for text in texts], np.float64
        )
        return pa.StructArray.from_arrays(
            list(features.reshape(-1, len(field_names)).T), field_names
        )

    return statistics(text.cast("binary"))

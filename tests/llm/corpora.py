"""Helpers for building small document DataFrames. All text is synthetic test data."""

import random

from flockmap.sources.models import create_small_dataframe

SCHEMA = "doc_id bigint, text string, source string"
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "document",
    "key",
    "score",
    "kept",
    "copy",
    "size",
    "statistics",
    "a.b",
)
_SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sha", "é", "ving", "or", "ül", "be", "st")

EDGE_CASE_ROWS = [
    (9001, None, "web"),
    (9002, "", None),
    (9003, " \t\n", "web"),
    (None, "a text without an id", "books"),
    (None, None, None),
    (9004, "one id, first text", "web"),
    (9004, "one id, quite another text", "books"),
    (9005, "a repeated row", "web"),
    (9005, "a repeated row", "web"),
    (-7, "Ünï cödé 漢字 😀 𪚥 \x00 ΣΑΣ İ é\x0b\x0cend\r\n", "été"),
]


def words(n_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(n_words: int, seed: int) -> str:
    """Generate random text as capitalized lines of up to twelve words, each ending in a period."""
    tokens = words(n_words, seed)
    lines = (" ".join(tokens[start : start + 12]) for start in range(0, n_words, 12))
    return "\n".join(f"{line.capitalize()}." for line in lines)


def create_documents_df(spark, rows, n_partitions: int = 3):
    """Create a DataFrame of (doc_id, text[, source]) rows, with extra columns to test name collisions."""
    schema = ", ".join(
        [SCHEMA, *(f"`{name}` int" for name in CONFLICTING_COLUMN_NAMES)]
    )
    padded_rows = [
        (*(*row, "web")[:3], *range(len(CONFLICTING_COLUMN_NAMES))) for row in rows
    ]
    return create_small_dataframe(spark, padded_rows, schema).repartition(n_partitions)


def nulls_last_key(doc_id):
    """Return a sort key that orders null IDs last."""
    return doc_id is None, doc_id or 0

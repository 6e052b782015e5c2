import random
import re
from collections import Counter

import pytest

from flockmap.llm import queries
from flockmap.llm.repeated_passages import PassageSettings, remove_repeated_passages
from flockmap.queries.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    nulls_last_key,
    generate_text,
)


def reference_repeated_passages(rows, window_size):
    """Return each row's ID, word count, repeated and removed word positions, and remaining text."""
    documents = [
        (row[0], re.split(r"(?<![^ \t-\r])(?=[^ \t-\r])", row[1] or "")) for row in rows
    ]
    occurrences = {}
    for row_idx, (doc_id, (_, *raw_words)) in enumerate(documents):
        words = [word.rstrip(" \t\n\x0b\x0c\r") for word in raw_words]
        for pos in range(len(words) - window_size + 1):
            window = " ".join(words[pos : pos + window_size])
            occurrences.setdefault(window, []).append(
                (nulls_last_key(doc_id), pos, row_idx)
            )
    repeated = [set() for _ in rows]
    removed = [set() for _ in rows]
    for matches in (matches for matches in occurrences.values() if len(matches) > 1):
        first = min(matches)
        for sort_key, pos, row_idx in matches:
            repeated[row_idx].update(range(pos, pos + window_size))
            removed[row_idx].update(
                range(pos, pos + window_size) if (sort_key, pos) > first[:2] else ()
            )
    return Counter(
        (
            doc_id,
            len(parts) - 1,
            frozenset(repeated_positions),
            frozenset(removed_positions),
        )
        + (
            "".join(
                part
                for pos, part in enumerate(parts, -1)
                if pos not in removed_positions
            ),
        )
        for (doc_id, parts), repeated_positions, removed_positions in zip(
            documents, repeated, removed
        )
    )


def summarize_result(result_df):
    summary = Counter()
    for row in result_df.collect():
        repeated, removed = (
            frozenset(
                pos for start, length in spans for pos in range(start, start + length)
            )
            for spans in (row.repeated_spans, row.removed_spans)
        )
        assert (row.repeated_words, row.removed_words) == (len(repeated), len(removed))
        summary[row.doc_id, row.n_words, repeated, removed, row.text] += 1
    return summary


@pytest.mark.parametrize(("core_words", "crowd"), [(1, 10**6), (3, 30), (7, 1)])
def test_finds_all_repeats_among_many_partial_matches(spark, core_words, crowd):
    rng = random.Random(core_words)
    texts = [
        " ".join(rng.choices(["a", "b", "ab"], k=rng.randint(0, 90))) for _ in range(50)
    ]
    rows = [
        *enumerate(texts),
        (3, texts[3]),
        (None, texts[4]),
        (60, "x " * 40),
        *EDGE_CASE_ROWS,
    ]
    settings = PassageSettings(8, core_words, crowd)
    result_df = remove_repeated_passages(create_documents_df(spark, rows), settings)
    assert summarize_result(result_df) == reference_repeated_passages(rows, 8)


def test_removes_later_occurrences_of_50_words_but_not_49(spark):
    passage = [f"w{i}" for i in range(50)]
    long_text = generate_text(60_000, 1)
    rows = [
        (1, f"{long_text} {' '.join(passage)}"),
        (2, " before\t" + "\n".join(passage) + "  after "),
        (3, " ".join(["other", *passage[1:]])),
    ]
    actual = sorted(
        remove_repeated_passages(create_documents_df(spark, rows)).collect()
    )
    assert [(row.repeated_words, row.removed_words) for row in actual] == [
        (50, 0),
        (50, 50),
        (0, 0),
    ]
    assert [row.text for row in actual] == [rows[0][1], " before\tafter ", rows[2][1]]


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_input_without_a_full_window_is_unchanged(spark, rows):
    result_df = remove_repeated_passages(create_documents_df(spark, rows))
    assert summarize_result(result_df) == reference_repeated_passages(rows, 50)


def test_job_matches_brute_force(spark, study):
    rows = read_table(spark, study, "documents").select("doc_id", "text").collect()
    assert summarize_result(
        queries.repeated_passages(spark, study)
    ) == reference_repeated_passages(rows, 50)

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from flockmap.llm import queries, queries_sql
from flockmap.llm.context_trees import ContextTrees
from flockmap.llm.word_frequencies import WordFrequencies
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    nulls_last_key,
    generate_text,
)
from tests.support.compare import assert_same_table, run_sql

TRAINING_ROWS = [
    *((n, generate_text(25, n)) for n in range(8)),
    (8, "ab " * 9000),
    *EDGE_CASE_ROWS[:5],
]
SCORING_ROWS = [
    *TRAINING_ROWS,
    (20, generate_text(30, 20)),
    (21, "  QZX qzx\n"),
    *EDGE_CASE_ROWS[5:],
]


def reference_tokenize(text):
    return (text or "").encode().lower().split()


def get_bit_contexts(text, depth):
    """Yield (preceding bits in the byte, context bytes with the most recent first, bit) per bit."""
    data = b"\n" * depth + b" ".join(reference_tokenize(text)) + b"\n"
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        yield from (
            (bits[:n], data[offset - depth : offset][::-1], int(bits[n]))
            for n in range(8)
        )


class ReferenceContextTreeModel:
    """Reference context tree weighting model. Estimates are updated bit by bit, and a prediction is
    the ratio of the root's weighted probability with and without the next bit."""

    def __init__(self, texts, depth):
        self.depth = depth
        self.children = defaultdict(set)
        self.seen = defaultdict(lambda: [0, 0])
        self.log_kt = defaultdict(float)
        for tree, context, bit in (
            event for text in texts for event in get_bit_contexts(text, depth)
        ):
            for length in range(depth + 1):
                node = tree, context[:length]
                self.log_kt[node] += self.log_estimate(node, bit)
                self.seen[node][bit] += 1
                self.children[node].add(context[: length + 1])

    def log_estimate(self, node, bit):
        return math.log((self.seen[node][bit] + 0.5) / (sum(self.seen[node]) + 1))

    def log_weighted(self, tree, path=b"", context=None, bit=None):
        log_node, children = self.log_kt[tree, path], self.children[tree, path]
        if context and context.startswith(path):
            log_node += self.log_estimate((tree, path), bit)
            children = children | {context[: len(path) + 1]}
        if len(path) == self.depth:
            return log_node
        log_children = sum(
            self.log_weighted(tree, child, context, bit) for child in children
        )
        return max(log_node, log_children) + math.log(
            (1 + math.exp(-abs(log_node - log_children))) / 2
        )

    def log10_probability(self, text):
        event_counts = Counter(get_bit_contexts(text, self.depth))
        log_baselines = {
            tree: self.log_weighted(tree)
            for tree in {event[0] for event in event_counts}
        }
        log_probs = (
            n * (self.log_weighted(t, b"", c, b) - log_baselines[t])
            for (t, c, b), n in event_counts.items()
        )
        return sum(log_probs) / math.log(10)


def assert_close(actual, expected):
    def sort_rows(rows):
        return sorted(rows, key=lambda row: (nulls_last_key(row[0]), row[1:]))

    actual, expected = sort_rows(actual), sort_rows(expected)
    assert [row[0] for row in actual] == [row[0] for row in expected]
    np.testing.assert_allclose(
        [row[1:] for row in actual], [row[1:] for row in expected], rtol=1e-7
    )


@pytest.mark.parametrize("depth", [2, 4])
def test_scores_match_sequential_context_tree_weighting(spark, depth):
    reference_model = ReferenceContextTreeModel(
        [row[1] for row in TRAINING_ROWS[5:]], depth
    )
    rows = SCORING_ROWS[7:]
    expected = []
    for doc_id, text, *_ in rows:
        score = reference_model.log10_probability(text)
        n_bytes = len(b" ".join(reference_tokenize(text))) + 1
        expected.append((doc_id, score, -score * math.log2(10) / n_bytes))
    model = ContextTrees.fit(create_documents_df(spark, TRAINING_ROWS[5:]), depth)
    scores_df = model.score(create_documents_df(spark, rows), chunk_bytes=8000)
    assert_close(scores_df.drop("row").collect(), expected)


def test_word_scores_match_reference_unigram_model(spark):
    counts = Counter(
        token for row in TRAINING_ROWS for token in [*reference_tokenize(row[1]), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = []
    for doc_id, text, *_ in SCORING_ROWS:
        frequencies = np.array(
            [counts[token] for token in [*reference_tokenize(text), None]]
        )
        expected.append(
            (
                doc_id,
                len(frequencies),
                sum(frequencies > 0),
                np.log10((frequencies + 0.5) / smoothed_total).sum(),
            )
        )
    model = WordFrequencies.fit(create_documents_df(spark, TRAINING_ROWS))
    scores_df = model.score(create_documents_df(spark, SCORING_ROWS), chunk_bytes=4000)
    assert_close(
        scores_df.select("row.doc_id", "n_tokens", "n_known", "score").collect(),
        expected,
    )


def test_fit_and_score_handle_empty_input(spark):
    empty_df = create_documents_df(spark, [])
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    tree_model = ContextTrees.fit(empty_df)
    word_model = WordFrequencies.fit(empty_df)
    assert [
        row.bits_per_byte for row in tree_model.score(docs_df).collect()
    ] == pytest.approx([8] * 10)
    assert {
        (row.n_known, row.score) for row in word_model.score(docs_df).collect()
    } == {(0, 0.0)}
    assert tree_model.score(empty_df).collect() == []


def test_language_scores_query_matches_reference_sql_and_predicts_held_out_texts(
    spark, study
):
    actual = queries.language_scores(spark, study).toArrow()
    expected = run_sql(queries_sql.WORD_FREQUENCY_SCORES, study)
    assert_same_table(actual.drop_columns(["score", "bits_per_byte"]), expected, 1e-9)
    assert 1 < np.median(actual.filter(actual["held_out"])["bits_per_byte"]) < 2.5

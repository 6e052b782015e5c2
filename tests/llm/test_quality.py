from collections import Counter

import numpy as np
import pytest

from flockmap.llm import queries
from flockmap.llm.quality import drop_low_quality, fit_quality_rules, score_quality
from flockmap.llm.rule_ensemble import (
    RuleEnsemble,
    fit_rule_ensemble,
    fit_lasso_logistic,
)
from flockmap.llm.text_statistics import compute_text_statistics
from flockmap.queries.tables import read_table
from flockmap.sources.models import create_small_dataframe
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_text, words


def reference_probability(ensemble, statistics):
    log_odds = ensemble.intercept + sum(
        rule.weight
        for rule in ensemble.rules
        if all(
            (statistics[name] > threshold) == is_above
            for name, is_above, threshold in rule.conditions
        )
    )
    return 1 / (1 + np.exp(-log_odds))


def test_text_statistics_match_hand_computed_values():
    stats = compute_text_statistics(b"a a a a B1.\n\n#\n#")
    assert (stats.n_words, stats.mean_word_bytes, stats.one_byte_word_share) == (
        7,
        9 / 7,
        6 / 7,
    )
    assert (stats.distinct_word_share, stats.top_word_share) == (3 / 7, 3 / 7)
    assert (stats.stutter_share, stats.repeated_trigram_share) == (4 / 7, 1 / 5)
    assert (stats.repeated_line_share, stats.ended_line_share) == (1 / 3, 1 / 3)
    assert (stats.upper_share, stats.digit_share, stats.symbol_share) == (
        1 / 16,
        1 / 16,
        2 / 16,
    )
    assert not any(compute_text_statistics(b""))


def test_lasso_weights_satisfy_kkt_conditions():
    rng = np.random.default_rng(0)
    design = np.vstack([np.ones(600), rng.random((30, 600)) < 0.3])
    labels = 1.0 * (
        rng.random(600) < 1 / (1 + np.exp(1 - 3 * design[1] + 2 * design[2]))
    )
    penalties = np.r_[0, np.full(30, 0.02)]
    weights = fit_lasso_logistic(design, labels, penalties)
    gradient = design @ (1 / (1 + np.exp(-weights @ design)) - labels) / 600
    active = weights != 0
    assert weights[1] > 0 > weights[2] and active.sum() < 8
    np.testing.assert_allclose(
        gradient[active], -np.sign(weights[active]) * penalties[active], atol=1e-3
    )
    assert np.all(np.abs(gradient[~active]) <= penalties[~active] + 1e-3)


def test_learns_conjunction_from_noisy_labels():
    rng = np.random.default_rng(1)
    features = rng.random((3000, 4))
    true_labels = (features[:, 0] > 0.6) & (features[:, 2] <= 0.5)
    noisy_labels = 1.0 * (true_labels ^ (rng.random(3000) < 0.05))
    ensemble = fit_rule_ensemble(features[:2000], "abcd", noisy_labels[:2000])
    assert {condition.statistic for condition in ensemble.rules[0].conditions} == {
        "a",
        "c",
    }
    predicted = [
        reference_probability(ensemble, dict(zip("abcd", row))) > 0.5
        for row in features[2000:]
    ]
    assert np.mean(predicted == true_labels[2000:]) > 0.97


def test_compiled_rules_score_and_filter_edge_cases_like_python_reference(
    spark, folder
):
    # Texts with "###" between words are synthetic low-quality examples.
    labelled_rows = [
        (n, generate_text(60, n) if n % 3 else " ### ".join(words(40, n)))
        for n in range(90)
    ]
    rows = [*labelled_rows, (99, generate_text(80_000, 1)), *EDGE_CASE_ROWS]
    labels = [
        *((n, int(n % 3 > 0)) for n in range(90)),
        (1, 1),
        (2, None),
        (None, 0),
        (777, 1),
    ]
    docs_df = create_documents_df(spark, rows)
    fit_quality_rules(
        docs_df, create_small_dataframe(spark, labels, "doc_id bigint, quality int")
    ).save(spark, f"{folder}/rules.json")
    rules = RuleEnsemble.load(spark, f"{folder}/rules.json")
    scores = [
        reference_probability(
            rules, compute_text_statistics((row[1] or "").encode())._asdict()
        )
        for row in rows
    ]
    assert [score >= 0.3 for score in scores[:91]] == [
        *(n % 3 > 0 for n in range(90)),
        True,
    ]

    actual = score_quality(docs_df, rules).collect()
    assert Counter(
        (row.doc_id, round(row.score, 9), row.predicted) for row in actual
    ) == Counter(
        (row[0], round(score, 9), int(score >= 0.3)) for row, score in zip(rows, scores)
    )
    filtered_df = drop_low_quality(docs_df, rules)
    assert filtered_df.dtypes == docs_df.dtypes
    assert Counter(row[:2] for row in filtered_df.collect()) == Counter(
        row[:2] for row, score in zip(rows, scores) if score >= 0.3
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_scores_default_to_one_half_without_labels(spark, rows):
    docs_df = create_documents_df(spark, rows)
    rules = fit_quality_rules(
        docs_df, create_small_dataframe(spark, [], "doc_id bigint, quality int")
    )
    assert [row.score for row in score_quality(docs_df, rules).collect()] == [
        0.5
    ] * len(rows)


def test_quality_scores_query_predicts_held_out_labels(spark, study):
    scores_df = queries.quality_scores(spark, study).filter("held_out")
    labels_df = read_table(spark, study, "labels").dropna(subset=["quality"])
    predictions = scores_df.join(labels_df, "doc_id").collect()
    assert np.mean([row.predicted == row.quality for row in predictions]) >= 0.92
    assert np.mean([row.predicted for row in predictions if not row.quality]) < 0.5

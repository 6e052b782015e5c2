"""Tests that run jobs on a small study and compare against hand-computed results."""

import json
import math
from pathlib import Path

import pytest
from flockmap.queries import mixtures, reports, scaling
from flockmap.queries.tables import FEATURES, table_path
from flockmap.sources.models import create_small_dataframe

IDENTITY = [1.0, 0, 0, 0, 1, 0, 0, 0, 1]
# sample_id, site_id, outcome, feature1, feature2; all other features are null.
SAMPLES = [
    (1, 10, 1, 2.0, 5.0),
    (1, 10, 1, 2.0, 5.0),
    (2, 10, 1, 4.0, None),
    (3, 10, 1, math.nan, None),
    (4, 20, 1, 12.0, 7.0),
    (5, 10, 0, 100.0, 9.0),
]
TABLES = {
    "samples": (
        "sample_id long, site_id long, outcome int, "
        + ", ".join(f"{x} double" for x in FEATURES),
        [(*row, *[None] * 10) for row in SAMPLES],
    ),
    "saved_points": (
        "sample_id long, outcome int, umap1 double, umap2 double, umap3 double",
        [(n, outcome, 0, 0, 0) for n, outcome in enumerate([1, 1, 1, 0, 0, None, 1])],
    ),
    "saved_labels": (
        "sample_id long, cluster_label int, probabilities array<double>",
        [(n, cluster, None) for n, cluster in enumerate([4, 4, 4, 4, 2, 2])],
    ),
    "saved_scaler": ("feature string", [("feature1",), ("feature2",)]),
    "embedding_trials": (
        "run_id long, trial_no int, n_neighbors int, learning_rate double, spread double, "
        "score double",
        [
            (1, 0, 15, 0.5, 1, math.nan),
            (1, 2, 20, 1, 2, 3),
            (1, 1, 30, 0.1, 1, 3),
            (2, 0, 9, 1, 1, 4),
        ],
    ),
    "mixture_trials": (
        "run_id long, trial_no int, n_components int, covariance_type string, "
        "silhouette_score double",
        [
            (1, 0, 2, "full", 0.1),
            (1, 2, 3, "diag", 0.4),
            (1, 1, 5, "tied", 0.4),
            (2, 0, 2, "full", None),
        ],
    ),
    "layout_points": (
        "sample_id long, umap1 double, umap2 double, umap3 double",
        [(1, 0, 0, 0), (2, 1, 2, 2), (3, None, 0, 0)],
    ),
    "saved_mixtures": (
        "model_id long, component int, covariance_type string, weight double, "
        "center array<double>, covariance array<double>",
        [
            (1, 0, "spherical", 1, [0, 0, 0], IDENTITY),
            (2, 0, "full", 1, [0, 0, 0], IDENTITY),
        ],
    ),
}


@pytest.fixture(scope="module")
def tiny_study(spark, tmp_path_factory):
    study_dir = str(tmp_path_factory.mktemp("study"))
    for name, (schema, rows) in TABLES.items():
        create_small_dataframe(spark, rows, schema).coalesce(1).write.parquet(
            table_path(study_dir, name)
        )
    return study_dir


def test_outcomes_by_cluster(spark, tiny_study):
    assert sorted(reports.cluster_outcome_table(spark, tiny_study).collect()) == [
        (2, 0, 1, 100.0, 50.0),
        (4, 0, 1, 25.0, 50.0),
        (4, 1, 3, 75.0, 100.0),
    ]


def test_best_settings_break_ties_by_earliest_trial(spark, tiny_study):
    best_df = reports.best_settings_per_run(spark, tiny_study)
    settings_df = best_df.select(
        "run_id", "n_neighbors", "n_components", "covariance_type"
    )
    assert sorted(settings_df.collect()) == [
        (1, 30, 5, "tied"),
        (2, 9, None, None),
    ]


def test_summary_report(spark, tiny_study):
    common_values = (7, 2, 30, 0.1, 1.0, 5, "tied")
    actual = reports.summary_report(spark, tiny_study).collect()
    assert sorted(actual) == [(2, 2, *common_values), (4, 4, *common_values)]


def test_information_criteria(spark, tiny_study):
    deviance = 6 * math.log(2 * math.pi) + 9
    actual = (
        mixtures.mixture_information_criteria(spark, tiny_study)
        .orderBy("model_id")
        .collect()
    )
    for row, n_free_params in zip(actual, (4, 9), strict=True):
        assert row.aic == pytest.approx(deviance + 2 * n_free_params)
        assert row.bic == pytest.approx(deviance + math.log(2) * n_free_params)


def test_cohort_is_imputed_and_scaled_with_cohort_statistics(spark, tiny_study):
    # feature2 is missing for half the cohort. feature1 ranges from 2 to 12; site 10's median is 3.
    assert sorted(scaling.prepare_outcome_cohort(spark, tiny_study).collect()) == [
        (sample_id, "feature1", pytest.approx(value))
        for sample_id, value in enumerate([0.0, 0.2, 0.1, 1.0], start=1)
    ]

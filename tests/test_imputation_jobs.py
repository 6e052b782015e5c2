"""Tests for imputation, scaling and profiling jobs checked against bounds, not exact values."""

import math

import numpy as np
import pytest
from flockmap.plans.audit import audit_imputers
from flockmap.queries import cleaning, scaling, tables
from flockmap.queries.tables import FEATURES
from tests.support.frames import to_sorted_pandas, collect_feature_matrix


@pytest.fixture(scope="module")
def samples(spark, study):
    return collect_feature_matrix(
        tables.sample_features(spark, study), "sample_id", FEATURES
    )


@pytest.fixture(scope="module")
def arrivals(spark, study):
    return collect_feature_matrix(
        tables.arrival_features(spark, study), "arrival_id", FEATURES
    )


def assert_near_quantile(estimate, column, probability):
    values = np.sort(column[~np.isnan(column)])
    last_index = len(values) - 1
    assert values[math.floor((probability - 0.01) * last_index)] <= estimate
    assert estimate <= values[math.ceil((probability + 0.01) * last_index)]


def assert_imputed_within_range(imputed, original, training):
    observed = ~np.isnan(original)
    assert np.array_equal(imputed[observed], original[observed])
    in_range = (imputed >= np.nanmin(training, axis=0)) & (
        imputed <= np.nanmax(training, axis=0)
    )
    assert in_range[~observed].all()


def test_approximate_quartiles_are_within_one_percentile(spark, study, samples):
    result = to_sorted_pandas(scaling.scale_robust_approx(spark, study))
    for name, column in zip(FEATURES, samples.T):
        rows = result[result.feature == name]
        ((q25, median, q75),) = rows[["q25", "q50", "q75"]].drop_duplicates().to_numpy()
        for estimate, probability in zip((q25, median, q75), (0.25, 0.5, 0.75)):
            assert_near_quantile(estimate, column, probability)
        np.testing.assert_allclose(rows.scaled, (column - median) / (q75 - q25 or 1))


def test_approximate_distinct_counts_preserve_column_classification(spark, study):
    exact = to_sorted_pandas(cleaning.classify_columns(spark, study))
    approx = to_sorted_pandas(cleaning.classify_columns_approx(spark, study))
    assert approx[["column_name", "kind"]].equals(exact[["column_name", "kind"]])
    errors = abs(approx.n_distinct - exact.n_distinct)
    assert (errors <= np.maximum(0.05 * exact.n_distinct, 1)).all()


def test_audit_report_matches_written_tables(spark, study, arrivals, folder):
    df = tables.arrival_features(spark, study)
    trials = [("knn", 10), ("iterative", 1)]
    report = audit_imputers(df, "arrival_id", FEATURES, trials, folder).collect()
    assert len(report) == 2 * np.isnan(arrivals).any(axis=0).sum()
    for method, setting in trials:
        path = f"{folder}/{method}_{setting}/current"
        output_df = spark.read.csv(path, df.schema, header=True)
        imputed = collect_feature_matrix(output_df, "arrival_id", FEATURES)
        assert_imputed_within_range(imputed, arrivals, arrivals)
        for row in (row for row in report if row[:2] == (method, setting)):
            index = FEATURES.index(row.feature)
            column = imputed[:, index]
            fill_values = imputed[np.isnan(arrivals[:, index]), index]
            assert (
                row.n_missing,
                row.imputed_std,
                row.imputed_values_mean,
            ) == pytest.approx(
                (len(fill_values), column.std(ddof=1), fill_values.mean()), abs=1e-4
            )
    with pytest.raises(ValueError, match="Unknown audited imputation method 'mode'"):
        audit_imputers(df, "arrival_id", FEATURES, [("mode", 1)], folder)

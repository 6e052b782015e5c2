"""Tests for the imputers on small DataFrames with varied missing-value patterns."""

from dataclasses import replace

import numpy as np
import pytest
from flockmap.operators.imputation import (
    fit_neighbor_imputer,
    imputation_statistics,
    impute_by_group,
)
from flockmap.operators.neighbors import SearchSizes
from tests.support import brute_force
from tests.support.frames import create_features_df, collect_feature_matrix

NAN, INF = np.nan, np.inf


def generate_values_with_missing(n_rows, seed=0):
    """Generate a matrix with missing values: four correlated columns, one constant, one all NaN.

    Row 0 is entirely missing, and row 1 is missing all four correlated columns.
    """
    rng = np.random.default_rng(seed)
    correlated = (
        rng.normal(size=(n_rows, 1)) * [1, -2, 10, 5] + rng.normal(size=(n_rows, 4)) / 3
    )
    values = np.column_stack(
        [correlated.round(1), np.full(n_rows, 0.1), np.full(n_rows, NAN)]
    )
    values[rng.random(values.shape) < [0.02, 0.1, 0.2, 0.4, 0.1, 0]] = NAN
    values[0], values[1, :4] = NAN, NAN
    return values


def reference_knn_impute(values, donors):
    imputed = values.copy()
    distances = brute_force.distances(values, donors, "gappy_euclidean").round(6)
    for row, column in np.argwhere(np.isnan(values[:, :-1])):
        order = np.argsort(distances[row], kind="stable")
        neighbors = order[~np.isnan(distances[row, order] + donors[order, column])][:5]
        imputed[row, column] = np.nanmean(
            donors[neighbors if len(neighbors) else order, column]
        )
    return imputed


@pytest.mark.parametrize(("method", "fill"), [("mean", 4.0), ("median", 2.0)])
def test_group_imputation_uses_only_values_from_same_group(spark, method, fill):
    sites = ["a", "a", "a", "a", "b", None, None]
    values = [1.0, 2.0, 9.0, NAN, None, 3.0, None]
    df = spark.createDataFrame(
        zip(range(7), values, sites), "id int, x double, `s.1` string"
    )
    imputed_df = impute_by_group(df, "s.1", method=method).orderBy("id")
    assert imputed_df.dtypes == df.dtypes
    assert [row.x for row in imputed_df.collect()] == [
        1.0,
        2.0,
        9.0,
        fill,
        None,
        3.0,
        None,
    ]


@pytest.mark.parametrize(
    "sizes", [SearchSizes(), SearchSizes(60, 40, 300)], ids=["usual", "tiny"]
)
def test_knn_imputation_matches_brute_force(spark, sizes):
    train_values = generate_values_with_missing(1200)
    new_values = generate_values_with_missing(150, seed=1)
    train_values[800:] = [1.0, NAN, 9.0, NAN, 0.1, NAN]
    train_df, columns = create_features_df(spark, train_values)
    imputer = replace(fit_neighbor_imputer(train_df, "id", columns), sizes=sizes)
    for values in (train_values, new_values):
        imputed_df = imputer.transform(create_features_df(spark, values)[0], "id")
        expected = reference_knn_impute(values, train_values)
        np.testing.assert_allclose(
            collect_feature_matrix(imputed_df, "id", columns), expected, atol=1e-12
        )


def reference_tree_impute(
    matrix, target, train_mask, impute_mask, candidates, bin_edges
):
    """Fit a regression tree by exhaustive split search and impute ``impute_mask`` rows in place.

    Each imputed value is the mean target value of the training rows in its leaf.
    """
    splits, values = [], matrix[train_mask, target]
    for predictor in candidates[0] if len(candidates) else ():
        for threshold in bin_edges[predictor]:
            left = matrix[train_mask, predictor] <= threshold
            if min(left.sum(), (~left).sum()) >= 8:
                error = (
                    left.sum() * values[left].var()
                    + (~left).sum() * values[~left].var()
                )
                splits.append((error, len(splits), matrix[:, predictor] <= threshold))
    if not splits:
        matrix[impute_mask, target] = values.mean()
        return
    left = min(splits)[-1]
    for branch in (left, ~left):
        reference_tree_impute(
            matrix,
            target,
            train_mask & branch,
            impute_mask & branch,
            candidates[1:],
            bin_edges,
        )


def test_statistics_include_only_columns_with_missing_values(spark):
    original_df, columns = create_features_df(spark, [[1, 0], [3, 0], [NAN, 0]])
    imputed_df, _ = create_features_df(spark, [[1, 0], [3, 0], [8, 0]])
    assert imputation_statistics(original_df, imputed_df, "id", columns).collect() == [
        ("x0", 1, 33.33, 2.0, 4.0, 1.4142, 3.6056, 8.0, None)
    ]

"""Tests for exact quantiles, the skew-resistant lookup join for grouped results, and scalers."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from flockmap.operators.joins import join_lookup
from flockmap.operators.quantiles import column_quantiles, group_medians
from flockmap.operators.scaling import (
    SCALING_METHODS,
    Scaler,
    fit_scaler,
    scale_features,
)
from flockmap.session import override_settings
from flockmap.sources.models import ModelNotFound
from tests.support.compare import assert_same_rows
from tests.support.frames import (
    to_sorted_pandas,
    create_features_df,
    collect_feature_matrix,
)

QUANTILE_PROBABILITIES = (0.0, 0.1, 0.25, 0.5, 0.75, 1.0)


def generate_edge_case_columns(n_rows):
    rng = np.random.default_rng(n_rows)
    normal = rng.standard_normal(n_rows)
    return np.column_stack(
        [
            normal,
            np.where(rng.random(n_rows) < 0.4, 0.0, normal),
            1e9 + normal * 1e-5,
            np.sign(normal) * 10.0 ** rng.uniform(-30, 30, n_rows),
            np.where(np.arange(n_rows) % 50 == 1, np.sign(normal) * 1.5e307, normal),
            np.where(
                np.arange(n_rows) % 3 == 1, rng.choice([np.nan, np.inf], n_rows), normal
            ),
            np.full(n_rows, 0.1),
        ]
    )


@pytest.mark.parametrize(
    ("n_rows", "buckets"), [(1, 4096), (2, 4096), (1001, 64), (20_000, 4096)]
)
def test_quantiles_are_exact(spark, n_rows, buckets):
    values = generate_edge_case_columns(n_rows)
    df, columns = create_features_df(spark, values)
    actual = column_quantiles(df, columns, QUANTILE_PROBABILITIES, buckets=buckets)
    for name, column in zip(columns, values.T):
        expected = np.quantile(column[np.isfinite(column)], QUANTILE_PROBABILITIES)
        np.testing.assert_allclose(actual[name], expected, rtol=1e-13)


@pytest.mark.parametrize("exact", [True, False])
def test_quantiles_are_none_for_column_without_finite_values(spark, exact):
    df, columns = create_features_df(spark, [[np.nan, 1.0], [np.inf, 1.0]])
    assert column_quantiles(df, columns, [0.5], exact) == {"x0": None, "x1": [1.0]}
    assert column_quantiles(df.limit(0), columns, [0.5], exact) == {
        "x0": None,
        "x1": None,
    }


def test_group_medians_are_exact_for_large_and_small_groups(spark):
    df, columns = create_features_df(
        spark, generate_edge_case_columns(3000)[:, [0, 1, 5]]
    )
    site_expr = "CASE pmod(id, 7) WHEN 0 THEN NULL WHEN 1 THEN pmod(id, 97) + 2 ELSE pmod(id, 2) END"
    df = df.withColumn("site", F.expr(site_expr))
    df = df.withColumn("x1", F.expr("IF(site = 0, NULL, x1)"))
    expected = (
        to_sorted_pandas(df).replace(np.inf, np.nan).groupby("site")[columns].median()
    )
    actual = to_sorted_pandas(
        group_medians(df, "site", columns, small_group_rows=100, buckets=32)
    )
    assert list(actual.site) == list(expected.index)
    np.testing.assert_allclose(np.stack(actual.medians), expected, rtol=1e-13)


def test_non_broadcast_lookup_join_avoids_skew_from_hot_and_null_keys(spark):
    df = spark.range(0, 9000, numPartitions=4).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key"
    )
    lookup_df = df.dropna().groupBy("key").agg(F.count("*").alias("group_rows"))
    with override_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_lookup(
            df, lookup_df, ["key"], broadcast_bytes=10, lane_rows=20
        )
        assert_same_rows(joined_df, join_lookup(df, lookup_df, ["key"]))
        partition_counts = joined_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < 9000 / 5


def test_scalers_match_reference_formulas(spark):
    values = generate_edge_case_columns(200)[:, [0, 1, 5, 6]]
    df, columns = create_features_df(spark, values)
    x = np.where(np.isfinite(values), values, np.nan)[:, :3]
    q1, median, q3 = np.nanquantile(x, [0.25, 0.5, 0.75], axis=0)
    expected = {
        "standard": (x - np.nanmean(x, axis=0)) / np.nanstd(x, axis=0),
        "minmax": (x - np.nanmin(x, axis=0))
        / (np.nanmax(x, axis=0) - np.nanmin(x, axis=0)),
        "robust": (x - median) / (q3 - q1),
    }
    for method in SCALING_METHODS:
        scaled = collect_feature_matrix(
            scale_features(df, method, ["id"]), "id", columns
        )
        np.testing.assert_allclose(scaled[:, :3], expected[method], atol=1e-12)
        assert (scaled[:, 3] == 0).all()


def test_robust_scaling_only_centers_column_with_zero_iqr(spark):
    df, _ = create_features_df(spark, [[2.0]] * 9 + [[7.0]])
    assert list(to_sorted_pandas(scale_features(df, "robust", ["id"])).x0) == [
        0.0
    ] * 9 + [5.0]


def test_scaling_preserves_excluded_and_non_numeric_columns(spark):
    rows = [(1, math.nan, "a", True, None), (3, 5.0, "b", False, None)]
    schema = "`n.1` int, kept double, text string, flag boolean, none int"
    df = spark.createDataFrame(rows, schema)
    scaled_df = scale_features(df, exclude=["kept"])
    assert [(row["n.1"], row.none) for row in scaled_df.collect()] == [
        (-1.0, None),
        (1.0, None),
    ]
    assert_same_rows(
        scaled_df.select("kept", "text", "flag"), df.select("kept", "text", "flag")
    )
    assert_same_rows(scale_features(df.select("text")), df.select("text"))


def test_scaler_save_load_round_trip(spark, folder):
    df, columns = create_features_df(
        spark, [[0.1, np.nan], [0.7, np.nan], [1 / 3, np.nan]]
    )
    scaler = fit_scaler(df, columns)
    scaler.save(spark, folder)
    assert Scaler.load(spark, folder) == scaler


def test_scaler_raises_on_unknown_method_missing_column_or_missing_model(spark, folder):
    df, columns = create_features_df(spark, [[1.0]])
    with pytest.raises(ValueError, match="Unknown scaling method 'log'"):
        fit_scaler(df, columns, "log")
    with pytest.raises(ValueError, match="lacks the needed columns: x0"):
        fit_scaler(df, columns).transform(df.drop("x0"))
    with pytest.raises(ModelNotFound):
        Scaler.load(spark, folder)

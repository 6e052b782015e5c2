"""Reports on how imputation changes each column's mean and standard deviation."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockmap.functions.columns import (
    finite_or_null_sql,
    map_columns_to_array,
    quote_identifier,
)
from flockmap.functions.text import string_array
from flockmap.session import run_concurrently


def imputation_statistics(
    original_df: DataFrame, imputed_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """For each column with missing values, compute the mean and sample standard deviation of the
    observed values (``original_``), all values after imputation (``imputed_``) and only the imputed
    values (``imputed_values_``). The two DataFrames are joined on ``key``."""
    original_values_df = original_df.selectExpr(
        quote_identifier(key), _original_values_sql(columns)
    )
    return _compute_imputation_stats(imputed_df.join(original_values_df, key), columns)


def compare_fills(
    df: DataFrame,
    columns: Sequence[str],
    methods: Mapping[str, Callable[[DataFrame], DataFrame]],
) -> DataFrame:
    """Compute :func:`imputation_statistics` for several named imputation methods on ``df``.

    The original values are kept in an extra column to avoid a join.
    """
    with_originals_df = df.selectExpr("*", _original_values_sql(columns))
    imputed_dfs = run_concurrently(
        df.sparkSession,
        *(partial(impute, with_originals_df) for impute in methods.values()),
    )
    reports = [
        _compute_imputation_stats(imputed_df, columns).select(
            F.lit(method).alias("method"), "*"
        )
        for method, imputed_df in zip(methods, imputed_dfs)
    ]
    return reduce(DataFrame.unionByName, reports)


def _original_values_sql(columns: Sequence[str]) -> str:
    return f"array({', '.join(f'double({finite_or_null_sql(name)})' for name in columns)}) AS _before"


def _compute_imputation_stats(
    imputed_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    exploded_df = imputed_df.select(
        "_before",
        F.posexplode(map_columns_to_array("double({0})", columns)).alias(
            "place", "imputed"
        ),
    ).selectExpr(
        "place",
        "imputed",
        "_before[place] AS original",
        "IF(_before[place] IS NULL, imputed, NULL) AS fill",
    )
    agg_exprs = (
        "count(*) - count(original) AS n_missing",
        "round(100D * (count(*) - count(original)) / count(*), 2) AS pct_missing",
        "round(avg(original), 4) AS original_mean",
        "round(avg(imputed), 4) AS imputed_mean",
        "round(stddev_samp(original), 4) AS original_std",
        "round(stddev_samp(imputed), 4) AS imputed_std",
        "round(avg(fill), 4) AS imputed_values_mean",
        "round(stddev_samp(fill), 4) AS imputed_values_std",
    )
    return (
        exploded_df.groupBy("place")
        .agg(*map(F.expr, agg_exprs))
        .filter("n_missing > 0")
        .select(string_array(columns)[F.col("place")].alias("feature"), "*")
        .drop("place")
    )

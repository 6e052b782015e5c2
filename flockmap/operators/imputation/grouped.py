"""Impute missing values from per-group statistics, such as the mean for each collection site."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockmap.functions.checks import require_choice, require_columns
from flockmap.functions.columns import (
    finite_or_null_sql,
    numeric_columns,
    select_finite_doubles,
    map_columns_to_array,
    quote_identifier,
    replace_columns,
)
from flockmap.operators.imputation.constant import STRATEGIES
from flockmap.operators.joins import join_lookup
from flockmap.operators.moments import MEAN_SQL
from flockmap.operators.profiling import count_missing_values
from flockmap.operators.quantiles import group_medians


def impute_by_group(
    frame: DataFrame,
    group_column: str,
    columns: Sequence[str] | None = None,
    method: str = "mean",
) -> DataFrame:
    """Impute missing values in ``columns`` with their group's mean or median.

    ``columns`` defaults to the numeric columns with missing values. A value stays missing if its
    group has no observed values or its group key is null. Groups are aggregated and joined back,
    because a window function would shuffle an entire group into one task.
    """
    require_choice("group imputation method", method, STRATEGIES)
    require_columns(frame, [group_column])
    if columns is None:
        columns = count_missing_values(
            frame, numeric_columns(frame, [group_column])
        ).gappy_columns
    if not columns:
        return frame

    if method == "median":
        fill_values = group_medians(frame, group_column, columns).withColumnRenamed(
            "medians", "_fills"
        )
    else:
        fill_values = (
            select_finite_doubles(frame, columns, keep=[group_column])
            .filter(F.col(quote_identifier(group_column)).isNotNull())
            .groupBy(quote_identifier(group_column))
            .agg(
                F.count("*").alias("group_rows"),
                map_columns_to_array(MEAN_SQL, columns).alias("_fills"),
            )
        )
    fill_exprs = {
        name: f"coalesce({finite_or_null_sql(name)}, _fills[{index}])"
        for index, name in enumerate(columns)
    }
    return replace_columns(
        join_lookup(frame, fill_values, [group_column]), fill_exprs
    ).select(*map(quote_identifier, frame.columns))

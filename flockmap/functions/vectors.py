"""Vector tables: the ``(id bigint, vector array<double>)`` input of every numeric operator.

Ids are unique, and all vectors in a table have the same length and contain only finite values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flockmap.functions.checks import require_columns
from flockmap.functions.columns import (
    finite_or_null_sql,
    map_columns_to_array,
    quote_identifier,
    array_to_columns,
)


def vectors_from_columns(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Build a vector table from the rows in which all of ``columns`` are finite."""
    require_columns(df, [key, *columns])
    if not columns:
        raise ValueError("There are no numeric features to make vectors of")
    all_finite = " AND ".join(
        f"{finite_or_null_sql(name)} IS NOT NULL" for name in columns
    )
    return df.filter(all_finite).select(
        F.col(quote_identifier(key)).cast("bigint").alias("id"),
        map_columns_to_array("double({0})", columns).alias("vector"),
        *passthrough_columns,
    )


def vectors_from_array(
    df: DataFrame, key: str, array_column: str, n_dims: int
) -> DataFrame:
    """Build a vector table from rows whose ``array_column`` holds exactly ``n_dims`` finite values."""
    vectors = df.selectExpr(
        f"bigint({quote_identifier(key)}) AS id",
        f"CAST({quote_identifier(array_column)} AS array<double>) AS vector",
    )
    return vectors.filter(
        f"size(vector) = {n_dims} AND forall(vector, x -> abs(x) < double('inf'))"
    )


def vectors_to_columns(
    vectors: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Expand a vector table into ``key`` and one column per dimension."""
    return vectors.select(F.col("id").alias(key), *array_to_columns("vector", columns))


def squared_distance_sql(left: str, right: str) -> str:
    """Return SQL for the squared Euclidean distance between two vector expressions."""
    return f"aggregate(zip_with({left}, {right}, (x, y) -> x - y), 0D, (sum, d) -> sum + d * d)"


def vector_with_nans(columns: Sequence[str]) -> Column:
    """Assemble ``columns`` into a ``vector`` with NaN for missing values. For imputers only."""
    elements = (
        f"coalesce({finite_or_null_sql(name)}, double('nan'))" for name in columns
    )
    return F.expr(f"array({', '.join(elements)})").alias("vector")

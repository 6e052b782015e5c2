"""Clean, deduplicate and filter rows and columns before analysis."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from flockmap.functions.checks import require_columns
from flockmap.functions.columns import (
    floating_columns,
    numeric_columns,
    quote_identifier,
    replace_columns,
)
from flockmap.functions.text import NULL_TOKENS, null_if_token, parse_number
from flockmap.operators.profiling import count_missing_values, infer_column_types

logger = logging.getLogger(__name__)

MAX_MISSING_SHARE = 0.3
_RANK_BITS = 20


class FeatureSplit(NamedTuple):
    """Feature and metadata projections of the same rows, joinable on their id column."""

    features: DataFrame
    metadata: DataFrame


class RowFilterResult(NamedTuple):
    """The rows that passed a filter and those that did not. Both are lazily evaluated."""

    table: DataFrame
    dropped: DataFrame


class ColumnFilterResult(NamedTuple):
    """A table without its sparse columns, and which checked columns were kept or dropped."""

    table: DataFrame
    kept: list[str]
    dropped: list[str]


def normalize_column_names(frame: DataFrame) -> DataFrame:
    """Lowercase and trim the column names, raising ``ValueError`` if that creates duplicates."""
    names = [name.strip().lower() for name in frame.columns]
    duplicates = sorted({name for name in names if names.count(name) > 1})
    if duplicates:
        raise ValueError(
            f"Columns differ only in case or padding: {', '.join(duplicates)}"
        )
    return frame.toDF(*names)


def normalize_nulls(frame: DataFrame, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Replace NaN, and strings that exactly match one of ``tokens``, with null."""
    float_exprs = {
        name: f"nanvl({quote_identifier(name)}, NULL)"
        for name in floating_columns(frame)
    }
    string_exprs = {
        field.name: null_if_token(F.col(quote_identifier(field.name)), tokens)
        for field in frame.schema
        if isinstance(field.dataType, StringType)
    }
    return replace_columns(frame, float_exprs).withColumns(string_exprs)


def count_duplicates(frame: DataFrame) -> DataFrame:
    """Return each distinct row with its count in ``n_copies``, treating nulls as equal."""
    return frame.groupBy(*map(quote_identifier, frame.columns)).agg(
        F.count("*").alias("n_copies")
    )


def deduplicate_by_key(frame: DataFrame, *keys: str) -> DataFrame:
    """Keep one row per key, assuming that rows with the same key are exact duplicates.

    Unlike ``distinct``, this lets Spark prune unused columns before the shuffle, and it is faster
    than ``dropDuplicates``. Each task emits only one row per key.
    """
    key_columns = [quote_identifier(key) for key in keys]
    row_number = F.row_number().over(
        Window.partitionBy(*key_columns).orderBy(*key_columns)
    )
    return (
        frame.withColumn("_copy_no", row_number).filter("_copy_no = 1").drop("_copy_no")
    )


def require_key(frame: DataFrame, key: str) -> None:
    """Raise ``ValueError`` unless ``key`` is a non-null integer, unique across distinct rows."""
    int_key = F.col(quote_identifier(key)).try_cast("bigint")
    row_hash = F.expr(_row_hash_sql(frame))
    keys = frame.groupBy(int_key.alias("key")).agg(
        (F.min(row_hash) != F.max(row_hash)).alias("differ")
    )
    violations = keys.selectExpr(
        "bool_or(key IS NULL)", "min(key) FILTER (WHERE differ)"
    )
    has_invalid_key, conflicting_key = violations.first()
    if has_invalid_key:
        raise ValueError(f"The key {key} is missing or no integer in some rows")
    if conflicting_key is not None:
        raise ValueError(
            f"The key {key} has the value {conflicting_key} in rows that differ"
        )


def parse_numbers(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse string columns as doubles; values that are not finite numbers become null."""
    require_columns(frame, columns)
    return frame.withColumns(
        {name: parse_number(F.col(quote_identifier(name))) for name in columns}
    )


def numeric_text_columns(frame: DataFrame) -> list[str]:
    """Return the string columns that contain only numbers, in schema order."""
    types = infer_column_types(frame).filter("inferred_type = 'double'")
    numeric_names = {row.column_name for row in types.collect()}
    return [name for name in frame.columns if name in numeric_names]


def with_row_id(distinct_rows: DataFrame, name: str = "row_id") -> DataFrame:
    """Prepend a deterministic, content-based surrogate key to distinct rows.

    The high bits are a hash of the row and the low bits resolve hash collisions, so ids are
    unique and independent of row order and partitioning.
    """
    columns = [quote_identifier(column) for column in distinct_rows.columns]
    row_hash = F.expr(
        f"shiftrightunsigned({_row_hash_sql(distinct_rows)}, {_RANK_BITS + 1})"
    )
    rank = F.row_number().over(Window.partitionBy(row_hash).orderBy(*columns))
    return distinct_rows.select(
        (F.shiftleft(row_hash, _RANK_BITS) + rank).alias(name), *columns
    )


def _row_hash_sql(frame: DataFrame) -> str:
    columns = [quote_identifier(column) for column in frame.columns]
    # xxhash64 skips nulls, so also hash a null flag for each column.
    null_flags = [f"isnull({column})" for column in columns]
    return f"xxhash64({', '.join(columns + null_flags)})"


def select_numeric(frame: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Select the integer, decimal and floating-point columns that are not in ``exclude``."""
    return frame.select(*map(quote_identifier, numeric_columns(frame, exclude)))


def split_features(
    frame: DataFrame,
    id_column: str | None = None,
    outcome_column: str | None = None,
    exclude: Sequence[str] = (),
) -> FeatureSplit:
    """Separate the numeric features from the metadata: id, outcome and excluded columns.

    Columns missing from the schema are ignored. The id column comes first in both results.
    """
    present = set(frame.columns)
    requested = dict.fromkeys([id_column, outcome_column, *exclude])
    metadata = [name for name in requested if name in present]
    key_columns = [id_column] if id_column in present else []
    features = key_columns + numeric_columns(frame, metadata)
    return FeatureSplit(
        frame.select(*map(quote_identifier, features)),
        frame.select(*map(quote_identifier, metadata)),
    )


def drop_sparse_columns(
    frame: DataFrame,
    columns: Sequence[str] | None = None,
    max_missing_share: float = MAX_MISSING_SHARE,
) -> ColumnFilterResult:
    """Drop any of ``columns`` (default: all) whose fraction of missing values is too high."""
    missing_counts = count_missing_values(frame, columns)
    dense_columns = missing_counts.dense_columns(max_missing_share)
    sparse_columns = [
        name for name in missing_counts.missing if name not in dense_columns
    ]
    logger.info(
        "Dropped %d sparse columns: %s", len(sparse_columns), ", ".join(sparse_columns)
    )
    return ColumnFilterResult(
        frame.drop(*sparse_columns), dense_columns, sparse_columns
    )


def filter_by_outcome(
    frame: DataFrame, outcome_column: str, value: Any = None, drop_missing: bool = True
) -> RowFilterResult:
    """Keep rows whose outcome equals ``value`` if given, else optionally drop missing outcomes."""
    require_columns(frame, [outcome_column])
    outcome = F.col(quote_identifier(outcome_column))
    if value is not None:
        predicate = outcome.eqNullSafe(value)
    elif not drop_missing:
        return RowFilterResult(frame, frame.limit(0))
    elif outcome_column in floating_columns(frame):
        predicate = outcome.isNotNull() & ~F.isnan(outcome)
    else:
        predicate = outcome.isNotNull()
    return RowFilterResult(frame.filter(predicate), frame.filter(~predicate))

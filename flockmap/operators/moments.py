"""Compute count, mean, standard deviation, min and max for many columns in a single pass."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from flockmap.functions.arrays import run_starts, to_numpy
from flockmap.functions.columns import (
    numbered_names,
    select_finite_doubles,
    map_columns_to_array,
)
from flockmap.operators.blocks import Columns, map_batches

# Clamp the mean: rounding can push it outside the observed range, notably for a constant column.
MEAN_SQL = "least(greatest(avg({0}), min({0})), max({0}))"
_STDDEV_SQL = "IF(min({0}) = max({0}), 0D, stddev_pop({0}))"
_AGGREGATES = ("count({0})", MEAN_SQL, _STDDEV_SQL, "min({0})", "max({0})")

# Exact summation splits each mantissa into three digits of this many bits; its square has five.
_DIGIT_BITS = 18
_SUM_DIGITS = numbered_names("sum", 3)
_SQUARE_DIGITS = numbered_names("square", 5)


class Moments(NamedTuple):
    """Statistics of a column's finite values; all but ``count`` are ``None`` if it has none."""

    count: int = 0
    mean: float | None = None
    deviation: float | None = None
    low: float | None = None
    high: float | None = None


def column_moments(
    df: DataFrame, columns: Sequence[str], repeatable: bool = False
) -> dict[str, Moments]:
    """Compute the moments of each column, using the population standard deviation.

    The last bit of a floating-point sum depends on row order, and an embedding can amplify that
    difference into a different layout. Set ``repeatable`` to use deterministic integer sums.
    """
    if not columns:
        return {}
    values_df = select_finite_doubles(df, columns).toDF(
        *numbered_names("value", len(columns))
    )
    moments = (
        _exact_moments(values_df) if repeatable else _floating_point_moments(values_df)
    )
    return {
        name: moments.get(col_idx, Moments()) for col_idx, name in enumerate(columns)
    }


def _floating_point_moments(df: DataFrame) -> dict[int, Moments]:
    exploded_df = df.select(
        F.posexplode(map_columns_to_array("{0}", df.columns)).alias("place", "value")
    )
    stats_df = exploded_df.groupBy("place").agg(
        *(F.expr(sql.format("value")) for sql in _AGGREGATES)
    )
    return {col_idx: Moments(*moments) for col_idx, *moments in stats_df.collect()}


def _exact_moments(df: DataFrame) -> dict[int, Moments]:
    sum_cols = ["n", *_SUM_DIGITS, *_SQUARE_DIGITS]
    schema = f"place int, exponent int, low double, high double, {' bigint, '.join(sum_cols)} bigint"
    sum_exprs = [
        F.expr(f"sum(CAST({name} AS decimal(28))) AS {name}") for name in sum_cols
    ]
    sums_df = (
        map_batches(df, _digit_sums, schema)
        .groupBy("place", "exponent")
        .agg(F.min("low").alias("low"), F.max("high").alias("high"), *sum_exprs)
    )
    rows_by_column = defaultdict(list)
    for row in sums_df.collect():
        rows_by_column[row.place].append(row)
    return {
        col_idx: _moments_from_digit_sums(rows)
        for col_idx, rows in rows_by_column.items()
    }


def _digit_sums(batch: pa.RecordBatch) -> Columns:
    """Sum the mantissa digits of the values and their squares, per column and binary exponent."""
    parts = []
    for col_idx, column in enumerate(batch.columns):
        values = np.sort(to_numpy(column.drop_null()))
        mantissa, exponent = np.frexp(values)
        high_bits, a = np.divmod(
            np.ldexp(mantissa, 53).astype(np.int64), 1 << _DIGIT_BITS
        )
        c, b = np.divmod(high_bits, 1 << _DIGIT_BITS)
        digits = [
            np.ones_like(a),
            a,
            b,
            c,
            a * a,
            2 * a * b,
            2 * a * c + b * b,
            2 * b * c,
            c * c,
        ]
        starts = run_starts(exponent)
        keys = np.full(len(starts), col_idx), exponent[starts] - 53
        min_max = values[starts], np.maximum.reduceat(values, starts)
        parts.append(
            [*keys, *min_max, *(np.add.reduceat(digit, starts) for digit in digits)]
        )
    return [np.concatenate(column) for column in zip(*parts)]


def _moments_from_digit_sums(rows: Sequence[Row]) -> Moments:
    def reconstruct_sum(digit_cols: Sequence[str], power: int) -> Fraction:
        return sum(
            int(row[name])
            * Fraction(2) ** (power * row.exponent + position * _DIGIT_BITS)
            for row in rows
            for position, name in enumerate(digit_cols)
        )

    count = int(sum(row.n for row in rows))
    mean = reconstruct_sum(_SUM_DIGITS, 1) / count
    low = min(row.low for row in rows)
    high = max(row.high for row in rows)
    # Scale by the largest magnitude so the variance cannot overflow when converted to a float.
    scale = Fraction(2) ** math.frexp(max(-low, high))[1]
    stddev = (
        Fraction(
            math.sqrt((reconstruct_sum(_SQUARE_DIGITS, 2) / count - mean**2) / scale**2)
        )
        * scale
    )
    return Moments(count, float(mean), float(stddev), low, high)

"""Exact quantiles of columns and of groups, without sorting or buffering a large group.

Spark's built-in ``percentile`` collects every distinct value of a group in one task. Large groups
use histogram refinement instead: each pass finds the bucket containing a target rank, and the next
looks only inside it. Each pass narrows the range about 4,000-fold and shuffles only histograms.
Quantiles are interpolated linearly at position ``probability * (n - 1)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flockmap.functions.columns import (
    double_sql,
    select_finite_doubles,
    map_columns_to_array,
    quote_identifier,
)
from flockmap.operators.joins import join_lookup
from flockmap.session import checkpoint

BUCKETS = 4096
SMALL_GROUP_ROWS = 30_000
# The rank of an approximate quantile is off by at most 1 / SKETCH_ACCURACY of the rows.
SKETCH_ACCURACY = 1000


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    exact: bool = True,
    buckets: int = BUCKETS,
) -> dict[str, list[float] | None]:
    """Compute the quantiles of each column's finite values, or ``None`` if it has none.

    ``exact=False`` approximates them with a sketch in a single pass.
    """
    if not columns:
        return {}
    values = select_finite_doubles(df, columns)
    if not exact:
        approx_template = (
            f"percentile_approx({{0}}, {_array_sql(probabilities)}, {SKETCH_ACCURACY})"
        )
        return dict(
            zip(
                columns,
                values.select(map_columns_to_array(approx_template, columns)).first()[
                    0
                ],
            )
        )
    quantiles_by_index = dict(
        _search_quantiles(values, columns, [], probabilities, buckets).collect()
    )
    return {name: quantiles_by_index.get(i) for i, name in enumerate(columns)}


def group_medians(
    df: DataFrame,
    group_col: str,
    columns: Sequence[str],
    small_group_rows: int = SMALL_GROUP_ROWS,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Return one row per non-null group: its key, ``group_rows``, ``medians`` in column order."""
    key = quote_identifier(group_col)
    values = select_finite_doubles(df, columns, keep=[group_col]).filter(
        f"{key} IS NOT NULL"
    )
    row_count = F.count("*").alias("group_rows")
    medians = map_columns_to_array("median({0})", columns).alias("medians")
    large_groups = checkpoint(
        values.groupBy(key)
        .agg(row_count)
        .filter(F.col("group_rows") > small_group_rows)
    )
    if large_groups.isEmpty():
        return values.groupBy(key).agg(row_count, medians)

    joined = join_lookup(values, large_groups, [group_col])
    small_results = (
        joined.filter("group_rows IS NULL").groupBy(key).agg(row_count, medians)
    )
    large_results = _search_quantiles(
        joined.filter("group_rows IS NOT NULL"), columns, [group_col], [0.5], buckets
    )
    pivot_exprs = [
        f"max(IF(_place = {i}, quantiles[0], NULL))" for i in range(len(columns))
    ]
    large_results = large_results.groupBy(key).agg(
        F.expr(f"array({', '.join(pivot_exprs)}) AS medians")
    )
    return small_results.unionByName(
        large_groups.join(large_results, group_col, "left")
    )


def _array_sql(numbers: Sequence[float]) -> str:
    return f"array({', '.join(map(double_sql, numbers))})"


def _search_quantiles(
    values: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str],
    probabilities: Sequence[float],
    buckets: int,
) -> DataFrame:
    """Compute exact ``quantiles``, keyed by ``group_cols`` and the column index ``_place``.

    The search state is a table of brackets: value ranges ``_low.._high`` that contain ``_inside``
    of the column's ``group_rows`` values, with ``_below`` values less than ``_low``.
    """
    keys = [quote_identifier(name) for name in group_cols]
    unpivoted = values.select(
        *keys,
        F.posexplode(map_columns_to_array("{0}", columns)).alias("_place", "_value"),
    )
    column_stats = map_columns_to_array(
        "struct(count({0}) AS n, min({0}) AS low, max({0}) AS high)", columns
    )
    brackets = (
        values.groupBy(*keys)
        .agg(column_stats.alias("_extents"))
        .select(*keys, F.posexplode("_extents").alias("_place", "_all"))
        .filter("_all.n > 0")
        .selectExpr(
            *keys,
            "_place",
            "_all.n AS group_rows",
            "0L AS _below",
            "_all.n AS _inside",
            "_all.low AS _low",
            "_all.high AS _high",
        )
    )
    brackets = checkpoint(
        _refine_brackets(unpivoted, brackets, group_cols, probabilities, buckets)
    )
    while not (unresolved := brackets.filter("_low < _high")).isEmpty():
        refined = _refine_brackets(
            unpivoted, unresolved, group_cols, probabilities, buckets
        )
        brackets = checkpoint(brackets.filter("_low = _high").unionByName(refined))

    quantiles = []
    for position in map(_position_sql, probabilities):
        lower, upper = (
            f"max(IF({_contains_rank_sql(f'{round_fn}({position})')}, _low, NULL))"
            for round_fn in ("floor", "ceil")
        )
        quantiles.append(
            f"{lower} + ({position} - floor({position})) * ({upper} - {lower})"
        )
    return (
        brackets.groupBy(*keys, "_place", "group_rows")
        .agg(F.expr(f"array({', '.join(quantiles)}) AS quantiles"))
        .drop("group_rows")
    )


def _position_sql(share: float) -> str:
    return f"{double_sql(share)} * (group_rows - 1)"


def _contains_rank_sql(rank: str) -> str:
    return f"({rank} >= _below AND {rank} < _below + _inside)"


def _refine_brackets(
    unpivoted: DataFrame,
    brackets: DataFrame,
    group_cols: Sequence[str],
    probabilities: Sequence[float],
    buckets: int,
) -> DataFrame:
    """Split each bracket into buckets and keep those that contain a target rank."""
    keys = [*map(quote_identifier, group_cols), "_place", "group_rows"]
    # Halve before subtracting so the width cannot overflow.
    half_width = f"(_high / 2 - _low / 2) / {buckets}"
    equal_width_bucket = f"floor(try_divide(_value / 2 - _low / 2, {half_width}))"
    # Buckets next to zero can span many orders of magnitude, so also split them by exponent.
    magnitude = (
        f"IF(abs(_value) / 2 < {half_width}, floor(log2(abs(_value))), 1024) + 1075"
    )
    bucket = f"{equal_width_bucket} + coalesce(signum(_value) * ({magnitude}), 0)"
    # In a bracket with few rows, each distinct value gets its own bucket.
    bucket = f"coalesce(IF(_inside > {buckets}, {bucket}, NULL), _value)"
    if group_cols:
        joined = join_lookup(unpivoted, brackets, [*group_cols, "_place"], "inner")
    else:
        # Safe to broadcast: there are at most two brackets per column and quantile.
        joined = unpivoted.join(F.broadcast(brackets), "_place")
    histogram = (
        joined.filter("_value BETWEEN _low AND _high")
        .groupBy(*keys, "_below", F.expr(bucket).alias("_bucket"))
        .agg(
            F.count("*").alias("_inside"),
            F.min("_value").alias("_low"),
            F.max("_value").alias("_high"),
        )
    )
    cumulative_count = F.sum("_inside").over(
        Window.partitionBy(*keys, "_below").orderBy("_bucket")
    )
    rank_predicates = [
        _contains_rank_sql(f"{round_fn}({_position_sql(p)})")
        for p in probabilities
        for round_fn in ("floor", "ceil")
    ]
    return (
        histogram.withColumn(
            "_below", F.col("_below") + cumulative_count - F.col("_inside")
        )
        .filter(" OR ".join(rank_predicates))
        .drop("_bucket")
    )

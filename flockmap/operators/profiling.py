"""Data profiling: missing values, column types and distinct counts.

Null, NaN and infinite numbers are missing; any other value is missing only when it is null.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    TimestampType,
)

from flockmap.functions.columns import (
    finite_or_null_sql,
    floating_columns,
    quote_identifier,
)
from flockmap.functions.text import parse_number, string_array
from flockmap.sources.models import create_small_dataframe

NUMERICAL_MIN_DISTINCT = 10
# 2**15 HyperLogLog registers give a standard error of 0.6% in 16 KB per column.
_SKETCH_BITS = 15


@dataclass(frozen=True)
class MissingValueProfile:
    """A table's row count, and the data type and missing value count of each column."""

    n_rows: int
    missing: dict[str, int]
    types: dict[str, str]

    @property
    def total_missing(self) -> int:
        return sum(self.missing.values())

    @property
    def gappy_columns(self) -> list[str]:
        """The columns with missing values, in descending order of missing count."""
        incomplete_columns = [name for name, count in self.missing.items() if count]
        return sorted(incomplete_columns, key=lambda name: (-self.missing[name], name))

    def dense_columns(self, max_missing_fraction: float) -> list[str]:
        """Return columns missing at most ``max_missing_fraction``; none for an empty table."""
        return [
            name
            for name, count in self.missing.items()
            if self.n_rows and count / self.n_rows <= max_missing_fraction
        ]

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return one row per column with its type, missing value count and table-level totals."""
        type_counts = Counter(self.types.values())
        totals = (
            self.n_rows,
            len(self.missing),
            self.total_missing,
            len(self.gappy_columns),
        )
        rows = []
        for name, count in self.missing.items():
            percent = 100 * count / self.n_rows if self.n_rows else None
            data_type = self.types[name]
            rows.append(
                (name, data_type, type_counts[data_type], count, percent, *totals)
            )
        return create_small_dataframe(
            spark,
            rows,
            "column_name string, data_type string, n_of_type int, n_missing bigint, "
            "pct_missing double, n_samples bigint, n_columns int, total_missing bigint, "
            "n_gappy_columns int",
        )

    def patterns(self, spark: SparkSession) -> DataFrame:
        """Return one row per column with missing values; ``place`` 1 has the most."""
        rows = []
        for rank, name in enumerate(self.gappy_columns, start=1):
            percent = round(Fraction(100 * self.missing[name], self.n_rows), 2)
            rows.append(
                (name, self.missing[name], float(percent), self.types[name], rank)
            )
        return create_small_dataframe(
            spark,
            rows,
            "feature string, n_missing bigint, pct_missing double, dtype string, place int",
        )


def count_missing_values(
    df: DataFrame, columns: Sequence[str] | None = None
) -> MissingValueProfile:
    """Count the rows and the missing values in ``columns`` (default: all) in one pass."""
    names = list(df.columns if columns is None else columns)
    float_columns = set(floating_columns(df))
    value_exprs = [
        finite_or_null_sql(name) if name in float_columns else quote_identifier(name)
        for name in names
    ]
    n_rows, *non_missing_counts = df.selectExpr(
        "count(*)", *(f"count({sql})" for sql in value_exprs)
    ).first()
    types = dict(df.dtypes)
    return MissingValueProfile(
        n_rows,
        missing={
            name: n_rows - count for name, count in zip(names, non_missing_counts)
        },
        types={name: types[name] for name in names},
    )


def infer_column_types(df: DataFrame) -> DataFrame:
    """Infer each string column's type: ``double`` if all its non-null values are numeric."""
    names = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    unpivoted = df.selectExpr(
        f"posexplode(CAST(array({', '.join(map(quote_identifier, names))}) AS array<string>))"
        " AS (place, cell)"
    )
    counts = unpivoted.groupBy("place").agg(
        F.count("cell").alias("n_present"),
        F.count(parse_number(F.col("cell"))).alias("n_numeric"),
    )
    return _with_column_names(counts, names).withColumn(
        "inferred_type", F.expr("IF(n_present = n_numeric, 'double', 'string')")
    )


def classify_columns(
    df: DataFrame, min_distinct: int = NUMERICAL_MIN_DISTINCT, exact: bool = True
) -> DataFrame:
    """Classify columns as ``numerical`` (cardinality >= ``min_distinct``) or ``categorical``.

    With ``exact=False`` the counts come from HyperLogLog sketches, which avoids shuffling values.
    Columns near or below the threshold are still counted exactly, so ``kind`` is always correct.
    """
    fields = dict(enumerate(df.schema))
    if exact:
        counts = _count_distinct(df, fields)
    else:
        estimates = _estimate_distinct(df, fields)
        high_cardinality = {i: n for i, n in estimates.items() if n >= 2 * min_distinct}
        counts = create_small_dataframe(
            df.sparkSession, high_cardinality.items(), "place int, n_distinct bigint"
        )
        fields_to_recount = {
            i: field for i, field in fields.items() if i not in high_cardinality
        }
        counts = counts.unionByName(_count_distinct(df, fields_to_recount))
    return _with_column_names(counts, df.columns).withColumn(
        "kind",
        F.expr(f"IF(n_distinct >= {min_distinct:d}, 'numerical', 'categorical')"),
    )


def _comparison_slot_and_sql(field: StructField) -> tuple[str, str]:
    """Return a column's comparison slot (whole, real or text) and the SQL that converts to it."""
    name = quote_identifier(field.name)
    if isinstance(field.dataType, (FloatType, DoubleType)):
        # Adding zero turns -0.0 into 0.0.
        return "real", f"double({finite_or_null_sql(field.name)}) + 0D"
    if isinstance(field.dataType, (IntegralType, BooleanType)):
        return "whole", f"bigint({name})"
    if isinstance(field.dataType, TimestampType):
        return "whole", f"unix_micros({name})"
    return "text", f"string({name})"


def _count_distinct(df: DataFrame, fields: dict[int, StructField]) -> DataFrame:
    """Count distinct values exactly, in one shuffle of (column, value) pairs spread by value."""
    if not fields:
        return create_small_dataframe(
            df.sparkSession, [], "place int, n_distinct bigint"
        )
    stack_rows = []
    for i, field in fields.items():
        slot, value_sql = _comparison_slot_and_sql(field)
        null_slots = {
            "whole": "bigint(NULL)",
            "real": "double(NULL)",
            "text": "string(NULL)",
        }
        stack_rows.append(f"{i}, {', '.join({**null_slots, slot: value_sql}.values())}")
    return (
        df.selectExpr(
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (place, whole, real, text)"
        )
        .filter("whole IS NOT NULL OR real IS NOT NULL OR text IS NOT NULL")
        .distinct()
        .groupBy("place")
        .agg(F.count("*").alias("n_distinct"))
    )


def _estimate_distinct(df: DataFrame, fields: dict[int, StructField]) -> dict[int, int]:
    value_exprs = [_comparison_slot_and_sql(field)[1] for field in fields.values()]
    hashes = [f"IF({sql} IS NULL, NULL, xxhash64({sql}))" for sql in value_exprs]
    sketches = [
        f"hll_sketch_estimate(hll_sketch_agg({sql}, {_SKETCH_BITS}))" for sql in hashes
    ]
    return dict(zip(fields, df.selectExpr(*sketches, "count(*)").first()))


def _with_column_names(counts: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace the ``place`` index with the column name, zero-filling columns that have no row."""
    measures = [name for name in counts.columns if name != "place"]
    zeros = counts.sparkSession.range(0, len(names), numPartitions=1).selectExpr(
        "int(id) AS place", *(f"0L AS {name}" for name in measures)
    )
    return (
        counts.unionByName(zeros)
        .groupBy(string_array(names)[F.col("place")].alias("column_name"))
        .agg(*(F.sum(name).alias(name) for name in measures))
    )

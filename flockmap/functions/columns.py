"""Expressions that are applied to many columns at once.

They are built as SQL strings, so a projection over hundreds of features costs one JVM call per
column, whereas the Column API would cost one per operator.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

SECONDS_PER_DAY = 86_400


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def double_sql(value: float | None) -> str:
    """Return a SQL literal that parses back to exactly ``value``."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def finite_or_null_sql(name: str) -> str:
    """Return SQL that replaces the column's NaN and infinite values with null."""
    return f"IF(abs(double({quote_identifier(name)})) < double('inf'), {quote_identifier(name)}, NULL)"


def finite_or_null(name: str) -> Column:
    """Return :func:`finite_or_null_sql` as a Column."""
    return F.expr(finite_or_null_sql(name))


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the numeric column names in schema order, omitting those in ``exclude``."""
    excluded = set(exclude)
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in excluded
    ]


def floating_columns(df: DataFrame) -> list[str]:
    """Return the names of the float and double columns, which can hold NaN and infinities."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (FloatType, DoubleType))
    ]


def replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace the named columns with SQL expressions and keep the others in place."""
    return df.selectExpr(
        *(
            f"{expressions.get(name, quote_identifier(name))} AS {quote_identifier(name)}"
            for name in df.columns
        )
    )


def select_finite_doubles(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep``, then ``columns`` cast to double with non-finite values set to null."""
    return df.selectExpr(
        *map(quote_identifier, keep),
        *(
            f"double({finite_or_null_sql(name)}) AS {quote_identifier(name)}"
            for name in columns
        ),
    )


def map_columns_to_array(template: str, columns: Sequence[str]) -> Column:
    """Build an array by applying ``template`` to each column; ``{0}`` is the column placeholder."""
    return F.expr(
        f"array({', '.join(template.format(quote_identifier(name)) for name in columns)})"
    )


def melt(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], value: str
) -> DataFrame:
    """Unpivot numeric ``columns`` to long format: ``keys``, ``feature`` and ``value``."""
    id_columns = [quote_identifier(name) for name in keys]
    if not columns:
        null_exprs = (
            "string(NULL) AS feature",
            f"double(NULL) AS {quote_identifier(value)}",
        )
        return df.limit(0).selectExpr(*id_columns, *null_exprs)
    return df.unpivot(
        id_columns, [quote_identifier(name) for name in columns], "feature", value
    )


def melt_fields(
    df: DataFrame, keys: Sequence[str], fields: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Unpivot like :func:`melt`, but with several value columns per feature.

    ``fields[feature]`` maps each output column name to its SQL expression.
    """
    id_columns = [quote_identifier(name) for name in keys]
    struct_exprs = []
    for feature, expressions in fields.items():
        fields_sql = ", ".join(f"{sql} AS {name}" for name, sql in expressions.items())
        struct_exprs.append(f"struct({fields_sql}) AS {quote_identifier(feature)}")
    long_df = df.selectExpr(*id_columns, *struct_exprs).unpivot(
        id_columns, None, "feature", "cell"
    )
    return long_df.select(*id_columns, "feature", "cell.*")


def array_to_columns(array_column: str, names: Sequence[str]) -> list[Column]:
    """Extract the leading elements of an array column into columns called ``names``."""
    return [
        F.expr(f"{array_column}[{index}] AS {quote_identifier(name)}")
        for index, name in enumerate(names)
    ]


def numbered_names(prefix: str, count: int, first: int = 1) -> list[str]:
    """Generate numbered column names such as ``umap1, umap2, umap3``."""
    return [f"{prefix}{number}" for number in range(first, first + count)]


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )

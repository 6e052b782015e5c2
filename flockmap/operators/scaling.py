"""Feature scaling: ``(value - center) / divisor``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flockmap.functions.checks import require_choice, require_columns
from flockmap.functions.columns import (
    double_sql,
    finite_or_null_sql,
    numeric_columns,
    quote_identifier,
    replace_columns,
)
from flockmap.operators.moments import column_moments
from flockmap.operators.quantiles import column_quantiles
from flockmap.sources.models import (
    load_model,
    get_rows_by_feature,
    save_model,
    create_small_dataframe,
)

SCALING_METHODS = ("standard", "minmax", "robust")
QUARTILES = (0.25, 0.5, 0.75)


@dataclass(frozen=True)
class Scaler:
    """A center and a divisor per column. The center is ``None`` if no value was observed."""

    centers: dict[str, float | None]
    divisors: dict[str, float]

    KIND = "scaler"

    @property
    def columns(self) -> list[str]:
        return list(self.centers)

    def scaled_sql(self, name: str) -> str:
        """Return the SQL expression that scales one column. Missing values become null."""
        center = double_sql(self.centers[name])
        divisor = double_sql(self.divisors[name])
        return f"({finite_or_null_sql(name)} - {center}) / {divisor}"

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with scaled values. As a projection, it supports streaming."""
        require_columns(df, self.columns)
        return replace_columns(
            df, {name: self.scaled_sql(name) for name in self.columns}
        )

    def unscaled_vector(self, vector_col: str) -> Column:
        """Inverse-transform an array of scaled values, given in the order of ``columns``."""
        value_exprs = (
            f"{quote_identifier(vector_col)}[{i}] * {double_sql(self.divisors[name])} + {double_sql(center)}"
            for i, (name, center) in enumerate(self.centers.items())
        )
        return F.expr(f"array({', '.join(value_exprs)})")

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [
            (name, self.centers[name], self.divisors[name]) for name in self.columns
        ]
        table = create_small_dataframe(
            spark, rows, "feature string, center double, divisor double"
        )
        save_model(path, self.KIND, table.coalesce(1), {"columns": self.columns})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scaler:
        table, settings = load_model(spark, path, cls.KIND)
        return cls.from_table(table, settings["columns"])

    @classmethod
    def from_table(cls, table: DataFrame, columns: Sequence[str]) -> Scaler:
        """Build a scaler for ``columns`` from rows of ``feature``, ``center`` and ``divisor``."""
        rows = get_rows_by_feature(table, columns)
        return cls(
            {name: row.center for name, row in rows.items()},
            {name: row.divisor for name, row in rows.items()},
        )

    @classmethod
    def from_quartiles(cls, quartiles: dict[str, list[float] | None]) -> Scaler:
        """Center on the median and divide by the interquartile range, or by 1 if that is 0."""
        return cls(
            {name: values[1] if values else None for name, values in quartiles.items()},
            {
                name: (values and values[2] - values[0]) or 1.0
                for name, values in quartiles.items()
            },
        )


def fit_scaler(
    df: DataFrame,
    columns: Sequence[str],
    method: str = "standard",
    exact: bool = True,
    repeatable: bool = False,
) -> Scaler:
    """Fit on the finite values of ``columns``. A divisor of 0 becomes 1, so constants scale to 0.

    ``standard`` uses the mean and population standard deviation, ``minmax`` the minimum and range,
    and ``robust`` the median and interquartile range, estimated in one pass if not ``exact``.
    A ``repeatable`` fit is bitwise reproducible regardless of row order.
    """
    require_choice("scaling method", method, SCALING_METHODS)
    if method == "robust":
        return Scaler.from_quartiles(column_quantiles(df, columns, QUARTILES, exact))
    moments = column_moments(df, columns, repeatable)
    if method == "standard":
        return Scaler(
            {name: stats.mean for name, stats in moments.items()},
            {name: stats.deviation or 1.0 for name, stats in moments.items()},
        )
    return Scaler(
        {name: stats.low for name, stats in moments.items()},
        {
            name: (stats.count and stats.high - stats.low) or 1.0
            for name, stats in moments.items()
        },
    )


def scale_features(
    df: DataFrame, method: str = "standard", exclude: Sequence[str] = ()
) -> DataFrame:
    """Scale every numeric column not in ``exclude``, leaving the other columns unchanged."""
    return fit_scaler(df, numeric_columns(df, exclude), method).transform(df)

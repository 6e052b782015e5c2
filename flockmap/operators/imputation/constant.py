"""Impute missing values with the column mean or median."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from flockmap.functions.checks import require_choice, require_columns
from flockmap.functions.columns import double_sql, finite_or_null_sql, replace_columns
from flockmap.operators.moments import column_moments
from flockmap.operators.quantiles import column_quantiles
from flockmap.sources.models import (
    load_model,
    get_rows_by_feature,
    save_model,
    create_small_dataframe,
)

STRATEGIES = ("mean", "median")


@dataclass(frozen=True)
class ConstantImputer:
    """An imputer with one constant fill value per column."""

    fills: dict[str, float | None]

    KIND = "constant imputer"

    @property
    def columns(self) -> list[str]:
        return list(self.fills)

    def transform(self, frame: DataFrame, key: str | None = None) -> DataFrame:
        """Impute the fitted columns. This is a plain projection, so ``key`` is unused."""
        require_columns(frame, self.columns)
        fill_exprs = {
            name: f"coalesce({finite_or_null_sql(name)}, {double_sql(fill_value)})"
            for name, fill_value in self.fills.items()
        }
        return replace_columns(frame, fill_exprs)

    def save(self, spark: SparkSession, path: str) -> None:
        table = create_small_dataframe(
            spark, self.fills.items(), "feature string, fill_value double"
        )
        save_model(path, self.KIND, table.coalesce(1), {"columns": self.columns})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ConstantImputer:
        table, settings = load_model(spark, path, cls.KIND)
        return cls.from_table(table, settings["columns"])

    @classmethod
    def from_table(cls, table: DataFrame, columns: Sequence[str]) -> ConstantImputer:
        """Build an imputer for ``columns`` from a table of ``feature`` and ``fill_value``."""
        return cls(
            {
                name: row.fill_value
                for name, row in get_rows_by_feature(table, columns).items()
            }
        )


def fit_constant_imputer(
    frame: DataFrame,
    columns: Sequence[str],
    method: str = "mean",
    exact: bool = True,
    repeatable: bool = False,
) -> ConstantImputer:
    """Fit a mean or median imputer on the finite values of ``columns``.

    Medians are approximated with a quantile sketch unless ``exact`` is set. With ``repeatable``,
    means are bitwise reproducible regardless of row order.
    """
    require_choice("imputation method", method, STRATEGIES)
    if method == "mean":
        moments = column_moments(frame, columns, repeatable)
        return ConstantImputer({name: stats.mean for name, stats in moments.items()})
    medians = column_quantiles(frame, columns, [0.5], exact)
    return ConstantImputer(
        {name: values[0] if values else None for name, values in medians.items()}
    )

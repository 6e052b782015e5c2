"""KNN imputation: replace each missing value with the mean of the nearest rows that observe it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockmap.functions.checks import require_columns
from flockmap.functions.columns import (
    double_sql,
    finite_or_null_sql,
    quote_identifier,
    replace_columns,
)
from flockmap.functions.distances import NAN_EUCLIDEAN, Metric
from flockmap.functions.text import string_array
from flockmap.functions.vectors import vector_with_nans
from flockmap.operators.moments import column_moments
from flockmap.operators.neighbors import NeighborIndex, SearchSizes, search_donors
from flockmap.sources.models import get_artifacts_dir, load_model, save_model

N_DONORS = 5
_METRIC = Metric(NAN_EUCLIDEAN, decimals=6)


@dataclass(frozen=True)
class NeighborImputer:
    """KNN imputer that uses training rows as donors, or the column mean when no donor is found.

    Distances use the unscaled features observed in both rows. Only observed values contribute to
    distances and means, so imputed values never depend on each other. A ``slack`` above 1 makes
    the search approximate.
    """

    donors: DataFrame
    means: dict[str, float | None]
    n_neighbors: int = N_DONORS
    slack: float = 1.0
    sizes: SearchSizes = SearchSizes()
    saved_index: NeighborIndex | None = None

    KIND = "neighbor imputer"

    @property
    def columns(self) -> list[str]:
        return list(self.means)

    @cached_property
    def index(self) -> NeighborIndex:
        """Nearest-neighbor index over the donors, built once and reused across searches."""
        build_index = partial(NeighborIndex.build, metric=_METRIC, sizes=self.sizes)
        return self.saved_index or build_index(self.donors, self.n_neighbors)

    def fills(self, df: DataFrame, key: str) -> DataFrame:
        """Return one row per missing value: ``key``, ``feature``, ``filled`` and sorted ``donor_ids``."""
        return self._fills(df, key).select(
            F.col("id").alias(key),
            string_array(self.columns)[F.col("position")].alias("feature"),
            "filled",
            "donor_ids",
        )

    def transform(self, df: DataFrame, key: str) -> DataFrame:
        """Impute missing values in the fitted columns. ``key`` must be a unique integer column."""
        fills_by_row = (
            self._fills(df, key)
            .groupBy(F.col("id").alias(key))
            .agg(
                F.expr(
                    "map_from_entries(collect_list(struct(position, filled))) AS _fills"
                )
            )
        )
        imputed_exprs = {
            name: f"coalesce({finite_or_null_sql(name)}, _fills[{position}])"
            for position, name in enumerate(self.columns)
        }
        return replace_columns(
            df.join(fills_by_row, key, "left"), imputed_exprs
        ).select(*map(quote_identifier, df.columns))

    def _fills(self, df: DataFrame, key: str) -> DataFrame:
        require_columns(df, [key, *self.columns])
        means = list(self.means.values())
        vectors = _select_vectors_with_nans(df, key, self.columns)
        column_mean_sql = f"array({', '.join(map(double_sql, means))})[position]"
        observed_positions = [
            position for position, mean in enumerate(means) if mean is not None
        ]
        donor_sum_sql = (
            "aggregate(neighbors.value, 0D, (total, value) -> total + value)"
        )
        imputed_df = search_donors(
            self.index, vectors, observed_positions, self.slack
        ).selectExpr(
            "id",
            "position",
            f"coalesce(try_divide({donor_sum_sql}, size(neighbors)), {column_mean_sql}) AS filled",
            "sort_array(neighbors.id) AS donor_ids",
        )
        if None not in means:
            return imputed_df
        exploded_df = vectors.selectExpr("id", "posexplode(vector) AS (position, cell)")
        unimputable_df = exploded_df.filter(
            f"isnan(cell) AND {column_mean_sql} IS NULL"
        ).selectExpr(
            "id",
            "position",
            "double(NULL) AS filled",
            "CAST(array() AS array<bigint>) AS donor_ids",
        )
        return imputed_df.unionByName(unimputable_df)

    def save(self, spark: SparkSession, path: str) -> None:
        settings = {
            "means": self.means,
            "n_neighbors": self.n_neighbors,
            "slack": self.slack,
        }
        save_model(
            path,
            self.KIND,
            self.donors,
            settings,
            annex=partial(self.index.save, spark),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NeighborImputer:
        donors, settings = load_model(spark, path, cls.KIND)
        index = NeighborIndex.load(spark, get_artifacts_dir(path, settings))
        return cls(
            donors, settings["means"], index.k, settings["slack"], index.sizes, index
        )


def fit_neighbor_imputer(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    n_neighbors: int = N_DONORS,
    slack: float = 1.0,
) -> NeighborImputer:
    """Fit a KNN imputer with the rows of ``df`` as donors, breaking distance ties by lowest ``key``."""
    if n_neighbors < 1 or slack < 1:
        raise ValueError("n_neighbors and slack must be at least 1")
    moments = column_moments(df, columns, repeatable=True)
    means = {name: stats.mean for name, stats in moments.items()}
    return NeighborImputer(
        _select_vectors_with_nans(df, key, columns), means, n_neighbors, slack
    )


def _select_vectors_with_nans(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    return df.select(
        F.expr(f"bigint({quote_identifier(key)}) AS id"), vector_with_nans(columns)
    )

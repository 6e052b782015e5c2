"""The fitted Gaussian mixture model and its storage format of one row per component."""

from __future__ import annotations

import itertools
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockmap.functions.arrays import matrix_to_list_array, to_numpy
from flockmap.session import ship_package
from flockmap.sources.models import (
    ModelNotFound,
    collect_parameters,
    load_model,
    save_model,
    create_small_dataframe,
)

# Listed in tie-breaking order for model selection.
COVARIANCE_TYPES = ("full", "tied", "diag", "spherical")

MEMBERSHIP_COLUMNS = ("cluster", "probabilities", "log_likelihood")
MEMBERSHIP_SCHEMA = "cluster int, probabilities array<double>, log_likelihood double"
_TABLE_SCHEMA = (
    "model_id bigint, component int, covariance_type string, weight double, "
    "center array<double>, covariance array<double>"
)
_MODEL_KIND = "mixture"


@dataclass(frozen=True)
class Mixture:
    """Gaussian mixture parameters. Covariances are stored as full matrices regardless of type."""

    covariance_type: str
    weights: np.ndarray
    centers: np.ndarray
    covariances: np.ndarray

    @property
    def n_components(self) -> int:
        return len(self.weights)

    @property
    def n_features(self) -> int:
        return self.centers.shape[1]

    @property
    def n_parameters(self) -> int:
        """The number of free parameters, used in the AIC and BIC penalty terms."""
        k, d = self.centers.shape
        params_per_matrix = d * (d + 1) // 2
        n_covariance_params = {
            "full": k * params_per_matrix,
            "tied": params_per_matrix,
            "diag": k * d,
            "spherical": k,
        }
        return k * d + k - 1 + n_covariance_params[self.covariance_type]

    def components(self) -> list[tuple[int, float, np.ndarray, np.ndarray]]:
        """Return each component's index, weight, center and flattened (row-major) covariance."""
        flat_covariances = self.covariances.reshape(self.n_components, -1)
        return list(
            zip(range(self.n_components), self.weights, self.centers, flat_covariances)
        )

    def flat_parameters(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the weights, centers and covariances as flat arrays in component order."""
        return self.weights, self.centers.ravel(), self.covariances.ravel()

    def log_densities(self, points: np.ndarray) -> np.ndarray:
        """Return ``log(weight * density)``, indexed by component and then by row of ``points``."""
        cholesky_factors = np.linalg.cholesky(self.covariances)
        squared_distances = [
            np.square(whitening @ (points - center).T).sum(axis=0)
            for whitening, center in zip(np.linalg.inv(cholesky_factors), self.centers)
        ]
        log_normalizers = np.log(
            np.sqrt(2 * np.pi) * cholesky_factors.diagonal(axis1=1, axis2=2)
        ).sum(axis=1)
        return (np.log(self.weights) - log_normalizers)[:, None] - np.array(
            squared_distances
        ) / 2

    def memberships(self, points: np.ndarray) -> list[pa.Array]:
        """Compute the membership columns for ``points``, using log-sum-exp to stay accurate for outliers."""
        log_densities = self.log_densities(points)
        max_log_density = log_densities.max(axis=0)
        scaled_densities = np.exp(log_densities - max_log_density)
        total = scaled_densities.sum(axis=0)
        return [
            pa.array(log_densities.argmax(axis=0), pa.int32()),
            matrix_to_list_array((scaled_densities / total).T),
            pa.array(max_log_density + np.log(total)),
        ]

    def predict(self, vectors: DataFrame) -> DataFrame:
        """Add the most likely ``cluster``, all ``probabilities`` and the ``log_likelihood`` of each
        ``vector``. Rows are scored independently, so streaming DataFrames are supported.
        """
        ship_package(vectors.sparkSession)

        @F.arrow_udf(MEMBERSHIP_SCHEMA)
        def score(column: pa.Array) -> pa.Array:
            points = to_numpy(column).reshape(len(column), self.n_features)
            return pa.StructArray.from_arrays(
                self.memberships(points), MEMBERSHIP_COLUMNS
            )

        scored_df = vectors.withColumn("_scored", score("vector"))
        return scored_df.select("*", "_scored.*").drop("_scored")

    def save(self, spark: SparkSession, path: str) -> None:
        save_mixtures(spark, path, {0: self})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Mixture:
        """Load a saved mixture. If several were saved, return the one with the lowest model ID."""
        mixtures = load_mixtures(spark, path)
        return mixtures[min(mixtures)]


def mixtures_from_table(components_df: DataFrame) -> dict[int, Mixture]:
    """Build mixtures from a DataFrame of components, in ascending ``model_id`` order."""
    rows = sorted(
        collect_parameters(components_df, "components"),
        key=lambda r: (r.model_id, r.component),
    )
    if not rows:
        raise ModelNotFound("The table of mixtures is empty")
    mixtures = {}
    for model_id, group in itertools.groupby(rows, key=lambda row: row.model_id):
        components = list(group)
        centers = np.array([row.center for row in components])
        mixtures[model_id] = Mixture(
            components[0].covariance_type,
            np.array([row.weight for row in components]),
            centers,
            np.array([row.covariance for row in components]).reshape(
                *centers.shape, -1
            ),
        )
    return mixtures


def mixtures_to_table(
    spark: SparkSession, mixtures: Mapping[int, Mixture]
) -> DataFrame:
    """Convert mixtures to the DataFrame of components read by :func:`mixtures_from_table`."""
    rows = [
        (model_id, component, mixture.covariance_type, *parameters)
        for model_id, mixture in mixtures.items()
        for component, *parameters in mixture.components()
    ]
    return create_small_dataframe(spark, rows, _TABLE_SCHEMA)


def save_mixtures(
    spark: SparkSession, path: str, mixtures: Mapping[int, Mixture]
) -> None:
    """Save several mixtures as one model."""
    save_model(path, _MODEL_KIND, mixtures_to_table(spark, mixtures).coalesce(1))


def load_mixtures(spark: SparkSession, path: str) -> dict[int, Mixture]:
    """Load the mixtures written by :func:`save_mixtures`."""
    return mixtures_from_table(load_model(spark, path, _MODEL_KIND)[0])

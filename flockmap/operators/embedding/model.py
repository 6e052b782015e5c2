"""A fitted embedding model that transforms new samples without changing the training layout."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockmap.functions.arrays import matrix_to_list_array, to_numpy
from flockmap.functions.distances import Metric
from flockmap.operators.blocks import Columns, map_batches
from flockmap.operators.embedding.graph import solve_decay_rates
from flockmap.operators.neighbors import NeighborIndex, search_index
from flockmap.sources.models import (
    ModelNotFound,
    get_artifacts_dir,
    load_model,
    save_model,
)


@dataclass(frozen=True)
class EmbeddingModel:
    """Training samples with ``id``, feature ``vector``, embedded ``coordinates`` and extra columns.

    A newly fitted model also has a ``layout``, which can be read without the features. A loaded
    model has a ``saved_index``, so it can serve queries without rebuilding the index.
    """

    points: DataFrame
    n_neighbors: int = 15
    metric: Metric = Metric()
    layout: DataFrame | None = None
    saved_index: NeighborIndex | None = None

    KIND = "embedding"

    @property
    def embedding(self) -> DataFrame:
        """The training samples' coordinates as a vector table."""
        source = self.points if self.layout is None else self.layout
        return source.select("id", F.col("coordinates").alias("vector"))

    def with_labels(self, labels: DataFrame) -> EmbeddingModel:
        """Return a copy with ``cluster`` joined from ``labels``, null for unlabeled samples."""
        points = self.points.drop("cluster").join(
            labels.select("id", "cluster"), "id", "left"
        )
        return replace(self, points=points, saved_index=None)

    @cached_property
    def index(self) -> NeighborIndex:
        """The nearest-neighbor index of the training samples, cached for later searches."""
        carry = self.points.drop("id", "vector").columns
        build = partial(
            NeighborIndex.build, self.points, self.n_neighbors, self.metric, carry
        )
        return self.saved_index or build()

    def neighbors(
        self, vectors: DataFrame, carry: Sequence[str] = ("coordinates",)
    ) -> DataFrame:
        """Return each new sample's nearest training samples, including their ``carry`` columns."""
        if self.index.boxes is None:
            raise ModelNotFound("The embedding model holds no samples")
        return search_index(self.index.cut_midway(), vectors, carry=carry)

    def transform(self, vectors: DataFrame) -> DataFrame:
        """Embed new samples and return their coordinates as a vector table.

        Each result is the weighted mean of the nearest training samples' coordinates, with weights
        ``exp(-d / sigma)`` that sum to ``log2(n_neighbors)``. An exact match to a training sample
        gets that sample's coordinates.
        """
        knn = self.neighbors(vectors)
        target = np.log2(self.n_neighbors)

        def embed_batch(batch: pa.RecordBatch) -> Columns:
            distances = to_numpy(batch["distance"])
            neighbor_coords = to_numpy(batch["coordinates"].flatten()).reshape(
                *distances.shape, -1
            )
            weights = np.exp(
                -solve_decay_rates(distances, target)[:, None] * distances
            )[..., None]
            means = (weights * neighbor_coords).sum(axis=1) / weights.sum(axis=1)
            return [
                batch["id"],
                matrix_to_list_array(
                    np.where(distances[:, :1], means, neighbor_coords[:, 0])
                ),
            ]

        neighbors = knn.select("id", "neighbors.distance", "neighbors.coordinates")
        return map_batches(neighbors, embed_batch, "id bigint, vector array<double>")

    def save(self, spark: SparkSession, path: str) -> None:
        settings = {"n_neighbors": self.n_neighbors, "metric": asdict(self.metric)}
        save_model(
            path,
            self.KIND,
            self.points,
            settings,
            annex=partial(self.index.save, spark),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> EmbeddingModel:
        points, settings = load_model(spark, path, cls.KIND)
        index = NeighborIndex.load(spark, get_artifacts_dir(path, settings))
        return cls(
            points,
            settings["n_neighbors"],
            Metric(**settings["metric"]),
            saved_index=index,
        )


def total_variance(vectors: DataFrame, n_dimensions: int) -> DataFrame:
    """Return one row: ``n_points``, per-dimension population variances and their sum, ``score``."""
    variances = {
        f"variance{axis + 1}": f"var_pop(vector[{axis}])"
        for axis in range(n_dimensions)
    }
    return vectors.selectExpr(
        "count(*) AS n_points",
        *(f"{sql} AS {name}" for name, sql in variances.items()),
        f"{' + '.join(variances.values())} AS score",
    )

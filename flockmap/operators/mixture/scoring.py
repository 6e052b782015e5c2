"""Score points against multiple stored mixture models in a single scan."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockmap.functions.arrays import to_numpy
from flockmap.operators.blocks import Columns, as_columns, map_batches
from flockmap.operators.mixture.model import (
    MEMBERSHIP_COLUMNS,
    MEMBERSHIP_SCHEMA,
    Mixture,
)
from flockmap.session import ship_package
from flockmap.sources.models import create_small_dataframe


def bic(mixture: Mixture, log_likelihood: float, n_points: int) -> float:
    """Return the Bayesian information criterion (lower is better)."""
    return -2 * log_likelihood + mixture.n_parameters * math.log(n_points)


def aic(mixture: Mixture, log_likelihood: float) -> float:
    """Return the Akaike information criterion (lower is better)."""
    return -2 * log_likelihood + 2 * mixture.n_parameters


def predict_with_each(vectors: DataFrame, mixtures: Mapping[int, Mixture]) -> DataFrame:
    """Return ``model_id``, ``id`` and the :meth:`Mixture.predict` columns per mixture and point."""
    ship_package(vectors.sparkSession)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = to_numpy(batch["vector"])
            for model_id, mixture in mixtures.items():
                keys = [pa.array(np.full(len(points), model_id)), batch["id"]]
                names = ["model_id", "id", *MEMBERSHIP_COLUMNS]
                yield pa.record_batch([*keys, *mixture.memberships(points)], names)

    schema = f"model_id bigint, id bigint, {MEMBERSHIP_SCHEMA}"
    return vectors.select("id", "vector").mapInArrow(score_batches, schema)


def information_criteria(
    vectors: DataFrame, mixtures: Mapping[int, Mixture]
) -> DataFrame:
    """Return one row per mixture with its total ``log_likelihood``, ``bic`` and ``aic``."""

    def sum_log_likelihoods(batch: pa.RecordBatch) -> Columns:
        points = to_numpy(batch["vector"])
        return as_columns(
            [
                (
                    model_id,
                    len(points),
                    np.logaddexp.reduce(mixture.log_densities(points)).sum(),
                )
                for model_id, mixture in mixtures.items()
            ]
        )

    partial_sums_df = map_batches(
        vectors.select("vector"),
        sum_log_likelihoods,
        "model bigint, n bigint, sum double",
    )
    totals = partial_sums_df.groupBy("model").agg(F.sum("n"), F.sum("sum")).collect()
    totals_by_model = {
        model_id: (n_points, total) for model_id, n_points, total in totals
    }
    rows = []
    for model_id, mixture in mixtures.items():
        n_points, total = totals_by_model.get(model_id, (0, None))
        scores = (
            (bic(mixture, total, n_points), aic(mixture, total))
            if n_points
            else (None, None)
        )
        hyperparams = (mixture.covariance_type, mixture.n_components)
        rows.append(
            (model_id, *hyperparams, n_points, mixture.n_parameters, total, *scores)
        )
    return create_small_dataframe(
        vectors.sparkSession,
        rows,
        "model_id bigint, covariance_type string, n_components int, n_points bigint, "
        "n_parameters int, log_likelihood double, bic double, aic double",
    )

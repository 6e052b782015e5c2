"""Gaussian mixtures with full, tied, diagonal or spherical covariances.

Spark ML's GaussianMixture supports only full covariances and a single initialization. This package
batches any number of fits (across cluster counts, covariance types, restarts and datasets) into
each pass over the data.
"""

from flockmap.operators.mixture.fitting import (
    MixtureFit,
    MixtureSettings,
    fit_mixture,
    fit_restarts,
    likeliest,
    refit_mixtures,
)
from flockmap.operators.mixture.kmeans import kmeans_grouping
from flockmap.operators.mixture.model import (
    COVARIANCE_TYPES,
    Mixture,
    load_mixtures,
    mixtures_from_table,
    mixtures_to_table,
    save_mixtures,
)
from flockmap.operators.mixture.scoring import information_criteria, predict_with_each

__all__ = [
    "COVARIANCE_TYPES",
    "Mixture",
    "MixtureFit",
    "MixtureSettings",
    "fit_mixture",
    "fit_restarts",
    "information_criteria",
    "kmeans_grouping",
    "likeliest",
    "load_mixtures",
    "mixtures_from_table",
    "mixtures_to_table",
    "predict_with_each",
    "refit_mixtures",
    "save_mixtures",
]

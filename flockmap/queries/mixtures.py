"""Jobs that cluster embedded samples with newly fitted or saved Gaussian mixture models (GMMs)."""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from flockmap.functions.columns import numbered_names, array_to_columns
from flockmap.functions.vectors import vectors_from_columns
from flockmap.operators import mixture
from flockmap.operators.blocks import RowBlocks
from flockmap.operators.imputation import fit_constant_imputer
from flockmap.operators.mixture import COVARIANCE_TYPES, MixtureFit, MixtureGrid
from flockmap.operators.scaling import fit_scaler
from flockmap.queries import tables
from flockmap.session import scratch_folder
from flockmap.sources.exports import format_labels_export
from flockmap.sources.models import create_small_dataframe

logger = logging.getLogger(__name__)

N_CLUSTERS = 3
DIRECT_FEATURES = tables.FEATURES[:8]
MIN_PROBABILITY = 1e-12
REFIT_DECIMALS = 8


def mixture_fit_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a three-component GMM with full covariances and return cluster memberships."""
    return _fit_predict(tables.layout_vectors(spark, data_dir), "full")


def mixture_fit_tied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a three-component GMM with a tied covariance and return cluster memberships."""
    return _fit_predict(tables.layout_vectors(spark, data_dir), "tied")


def mixture_fit_diag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a three-component GMM with diagonal covariances and return cluster memberships."""
    return _fit_predict(tables.layout_vectors(spark, data_dir), "diag")


def mixture_fit_spherical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a three-component GMM with spherical covariances and return cluster memberships."""
    return _fit_predict(tables.layout_vectors(spark, data_dir), "spherical")


def cluster_samples_directly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all samples on eight mean-imputed, standardized features, without embedding."""
    samples = tables.sample_features(spark, data_dir, DIRECT_FEATURES)
    imputed = fit_constant_imputer(samples, DIRECT_FEATURES, repeatable=True).transform(
        samples
    )
    scaler = fit_scaler(imputed, DIRECT_FEATURES, repeatable=True)
    scaled = scaler.transform(imputed).fillna(0.0, DIRECT_FEATURES)
    return _fit_predict(
        vectors_from_columns(scaled, "sample_id", DIRECT_FEATURES), "full"
    )


def kmeans_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-means assignments used to initialize a three-component GMM."""
    assignments = mixture.kmeans_grouping(
        tables.layout_vectors(spark, data_dir), N_CLUSTERS
    )
    center_cols = array_to_columns("center", numbered_names("center", 3))
    return assignments.withColumnRenamed("id", "sample_id").select(
        "sample_id", "cluster", *center_cols
    )


def mixture_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ten restarts to show sensitivity to initialization, and flag the best fit."""
    fits = _fit_layout_restarts(spark, data_dir, ("full",))
    best_fits = mixture.likeliest(fits)
    rows = [
        (
            fit.restart,
            fit.mean_log_likelihood,
            fit.n_iter,
            fit.converged,
            fit is best_fits[0],
        )
        + fit.mixture.flat_parameters()
        for fit in fits
    ]
    return create_small_dataframe(
        spark,
        rows,
        "restart_no int, mean_log_likelihood double, n_iter int, converged boolean, "
        "is_best boolean, weights array<double>, centers array<double>, covariances array<double>",
    )


def mixture_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weights, centers, covariances and diagnostics of the best fit per covariance type."""
    rows = [
        (fit.mixture.covariance_type, *component)
        + (fit.mixture.n_components, fit.mixture.n_features, fit.n_iter, fit.converged)
        for fit in mixture.likeliest(
            _fit_layout_restarts(spark, data_dir, COVARIANCE_TYPES)
        )
        for component in fit.mixture.components()
    ]
    return create_small_dataframe(
        spark,
        rows,
        "covariance_type string, component int, weight double, center array<double>, "
        "covariance array<double>, n_components int, n_features int, n_iter int, converged boolean",
    )


def mixture_refit_saved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the saved GMMs on the embedding, save them as new models and return the parameters."""
    saved_models = tables.saved_mixtures(spark, data_dir)
    fits = mixture.refit_mixtures(tables.layout_vectors(spark, data_dir), saved_models)
    model_dir = scratch_folder(spark, "refitted_mixtures")
    mixture.save_mixtures(
        spark, model_dir, {model_id: fit.mixture for model_id, fit in fits.items()}
    )
    logger.info("The refitted mixtures are in %s", model_dir)

    triu_idx = np.triu_indices(3)
    param_names = [
        "weight",
        *numbered_names("center", 3),
        *(f"cov{i + 1}{j + 1}" for i, j in zip(*triu_idx)),
    ]
    rows = []
    for model_id, fit in fits.items():
        for component_id, weight, center, covariance in fit.mixture.components():
            values = np.round(
                [weight, *center, *covariance.reshape(3, 3)[triu_idx]], REFIT_DECIMALS
            )
            rows.append((model_id, component_id, *values, fit.n_iter, fit.converged))
    params_ddl = ", ".join(f"{name} double" for name in param_names)
    schema = (
        f"model_id bigint, component int, {params_ddl}, n_iter int, converged boolean"
    )
    return create_small_dataframe(spark, rows, schema)


def mixture_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silhouette, BIC, AIC and parameters for 2 to 10 clusters of each covariance type."""
    scored_fits = mixture.search_mixtures(tables.layout_vectors(spark, data_dir))
    return mixture.rated_fits_table(spark, scored_fits)


def mixture_grid_search_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the grid search with approximate silhouettes, so cost is linear in the row count."""
    grid = MixtureGrid(exact_silhouette=False)
    scored_fits = mixture.search_mixtures(tables.layout_vectors(spark, data_dir), grid)
    return mixture.rated_fits_table(spark, scored_fits)


def compare_init_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare one k-means and one random initialization of three clusters per covariance type."""
    return mixture.compare_starts(tables.layout_vectors(spark, data_dir), N_CLUSTERS)


def mixture_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each embedded sample's cluster with each saved GMM."""
    return _scored(spark, data_dir).select("model_id", "sample_id", "cluster")


def mixture_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedded sample's membership probability per component of each saved GMM."""
    probabilities_df = _scored(spark, data_dir).selectExpr(
        "model_id", "sample_id", "posexplode(probabilities) AS (component, share)"
    )
    probability_expr = f"IF(share < {MIN_PROBABILITY}, 0D, share) AS probability"
    return probabilities_df.selectExpr(
        "model_id", "sample_id", "component", probability_expr
    )


def mixture_information_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved GMM's log-likelihood, BIC and AIC on the embedded samples."""
    saved_models = tables.saved_mixtures(spark, data_dir)
    return mixture.information_criteria(
        tables.layout_vectors(spark, data_dir), saved_models
    )


def select_saved_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the saved GMMs by exact silhouette on the embedded samples and flag the best."""
    saved_models = tables.saved_mixtures(spark, data_dir)
    return mixture.select_by_silhouette(
        tables.layout_vectors(spark, data_dir), saved_models
    )


def _fit_predict(vectors: DataFrame, covariance_type: str) -> DataFrame:
    fit = mixture.fit_mixture(vectors, N_CLUSTERS, covariance_type)
    return format_labels_export(fit.mixture.predict(vectors), "sample_id", N_CLUSTERS)


def _fit_layout_restarts(
    spark: SparkSession, data_dir: str, cov_types: tuple[str, ...]
) -> list[MixtureFit]:
    with RowBlocks.pack(tables.layout_vectors(spark, data_dir)) as blocks:
        return mixture.fit_restarts(blocks, [N_CLUSTERS], cov_types)


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    saved_models = tables.saved_mixtures(spark, data_dir)
    predictions = mixture.predict_with_each(
        tables.layout_vectors(spark, data_dir), saved_models
    )
    return predictions.withColumnRenamed("id", "sample_id")

"""Feature scaling jobs for study samples and new samples."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flockmap.functions.columns import double_sql, melt, melt_fields
from flockmap.operators.cleaning import (
    drop_sparse_columns,
    filter_by_outcome,
    deduplicate_by_key,
)
from flockmap.operators.imputation import impute_by_group
from flockmap.operators.quantiles import column_quantiles
from flockmap.operators.scaling import (
    QUARTILES,
    SCALING_METHODS,
    Scaler,
    fit_scaler,
    scale_features,
)
from flockmap.queries import tables
from flockmap.queries.tables import FEATURES
from flockmap.session import checkpoint, run_concurrently, scratch_folder

UNSCALED_COLUMNS = ("sample_id", "site_id", "outcome", "feature3")
COHORT_OUTCOME = 1


def scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize sample features to zero mean and unit population variance."""
    return scale_features(
        tables.sample_features(spark, data_dir), "standard", ["sample_id"]
    )


def scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale sample features to the range [0, 1]."""
    return scale_features(
        tables.sample_features(spark, data_dir), "minmax", ["sample_id"]
    )


def scale_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale sample features by median and interquartile range, which are robust to outliers."""
    return scale_features(
        tables.sample_features(spark, data_dir), "robust", ["sample_id"]
    )


def scale_robust_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply robust scaling with single-pass approximate quartiles and include them in each row."""
    samples = tables.sample_features(spark, data_dir)
    quartiles = column_quantiles(samples, FEATURES, QUARTILES, exact=False)
    scaler = Scaler.from_quartiles(quartiles)
    fields = {
        name: {"scaled": scaler.scaled_sql(name)}
        | dict(zip(("q25", "q50", "q75"), map(double_sql, values or [None] * 3)))
        for name, values in quartiles.items()
    }
    return melt_fields(samples, ["sample_id"], fields)


def scale_with_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the full sample table, excluding ``UNSCALED_COLUMNS`` from scaling."""
    samples = checkpoint(tables.distinct_samples(spark, data_dir))
    return scale_features(samples, "standard", UNSCALED_COLUMNS)


def scale_new_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three scalers on the study samples, save and reload them, then scale the new samples."""
    samples = tables.sample_features(spark, data_dir)
    scaler_dir = scratch_folder(spark, "scalers")

    def fit_and_reload(method: str) -> Scaler:
        fit_scaler(samples, FEATURES, method).save(spark, f"{scaler_dir}/{method}")
        return Scaler.load(spark, f"{scaler_dir}/{method}")

    scalers = run_concurrently(
        spark, *(partial(fit_and_reload, method) for method in SCALING_METHODS)
    )
    fields = {
        name: {
            method: scaler.scaled_sql(name)
            for method, scaler in zip(SCALING_METHODS, scalers)
        }
        for name in FEATURES
    }
    return melt_fields(tables.arrival_features(spark, data_dir), ["arrival_id"], fields)


def prepare_outcome_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare samples with outcome 1 for separate clustering: drop sparse features, impute with
    site medians and scale to [0, 1], using only statistics computed on this cohort."""
    samples = tables.read_table(spark, data_dir, "samples")
    filtered = filter_by_outcome(samples, "outcome", COHORT_OUTCOME).table
    cohort = checkpoint(
        deduplicate_by_key(
            filtered.select("sample_id", "site_id", *FEATURES), "sample_id"
        )
    )
    dense = drop_sparse_columns(cohort, FEATURES)
    # Medians lie within the observed range, so imputation does not change the fitted min and max.
    scaler = fit_scaler(dense.table, dense.kept, "minmax")
    imputed = impute_by_group(dense.table, "site_id", dense.kept, "median")
    return melt(scaler.transform(imputed), ["sample_id"], dense.kept, "scaled")

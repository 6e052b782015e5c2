"""Helpers to build small DataFrames from arrays and collect results back into arrays."""

import numpy as np
import pyarrow as pa


def generate_blobs(n_rows, n_dimensions=10, n_blobs=3, seed=0, spread=8.0):
    """Return points drawn from well-separated isotropic Gaussian clusters, and their labels."""
    rng = np.random.default_rng(seed)
    labels = np.arange(n_rows) % n_blobs
    centers = rng.uniform(-spread, spread, (n_blobs, n_dimensions))
    return centers[labels] + rng.standard_normal((n_rows, n_dimensions)), labels


def generate_ids(n_rows):
    """Return increasing, non-contiguous IDs that start below zero."""
    return np.arange(n_rows, dtype=np.int64) * 3 - 50


def create_vectors_df(spark, points, **columns):
    vectors = pa.array(np.asarray(points, dtype=float).tolist(), pa.list_(pa.float64()))
    table = pa.table({"id": generate_ids(len(points)), "vector": vectors, **columns})
    return spark.createDataFrame(table)


def create_features_df(spark, values):
    """Return a DataFrame with columns ``id, x0, x1, ...``, and its feature column names."""
    columns = {f"x{i}": column for i, column in enumerate(np.asarray(values, float).T)}
    return spark.createDataFrame(
        pa.table({"id": generate_ids(len(values)), **columns})
    ), list(columns)


def to_sorted_pandas(df, *keys):
    """Convert a DataFrame to pandas, sorted by ``keys`` (default: its first column)."""
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values(list(keys or df.columns[:1]), ignore_index=True)


def collect_vectors(df, column="vector"):
    return np.stack(to_sorted_pandas(df, "id")[column])


def collect_feature_matrix(df, key, columns):
    """Collect the columns into a matrix sorted by ``key``, with NaN for null or non-finite values."""
    values = to_sorted_pandas(df, key)[list(columns)].to_numpy(dtype=float)
    return np.where(np.isfinite(values), values, np.nan)


def shuffle_and_repartition(df, n_partitions=7):
    """Return the same rows with a different order and partitioning."""
    return df.repartition(n_partitions).sortWithinPartitions(df[0].desc())


def is_same_clustering(labels_a, labels_b):
    """Return whether two cluster assignments are identical up to relabeling."""
    return len(set(zip(labels_a, labels_b))) == len(set(labels_a)) == len(set(labels_b))

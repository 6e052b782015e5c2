"""Jobs that evaluate, export and build plot data from a study's saved results."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockmap.functions.text import string_array
from flockmap.operators import cluster_quality, plot_tables, search_logs
from flockmap.operators.cleaning import normalize_column_names
from flockmap.operators.silhouette import silhouette
from flockmap.plans import results as out
from flockmap.plans.report import read_report, sizes_by_label, write_report
from flockmap.plans.results import ResultsFolder
from flockmap.plans.stages import figure_tables
from flockmap.queries import tables
from flockmap.session import checkpoint, run_concurrently, scratch_folder
from flockmap.sources.exports import format_embedding_export, format_labels_export

PLOT_COLUMNS = (
    "plot",
    "id",
    "cluster",
    "n_components",
    "covariance_type",
    "x",
    "y",
    "z",
    "amount",
)


def silhouette_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score of the saved clusters from all pairwise distances."""
    return silhouette(checkpoint(tables.labelled_points(spark, data_dir)))


def silhouette_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the silhouette score of the saved clusters at a cost linear in the row count."""
    return silhouette(checkpoint(tables.labelled_points(spark, data_dir)), exact=False)


def cluster_ssd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the within-cluster and between-cluster sums of squares of the saved embedding."""
    return cluster_quality.sums_of_squares(tables.labelled_points(spark, data_dir))


def cluster_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved cluster's size, share of samples and compactness."""
    return cluster_quality.cluster_statistics(
        checkpoint(tables.labelled_points(spark, data_dir))
    )


def cluster_feature_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each saved cluster's unscaled features and their shift from the overall mean."""
    feature_names = tables.MODEL_FEATURES
    unscaled_col = (
        tables.saved_scaler(spark, data_dir).unscaled_vector("features").alias("vector")
    )
    points = tables.read_table(spark, data_dir, "saved_points").withColumnRenamed(
        "sample_id", "id"
    )
    labelled = points.join(tables.saved_labels(spark, data_dir), "id").select(
        "cluster", unscaled_col
    )
    feature_col = string_array(feature_names)[F.col("axis")].alias("feature")
    return cluster_quality.cluster_profiles(labelled).select(
        "cluster",
        feature_col,
        "size",
        "mean",
        "std",
        F.round("shift", 9).alias("shift"),
    )


def cluster_outcome_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the saved clusters against the outcome, which was not used for clustering."""
    return cluster_quality.outcome_table(tables.labelled_points(spark, data_dir))


def silhouette_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silhouettes by cluster count and covariance type for each logged mixture search."""
    trials = tables.distinct_trials(spark, data_dir, "mixture_trials")
    return search_logs.silhouette_matrix(trials, ["run_id"])


def search_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return score-versus-hyperparameter curves for each logged embedding search."""
    trials = tables.distinct_trials(spark, data_dir, "embedding_trials")
    curves = search_logs.search_curves(checkpoint(trials), ["run_id"])
    return curves.select("run_id", "panel", "trial_no", "series", "x", "score")


def best_settings_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's best embedding and mixture trials; null if no trial has a valid score."""
    embedding_trials = tables.read_table(spark, data_dir, "embedding_trials")
    mixture_trials = tables.read_table(spark, data_dir, "mixture_trials")
    best_embeddings = search_logs.best_embedding_trials(
        embedding_trials, ["run_id"], ["trial_no"]
    )
    best_mixtures = search_logs.best_mixture_trials(
        mixture_trials, ["run_id"], ["trial_no"]
    )
    return best_embeddings.join(best_mixtures, "run_id", "full")


def membership_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heatmap data for the saved cluster memberships of the first 50 samples."""
    matrix = plot_tables.membership_matrix(tables.saved_labels(spark, data_dir))
    return matrix.withColumnRenamed("id", "sample_id")


def plot_data_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four standard plot tables for the saved results and return their union."""
    labelled = checkpoint(tables.labelled_points(spark, data_dir))
    trials = tables.distinct_trials(spark, data_dir, "mixture_trials")
    plots = plot_tables.standard_plots(
        labelled, len(tables.COORDINATES), trials, ["run_id"]
    )
    results = ResultsFolder(spark, scratch_folder(spark, "plots"))
    results.adopt(out.VISUALIZATION, figure_tables(plots))

    column_renames = {"run_id": "id", "size": "amount", "silhouette_score": "amount"}
    plot_dfs = [
        results.read(out.VISUALIZATION, f"{out.FIGURES}/{name}")
        .withColumnsRenamed(column_renames)
        .withColumn("plot", F.lit(name))
        for name in plots
    ]
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(union_by_name, plot_dfs).select(*PLOT_COLUMNS)


def export_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the saved embedding and labels as CSV, then read them back and join on sample ID."""
    embedding = format_embedding_export(
        tables.load_saved_embedding(spark, data_dir).embedding, "sample_id", 3
    )
    saved_labels = tables.saved_labels(spark, data_dir)
    labels = format_labels_export(saved_labels, "sample_id", tables.N_SAVED_CLUSTERS)
    results = ResultsFolder(spark, scratch_folder(spark, "exports"))
    run_concurrently(
        spark,
        partial(results.adopt, out.EMBEDDING_SEARCH, {out.EMBEDDING: embedding}),
        partial(results.adopt, out.CLUSTERING, {out.LABELS: labels}),
    )
    points = normalize_column_names(results.read(out.EMBEDDING_SEARCH, out.EMBEDDING))
    return points.join(results.read(out.CLUSTERING, out.LABELS), "sample_id", "full")


def summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the saved study's JSON report and return it as one row per cluster."""
    read_table = partial(tables.read_table, spark, data_dir)
    tie_break_cols = ["run_id", "trial_no"]
    n_samples, n_features, best_embedding, best_mixture, cluster_sizes = (
        run_concurrently(
            spark,
            read_table("saved_points").count,
            read_table("saved_scaler").count,
            search_logs.best_embedding_trials(
                read_table("embedding_trials"), tie_break=tie_break_cols
            ).first,
            search_logs.best_mixture_trials(
                read_table("mixture_trials"), tie_break=tie_break_cols
            ).first,
            partial(sizes_by_label, tables.saved_labels(spark, data_dir)),
        )
    )
    path = f"{scratch_folder(spark, 'report')}/{out.REPORT}"
    write_report(
        spark,
        path,
        n_samples=n_samples,
        n_features=n_features,
        config={"data": {"input_file": data_dir}},
        embedding=best_embedding.asDict(),
        clustering=best_mixture.asDict(),
        sizes=cluster_sizes,
    )
    return read_report(spark, path)

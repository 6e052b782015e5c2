"""Readers for a study's tables, each stored as ``<name>.parquet`` in the study directory.

Raw inputs: ``raw_files`` (uploaded CSV and TSV contents), ``samples`` (typed measurements) and
``new_samples`` (samples received later). Stage inputs: ``feature_vectors``, ``count_vectors`` and
``layout_points``. Outputs of a previous analysis: ``saved_scaler``, ``saved_points``,
``saved_labels``, ``saved_mixtures``, ``embedding_trials`` and ``mixture_trials``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flockmap.functions.checks import require_columns
from flockmap.functions.columns import numbered_names
from flockmap.functions.vectors import vectors_from_array, vectors_from_columns
from flockmap.operators.cleaning import deduplicate_by_key
from flockmap.operators.embedding import EmbeddingModel
from flockmap.operators.imputation import ConstantImputer
from flockmap.operators.mixture import Mixture, mixtures_from_table
from flockmap.operators.scaling import Scaler
from flockmap.plans.scoring import StudyModels
from flockmap.session import run_concurrently, scratch_folder, checkpoint_parquet
from flockmap.sources import files
from flockmap.sources.delimited import DelimitedFormat, LoadedFiles, parse_lines
from flockmap.sources.models import ModelNotFound
from flockmap.sources.uploads import unpack_uploads, upload_lines

FEATURES = numbered_names("feature", 12)
MODEL_FEATURES = FEATURES[:10]
COORDINATES = numbered_names("umap", 3)
N_COUNTS = 40
N_SAVED_CLUSTERS = 6
RAW_COLUMNS = [
    *("sample_id", "site", "outcome", "categorical1", "categorical2"),
    *FEATURES,
    *("dilution", "remark"),
]
RAW_FORMAT = DelimitedFormat(RAW_COLUMNS)

ARRIVAL_SCHEMA = (
    "arrival_id bigint, received_at timestamp, sample_id bigint, site_id bigint, "
    "collected_at timestamp, outcome int, categorical1 string, categorical2 int, retested boolean, "
    + "".join(f"{name} double, " for name in FEATURES)
    + "remark string"
)
LAYOUT_SCHEMA = (
    "sample_id bigint, collected_at timestamp, umap1 double, umap2 double, umap3 double"
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def upload_folder(spark: SparkSession, data_dir: str) -> str:
    """Unpack the uploaded files into a new scratch directory and return its path."""
    upload_dir = scratch_folder(spark, "uploads")
    unpack_uploads(read_table(spark, data_dir, "raw_files"), upload_dir)
    return upload_dir


def load_uploads(spark: SparkSession, data_dir: str) -> LoadedFiles:
    """Parse the uploaded files directly from the ``raw_files`` table."""
    return parse_lines(
        upload_lines(read_table(spark, data_dir, "raw_files")), RAW_FORMAT
    )


def distinct_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate samples by ``sample_id``; rows that share an ID are exact duplicates."""
    return deduplicate_by_key(read_table(spark, data_dir, "samples"), "sample_id")


def sample_features(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = FEATURES
) -> DataFrame:
    """Checkpoint ``sample_id`` and ``columns`` of the deduplicated samples for multi-pass jobs."""
    return checkpoint_parquet(
        distinct_samples(spark, data_dir).select("sample_id", *columns), "samples"
    )


def arrival_features(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = FEATURES
) -> DataFrame:
    """Read ``arrival_id`` and ``columns`` from ``new_samples``, deduplicated by ``arrival_id``."""
    new_samples = read_table(spark, data_dir, "new_samples")
    require_columns(new_samples, columns)
    return deduplicate_by_key(new_samples.select("arrival_id", *columns), "arrival_id")


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "feature_vectors")
    return vectors_from_array(df, "sample_id", "features", len(MODEL_FEATURES))


def count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "count_vectors")
    return vectors_from_array(df, "sample_id", "counts", N_COUNTS)


def layout_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "layout_points")
    return vectors_from_columns(df, "sample_id", COORDINATES)


def distinct_trials(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a hyperparameter search log and drop duplicate trials."""
    return read_table(spark, data_dir, name).distinct()


def saved_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved cluster assignments as ``id``, ``cluster`` and ``probabilities``."""
    labels = read_table(spark, data_dir, "saved_labels")
    return labels.selectExpr(
        "sample_id AS id", "cluster_label AS cluster", "probabilities"
    )


def labelled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``id``, ``vector``, ``outcome`` and ``cluster`` for saved points that have a label."""
    points = read_table(spark, data_dir, "saved_points").selectExpr(
        "sample_id AS id", f"array({', '.join(COORDINATES)}) AS vector", "outcome"
    )
    return points.join(saved_labels(spark, data_dir).select("id", "cluster"), "id")


def load_saved_embedding(spark: SparkSession, data_dir: str) -> EmbeddingModel:
    points = _read_model_table(spark, data_dir, "saved_points").selectExpr(
        "sample_id AS id",
        "features AS vector",
        f"array({', '.join(COORDINATES)}) AS coordinates",
    )
    return EmbeddingModel(points)


def saved_scaler(spark: SparkSession, data_dir: str) -> Scaler:
    return Scaler.from_table(
        _read_model_table(spark, data_dir, "saved_scaler"), MODEL_FEATURES
    )


def saved_mixtures(spark: SparkSession, data_dir: str) -> dict[int, Mixture]:
    return mixtures_from_table(_read_model_table(spark, data_dir, "saved_mixtures"))


def load_current_mixture(spark: SparkSession, data_dir: str) -> Mixture:
    """Load the saved mixture model with the lowest ID, which is used to label new samples."""
    mixtures = saved_mixtures(spark, data_dir)
    return mixtures[min(mixtures)]


def load_saved_models(spark: SparkSession, data_dir: str) -> StudyModels:
    scaler_params = _read_model_table(spark, data_dir, "saved_scaler")
    models = run_concurrently(
        spark,
        partial(ConstantImputer.from_table, scaler_params, MODEL_FEATURES),
        partial(Scaler.from_table, scaler_params, MODEL_FEATURES),
        partial(load_saved_embedding, spark, data_dir),
        partial(load_current_mixture, spark, data_dir),
    )
    return StudyModels(*models)


def _read_model_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    if not files.exists(spark, table_path(data_dir, name)):
        raise ModelNotFound(f"The stored model {name} is not in {data_dir}")
    return read_table(spark, data_dir, name)

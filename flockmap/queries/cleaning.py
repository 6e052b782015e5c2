"""Jobs that load, clean and profile the raw tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from flockmap.functions.columns import melt, select_finite_doubles
from flockmap.operators import cleaning, profiling
from flockmap.queries import tables
from flockmap.queries.tables import FEATURES
from flockmap.session import checkpoint, scratch_folder
from flockmap.sources.delimited import read_delimited
from flockmap.sources.exports import write_csv

logger = logging.getLogger(__name__)

CUSTOM_TOKENS = ("NA", "missing")
NON_FEATURE_COLUMNS = ("site_id", "collected_at", "remark", "batch_code")


def load_delimited_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated upload rows as strings; write out rejected lines with their source file."""
    loaded = read_delimited(
        spark, tables.upload_folder(spark, data_dir), tables.RAW_FORMAT
    )
    if loaded.n_rejected:
        report_dir = scratch_folder(spark, "rejected_lines")
        write_csv(loaded.rejected, report_dir)
        logger.warning(
            "Rejected %d lines; they are listed in %s", loaded.n_rejected, report_dir
        )
    return loaded.rows


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed lines in each upload so the sender can correct them."""
    rejected_df = tables.load_uploads(spark, data_dir).rejected
    file_id_expr = "bigint(substring_index(file, '.', 1)) AS file_id"
    return rejected_df.selectExpr(file_id_expr, "line", "reason", "n_copies")


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer which upload columns are numeric after null tokens are replaced."""
    return profiling.infer_column_types(tables.load_uploads(spark, data_dir).rows)


def replace_custom_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize nulls in the samples' string columns using custom instead of default tokens."""
    samples = tables.read_table(spark, data_dir, "samples")
    return cleaning.normalize_nulls(
        samples.select("sample_id", "categorical1", "remark"), CUSTOM_TOKENS
    )


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize nulls, deduplicate the sample rows and count the occurrences of each."""
    return cleaning.count_duplicates(
        cleaning.normalize_nulls(tables.read_table(spark, data_dir, "samples"))
    )


def split_features_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's numeric features and write the metadata to a separate table."""
    split = _split_samples(checkpoint(tables.distinct_samples(spark, data_dir)))
    metadata_dir = scratch_folder(spark, "metadata")
    split.metadata.write.parquet(metadata_dir)
    logger.info("The metadata is in %s", metadata_dir)
    return split.features


def sample_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metadata columns for each sample."""
    return _split_samples(tables.distinct_samples(spark, data_dir)).metadata


def drop_sparse_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop features missing in more than 30% of samples and return the rest in long format."""
    dense = cleaning.drop_sparse_columns(
        tables.sample_features(spark, data_dir), FEATURES
    )
    features_df = select_finite_doubles(dense.table, dense.kept, keep=["sample_id"])
    return melt(features_df, ["sample_id"], dense.kept, "value")


def filter_known_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop sample rows with a missing outcome."""
    samples = tables.read_table(spark, data_dir, "samples")
    valid_df, dropped_df = cleaning.filter_by_outcome(samples, "outcome")
    logger.info("Dropped %d rows without an outcome", dropped_df.count())
    return valid_df


def data_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the sample table's shape, column types and missing values."""
    return profiling.count_missing_values(
        tables.distinct_samples(spark, data_dir)
    ).summary(spark)


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the sample columns that have missing values by descending missing count."""
    return profiling.count_missing_values(
        tables.distinct_samples(spark, data_dir)
    ).patterns(spark)


def classify_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each sample column as numerical or categorical by its exact distinct count."""
    return profiling.classify_columns(tables.read_table(spark, data_dir, "samples"))


def classify_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify sample columns by approximate distinct count to avoid shuffling the values."""
    return profiling.classify_columns(
        tables.read_table(spark, data_dir, "samples"), exact=False
    )


def _split_samples(samples: DataFrame) -> cleaning.FeatureSplit:
    normalized_df = cleaning.normalize_nulls(samples, tokens=())
    return cleaning.split_features(
        normalized_df, "sample_id", "outcome", NON_FEATURE_COLUMNS
    )

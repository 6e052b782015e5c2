"""CSV exports for downstream tools. Each is a directory of part files with headers, written in parallel.

Consumers read ``<path>/current``, which always holds one complete export. A new export is staged
under ``<path>/_versions``, hidden from readers, and then swapped with the previous one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockmap.functions.columns import (
    numbered_names,
    quote_identifier,
    array_to_columns,
)
from flockmap.functions.vectors import vectors_to_columns
from flockmap.sources import files

# Use RFC 4180 quoting and disable trimming so that strings round-trip unchanged.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
COORDINATE_PREFIX = "UMAP"
PROBABILITY_PREFIX = "prob_cluster_"
_MANIFEST_FILE = "_export.json"


class IncompleteInput(RuntimeError):
    """Raised when a job's input is missing, partially written or stale."""


def current_path(path: str) -> str:
    """Return the stable directory from which consumers read the export under ``path``."""
    return f"{path}/current"


def published_version(spark: SparkSession, path: str) -> str | None:
    """Return the current export's version, or None if there is no complete export."""
    manifest_path = f"{current_path(path)}/{_MANIFEST_FILE}"
    if files.is_complete(spark, current_path(path)) and files.exists(
        spark, manifest_path
    ):
        return files.read_json(spark, manifest_path)["version"]
    return None


def write_csv(frame: DataFrame, path: str) -> str:
    """Publish a DataFrame as the current export under ``path`` and return the new version.

    On failure, the previous export stays current. Other files under ``path`` are not modified.
    """
    spark = frame.sparkSession
    current_dir = current_path(path)
    versions_dir = f"{path}/_versions"
    previous_version = None
    if files.exists(spark, current_dir):
        if not files.exists(spark, f"{current_dir}/{_MANIFEST_FILE}"):
            raise FileExistsError(f"{current_dir} is in the way, and is not an export")
        previous_version = files.read_json(spark, f"{current_dir}/{_MANIFEST_FILE}")[
            "version"
        ]
    version = files.next_version(spark, versions_dir, after=previous_version)
    frame.write.options(**CSV_OPTIONS).csv(f"{versions_dir}/{version}")
    files.write_json(
        spark, f"{versions_dir}/{version}/{_MANIFEST_FILE}", {"version": version}
    )
    try:
        if previous_version:
            files.rename(spark, current_dir, f"{versions_dir}/{previous_version}")
        files.rename(spark, f"{versions_dir}/{version}", current_dir)
    finally:
        if previous_version and not files.exists(spark, current_dir):
            files.rename(spark, f"{versions_dir}/{previous_version}", current_dir)
    return version


def read_csv(
    spark: SparkSession, path: str, schema: str, free_text: bool = False
) -> DataFrame:
    """Read the current export. With ``free_text``, quoted fields may span multiple lines."""
    if published_version(spark, path) is None:
        raise IncompleteInput(f"{path} is absent or was not written to the end")
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, mode="FAILFAST", multiLine=free_text
    )
    return reader.csv(current_path(path))


def schema_ddl(frame: DataFrame) -> str:
    """Return the schema of ``frame`` as a DDL string for :func:`read_csv`."""
    return ", ".join(
        f"{quote_identifier(name)} {data_type}" for name, data_type in frame.dtypes
    )


def format_embedding_export(
    embedding_df: DataFrame, key: str, n_dimensions: int
) -> DataFrame:
    """Flatten a vector table into the columns ``key, UMAP1, UMAP2, ...``."""
    return vectors_to_columns(
        embedding_df, key, numbered_names(COORDINATE_PREFIX, n_dimensions)
    )


def format_labels_export(
    labels_df: DataFrame, key: str, n_clusters: int = 0
) -> DataFrame:
    """Flatten ``id, cluster, probabilities`` into ``key, cluster, prob_cluster_0, ...``."""
    prob_columns = numbered_names(PROBABILITY_PREFIX, n_clusters, first=0)
    return labels_df.select(
        F.col("id").alias(key),
        "cluster",
        *array_to_columns("probabilities", prob_columns),
    )

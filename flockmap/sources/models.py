"""Model persistence: each fitted model is a Parquet parameter table plus a JSON settings file.

Nothing is pickled, so a saved model can be inspected with SQL and is safe to load.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flockmap.sources import files

MAX_PARAMETER_ROWS = 100_000


class ModelNotFound(ValueError):
    """Raised when a required fitted model is missing, empty or of the wrong kind."""


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as parameters or scores."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_parameters(df: DataFrame, description: str) -> list[Row]:
    """Collect a table with one row per feature, component or setting, enforcing a row limit."""
    rows = df.limit(MAX_PARAMETER_ROWS + 1).collect()
    if len(rows) > MAX_PARAMETER_ROWS:
        raise ValueError(f"Expected at most {MAX_PARAMETER_ROWS} {description}")
    return rows


def get_rows_by_feature(df: DataFrame, columns: Sequence[str]) -> dict[str, Row]:
    """Map each name in ``columns``, in order, to the row with that ``feature`` value."""
    rows = {row.feature: row for row in collect_parameters(df, "features")}
    missing_features = [name for name in columns if name not in rows]
    if missing_features:
        raise ModelNotFound(
            f"The stored model has no parameters for {', '.join(missing_features)}"
        )
    return {name: rows[name] for name in columns}


def save_model(
    path: str,
    kind: str,
    parameters_df: DataFrame,
    settings: Mapping[str, Any] | None = None,
    annex: Callable[[str], None] | None = None,
) -> None:
    """Save a model. The ``annex`` callback receives a directory in which to write extra artifacts.

    The settings file is written last, so a partially written model cannot be loaded.
    """
    spark = parameters_df.sparkSession
    version = files.next_version(spark, path)
    parameters_df.write.parquet(f"{path}/{version}")
    if annex:
        annex(get_artifacts_dir(path, {"version": version}))
    metadata = {
        "kind": kind,
        "version": version,
        "schema": parameters_df.schema.jsonValue(),
    }
    files.write_json(spark, f"{path}/model.json", {**metadata, **(settings or {})})


def get_artifacts_dir(path: str, settings: Mapping[str, Any]) -> str:
    """Return the artifacts directory for the model version in ``settings``."""
    return f"{path}/{settings['version']}_annex"


def load_model(
    spark: SparkSession, path: str, *kinds: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Load a saved model's parameter table and settings. Its kind must be one of ``kinds``."""
    if not files.exists(spark, f"{path}/model.json"):
        raise ModelNotFound(f"No fitted model at {path}; fit and save one first")
    settings = files.read_json(spark, f"{path}/model.json")
    if settings["kind"] not in kinds:
        raise ModelNotFound(
            f"{path} holds a {settings['kind']}, not a {' or '.join(kinds)}"
        )
    version_dir = f"{path}/{settings['version']}"
    if not files.is_complete(spark, version_dir):
        raise ModelNotFound(f"The model's parameters are missing from {version_dir}")
    return (
        spark.read.schema(StructType.fromJson(settings["schema"])).parquet(version_dir),
        settings,
    )

"""The output directory of an analysis, also used to pass data between pipeline stages.

A stage is marked as running before its first write and as complete after its last. Its run record
also stores the run ID of the upstream stage it was built on, so downstream stages can detect
missing, partially written or stale input.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession

from flockmap.session import run_concurrently
from flockmap.sources import files
from flockmap.sources.exports import (
    IncompleteInput,
    published_version,
    read_csv,
    schema_ddl,
    write_csv,
)

STAGES = ("preprocessing", "umap_optimization", "clustering", "visualization")
PREPROCESSING, EMBEDDING_SEARCH, CLUSTERING, VISUALIZATION = STAGES

FEATURES = "processed/features_scaled"
METADATA = "processed/metadata"
REJECTED_LINES = "processed/rejected_lines"
DATA_SUMMARY = "processed/data_summary"
MISSING_PATTERNS = "processed/missing_patterns"
EMBEDDING = "umap/best_umap_embedding"
EMBEDDING_TRIALS = "umap/umap_optimization_results"
LABELS = "clustering/cluster_labels"
MIXTURE_TRIALS = "clustering/clustering_optimization_results"
FIGURES = "figures"
MODELS = "models"
REPORT = "summary_report.json"

# Subdirectories of MODELS that hold the fitted models.
IMPUTER = "imputer"
SCALER = "scaler"
EMBEDDING_MODEL = "umap_model"
MIXTURE_MODEL = "gmm_model"

Record = dict[str, Any]


class Savable(Protocol):
    def save(self, spark: SparkSession, path: str) -> None: ...


class ResultsFolder:
    """Reads and writes tables, models and stage run records under a root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @contextmanager
    def running(self, stage: str, upstream: Record | None = None) -> Iterator[Record]:
        """Yield the stage's run record and mark it complete if the block exits without error."""
        record = {
            "run": uuid.uuid4().hex,
            "built_on": upstream and upstream["run"],
            "tables": {},
        }
        files.write_json(
            self.spark, self._record_path(stage), {**record, "complete": False}
        )
        yield record
        files.write_json(
            self.spark, self._record_path(stage), {**record, "complete": True}
        )

    def write(
        self,
        record: Record,
        tables: Mapping[str, DataFrame],
        models: Mapping[str, Savable] | None = None,
    ) -> None:
        """Write a running stage's tables and models concurrently, overwriting previous output."""
        versions = run_concurrently(
            self.spark,
            *(partial(write_csv, df, self.path(name)) for name, df in tables.items()),
            *(
                partial(model.save, self.spark, self.path(f"{MODELS}/{name}"))
                for name, model in (models or {}).items()
            ),
        )
        for (name, df), version in zip(tables.items(), versions):
            record["tables"][name] = {"version": version, "schema": schema_ddl(df)}

    def adopt(self, stage: str, tables: Mapping[str, DataFrame]) -> None:
        """Write externally produced tables as a stage's output for downstream use."""
        with self.running(stage) as record:
            self.write(record, tables)

    def record(self, stage: str) -> Record:
        """Return a stage's run record; raise ``IncompleteInput`` unless complete and up to date."""
        try:
            record = files.read_json(self.spark, self._record_path(stage))
        except (FileNotFoundError, json.JSONDecodeError):
            raise IncompleteInput(
                f"The {stage} stage has not been run in {self.root}"
            ) from None
        versions_match = (
            published_version(self.spark, self.path(name)) == table_info["version"]
            for name, table_info in record["tables"].items()
        )
        if not (record["complete"] and all(versions_match)):
            raise IncompleteInput(f"The {stage} stage did not finish; run it again")
        if record["built_on"]:
            upstream = STAGES[STAGES.index(stage) - 1]
            if self.record(upstream)["run"] != record["built_on"]:
                raise IncompleteInput(
                    f"The {stage} stage is older than {upstream}; run it again"
                )
        return record

    def read(self, stage: str, name: str) -> DataFrame:
        """Read a completed stage's table. Row-level tables are keyed by their first column."""
        schema = self.record(stage)["tables"][name]["schema"]
        return read_csv(self.spark, self.path(name), schema, free_text=name == METADATA)

    def _record_path(self, stage: str) -> str:
        return self.path(f"stages/{stage}.json")

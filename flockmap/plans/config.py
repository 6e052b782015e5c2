"""Analysis configuration, fully validated before any work starts."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from flockmap.functions.checks import require_choice
from flockmap.functions.distances import METRICS, Metric
from flockmap.operators.embedding import EmbeddingGrid, EmbeddingSettings
from flockmap.operators.imputation import IMPUTATION_METHODS
from flockmap.operators.imputation.chained import MAX_SWEEPS
from flockmap.operators.imputation.nearest import N_DONORS
from flockmap.operators.mixture import MixtureGrid, MixtureSettings
from flockmap.operators.scaling import SCALING_METHODS
from flockmap.sources import files
from flockmap.sources.delimited import DelimitedFormat

try:
    import yaml
except ImportError:
    yaml = None

SECTIONS = ("data", "preprocessing", "umap", "gmm")
INPUT_FORMATS = ("delimited", "parquet")
SILHOUETTES = ("exact", "estimate")
DEFAULT_SEED = 42


@dataclass(frozen=True)
class DataConfig:
    """Input data settings. ``key_col`` is an integer column, validated to be unique apart from
    exact duplicate rows; if it is unset, each distinct row is assigned a ``row_id``."""

    input_file: str
    input_format: str = "delimited"
    file_format: DelimitedFormat = DelimitedFormat()
    key_col: str | None = None
    id_col: str | None = None
    outcome_col: str | None = None

    def __post_init__(self) -> None:
        require_choice("input format", self.input_format, INPUT_FORMATS)


@dataclass(frozen=True)
class PreprocessingConfig:
    """Feature preprocessing settings. Without ``feature_cols``, all numeric columns are candidates;
    without a ``missing_threshold``, no column is dropped for missing values."""

    scaling: str
    imputation_method: str = "iterative"
    missing_threshold: float | None = None
    exclude_cols: tuple[str, ...] = ()
    feature_cols: tuple[str, ...] = ()
    seed: int = DEFAULT_SEED
    max_iter: int = MAX_SWEEPS
    n_neighbors: int = N_DONORS

    def __post_init__(self) -> None:
        require_choice("scaling method", self.scaling, SCALING_METHODS)
        require_choice("imputation method", self.imputation_method, IMPUTATION_METHODS)
        if not 0 <= (self.missing_threshold or 0) <= 1:
            raise ValueError("missing_threshold is a share between 0 and 1")
        if min(self.max_iter, self.n_neighbors) < 1:
            raise ValueError(
                "The imputer's max_iter and n_neighbors must be at least 1"
            )


@dataclass(frozen=True)
class AnalysisConfig:
    """A validated configuration. ``document`` is the raw mapping it was parsed from."""

    data: DataConfig
    preprocessing: PreprocessingConfig
    embedding: EmbeddingSettings
    embedding_grid: EmbeddingGrid
    mixture: MixtureSettings
    mixture_grid: MixtureGrid
    document: Mapping[str, Any]
    results_dir: str
    save_models: bool = True
    save_figures: bool = True


def load_config(spark: SparkSession, source: str | Mapping[str, Any]) -> AnalysisConfig:
    """Load and validate a configuration from a mapping or the path of a YAML or JSON file."""
    if isinstance(source, Mapping):
        return parse_config(source)
    text = files.read_text(spark, source)
    if source.endswith(".json"):
        return parse_config(json.loads(text))
    if yaml is None:
        raise ValueError(
            "Reading YAML needs PyYAML; install it or use a .json configuration"
        )
    return parse_config(yaml.safe_load(text) or {})


def parse_config(document: Mapping[str, Any]) -> AnalysisConfig:
    """Validate a configuration and apply defaults; raise ``ValueError`` if it is invalid."""
    missing_sections = [
        name for name in SECTIONS if not isinstance(document.get(name), Mapping)
    ]
    if missing_sections:
        raise ValueError(
            f"The configuration lacks these sections: {', '.join(missing_sections)}"
        )
    data, preprocessing, umap, gmm = (document[name] for name in SECTIONS)
    if not data.get("input_file"):
        raise ValueError("The data section names no input_file")
    if not (document.get("output") or {}).get("results_dir"):
        raise ValueError(
            "The output section names no results_dir, which all executors must share"
        )
    if not gmm.get("n_components_range"):
        raise ValueError(
            "The gmm section lists no cluster counts in n_components_range"
        )
    require_choice("metric", umap.get("metric", "euclidean"), METRICS)
    require_choice("silhouette", gmm.get("silhouette", "exact"), SILHOUETTES)
    seed_kwargs = _section_kwargs(document, seed="random_state")

    return AnalysisConfig(
        DataConfig(
            file_format=DelimitedFormat(
                **_section_kwargs(data, "columns", "separator", "gap_tokens")
            ),
            **_section_kwargs(
                data,
                "input_file",
                "key_col",
                "id_col",
                "outcome_col",
                input_format="format",
            ),
        ),
        PreprocessingConfig(
            preprocessing.get("scaling"),
            **_section_kwargs(preprocessing, "imputation_method", "missing_threshold"),
            **_section_kwargs(
                preprocessing, "exclude_cols", "feature_cols", "max_iter", "n_neighbors"
            ),
            **seed_kwargs,
        ),
        EmbeddingSettings(
            metric=Metric(**_section_kwargs(umap, name="metric", p="minkowski_p")),
            **_section_kwargs(
                umap, "n_components", "init", "min_dist", "n_epochs", "neighbor_slack"
            ),
            **seed_kwargs,
        ),
        EmbeddingGrid(
            **_section_kwargs(umap, "n_neighbors", "learning_rate", "spread")
        ),
        MixtureSettings(
            **_section_kwargs(gmm, "n_init", "max_iter", init="init_params"),
            **seed_kwargs,
        ),
        MixtureGrid(
            exact_silhouette=gmm.get("silhouette") != "estimate",
            **_section_kwargs(
                gmm, "covariance_types", component_counts="n_components_range"
            ),
        ),
        document,
        **_section_kwargs(
            document["output"], "results_dir", "save_models", "save_figures"
        ),
    )


def _section_kwargs(
    section: Mapping[str, Any], *names: str, **aliases: str
) -> dict[str, Any]:
    """Build keyword arguments from a section, omitting nulls and empty lists so defaults apply."""
    keys = {name: name for name in names} | aliases
    values = {name: section.get(key) for name, key in keys.items()}
    return {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in values.items()
        if value not in (None, [], ())
    }

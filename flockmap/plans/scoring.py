"""Train a study's four models and use them to score new samples."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flockmap.functions.columns import quote_identifier
from flockmap.functions.vectors import vectors_from_columns
from flockmap.operators.embedding import EmbeddingModel, EmbeddingSettings, Trial, embed
from flockmap.operators.imputation import Imputer, load_imputer
from flockmap.operators.mixture import Mixture, MixtureSettings, fit_mixture
from flockmap.operators.scaling import Scaler
from flockmap.plans.preprocessing import PreparedFeatures
from flockmap.plans.results import EMBEDDING_MODEL, IMPUTER, MIXTURE_MODEL, SCALER
from flockmap.session import checkpoint, run_concurrently


@dataclass(frozen=True)
class StudyModels:
    """The fitted models needed to embed a new sample and assign it to a cluster."""

    imputer: Imputer
    scaler: Scaler
    embedding: EmbeddingModel
    mixture: Mixture

    @classmethod
    def train(
        cls,
        prepared: PreparedFeatures,
        trial: Trial = Trial(),
        n_clusters: int = 3,
        covariance_type: str = "full",
        embedding_settings: EmbeddingSettings = EmbeddingSettings(),
        mixture_settings: MixtureSettings = MixtureSettings(),
    ) -> StudyModels:
        """Fit the embedding and mixture on prepared features with fixed hyperparameters."""
        vectors = vectors_from_columns(
            prepared.features, prepared.key, prepared.columns
        )
        model = embed(checkpoint(vectors), trial, embedding_settings)
        fit = fit_mixture(
            model.embedding, n_clusters, covariance_type, mixture_settings
        )
        return cls(prepared.imputer, prepared.scaler, model, fit.mixture)

    def score(
        self, samples: DataFrame, key: str, keep: tuple[str, ...] = ()
    ) -> DataFrame:
        """Assign samples to clusters without refitting. ``key`` must be a unique integer column.

        Output columns are ``key``, ``keep``, ``coordinates``, ``cluster`` and its ``probability``.
        """
        scaled = self.scaler.transform(self.imputer.transform(samples, key))
        embedded = self.embedding.transform(
            vectors_from_columns(scaled, key, self.scaler.columns)
        )
        labels = self.mixture.predict(embedded).selectExpr(
            f"id AS {quote_identifier(key)}",
            "vector AS coordinates",
            "cluster",
            "probabilities[cluster] AS probability",
        )
        return (
            samples.select(*map(quote_identifier, (key, *keep))).join(labels, key)
            if keep
            else labels
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the models in the same layout as the staged pipeline's ``models`` directory."""
        run_concurrently(
            spark,
            partial(self.imputer.save, spark, f"{model_dir}/{IMPUTER}"),
            partial(self.scaler.save, spark, f"{model_dir}/{SCALER}"),
            partial(self.embedding.save, spark, f"{model_dir}/{EMBEDDING_MODEL}"),
            partial(self.mixture.save, spark, f"{model_dir}/{MIXTURE_MODEL}"),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> StudyModels:
        """Load the saved models, raising ``ModelNotFound`` if any is missing."""
        models = run_concurrently(
            spark,
            partial(load_imputer, spark, f"{model_dir}/{IMPUTER}"),
            partial(Scaler.load, spark, f"{model_dir}/{SCALER}"),
            partial(EmbeddingModel.load, spark, f"{model_dir}/{EMBEDDING_MODEL}"),
            partial(Mixture.load, spark, f"{model_dir}/{MIXTURE_MODEL}"),
        )
        return cls(*models)

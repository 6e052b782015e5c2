"""A document quality classifier: a sparse rule ensemble with only text statistics as features."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flockmap.functions.arrays import to_numpy
from flockmap.llm.corpus import (
    configure_text_processing,
    row_key,
    text_or_empty,
    wrap_in_struct,
)
from flockmap.llm.rule_ensemble import RuleEnsemble, RuleSettings, fit_rule_ensemble
from flockmap.llm.text_statistics import TextStatistics, text_statistics

MAX_TRAINING_ROWS = 20_000
THRESHOLD = 0.3


def fit_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_training_rows: int = MAX_TRAINING_ROWS,
    settings: RuleSettings = RuleSettings(),
) -> RuleEnsemble:
    """Fit rules on the documents whose ``doc_id`` has a 0 or 1 in ``label_col`` of ``labels``.

    At most ``max_training_rows`` labelled documents are sampled by a hash of their ids. This bounds
    both the broadcast labels and the statistics collected to the driver; no text is shuffled. Other
    label values are ignored, conflicting labels are averaged, and duplicate examples are dropped.
    If there are no valid labels, every text scores 0.5.
    """
    label = F.col(label_col).cast("double")
    sample_hash = F.xxhash64(F.lit(settings.seed), "doc_id")
    valid_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label).alias("label"))
    )
    matched_labels = valid_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(sample_hash, "doc_id").limit(
        max_training_rows
    )
    examples = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    features = examples.select(
        "doc_id", row_key(), "label", _statistics_column(documents)
    )
    # Reapply the limit because doc_id may not be unique.
    sample = features.orderBy(sample_hash, "row").limit(max_training_rows)
    columns = sample.select("label", "statistics.*").toArrow().columns
    training_data = np.unique(
        np.column_stack([to_numpy(column) for column in columns]), axis=0
    )
    return fit_rule_ensemble(
        training_data[:, 1:], TextStatistics._fields, training_data[:, 0], settings
    )


def score_quality(
    documents: DataFrame, rules: RuleEnsemble, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and a ``predicted`` label for each row.

    ``predicted`` is 1 if the score is at least ``threshold``. Null and empty texts are scored
    normally, with all statistics set to 0.
    """
    features = documents.select("doc_id", _statistics_column(documents))
    scored = features.select("doc_id", rules.probability("statistics").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    documents: DataFrame, rules: RuleEnsemble, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged and without a shuffle."""
    features = wrap_in_struct(documents, _statistics_column(documents))
    return features.filter(rules.probability("statistics") >= threshold).select(
        "document.*"
    )


def _statistics_column(documents: DataFrame) -> Column:
    configure_text_processing(documents.sparkSession)
    return text_statistics(text_or_empty()).alias("statistics")

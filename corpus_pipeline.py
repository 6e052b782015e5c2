"""Pipeline from raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``. Its result is checkpointed to Parquet and read back as
the next stage's ``docs``, so losing an executor recomputes at most part of one stage. All stages
but the last return input rows unchanged, with all columns. See ``flockmap.llm`` and its operators
for how edge cases are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flockmap.llm import queries
from flockmap.llm.block_naming import drop_exact_duplicates
from flockmap.llm.mixing import plan_mix
from flockmap.llm.quality import drop_low_quality
from flockmap.llm.sentence_pieces import encode_pieces
from flockmap.llm.simhash import drop_near_duplicates
from flockmap.queries.tables import read_table
from flockmap.session import checkpoint_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using rules trained on the labels in ``sf_dir``.

    If there are no labels, all documents are kept.
    """
    return drop_low_quality(docs, queries.train_quality_rules(spark, docs, sf_dir))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping one row with the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash similarity, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, emitting each zero to three times.

    Copies keep their id. Documents without words are dropped.
    """
    return plan_mix(docs, queries.SOURCE_WEIGHTS).documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's best SentencePiece segmentations; null or empty text has no token ids."""
    return encode_pieces(docs, queries.get_tokenizer_path(queries.PIECE_MODEL))


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("mix", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``; the caller writes the result."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for name, stage in upstream_stages:
        docs = checkpoint_parquet(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)

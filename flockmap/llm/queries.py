"""Predefined corpus jobs. Each takes ``(spark, data_dir)`` and processes a full input table.

The input tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding). Tokenizer files are loaded from the
directory set by the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flockmap.llm.block_naming import find_exact_duplicates
from flockmap.llm.context_trees import ContextTrees
from flockmap.llm.mixing import plan_mix
from flockmap.llm.quality import fit_quality_rules, score_quality
from flockmap.llm.repeated_passages import remove_repeated_passages
from flockmap.llm.rule_ensemble import RuleEnsemble
from flockmap.llm.sentence_pieces import encode_pieces
from flockmap.llm.simhash import find_near_duplicates
from flockmap.llm.token_planes import read_tokens, write_tokens
from flockmap.llm.vector_search import PartitionIndex, select_valid_vectors
from flockmap.llm.warc import read_warc, resolve_revisits, write_warc
from flockmap.llm.word_frequencies import WordFrequencies
from flockmap.queries.tables import read_table
from flockmap.session import scratch_folder

# Weights are assigned round-robin to the sources, sorted by code point.
SOURCE_WEIGHTS = (5, 2, 1)
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
PIECE_MODEL = "piece_bpe_32k.model"
N_FOLDS = 5
QUALITY_TEST_FOLD = 0
LANGUAGE_TEST_FOLD = 1
QUERY_STRIDE = 20
N_NEAREST = 20


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def in_fold(fold: int) -> Column:
    """Return a predicate that matches the rows in ``fold``.

    A row's fold is the CRC-32 of its ``doc_id`` string modulo ``N_FOLDS``. Null ids match no fold.
    """
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % N_FOLDS
    ).eqNullSafe(fold)


def train_quality_rules(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> RuleEnsemble:
    """Train the quality classifier on the ``labels`` table, excluding the test fold."""
    labels = read_table(spark, data_dir, "labels")
    return fit_quality_rules(documents, labels.filter(~in_fold(QUALITY_TEST_FOLD)))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized data mix."""
    return plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS).usage()


def token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids as byte planes, then read back each document's location and checksum."""
    documents = read_table(spark, data_dir, "documents")
    output_dir = scratch_folder(spark, "tokens")
    write_tokens(
        documents,
        output_dir,
        get_tokenizer_path(WORD_TOKENIZER),
        END_OF_DOCUMENT,
        by_word=True,
    )
    return (
        read_tokens(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to an exact-duplicate group and flag one row per group to keep."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a context-tree weighting model and a unigram
    baseline, both trained on the documents outside the test fold."""
    documents = read_table(spark, data_dir, "documents")
    train_documents = documents.filter(~in_fold(LANGUAGE_TEST_FOLD))
    unigram_model = WordFrequencies.fit(train_documents)
    base_scores = (
        unigram_model.score(documents)
        .withColumnRenamed("score", "base_score")
        .dropDuplicates(["row"])
    )
    scores = ContextTrees.fit(train_documents).score(documents)
    return scores.join(base_scores, "row").select(
        "doc_id",
        in_fold(LANGUAGE_TEST_FOLD).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(unigram_model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate passages of 50 or more words, and its text after removing
    those with an earlier occurrence."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's n-best segmentations and whether its text round-trips."""
    return encode_pieces(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(PIECE_MODEL)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    documents = read_table(spark, data_dir, "documents")
    scores = score_quality(documents, train_quality_rules(spark, documents, data_dir))
    held_out = in_fold(QUALITY_TEST_FOLD).alias("held_out")
    return scores.select("doc_id", held_out, "score", "predicted")


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read back each page's record."""
    output_dir = scratch_folder(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), output_dir)
    return resolve_revisits(read_warc(spark, output_dir)).drop("url")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 approximate nearest neighbors by inner product for each id divisible by 20."""
    vectors = select_valid_vectors(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    index = PartitionIndex.build(vectors)
    query_vectors = vectors.filter(F.col("id") % QUERY_STRIDE == 0)
    neighbors = index.search(query_vectors, N_NEAREST, index.probes_for(N_NEAREST))
    return neighbors.withColumnRenamed("id", "vec_id")

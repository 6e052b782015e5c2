"""Exact deduplication by deterministic block naming (based on Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks. Sorting assigns each distinct block a unique integer id, its
``name``. Adjacent ids are then paired and assigned new ids in the same way, level by level, until
each text is reduced to one id. Hashes are used only for partitioning, never for key equality, so a
collision cannot merge two texts. The texts are shuffled once; later levels shuffle only integers
and halve in size each time. Only built-in Spark functions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flockmap.llm.corpus import (
    mark_first_per_group,
    filter_kept_documents,
    row_key,
    text_or_empty,
)
from flockmap.session import checkpoint

BLOCK_CHARS = 2048
SORT_BUCKETS = 1 << 22
# Like a range partitioner, the sort detects hot keys from a sample: here one document in 32.
# Sampling only affects where rows are sorted. MAX_HOT_KEYS caps the broadcast size.
SAMPLE_STRIDE = 32
MAX_HOT_KEYS = 4096

# Matches any whitespace run except a single space, which is already normalized.
_IRREGULAR_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def assign_content_ids(
    documents: DataFrame, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Return ``row``, ``text_sha256`` and a content id (``level``, ``name``) for each document.

    Two documents share a content id if and only if their texts are equal after collapsing each
    whitespace run to one space. Content ids depend on the corpus, but not on its partitioning.
    """
    if block_chars < 1:
        raise ValueError("block_chars must be positive")
    blocks = nodes = checkpoint(
        _assign_key_ids(_split_into_blocks(documents, block_chars))
    )
    max_blocks = blocks.agg(F.max("width")).first()[0] or 1
    roots = [_select_roots(blocks.limit(0), 0)]
    for level in range(1, (max_blocks - 1).bit_length() + 1):
        nodes = checkpoint(
            _assign_key_ids(_pair_adjacent_nodes(nodes.filter("width > 1")))
        )
        roots.append(_select_roots(nodes, level))
    first_blocks = blocks.filter("place = 0").join(
        reduce(DataFrame.union, roots), "row", "left"
    )
    return first_blocks.selectExpr(
        "row",
        "text_sha256",
        "coalesce(level, 0) AS level",
        "coalesce(root, name) AS name",
    )


def find_exact_duplicates(
    documents: DataFrame, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per document.

    Each duplicate group keeps exactly one row with the smallest id, even if rows are identical.
    Null and empty texts form one group. Leading and trailing whitespace is collapsed to one space,
    not trimmed.
    """
    marked_df = _mark_duplicates(documents, block_chars)
    return marked_df.select(
        "row.doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    documents: DataFrame, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Return the input rows that :func:`find_exact_duplicates` marks as kept, unchanged."""
    return filter_kept_documents(documents, _mark_duplicates(documents, block_chars))


def _mark_duplicates(documents: DataFrame, block_chars: int) -> DataFrame:
    return mark_first_per_group(
        assign_content_ids(documents, block_chars), ["level", "name"]
    )


def _split_into_blocks(documents: DataFrame, block_chars: int) -> DataFrame:
    """Explode each document into one row per block.

    ``key`` is the block's text, ``place`` its index and ``width`` the document's block count.
    """
    normalized_text = F.regexp_replace(text_or_empty(), _IRREGULAR_SPACE, " ").alias(
        "text"
    )
    split_df = documents.select(row_key(), normalized_text).select(
        "row",
        F.sha2("text", 256).alias("text_sha256"),
        F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}"), 0).alias(
            "blocks"
        ),
    )
    return (
        split_df.withColumn("width", F.greatest(F.size("blocks"), F.lit(1)))
        .selectExpr(
            "row", "text_sha256", "width", "posexplode_outer(blocks) AS (at, block)"
        )
        .selectExpr(
            "row",
            "IF(at > 0, NULL, text_sha256) AS text_sha256",
            "width",
            "coalesce(at, 0) AS place",
            "coalesce(block, '') AS key",
        )
    )


def _pair_adjacent_nodes(nodes: DataFrame) -> DataFrame:
    """Build the parent level, keyed by pairs of child ids; an odd last node is paired with null."""

    def get_child_id(side: int) -> Column:
        return F.max(F.when(F.col("place") % 2 == side, F.col("name")))

    parent_columns = F.expr("int(place DIV 2) AS place"), F.expr(
        "int((width + 1) DIV 2) AS width"
    )
    child_ids = F.struct(get_child_id(0).alias("left"), get_child_id(1).alias("right"))
    return nodes.groupBy("row", *parent_columns).agg(child_ids.alias("key"))


def _select_roots(nodes: DataFrame, level: int) -> DataFrame:
    return nodes.filter("width = 1").selectExpr(
        "row", f"{level} AS level", "name AS root"
    )


def _assign_key_ids(nodes: DataFrame) -> DataFrame:
    """Replace each distinct ``key`` with a unique id (``name``) from its bucket and in-bucket rank.

    Hot keys are ranked up front and get negative ids. Their rows have the key set to null and are
    spread across buckets, so even a block that makes up a third of the corpus causes no skew.
    """
    is_regular_key = F.col("crowded_name").isNull()
    bucket_hash = F.when(is_regular_key, F.xxhash64("key")).otherwise(
        F.xxhash64("row", "place")
    )
    bucketed_df = nodes.join(
        F.broadcast(_assign_hot_key_ids(nodes)), "key", "left"
    ).withColumns(
        {
            "bucket": F.pmod(bucket_hash, F.lit(SORT_BUCKETS)),
            "key": F.when(is_regular_key, F.col("key")),
        }
    )
    rank = (
        F.dense_rank().over(Window.partitionBy("bucket").orderBy("key")).cast("bigint")
    )
    key_id = F.coalesce("crowded_name", rank * SORT_BUCKETS + F.col("bucket"))
    return bucketed_df.withColumn("name", key_id).drop("key", "bucket", "crowded_name")


def _assign_hot_key_ids(nodes: DataFrame) -> DataFrame:
    sample = nodes.filter(F.pmod(F.xxhash64("row"), F.lit(SAMPLE_STRIDE)) == 0)
    duplicate_keys = sample.groupBy("key").count().filter("count > 1")
    hot_keys = duplicate_keys.orderBy(F.desc("count"), "key").limit(MAX_HOT_KEYS)
    rank = F.row_number().over(Window.orderBy("key"))
    return hot_keys.select("key", (-rank).alias("crowded_name"))

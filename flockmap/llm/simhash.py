"""Near-duplicate detection using SimHash (Charikar, 2002) and covering LSH (Pagh, 2016).

A covering family is a set of bit masks such that, for any ``r`` bits that differ between two
fingerprints, at least one mask clears them all. Every pair within the Hamming radius therefore
shares a bucket in some hash table, so there are no false negatives. Members of a bucket can differ
only in the masked-out bits, so oversized buckets are recursively split using a covering family of
those bits. Fingerprints are deduplicated before the search, and each bucket emits a spanning forest
instead of all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flockmap.functions.arrays import indices_within_groups, slices_by_size
from flockmap.llm.corpus import (
    ROW_KEY_FIELD,
    mark_first_per_group,
    join_groups,
    filter_kept_documents,
    select_keyed_bytes,
    map_partitions,
    map_text_batches,
)
from flockmap.operators.blocks import Columns
from flockmap.operators.components import connected_components, find_node_roots
from flockmap.session import checkpoint
from flockmap.sources.models import create_small_dataframe

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
BUCKET_ROWS = 256
# The number of hash tables doubles with each additional bit of Hamming distance.
MAX_SUPPORTED_DISTANCE = 4
_MEMBERS_PER_STEP = 32_768


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text shorter than a shingle is treated as a single shingle,
    and a text with no words hashes to 0.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def covering_masks(max_distance: int, base_mask: int = 0) -> list[int]:
    """Return signed 64-bit masks that all include ``base_mask``, such that any ``max_distance``
    other bits are cleared by at least one mask.

    Each free bit gets a nonzero label of ``max_distance + 1`` bits, and a vector's mask includes
    the bits whose labels have an odd dot product with it. For any ``max_distance`` labels, some
    vector is orthogonal to all of them. Unit labels come first so that every mask adds a new bit.
    """
    vectors = sorted(range(1, 2 ** (max_distance + 1)), key=int.bit_count)
    free_bits = [
        bit for bit in (*(1 << i for i in range(63)), -(1 << 63)) if not base_mask & bit
    ]
    labeled_bits = [(bit, vectors[i % len(vectors)]) for i, bit in enumerate(free_bits)]
    return [
        base_mask
        + sum(bit for bit, label in labeled_bits if (label & vector).bit_count() % 2)
        for vector in vectors
    ]


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return ``(node, other)`` edges between distinct ``fingerprint`` values.

    The edges form the same connected components as all pairs within Hamming distance
    ``max_distance``. ``bucket_rows`` affects only the execution plan.
    """
    if not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE or bucket_rows < 2**max_distance:
        raise ValueError(
            f"max_distance must be 0 to {MAX_SUPPORTED_DISTANCE}, and bucket_rows 2 to that power or more"
        )
    bucket_cols = ["mask", "key"]
    entries = _assign_bucket_keys(
        fingerprints, F.lit(covering_masks(max_distance)).cast("array<bigint>")
    )
    bucket_dfs = []
    while True:
        sizes = entries.groupBy(*bucket_cols).agg(F.count("*").alias("group_rows"))
        candidates = checkpoint(
            join_groups(entries, sizes.filter("group_rows > 1"), bucket_cols)
        )
        small_buckets = candidates.filter(F.col("group_rows") <= bucket_rows).groupBy(
            *bucket_cols
        )
        bucket_dfs.append(
            small_buckets.agg(F.collect_list("fingerprint").alias("members")).select(
                "members"
            )
        )
        oversized = candidates.filter(F.col("group_rows") > bucket_rows)
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        if not masks:
            break
        entries = _refine_buckets(oversized, masks, max_distance).distinct()
    link_buckets = partial(_link_buckets, max_distance)
    return map_partitions(
        reduce(DataFrame.union, bucket_dfs), link_buckets, "node bigint, other bigint"
    )


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Assign each document to a near-duplicate group.

    Returns ``doc_id``, ``fingerprint`` (hex), ``component_id``, ``group_size`` and ``kept``.

    Each group is a connected component of similar fingerprints, identified by its smallest
    ``doc_id``. Exactly one row per group is kept, even if the input has duplicate rows. Texts with
    no words have fingerprint 0 and are matched like any other text.
    """
    return _mark_duplicates(documents, shingle_words, max_distance).selectExpr(
        "row.doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "keep_id AS component_id",
        "group_size",
        "kept",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the input rows that :func:`find_near_duplicates` flags as ``kept``, unchanged."""
    return filter_kept_documents(
        documents, _mark_duplicates(documents, shingle_words, max_distance)
    )


def _mark_duplicates(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def compute_fingerprints(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].to_pylist()
        return [batch["row"], [fingerprint(text, shingle_words) for text in texts]]

    rows = checkpoint(
        map_text_batches(
            select_keyed_bytes(documents),
            compute_fingerprints,
            f"{ROW_KEY_FIELD}, fingerprint bigint",
        )
    )
    fingerprints = checkpoint(
        rows.groupBy("fingerprint").agg(F.count("*").alias("group_rows"))
    )
    edges = link_fingerprints(fingerprints, max_distance).withColumn("graph", F.lit(0))
    components = connected_components(edges).selectExpr(
        "node AS fingerprint", "component"
    )
    members = join_groups(
        rows, fingerprints.join(components, "fingerprint"), ["fingerprint"], "left"
    )
    grouped = members.selectExpr(
        "row", "fingerprint", "coalesce(component, fingerprint) AS root"
    )
    return mark_first_per_group(grouped, ["root"])


def _refine_buckets(
    entries: DataFrame, masks: list[int], max_distance: int
) -> DataFrame:
    """Rebucket each fingerprint using a covering family of the bits its current mask clears."""
    rows = [(mask, covering_masks(max_distance, mask)) for mask in masks]
    families = create_small_dataframe(
        entries.sparkSession, rows, "mask bigint, family array<bigint>"
    )
    return _assign_bucket_keys(
        entries.join(F.broadcast(families), "mask"), F.col("family")
    )


def _assign_bucket_keys(fingerprints: DataFrame, masks: Column) -> DataFrame:
    entries = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    return entries.withColumn("key", F.expr("fingerprint & mask"))


def _link_buckets(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        for chunk in slices_by_size(sizes, _MEMBERS_PER_STEP):
            members = batch["members"][chunk].flatten().to_numpy()
            pos_in_bucket = indices_within_groups(sizes[chunk])
            member_idx, edges = np.arange(len(members)), []
            for offset in range(1, sizes[chunk].max()):
                member_idx = member_idx[pos_in_bucket[member_idx] >= offset]
                pairs = np.stack([members[member_idx], members[member_idx - offset]])
                hamming_distances = np.bitwise_count(
                    (pairs[0] ^ pairs[1]).view(np.uint64)
                )
                edges.append(pairs[:, hamming_distances <= max_distance])
            nodes, roots = find_node_roots(*np.concatenate(edges, axis=1))
            yield [nodes[nodes != roots], roots[nodes != roots]]

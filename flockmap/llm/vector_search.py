"""Approximate maximum inner product search (MIPS) over an index of learned partitions.

Each vector is assigned to its most probable partition. A query is routed to its top few partitions
and scored exactly against all their vectors. The number of probes is tuned on the data by measuring
recall against brute force. Each partition is joined with its queries in tiles bounded in both rows
and queries, so neither data skew nor query skew overloads a single task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flockmap.functions.arrays import (
    indices_within_groups,
    chunk_slices,
    to_list_array,
    to_numpy,
)
from flockmap.llm.learned_partitions import PartitionRouter, fit_router
from flockmap.operators.blocks import (
    Columns,
    map_batches,
    map_slot_pairs,
    count_rows_per_key,
)
from flockmap.session import checkpoint
from flockmap.sources.models import create_small_dataframe

SAMPLE_ROWS = 16_384
TILE_ROWS = 16_384
TARGET_RECALL = 0.95
TRIAL_QUERIES = 512

_SAMPLE_ROWS_PER_PARTITION = 32
_INITIAL_PROBES = 3
_SCORES_PER_STEP = 1 << 20
_CANDIDATE_SCHEMA = "query_id bigint, id bigint, part int, score double"


def select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return ``id`` and ``vector`` for the rows that are valid for search.

    A valid row has a non-null id and a nonzero vector with only finite components. Shorter vectors
    are zero-padded. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    rows = df.select(
        df[id_col].cast("bigint").alias("id"),
        df[vector_col].cast("array<double>").alias("vector"),
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_rows = rows.filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )
    vectors = checkpoint(valid_rows.groupBy("id").agg(F.min("vector").alias("vector")))
    n_dims = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    padded = F.expr(f"vector || array_repeat(0D, {n_dims} - size(vector))")
    return vectors.withColumn("vector", padded)


@dataclass(frozen=True)
class PartitionIndex:
    """Indexed vectors with their assigned ``part``, the router, and per-partition row counts."""

    rows: DataFrame
    router: PartitionRouter
    sizes: np.ndarray
    tile_rows: int = TILE_ROWS

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        n_partitions: int | None = None,
        sample_rows: int = SAMPLE_ROWS,
    ) -> PartitionIndex:
        """Build an index over the output of :func:`select_valid_vectors`.

        The router is fitted on at most ``sample_rows`` rows, sampled by id hash. The partition
        count defaults to ``sqrt(n) / 4``, capped at one per 32 sample rows; increase
        ``sample_rows`` for a finer-grained index.
        """
        sample_df = vectors.orderBy(F.xxhash64("id"), "id").limit(sample_rows)
        sample = to_numpy(sample_df.toArrow()["vector"])
        n_default = min(
            math.isqrt(vectors.count()) // 4, len(sample) // _SAMPLE_ROWS_PER_PARTITION
        )
        router = fit_router(sample, max(min(n_partitions or n_default, len(sample)), 1))

        def assign_partitions(batch: pa.RecordBatch) -> Columns:
            return [
                *batch.columns,
                router.odds(to_numpy(batch["vector"])).argmax(axis=1),
            ]

        schema = "id bigint, vector array<double>, part int"
        rows = checkpoint(
            map_batches(vectors.select("id", "vector"), assign_partitions, schema)
        )
        return cls(rows, router, count_rows_per_key(rows, "part", router.n_partitions))

    def recall_by_probes(self, k: int, n_queries: int = TRIAL_QUERIES) -> np.ndarray:
        """Return recall@k for 1, 2, 3, ... probes.

        Ground truth comes from an exhaustive search for ``n_queries`` sampled indexed vectors.
        """
        id_hash = F.xxhash64(F.lit("trial"), "id")
        sample = checkpoint(
            self.rows.select("id", "vector").orderBy(id_hash, "id").limit(n_queries)
        )
        routes = self._route(sample, k, self.router.n_partitions)
        exact = _select_top_k(self._scan(routes, F.col("parts"), k), k)
        depths = exact.join(routes, "query_id").select(
            F.array_position("parts", F.col("part")) - 1
        )
        hits = np.bincount(
            to_numpy(depths.toArrow()[0]), minlength=self.router.n_partitions
        )
        return np.cumsum(hits) / hits.sum() if hits.any() else np.ones(len(hits))

    def probes_for(self, k: int, recall: float = TARGET_RECALL) -> int:
        """Return the minimum number of probes whose measured recall is at least ``recall``."""
        return int(np.searchsorted(self.recall_by_probes(k), recall)) + 1

    def search(self, queries: DataFrame, k: int, n_probes: int) -> DataFrame:
        """Return each query's top ``k`` as ``query_id, rank, id, score``, excluding its own id.

        ``queries`` must be valid vectors with the index's dimension. A query probes additional
        partitions if its first ``n_probes`` hold too few rows, so it gets ``k`` results unless the
        index has fewer. Scores are double-precision inner products, with ties broken by lowest id.
        """
        if min(k, n_probes) < 1:
            raise ValueError("k and n_probes must be positive")
        routes = self._route(queries, k, n_probes)
        # Scan the top partitions first to get a score threshold ("bar") for pruning the rest.
        initial = checkpoint(
            _select_top_k(
                self._scan(routes, F.slice("parts", 1, _INITIAL_PROBES), k), k
            )
        )
        thresholds = initial.filter(F.col("rank") == k).selectExpr(
            "query_id", "score AS bar"
        )
        bounded_routes = routes.drop("bar").join(thresholds, "query_id", "left")
        rest = self._scan(
            bounded_routes, F.slice("parts", _INITIAL_PROBES + 1, len(self.sizes)), k
        )
        return _select_top_k(initial.drop("rank").union(rest), k).select(
            "query_id", "rank", "id", "score"
        )

    def _route(self, queries: DataFrame, k: int, n_probes: int) -> DataFrame:
        router, sizes = self.router, self.sizes

        def route_batch(batch: pa.RecordBatch) -> Columns:
            ranking = router.ranking(to_numpy(batch["vector"]))
            rows_before = np.cumsum(sizes[ranking], axis=1) - sizes[ranking]
            probe_mask = (np.arange(len(sizes)) < n_probes) | (rows_before <= k)
            partitions = to_list_array(ranking[probe_mask], probe_mask.sum(axis=1))
            return [*batch.columns, partitions, pa.nulls(len(partitions))]

        schema = "query_id bigint, vector array<double>, parts array<int>, bar double"
        return checkpoint(
            map_batches(queries.select("id", "vector"), route_batch, schema)
        )

    def _scan(self, routes: DataFrame, partitions: Column, k: int) -> DataFrame:
        """Return each query's top ``k`` candidates from every tile of the given partitions."""
        probes = routes.select(
            "query_id", "vector", "bar", F.explode(partitions).alias("part")
        )
        probe_counts = count_rows_per_key(probes, "part", len(self.sizes))
        row_splits, query_splits = -(
            -np.stack([self.sizes, probe_counts]) // self.tile_rows
        )
        tiles = row_splits * query_splits
        grid = np.stack(
            [np.arange(len(tiles)), np.cumsum(tiles) - tiles, row_splits, query_splits]
        )
        schema = "part int, first_tile int, row_lanes int, query_lanes int"
        layout = F.broadcast(
            create_small_dataframe(
                routes.sparkSession, grid.T[tiles > 0].tolist(), schema
            )
        )

        def assign_tiles(df: DataFrame, row_salt: str, query_salt: str) -> DataFrame:
            salt_exprs = (f"{row_salt} AS row_lane", f"{query_salt} AS query_lane")
            slot_expr = "int(first_tile + row_lane * query_lanes + query_lane) AS slot"
            salted_df = df.join(layout, "part").selectExpr("*", *salt_exprs)
            return salted_df.selectExpr(slot_expr, *df.columns)

        salt = "pmod(xxhash64({}), {})"
        fanout = "explode(sequence(0, {} - 1))"
        return map_slot_pairs(
            assign_tiles(
                self.rows, salt.format("id", "row_lanes"), fanout.format("query_lanes")
            ),
            assign_tiles(
                probes,
                fanout.format("row_lanes"),
                salt.format("query_id", "query_lanes"),
            ),
            int(tiles.sum()),
            partial(_rerank, k),
            _CANDIDATE_SCHEMA,
        )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= k)


def _rerank(k: int, _: int, rows: pa.Table, probes: pa.Table) -> Columns:
    """Select candidates with a matrix product, then rescore them component by component. The
    product's rounding error depends on the tile; rescoring makes equal vectors tie exactly.
    """
    ids = to_numpy(rows["id"])
    vectors = np.ascontiguousarray(to_numpy(rows["vector"]).T)
    query_ids, queries, cutoffs = (
        to_numpy(probes[name]) for name in ("query_id", "vector", "bar")
    )
    magnitudes = np.abs(queries) @ np.abs(vectors).max(axis=1)
    tolerance = 4 * len(vectors) * np.finfo(float).eps * magnitudes
    kth, results = max(len(ids) - k - 1, 0), []
    for span in chunk_slices(len(queries), _SCORES_PER_STEP // len(ids)):
        approx_scores = queries[span] @ vectors
        cutoff = (
            np.fmax(np.partition(approx_scores, kth)[:, kth], cutoffs[span])
            - tolerance[span]
        )
        query, row = np.nonzero(
            ~(approx_scores < cutoff[:, None]) & (query_ids[span, None] != ids)
        )
        score = sum(
            q_dim[query] * v_dim[row] for q_dim, v_dim in zip(queries[span].T, vectors)
        )
        top_k = np.lexsort((ids[row], -score, query))[
            indices_within_groups(np.bincount(query)) < k
        ]
        results.append((query_ids[span][query[top_k]], row[top_k], score[top_k]))
    query_ids, row, score = map(np.concatenate, zip(*results))
    return [query_ids, ids[row], rows["part"].take(row), score]

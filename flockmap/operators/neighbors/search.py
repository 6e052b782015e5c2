"""A nearest-neighbor join that routes each query only to blocks that may contain its neighbors.

Each query first searches its own block of the index, which bounds the distance to its k-th
neighbor. It is then sent only to the other blocks whose bounding box lies within that bound, and
the partial results are merged. Candidates are not capped, so the result is exact; the lower the
intrinsic dimensionality of the data, the fewer blocks a query searches. A block is searched in its
existing partition, and replicated to more tasks only if it receives too many queries; a loaded
index shuffles only the blocks that receive any. Large query sets are processed in rounds by cell
range, and only each round's final results are kept on disk.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockmap.functions.arrays import (
    run_starts,
    chunk_slices,
    slices_by_size,
    to_list_array,
    to_numpy,
)
from flockmap.functions.distances import Metric
from flockmap.operators.blocks import (
    Columns,
    SaltedPartitioner,
    map_slot_pairs,
    count_rows_per_key,
    get_slots_per_task,
)
from flockmap.operators.neighbors.cells import BoundingBoxes
from flockmap.operators.neighbors.index import NeighborIndex, SearchSizes
from flockmap.operators.neighbors.scan import BlockScan, MissingPositions
from flockmap.session import checkpoint, checkpoint_scope, checkpoint_parquet

# Gives about 98% recall on 10-dimensional measurements.
APPROXIMATE_SLACK = 2.0
QUERIES_PER_TURN = 1_500_000
# Number of queries a task unpacks and processes at a time. Term lookup tables and donor searches
# have more overhead for each sub-block that a batch scans, so they use larger batches.
QUERIES_PER_BATCH = 4096
_QUERIES_PER_LARGE_BATCH = 16_384

_VISITS_PER_CHUNK = 1 << 19
_FIELDS = {"distance": "double", "id": "bigint", "cell": "int"}


def nearest_neighbors(
    corpus: DataFrame,
    k: int,
    metric: Metric = Metric(),
    queries: DataFrame | None = None,
    slack: float = 1.0,
    carry: Sequence[str] = (),
    sizes: SearchSizes = SearchSizes(),
) -> DataFrame:
    """Find each query's ``k`` nearest corpus vectors, or self-join the corpus if none are given.

    Both inputs are vector tables. The result has one row per query: ``id``, ``vector``, ``cell``
    (shared by nearby vectors) and ``neighbors``, an array of ``distance``, ``id``, ``cell`` and the
    corpus columns in ``carry``, sorted by distance and then id. A self-join excludes self-matches.

    A ``slack`` above 1 prunes regions that could only improve a distance by less than that factor.
    """
    if k < 1 or slack < 1:
        raise ValueError("A neighbor search needs k and slack of at least 1")
    index = NeighborIndex.build(corpus, k + (queries is None), metric, carry, sizes)
    if queries is not None:
        return search_index(index, queries, slack, carry)
    excluding_self = F.expr(
        f"slice(filter(neighbors, neighbor -> neighbor.id != id), 1, {k})"
    )
    return search_index(index, corpus, slack, carry).withColumn(
        "neighbors", excluding_self
    )


def search_index(
    index: NeighborIndex,
    queries: DataFrame,
    slack: float = 1.0,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Search an index without modifying it. The output matches :func:`nearest_neighbors`."""
    carry_types = {name: dict(index.rows.dtypes)[name] for name in carry}
    task = _SearchTask(index.k, index.metric, slack, _FIELDS | carry_types)
    top_k = F.slice("neighbors", 1, index.k)
    return _find_neighbors(
        index, queries, task, carry, lambda df: df.withColumn("neighbors", top_k)
    )


def search_donors(
    index: NeighborIndex,
    queries: DataFrame,
    positions: Sequence[int],
    slack: float = 1.0,
) -> DataFrame:
    """For each value missing at ``positions``, find the nearest indexed vectors that have one.

    The result has one row per missing value: ``id``, ``position`` and ``neighbors``, each with its
    ``value``. A query is shuffled and compared once for all of its missing values.
    """
    fields = _FIELDS | {"position": "int", "value": "double"}
    task = _SearchTask(
        index.k, index.metric, slack, fields, np.array(positions, np.int32)
    )
    positions_sql = f"CAST(array({', '.join(map(str, positions))}) AS array<int>)"
    missing_sql = f"filter({positions_sql}, at -> isnan(vector[at]))"
    top_k_sql = f"slice(filter(neighbors, it -> it.position = position), 1, {index.k})"
    # A SQL lambda here would make Spark rebuild the whole vector for every position.
    nan_checks = ", ".join(
        ["false", *(f"isnan(vector[{position}])" for position in positions)]
    )

    def explode_missing_positions(df: DataFrame) -> DataFrame:
        exploded = df.selectExpr(
            "id", f"explode({missing_sql}) AS position", "neighbors"
        )
        return exploded.withColumn("neighbors", F.expr(top_k_sql))

    incomplete_queries = queries.filter(f"array_contains(array({nan_checks}), true)")
    return _find_neighbors(
        index, incomplete_queries, task, (), explode_missing_positions
    )


def ranked_neighbors(neighbors: DataFrame) -> DataFrame:
    """Explode neighbors into ``id``, 1-based ``neighbor_rank``, ``neighbor_id``, ``distance``."""
    return neighbors.selectExpr(
        "id", "posexplode(neighbors) AS (place, neighbor)"
    ).selectExpr(
        "id",
        "place + 1 AS neighbor_rank",
        "neighbor.id AS neighbor_id",
        "neighbor.distance",
    )


@dataclass(frozen=True)
class _SearchTask:
    """Executor-side search of one block for the queries routed to it.

    Each query has one distance limit or, with ``positions``, one per value missing at those.
    """

    k: int
    metric: Metric
    slack: float
    fields: dict[str, str]
    positions: np.ndarray | None = None

    @property
    def list_type(self) -> str:
        fields = ", ".join(
            f"{name}: {data_type}" for name, data_type in self.fields.items()
        )
        return f"array<struct<{fields}>>"

    @property
    def schema(self) -> str:
        return f"id bigint, cell int, neighbors {self.list_type}"

    def visit(self, _: int, queries: pa.Table, block: pa.Table) -> Columns:
        """Return neighbor lists for the queries that have a match within their distance limits."""
        return self._in_batches(self._visit, queries, block)

    def start(
        self, boxes: BoundingBoxes, _: int, queries: pa.Table, block: pa.Table
    ) -> Columns:
        """Return each query's initial neighbors, distance limits and the cells within them."""
        return self._in_batches(partial(self._start, boxes), queries, block)

    def _in_batches(
        self, search_batch: Callable[..., Columns], queries: pa.Table, block: pa.Table
    ) -> Columns:
        block = block.sort_by("id").combine_chunks()
        points = self.metric.prepare(to_numpy(block["vector"].chunk(0)))
        block = block.select(
            [name for name in self.fields if name in block.column_names]
        )
        scan = BlockScan(points, self.k, self.metric, self.slack)
        results = []
        use_large_batch = self.metric.has_terms or self.positions is not None
        for batch in chunk_slices(
            len(queries),
            _QUERIES_PER_LARGE_BATCH if use_large_batch else QUERIES_PER_BATCH,
        ):
            columns = search_batch(queries[batch], block, scan)
            results.append(
                pa.table({str(i): column for i, column in enumerate(columns)})
            )
        return pa.concat_tables(results).columns

    def _visit(self, queries: pa.Table, block: pa.Table, scan: BlockScan) -> Columns:
        neighbors, _ = self._scan(
            queries, block, scan, to_numpy(pc.list_flatten(queries["limits"]))
        )
        has_neighbors = to_numpy(neighbors.value_lengths()) > 0
        return [
            column.filter(has_neighbors)
            for column in (queries["id"], queries["cell"], neighbors)
        ]

    def _start(
        self, boxes: BoundingBoxes, queries: pa.Table, block: pa.Table, scan: BlockScan
    ) -> Columns:
        neighbors, limits = self._scan(queries, block, scan, np.inf)
        points = self.metric.prepare(to_numpy(queries["vector"]))
        max_limits = np.maximum.reduceat(
            to_numpy(limits.values), to_numpy(limits.offsets)[:-1]
        )
        candidate_cells = []
        for chunk in chunk_slices(
            queries.num_rows, _VISITS_PER_CHUNK // boxes.cells.n_cells
        ):
            radii = max_limits[chunk] / self.slack
            query_idx, cell_idx, _ = boxes.in_reach(
                points[:, chunk], radii, self.metric
            )
            cell_idx = cell_idx[np.argsort(query_idx, kind="stable")].astype(np.int32)
            candidate_cells.append(
                to_list_array(cell_idx, np.bincount(query_idx, minlength=len(radii)))
            )
        ids, cells, vectors, home_blocks = queries.select(
            ["id", "cell", "vector", "block"]
        ).columns
        return [
            ids,
            cells,
            neighbors,
            vectors,
            home_blocks,
            limits,
            pa.chunked_array(candidate_cells),
        ]

    def _scan(
        self,
        queries: pa.Table,
        block: pa.Table,
        scan: BlockScan,
        limits: np.ndarray | float,
    ) -> tuple[pa.ListArray, pa.ListArray]:
        """Return each query's neighbors within ``limits``, and its updated limits."""
        query_points = self.metric.prepare(to_numpy(queries["vector"]))
        if self.positions is None:
            query_idx = np.arange(queries.num_rows)
            limits = np.full(queries.num_rows, limits)
            hits, computed_fields = scan.nearest(query_points, limits), {}
        else:
            query_idx, position_idx = np.nonzero(
                np.isnan(query_points[self.positions].T)
            )
            missing = MissingPositions(query_idx, self.positions[position_idx])
            limits = np.full(len(query_idx), limits)
            hits = scan.donors(query_points, limits, missing)
            position = missing.position[hits.query]
            computed_fields = {
                "position": position,
                "value": scan.points[position, hits.row],
            }
        computed_fields["distance"] = hits.distance
        fields = [
            (
                computed_fields[name]
                if name in computed_fields
                else block[name].chunk(0).take(hits.row)
            )
            for name in self.fields
        ]
        counts = np.bincount(hits.query, minlength=len(limits))
        has_k_hits = counts == self.k
        limits[has_k_hits] = hits.distance[np.cumsum(counts)[has_k_hits] - 1]
        neighbors = pa.StructArray.from_arrays(fields, list(self.fields))
        neighbor_counts = np.add.reduceat(counts, run_starts(query_idx))
        return to_list_array(neighbors, neighbor_counts), to_list_array(
            limits, np.bincount(query_idx)
        )


def _find_neighbors(
    index: NeighborIndex,
    queries: DataFrame,
    task: _SearchTask,
    carry: Sequence[str],
    select_top_k: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge the results from all blocks and apply ``select_top_k`` to each query's ``id``,
    ``cell``, ``vector`` and ``neighbors``, which are sorted by distance."""
    if index.boxes is None:
        empty_neighbors = f"CAST(array() AS {task.list_type}) AS neighbors"
        return select_top_k(
            queries.selectExpr("id", "0 AS cell", "vector", empty_neighbors)
        )

    def search_and_merge(
        assigned_queries: DataFrame, materialize: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        vector = F.first("vector", ignorenulls=True).alias("vector")
        neighbors = F.expr("sort_array(flatten(collect_list(neighbors))) AS neighbors")
        partial_results = _search_blocks(
            index, assigned_queries, task, carry, materialize
        )
        return select_top_k(
            partial_results.groupBy("id", "cell").agg(vector, neighbors)
        )

    with checkpoint_scope() as keep_only:
        assigned_queries = index.place(queries.select("id", "vector"))
        results = []
        n_cells = index.boxes.cells.n_cells
        cell_ranges = slices_by_size(
            count_rows_per_key(assigned_queries, "cell", n_cells), QUERIES_PER_TURN
        )
        if len(cell_ranges) == 1:
            return search_and_merge(assigned_queries, checkpoint)
        # Arrays of structs are far smaller in a columnar format than in a row-based checkpoint.
        materialize_parquet = partial(checkpoint_parquet, label="neighbors")
        for cells in cell_ranges:
            round_queries = assigned_queries.filter(
                F.col("cell").between(cells.start, cells.stop - 1)
            )
            with checkpoint_scope() as keep_from_round:
                results.append(
                    materialize_parquet(
                        search_and_merge(round_queries, materialize_parquet)
                    )
                )
                keep_from_round(results[-1])
        keep_only(*results)
    return reduce(DataFrame.union, results)


def _search_blocks(
    index: NeighborIndex,
    assigned_queries: DataFrame,
    task: _SearchTask,
    carry: Sequence[str],
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return partial neighbor lists from each query's home block and other candidate blocks."""

    def get_block_rows(block_mask: np.ndarray) -> DataFrame:
        return index.rows_of(block_mask).select("block", "vector", "id", "cell", *carry)

    def dispatch_queries(
        queries: DataFrame, search_fn: Callable[..., Columns], schema: str
    ) -> DataFrame:
        query_counts = count_rows_per_key(queries, "block", index.blocks.n_slots)
        partitioner = SaltedPartitioner.balanced(query_counts, index.sizes.query_rows)
        corpus = get_block_rows(query_counts > 0)
        prepartitioned = None
        if index.is_dealt:
            prepartitioned = (
                corpus.withColumnRenamed("block", "slot"),
                index.blocks.n_slots,
            )
            corpus = get_block_rows(partitioner.counts > 1)
        queries = queries.withColumn(
            "slot", partitioner.one_slot("block", "id", "lane")
        )
        corpus = corpus.withColumn("slot", partitioner.every_slot("block"))
        return map_slot_pairs(
            queries.withColumn("slot", partitioner.firsts_ahead("block")),
            corpus.withColumn("slot", partitioner.firsts_ahead("block")),
            partitioner.n_slots,
            search_fn,
            schema,
            slots_per_task=get_slots_per_task(index.sizes.cell_rows),
            resident=prepartitioned,
        )

    state_schema = (
        "vector array<double>, home int, limits array<double>, onward array<int>"
    )
    first_pass = materialize(
        dispatch_queries(
            assigned_queries,
            partial(task.start, index.boxes),
            f"{task.schema}, {state_schema}",
        )
    )
    routing_columns = {"limit": F.array_max("limits"), "reached": F.explode("onward")}
    candidate_cells = (
        first_pass.drop("neighbors").withColumns(routing_columns).drop("onward")
    )
    candidate_blocks = index.blocks_in_reach(candidate_cells, task.slack).filter(
        "block != home"
    )
    other_neighbors = dispatch_queries(
        candidate_blocks.drop("home", "reached", "limit"), task.visit, task.schema
    )
    home_neighbors = first_pass.select("id", "cell", "neighbors", "vector")
    return home_neighbors.unionByName(other_neighbors, allowMissingColumns=True)

"""A nearest-neighbor index that can be built once, saved and queried repeatedly.

A top-level tree, sent to every task, partitions space into cells. A cell too large for one task is
split further into blocks by its own subtree, which stays on the executors. This keeps blocks
spatially compact regardless of table size. Among duplicate vectors, only the ``k`` smallest ids can
be returned, so the rest are dropped. A single shuffle both co-locates duplicates and partitions the
rows by block, and every search reuses that partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flockmap.functions.arrays import to_numpy
from flockmap.functions.distances import Metric
from flockmap.operators.blocks import (
    Columns,
    SaltedPartitioner,
    as_columns,
    block_count,
    deal_slots,
    lookup_sql,
    map_batches,
    map_blocks,
    map_slot_pairs,
    map_slots,
    count_rows_per_key,
    get_slots_per_task,
)
from flockmap.operators.neighbors.cells import BoundingBoxes, PartitionTree
from flockmap.session import checkpoint, checkpoint_scope
from flockmap.sources.models import (
    get_artifacts_dir,
    load_model,
    save_model,
    create_small_dataframe,
)

# The top-level tree is fitted on a sample and sent to every task. These cap both at tens of MB.
MAX_CELLS = 32_768
MAX_SAMPLE_VALUES = 1 << 24
SAMPLE_ROWS_PER_CELL = 48
SUFFICIENT_SAMPLE_ROWS = 2048

_MODEL_KIND = "neighbor index"
_ROOT_CELL = -1
_DIGEST_COLUMNS = ["_digest1", "_digest2"]
_TREE_SCHEMA = "cell int, axis array<int>, threshold array<double>, target array<int>"
_BOXES_SCHEMA = f"{_TREE_SCHEMA}, low array<double>, high array<double>"


@dataclass(frozen=True)
class SearchSizes:
    """Target rows per cell, and approximate limits on indexed rows and queries per task."""

    cell_rows: int = 32_768
    block_rows: int = 262_144
    query_rows: int = 65_536


@dataclass(frozen=True)
class NeighborIndex:
    """A spatial index whose ``rows`` include ``cell`` and ``block`` columns. ``subtrees`` has one
    row per cell that is split into multiple ``blocks``. ``boxes`` is ``None`` for an empty index.
    ``is_dealt`` means the rows are partitioned by block, as after building but not loading.
    """

    rows: DataFrame
    k: int
    metric: Metric
    sizes: SearchSizes
    boxes: BoundingBoxes | None = None
    typical: np.ndarray | None = None
    blocks: SaltedPartitioner | None = None
    subtrees: DataFrame | None = None
    is_dealt: bool = False

    @classmethod
    def build(
        cls,
        corpus: DataFrame,
        k: int,
        metric: Metric = Metric(),
        carry: Sequence[str] = (),
        sizes: SearchSizes = SearchSizes(),
    ) -> NeighborIndex:
        """Index a vector table for up to ``k`` neighbors, passing through the ``carry`` columns."""
        with checkpoint_scope() as keep_only:
            corpus = checkpoint(corpus.select("id", "vector", *carry))
            sample, n_cells = _sample_distinct_vectors(corpus, metric, sizes.cell_rows)
            keep_only(corpus)
            if not n_cells:
                return cls(
                    corpus.selectExpr("*", "0 AS cell", "0 AS block"), k, metric, sizes
                )

            cells = PartitionTree.fit(sample, n_cells)
            locate = partial(_assign_cells, metric, None, cells)
            cell_stats = _extents(
                corpus.select("vector"), "cell", locate, metric
            ).toArrow()
            cell, axis, n_rows, *bounds = map(to_numpy, cell_stats.columns)
            extents = np.zeros((3, len(sample), cells.n_cells))
            extents[:, axis, cell] = n_rows, *bounds
            rows, cell_sizes = _with_cells(corpus, locate), extents[0, 0]
            if (is_oversized := cell_sizes > sizes.block_rows).any():
                keep_only(
                    rows := _limit_duplicates_in_cells(is_oversized, rows, k, metric)
                )
                cell_sizes = count_rows_per_key(rows, "cell", cells.n_cells)

            medians = np.ma.median(np.ma.masked_invalid(sample), axis=1).filled(0.0)
            unsplit_blocks = SaltedPartitioner(np.ones(cells.n_cells), 1)
            index = cls(
                rows,
                k,
                metric,
                sizes,
                BoundingBoxes(cells, *extents[1:]),
                medians,
                unsplit_blocks,
            )
            index = index._with_blocks(cell_sizes)._dealt()
            keep_only(index.rows, index.subtrees)
        return index

    def cut_midway(self) -> NeighborIndex:
        """Return the index with midpoint splits, which route a new vector to the nearer child.

        An exact search returns the same neighbors but starts from a tighter distance limit.
        """

        def center_splits(subtree: pa.RecordBatch) -> Columns:
            nodes = as_columns(
                [tuple(vars(_deserialize_boxes(subtree).cut_midway().cells).values())]
            )
            return [subtree["cell"], *nodes, subtree["low"], subtree["high"]]

        if self.boxes is None:
            return self
        index = replace(self, boxes=self.boxes.cut_midway())
        if self.subtrees is None:
            return index
        return replace(
            index, subtrees=map_blocks(self.subtrees, center_splits, _BOXES_SCHEMA)
        )

    def place(self, queries: DataFrame) -> DataFrame:
        """Add the ``cell`` and ``block`` in which each query starts its search."""
        locate = partial(_assign_cells, self.metric, self.typical)
        assigned_df = checkpoint(
            _with_cells(queries, partial(locate, self.boxes.cells))
        )
        return self._descend(assigned_df, "cell", partial(_route_to_home_block, locate))

    def blocks_in_reach(self, visits: DataFrame, slack: float) -> DataFrame:
        """Return a row per ``block`` of the ``reached`` cell that may be within ``limit``."""
        return self._descend(
            visits, "reached", partial(_route_to_nearby_blocks, self.metric, slack)
        )

    def rows_of(self, block_mask: np.ndarray) -> DataFrame:
        """Return the rows of the blocks in ``block_mask``. A saved index reads only their cells."""
        if block_mask.all():
            return self.rows
        cells = np.flatnonzero(np.logical_or.reduceat(block_mask, self.blocks.firsts))
        pruned_df = self.rows.filter(
            f"cell IN ({', '.join(map(str, cells)) or 'NULL'})"
        )
        return pruned_df.filter(f"{lookup_sql(block_mask.astype(int), 'block')} = 1")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the rows sorted by block, so file statistics allow data skipping by cell."""
        settings = {
            "k": self.k,
            "metric": asdict(self.metric),
            "sizes": asdict(self.sizes),
        }
        partitioned_df = (
            self.rows if self.is_dealt else self.rows.repartitionByRange("block")
        )
        sorted_df = partitioned_df.sortWithinPartitions("block")
        if self.boxes is None:
            return save_model(path, _MODEL_KIND, sorted_df, settings)
        settings |= {
            "typical": self.typical.tolist(),
            "blocks": self.blocks.counts.tolist(),
        }
        extents = (bound.ravel() for bound in self.boxes.extents)
        nodes = vars(self.boxes.cells).values()
        root_df = create_small_dataframe(
            spark, [(_ROOT_CELL, *nodes, *extents)], _BOXES_SCHEMA
        )
        trees_df = root_df if self.subtrees is None else root_df.union(self.subtrees)
        return save_model(
            path, _MODEL_KIND, sorted_df, settings, annex=trees_df.write.parquet
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NeighborIndex:
        rows, settings = load_model(spark, path, _MODEL_KIND)
        index = cls(
            rows,
            settings["k"],
            Metric(**settings["metric"]),
            SearchSizes(**settings["sizes"]),
        )
        if "blocks" not in settings:
            return index
        trees_df = spark.read.schema(_BOXES_SCHEMA).parquet(
            get_artifacts_dir(path, settings)
        )
        return replace(
            index,
            boxes=_deserialize_boxes(
                trees_df.filter(F.col("cell") == _ROOT_CELL).toArrow()
            ),
            typical=np.array(settings["typical"]),
            blocks=SaltedPartitioner(np.array(settings["blocks"]), 1),
            subtrees=trees_df.filter(F.col("cell") != _ROOT_CELL),
        )

    def _with_blocks(self, cell_sizes: np.ndarray) -> NeighborIndex:
        """Split oversized cells into blocks, using subtrees fitted to samples on the executors."""
        metric, n_cells = self.metric, len(cell_sizes)
        target_blocks = np.ceil(
            cell_sizes / min(self.sizes.cell_rows, self.sizes.block_rows)
        )
        target_blocks = target_blocks.astype(np.int64) * (
            cell_sizes > self.sizes.block_rows
        )
        if not target_blocks.any():
            return replace(self, rows=self.rows.withColumn("block", F.col("cell")))

        def fit_subtree(cell: int, sample: pa.Table) -> Columns:
            points = metric.prepare(to_numpy(sample.sort_by("id")["vector"]))
            tree = PartitionTree.fit(points, target_blocks[cell])
            return as_columns([(cell, *vars(tree).values(), tree.n_cells)])

        stride = math.ceil(
            min(self.sizes.cell_rows, self.sizes.block_rows) / SAMPLE_ROWS_PER_CELL
        )
        sample_filter = f"{lookup_sql(target_blocks, 'cell')} > 0 AND pmod(xxhash64('block', id), {stride}) = 0"
        sample_df = self.rows.filter(sample_filter).selectExpr(
            "cell AS slot", "id", "vector"
        )
        trees_df = checkpoint(
            map_slots(sample_df, n_cells, fit_subtree, f"{_TREE_SCHEMA}, n_blocks int")
        )
        cell, n_blocks = map(
            to_numpy, trees_df.select("cell", "n_blocks").toArrow().columns
        )
        index = replace(
            self,
            blocks=SaltedPartitioner(np.bincount(cell, n_blocks, n_cells), 1),
            subtrees=trees_df,
        )
        rows = index._descend(
            self.rows,
            "cell",
            partial(_route_to_home_block, partial(_assign_cells, metric, None)),
        )

        parent_cell_sql = lookup_sql(
            np.repeat(np.arange(n_cells), index.blocks.counts), "block"
        )
        extents_agg = F.expr(
            "sort_array(collect_list(struct(axis, block, low, high))) AS extents"
        )
        extents_df = _extents(
            rows.select("block", "vector"), "block", _get_block_ids, metric
        )
        boxes_df = extents_df.groupBy(F.expr(f"{parent_cell_sql} AS cell")).agg(
            extents_agg
        )
        boxes_df = boxes_df.select("cell", "extents.low", "extents.high")
        subtrees = checkpoint(trees_df.drop("n_blocks").join(boxes_df, "cell"))
        return replace(index, rows=rows, subtrees=subtrees)

    def _dealt(self) -> NeighborIndex:
        """Co-partition the rows with future queries and limit duplicates within each partition."""
        keyed_df = self.rows.withColumnRenamed("block", "slot")
        partitioned_df = deal_slots(
            keyed_df, self.blocks.n_slots, get_slots_per_task(self.sizes.cell_rows)
        )
        deduped_df = _limit_duplicates(
            partitioned_df, self.k, self.metric, "slot"
        ).drop(*_DIGEST_COLUMNS)
        rows = checkpoint(
            deduped_df.withColumnRenamed("slot", "block"), keep_partitioning=True
        )
        return replace(self, rows=rows, is_dealt=True)

    def _descend(
        self, df: DataFrame, cell_col: str, route: Callable[..., tuple]
    ) -> DataFrame:
        """Add a ``block`` column. In split cells, ``route(subtree, rows)`` maps rows to leaves."""
        offsets = self.blocks.firsts
        is_split = f"{lookup_sql(self.blocks.counts, cell_col)} > 1"
        unsplit_df = df.filter(f"NOT {is_split}").withColumn(
            "block", F.expr(lookup_sql(offsets, cell_col))
        )
        if self.blocks.n_slots == len(offsets):
            return unsplit_df

        def assign_blocks(_: int, rows: pa.Table, subtree: pa.Table) -> Columns:
            row_idx, leaves = route(subtree, rows)
            routed_rows = rows.drop_columns("slot").take(row_idx)
            return [*routed_rows.columns, offsets[subtree["cell"][0].as_py()] + leaves]

        split_df = df.filter(is_split)
        partitioner = SaltedPartitioner(
            count_rows_per_key(split_df, cell_col, len(offsets)), self.sizes.query_rows
        )
        routed_df = map_slot_pairs(
            split_df.withColumn(
                "slot", partitioner.one_slot(cell_col, "id", "descend")
            ),
            self.subtrees.withColumn("slot", partitioner.every_slot("cell")),
            partitioner.n_slots,
            assign_blocks,
            _extend_schema(df, "block int"),
        )
        return checkpoint(unsplit_df.union(routed_df))


def _limit_duplicates(
    corpus: DataFrame, k: int, metric: Metric, *partition_cols: str
) -> DataFrame:
    """Keep the ``k`` smallest ids among vectors equivalent under the metric, adding hash columns.

    No shuffle is needed if the rows are already partitioned by ``partition_cols``.
    """
    dedup_key = F.expr(metric.essence_sql("vector"))
    # Two hashes distinguish vectors as reliably as the full arrays do, and sort much faster.
    digests = dict(
        zip(_DIGEST_COLUMNS, (F.xxhash64(dedup_key), F.xxhash64(F.lit(1), dedup_key)))
    )
    window = Window.partitionBy(*_DIGEST_COLUMNS, *partition_cols).orderBy("id")
    ranked_df = corpus.withColumns(digests).withColumn(
        "copy_no", F.row_number().over(window)
    )
    return ranked_df.filter(F.col("copy_no") <= k).drop("copy_no")


def _limit_duplicates_in_cells(
    cells: np.ndarray, rows: DataFrame, k: int, metric: Metric
) -> DataFrame:
    """Limit duplicates in the flagged ``cells`` with a separate shuffle to avoid task skew."""
    is_flagged = F.expr(f"{lookup_sql(cells.astype(int), 'cell')} = 1")
    deduped_df = _limit_duplicates(rows.filter(is_flagged), k, metric).drop(
        *_DIGEST_COLUMNS
    )
    return checkpoint(deduped_df.union(rows.filter(~is_flagged)))


def _sample_distinct_vectors(
    corpus: DataFrame, metric: Metric, rows_per_cell: int
) -> tuple[np.ndarray | None, int]:
    """Return a bounded sample of distinct vectors and the cell count, or ``(None, 0)`` if empty.

    Distinct vectors are counted by hash, so only the vectors of the sampled ids are shuffled.
    """
    vectors_df = corpus.selectExpr("id", "vector", "size(vector) AS length")
    distinct_df = checkpoint(_limit_duplicates(vectors_df, 1, metric).drop("vector"))
    n_rows, n_dims = distinct_df.selectExpr("count(*)", "max(length)").first()
    if not n_rows:
        return None, 0
    cell_budget = max(1, MAX_SAMPLE_VALUES // (SAMPLE_ROWS_PER_CELL * n_dims))
    n_cells = min(block_count(n_rows, rows_per_cell), MAX_CELLS, cell_budget)
    sample_size = max(
        min(SUFFICIENT_SAMPLE_ROWS, n_rows // 4), n_cells * SAMPLE_ROWS_PER_CELL
    )
    sample_filter = f"pmod(xxhash64(id), {n_rows}) < {sample_size}"
    candidates_df = _limit_duplicates(vectors_df.filter(sample_filter), 1, metric)
    sample_df = candidates_df.join(
        distinct_df.filter(sample_filter), _DIGEST_COLUMNS, "left_semi"
    ).select("id", "vector")
    return (
        metric.prepare(to_numpy(sample_df.toArrow().sort_by("id")["vector"])),
        n_cells,
    )


def _assign_cells(
    metric: Metric, typical: np.ndarray | None, cells: PartitionTree, rows: pa.Table
) -> np.ndarray:
    points = metric.prepare(to_numpy(rows["vector"]))
    if typical is not None:
        # Impute missing values so the query starts among rows that can supply those values.
        points = np.where(np.isnan(points), typical[:, None], points)
    return cells.locate(points)


def _with_cells(
    rows: DataFrame, locate: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    schema = _extend_schema(rows, "cell int")
    return map_batches(rows, lambda batch: [*batch.columns, locate(batch)], schema)


def _get_block_ids(rows: pa.RecordBatch) -> np.ndarray:
    return to_numpy(rows["block"])


def _route_to_home_block(
    locate: Callable[..., np.ndarray], subtree: pa.Table, rows: pa.Table
) -> tuple:
    return np.arange(len(rows)), locate(_deserialize_tree(subtree), rows)


def _route_to_nearby_blocks(
    metric: Metric, slack: float, subtree: pa.Table, visits: pa.Table
) -> tuple:
    points = metric.prepare(to_numpy(visits["vector"]))
    return _deserialize_boxes(subtree).in_reach(
        points, to_numpy(visits["limit"]) / slack, metric
    )[:2]


def _deserialize_tree(tree: pa.Table) -> PartitionTree:
    return PartitionTree(
        *(to_numpy(tree[name])[0] for name in ("axis", "threshold", "target"))
    )


def _deserialize_boxes(tree: pa.Table) -> BoundingBoxes:
    cells = _deserialize_tree(tree)
    low, high = (
        to_numpy(tree[name]).reshape(-1, cells.n_cells) for name in ("low", "high")
    )
    return BoundingBoxes(cells, low, high)


def _extents(
    rows: DataFrame,
    key_col: str,
    locate: Callable[[pa.RecordBatch], np.ndarray],
    metric: Metric,
) -> DataFrame:
    """Compute the row count, min and max per key and axis, with keys assigned by ``locate``."""

    def compute_batch_extents(batch: pa.RecordBatch) -> Columns:
        keys = locate(batch)
        order = np.argsort(keys)
        groups, starts, counts = np.unique(
            keys[order], return_index=True, return_counts=True
        )
        points = metric.prepare(to_numpy(batch["vector"])[order])
        low = np.minimum.reduceat(
            np.where(np.isnan(points), -np.inf, points), starts, axis=1
        )
        high = np.maximum.reduceat(
            np.where(np.isnan(points), np.inf, points), starts, axis=1
        )
        axis, group_idx = np.divmod(np.arange(low.size), len(groups))
        return [groups[group_idx], axis, counts[group_idx], low.ravel(), high.ravel()]

    schema = f"{key_col} int, axis int, n bigint, low double, high double"
    return (
        map_batches(rows, compute_batch_extents, schema)
        .groupBy(key_col, "axis")
        .agg(F.sum("n"), F.min("low").alias("low"), F.max("high").alias("high"))
    )


def _extend_schema(df: DataFrame, column_ddl: str) -> str:
    return ", ".join(
        [*(f"{name} {data_type}" for name, data_type in df.dtypes), column_ddl]
    )

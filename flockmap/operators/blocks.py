"""Partition DataFrames into bounded-size blocks that tasks can process with numpy.

Blocks are identified by a ``slot`` column, a logical partition id. Partitioning depends only on the
rows, never on the cluster or the input splits, and partial results are reduced in block order.
Iterative jobs are therefore bitwise reproducible, even when a task is retried after executor loss.
"""

from __future__ import annotations

import ctypes
import gc
import math
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial, reduce
from itertools import groupby
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flockmap.functions.arrays import pack, indices_by_key, to_numpy, unpack_all
from flockmap.session import checkpoint, ship_package

BLOCK_ROWS = 65_536
# Small tables are still split into up to MIN_BLOCKS blocks, down to about MIN_BLOCK_ROWS rows each.
MIN_BLOCKS = 8
MIN_BLOCK_ROWS = 256
SLOTS_PER_TASK = 8
ROWS_PER_SHARED_TASK = 8192
FAN_IN = 32
_LARGE_BYTES = 4 << 20

# Return type of a task function: one sequence per output column, or an empty sequence for no rows.
Columns = Sequence[Any]
Block = dict[str, np.ndarray]
# Combines two partial results into one of the same type and bounded size, such as their sum.
CombineFn = Callable[[Any, Any], Any]

BLOCK_SCHEMA = "dataset int, block int, payload binary"

_parsed_schema = cache(StructType.fromDDL)


def block_count(n_rows: int, most_rows: int) -> int:
    """Return the number of blocks for a table, with at most about ``most_rows`` rows per block."""
    min_blocks = min(MIN_BLOCKS, math.ceil(n_rows / MIN_BLOCK_ROWS))
    return max(1, min_blocks, math.ceil(n_rows / most_rows))


def get_slots_per_task(rows_per_slot: int) -> int:
    """Return how many slots of the given size to assign to one task.

    A large slot gets its own task. Its worker then never holds two slots at once, and never has
    to write a large result while the next slot fills its socket, which can deadlock.
    """
    return max(1, min(SLOTS_PER_TASK, ROWS_PER_SHARED_TASK // max(rows_per_slot, 1)))


def as_columns(rows: Sequence[tuple]) -> Columns:
    """Transpose row tuples into the columnar format that task functions return."""
    return list(zip(*rows))


def map_batches(
    frame: DataFrame, function: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``function`` to every Arrow batch, without a shuffle."""
    output_schema, to_table = _prepare_output(frame, schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from to_table(function(batch)).to_batches()
        _release_memory()

    return frame.mapInArrow(process_batches, output_schema)


def map_blocks(
    frame: DataFrame, function: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Like :func:`map_batches`, but each row holds a block and is passed as a single-row batch."""
    output_schema, to_table = _prepare_output(frame, schema)

    def process_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield from to_table(function(batch.slice(row, 1))).to_batches()
        _release_memory()

    return frame.mapInArrow(process_blocks, output_schema)


def map_runs(
    frame: DataFrame,
    function: Callable[[int, Iterator[pa.RecordBatch]], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``function(slot, blocks)`` to consecutive blocks sharing a slot, without a shuffle."""
    output_schema, to_table = _prepare_output(frame, schema)

    def process_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch.slice(row, 1) for batch in batches for row in range(batch.num_rows)
        )
        for slot, run in groupby(blocks, lambda block: block["slot"][0].as_py()):
            yield from to_table(function(slot, run)).to_batches()
        _release_memory()

    return frame.mapInArrow(process_runs, output_schema)


def map_slots(
    frame: DataFrame,
    n_slots: int,
    function: Callable[[int, pa.Table], Columns],
    schema: str,
    slots_per_task: int = SLOTS_PER_TASK,
) -> DataFrame:
    """Group by slot and apply ``function(slot, rows)`` to each group."""
    output_schema, to_table = _prepare_output(frame, schema)

    def process_slot(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        result = to_table(function(key[0].as_py(), rows))
        if rows.nbytes > _LARGE_BYTES:
            _release_memory()
        return result

    partitioned = deal_slots(frame, n_slots, slots_per_task)
    return partitioned.groupBy("slot").applyInArrow(process_slot, output_schema)


def map_slot_pairs(
    left: DataFrame,
    right: DataFrame,
    n_slots: int,
    function: Callable[[int, pa.Table, pa.Table], Columns],
    schema: str,
    left_is_dealt: bool = False,
    slots_per_task: int = SLOTS_PER_TASK,
    resident: tuple[DataFrame, int] | None = None,
) -> DataFrame:
    """Apply ``function(slot, left rows, right rows)`` to every slot that has rows on both sides.

    Set ``left_is_dealt`` to avoid reshuffling a cached :func:`deal_slots` result on the left.
    ``resident`` is another such pre-partitioned DataFrame, paired with its slot count. It replaces
    ``right`` for that many leading slots and is not reshuffled.
    """
    output_schema, to_table = _prepare_output(left, schema)

    def process_slot(
        key: tuple[pa.Scalar, ...], lhs: pa.Table, rhs: pa.Table
    ) -> pa.Table:
        both_nonempty = lhs.num_rows and rhs.num_rows
        result = to_table(function(key[0].as_py(), lhs, rhs) if both_nonempty else [])
        if lhs.nbytes + rhs.nbytes > _LARGE_BYTES:
            _release_memory()
        return result

    def apply_cogrouped(lhs: DataFrame, rhs: DataFrame) -> DataFrame:
        # Re-alias the columns to avoid ambiguous references when both sides share lineage.
        rhs = rhs.toDF(*rhs.columns)
        return (
            lhs.groupBy("slot")
            .cogroup(rhs.groupBy("slot"))
            .applyInArrow(process_slot, output_schema)
        )

    repartition = partial(deal_slots, slots_per_task=slots_per_task)
    if resident is None:
        return apply_cogrouped(
            left if left_is_dealt else repartition(left, n_slots),
            repartition(right, n_slots),
        )
    resident_rows, n_resident = resident
    is_resident = F.col("slot") < n_resident
    n_remaining = n_slots - n_resident
    resident_result = apply_cogrouped(
        repartition(left.where(is_resident), n_resident), resident_rows
    )
    if not n_remaining:
        return resident_result
    left, right = (
        repartition(side.where(~is_resident), n_remaining) for side in (left, right)
    )
    return resident_result.union(apply_cogrouped(left, right))


def deal_slots(
    frame: DataFrame, n_slots: int, slots_per_task: int = SLOTS_PER_TASK
) -> DataFrame:
    """Assign slots to partitions round-robin. Hash partitioning would cause skew, and size-based
    coalescing would merge tasks that are CPU-bound despite their small input."""
    cores = frame.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(1, min(n_slots, max(cores, math.ceil(n_slots / slots_per_task))))
    return frame.repartitionById(n_partitions, "slot")


def _prepare_output(
    frame: DataFrame, schema: str
) -> tuple[StructType, Callable[[Columns], pa.Table]]:
    ship_package(frame.sparkSession)
    output_schema = _parsed_schema(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def to_table(columns: Columns) -> pa.Table:
        _freeze_gc(len(sys.modules))
        if not len(columns):
            return arrow_schema.empty_table()
        return pa.table(
            dict(zip(arrow_schema.names, columns, strict=True)), schema=arrow_schema
        )

    return output_schema, to_table


@cache
def _freeze_gc(n_modules: int) -> None:
    """Exclude already loaded modules from the garbage collection that runs after every task.

    Traversing numpy, pyarrow and pandas objects takes longer than a short task itself.
    """
    gc.collect()
    gc.freeze()


def _release_memory() -> None:
    """Return freed memory to the OS so that workers, even idle ones, do not stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.pythonapi, "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def reduce_in_order(partials: pa.Table, combine: CombineFn = np.add) -> Any:
    """Deserialize the ``payload`` values and reduce them in ascending ``block`` order."""
    return reduce(combine, unpack_all(partials.sort_by("block")["payload"]))


def tree_reduce(
    partials: DataFrame, keys: Sequence[str], n_blocks: int, combine: CombineFn = np.add
) -> DataFrame:
    """Tree-reduce rows of ``keys, block, payload`` until each key has at most FAN_IN rows."""
    ship_package(partials.sparkSession)

    def reduce_group(group: pa.Table) -> pa.Table:
        payload = pa.array(
            [pack(reduce_in_order(group, combine))], group["payload"].type
        )
        key_row = (
            group.select([*keys, "parent"]).slice(0, 1).rename_columns([*keys, "block"])
        )
        return key_row.append_column("payload", payload)

    schema = (
        partials.select(*keys, "block", "payload").schema if n_blocks > FAN_IN else None
    )
    while n_blocks > FAN_IN:
        with_parent = partials.withColumn("parent", F.expr(f"int(block DIV {FAN_IN})"))
        partials = with_parent.groupBy(*keys, "parent").applyInArrow(
            reduce_group, schema
        )
        n_blocks = math.ceil(n_blocks / FAN_IN)
    return partials


def reduce_by_dataset(
    partials: DataFrame, n_blocks: int, combine: CombineFn = np.add
) -> dict[int, Any]:
    """Reduce rows of ``dataset, block, payload`` and collect one result per dataset."""
    collected = tree_reduce(partials, ["dataset"], n_blocks, combine).toArrow()
    indices = indices_by_key(to_numpy(collected["dataset"]))
    return {
        dataset: reduce_in_order(collected.take(rows), combine)
        for dataset, rows in indices.items()
    }


class SaltedPartitioner:
    """Assign slots to keys 0, 1, 2, ... by row count, salting large keys across several slots."""

    def __init__(self, rows_per_key: np.ndarray, most_rows: int):
        self.counts = np.maximum(np.ceil(rows_per_key / most_rows), 1).astype(np.int64)
        self.firsts = np.cumsum(self.counts) - self.counts
        self.n_slots = int(self.counts.sum())

    @classmethod
    def balanced(cls, rows_per_key: np.ndarray, most_rows: int) -> SaltedPartitioner:
        """Create a partitioner that also splits small keys holding a large share of the rows."""
        target_rows = max(MIN_BLOCK_ROWS, rows_per_key.sum() / MIN_BLOCKS)
        return cls(rows_per_key, min(most_rows, math.ceil(1.5 * target_rows)))

    def one_slot(self, key: str, row_id: str, salt: str) -> Column:
        """Assign each row to one of its key's slots by a salted hash of its id."""
        offset = f"pmod(xxhash64('{salt}', {row_id}), {lookup_sql(self.counts, key)})"
        return F.expr(f"int({lookup_sql(self.firsts, key)} + {offset})")

    def every_slot(self, key: str) -> Column:
        """Replicate each row to all of its key's slots."""
        last_slots = self.firsts + self.counts - 1
        return F.expr(
            f"explode(sequence({lookup_sql(self.firsts, key)}, {lookup_sql(last_slots, key)}))"
        )

    def firsts_ahead(self, key: str) -> Column:
        """Renumber ``slot`` so each key's first slot equals the key and overflow slots follow."""
        overflow_slot = f"{len(self.counts)} + slot - {key} - 1"
        return F.expr(
            f"IF(slot = {lookup_sql(self.firsts, key)}, {key}, {overflow_slot})"
        )


def count_rows_per_key(frame: DataFrame, key: str, n_keys: int) -> np.ndarray:
    """Return the row count for each key from 0 to ``n_keys - 1``."""
    keys, counts = map(to_numpy, frame.groupBy(key).count().toArrow().columns)
    return np.bincount(keys, counts, n_keys).astype(np.int64)


def lookup_sql(values: np.ndarray, key: str) -> str:
    """Return a SQL expression that looks up the integer at index ``key`` in ``values``."""
    # A single string literal parses quickly at any length and is constant-folded into an array.
    return f"CAST(split('{','.join(map(str, values))}', ',') AS array<int>)[{key}]"


@dataclass(frozen=True)
class RowBlocks:
    """One or more datasets hash-partitioned into serialized blocks for iterative jobs.

    A block maps column names to arrays, with rows ordered by id. Use as a context manager to cache
    the blocks.
    """

    frame: DataFrame
    n_rows: int
    n_blocks: int
    n_datasets: int

    @classmethod
    def pack(
        cls,
        rows: DataFrame,
        n_rows: int | None = None,
        n_datasets: int = 1,
        most_rows: int = BLOCK_ROWS,
        n_blocks: int | None = None,
        prepare: Callable[[Block], Block] = dict,
    ) -> RowBlocks:
        """Pack a table of ``id`` and numeric or array columns, applying ``prepare`` to each block.

        With a ``dataset`` column (0 to ``n_datasets - 1``), ``n_rows`` is the count per dataset.
        """
        if n_rows is None:
            n_rows = rows.count() // n_datasets
        n_blocks = n_blocks or block_count(n_rows, most_rows)
        dataset_expr = "dataset" if "dataset" in rows.columns else "0"
        columns = [name for name in rows.columns if name != "dataset"]
        slot_expr = (
            f"int({dataset_expr} * {n_blocks} + pmod(xxhash64(id), {n_blocks})) AS slot"
        )

        def build_block(slot: int, table: pa.Table) -> Columns:
            order = np.argsort(to_numpy(table["id"]))
            block = prepare({name: to_numpy(table[name])[order] for name in columns})
            return as_columns([(*divmod(slot, n_blocks), pack(block))])

        with_slot = rows.selectExpr(slot_expr, *columns)
        slots_per_task = get_slots_per_task(n_rows // n_blocks)
        packed = map_slots(
            with_slot, n_datasets * n_blocks, build_block, BLOCK_SCHEMA, slots_per_task
        )
        # Coalesce small datasets into shared partitions, since task overhead recurs on every pass.
        cores = rows.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(
            cores, math.ceil(n_datasets * n_rows / (SLOTS_PER_TASK * most_rows))
        )
        return cls(
            checkpoint(packed.coalesce(n_partitions)), n_rows, n_blocks, n_datasets
        )

    def __enter__(self) -> Self:
        self.frame.persist()
        return self

    def __exit__(self, *_: object) -> None:
        self.frame.unpersist()

    def map(self, function: Callable[[int, Block], Any]) -> RowBlocks:
        """Lazily apply ``function(dataset, block)`` to each block, dropping ``None`` results."""

        def process_block(batch: pa.RecordBatch) -> Columns:
            keys = zip(batch["dataset"].to_pylist(), batch["block"].to_pylist())
            results = (
                (key, function(key[0], block))
                for key, block in zip(keys, unpack_all(batch["payload"]))
            )
            return as_columns(
                [(*key, pack(value)) for key, value in results if value is not None]
            )

        return replace(self, frame=map_blocks(self.frame, process_block, BLOCK_SCHEMA))

    def checkpoint(self) -> RowBlocks:
        return replace(self, frame=checkpoint(self.frame))

    def total(
        self, function: Callable[[int, Block], Any], combine: CombineFn = np.add
    ) -> dict[int, Any]:
        """Aggregate ``function(dataset, block)`` over each dataset's blocks in a single pass."""
        return reduce_by_dataset(self.map(function).frame, self.n_blocks, combine)

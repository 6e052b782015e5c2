"""Mix data sources to target weights using a low-discrepancy schedule.

Each source's documents are reshuffled every epoch, concatenated and split into blocks with a fixed
word count. Slot ``t`` of the schedule is assigned the next block of the source whose cumulative
weight interval contains the ``t``-th van der Corput point. The first ``2**m`` points cover every
multiple of ``2**-m`` once, so each source gets exactly its allocated number of blocks, and any
contiguous range of the schedule matches the target mix to within a few blocks.

Only built-in Spark functions are used. Positions come from range-partitioned running sums, so
neither a skewed source nor a large number of sources causes a single-task bottleneck.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flockmap.llm.corpus import (
    WORD_PATTERN,
    row_key,
    text_or_empty,
    with_offsets,
    wrap_in_struct,
)
from flockmap.operators.joins import join_lookup
from flockmap.session import checkpoint

BLOCK_WORDS = 2048
# Minimum number of cells used to bin the point-to-source range join into an equi-join.
_MIN_CELLS = 1 << 14
_SLOTS_PER_TASK = 4_000_000

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class Mix:
    """A data mixing plan created by :func:`plan_mix`."""

    sizes: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def schedule(self) -> DataFrame:
        """Return the training schedule, to be read in ``slot`` and ``offset`` order.

        Each row is a span of ``n_words`` words from ``doc_id``, starting at ``first_word``. Slot
        numbers are not contiguous.
        """
        return self.pieces.select(
            "slot",
            "offset",
            "origin.source",
            "row.doc_id",
            "epoch",
            "first_word",
            "n_words",
        )

    def usage(self) -> DataFrame:
        """Return usage statistics for each document.

        The columns are ``doc_id``, ``size``, the source's ``source_size`` and ``target``, ``taken``
        (words sampled from the document, including repeats) and ``source``.
        """
        sources = self.sources.select("origin", "group_rows", "source_size", "target")
        return join_lookup(self._taken(), sources, ["origin"]).select(
            "row.doc_id", "size", "source_size", "target", "taken", "origin.source"
        )

    def documents(self, documents: DataFrame) -> DataFrame:
        """Return the plan's input rows unchanged, each repeated as often as the mix samples it.

        The schedule may truncate one copy per source; it is included if at least half is sampled.
        """
        copies = F.round(F.sum("taken") / F.sum("size")).cast("int").alias("copies")
        copy_counts = (
            self._taken().filter("size > 0").groupBy("row", "origin").agg(copies)
        )
        joined = wrap_in_struct(documents, row_key(), _source_key()).join(
            copy_counts, ["row", "origin"]
        )
        return joined.selectExpr("document", "explode(array_repeat(0, copies))").select(
            "document.*"
        )

    def _taken(self) -> DataFrame:
        sampled_words = self.pieces.groupBy("serial").agg(
            F.sum("n_words").alias("taken")
        )
        return self.sizes.join(sampled_words, "serial", "left").fillna(0, ["taken"])


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_epochs: float = 3.0,
    block_words: int = BLOCK_WORDS,
    seed: int = 42,
) -> Mix:
    """Allocate ``fraction`` times the corpus word count across ``source`` values by weight.

    ``weights`` is either a mapping from source to weight, defaulting to 0, or a sequence that is
    cycled over the sources in code point order. Null is a separate source and sorts last. Each
    source is capped at ``max_epochs`` epochs, and any shortfall is redistributed to the others by
    weight. Targets are rounded to the nearest word. Documents without words are never sampled.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or not all(
        0 <= x < math.inf for x in [*values, fraction, max_epochs]
    ):
        raise ValueError(
            "Weights, share and max_epochs must be given, finite and not negative"
        )
    if block_words < 1:
        raise ValueError("block_words must be positive")
    size = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size")
    )
    serial = F.monotonically_increasing_id().alias("serial")
    sizes = checkpoint(documents.select(row_key(), _source_key(), size, serial))

    source_stats = sizes.groupBy("origin").agg(
        F.count("*").alias("group_rows"), F.sum("size").alias("source_size")
    )
    targets = _with_targets(
        checkpoint(_with_weights(source_stats, weights)), fraction, max_epochs
    )
    sources = checkpoint(_with_blocks(targets, block_words))
    spans = _split_at_block_boundaries(sizes, sources, block_words, seed).join(
        _assign_slots(sources), "block"
    )
    return Mix(sizes, sources, spans)


def _source_key() -> Column:
    """Build a non-null source key that sorts by code point, with the null source last."""
    source = F.col("source").cast("string")
    return F.struct(source.isNull().alias("unnamed"), source.alias("source")).alias(
        "origin"
    )


def _with_weights(source_stats: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        named_weights = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        weight_map = F.map_from_arrays(
            F.lit(list(named_weights)), F.lit(list(named_weights.values()))
        )
        lookup = F.try_element_at(
            weight_map.cast("map<string, double>"), "origin.source"
        )
        weight = F.when(F.col("origin.unnamed"), float(weights.get(None, 0))).otherwise(
            lookup
        )
        return source_stats.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    pattern = F.lit([float(weight) for weight in weights])
    numbered = with_offsets(source_stats, ["origin"], number=F.lit(1))
    return numbered.withColumn("weight", pattern[F.col("number") % len(weights)]).drop(
        "number"
    )


def _with_targets(sources: DataFrame, fraction: float, max_epochs: float) -> DataFrame:
    """Add ``target`` and ``quota``, reallocating words by weight until no new source is capped."""
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    allocation, n_capped = F.lit(0.0), -1
    while True:
        is_capped = cap <= allocation
        capped_words = F.sum(F.when(is_capped, cap).otherwise(0))
        state = sources.agg(
            F.count_if(is_capped).alias("n_full"),
            (fraction * F.sum("source_size") - capped_words).alias("left"),
            F.sum(F.when(~is_capped, weight)).alias("open_weight"),
        ).first()
        if state.n_full <= n_capped or not state.open_weight:
            target = F.least(cap, allocation)
            quota = F.least(F.round(target).cast("bigint"), F.floor(cap))
            return sources.withColumns({"target": target, "quota": quota})
        allocation = weight * state.left / state.open_weight
        n_capped = state.n_full


def _with_blocks(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's block and epoch counts, block offset, and word offset across all epochs."""
    counts = {
        "n_blocks": F.expr(f"(quota + {block_words - 1}) DIV {block_words}"),
        "n_epochs": F.expr("int(IF(quota = 0, 0, (quota - 1) DIV source_size + 1))"),
    }
    return with_offsets(
        sources.withColumns(counts),
        ["origin"],
        first_block=F.col("n_blocks"),
        stream_start=F.col("n_epochs") * F.col("source_size"),
    )


def _assign_slots(sources: DataFrame) -> DataFrame:
    """Map ``slot`` to ``block``: the k-th slot whose point hits a source gets its k-th block."""
    spark = sources.sparkSession
    n_sources, n_blocks = sources.selectExpr(
        "count(*)", "coalesce(sum(n_blocks), 0)"
    ).first()
    n_bits = max(n_blocks - 1, 1).bit_length()
    cell_size = max(math.ceil(n_blocks / max(n_sources, _MIN_CELLS)), 1)
    # Reversing the slot's bits gives its van der Corput point, in units of one block.
    point = " | ".join(
        f"((id >> {bit} & 1) << {n_bits - 1 - bit})" for bit in range(n_bits)
    )
    n_tasks = max(spark.sparkContext.defaultParallelism, 2**n_bits // _SLOTS_PER_TASK)
    points = spark.range(0, 2**n_bits, 1, n_tasks).selectExpr(
        "id AS slot", f"{point} AS point"
    )
    last_cell = f"(first_block + n_blocks - 1) DIV {cell_size}"
    intervals = sources.filter("n_blocks > 0").selectExpr(
        "first_block",
        "n_blocks",
        f"explode(sequence(first_block DIV {cell_size}, {last_cell})) AS cell",
    )
    candidates = points.withColumn("cell", F.expr(f"point DIV {cell_size}")).join(
        intervals, "cell"
    )
    matches = candidates.filter(
        "point >= first_block AND point < first_block + n_blocks"
    )
    order_by = ["first_block", "slot"]
    return with_offsets(
        checkpoint(matches.select(*order_by)), order_by, block=F.lit(1)
    ).drop("first_block")


def _split_at_block_boundaries(
    sizes: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Split the shuffled documents at block boundaries, returning one row per span."""
    layout_columns = ["group_rows", "quota", "n_epochs", "first_block", "stream_start"]
    active_sources = sources.filter("quota > 0").select("origin", *layout_columns)
    copies = (
        join_lookup(sizes.filter("size > 0"), active_sources, ["origin"], "inner")
        .withColumn("epoch", F.expr("explode(sequence(0, n_epochs - 1))"))
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "row"))
        .drop("group_rows", "n_epochs")
    )
    copy_offsets = with_offsets(
        copies, ["origin", "epoch", "draw", "row", "serial"], at=F.col("size")
    )
    block_starts = f"sequence(start - start % {block_words}, stop - 1, {block_words})"
    return (
        copy_offsets.withColumn("start", F.expr("at - stream_start"))
        .filter("start < quota")
        .withColumn("stop", F.expr("least(start + size, quota)"))
        .withColumn("edge", F.explode(F.expr(block_starts)))
        .selectExpr(
            "serial",
            "row",
            "origin",
            "epoch",
            f"first_block + edge DIV {block_words} AS block",
            "greatest(start - edge, 0) AS offset",
            "greatest(edge - start, 0) AS first_word",
            f"least(stop, edge + {block_words}) - greatest(start, edge) AS n_words",
        )
    )

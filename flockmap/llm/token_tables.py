"""Count tokens in a corpus, and sum per-token values from a lookup table for each document.

The lookup table grows with the corpus and cannot be broadcast, and a join with one row per token
would shuffle many times the corpus size. Documents are therefore hash-partitioned into chunks. Each
chunk requests its *distinct* tokens from the table's shards and receives only their values, in
request order. A token is requested once per chunk regardless of its frequency.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockmap.functions.arrays import mix_bits, to_list_array
from flockmap.llm.corpus import (
    ROW_KEY_FIELD,
    select_keyed_bytes,
    map_text_batches,
    use_shared_allocator,
    text_slices,
)
from flockmap.operators.blocks import (
    Columns,
    block_count,
    map_batches,
    map_slot_pairs,
    map_slots,
)

CHUNK_BYTES = 16 << 20
_SLICE_BYTES = 1 << 20
_ROW_BYTES = 32


@dataclass(frozen=True)
class TokenizerSpec:
    """``split`` tokenizes UTF-8 texts into non-empty lists of keys of SQL type ``key_type``."""

    split: Callable[[pa.BinaryArray], pa.ListArray]
    key_type: str

    def count(self, documents: DataFrame) -> DataFrame:
        """Return each distinct token ``key`` in the corpus with its ``count``."""

        def count_batch(batch: pa.RecordBatch) -> Columns:
            return self.split(batch["text"]).flatten().value_counts().flatten()

        texts = select_keyed_bytes(documents).select("text")
        partial_counts = map_text_batches(
            texts, count_batch, f"key {self.key_type}, count bigint"
        )
        return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))

    def sum_per_document(
        self,
        documents: DataFrame,
        lookup_table: DataFrame,
        terms: Mapping[str, Callable[[np.ndarray], np.ndarray]],
        chunk_bytes: int = CHUNK_BYTES,
    ) -> DataFrame:
        """Return ``row``, ``n_tokens``, and each of ``terms`` summed over each document's tokens.

        A term is a function of the tokens' values in ``lookup_table`` (``key, value``). Missing
        tokens default to a value of 0.
        """
        texts = select_keyed_bytes(documents)
        n_bytes = texts.agg(F.sum(F.length("text") + _ROW_BYTES)).first()[0] or 0
        n_chunks = block_count(math.ceil(n_bytes / 1024), math.ceil(chunk_bytes / 1024))
        chunks = texts.withColumn(
            "slot", F.expr(f"int(pmod(xxhash64(row), {n_chunks}))")
        )
        map_each = partial(map_slots, n_slots=n_chunks, slots_per_task=1)
        key_ddl = f"slot int, keys array<{self.key_type}>"
        value_ddl = "values array<double>"

        build_requests = partial(self._ask, n_chunks)
        requests = map_each(
            chunks, function=build_requests, schema=f"{key_ddl}, chunk int"
        )
        entries = map_batches(
            lookup_table, partial(_shard_entries, n_chunks), f"{key_ddl}, {value_ddl}"
        )
        shards = requests.unionByName(entries, allowMissingColumns=True)
        responses = map_each(
            shards,
            function=_lookup_in_shard,
            schema=f"slot int, shard int, {value_ddl}",
        )
        schema = ", ".join(
            [ROW_KEY_FIELD, "n_tokens bigint", *(f"{name} double" for name in terms)]
        )
        sum_terms = partial(self._add_up, n_chunks, list(terms.values()))
        return map_slot_pairs(
            chunks, responses, n_chunks, sum_terms, schema, slots_per_task=1
        )

    def _ask(self, n_shards: int, chunk_id: int, rows: pa.Table) -> Columns:
        distinct = [
            self.split(batch["text"]).flatten().unique()
            for batch in _deterministic_slices(rows)
        ]
        keys = pa.chunked_array(distinct).unique()
        order, shards, sizes = _group_by_shard(keys, n_shards)
        return [
            shards,
            to_list_array(keys.take(order), sizes),
            np.full(len(shards), chunk_id),
        ]

    def _add_up(
        self,
        n_shards: int,
        terms: list[Callable],
        _: int,
        rows: pa.Table,
        responses: pa.Table,
    ) -> Columns:
        batches = _deterministic_slices(rows)
        lengths = []
        encoded = []
        for tokens in (self.split(batch["text"]) for batch in batches):
            lengths.append(tokens.value_lengths().to_numpy())
            encoded.append(tokens.flatten().dictionary_encode())
        vocab = pa.concat_arrays(
            [batch.dictionary for batch in encoded]
        ).dictionary_encode()
        values = np.empty(len(vocab.dictionary))
        order = _group_by_shard(vocab.dictionary, n_shards)[0]
        values[order] = pc.list_flatten(responses.sort_by("shard")["values"]).to_numpy()

        ends = np.cumsum([len(batch.dictionary) for batch in encoded])
        sums = []
        for lookup, batch, length in zip(
            np.split(values[vocab.indices], ends), encoded, lengths
        ):
            indices, starts = batch.indices.to_numpy(), np.cumsum(length) - length
            sums.append(
                [np.add.reduceat(term(lookup).take(indices), starts) for term in terms]
            )
        row_keys = pa.concat_arrays([batch["row"] for batch in batches])
        return [row_keys, np.concatenate(lengths), *np.concatenate(sums, axis=1)]


def _deterministic_slices(rows: pa.Table) -> list[pa.RecordBatch]:
    """Sort a chunk by text and slice it into batches, so that the request and aggregation stages
    see tokens in the same order regardless of input row order or task retries."""
    use_shared_allocator()
    (batch,) = rows.sort_by("text").combine_chunks().to_batches()
    return list(text_slices(batch, _SLICE_BYTES))


def _group_by_shard(
    keys: pa.Array, n_shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort keys by shard, the distinct shard ids, and their key counts."""
    if pa.types.is_integer(keys.type):
        hashes = mix_bits(keys.to_numpy().astype(np.uint64))
    else:
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, keys.to_numpy(False)), np.uint64
        )
    shard_ids = (hashes % np.uint64(n_shards)).astype(np.int32)
    return np.argsort(shard_ids, kind="stable"), *np.unique(
        shard_ids, return_counts=True
    )


def _shard_entries(n_shards: int, batch: pa.RecordBatch) -> Columns:
    order, shards, sizes = _group_by_shard(batch["key"], n_shards)
    return [
        shards,
        *(to_list_array(batch[name].take(order), sizes) for name in ("key", "value")),
    ]


def _lookup_in_shard(shard: int, rows: pa.Table) -> Columns:
    requests = rows.filter(rows["chunk"].is_valid())
    entries = rows.filter(rows["chunk"].is_null())
    indices = pc.index_in(
        pc.list_flatten(requests["keys"]), entries["keys"].combine_chunks().flatten()
    )
    values = (
        entries["values"]
        .combine_chunks()
        .flatten()
        .take(indices.combine_chunks())
        .fill_null(0)
    )
    sizes = pc.list_value_length(requests["keys"]).to_numpy()
    return [requests["chunk"], np.full(len(sizes), shard), to_list_array(values, sizes)]

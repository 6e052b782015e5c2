"""Streaming ingestion of delimited files, with cleaning and row-level deduplication."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flockmap.session import checkpoint, run_concurrently
from flockmap.sources.batch_tables import BatchTable, UpsertTable
from flockmap.sources.delimited import (
    TEXT_OPTIONS,
    DelimitedFormat,
    lines_with_position,
    parse_lines,
)
from flockmap.streaming.runner import create_file_stream_reader, start_stream

DIGEST_BUCKETS = 1 << 16


class FileIngest:
    """Appends rows from new files to a table under ``folder``, deduplicating across batches.

    Duplicates can arrive arbitrarily late, so a watermark cannot bound the state. Instead of keeping
    every row in the state store, each batch is checked against a table of row digests. That table is
    sorted by bucket during compaction, and a batch reads only the buckets that it needs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_format: DelimitedFormat,
        compact_every: int = 32,
    ):
        if not file_format.columns:
            raise ValueError(
                "A stream needs its columns declared, as later files may bring others"
            )
        self.spark = spark
        self.folder = folder
        self.file_format = file_format
        self._rows = BatchTable(spark, f"{folder}/rows")
        self._rejected = BatchTable(spark, f"{folder}/rejected")
        keys = ["_bucket", "_digest"]
        self.digests = UpsertTable(
            spark, f"{folder}/digests", keys, keys, compact_every
        )

    def start(
        self,
        landing_dir: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start ingesting files from ``landing_dir``, resuming from the checkpoint if one exists."""
        reader = (
            create_file_stream_reader(self.spark, files_per_batch)
            .format("text")
            .options(**TEXT_OPTIONS)
        )
        return start_stream(
            lines_with_position(reader.load(landing_dir)),
            self._store,
            self.folder,
            interval,
        )

    def rows(self) -> DataFrame:
        return self._rows.read()

    def rejected(self) -> DataFrame:
        """Return the lines that failed to parse, with their source file and rejection reason."""
        return self._rejected.read()

    def _store(self, lines_df: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(lines_df, self.file_format)
        keys = self.digests.keys
        rows_df = parsed.rows.selectExpr(
            "*", "unhex(sha2(to_json(struct(*)), 256)) AS _digest"
        )
        rows_df = rows_df.selectExpr(
            "*", f"int(pmod(xxhash64(_digest), {DIGEST_BUCKETS})) AS _bucket"
        )
        if parsed.n_rows and not self.digests.is_empty():
            batch_buckets = rows_df.select("_bucket").distinct().collect()
            buckets_sql = ", ".join(str(bucket) for (bucket,) in batch_buckets)
            existing_keys_df = self.digests.known_keys().filter(
                f"_bucket IN ({buckets_sql})"
            )
            # Semi-join on the batch's digests first so a small batch avoids shuffling the digest table.
            duplicate_keys_df = existing_keys_df.join(
                rows_df.select(*keys), keys, "left_semi"
            )
            rows_df = checkpoint(rows_df.join(duplicate_keys_df, keys, "left_anti"))
        run_concurrently(
            self.spark,
            partial(self._rejected.append, parsed.rejected, batch_id),
            partial(self._rows.append, rows_df.drop(*keys), batch_id),
        )
        # Upsert the digests last so a replayed batch does not drop unwritten rows as duplicates.
        self.digests.upsert(rows_df.select(*keys), batch_id)

"""Parquet tables with idempotent writes keyed by batch ID.

Each batch is written to its own directory and becomes visible only once Spark commits the write.
Readers therefore never see a partial batch, and a restarted writer can safely replay a batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flockmap.sources import files

# Maps batch or snapshot IDs to their directories.
BatchFolders = dict[int, str]


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key.

    Spark keeps only each task's top row per key before the shuffle, so skewed keys stay cheap.
    """
    window = Window.partitionBy(*keys).orderBy(*map(F.desc_nulls_last, order_by))
    row_number = F.row_number().over(window)
    return df.withColumn("_age", row_number).filter("_age = 1").drop("_age")


class BatchTable:
    """An append-only table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def has(self, batch_id: int) -> bool:
        return self._finished(batch_id) is not None

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch unless ``batch_id`` is already committed."""
        if not self.has(batch_id):
            batch_dir = f"{self.path}/batch_{batch_id}"
            rows.write.parquet(
                f"{batch_dir}/{files.next_version(self.spark, batch_dir)}"
            )

    def read(self) -> DataFrame:
        return _read_batches(self.spark, self.path, self.folders())

    def folders(self) -> BatchFolders:
        """Return the directories of all committed batches, keyed by batch ID."""
        markers = files.glob_paths(
            self.spark, f"{self.path}/batch_*/v*/{files.SUCCESS_MARKER}"
        )
        version_dirs = [
            marker.removesuffix(f"/{files.SUCCESS_MARKER}") for marker in markers
        ]
        return {
            int(path.split("/")[-2].removeprefix("batch_")): path
            for path in version_dirs
        }

    def latest(self) -> BatchFolders:
        """Return the committed batch with the highest ID, if any, without opening earlier ones."""
        batch_dirs = files.glob_paths(self.spark, f"{self.path}/batch_*")
        for batch_id in sorted(
            (int(path.rpartition("_")[2]) for path in batch_dirs), reverse=True
        ):
            if version_dir := self._finished(batch_id):
                return {batch_id: version_dir}
        return {}

    def _finished(self, batch_id: int) -> str | None:
        batch_dir = f"{self.path}/batch_{batch_id}"
        version = files.current_version(self.spark, batch_dir)
        return version and f"{batch_dir}/{version}"


class UpsertTable:
    """A merge-on-read table that keeps the highest row by ``order_by`` per key across all batches.

    An upsert writes only the incoming rows, as a delta batch. Reads merge the deltas with the
    latest snapshot, and the table is compacted into a new snapshot every ``compact_every`` batches.
    Batch IDs must increase monotonically. Each snapshot's deltas have their own directory, so older
    batches are never listed or read again and can be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order_by: Sequence[str],
        compact_every: int = 32,
    ):
        self.spark, self.path = spark, path
        self.keys = list(keys)
        self.order = list(order_by)
        self.compact_every = compact_every
        self._snapshots = BatchTable(spark, f"{path}/snapshots")

    def has(self, batch_id: int) -> bool:
        snapshot, deltas = self._parts()
        return any(batch_id <= snapshot_id for snapshot_id in snapshot) or deltas.has(
            batch_id
        )

    def is_empty(self) -> bool:
        snapshot, deltas = self._parts()
        return not (snapshot or deltas.folders())

    def create(self, rows: DataFrame) -> None:
        """Write the initial snapshot from ``rows``, which must have unique keys."""
        if not self.is_empty():
            raise FileExistsError(f"There is a table at {self.path} already")
        self._snapshots.append(rows, -1)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert ``rows`` by key. Rows older than the stored version have no effect."""
        snapshot, deltas = self._parts()
        if any(batch_id <= snapshot_id for snapshot_id in snapshot):
            return
        deltas.append(latest_per_key(rows, self.keys, self.order), batch_id)
        if len(deltas.folders()) >= self.compact_every:
            self.compact()

    def compact(self) -> None:
        """Write the current rows as a new Parquet snapshot, sorted by key for data skipping."""
        if delta_dirs := self._parts()[1].folders():
            sorted_rows = (
                self.read()
                .repartitionByRange(*self.keys)
                .sortWithinPartitions(*self.keys)
            )
            self._snapshots.append(sorted_rows, max(delta_dirs))

    def read(self) -> DataFrame:
        snapshot, deltas = self._parts()
        if not snapshot:
            return latest_per_key(deltas.read(), self.keys, self.order)
        snapshot_rows = _read_batches(self.spark, self.path, snapshot)
        if not (delta_dirs := deltas.folders()):
            return snapshot_rows
        # Rank only the updated keys. If they fit in a broadcast, the snapshot is not shuffled.
        delta_rows = _read_batches(self.spark, self.path, delta_dirs)
        updated_keys = delta_rows.select(*self.keys)
        candidates = snapshot_rows.join(
            updated_keys, self.keys, "left_semi"
        ).unionByName(delta_rows)
        unchanged = snapshot_rows.join(updated_keys, self.keys, "left_anti").select(
            *snapshot_rows.columns
        )
        return unchanged.unionByName(latest_per_key(candidates, self.keys, self.order))

    def known_keys(self) -> DataFrame:
        """Return all keys, possibly with duplicates, without the cost of merging row versions."""
        snapshot, deltas = self._parts()
        return _read_batches(self.spark, self.path, snapshot | deltas.folders()).select(
            *self.keys
        )

    def _parts(self) -> tuple[BatchFolders, BatchTable]:
        """Return the latest snapshot, if any, and the delta batches written after it."""
        snapshot = self._snapshots.latest()
        snapshot_id = max(snapshot, default="start")
        return snapshot, BatchTable(self.spark, f"{self.path}/after_{snapshot_id}")


def _read_batches(
    spark: SparkSession, path: str, batch_dirs: BatchFolders
) -> DataFrame:
    if not batch_dirs:
        raise FileNotFoundError(f"Nothing has been written to {path}")
    return spark.read.parquet(*batch_dirs.values())

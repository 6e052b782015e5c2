"""Daily metrics for monitoring input data quality and drift from a saved mixture model.

Late rows are always counted, so there is no watermark. The aggregation state has one entry per
day and feature or cluster. Deduplicating arrivals requires one state entry per arrival, so
:class:`MissingValueMonitor` keeps its state on disk in RocksDB.

``partitions`` sets the number of state partitions and defaults to ``spark.sql.shuffle.partitions``.
Each partition writes a few files per batch, and Spark fixes the count when a monitor first starts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flockmap.functions.columns import melt, select_finite_doubles, utc_date
from flockmap.operators.cleaning import MAX_MISSING_SHARE
from flockmap.operators.mixture import Mixture
from flockmap.plans.sample_store import ARRIVAL_KEY
from flockmap.session import override_settings
from flockmap.sources.batch_tables import UpsertTable
from flockmap.streaming.runner import start_stream

ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class _DailyMetricsTable:
    """Upserts the updated rows of a streaming aggregation into a persistent table."""

    state_settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str, key: str):
        self.folder = folder
        self._table = UpsertTable(
            spark, f"{folder}/figures", ["sample_day", key], ["_batch"]
        )

    def figures(self) -> DataFrame:
        """Return the current metrics."""
        return self._table.read().drop("_batch")

    def _start(
        self, metrics_df: DataFrame, interval: str | None, partitions: int | None
    ) -> StreamingQuery:
        shuffle_config = (
            {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
        )
        with override_settings(
            metrics_df.sparkSession, {**self.state_settings, **shuffle_config}
        ):
            return start_stream(
                metrics_df, self._store, self.folder, interval, output_mode="update"
            )

    def _store(self, updates_df: DataFrame, batch_id: int) -> None:
        if self._table.has(batch_id):
            # Force evaluation of a replayed batch, since Spark only commits state for computed batches.
            updates_df.write.format("noop").mode("append").save()
        self._table.upsert(
            updates_df.withColumn("_batch", F.lit(batch_id).cast("bigint")), batch_id
        )


class MissingValueMonitor(_DailyMetricsTable):
    """Tracks ``n_arrivals``, ``n_missing`` and a ``too_sparse`` flag per day and feature."""

    state_settings = ROCKSDB_STATE_STORE_CONFIG

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        features: Sequence[str],
        max_missing_ratio: float = MAX_MISSING_SHARE,
    ):
        super().__init__(spark, folder, "feature")
        self.features = list(features)
        self.max_missing_share = max_missing_ratio

    def start(
        self,
        arrivals_df: DataFrame,
        interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the monitor. Arrivals are dated by ``collected_at``, falling back to ``received_at``."""
        sample_day = utc_date(F.coalesce("collected_at", "received_at"))
        dated_df = arrivals_df.withColumn("sample_day", sample_day)
        values_df = select_finite_doubles(
            dated_df, self.features, keep=[ARRIVAL_KEY, "sample_day"]
        )
        counts_df = (
            melt(
                values_df.dropDuplicates([ARRIVAL_KEY]),
                ["sample_day"],
                self.features,
                "value",
            )
            .groupBy("sample_day", "feature")
            .agg(
                F.count("*").alias("n_arrivals"),
                F.count_if(F.isnull("value")).alias("n_missing"),
            )
        )
        too_sparse = F.col("n_missing") / F.col("n_arrivals") > self.max_missing_share
        return self._start(
            counts_df.withColumn("too_sparse", too_sparse), interval, partitions
        )


class ClusterMonitor(_DailyMetricsTable):
    """Tracks ``size`` and ``mean_log_likelihood`` per day and cluster."""

    def __init__(self, spark: SparkSession, folder: str, mixture: Mixture):
        super().__init__(spark, folder, "cluster")
        self.mixture = mixture

    def start(
        self,
        points_df: DataFrame,
        interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start monitoring a stream of ``vector`` and ``collected_at``, skipping null timestamps."""
        metrics_df = (
            self.mixture.predict(points_df.filter("collected_at IS NOT NULL"))
            .groupBy(utc_date(F.col("collected_at")).alias("sample_day"), "cluster")
            .agg(
                F.count("*").alias("size"),
                F.avg("log_likelihood").alias("mean_log_likelihood"),
            )
        )
        return self._start(metrics_df, interval, partitions)

"""Streaming job that updates each sample's cluster label as new results arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flockmap.functions.checks import require_columns
from flockmap.plans.sample_store import (
    ARRIVAL_KEY,
    ARRIVAL_ORDER,
    SAMPLE_KEY,
    SampleStore,
)
from flockmap.plans.scoring import StudyModels
from flockmap.session import checkpoint
from flockmap.sources.batch_tables import latest_per_key
from flockmap.streaming.runner import start_stream


class SampleLabelling:
    """Scores arrivals with pre-fitted models and upserts each sample's label under ``folder``.

    Only the latest arrival per sample is kept, so out-of-order records never overwrite newer ones.
    """

    def __init__(self, spark: SparkSession, folder: str, models: StudyModels):
        self.folder, self.models = folder, models
        self._labels = SampleStore(spark, folder)

    def start(
        self, arrivals_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint if one exists."""
        require_columns(
            arrivals_df, [SAMPLE_KEY, *ARRIVAL_ORDER, *self.models.scaler.columns]
        )
        return start_stream(arrivals_df, self._store, self.folder, interval)

    def labels(self) -> DataFrame:
        """Return the latest arrival for each sample with its :meth:`StudyModels.score` output."""
        return self._labels.current.read()

    def set_aside(self) -> DataFrame:
        """Return the arrivals quarantined for having a null sample key."""
        return self._labels.set_aside.read().dropDuplicates([ARRIVAL_KEY])

    def _store(self, arrivals_df: DataFrame, batch_id: int) -> None:
        self._labels.keep_anonymous(arrivals_df, batch_id)
        valid_df = arrivals_df.filter(f"{SAMPLE_KEY} IS NOT NULL")
        latest_df = checkpoint(latest_per_key(valid_df, [SAMPLE_KEY], ARRIVAL_ORDER))
        scored_df = self.models.score(
            latest_df, ARRIVAL_KEY, keep=(SAMPLE_KEY, "received_at")
        )
        self._labels.current.upsert(scored_df, batch_id)

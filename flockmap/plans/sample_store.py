"""Incremental upserts of new and corrected results into the sample table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flockmap.sources.batch_tables import BatchTable, UpsertTable

SAMPLE_KEY = "sample_id"
ARRIVAL_KEY = "arrival_id"
# The arrival that sorts last by these columns is the sample's current record.
ARRIVAL_ORDER = ("received_at", ARRIVAL_KEY)


class SampleStore:
    """Stores the latest row per sample in ``current`` and null-key arrivals in ``set_aside``."""

    def __init__(self, spark: SparkSession, path: str):
        self.current = UpsertTable(
            spark, f"{path}/current", [SAMPLE_KEY], ARRIVAL_ORDER
        )
        self.set_aside = BatchTable(spark, f"{path}/set_aside")

    def create(self, samples: DataFrame) -> None:
        """Initialize the table from deduplicated samples.

        The arrival columns are set to null, so any arrival supersedes the initial row.
        """
        null_arrival_cols = (
            f"bigint(NULL) AS {ARRIVAL_KEY}",
            "timestamp(NULL) AS received_at",
        )
        self.current.create(samples.selectExpr("*", *null_arrival_cols))

    def merge(self, arrivals: DataFrame, batch_id: int) -> None:
        """Upsert the latest arrival for each sample, replacing the entire row on a match."""
        self.keep_anonymous(arrivals, batch_id)
        self.current.upsert(arrivals.filter(f"{SAMPLE_KEY} IS NOT NULL"), batch_id)

    def keep_anonymous(self, arrivals: DataFrame, batch_id: int) -> None:
        """Quarantine arrivals with a null sample ID in ``set_aside``."""
        self.set_aside.append(arrivals.filter(f"{SAMPLE_KEY} IS NULL"), batch_id)

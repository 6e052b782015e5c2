"""Shared helpers for Structured Streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader that loads at most ``files_per_batch`` new files per trigger."""
    reader = spark.readStream.option("recursiveFileLookup", "true")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, using an explicit schema."""
    return (
        create_file_stream_reader(spark, files_per_batch).schema(schema).parquet(folder)
    )


def start_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``write_batch`` on each micro-batch. It must be idempotent, as a restart can replay one.

    The checkpoint is stored under ``folder``. The query triggers every ``interval``, such as
    ``"5 minutes"``; without an interval it processes all available input and stops.
    """
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(write_batch)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder}/progress")
        .trigger(**trigger)
        .start()
    )

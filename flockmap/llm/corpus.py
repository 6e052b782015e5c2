"""Shared helpers for corpus operators: row keys, size-bounded batches and skew-tolerant joins."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flockmap.functions.arrays import slices_by_size
from flockmap.operators.blocks import Columns
from flockmap.operators.joins import join_lookup
from flockmap.session import checkpoint, ship_package

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_KEY_FIELD = "row struct<unnumbered: boolean, doc_id: bigint, variant: bigint>"
BATCH_BYTES = 4 << 20
ROWS_PER_SALT = 256
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_key() -> Column:
    """Build a non-null ``row`` key that sorts by id and distinguishes texts with the same id."""
    doc_id = F.col("doc_id").cast("bigint")
    return F.struct(
        doc_id.isNull().alias("unnumbered"),
        doc_id.alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("variant"),
    ).alias("row")


def select_keyed_bytes(documents: DataFrame) -> DataFrame:
    """Select the ``row`` key and the UTF-8 encoded ``text``."""
    return documents.select(row_key(), text_or_empty().cast("binary").alias("text"))


def wrap_in_struct(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Wrap each row in a ``document`` struct to avoid name collisions with ``extra_columns``."""
    return documents.select(F.struct("*").alias("document"), *extra_columns)


def text_slices(
    rows: pa.RecordBatch | pa.Table, most_bytes: int = BATCH_BYTES
) -> Iterator:
    """Yield consecutive slices holding about ``most_bytes`` of ``text``, or one oversized text."""
    for row_slice in slices_by_size(
        pc.binary_length(rows["text"]).to_numpy(), most_bytes
    ):
        yield rows[row_slice]


def configure_text_processing(spark: SparkSession) -> None:
    """Ship the package and limit the Arrow batch size, unless the session already sets a limit.

    By default a batch can hold 64 MB of text, and each task keeps several off-heap copies of it.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(BATCH_BYTES))


def use_shared_allocator() -> None:
    """Share the system allocator between Arrow and NumPy to reduce this worker's peak memory."""
    pa.set_memory_pool(pa.system_memory_pool())


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each partition's Arrow batches through ``func``, which yields the output columns."""
    configure_text_processing(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        use_shared_allocator()
        for columns in func(batches):
            columns_by_name = dict(zip(arrow_schema.names, columns, strict=True))
            yield from pa.table(columns_by_name, schema=arrow_schema).to_batches()

    return df.mapInArrow(process_partition, spark_schema)


def map_text_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to batches bounded by the byte size of ``text``, without a shuffle."""

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield from map(func, text_slices(batch))

    return map_partitions(df, process_slices, schema)


def join_groups(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``groups`` onto their member ``rows``, salting large groups to handle skew.

    ``groups`` has one row per group, with its size in ``group_rows``. It grows with the corpus, so
    it is never broadcast.
    """
    return join_lookup(
        rows, groups, keys, how, broadcast_bytes=0, lane_rows=ROWS_PER_SALT
    )


def mark_first_per_group(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept``, flagging one smallest ``row`` per group."""
    # The serial column only breaks ties between rows with the same id and text.
    df = checkpoint(df.withColumn("serial", F.monotonically_increasing_id()))
    groups = df.groupBy(*keys).agg(
        F.count("*").alias("group_rows"),
        F.min(F.struct("row", "serial")).alias("first"),
    )
    return join_groups(df, groups, keys).select(
        *df.drop("serial").columns,
        F.col("first.row.doc_id").alias("keep_id"),
        F.col("group_rows").alias("group_size"),
        (F.col("serial") == F.col("first.serial")).alias("kept"),
    )


def filter_kept_documents(documents: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return all columns of the documents flagged as ``kept``, deduplicated by ``row`` key."""
    other_columns = F.col("document").dropFields("text").cast("string")
    row_number = F.row_number().over(Window.partitionBy("row").orderBy(other_columns))
    # Match the key types exactly so that the join reuses the window's shuffle of the texts.
    join_key = row_key().cast(keep_flags.schema["row"].dataType).alias("row")
    deduplicated = (
        wrap_in_struct(documents, join_key)
        .withColumn("copy", row_number)
        .where("copy = 1")
    )
    return deduplicated.join(
        keep_flags.where("kept").select("row"), "row", "left_semi"
    ).select("document.*")


def with_offsets(
    df: DataFrame, order_by: Sequence[str], **amounts: Column
) -> DataFrame:
    """Add an exclusive prefix sum column for each keyword argument, ordered by ``order_by``.

    Rows are range-partitioned evenly, so only the per-partition totals go through a single task.
    """
    partitioned = df.repartitionByRange(*order_by)
    partitioned = checkpoint(partitioned.withColumn("_range", F.spark_partition_id()))
    frame_bounds = (Window.unboundedPreceding, -1)
    preceding_partitions = Window.orderBy("_range").rowsBetween(*frame_bounds)
    preceding_rows = (
        Window.partitionBy("_range").orderBy(*order_by).rowsBetween(*frame_bounds)
    )

    def sum_over(amount: Column, window: Window) -> Column:
        return F.coalesce(F.sum(amount).over(window), F.lit(0))

    totals = partitioned.groupBy("_range").agg(
        *(F.sum(x).alias(name) for name, x in amounts.items())
    )
    base_offsets = totals.withColumns(
        {name: sum_over(F.col(name), preceding_partitions) for name in amounts}
    )
    offsets = {
        name: F.col(name) + sum_over(x, preceding_rows) for name, x in amounts.items()
    }
    return (
        partitioned.join(F.broadcast(base_offsets), "_range")
        .withColumns(offsets)
        .drop("_range")
    )

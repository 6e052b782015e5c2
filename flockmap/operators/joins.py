"""Skew-aware joins of per-group results back onto their source rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField

from flockmap.functions.columns import quote_identifier
from flockmap.session import checkpoint

BROADCAST_BYTES = 64 << 20
ROWS_PER_SALT = 1_000_000
MAX_HOT_KEYS = 100_000


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    broadcast_bytes: int = BROADCAST_BYTES,
    lane_rows: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join ``lookup``, whose ``group_rows`` column holds the row count per key, onto ``rows``.

    A lookup with an estimated size of at most ``broadcast_bytes`` is broadcast to avoid shuffling
    ``rows``. A larger one uses a shuffle join with hot keys salted into buckets of about
    ``lane_rows`` rows. Rows with a null join key never match and are spread across partitions.
    """
    join_keys = list(join_keys)
    lookup = checkpoint(lookup)
    row_bytes_sql = " + ".join(map(_estimated_bytes_sql, lookup.schema))
    n_bytes, total_rows = lookup.selectExpr(
        f"sum({row_bytes_sql})", "sum(group_rows)"
    ).first()
    if (n_bytes or 0) <= broadcast_bytes:
        return rows.join(F.broadcast(lookup), join_keys, how)

    # Scale the salt bucket size with the row count to bound the number of hot keys.
    lane_rows = max(lane_rows, math.ceil(total_rows / MAX_HOT_KEYS))
    n_salts = F.greatest(F.ceil(F.col("group_rows") / lane_rows), F.lit(1))
    hot_keys = lookup.select(
        *map(quote_identifier, join_keys), n_salts.alias("_lanes")
    ).filter("_lanes > 1")
    # Include the source partition ID in the hash so duplicate rows also spread across salts.
    row_hash = F.xxhash64(F.spark_partition_id(), *map(quote_identifier, rows.columns))
    has_null_key = F.expr(
        " OR ".join(f"{quote_identifier(key)} IS NULL" for key in join_keys)
    )
    salt = F.when(has_null_key, row_hash).otherwise(
        F.pmod(row_hash, F.coalesce("_lanes", F.lit(1)))
    )
    salted_rows = rows.join(
        F.broadcast(hot_keys.distinct()), join_keys, "left"
    ).withColumn("_lane", salt)
    salted_lookup = lookup.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0).cast("bigint"), n_salts - 1))
    )
    return salted_rows.join(
        salted_lookup.hint("merge"), [*join_keys, "_lane"], how
    ).drop("_lane", "_lanes")


def _estimated_bytes_sql(field: StructField) -> str:
    """Return SQL estimating the bytes per row of a numeric, string or numeric array field."""
    if isinstance(field.dataType, StringType):
        return f"16L + coalesce(octet_length({quote_identifier(field.name)}), 0)"
    if isinstance(field.dataType, ArrayType):
        return f"24L + 8L * coalesce(array_size({quote_identifier(field.name)}), 0)"
    return "8L"

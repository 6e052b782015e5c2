"""Reader for CSV and TSV files whose headers differ in case, whitespace and column order.

Spark's CSV reader applies a single header to all files, so this module reads files as text and
joins each line to its own file's header. Multiline records are not supported, which keeps large
files splittable across tasks.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flockmap.functions.columns import quote_identifier
from flockmap.functions.text import (
    FILE_NULL_TOKENS,
    null_if_token,
    split_cells,
    string_array,
)
from flockmap.operators.joins import join_lookup
from flockmap.session import checkpoint, override_settings
from flockmap.sources.models import collect_parameters

logger = logging.getLogger(__name__)

TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
# Matches a *.tsv file (optionally compressed) or a part file in a *.tsv directory.
_TAB_SEPARATED_PATH = r"(?i)\.tsv(\.\w+|/part-[^/]*)?$"


@dataclass(frozen=True)
class DelimitedFormat:
    """Options for reading delimited files.

    ``columns`` lists the columns to select and defaults to the union of all headers. If no
    ``separator`` is set, ``*.tsv`` files are tab-delimited and all others are comma-delimited.
    """

    columns: Sequence[str] | None = None
    separator: str | None = None
    gap_tokens: Sequence[str] = FILE_NULL_TOKENS
    normalize_names: bool = True

    def __post_init__(self) -> None:
        if self.separator is not None and (
            len(self.separator) != 1 or self.separator in '"\r\n'
        ):
            raise ValueError(
                f"Cannot split cells at {self.separator!r}; give one character"
            )


@dataclass(frozen=True)
class LoadedFiles:
    """Valid ``rows`` as string columns, and ``rejected`` lines (file, line, reason, n_copies)."""

    rows: DataFrame
    rejected: DataFrame
    n_rows: int
    n_repeated: int
    n_rejected: int


def read_delimited(
    spark: SparkSession,
    path: str,
    file_format: DelimitedFormat = DelimitedFormat(),
    drop_duplicates: bool = True,
) -> LoadedFiles:
    """Load a file, or all files under a directory, into a single table of string columns."""
    # By default Spark runs one listing task per subdirectory, whose overhead outweighs the listing.
    with override_settings(
        spark,
        {_LISTING_PARALLELISM_SETTING: str(spark.sparkContext.defaultParallelism)},
    ):
        raw_lines = spark.read.format("text").options(**TEXT_OPTIONS).load(path)
    return parse_lines(lines_with_position(raw_lines), file_format, drop_duplicates)


def lines_with_position(raw_lines: DataFrame) -> DataFrame:
    """Return non-empty lines with their source ``file`` and input split offset (``position``)."""
    return raw_lines.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS position",
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
    ).filter("line != ''")


def parse_lines(
    lines: DataFrame, file_format: DelimitedFormat, drop_duplicates: bool = True
) -> LoadedFiles:
    """Parse ``file, position, line`` rows; lines with the same position must be in file order.

    Missing columns, missing trailing fields and null tokens become null. Lines with extra fields
    or an unclosed quote are rejected.
    """
    headers = checkpoint(_extract_headers(lines, file_format))
    columns = list(file_format.columns or _collect_column_names(headers))
    # Union each header with a count of -1 so it cancels out in the sum, without numbering lines.
    weighted_lines = lines.selectExpr("file", "line", "1L AS n_copies").unionByName(
        headers.selectExpr("file", "header AS line", "-1L AS n_copies")
    )
    records = checkpoint(
        _parse_records(weighted_lines, headers, columns, file_format)
        .groupBy("record", "rejection")
        .agg(F.sum("n_copies").alias("n_copies"))
        .filter("n_copies > 0")
    )
    n_distinct, n_accepted, n_rejected = records.selectExpr(
        "count(record)",
        "coalesce(sum(n_copies) FILTER (WHERE rejection IS NULL), 0)",
        "coalesce(sum(n_copies) FILTER (WHERE rejection IS NOT NULL), 0)",
    ).first()

    accepted = records.filter("rejection IS NULL")
    if not drop_duplicates:
        accepted = _expand_duplicates(accepted)
    select_exprs = [
        f"record.cell{index} AS {quote_identifier(name)}"
        for index, name in enumerate(columns)
    ]
    n_rows = n_distinct if drop_duplicates else n_accepted
    logger.info(
        "Loaded %d rows; dropped %d repeated rows and rejected %d lines",
        n_rows,
        n_accepted - n_rows,
        n_rejected,
    )
    return LoadedFiles(
        rows=accepted.selectExpr(*select_exprs),
        rejected=records.filter("rejection IS NOT NULL").select(
            "rejection.*", "n_copies"
        ),
        n_rows=n_rows,
        n_repeated=n_accepted - n_distinct,
        n_rejected=n_rejected,
    )


def _split_line(line: Column, separator: str | None) -> Column:
    if separator:
        return split_cells(line, separator)
    return F.when(F.col("tabbed"), split_cells(line, "\t")).otherwise(
        split_cells(line, ",")
    )


def _extract_headers(lines: DataFrame, file_format: DelimitedFormat) -> DataFrame:
    """Return one row per file with its header line and the parsed column ``names``."""
    names = _split_line(F.col("header"), file_format.separator)
    if file_format.normalize_names:
        names = F.transform(
            names, lambda name: F.lower(F.regexp_replace(name, r"^\s+|\s+$", ""))
        )
    return (
        lines.withColumn(
            "position", F.struct("position", F.monotonically_increasing_id())
        )
        .groupBy("file")
        .agg(
            F.min_by("line", "position").alias("header"),
            F.count("*").alias("group_rows"),
        )
        .withColumn("tabbed", F.col("file").rlike(_TAB_SEPARATED_PATH))
        .withColumn("names", names)
    )


def _collect_column_names(headers: DataFrame) -> list[str]:
    """Collect the distinct column names, ordered by lowest index in any header, then by name."""
    column_indices = (
        headers.select(F.posexplode("names").alias("place", "name"))
        .filter("name != ''")
        .groupBy("name")
        .agg(F.min("place").alias("place"))
        .select("place", "name")
    )
    columns = [
        name for _, name in sorted(collect_parameters(column_indices, "column names"))
    ]
    if not columns:
        raise ValueError("The input holds no file with a header")
    return columns


def _parse_records(
    lines: DataFrame,
    headers: DataFrame,
    columns: Sequence[str],
    file_format: DelimitedFormat,
) -> DataFrame:
    """Parse each line into a ``record`` in ``columns`` order, or a ``rejection`` if malformed."""
    column_indices = F.transform(
        string_array(columns),
        lambda name: F.array_position("names", name).cast("int") - 1,
    )
    file_layouts = headers.select(
        "file",
        "group_rows",
        "tabbed",
        F.array_size("names").alias("width"),
        column_indices.alias("places"),
    )
    rejection_reason = F.expr("""CASE WHEN cells IS NULL THEN 'unclosed quote'
                WHEN width IS NULL THEN 'unclosed quote in the header'
                WHEN size(cells) > width THEN 'surplus cells' END""")
    fields = [
        null_if_token(F.expr(f"get(cells, places[{index}])"), file_format.gap_tokens)
        for index in range(len(columns))
    ]
    record = F.struct(
        *(field.alias(f"cell{index}") for index, field in enumerate(fields))
    )
    return (
        join_lookup(lines, file_layouts, ["file"], "inner")
        .withColumn("cells", _split_line(F.col("line"), file_format.separator))
        .withColumn("reason", rejection_reason)
        .select(
            F.when(F.col("reason").isNull(), record).alias("record"),
            F.expr("IF(reason IS NULL, NULL, struct(file, line, reason)) AS rejection"),
            "n_copies",
        )
    )


def _expand_duplicates(records: DataFrame, chunk_size: int = 10_000) -> DataFrame:
    """Replicate each record ``n_copies`` times, repartitioning in chunks to avoid skew."""
    chunks = records.withColumn(
        "first", F.expr(f"explode(sequence(1, n_copies, {chunk_size}))")
    )
    return chunks.repartition("record", "first").withColumn(
        "copy",
        F.expr(f"explode(sequence(first, least(first + {chunk_size - 1}, n_copies)))"),
    )

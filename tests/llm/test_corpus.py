"""Tests for the shared corpus helpers under data skew and task failures."""

from pathlib import Path

import numpy as np
from pyspark import TaskContext
from pyspark.sql import functions as F

from flockmap.llm.corpus import join_groups, map_partitions, with_offsets
from flockmap.session import override_settings
from flockmap.sources.task_files import get_part_file_name, open_atomic_output

FIXED_PARTITIONS_CONFIG = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.enabled": "false",
}


def create_skewed_df(spark):
    return spark.range(60_000).selectExpr("id", "IF(id % 3 = 0, -1, id DIV 4) AS key")


def test_join_spreads_skewed_key_across_partitions(spark):
    skewed_df = create_skewed_df(spark)
    with override_settings(spark, FIXED_PARTITIONS_CONFIG):
        groups_df = skewed_df.groupBy("key").agg(F.count("*").alias("group_rows"))
        partition_sizes = (
            join_groups(skewed_df, groups_df, ["key"])
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert (
        sum(size for _, size in partition_sizes) == 60_000
        and max(size for _, size in partition_sizes) < 5_000
    )


def test_offsets_are_prefix_sums_across_range_partitions(spark):
    with override_settings(spark, FIXED_PARTITIONS_CONFIG):
        offsets_df = with_offsets(
            create_skewed_df(spark), ["key", "id"], before=F.col("id")
        )
        actual = offsets_df.toArrow().sort_by(
            [("key", "ascending"), ("id", "ascending")]
        )
    assert np.array_equal(actual["before"], np.cumsum(actual["id"]) - actual["id"])


def test_atomic_output_commits_only_the_successful_task_attempt(spark, folder):
    def write_partition(batches):
        with open_atomic_output(folder, get_part_file_name(0, ".bin")) as stream:
            stream.write(b"%d rows" % sum(map(len, batches)))
            if not TaskContext.get().attemptNumber():
                raise ConnectionError
            stream.write(b", complete")
        yield [[1]]

    assert (
        map_partitions(spark.range(0, 6, 1, 2), write_partition, "n int").count() == 2
    )
    assert [path.read_bytes() for path in Path(folder).glob("*.bin")] == [
        b"3 rows, complete"
    ] * 2

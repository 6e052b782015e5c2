"""Tests for the shared directory and for deterministic sums under task retries and repartitioning."""

import gc
import mmap
import time
from dataclasses import replace
from fractions import Fraction
from functools import partial
from pathlib import Path
from statistics import pstdev
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark import TaskContext

from flockmap.operators.blocks import RowBlocks, map_slots
from flockmap.operators.moments import Moments, column_moments
from flockmap.session import (
    SHUFFLE_CLEANUP_SETTING,
    checkpoint,
    checkpoint_scope,
    scratch_folder,
    shared_folder,
    checkpoint_parquet,
)
from tests.support.frames import (
    generate_blobs,
    create_features_df,
    shuffle_and_repartition,
    create_vectors_df,
)


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = scratch_folder(spark, "work")
    second = scratch_folder(spark, "work")
    assert first != second and first.startswith(spark.sparkContext.getCheckpointDir())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_totals_are_identical_after_task_retries_and_cache_loss(spark):
    def flaky_sum(_, block):
        context = TaskContext.get()
        if context.partitionId() % 2 and not context.attemptNumber():
            raise ConnectionError
        return block["vector"].sum(axis=0)

    df = create_vectors_df(spark, generate_blobs(3000, 3)[0])
    baseline_blocks = RowBlocks.pack(df, most_rows=50)
    expected = baseline_blocks.total(lambda _, block: block["vector"].sum(axis=0))
    with RowBlocks.pack(shuffle_and_repartition(df), most_rows=50) as blocks:
        assert np.array_equal(blocks.total(flaky_sum)[0], expected[0])
        spark.catalog.clearCache()
        assert np.array_equal(blocks.total(flaky_sum)[0], expected[0])


def test_deterministic_moments_are_exact(spark):
    normal = np.random.default_rng(0).standard_normal(3000)
    cancelling = np.concatenate([[1e20, -1e20, 5e-324, 0.0], normal[4:]])
    large_offset = 1e9 + normal * 1e-5
    large_scale = normal * 1e300
    constant = np.full(3000, 0.1)
    values = np.column_stack([normal, cancelling, large_offset, large_scale, constant])
    df, columns = create_features_df(
        spark, np.column_stack([values, [np.nan, np.inf] * 1500])
    )
    actual = column_moments(df, columns, repeatable=True)
    assert actual == column_moments(
        shuffle_and_repartition(df), columns, repeatable=True
    )
    assert actual[columns[-1]] == Moments()
    for name, column in zip(columns, values.T.tolist()):
        mean = float(sum(map(Fraction, column)) / 3000)
        stddev = pytest.approx(pstdev(column), rel=1e-15, abs=0)
        assert actual[name] == (3000, mean, stddev, min(column), max(column))


def test_checkpoint_scope_deletes_only_its_own_superseded_checkpoints(spark):
    def list_checkpoint_paths():
        return set(Path(urlparse(shared_folder(spark)).path).iterdir())

    unscoped_df = checkpoint(spark.range(3))
    with checkpoint_scope():
        outer_df = checkpoint(spark.range(4))
        paths_before = list_checkpoint_paths()
        with checkpoint_scope() as keep_only:
            step_dfs = [checkpoint(unscoped_df), checkpoint_parquet(outer_df, "step")]
            keep_only(final_df := checkpoint(step_dfs[0].union(step_dfs[1])))
    assert len(list_checkpoint_paths() - paths_before) == 1
    assert (unscoped_df.count(), outer_df.count(), final_df.count()) == (3, 4, 7)


@pytest.mark.parametrize(
    "write", [checkpoint, partial(checkpoint_parquet, label="rows")]
)
def test_checkpoint_cleans_up_shuffle_files(spark, write):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )

    def list_shuffle_files():
        listings = (
            names for local_dir in local_dirs for _, _, names in Path(local_dir).walk()
        )
        return {
            name for names in listings for name in names if name.startswith("shuffle")
        }

    files_before = list_shuffle_files()
    df = spark.range(1000).repartition(3)
    checkpointed_df = write(df)
    deadline = time.monotonic() + 10
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert (
        not list_shuffle_files() - files_before
        and checkpointed_df.count() == df.count() == 1000
    )
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"


def test_aggregation_deserializes_one_block_at_a_time(spark):
    def count_blocks_in_memory(*_):
        return sum(
            isinstance(obj, dict) and "unpacked" in obj for obj in gc.get_objects()
        )

    df = create_vectors_df(spark, generate_blobs(200, 3)[0])
    blocks = RowBlocks.pack(
        df, n_blocks=6, prepare=lambda block: block | {"unpacked": []}
    )
    assert replace(blocks, frame=blocks.frame.coalesce(1)).total(
        count_blocks_in_memory, max
    ) == {0: 1}


def test_worker_releases_freed_memory_after_large_slot(spark):
    retained_arrays = []

    def measure_rss_then_allocate(slot, _):
        rss_mb = (
            int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE / 1e6
        )
        # The retained array sits above the freed ones on the heap, so the allocator holds their memory too.
        retained_arrays.append([np.ones(10_000) for _ in range(2_000)][-1])
        return [[slot], [rss_mb]]

    df = spark.range(2).selectExpr("int(id) AS slot", "repeat('x', 5000000) AS load")
    rss_by_slot = dict(
        map_slots(
            df, 1, measure_rss_then_allocate, "slot int, resident double"
        ).collect()
    )
    assert rss_by_slot[1] < rss_by_slot[0] + 80


def test_worker_receives_one_large_block_at_a_time(spark):
    block_sizes = []

    def record_block(block):
        block_sizes.append(len(block["id"]))
        return {"number": len(block_sizes)}

    blocks = RowBlocks.pack(spark.range(200_000), n_blocks=24, prepare=record_block)
    assert blocks.total(lambda _, block: np.array([1, block["number"]]))[
        0
    ].tolist() == [24, 24]

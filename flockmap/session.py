"""Spark session setup and checkpointing of intermediate results to shared storage."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from importlib import resources
from importlib.resources.abc import Traversable
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from flockmap.sources import files

ADAPTIVE_SETTING = "spark.sql.adaptive.enabled"
CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every Column costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()
_cleanup_lock = threading.Lock()
_previous_cleanup_settings: dict[SparkSession, list[str]] = {}
# The (DataFrame, path) pairs checkpointed by this thread inside checkpoint_scope.
_tracked_checkpoints: ContextVar[list[tuple[DataFrame, str]] | None] = ContextVar(
    "written", default=None
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName("flockmap")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def shared_folder(spark: SparkSession) -> str:
    """Return the application's directory under ``spark.checkpoint.dir``, shared by all executors.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="flockmap-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame, keep_partitioning: bool = False) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage so that it survives executor loss.

    ``keep_partitioning`` preserves the output partitioning so downstream plans can avoid a shuffle.
    """
    shared_folder(frame.sparkSession)
    with _eager_shuffle_cleanup(frame.sparkSession):
        # A DataFrame captures the shuffle cleanup setting at creation, so create a new one.
        frame = frame.select("*")
        if keep_partitioning:
            # AQE plans do not report their output partitioning. The setting is only read during
            # planning, so disable it just for that step.
            with _cleanup_lock, override_settings(
                frame.sparkSession, {ADAPTIVE_SETTING: "false"}
            ):
                frame._jdf.queryExecution().executedPlan()
        result = frame.checkpoint()
    if (checkpoints := _tracked_checkpoints.get()) is not None:
        checkpoints.append(
            (result, result._jdf.logicalPlan().rdd().getCheckpointFile().get())
        )
    return result


def checkpoint_parquet(frame: DataFrame, label: str) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet for smaller files and column pruning on read."""
    path = scratch_folder(frame.sparkSession, label)
    with _eager_shuffle_cleanup(frame.sparkSession):
        frame.write.parquet(path, compression="zstd")
    result = frame.sparkSession.read.schema(frame.schema).parquet(path)
    if (checkpoints := _tracked_checkpoints.get()) is not None:
        checkpoints.append((result, path))
    return result


@contextmanager
def checkpoint_scope() -> Iterator[Callable[..., None]]:
    """Track checkpoints so that stale ones can be deleted. Yields ``keep_only(*frames)``, which
    deletes everything that :func:`checkpoint` and :func:`checkpoint_parquet` have written in this
    thread since entering the scope, except for ``frames``."""
    checkpoints = _tracked_checkpoints.get()
    token = _tracked_checkpoints.set(
        checkpoints := [] if checkpoints is None else checkpoints
    )
    outer_scope_paths = {path for _, path in checkpoints}

    def keep_only(*frames: DataFrame) -> None:
        for index, (frame, path) in reversed(list(enumerate(checkpoints))):
            if path not in outer_scope_paths and not any(
                frame is retained for retained in frames
            ):
                spark = frame.sparkSession
                hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
                hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                    hadoop_path, True
                )
                del checkpoints[index]

    try:
        yield keep_only
    finally:
        _tracked_checkpoints.reset(token)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when an action completes instead of waiting for garbage
    collection. The last thread to exit restores the original setting."""
    with _cleanup_lock:
        _previous_cleanup_settings.setdefault(spark, []).append(
            spark.conf.get(SHUFFLE_CLEANUP_SETTING)
        )
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(
                SHUFFLE_CLEANUP_SETTING, _previous_cleanup_settings[spark].pop()
            )
            if not _previous_cleanup_settings[spark]:
                del _previous_cleanup_settings[spark]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the executors' Python workers, once per application."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            _add_sources(archive, resources.files(__package__), __package__)
        path = f"{scratch_folder(spark, __package__)}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)


def _add_sources(
    archive: zipfile.ZipFile, source_dir: Traversable, prefix: str
) -> None:
    for entry in source_dir.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())

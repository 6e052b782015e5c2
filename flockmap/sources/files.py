"""Helpers for small files and versioned directories on any Hadoop-compatible file system.

Outputs are never deleted. Each rewrite goes to a new directory (``v2``, ``v3`` and so on) that
becomes current only once it is complete, so a failed rewrite causes no data loss.
"""

from __future__ import annotations

import json
import re
from typing import Any

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
_VERSION_PATTERN = re.compile(rf"/v(\d+)(?:/{SUCCESS_MARKER})?$")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, so tasks resolve it the same way as the driver."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def create_empty_folder(spark: SparkSession, path: str) -> str:
    """Create a directory and return its qualified URI. Raise if it exists and is not empty."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path)):
        raise FileExistsError(f"{path} is not empty")
    fs.mkdirs(hadoop_path)
    return qualify_path(spark, path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory. The target must not already exist."""
    (fs, source_path), (_, target_path) = _get_filesystem_and_path(
        spark, source
    ), _get_filesystem_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not rename {source} to {target}")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a path or glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains Spark's success marker."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def next_version(spark: SparkSession, folder: str, after: str | None = None) -> str:
    """Return the version name following ``after`` and all existing versions, complete or not."""
    return f"v{_highest_version([f'/{after}', *glob_paths(spark, f'{folder}/v*')]) + 1}"


def current_version(spark: SparkSession, folder: str) -> str | None:
    """Return the name of the latest complete version, or None if there is none."""
    version_number = _highest_version(
        glob_paths(spark, f"{folder}/v*/{SUCCESS_MARKER}")
    )
    return f"v{version_number}" if version_number else None


def _highest_version(paths: list[str]) -> int:
    return max(
        (int(match[1]) for path in paths if (match := _VERSION_PATTERN.search(path))),
        default=0,
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to ``path``, overwriting any existing file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"No file at {path}")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write one indented JSON document."""
    write_bytes(spark, path, json.dumps(document, indent=2).encode("utf-8"))


def read_json(spark: SparkSession, path: str) -> Any:
    """Read one JSON document."""
    return json.loads(read_text(spark, path))

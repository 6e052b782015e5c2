"""Binary files that tasks write and read on shared storage: a mounted folder, HDFS, S3 or GCS."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext


def get_part_file_name(number: int, suffix: str) -> str:
    """The name of the running task's ``number``-th file. Names sort by partition, then number."""
    return f"part-{TaskContext.get().partitionId():08d}-{number:06d}{suffix}"


@contextmanager
def open_atomic_output(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """A stream whose content appears under ``name`` only once it is complete.

    An attempt that is lost leaves a hidden draft, and its retry publishes under the same name.
    """
    file_system, path = _resolve_filesystem(folder)
    file_system.create_dir(path)
    draft = f"{path}/.{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(
        draft, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(draft, f"{path}/{name}")


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file for random access."""
    file_system, path = _resolve_filesystem(folder)
    return file_system.open_input_file(f"{path}/{name}")


def _resolve_filesystem(address: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", address), safe=":/@"))

"""Direct file I/O from tasks, for formats that Spark has no reader or writer for.

Locations must be absolute and include a URI scheme; see ``folders.qualify_path``.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


@contextmanager
def creating(location: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically so that a task can be retried safely."""
    filesystem, path = _resolve_filesystem(location)
    parent_dir = path.rpartition("/")[0]
    # Readers skip dot-prefixed files, so a failed task never exposes a partial write.
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(temp_path) as file:
        yield file
    filesystem.move(temp_path, path)


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access binary reads."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith("file:"):
        return fs.LocalFileSystem(), location.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))

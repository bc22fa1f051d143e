"""Plain files in the cluster's shared folder, written and read by tasks through the folder's own file system."""

from __future__ import annotations

import pyarrow as pa
from pyarrow import fs


def at(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


def create(uri: str) -> pa.NativeFile:
    """A new file for writing, as it is whatever its name ends in; missing folders are made."""
    system, path = at(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path, compression=None)


def read_range(uri: str, start: int, length: int) -> bytes:
    system, path = at(uri)
    with system.open_input_file(path) as file:
        return file.read_at(length, start)


def open_stream(uri: str) -> pa.NativeFile:
    system, path = at(uri)
    return system.open_input_stream(path, compression=None)

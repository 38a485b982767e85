"""Files that tasks write for other tasks to read, on any filesystem PyArrow reaches."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The filesystem and the path on it of a URI or an absolute local path."""
    # Hadoop writes local URIs with one slash.
    return fs.FileSystem.from_uri(uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and not uri.startswith("file:///") else uri)


@contextmanager
def new_file(folder: str, suffix: str) -> Iterator[tuple[str, pa.NativeFile]]:
    """A new file in the folder and its URI.

    Every attempt of a task writes files of its own names and returns them as rows. Spark takes the rows of
    one attempt only, so the files of lost or repeated attempts are never read.
    """
    filesystem, path = locate(folder)
    filesystem.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    with filesystem.open_output_stream(f"{path}/{name}", compression=None) as out:
        yield f"{folder.rstrip('/')}/{name}", out


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = locate(uri)
    return filesystem.open_input_stream(path, compression=None)

"""Files that tasks write to and read from the cluster's shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyarrow import fs


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` and the path in it; ``file:/x`` and plain paths are accepted."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri)


def write_file(folder: str, name: str, parts: Iterable[bytes]) -> str:
    """Write a file under a name of its own, then move it into place, so that a failed task leaves no half file.

    A repeated task replaces the file with the same content.
    """
    store, path = open_store(folder)
    store.create_dir(path, recursive=True)
    unfinished = f"{path}/.{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(unfinished, compression=None) as out:
        for part in parts:
            out.write(part)
    store.move(unfinished, f"{path}/{name}")
    return f"{folder}/{name}"

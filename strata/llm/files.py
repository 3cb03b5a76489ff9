"""Binary files written and read by tasks, on any store that Arrow's file systems reach.

A task writes under a name of its own attempt and then moves the file to its final name, so a task
that runs again, on this or another executor, replaces its file instead of adding one.
"""

from __future__ import annotations

import atexit
import contextlib
import uuid
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import SparkSession

from strata.session import ensure_checkpoint_dir


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` and the path there; a path without scheme is a local one."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def scratch_folder(spark: SparkSession, kind: str) -> str:
    """A new folder beside the session's checkpoints, removed when this Python process ends."""
    folder = f"{ensure_checkpoint_dir(spark)}/{kind}-{uuid.uuid4().hex}"
    store, path = open_store(folder)
    store.create_dir(path, recursive=True)
    atexit.register(_remove, folder)
    return folder


def _remove(folder: str) -> None:
    store, path = open_store(folder)
    with contextlib.suppress(OSError):  # the session may have removed its checkpoints already
        store.delete_dir(path)


@contextlib.contextmanager
def written(path: str) -> Iterator:
    """An output stream whose file appears as ``path`` once it is complete."""
    store, final = open_store(path)
    own = f"{final}.{uuid.uuid4().hex}"
    with store.open_output_stream(own) as out:
        yield out
    store.move(own, final)

"""Files on storage that the driver and all executors share."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.fs as pafs


def open_store(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a URI or local path, and the path within it."""
    return pafs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (pafs.LocalFileSystem(), path)


def create_file(path: str) -> pa.NativeFile:
    """A new file to write to, in a folder that is made if need be."""
    store, at = open_store(path)
    store.create_dir(at.rpartition("/")[0], recursive=True)
    return store.open_output_stream(at)

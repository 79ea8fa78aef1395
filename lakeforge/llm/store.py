"""Files that tasks write to and read from the storage all executors share."""

from __future__ import annotations

import mmap
import os
import sys
import tempfile
import uuid
from urllib.parse import urlparse

from pyarrow import fs


#: Names that Spark's connectors have for stores, and those that Arrow has for them.
SCHEMES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI; one without a scheme is a shared local path.

    Access to object stores is configured as for Arrow: by the environment of the executors.
    """
    parts = urlparse(uri)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), parts.path
    if parts.scheme == "dbfs":  # mounted on every machine
        return fs.LocalFileSystem(), f"/dbfs{parts.path}"
    return fs.FileSystem.from_uri(parts._replace(scheme=SCHEMES.get(parts.scheme, parts.scheme)).geturl())


def write_file(uri: str, *parts: bytes) -> None:
    """Write a whole file under a hidden name, then move it into place, so that none is seen half-written."""
    store, path = open_store(uri)
    folder, _, name = path.rpartition("/")
    store.create_dir(folder, recursive=True)
    hidden = f"{folder}/.{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(hidden) as out:
        for part in parts:
            out.write(part)
    store.move(hidden, path)


def _map(file: int) -> mmap.mmap:
    """Map an open file; where Python can, without holding it open, for a model may have thousands."""
    return mmap.mmap(file, 0, access=mmap.ACCESS_READ, **({"trackfd": False} if sys.version_info >= (3, 13) else {}))


def map_file(uri: str) -> mmap.mmap | bytes:
    """Map a file into memory, where all workers of a machine share its pages.

    A file in a store that can't be mapped is first copied to an unnamed local file, which the
    system frees with the worker.
    """
    store, path = open_store(uri)
    if isinstance(store, fs.LocalFileSystem):
        with open(path, "rb") as file:
            return _map(file.fileno()) if os.fstat(file.fileno()).st_size else b""
    with tempfile.TemporaryFile() as copy, store.open_input_stream(path) as given:
        while part := given.read(1 << 24):
            copy.write(part)
        copy.flush()
        return _map(copy.fileno()) if copy.tell() else b""

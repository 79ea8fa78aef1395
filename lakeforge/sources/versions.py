"""Table folders that change by adding a folder, so that a failed write harms nothing.

Every write puts its files into a new subfolder, ``_v000001`` and so on, and then adds a note to
it, which says how the table is laid out and which subfolder holds each of its partitions. The
newest note tells what the table holds. Files are written once and never moved or changed, and
whatever breaks off a write, the table keeps its contents. Only one job may write to a table at
a time.

Subfolders that nothing reads any more are deleted if this process made them. Those of earlier
processes stay for :func:`unused_folders` to list.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

NOTE = "_note.json"
#: How Spark names the folder of rows whose partition column is NULL.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_made_here: set[str] = set()


def file_system(spark: SparkSession, path: str):
    """Hadoop file system and path object of a path."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created in the current run."""
    fs, p = file_system(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


@dataclass(frozen=True)
class Layout:
    """How a table's files are laid out: in folders by a column, or in buckets."""

    partition_by: str | None = None
    buckets: int | None = None
    bucket_by: list[str] = field(default_factory=list)
    #: A key column, and how many consecutive values of it share a partition.
    slice_by: str | None = None
    slice_width: int | None = None


@dataclass(frozen=True)
class Contents:
    """What a table folder holds: one folder, or one for each partition."""

    version: int
    schema: StructType
    layout: Layout
    whole: str | None
    partitions: dict[str, str]

    @property
    def folders(self) -> list[str]:
        return [self.whole] if self.whole else list(self.partitions.values())


def _names(spark: SparkSession, path: str) -> list[str]:
    fs, p = file_system(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def _versions(spark: SparkSession, path: str) -> list[str]:
    """Subfolders of all writes, finished or not, oldest first."""
    return [n for n in _names(spark, path) if n.startswith("_v") and n[2:].isdigit()]


def partition_value(name: str) -> str | None:
    """The value in a partition folder's name, as text."""
    value = unquote(name.partition("=")[2])
    return None if value == NULL_PARTITION else value


def new_folder(spark: SparkSession, path: str) -> str:
    """Where the next write to a table puts its files."""
    last = max((int(n[2:]) for n in _versions(spark, path)), default=0)
    folder = f"{path.rstrip('/')}/_v{last + 1:06d}"
    _made_here.add(folder)
    return folder


def publish(spark: SparkSession, folder: str, schema: StructType, layout: Layout = Layout(),
            replaced: list[str] | None = None) -> None:
    """Make a finished write count.

    ``replaced`` names the partitions that it replaces, those that are left empty included; the
    others stay where they are. None replaces the whole table. The note appears under its name
    only when it is whole.
    """
    path, _, version = folder.rpartition("/")
    partitions = {}
    if replaced is not None:
        partitions = {n: f.split("/")[-2] for n, f in contents(spark, path).partitions.items() if n not in replaced}
    if layout.partition_by:
        partitions |= {n: version for n in _names(spark, folder) if "=" in n}
    fs, target = file_system(spark, f"{folder}/{NOTE}")
    _, draft = file_system(spark, f"{folder}/_draft.json")
    out = fs.create(draft, True)
    try:
        out.write(bytearray(json.dumps(
            {"schema": schema.jsonValue(), "layout": layout.__dict__, "partitions": partitions}).encode()))
    finally:
        out.close()
    if not fs.rename(draft, target):
        raise OSError(f"could not name {target}")


def _read_note(spark: SparkSession, folder: str) -> dict | None:
    fs, p = file_system(spark, f"{folder}/{NOTE}")
    if not fs.exists(p):
        return None
    given = fs.open(p)
    try:
        return json.loads(bytes(given.readAllBytes()).decode())
    finally:
        given.close()


def contents(spark: SparkSession, path: str) -> Contents | None:
    """What the table in ``path`` holds now; None if no write to it was ever finished."""
    path = path.rstrip("/")
    for version in reversed(_versions(spark, path)):
        note = _read_note(spark, f"{path}/{version}")
        if note:
            layout = Layout(**note["layout"])
            schema = StructType.fromJson(note["schema"])
            return Contents(int(version[2:]), schema, layout, None if layout.partition_by else f"{path}/{version}",
                            {name: f"{path}/{v}/{name}" for name, v in note["partitions"].items()})
    return None


def unused_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders under a table folder that its contents don't need: older versions and broken-off writes."""
    path, now = path.rstrip("/"), contents(spark, path)
    used = set(now.folders) if now else set()
    found = []
    for version in _versions(spark, path):
        folder = f"{path}/{version}"
        if folder in used or (now and int(version[2:]) == now.version):
            continue
        parts = [f"{folder}/{n}" for n in _names(spark, folder) if "=" in n]
        unused = [p for p in parts if p not in used]
        found += unused if len(unused) < len(parts) else [folder]
    return found


def remove_unused(spark: SparkSession, path: str) -> None:
    """Delete what :func:`unused_folders` lists, but for what earlier processes wrote."""
    for folder in unused_folders(spark, path):
        if any(folder == made or folder.startswith(f"{made}/") for made in _made_here):
            remove_own_folder(spark, folder)

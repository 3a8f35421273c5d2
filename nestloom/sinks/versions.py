"""Output that readers get whole: each version has its own folder, and a small file switches over to it.

A run writes into a folder that nobody knows of. When it is complete, a note with
the folder's name appears under the next version number, in one step. So a
stopped run leaves nothing that is read, and a reader keeps the version that they
began with. Folders are never changed or removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def _store(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration())


def versions(spark: SparkSession, root: str) -> list[int]:
    """The numbers of all published versions in the folder ``root``, rising."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    notes = _store(spark, root).globStatus(path(f"{root}/versions/version-*")) or []
    return sorted(int(note.getPath().getName().removeprefix("version-")) for note in notes)


def version_path(spark: SparkSession, root: str, version: int | None = None) -> str:
    """The folder of a version, by default of the latest one."""
    if version is None:
        known = versions(spark, root)
        if not known:
            raise FileNotFoundError(f"nothing has been published in {root}")
        version = known[-1]
    note = spark.read.text(f"{root}/versions/version-{version:09}").first()
    return f"{root}/data/{note[0]}"


def publish(spark: SparkSession, root: str, write: Callable[[str], None]) -> int:
    """Let ``write`` fill a new folder, then make it the latest version; returns the version's number.

    The store must rename files in one step without replacing others, as HDFS
    and local disks do. If another run publishes at the same time, both get
    numbers of their own.
    """
    name = uuid.uuid4().hex
    write(f"{root}/data/{name}")
    store, path = _store(spark, root), spark._jvm.org.apache.hadoop.fs.Path
    draft = path(f"{root}/drafts/{name}")
    out = store.create(draft, False)
    out.write(bytearray(name.encode()))
    out.close()
    store.mkdirs(path(f"{root}/versions"))
    version = max(versions(spark, root), default=0)
    while True:
        version += 1
        note = path(f"{root}/versions/version-{version:09}")
        if not store.exists(note) and store.rename(draft, note):
            return version

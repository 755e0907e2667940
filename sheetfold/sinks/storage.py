"""Files on any storage that Spark can write to: listings from the driver, streams in the tasks."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def _hadoop(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there. A storage fault raises an error; it never means ``no``."""
    store, target = _hadoop(spark, path)
    return bool(store.exists(target))


def remove(spark: SparkSession, path: str) -> None:
    """Deletes a file or folder with all it holds. For paths that the same run has made."""
    store, target = _hadoop(spark, path)
    store.delete(target, True)


def sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Names in a folder with their sizes in bytes; none when the folder does not exist."""
    store, target = _hadoop(spark, folder)
    if not store.exists(target):
        return {}
    return {s.getPath().getName(): int(s.getLen()) for s in store.listStatus(target)}


def versions(spark: SparkSession, root: str, after: int = -1) -> list[int]:
    """Numbers above ``after`` of the completely written version folders ``v=<number>`` under a root."""
    found = [int(m[1]) for name in sizes(spark, root) if (m := re.fullmatch(r"v=(\d+)", name))]
    return sorted(v for v in found if v > after and exists(spark, f"{root.rstrip('/')}/v={v}/_SUCCESS"))


def task_filesystem(uri: str):
    """File system and path for reading and writing single files inside a task."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", uri))

"""Sets of tables that are rebuilt while others read them.

Every build writes a folder of its own, a version, and is published at the end by
an empty file with the version's name, which stores create in one step. Readers
take the version published last and keep it: a later build neither changes nor
removes the files that they are reading, and one that fails is never seen.
Old versions stay until whoever runs the jobs removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

PUBLISHED = "_published"


def _store(spark: SparkSession, path: str):
    """The Hadoop path object and the file system that it lies in."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def published_versions(spark: SparkSession, folder: str) -> list[str]:
    """The names of the published versions below ``folder``, oldest first."""
    path, store = _store(spark, f"{folder}/{PUBLISHED}")
    return sorted(entry.getPath().getName() for entry in store.listStatus(path)) if store.exists(path) else []


def current_version(spark: SparkSession, folder: str) -> str:
    """The folder of the version published last; an error if there is none."""
    versions = published_versions(spark, folder)
    if not versions:
        raise FileNotFoundError(f"nothing has been published in {folder}")
    return f"{folder}/{versions[-1]}"


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """A folder to write the next version to; it is published when the block ends without an error.

    Of two builds at the same time, both are published, and readers take one of them whole."""
    versions = published_versions(spark, folder)
    number = int(versions[-1].split("-")[0]) + 1 if versions else 1
    name = f"{number:08d}-{uuid.uuid4().hex[:12]}"
    yield f"{folder}/{name}"
    path, store = _store(spark, f"{folder}/{PUBLISHED}/{name}")
    store.create(path, False).close()

"""File operations through Hadoop's FileSystem API.

The lake runs where its storage is shared (HDFS, object stores, mounted
volumes), so file moves go through the same FileSystem layer Spark writes
with, never through the driver's local disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _path(spark: SparkSession, path: str):
    return _jvm(spark).org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return _path(spark, path).getFileSystem(conf)


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(_path(spark, path)))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    fs = _fs(spark, folder)
    p = _path(spark, folder)
    if not fs.exists(p):
        return []
    return [status.getPath().getName() for status in fs.listStatus(p)]


def list_matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, found in one call."""
    found = _fs(spark, pattern).globStatus(_path(spark, pattern))
    return [status.getPath().toString() for status in found or []]


def staging_folder(parent: str) -> str:
    """A new folder name beside the final output, unique to this run."""
    return f"{parent.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"


def move_replacing(spark: SparkSession, source: str, target: str) -> None:
    """Move a file to `target`, replacing a file already there in one rename."""
    move_all_replacing(spark, [(source, target)])


def move_all_replacing(spark: SparkSession, moves: list[tuple[str, str]]) -> None:
    """Move files to their targets, all on one file system, each replacing a file already there in one rename.

    On a local file system the checksum layer would carry a hidden `.crc`
    file along; the moves go through the raw local file system instead, so
    only the files themselves arrive.
    """
    if not moves:
        return
    jvm = _jvm(spark)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    # Every name looked up in the JVM is a call of its own: once for all files.
    hadoop = jvm.org.apache.hadoop.fs
    path = hadoop.Path
    if _fs(spark, moves[0][1]).getScheme() == "file":
        raw = hadoop.RawLocalFileSystem()
        raw.initialize(jvm.java.net.URI.create("file:///"), conf)
        for source, target in moves:
            if not raw.rename(path(source), path(target)):
                raise OSError(f"could not move {source} to {target}")
        return
    context = hadoop.FileContext.getFileContext(path(moves[0][1]).toUri(), conf)
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    for source, target in moves:
        context.rename(path(source), path(target), options)


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete a staging folder this run created (and only such a folder)."""
    if "/_staging-" not in folder:
        raise ValueError(f"refusing to delete {folder}: not a staging folder of this library")
    _fs(spark, folder).delete(_path(spark, folder), True)


def make_dirs(spark: SparkSession, folder: str) -> None:
    _fs(spark, folder).mkdirs(_path(spark, folder))

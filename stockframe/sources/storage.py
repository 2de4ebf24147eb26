"""Folder-level helpers on the cluster file system (any Hadoop-supported URI).

A Parquet write commits by renaming task output into place and finally
writing ``_SUCCESS``; a folder without that marker is a partial write. The
helpers below use that marker to tell finished tables from interrupted
ones, and keep table versions in numbered sub-folders so that a new version
becomes visible only once it is complete.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed write (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def delete(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written itself; a missing one is fine."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Small text file content, or None when the file does not exist."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file through the cluster file system."""
    fs, hpath = _fs(spark, path)
    stream = fs.create(hpath, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly below ``folder``."""
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def list_versions(spark: SparkSession, table_root: str) -> list[tuple[int, str, bool]]:
    """(number, path, complete) of every version folder below ``table_root``."""
    fs, hpath = _fs(spark, table_root)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        match = _VERSION.match(name)
        if status.isDirectory() and match:
            path = f"{table_root.rstrip('/')}/{name}"
            found.append((int(match.group(1)), path, is_complete(spark, path)))
    return sorted(found)


def current_version(spark: SparkSession, table_root: str) -> str | None:
    """Path of the newest complete version, or None."""
    complete = [path for _, path, done in list_versions(spark, table_root) if done]
    return complete[-1] if complete else None


def write_version(df: DataFrame, table_root: str) -> str:
    """Write ``df`` as the next version folder and return its path.

    Readers keep seeing the previous version until this write has committed;
    an interrupted write leaves an incomplete folder that readers skip.
    """
    versions = list_versions(df.sparkSession, table_root)
    number = versions[-1][0] + 1 if versions else 1
    path = f"{table_root.rstrip('/')}/v={number:06d}"
    df.write.mode("overwrite").parquet(path)
    return path

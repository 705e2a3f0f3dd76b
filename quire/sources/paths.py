"""Storage paths as Spark's file systems see them (HDFS, object stores, local disk)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system serving ``path`` and the path as a Hadoop ``Path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath))


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified form of a path, with scheme and authority, without a trailing '/'."""
    fs, hpath = file_system(spark, path)
    return str(fs.makeQualified(hpath).toString()).rstrip("/")


def arrow_file_system(path: str):
    """A pyarrow file system and the path in it, for Python code that opens files inside tasks.

    Takes local paths, ``file:`` and the schemes Spark knows; ``s3a`` and ``s3n`` are ``s3`` to
    pyarrow. Characters that a URI can't hold, such as spaces, are left as they are in the path.
    """
    from pyarrow import fs as pafs
    scheme, found, rest = path.partition(":")
    if not found or "/" in scheme:
        return pafs.LocalFileSystem(), path
    if scheme == "file":
        return pafs.LocalFileSystem(), "/" + rest.lstrip("/")
    authority, _, name = rest.removeprefix("//").partition("/")
    if scheme in ("s3a", "s3n", "s3"):
        return pafs.FileSystem.from_uri(f"s3://{authority}")[0], f"{authority}/{name}"
    return pafs.FileSystem.from_uri(f"{scheme}://{authority}/")[0], f"/{name}"

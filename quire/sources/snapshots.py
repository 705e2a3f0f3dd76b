"""Tables kept as numbered snapshots, for jobs that merge new input into existing results.

A snapshot is a Parquet folder ``<root>/v=<number>``; it counts once Spark's job commit has
written its ``_SUCCESS`` marker, so a job stopped midway leaves no visible half-written snapshot.
Readers take the highest committed number. Writing a number again replaces that snapshot, which
makes re-running a stopped merge safe.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from quire.sources.paths import file_system

_VERSION = re.compile(r"^v=(\d+)$")


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the committed snapshots under ``root``, ascending."""
    fs, hroot = file_system(spark, root)
    if not fs.exists(hroot):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for status in fs.listStatus(hroot):
        m = _VERSION.match(status.getPath().getName())
        if m and status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def latest_version(spark: SparkSession, root: str) -> int | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def snapshot_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:010d}"


def read_snapshot(spark: SparkSession, root: str, version: int | None = None) -> DataFrame | None:
    """The given snapshot, or the latest committed one; None when there is none."""
    if version is None:
        version = latest_version(spark, root)
    if version is None:
        return None
    return spark.read.parquet(snapshot_path(root, version))


def read_snapshots(spark: SparkSession, root: str, upto: int) -> DataFrame:
    """The rows of all snapshots up to the given number, for logs that each snapshot adds to."""
    return spark.read.parquet(*(snapshot_path(root, v) for v in committed_versions(spark, root) if v <= upto))


def write_snapshot(df: DataFrame, root: str, version: int) -> None:
    """Write (or replace) snapshot ``version``; it becomes visible when the write commits."""
    df.write.mode("overwrite").parquet(snapshot_path(root, version))

"""Plain and compressed text: reading lines from files and writing key<TAB>value output."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import decoded_file_name
from quire.sources.paths import qualify

# Codecs Spark's text writer accepts by short name; a Hadoop codec class name works as well.
TEXT_CODECS = ("gzip", "bzip2", "deflate", "lz4", "snappy")
# File suffix each codec writes, used to check output.
CODEC_SUFFIX = {"gzip": ".gz", "bzip2": ".bz2", "deflate": ".deflate", "lz4": ".lz4", "snappy": ".snappy"}
# Hadoop codec classes and the short name they stand for.
CODEC_CLASSES = {
    "org.apache.hadoop.io.compress.GzipCodec": "gzip",
    "org.apache.hadoop.io.compress.BZip2Codec": "bzip2",
    "org.apache.hadoop.io.compress.DeflateCodec": "deflate",
    "org.apache.hadoop.io.compress.DefaultCodec": "deflate",
    "org.apache.hadoop.io.compress.Lz4Codec": "lz4",
    "org.apache.hadoop.io.compress.SnappyCodec": "snappy",
}

_GLOB = re.compile(r"[*?\[{]")


def _as_list(paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def normalize_codec(codec: str) -> str:
    """Short codec name for a short name or class name; refuses codecs text output cannot use."""
    name = CODEC_CLASSES.get(codec, codec.lower() if isinstance(codec, str) else codec)
    if name not in TEXT_CODECS:
        raise ValueError(f"unsupported text codec {codec!r}; choose one of {', '.join(TEXT_CODECS)}")
    return name


def read_lines(spark: SparkSession, paths) -> DataFrame:
    """One row (value) per line of the given files, folders or globs, as a bag.

    Lines end at LF, CR or CRLF; a leading byte-order mark is dropped; the codec follows the file
    suffix; names starting with '_' or '.' are skipped. Invalid UTF-8 becomes U+FFFD. A path named
    twice is read twice.
    """
    return spark.read.text(_as_list(paths)).select(F.make_valid_utf8("value").alias("value"))


def read_lines_with_file(spark: SparkSession, paths) -> DataFrame:
    """(file, value): each line tagged with the base name of its file."""
    raw = spark.read.text(_as_list(paths))
    return raw.select(decoded_file_name(F.col("_metadata.file_name")).alias("file"),
                      F.make_valid_utf8("value").alias("value"))


def _static_prefix(path: str) -> str:
    """The part of a path before its first glob character, cut back to a whole component."""
    m = _GLOB.search(path)
    if not m:
        return path
    return path[: m.start()].rsplit("/", 1)[0]


def overlaps(a: str, b: str) -> bool:
    return a == b or a.startswith(b + "/") or b.startswith(a + "/")


def check_output(spark: SparkSession, output: str, inputs: Iterable[str] = (), overwrite: bool = False) -> None:
    """Refuse an output path that equals, contains or lies inside any input path.

    Overwriting a job's own input would delete the data before it is read. Without
    ``overwrite`` an existing output is refused by the writer itself.
    """
    out = qualify(spark, output)
    for p in inputs:
        if overlaps(out, qualify(spark, _static_prefix(p))):
            raise ValueError(f"output {output!r} overlaps input {p!r}")


def kv_line(key, value) -> Column:
    """``key<TAB>value`` as one string column; both sides rendered as text."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    return F.concat(k.cast("string"), F.lit("\t"), v.cast("string")).alias("value")


def write_kv_text(df: DataFrame, path: str, key, value, sort_by: Sequence | None = None,
                  overwrite: bool = False, codec: str | None = None) -> None:
    """Write ``key<TAB>value`` lines, in total order by ``sort_by`` across ordered part files.

    The sort is a range-partitioned exchange followed by a per-task sort, so part files read in
    name order give the rows in order. Without ``overwrite`` an existing output fails the write.
    """
    out = df
    if sort_by:
        out = out.orderBy(*sort_by)
    writer = out.select(kv_line(key, value)).write.mode("overwrite" if overwrite else "errorifexists")
    if codec:
        writer = writer.option("compression", normalize_codec(codec))
    writer.text(path)

"""SequenceFiles of IntWritable keys and Text values, and of whole files keyed by their path.

Spark SQL has no SequenceFile source, so the records cross into an RDD at this boundary only:
the DataFrame decides the layout (which records go to which output file) and the RDD step just
writes or reads key/value pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators.keyed import global_positions
from quire.sources.paths import path_exists

INT_WRITABLE = "org.apache.hadoop.io.IntWritable"
TEXT = "org.apache.hadoop.io.Text"
BYTES_WRITABLE = "org.apache.hadoop.io.BytesWritable"
INPUT_FORMAT = "org.apache.hadoop.mapreduce.lib.input.SequenceFileInputFormat"
OUTPUT_FORMAT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"
COMPRESSION_TYPES = ("NONE", "RECORD", "BLOCK")
CODEC_CLASSES = {
    "gzip": "org.apache.hadoop.io.compress.GzipCodec",
    "bzip2": "org.apache.hadoop.io.compress.BZip2Codec",
    "deflate": "org.apache.hadoop.io.compress.DefaultCodec",
    "lz4": "org.apache.hadoop.io.compress.Lz4Codec",
    "snappy": "org.apache.hadoop.io.compress.SnappyCodec",
}
INT_MIN, INT_MAX = -(1 << 31), (1 << 31) - 1


def _check_int_keys(df: DataFrame, key: str) -> None:
    """Refuse keys outside the 32-bit range before anything is written."""
    if df.schema[key].dataType.typeName() in ("integer", "short", "byte"):
        return
    bad = df.where(~F.col(key).between(INT_MIN, INT_MAX)).limit(1).count()
    if bad:
        raise ValueError(f"column {key!r} holds values outside the 32-bit IntWritable range")


def file_layout(df: DataFrame, group: str, parts_per_file: int = 1) -> DataFrame:
    """Assign each row an output part (``_part``) so that every part holds rows of one ``group`` value.

    Groups are numbered in order. With ``parts_per_file`` above 1 each group is dealt to so many
    parts by a hash of its rows, whatever its size.
    """
    groups = global_positions(df.select(F.col(group).alias("_group")).distinct(), [F.col("_group").asc()], pos="_gpos")
    chunk = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(parts_per_file))
    joined = df.join(groups, df[group].eqNullSafe(groups["_group"]))
    return joined.withColumn("_part", ((F.col("_gpos") - 1) * parts_per_file + chunk).cast("int")).drop("_group", "_gpos")


def write_sequence_file(df: DataFrame, path: str, key: str = "key", value: str = "value",
                        group: str | None = None, compression: str = "NONE", codec: str | None = None,
                        parts_per_file: int = 1, order: Sequence[str] = ()) -> None:
    """Write (key, value) rows as SequenceFiles of IntWritable keys and Text values.

    With ``group`` set, each part file holds the rows of one group value, and each group fills
    ``parts_per_file`` of them. Rows of a part ascend by the columns in ``order``; without any,
    their order isn't defined. ``compression`` is NONE, RECORD or BLOCK; ``codec`` names the
    compression codec. An existing output fails the write.
    """
    compression = compression.upper()
    if compression not in COMPRESSION_TYPES:
        raise ValueError(f"compression must be one of {COMPRESSION_TYPES}")
    _check_int_keys(df, key)
    spark = df.sparkSession
    conf = {"mapreduce.output.fileoutputformat.outputdir": path}
    if compression != "NONE":
        conf["mapreduce.output.fileoutputformat.compress"] = "true"
        conf["mapreduce.output.fileoutputformat.compress.type"] = compression
        conf["mapreduce.output.fileoutputformat.compress.codec"] = CODEC_CLASSES.get(codec or "deflate", codec)
    if path_exists(spark, path):
        raise FileExistsError(f"output {path} already exists")
    places = [f"_order_{i}" for i in range(len(order))]
    records = df.select(F.col(key).cast("int").alias("k"), F.col(value).cast("string").alias("v"),
                        *(F.col(c).alias(p) for c, p in zip(order, places)), *([F.col(group)] if group else []))
    if group:
        records = file_layout(records, group, parts_per_file)
        last = records.agg(F.max("_part")).first()[0]
        files = (last or 0) // parts_per_file + 1
        records = records.repartitionById(files * parts_per_file, F.col("_part"))
    if places:
        records = records.sortWithinPartitions(*places)
    pairs = records.select("k", "v").rdd.map(tuple)
    pairs.saveAsNewAPIHadoopFile(path, OUTPUT_FORMAT, INT_WRITABLE, TEXT, conf=conf)


def with_table_order(rows: DataFrame) -> DataFrame:
    """Rows of a table as read from its files, with their place in it: ``file_path``, ``row_index``."""
    return rows.select("*", F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.row_index").alias("row_index"))


TABLE_ORDER = ("file_path", "row_index")


def read_sequence_file(spark: SparkSession, path: str, schema: str = "key int, value string") -> DataFrame:
    """(key, value) rows of SequenceFiles; key and value classes come from each file's header.

    Uncompressed, record-compressed and block-compressed files are all read.
    """
    pairs = spark.sparkContext.sequenceFile(path)
    return spark.createDataFrame(pairs, schema)


def pack_files(files: DataFrame, path: str, container_bytes: int = 256 << 20) -> None:
    """Pack whole files (path, content) into SequenceFiles of about ``container_bytes`` each.

    Each file is one record, its path a Text key and its bytes, unchanged, a BytesWritable. A
    container holds two files on average at least. An existing output fails the write.
    """
    if path_exists(files.sparkSession, path):
        raise FileExistsError(f"output {path} already exists")
    count, size = files.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("content")), F.lit(0))).first()
    containers = max(1, min(count // 2, -(-size // container_bytes)))
    records = files.select("path", "content").repartition(containers).rdd.map(tuple)
    records.saveAsNewAPIHadoopFile(path, OUTPUT_FORMAT, TEXT, BYTES_WRITABLE)


def read_packed_files(spark: SparkSession, path: str) -> DataFrame:
    """(path, content, container) of every file packed below ``path``."""
    records = spark.sparkContext.newAPIHadoopFile(path, INPUT_FORMAT, TEXT, BYTES_WRITABLE)
    return spark.createDataFrame(records, "path string, content binary").withColumn("container", F.input_file_name())

"""Avro container files: writing with an embedded schema and reading with a reader schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Spark's Avro file format, named by class: this name works whether the source is registered
# under its short name or not.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def write_avro(df: DataFrame, path: str, avro_schema: str, overwrite: bool = False,
               partition_by: list[str] | None = None, codec: str | None = None) -> None:
    """Write container files whose header carries ``avro_schema``.

    A NULL in a field the schema requires fails the write; union branch order is kept as given.
    An existing output fails the write unless ``overwrite`` is set.
    """
    writer = df.write.format(AVRO).option("avroSchema", avro_schema) \
        .mode("overwrite" if overwrite else "errorifexists")
    if codec:
        writer = writer.option("compression", codec)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_avro(spark: SparkSession, path: str, reader_schema: str | None = None) -> DataFrame:
    """Read container files with their own schema, or resolved against ``reader_schema``.

    With a reader schema, writer fields it lacks are dropped and fields it adds take their
    defaults.
    """
    reader = spark.read.format(AVRO)
    if reader_schema:
        reader = reader.option("avroSchema", reader_schema)
    return reader.load(path)

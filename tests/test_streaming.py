import datetime as dt
import gzip
import os

from pyspark.sql import Window
from pyspark.sql import functions as F
from quire.plans import text as T
from quire.plans.stations import HEAT_WAVES_SQL
from quire.streaming import weather as SW


def bag(df):
    return sorted(tuple(r) for r in df.collect())


def split_into_files(df, folder, column, parts):
    """Write a table as several files, one per range of ``column``, in that order."""
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(column)))
    for i in range(1, parts + 1):
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part={i:03d}")


def stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true") \
        .parquet(folder)


TEXT_SCHEMA = "path string, offset bigint, value string"
WEATHER_SCHEMA = "file string, value string, ingested_at timestamp"


def line(station, time, temp="+0100", quality="1"):
    usaf, wban = station.split("-")
    return "0000" + usaf + wban + time + "0" * 60 + temp + quality


def test_readings_without_an_arrival_time_are_listed(spark):
    rows = [("f", line("000001-99999", t, "+0100"), at) for t, at in (("195003011200", None), ("195003021200", dt.datetime(2024, 1, 9)))]
    held = SW.future_dated(spark.createDataFrame(rows, WEATHER_SCHEMA)).collect()
    assert [(str(r.observed)[:10], r.ingested_at) for r in held] == [("1950-03-01", None)]

"""Streaming weather jobs over lines arriving with their ``ingested_at`` time.

Keyed maxima run as update-mode aggregations into upsert logs. Windowed counts run in append
mode with a watermark, so each window is written once, after it can no longer change. Lines
redelivered within the redelivery horizon are dropped by comparing with what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quire.functions import weather as wf
from quire.operators.weather import lenient_readings, valid_readings
from quire.plans.stations import HOT_TEMPERATURE, heat_waves, hot_days
from quire.plans.weather import HOTTEST_READING_SQL, MAX_TEMPERATURE_SQL
from quire.session import scratch_dir
from quire.sources.tables import stream_table
from quire.sources.paths import path_exists
from quire.sources.upserts import batch_path, read_batches, read_upserts, upsert_log_writer
from quire.streaming.sinks import run_until_done, trigger_options

LINES_SCHEMA = "file string, value string, ingested_at timestamp"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_table(spark, tables_dir, "weather_lines", LINES_SCHEMA)


MAX_SCHEMA = "year string, temperature int"
HOTTEST_SCHEMA = "year int, temperature int, stationID string"
HOT_DAYS_SCHEMA = "station_id string, day date, temperature int"


def _start_update(df: DataFrame, output: str, checkpoint: str, trigger: dict | None, keys, schema: str,
                  compact_every: int = 50) -> StreamingQuery:
    writer = upsert_log_writer(output, keys, schema, compact_every)
    return (df.writeStream.outputMode("update").foreachBatch(writer)
            .option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger)).start())


# --- yearly maxima ------------------------------------------------------------------------------

def start_max_temperature(lines: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Yearly maximum (lenient rule); late lines for old years still raise their year."""
    maxima = lenient_readings(lines).groupBy("year").agg(F.max("temperature").alias("temperature"))
    return _start_update(maxima, output, checkpoint, trigger, ["year"], MAX_SCHEMA)


def read_max_temperature(spark: SparkSession, output: str) -> DataFrame:
    return read_upserts(spark, output, ["year"], MAX_SCHEMA)


def streaming_max_temperature_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_dir(spark, "stream-max")
    run_until_done(start_max_temperature(_lines(spark, tables_dir), f"{root}/out", f"{root}/checkpoint"))
    return read_max_temperature(spark, f"{root}/out")


def start_hottest_reading(lines: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Hottest strictly valid reading per year; ties go to the smallest station whatever the order."""
    readings = valid_readings(lines)
    best = readings.groupBy("year").agg(
        F.min(F.struct((-F.col("temperature").cast("bigint")).alias("neg"), F.col("station_id"))).alias("best"))
    out = best.select("year", (-F.col("best.neg")).cast("int").alias("temperature"),
                      F.col("best.station_id").alias("stationID"))
    return _start_update(out, output, checkpoint, trigger, ["year"], HOTTEST_SCHEMA)


def read_hottest_reading(spark: SparkSession, output: str) -> DataFrame:
    return read_upserts(spark, output, ["year"], HOTTEST_SCHEMA)


def streaming_hottest_reading_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_dir(spark, "stream-hottest")
    run_until_done(start_hottest_reading(_lines(spark, tables_dir), f"{root}/out", f"{root}/checkpoint"))
    return read_hottest_reading(spark, f"{root}/out")


# --- heat waves -----------------------------------------------------------------------------------

def start_heat_waves(lines: DataFrame, output: str, checkpoint: str, trigger: dict | None = None,
                     least: int = HOT_TEMPERATURE) -> StreamingQuery:
    """Keep each station's hot days; a late line may add a day and so join two runs.

    The state holds one row per station and hot day. It has no watermark, as lines count however late.
    """
    return _start_update(hot_days(lines, least), output, checkpoint, trigger, ["station_id", "day"], HOT_DAYS_SCHEMA)


def read_heat_waves(spark: SparkSession, output: str) -> DataFrame:
    """The runs of hot days as they stand after the last batch."""
    return heat_waves(read_upserts(spark, output, ["station_id", "day"], HOT_DAYS_SCHEMA))


def streaming_heat_waves_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_dir(spark, "stream-heat")
    run_until_done(start_heat_waves(_lines(spark, tables_dir), f"{root}/out", f"{root}/checkpoint"))
    return read_heat_waves(spark, f"{root}/out")


# --- windows ----------------------------------------------------------------------------------------

CLASSES = ("valid", "malformed", "missing", "bad_quality")


def _hourly_counts(lines: DataFrame) -> DataFrame:
    return lines.select(F.window("ingested_at", "1 hour").alias("w"), wf.strict_status("value").alias("_s"))


def _count_classes(df: DataFrame, keys) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("lines"),
                                 *[F.count(F.when(F.col("_s") == c, 1)).alias(c) for c in CLASSES])


def start_lines_per_hour(lines: DataFrame, output: str, checkpoint: str, delay: str = "10 minutes",
                         trigger: dict | None = None) -> StreamingQuery:
    """Per arrival hour, lines and their strict quality classes, appended once the hour closes.

    The watermark trails the latest arrival by ``delay``; an hour is written when the watermark
    passes its end. The file sink's log makes each window appear exactly once.
    """
    counted = _count_classes(_hourly_counts(lines.withWatermark("ingested_at", delay)), ["w"])
    out = counted.select(F.col("w.start").alias("window_start"), "lines", *CLASSES)
    return (out.writeStream.outputMode("append").format("parquet").option("path", output)
            .option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger)).start())


def lines_per_hour_with_open(spark: SparkSession, output: str, lines: DataFrame) -> DataFrame:
    """Closed hours from the stream's output plus the hours still open at the end of the input.

    Open hours are counted in batch from the lines at or after the end of the last closed hour,
    a filter that reaches the scan; closed hours are not recounted.
    """
    schema = "window_start timestamp, lines bigint, valid bigint, malformed bigint, missing bigint, bad_quality bigint"
    closed = spark.read.schema(schema).parquet(output) if path_exists(spark, output) else spark.createDataFrame([], schema)
    cutoff = closed.select(F.max(F.col("window_start")) + F.expr("INTERVAL 1 HOUR")).first()[0]
    tail = lines if cutoff is None else lines.where(F.col("ingested_at") >= F.lit(cutoff))
    open_hours = _count_classes(_hourly_counts(tail), ["w"]).select(
        F.col("w.start").alias("window_start"), "lines", *CLASSES)
    return closed.select("window_start", "lines", *CLASSES).unionByName(open_hours)


def streaming_lines_per_hour_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    from quire.sources.tables import read_table
    root = scratch_dir(spark, "stream-hourly")
    run_until_done(start_lines_per_hour(_lines(spark, tables_dir), f"{root}/out", f"{root}/checkpoint"))
    return lines_per_hour_with_open(spark, f"{root}/out", read_table(spark, tables_dir, "weather_lines"))


STREAMING_LINES_PER_HOUR_SQL = r"""
WITH s AS (SELECT time_bucket(INTERVAL 1 HOUR, ingested_at) AS window_start,
  CASE WHEN coalesce(length(value) < 93, true) OR NOT regexp_full_match(substring(value, 16, 4), '[0-9]{4}')
            OR NOT regexp_full_match(substring(value, 88, 5), '[+-][0-9]{4}') THEN 'malformed'
       WHEN substring(value, 88, 5) = '+9999' THEN 'missing'
       WHEN substring(value, 93, 1) NOT IN ('0', '1', '4', '5', '9') THEN 'bad_quality' ELSE 'valid' END AS st
  FROM weather_lines)
SELECT window_start, count(*)::BIGINT AS lines, count(*) FILTER (WHERE st = 'valid')::BIGINT AS valid,
  count(*) FILTER (WHERE st = 'malformed')::BIGINT AS malformed, count(*) FILTER (WHERE st = 'missing')::BIGINT AS missing,
  count(*) FILTER (WHERE st = 'bad_quality')::BIGINT AS bad_quality
FROM s GROUP BY window_start"""


# Event times are shifted forward by whole 400-year Gregorian cycles while in the stream: the
# first watermark is the 1970 epoch, so older observation times would otherwise all count as
# late. A whole number of days keeps day boundaries where they were.
EVENT_TIME_SHIFT_DAYS = 5 * 146097


def start_daily_max(lines: DataFrame, output: str, checkpoint: str, delay: str = "2 days",
                    trigger: dict | None = None) -> StreamingQuery:
    """Daily maximum by observation time, finalized once the watermark passes the day.

    The watermark trails the latest observation time seen by ``delay``; a line whose day has
    already been finalized is dropped. Lines dated after their arrival would push the watermark
    past days still to come, so they're left out, and so are lines without an arrival time, which
    might do so too; ``future_dated`` lists both. Output: (day, temperature, readings), appended once per day.
    """
    shift = F.expr(f"INTERVAL {EVENT_TIME_SHIFT_DAYS} DAYS")
    readings = valid_readings(lines.where(F.col("ingested_at").isNotNull()), keep=("ingested_at",)) \
        .where(F.col("observed").cast("timestamp") <= F.col("ingested_at")) \
        .select((F.col("observed").cast("timestamp") + shift).alias("obs"), "temperature")
    daily = readings.withWatermark("obs", delay).groupBy(F.window("obs", "1 day").alias("w")) \
        .agg(F.max("temperature").alias("temperature"), F.count(F.lit(1)).alias("readings"))
    out = daily.select(F.date_sub(F.to_date(F.col("w.start")), EVENT_TIME_SHIFT_DAYS).alias("day"),
                       "temperature", "readings")
    return (out.writeStream.outputMode("append").format("parquet").option("path", output)
            .option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger)).start())


def future_dated(lines: DataFrame) -> DataFrame:
    """(value, observed, ingested_at) of valid readings dated after their arrival, or whose arrival time is unknown."""
    readings = valid_readings(lines, keep=("value", "ingested_at"))
    later = F.col("observed").cast("timestamp") > F.col("ingested_at")
    return readings.where(F.col("ingested_at").isNull() | later).select("value", "observed", "ingested_at")


def streaming_daily_max_watermarked_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The days finalized by the stream: (day, temperature, readings)."""
    root = scratch_dir(spark, "stream-daily")
    run_until_done(start_daily_max(_lines(spark, tables_dir), f"{root}/out", f"{root}/checkpoint"))
    schema = "day date, temperature int, readings bigint"
    out = f"{root}/out"
    return spark.read.schema(schema).parquet(out) if path_exists(spark, out) else spark.createDataFrame([], schema)


# --- redelivery -----------------------------------------------------------------------------------

DEDUPE_SCHEMA = "line string, ingested_at timestamp, file string, day date"


def dedupe_writer(output: str, horizon_days: int = 2):
    """``foreachBatch`` function keeping each line's first arrival.

    Within a batch the earliest arrival wins (the smallest file on equal times). A line already
    written by an earlier batch is dropped unless this batch holds a better copy (an earlier
    arrival, or the same arrival from a smaller file, which can happen when equal arrival times
    straddle a batch boundary); reading takes the best copy per line, so the result does not
    depend on how the stream was cut into batches. Since redeliveries come at most
    ``horizon_days`` after the first copy, only output days from that far back are compared,
    by partition pruning. A replayed batch replaces its own folder and ignores it when comparing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        first = batch.groupBy(F.col("value").alias("line")).agg(
            F.min(F.struct("ingested_at", "file")).alias("_f"))
        first = first.select("line", "_f", F.to_date("_f.ingested_at").alias("day"))
        spark = batch.sparkSession
        earliest = batch.agg(F.min("ingested_at")).first()[0]
        fresh = first
        if earliest is not None:
            prior = read_batches(spark, output, DEDUPE_SCHEMA).where(
                (F.col("batch") < batch_id) & (F.col("day") >= F.date_sub(F.to_date(F.lit(earliest)), horizon_days)))
            best = prior.groupBy("line").agg(F.min(F.struct("ingested_at", "file")).alias("_p"))
            fresh = first.join(best, "line", "left").where(F.col("_p").isNull() | (F.col("_f") < F.col("_p")))
        fresh.select("line", F.col("_f.ingested_at").alias("ingested_at"), F.col("_f.file").alias("file"), "day") \
            .write.mode("overwrite").partitionBy("day").parquet(batch_path(output, batch_id))
    return write


def start_dedupe(lines: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    return (lines.writeStream.foreachBatch(dedupe_writer(output))
            .option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger)).start())


def read_deduped(spark: SparkSession, output: str) -> DataFrame:
    """(line, ingested_at, file): the first arrival of every line written so far."""
    best = read_batches(spark, output, DEDUPE_SCHEMA).groupBy("line").agg(
        F.min(F.struct("ingested_at", "file")).alias("_f"))
    return best.select("line", F.col("_f.ingested_at").alias("ingested_at"), F.col("_f.file").alias("file"))


def streaming_dedupe_weather_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_dir(spark, "stream-dedupe")
    run_until_done(start_dedupe(_lines(spark, tables_dir), f"{root}/out", f"{root}/checkpoint"))
    return read_deduped(spark, f"{root}/out")


STREAMING_DEDUPE_WEATHER_LINES_SQL = """
SELECT value AS line, min(ingested_at) AS ingested_at, arg_min(file, (ingested_at, file)) AS file
FROM weather_lines GROUP BY value"""


# Reference SQL: once the stream is consumed, the keyed results equal the batch jobs'.
STREAMING_MAX_TEMPERATURE_SQL = MAX_TEMPERATURE_SQL
STREAMING_HOTTEST_READING_SQL = HOTTEST_READING_SQL

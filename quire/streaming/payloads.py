"""Streaming decode of Avro message payloads into per-schema tables and a quarantine table.

Each micro-batch is decoded once (kept in memory while its four writes run) and written under
its batch id to ``user``, ``string_pair``, ``weather_record`` and ``quarantine``. A batch replayed
after a stop replaces its own folders, so every payload lands exactly once.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quire.functions.avro import NAMESPACE
from quire.plans.records import decode_payloads
from quire.session import scratch_dir
from quire.sources.tables import stream_table
from quire.sources.upserts import batch_path, read_batches
from quire.streaming.sinks import run_until_done, trigger_options

PAYLOADS_SCHEMA = "payload_id bigint, schema_name string, payload binary, produced_at timestamp"

# Output table of each schema and the columns it keeps.
SCHEMA_TABLES = {
    f"{NAMESPACE}.User": ("user", ("name", "favorite_number", "favorite_color")),
    f"{NAMESPACE}.StringPair": ("string_pair", ("left", "right")),
    f"{NAMESPACE}.WeatherRecord": ("weather_record", ("year", "temperature", "station_id")),
}
TABLE_SCHEMAS = {
    "user": "payload_id bigint, schema_name string, name string, favorite_number int, favorite_color string",
    "string_pair": "payload_id bigint, schema_name string, left string, right string",
    "weather_record": "payload_id bigint, schema_name string, year int, temperature int, station_id string",
    "quarantine": "payload_id bigint, schema_name string, status string, payload binary",
}
ALL_COLUMNS = ("payload_id", "schema_name", "status", "name", "favorite_number", "favorite_color",
               "left", "right", "year", "temperature", "station_id")


def payload_writer(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_payloads(batch, keep=("payload",)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for schema_name, (table, cols) in SCHEMA_TABLES.items():
                ok = decoded.where((F.col("status") == "ok") & (F.col("schema_name") == schema_name))
                ok.select("payload_id", "schema_name", *cols).write.mode("overwrite") \
                    .parquet(batch_path(f"{output}/{table}", batch_id))
            decoded.where(F.col("status") != "ok").select("payload_id", "schema_name", "status", "payload") \
                .write.mode("overwrite").parquet(batch_path(f"{output}/quarantine", batch_id))
        finally:
            decoded.unpersist()
    return write


def start_decode_payloads(payloads: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    return (payloads.writeStream.foreachBatch(payload_writer(output))
            .option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger)).start())


def read_decoded(spark: SparkSession, output: str) -> DataFrame:
    """All payloads from the four tables, in the columns of the batch decode."""
    parts = []
    for table, schema in TABLE_SCHEMAS.items():
        df = read_batches(spark, f"{output}/{table}", schema).drop("batch")
        if table != "quarantine":
            df = df.withColumn("status", F.lit("ok"))
        parts.append(df)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out.select(*ALL_COLUMNS)


def streaming_decode_payloads_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_dir(spark, "stream-payloads")
    payloads = stream_table(spark, tables_dir, "avro_payloads", PAYLOADS_SCHEMA)
    run_until_done(start_decode_payloads(payloads, f"{root}/out", f"{root}/checkpoint"))
    return read_decoded(spark, f"{root}/out")

"""Streaming text jobs: word counts and the postings index kept current as lines arrive.

Both run a stateful aggregation in update mode: the state (in the checkpoint) holds the running
counts, each micro-batch emits the keys whose counts changed, and the upsert log keeps the
current table. Restarting from the checkpoint resumes without losing or double-counting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quire.functions.text import base_name, format_postings
from quire.operators.text import postings, tokenize
from quire.plans.text import INVERTED_INDEX_SQL, WORD_COUNT_SQL
from quire.session import scratch_dir
from quire.sources.tables import stream_table
from quire.sources.upserts import read_upserts, upsert_log_writer
from quire.streaming.sinks import run_until_done, trigger_options

LINES_SCHEMA = "path string, offset bigint, value string"


WORD_COUNT_SCHEMA = "word string, count bigint"
POSTINGS_SCHEMA = "word string, file string, count bigint"


def start_word_count(lines: DataFrame, output: str, checkpoint: str, trigger: dict | None = None,
                     compact_every: int = 50) -> StreamingQuery:
    """Running (word, count) over a stream of lines, written to an upsert log at ``output``."""
    counts = tokenize(lines, "value").groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    writer = upsert_log_writer(output, ["word"], WORD_COUNT_SCHEMA, compact_every)
    return (counts.writeStream.outputMode("update").foreachBatch(writer)
            .option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger)).start())


def read_word_count(spark: SparkSession, output: str) -> DataFrame:
    return read_upserts(spark, output, ["word"], WORD_COUNT_SCHEMA)


def streaming_word_count_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_dir(spark, "stream-word-count")
    lines = stream_table(spark, tables_dir, "text_lines", LINES_SCHEMA)
    run_until_done(start_word_count(lines, f"{root}/out", f"{root}/checkpoint"))
    return read_word_count(spark, f"{root}/out")


def start_inverted_index(lines: DataFrame, output: str, checkpoint: str, trigger: dict | None = None,
                         compact_every: int = 50) -> StreamingQuery:
    """Running (word, file, count) over a stream of (path, value) lines, as an upsert log."""
    tagged = lines.select(base_name("path").alias("file"), "value")
    counts = tokenize(tagged, "value", keep=("file",)).groupBy("word", "file").agg(F.count(F.lit(1)).alias("count"))
    writer = upsert_log_writer(output, ["word", "file"], POSTINGS_SCHEMA, compact_every)
    return (counts.writeStream.outputMode("update").foreachBatch(writer)
            .option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger)).start())


def read_inverted_index(spark: SparkSession, output: str) -> DataFrame:
    """(word, postings) from the current per-file counts."""
    counts = read_upserts(spark, output, ["word", "file"], POSTINGS_SCHEMA)
    return postings(counts).select("word", format_postings("entries").alias("postings"))


def streaming_inverted_index_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_dir(spark, "stream-index")
    lines = stream_table(spark, tables_dir, "text_lines", LINES_SCHEMA)
    run_until_done(start_inverted_index(lines, f"{root}/out", f"{root}/checkpoint"))
    return read_inverted_index(spark, f"{root}/out")


# Reference SQL: once the stream is consumed, the results equal the batch jobs'.
STREAMING_WORD_COUNT_SQL = WORD_COUNT_SQL
STREAMING_INVERTED_INDEX_SQL = INVERTED_INDEX_SQL

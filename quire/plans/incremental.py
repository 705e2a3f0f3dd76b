"""Jobs that keep a result table current as new input arrives in batches.

Each merge job keeps two tables under a state folder:

* ``totals``: the merged result as an upsert log (``quire.sources.upserts``): merge ``N`` writes
  only the keys its batch changed, as ``batch=N``, and a full base every ``compact_every`` merges;
* ``ledger``: the inputs (paths or files) that each merge added, one snapshot per merge number.

A merge drops inputs already in the ledger, combines the rest with the current values of the
keys they touch, writes the ledger snapshot ``N`` and then the totals batch ``N``. Merge ``N``
counts once its totals batch has committed: until then readers and later merges ignore the new
ledger snapshot, so a merge stopped at any point is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators.weather import lenient_readings, parse_strict
from quire.plans.text import word_count
from quire.plans.weather import _SQL_PARSED
from quire.session import materialize
from quire.sources.paths import path_exists
from quire.sources.snapshots import read_snapshots, write_snapshot
from quire.sources.upserts import committed_batches, read_upserts, upsert_log_writer

COMPACT_EVERY = 20


def _state(root: str) -> tuple[str, str]:
    return f"{root.rstrip('/')}/totals", f"{root.rstrip('/')}/ledger"


def last_merge(spark: SparkSession, state_root: str) -> int | None:
    """Number of the last committed merge, or None before the first."""
    batches = committed_batches(spark, _state(state_root)[0])
    return batches[-1] if batches else None


def _merge(spark: SparkSession, state_root: str, batch: DataFrame, source_col: str, summarize, combine,
           key: str, schema: str, compact_every: int) -> int | None:
    """Merge one batch; returns the new merge number, or None when nothing was new."""
    totals_root, ledger_root = _state(state_root)
    version = last_merge(spark, state_root)
    ledger = read_snapshots(spark, ledger_root, version) if version is not None else None
    # A source without a name counts as one of its own, so it isn't merged again either.
    fresh = batch if ledger is None else batch.join(
        ledger.select(F.col("source").alias("_merged")), F.col(source_col).eqNullSafe(F.col("_merged")), "left_anti")
    sources = fresh.select(F.col(source_col).alias("source")).distinct()
    if sources.isEmpty():
        return None
    new_version = 0 if version is None else version + 1
    write_snapshot(sources, ledger_root, new_version)
    delta = summarize(fresh)
    if version is not None:
        current = read_upserts(spark, totals_root, [key], schema, upto=version)
        delta = combine(delta.alias("d").join(current.alias("o"), key, "left"))
    upsert_log_writer(totals_root, [key], schema, compact_every)(delta, new_version)
    return new_version


def read_totals(spark: SparkSession, state_root: str, schema: str, key: str) -> DataFrame | None:
    """The totals as of the last committed merge, or None before the first merge."""
    version = last_merge(spark, state_root)
    if version is None:
        return None
    return read_upserts(spark, _state(state_root)[0], [key], schema, upto=version)


# --- word counts ----------------------------------------------------------------------------------

WORD_COUNT_SCHEMA = "word string, count bigint"


def merge_word_counts(spark: SparkSession, state_root: str, lines: DataFrame,
                      compact_every: int = COMPACT_EVERY) -> int | None:
    """Fold a batch of (path, value) lines into the word-count totals, once per path.

    Only the words in the batch are written, with their new totals; paths already merged are
    skipped, so offering a batch again changes nothing.
    """
    def add(joined: DataFrame) -> DataFrame:
        return joined.select("word", (F.col("d.count") + F.coalesce(F.col("o.count"), F.lit(0))).alias("count"))
    return _merge(spark, state_root, lines.select("path", "value"), "path", word_count, add,
                  "word", WORD_COUNT_SCHEMA, compact_every)


def read_word_count_totals(spark: SparkSession, state_root: str) -> DataFrame | None:
    return read_totals(spark, state_root, WORD_COUNT_SCHEMA, "word")


# --- yearly maxima --------------------------------------------------------------------------------

YEARLY_MAX_SCHEMA = "year string, temperature int"


def _yearly_max(lines: DataFrame) -> DataFrame:
    return lenient_readings(lines).groupBy("year").agg(F.max("temperature").alias("temperature"))


def merge_yearly_max(spark: SparkSession, state_root: str, lines: DataFrame,
                     compact_every: int = COMPACT_EVERY) -> int | None:
    """Upsert yearly maxima (lenient rule) from a batch of weather (file, value) lines, once per file.

    A late file can still raise an earlier year: the merge keeps the greater of the stored and
    the new maximum, and writes only the years the batch touches.
    """
    def keep_max(joined: DataFrame) -> DataFrame:
        return joined.select("year", F.greatest(F.col("d.temperature"), F.col("o.temperature")).alias("temperature"))
    return _merge(spark, state_root, lines.select("file", "value"), "file", _yearly_max, keep_max,
                  "year", YEARLY_MAX_SCHEMA, compact_every)


def read_yearly_max(spark: SparkSession, state_root: str) -> DataFrame | None:
    return read_totals(spark, state_root, YEARLY_MAX_SCHEMA, "year")


# --- weather ingest -------------------------------------------------------------------------------

READING_COLUMNS = ("line", "station_id", "observed", "year", "temperature", "quality", "status")


def ingest_weather(spark: SparkSession, lines: DataFrame, table: str, quarantine: str) -> None:
    """Load each distinct weather line once into a readings table partitioned by year.

    Lines already in the table are skipped, so re-running over the same input changes nothing
    and a stopped run is completed by running it again. Malformed lines also go, with a file
    they came from, to the quarantine table, which is kept idempotent on its own.
    """
    distinct = lines.groupBy("value").agg(F.min("file").alias("file"))
    parsed = materialize(parse_strict(distinct, keep=("file",)), "parsed-lines")
    existing = _read_if_exists(spark, table, READINGS_SCHEMA)
    if existing is not None:  # a line's year follows from it, so only the batch's own years can hold it
        years = [r.year for r in parsed.select("year").distinct().collect()]
        existing = existing.where(F.col("year").isin([y for y in years if y is not None]) | F.col("year").isNull())
    new_rows = parsed if existing is None else parsed.join(existing.select(F.col("line").alias("held")), F.col("line").eqNullSafe(F.col("held")), "left_anti")
    # Rebalancing on year gives each year folder few, well-sized files; adaptive execution
    # splits a year that holds many lines over several tasks.
    new_rows.select(*READING_COLUMNS).hint("rebalance", "year") \
        .write.mode("append").partitionBy("year").parquet(table)
    bad = parsed.where(F.col("status") == "malformed").select("file", "line")
    held = _read_if_exists(spark, quarantine, QUARANTINE_SCHEMA)
    if held is not None:
        bad = bad.join(held.select(F.col("line").alias("held")), F.col("line").eqNullSafe(F.col("held")), "left_anti")
    bad.select("file", "line").write.mode("append").parquet(quarantine)


READINGS_SCHEMA = ("line string, station_id string, observed timestamp_ntz, temperature int, "
                   "quality string, status string, year int")
QUARANTINE_SCHEMA = "file string, line string"


def _read_if_exists(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """Whatever committed files a table folder holds, even if its last job stopped midway."""
    if not path_exists(spark, path):
        return None
    return spark.read.schema(schema).parquet(path)


def read_readings(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(READINGS_SCHEMA).parquet(table).select(*READING_COLUMNS)


def ingest_weather_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weather_lines table loaded into a fresh readings table, returned as read back."""
    from quire.session import scratch_dir
    from quire.sources.tables import read_table
    root = scratch_dir(spark, "readings")
    table, quarantine = f"{root}/readings", f"{root}/quarantine"
    ingest_weather(spark, read_table(spark, tables_dir, "weather_lines"), table, quarantine)
    return read_readings(spark, table)


INGEST_WEATHER_LINES_SQL = _SQL_PARSED.replace("FROM weather_lines)", "FROM (SELECT DISTINCT value, NULL AS file, NULL AS ingested_at FROM weather_lines))") + """
SELECT value AS line, CASE WHEN long THEN station_id END AS station_id, CASE WHEN long THEN observed END AS observed,
  CASE WHEN long THEN year_i END AS year, CASE WHEN long THEN t_strict END AS temperature,
  CASE WHEN long THEN quality END AS quality, strict_status AS status
FROM s"""

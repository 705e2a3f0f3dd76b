import pytest
from pyspark.sql import functions as F

from quire.plans import incremental as I
from quire.plans import text as T
from quire.plans import weather as W
from quire.sources.snapshots import read_snapshot, write_snapshot


def bag(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture
def text_lines(spark, sf001):
    return spark.read.parquet(f"{sf001}/text_lines.parquet")


@pytest.mark.parametrize("groups", [1, 3, 7])
def test_word_count_totals_do_not_depend_on_batching(spark, text_lines, tmp_path, groups):
    state = str(tmp_path / "state")
    batched = text_lines.withColumn("_b", F.pmod(F.xxhash64("path"), F.lit(groups)))
    for b in range(groups):
        I.merge_word_counts(spark, state, batched.where(F.col("_b") == b), compact_every=2)
    assert bag(I.read_word_count_totals(spark, state)) == bag(T.word_count(text_lines))


def test_lines_without_a_path_or_text_are_taken_once(spark, tmp_path):
    lines = spark.createDataFrame([(None, "a b"), ("x", "a")], "path string, value string")
    state = str(tmp_path / "state")
    for _ in range(3):
        I.merge_word_counts(spark, state, lines)
    assert bag(I.read_word_count_totals(spark, state)) == [("a", 2), ("b", 1)]
    table, quarantine = str(tmp_path / "readings"), str(tmp_path / "quarantine")
    for _ in range(3):
        I.ingest_weather(spark, spark.createDataFrame([("f", None), ("f", "short")], "file string, value string"), table, quarantine)
    assert I.read_readings(spark, table).count() == 2


def test_stop_between_ledger_and_totals_is_recovered(spark, text_lines, tmp_path):
    state = str(tmp_path / "state")
    first = text_lines.where(F.col("path").contains("news"))
    rest = text_lines.where(~F.col("path").contains("news"))
    I.merge_word_counts(spark, state, first)
    # A merge that stopped after writing its ledger snapshot but before its totals snapshot.
    ledger = read_snapshot(spark, f"{state}/ledger", 0)
    write_snapshot(ledger.unionByName(rest.select(F.col("path").alias("source")).distinct()), f"{state}/ledger", 1)
    assert I.last_merge(spark, state) == 0
    I.merge_word_counts(spark, state, rest)
    assert bag(I.read_word_count_totals(spark, state)) == bag(T.word_count(text_lines))


def test_late_file_raises_earlier_year(spark, tmp_path):
    def line(year, temp):
        return "0000" + "000001" + "99999" + f"{year}01010000" + "0" * 60 + temp + "1"
    state = str(tmp_path / "state")
    b1 = spark.createDataFrame([("1990/a.gz", line(1990, "+0100")), ("1991/b.gz", line(1991, "+0050"))],
                               "file string, value string")
    b2 = spark.createDataFrame([("1991/c.gz", line(1990, "+0200"))], "file string, value string")
    I.merge_yearly_max(spark, state, b1)
    I.merge_yearly_max(spark, state, b2)
    I.merge_yearly_max(spark, state, b1)
    assert bag(I.read_yearly_max(spark, state)) == [("1990", 200), ("1991", 50)]


def test_yearly_max_equals_batch_job(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/weather_lines.parquet")
    state = str(tmp_path / "state")
    for part in (lines.where(F.col("file") < "1980"), lines.where(F.col("file") >= "1980")):
        I.merge_yearly_max(spark, state, part)
    assert bag(I.read_yearly_max(spark, state)) == bag(W.max_temperature(lines))


def test_weather_ingest_is_idempotent(spark, odd, tmp_path):
    lines = spark.read.parquet(f"{odd}/weather_lines.parquet")
    table, quarantine = str(tmp_path / "t"), str(tmp_path / "q")
    I.ingest_weather(spark, lines, table, quarantine)
    first = bag(I.read_readings(spark, table))
    held = spark.read.parquet(quarantine).count()
    I.ingest_weather(spark, lines, table, quarantine)
    assert bag(I.read_readings(spark, table)) == first
    assert spark.read.parquet(quarantine).count() == held
    assert len(first) == lines.select("value").distinct().count()
    assert held == sum(1 for r in first if r[-1] == "malformed")


def test_weather_ingest_completes_a_stopped_run(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/weather_lines.parquet")
    table, quarantine = str(tmp_path / "t"), str(tmp_path / "q")
    I.ingest_weather(spark, lines.where(F.col("file") < "1970"), table, quarantine)
    I.ingest_weather(spark, lines, table, quarantine)
    assert I.read_readings(spark, table).count() == lines.select("value").distinct().count()


def test_merges_write_only_changed_keys(spark, tmp_path):
    state = str(tmp_path / "state")
    one = spark.createDataFrame([("/a", 0, "x y y")], "path string, offset bigint, value string")
    two = spark.createDataFrame([("/b", 0, "y z")], "path string, offset bigint, value string")
    I.merge_word_counts(spark, state, one)
    I.merge_word_counts(spark, state, two)
    second = spark.read.parquet(f"{state}/totals/batch=1")
    assert bag(second) == [("y", 3), ("z", 1)]
    assert bag(I.read_word_count_totals(spark, state)) == [("x", 1), ("y", 3), ("z", 1)]

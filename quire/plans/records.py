"""Record jobs: Avro container files, SequenceFiles, JSON rendering and binary Avro datums.

``*_query(spark, tables_dir)`` functions read the ``user_records``, ``string_pairs``,
``seq_records``, ``avro_payloads`` and ``weather_lines`` tables. Jobs that write files put them
in a fresh folder under the session's checkpoint folder and return what they read back.
``*_SQL`` constants state results in DuckDB SQL over views named like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.avro import (DECODED_FIELDS, NAMESPACE, RECORDS, STRING_PAIR_FIELDS, STRING_PAIR_SCHEMA, USER_SCHEMA,
                                  WEATHER_RECORD_SCHEMA, datum_status, decode_datums, decode_datums_once, encode_record,
                                  resolve_fields)
from quire.operators.keyed import global_positions
from quire.operators.weather import valid_readings
from quire.plans.weather import hottest_reading
from quire.session import scratch_dir
from quire.sources.avro import read_avro, write_avro
from quire.sources.sequence import TABLE_ORDER, read_sequence_file, with_table_order, write_sequence_file
from quire.sources.tables import read_table
from quire.sources.text import check_output, read_lines

USER_COLUMNS = ("name", "favorite_number", "favorite_color")


# --- Avro container files -------------------------------------------------------------------------

def write_users(users: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write User records; a NULL name fails the write because the schema requires it."""
    write_avro(users.select(*USER_COLUMNS), path, USER_SCHEMA, overwrite=overwrite)


def write_avro_users_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_dir(spark, "avro-users")
    write_users(read_table(spark, tables_dir, "user_records"), out)
    return read_avro(spark, out).select(*USER_COLUMNS)


WRITE_AVRO_USERS_SQL = "SELECT name, favorite_number, favorite_color FROM user_records"

# Reader schema of the projected read: favorite_number dropped, favorite_animal added with a
# NULL default (its union lists null first so the default can be null).
USER_READER_SCHEMA = (
    '{"type": "record", "name": "User", "namespace": "demo.records", "fields": ['
    '{"name": "name", "type": "string"}, '
    '{"name": "favorite_color", "type": ["string", "null"]}, '
    '{"name": "favorite_animal", "type": ["null", "string"], "default": null}]}')


def read_users_projected(spark: SparkSession, path: str) -> DataFrame:
    """(name, favorite_color, favorite_animal) of User files, resolved against the reader schema."""
    return read_avro(spark, path, USER_READER_SCHEMA).select("name", "favorite_color", "favorite_animal")


def write_string_pairs(pairs: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write StringPair records; a NULL on either side fails the write."""
    write_avro(pairs.select("left", "right"), path, STRING_PAIR_SCHEMA, overwrite=overwrite)


def write_avro_string_pairs_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_dir(spark, "avro-pairs")
    write_string_pairs(read_table(spark, tables_dir, "string_pairs"), out)
    return read_avro(spark, out).select("left", "right")


WRITE_AVRO_STRING_PAIRS_SQL = "SELECT \"left\", \"right\" FROM string_pairs"


def weather_records(lines: DataFrame) -> DataFrame:
    """(year, temperature, stationID) for every strictly valid reading, repeats kept."""
    return valid_readings(lines).select("year", "temperature", F.col("station_id").alias("stationID"))


def write_weather_records(records: DataFrame, path: str) -> None:
    """Write WeatherRecord files, one folder per observation year (``obs_year=YYYY``).

    The year stays inside each record as well, so every file holds complete WeatherRecords. Rows
    are rebalanced on the year first, so each folder gets few, well-sized files. An existing
    output fails the write.
    """
    by_year = records.withColumn("obs_year", F.col("year")).hint("rebalance", "obs_year")
    write_avro(by_year, path, WEATHER_RECORD_SCHEMA, partition_by=["obs_year"])


def weather_readings_to_avro_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_dir(spark, "weather-avro")
    write_weather_records(weather_records(read_table(spark, tables_dir, "weather_lines")), out)
    return read_avro(spark, out).select("year", "temperature", "stationID")


WEATHER_READINGS_TO_AVRO_SQL = r"""
SELECT substring(value, 16, 4)::INT AS year, substring(value, 88, 5)::INT AS temperature,
  substring(value, 5, 6) || '-' || substring(value, 11, 5) AS stationID
FROM weather_lines
WHERE length(value) >= 93 AND regexp_full_match(substring(value, 16, 4), '[0-9]{4}')
  AND regexp_full_match(substring(value, 88, 5), '[+-][0-9]{4}') AND substring(value, 88, 5) <> '+9999'
  AND substring(value, 93, 1) IN ('0', '1', '4', '5', '9')"""


def run_hottest_reading(spark: SparkSession, inputs, output: str) -> DataFrame:
    """Read weather text files and write the hottest reading per year as WeatherRecord Avro.

    Rows are sorted by year across ordered part files; an existing output fails the job.
    """
    check_output(spark, output, inputs)
    result = hottest_reading(read_lines(spark, inputs))
    write_avro(result.orderBy("year"), output, WEATHER_RECORD_SCHEMA)
    return result


# --- JSON and binary datums -------------------------------------------------------------------------

def records_to_json(users: DataFrame) -> DataFrame:
    """(json): each User as a JSON object, NULL fields written as null, keys in schema order."""
    return users.select(F.to_json(F.struct(*USER_COLUMNS), {"ignoreNullFields": "false"}).alias("json"))


def records_to_json_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records_to_json(read_table(spark, tables_dir, "user_records"))


RECORDS_TO_JSON_SQL = ("SELECT to_json(struct_pack(name := name, favorite_number := favorite_number, "
                       "favorite_color := favorite_color))::VARCHAR AS json FROM user_records")


def encode_pairs(pairs: DataFrame) -> DataFrame:
    """(left, right, datum): each pair as a headerless binary StringPair datum."""
    return pairs.select("left", "right", encode_record(STRING_PAIR_FIELDS).alias("datum"))


def encode_avro_pairs_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encode_pairs(read_table(spark, tables_dir, "string_pairs"))


def _sql_varint(v: str) -> str:
    parts = []
    for i in range(5):
        more = f"CASE WHEN ({v}) >= {1 << (7 * (i + 1))} THEN 128 ELSE 0 END"
        byte = f"lpad(hex(((({v}) >> {7 * i}) & 127) | {more}), 2, '0')"
        parts.append(byte if i == 0 else f"CASE WHEN ({v}) >= {1 << (7 * i)} THEN {byte} ELSE '' END")
    return "unhex(" + " || ".join(parts) + ")"


ENCODE_AVRO_PAIRS_SQL = (
    'SELECT "left", "right", '
    + _sql_varint("octet_length(encode(\"left\")) * 2") + ' || encode("left") || '
    + _sql_varint("octet_length(encode(\"right\")) * 2") + ' || encode("right") AS datum FROM string_pairs')


def decode_payloads(payloads: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode message payloads by schema name into typed columns with a status.

    Status is tombstone (no payload), unknown_schema, corrupt (not exactly one datum of the
    schema) or ok; field columns are filled for ok rows of their schema only. The columns named
    in ``keep`` are passed through.
    """
    decoded = payloads.select("payload_id", "schema_name", *keep,
                              decode_datums(F.col("schema_name"), F.col("payload")).alias("_d"))
    cols = [F.col(f"_d.{n}").alias("station_id" if n == "stationID" else n) for n, _ in DECODED_FIELDS]
    return decoded.select("payload_id", "schema_name", F.col("_d.status").alias("status"), *cols, *keep)


def decode_avro_payloads_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_payloads(read_table(spark, tables_dir, "avro_payloads"))


# The records as newer programs know them.
NEWER_RECORDS = {
    f"{NAMESPACE}.User": [
        {"name": "full_name", "type": "string", "aliases": ["name"]},
        {"name": "favorite_number", "type": ["null", "long"]},
        {"name": "favorite_animal", "type": "string", "default": "none"},
    ],
    f"{NAMESPACE}.WeatherRecord": [
        {"name": "stationId", "type": "string", "aliases": ["stationID"]},
        {"name": "year", "type": "int"},
        {"name": "temperature", "type": "double"},
    ],
}


def resolve_payloads(payloads: DataFrame, newer: dict[str, list[dict]] = NEWER_RECORDS) -> DataFrame:
    """(payload_id, schema_name, fields...): payloads of older schemas as records of the newer ones.

    Payloads of other schemas and those that are not exactly one datum as written are left out. Each
    newer field is a column, NULL for the records that don't have it, so their names must differ.
    """
    decoded = payloads.where(F.col("schema_name").isin(*newer)).select(
        "payload_id", "schema_name", decode_datums_once("schema_name", "payload").alias("datum"))
    columns = []
    for schema, wanted in newer.items():
        written = RECORDS[schema]
        resolved = resolve_fields(written, wanted, {name: F.col(f"datum.{name}") for name, _ in written})
        columns += [F.when(F.col("schema_name") == schema, value).alias(name) for name, value in resolved.items()]
    return decoded.where("datum.status = 'ok'").select("payload_id", "schema_name", *columns)


def resolve_old_payloads_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resolve_payloads(read_table(spark, tables_dir, "avro_payloads")).withColumnRenamed("stationId", "station_id")


def write_payload_quarantine(payloads: DataFrame, path: str) -> None:
    """Write the payloads that do not decode, bytes included, with the status that tells why."""
    status = datum_status("schema_name", "payload")
    payloads.select("payload_id", "schema_name", "produced_at", status.alias("status"), "payload") \
        .where(F.col("status") != "ok").write.mode("errorifexists").parquet(path)


def quarantine_avro_payloads_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payloads that do not decode, quarantined and then replayed from the quarantine alone."""
    root = scratch_dir(spark, "payload-quarantine")
    write_payload_quarantine(read_table(spark, tables_dir, "avro_payloads"), f"{root}/first")
    write_payload_quarantine(spark.read.parquet(f"{root}/first"), f"{root}/replayed")
    return spark.read.parquet(f"{root}/replayed")


def payload_counts(payloads: DataFrame) -> DataFrame:
    """(day, schema_name, status, payloads): message counts per UTC production day.

    Only the status is needed, so no fields come back from decoding.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("produced_at") / F.lit(86_400_000_000)).cast("int"))
    statuses = payloads.select(day.alias("day"), "schema_name",
                               datum_status("schema_name", "payload").alias("status"))
    return statuses.groupBy("day", "schema_name", "status").agg(F.count(F.lit(1)).alias("payloads"))


def avro_payload_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payload_counts(read_table(spark, tables_dir, "avro_payloads"))


# --- profiles -----------------------------------------------------------------------------------------

def user_field_profile(users: DataFrame) -> DataFrame:
    """One row: rows, null counts, distinct names and colors, and the most common color.

    Color counts are one partial aggregate; one scalar subquery over it gives both the distinct
    color count and the top color (the most frequent, ties to the smallest).
    """
    colors = users.where(F.col("favorite_color").isNotNull()).groupBy("favorite_color") \
        .agg(F.count(F.lit(1)).alias("n"))
    summary = colors.agg(F.struct(F.count(F.lit(1)).alias("distinct"),
                                  F.min(F.struct((-F.col("n")).alias("neg"), "favorite_color"))["favorite_color"]
                                  .alias("top")).alias("s")).scalar()
    n_colors, top = summary["distinct"], summary["top"]
    return users.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("favorite_number").isNull(), 1)).alias("null_numbers"),
        F.count(F.when(F.col("favorite_color").isNull(), 1)).alias("null_colors"),
        F.countDistinct("name").alias("distinct_names"),
    ).select("rows", "null_numbers", "null_colors", "distinct_names",
             n_colors.alias("distinct_colors"), top.alias("top_color"))


def user_field_profile_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_field_profile(read_table(spark, tables_dir, "user_records"))


USER_FIELD_PROFILE_SQL = """
SELECT count(*)::BIGINT AS rows, count(*) FILTER (WHERE favorite_number IS NULL)::BIGINT AS null_numbers,
  count(*) FILTER (WHERE favorite_color IS NULL)::BIGINT AS null_colors,
  count(DISTINCT name)::BIGINT AS distinct_names, count(DISTINCT favorite_color)::BIGINT AS distinct_colors,
  (SELECT favorite_color FROM user_records WHERE favorite_color IS NOT NULL GROUP BY favorite_color
   ORDER BY count(*) DESC, favorite_color LIMIT 1) AS top_color
FROM user_records"""


def max_favorite_number_by_color(users: DataFrame) -> DataFrame:
    """(favorite_color, max_number, users) over users with a number; NULL color is its own group."""
    return users.where(F.col("favorite_number").isNotNull()).groupBy("favorite_color").agg(
        F.max("favorite_number").alias("max_number"), F.count(F.lit(1)).alias("users"))


def max_favorite_number_by_color_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return max_favorite_number_by_color(read_table(spark, tables_dir, "user_records"))


MAX_FAVORITE_NUMBER_BY_COLOR_SQL = """
SELECT favorite_color, max(favorite_number) AS max_number, count(*)::BIGINT AS users
FROM user_records WHERE favorite_number IS NOT NULL GROUP BY favorite_color"""


# --- SequenceFiles ------------------------------------------------------------------------------------

def write_sequence_file_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """seq_records written as SequenceFiles, one per source file, and read back."""
    out = scratch_dir(spark, "seqfiles")
    records = with_table_order(read_table(spark, tables_dir, "seq_records"))
    write_sequence_file(records, out, group="file", order=TABLE_ORDER)
    return read_sequence_file(spark, out)


WRITE_SEQUENCE_FILE_SQL = "SELECT key, value FROM seq_records"


def sequence_file_summary(records: DataFrame) -> DataFrame:
    """Per file: records, key sum (64-bit), key range, distinct values and the largest value count.

    Counting per (file, value) first gives both the distinct values and the most repeated one
    in a second, much smaller aggregate.
    """
    per_value = records.groupBy("file", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("key").cast("bigint")).alias("s"),
        F.min("key").alias("lo"), F.max("key").alias("hi"))
    return per_value.groupBy("file").agg(
        F.sum("n").alias("records"), F.sum("s").alias("key_sum"), F.min("lo").alias("min_key"),
        F.max("hi").alias("max_key"), F.count(F.lit(1)).alias("distinct_values"),
        F.max("n").alias("max_value_count"))


def sequence_file_summary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequence_file_summary(read_table(spark, tables_dir, "seq_records"))


SEQUENCE_FILE_SUMMARY_SQL = """
WITH v AS (SELECT file, value, count(*) AS n FROM seq_records GROUP BY file, value)
SELECT s.file, count(*)::BIGINT AS records, sum(key::BIGINT)::BIGINT AS key_sum, min(key) AS min_key, max(key) AS max_key,
  (SELECT count(*) FROM v WHERE v.file = s.file)::BIGINT AS distinct_values,
  (SELECT max(n) FROM v WHERE v.file = s.file)::BIGINT AS max_value_count
FROM seq_records s GROUP BY s.file"""


#: Copies of one row that a task writes out at once.
COPIES = 100_000


def sort_records(records: DataFrame) -> DataFrame:
    """(pos, text_pos, key, value, file): positions by integer key and by the key's decimal text.

    Both orders break ties by value then file. Identical rows are counted first, so only different
    rows are sorted; the k-th copy of a row in one order is its k-th copy in the other. In the end
    the copies are written out by many tasks, however often a row repeats.
    """
    keys = ["key", "value", "file"]
    rows = records.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies"))
    rows = global_positions(rows, [F.col(k) for k in keys], pos="_first", weight="_copies")
    rows = global_positions(rows, [F.col("key").cast("string"), F.col("value"), F.col("file")], pos="_text_first", weight="_copies")
    tasks = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = rows.withColumn("_from", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_copies") - 1, F.lit(COPIES).cast("bigint"))))
    parts = parts.repartition(tasks, F.col("_first") + F.col("_from"))
    copy = F.explode(F.sequence(F.col("_from"), F.least(F.col("_from") + COPIES, F.col("_copies")) - 1)).alias("_copy")
    return parts.select("*", copy).select((F.col("_first") + F.col("_copy")).cast("bigint").alias("pos"),
                                          (F.col("_text_first") + F.col("_copy")).cast("bigint").alias("text_pos"), *keys)


def sort_sequence_records_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sort_records(read_table(spark, tables_dir, "seq_records"))


def write_sorted_records(sorted_rows: DataFrame, path: str) -> None:
    """Write rows as Parquet part files that, read in name order, ascend by ``pos``."""
    sorted_rows.orderBy("pos").write.mode("errorifexists").parquet(path)


SORT_SEQUENCE_RECORDS_SQL = """
WITH r AS (SELECT key, value, file, row_number() OVER (ORDER BY key, value, file) AS pos FROM seq_records),
g AS (SELECT key, value, file, min(pos) AS g1 FROM r GROUP BY key, value, file),
t AS (SELECT key, value, file, row_number() OVER (ORDER BY key::VARCHAR, value, file) AS tp FROM seq_records),
h AS (SELECT key, value, file, min(tp) AS g2 FROM t GROUP BY key, value, file)
SELECT r.pos::BIGINT AS pos, (h.g2 + r.pos - g.g1)::BIGINT AS text_pos, r.key, r.value, r.file
FROM r JOIN g ON r.key = g.key AND r.value = g.value AND r.file = g.file
JOIN h ON r.key = h.key AND r.value = h.value AND r.file = h.file"""

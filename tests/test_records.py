import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quire.functions.avro import (RECORDS, STRING_PAIR_FIELDS, USER_FIELDS, WEATHER_RECORD_FIELDS, decode_records, encode_record,
                                  resolve_fields)
from quire.plans import records as R
from quire.sources.avro import read_avro
from quire.sources.sequence import TABLE_ORDER, read_sequence_file, with_table_order, write_sequence_file
from tests.avro_reader import decode_one, read_container_schema
from tests.compare import assert_matches_sql

SQL_QUERIES = ["write_avro_users", "write_avro_string_pairs", "weather_readings_to_avro", "records_to_json",
               "encode_avro_pairs", "user_field_profile", "max_favorite_number_by_color", "write_sequence_file",
               "sequence_file_summary", "sort_sequence_records"]


@pytest.mark.parametrize("name", SQL_QUERIES)
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, tables, name):
    d = os.path.join(data_root, tables)
    assert_matches_sql(getattr(R, f"{name}_query")(spark, d), d, getattr(R, f"{name.upper()}_SQL"))


USERS = [("Alyssa", 256, None), ("Ben", 7, "red"), ("Charlie", None, "blue")]
USER_DATUMS = ["0c416c7973736100800402", "0642656e000e0006726564", "0e436861726c696502000862 6c7565"]


def test_encode_golden_datums(spark):
    users = spark.createDataFrame(USERS, "name string, favorite_number int, favorite_color string")
    got = [bytes(r.d).hex() for r in users.select(encode_record(USER_FIELDS).alias("d")).collect()]
    assert got == [h.replace(" ", "") for h in USER_DATUMS]
    pairs = spark.createDataFrame([("L", "R"), ("", "")], "left string, right string")
    assert [bytes(r.datum).hex() for r in R.encode_pairs(pairs).collect()] == ["024c0252", "0000"]


def test_encode_long_strings_and_extreme_ints(spark):
    df = spark.createDataFrame([(2147483647, -2147483648, "é" * 5000)], "year int, temperature int, stationID string")
    datum = bytes(df.select(encode_record(WEATHER_RECORD_FIELDS).alias("d")).first().d)
    assert decode_one(datum, WEATHER_RECORD_FIELDS) == ("ok", {"year": 2147483647, "temperature": -2147483648,
                                                               "stationID": "é" * 5000})


def test_decode_golden_and_corrupt_datums():
    # The corrupt datums below are made up for the test from the valid ones.
    for (name, number, color), hexed in zip(USERS, USER_DATUMS):
        status, values = decode_one(bytes.fromhex(hexed.replace(" ", "")), USER_FIELDS)
        assert status == "ok" and values == {"name": name, "favorite_number": number, "favorite_color": color}
    good = bytes.fromhex("024c0252")
    assert decode_one(good[:-1], STRING_PAIR_FIELDS)[0] == "corrupt"          # ends early
    assert decode_one(good + b"\x00", STRING_PAIR_FIELDS)[0] == "corrupt"     # bytes left over
    assert decode_one(bytes.fromhex("0241040402"), USER_FIELDS)[0] == "corrupt"  # union index 2
    assert decode_one(bytes.fromhex("014c0252"), STRING_PAIR_FIELDS)[0] == "corrupt"  # negative length
    assert decode_one(bytes.fromhex("02ff0252"), STRING_PAIR_FIELDS)[0] == "corrupt"  # invalid UTF-8
    too_big = bytes.fromhex("8080808020") + bytes.fromhex("00") + bytes.fromhex("0241")
    assert decode_one(too_big, WEATHER_RECORD_FIELDS)[0] == "corrupt"         # int beyond 32 bits


def test_decode_payloads_statuses(spark):
    # Payloads made up for the test, including truncated and malformed ones.
    rows = [(1, "demo.records.StringPair", bytes.fromhex("024c0252")), (2, "demo.records.User", None),
            (3, "demo.records.Legacy", b"\x00"), (4, "demo.records.User", bytes.fromhex("0c416c79")),
            (5, "demo.records.WeatherRecord", bytes.fromhex("a01f2b1630303030")),
            (6, "demo.records.User", bytes.fromhex("0642656e000e0006726564"))]
    df = spark.createDataFrame(rows, "payload_id bigint, schema_name string, payload binary")
    got = {r.payload_id: r for r in R.decode_payloads(df).collect()}
    assert [got[i].status for i in range(1, 7)] == ["ok", "tombstone", "unknown_schema", "corrupt", "corrupt", "ok"]
    assert (got[1].left, got[1].right, got[1].name) == ("L", "R", None)
    assert (got[6].name, got[6].favorite_number, got[6].favorite_color) == ("Ben", 7, "red")


def test_decode_inverts_encode_on_table(spark, sf001):
    pairs = spark.read.parquet(f"{sf001}/string_pairs.parquet")
    encoded = R.encode_pairs(pairs).select(F.monotonically_increasing_id().alias("payload_id"),
                                           F.lit("demo.records.StringPair").alias("schema_name"),
                                           F.col("datum").alias("payload"), "left", "right")
    decoded = R.decode_payloads(encoded.select("payload_id", "schema_name", "payload")).alias("d")
    joined = decoded.join(encoded.alias("e"), "payload_id")
    assert joined.where("d.status != 'ok' OR d.left != e.left OR d.right != e.right").count() == 0


def _avro_files(path):
    return sorted(os.path.join(path, p) for p in os.listdir(path) if p.endswith(".avro"))


def test_write_users_header_and_null_rejection(spark, tmp_path):
    users = spark.createDataFrame(USERS, "name string, favorite_number int, favorite_color string")
    out = str(tmp_path / "users")
    R.write_users(users, out)
    schema = read_container_schema(_avro_files(out)[0])
    assert schema["name"] == "User"
    assert [f["type"] for f in schema["fields"]] == ["string", ["int", "null"], ["string", "null"]]
    assert sorted(tuple(r) for r in read_avro(spark, out).collect()) == sorted(USERS, key=lambda r: r[0])
    bad = spark.createDataFrame([(None, 1, "x")], "name string, favorite_number int, favorite_color string")
    with pytest.raises(Exception):
        R.write_users(bad, str(tmp_path / "bad"))
    with pytest.raises(Exception):
        R.write_users(users, out)


def test_projected_read_drops_and_defaults(spark, tmp_path):
    users = spark.createDataFrame(USERS, "name string, favorite_number int, favorite_color string")
    out = str(tmp_path / "users")
    R.write_users(users, out)
    got = sorted(tuple(r) for r in R.read_users_projected(spark, out).collect())
    assert got == [("Alyssa", None, None), ("Ben", "red", None), ("Charlie", "blue", None)]


def test_string_pair_header_and_round_trip(spark, tmp_path):
    rows = [("a ", ""), ("x" * 5000, "東京"), ("same", "same")]
    out = str(tmp_path / "pairs")
    R.write_string_pairs(spark.createDataFrame(rows, "left string, right string"), out)
    schema = read_container_schema(_avro_files(out)[0])
    assert (schema["name"], [f["name"] for f in schema["fields"]]) == ("StringPair", ["left", "right"])
    assert sorted(tuple(r) for r in read_avro(spark, out).collect()) == sorted(rows)
    with pytest.raises(Exception):
        R.write_string_pairs(spark.createDataFrame([("a", None)], "left string, right string"), str(tmp_path / "bad"))


def test_weather_records_partitioned_by_year(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/weather_lines.parquet")
    out = str(tmp_path / "wr")
    R.write_weather_records(R.weather_records(lines), out)
    years = sorted(p for p in os.listdir(out) if p.startswith("obs_year="))
    assert years
    first = _avro_files(os.path.join(out, years[0]))[0]
    assert read_container_schema(first)["name"] == "WeatherRecord"


def test_records_to_json_round_trip(spark):
    rows = USERS + [("quote \" and \\ and \n", -2147483648, "")]
    users = spark.createDataFrame(rows, "name string, favorite_number int, favorite_color string")
    for r, src in zip(R.records_to_json(users).collect(), rows):
        parsed = json.loads(r.json)
        assert list(parsed) == ["name", "favorite_number", "favorite_color"]
        assert tuple(parsed.values()) == src


PHRASES = ["rain, later dry", "fog in the valley", "wind from the west", "snow, above 900 m", "clear sky"]


@pytest.mark.parametrize("compression", ["NONE", "RECORD", "BLOCK"])
def test_sequence_file_round_trip(spark, tmp_path, compression):
    rows = [(100 - i, PHRASES[i % 5], "demo.seq") for i in range(100)]
    df = spark.createDataFrame(rows, "key int, value string, file string")
    out = str(tmp_path / "seq")
    write_sequence_file(df, out, group="file", compression=compression, codec="deflate")
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    assert len(parts) == 1
    head = open(os.path.join(out, parts[0]), "rb").read(200)
    assert head[:3] == b"SEQ" and b"org.apache.hadoop.io.IntWritable" in head and b"org.apache.hadoop.io.Text" in head
    back = read_sequence_file(spark, out)
    assert back.agg(F.sum("key")).first()[0] == 5050
    assert sorted(r["count"] for r in back.groupBy("value").count().collect()) == [20] * 5
    with pytest.raises(Exception):
        write_sequence_file(df, out, group="file")


def test_sequence_file_one_part_per_source_file(spark, sf001, tmp_path):
    records = spark.read.parquet(f"{sf001}/seq_records.parquet")
    out = str(tmp_path / "seq")
    write_sequence_file(records, out, group="file")
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(parts) == records.select("file").distinct().count()


def test_sequence_file_keeps_table_order(spark, sf001, tmp_path):
    records = with_table_order(spark.read.parquet(f"{sf001}/seq_records.parquet"))
    out = str(tmp_path / "seq")
    write_sequence_file(records, out, group="file", order=TABLE_ORDER)
    want = {}
    for r in sorted(records.collect(), key=lambda r: (r.file_path, r.row_index)):
        want.setdefault(r.file, []).append((r.key, r.value))
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    got = [[tuple(r) for r in read_sequence_file(spark, f"{out}/{p}").coalesce(1).collect()] for p in parts[:40]]
    assert got == [want[f] for f in sorted(want)][:40]


def test_sequence_file_splits_groups_on_request(spark, tmp_path):
    df = spark.createDataFrame([(i, "v", "big") for i in range(50)] + [(1, "w", "small")],
                               "key int, value string, file string")
    out = str(tmp_path / "seq")
    write_sequence_file(df, out, group="file", parts_per_file=2)
    back = read_sequence_file(spark, out)
    assert back.count() == 51
    assert len([p for p in os.listdir(out) if p.startswith("part-")]) == 4


def test_sequence_file_refuses_wide_keys(spark, tmp_path):
    df = spark.createDataFrame([(2 ** 40, "v")], "key bigint, value string")
    with pytest.raises(ValueError):
        write_sequence_file(df, str(tmp_path / "seq"))
    assert not os.path.exists(tmp_path / "seq")


def test_sort_records_orders(spark, tmp_path):
    rows = [(163, "b", "f"), (67, "a", "f"), (67, "a", "f"), (9, "z", "g"), (1000, "a", "f")]
    df = spark.createDataFrame(rows, "key int, value string, file string")
    got = sorted(tuple(r) for r in R.sort_records(df).collect())
    assert [r[2] for r in got] == [9, 67, 67, 163, 1000]
    by_text = [r[2] for r in sorted(got, key=lambda r: r[1])]
    assert by_text == [1000, 163, 67, 67, 9]
    dup = [r for r in got if r[2] == 67]
    assert {r[0] for r in dup} == {2, 3} and {r[1] for r in dup} == {3, 4}
    out = str(tmp_path / "sorted")
    R.write_sorted_records(R.sort_records(df), out)
    assert [r.pos for r in spark.read.parquet(out).collect()] == [1, 2, 3, 4, 5]


def test_sort_records_keeps_rows_with_nulls(spark):
    rows = [(None, "a", "f"), (5, None, "f"), (5, None, "f"), (7, "b", None)]
    df = spark.createDataFrame(rows, "key int, value string, file string")
    got = R.sort_records(df).collect()
    assert len(got) == 4
    assert sorted(r.pos for r in got) == [1, 2, 3, 4] and sorted(r.text_pos for r in got) == [1, 2, 3, 4]


def test_payload_counts_and_quarantine_on_built_messages(spark, tmp_path):
    day = dt.datetime(2024, 5, 1, 12)
    pair, unknown = "demo.records.StringPair", "demo.records.Other"
    # Made-up messages: two good pairs, one cut short, one of a schema nobody knows, one tombstone.
    rows = [(1, pair, b"\x02a\x02b", day), (2, pair, b"\x00\x00", day), (3, pair, b"\x04a", day),
            (4, unknown, b"\x00", day), (5, pair, None, day)]
    df = spark.createDataFrame([(i, s, p and bytearray(p), t) for i, s, p, t in rows],
                               "payload_id bigint, schema_name string, payload binary, produced_at timestamp")
    counts = {(r.schema_name, r.status): r.payloads for r in R.payload_counts(df).collect()}
    assert counts == {(pair, "ok"): 2, (pair, "corrupt"): 1, (pair, "tombstone"): 1, (unknown, "unknown_schema"): 1}
    R.write_payload_quarantine(df, str(tmp_path / "q"))
    held = {r.payload_id: (r.status, r.payload and bytes(r.payload)) for r in spark.read.parquet(str(tmp_path / "q")).collect()}
    assert held == {3: ("corrupt", b"\x04a"), 4: ("unknown_schema", b"\x00"), 5: ("tombstone", None)}


def test_copies_of_one_record_are_written_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(R, "COPIES", 100)
    copies = spark.range(5000).selectExpr("163 AS key", "'same' AS value", "'a' AS file")
    others = spark.createDataFrame([(67, "x", "a"), (200, "y", "b")], "key int, value string, file string")
    rows = R.sort_records(copies.union(others)).withColumn("task", F.spark_partition_id()).collect()
    assert sorted(r.pos for r in rows) == sorted(r.text_pos for r in rows) == list(range(1, 5003))
    assert {r.key: (r.pos, r.text_pos) for r in rows if r.key != 163} == {67: (1, 5002), 200: (5002, 5001)}
    assert all(r.pos == r.text_pos + 1 for r in rows if r.key == 163)
    assert len({r.task for r in rows}) > 3


def test_whole_batches_decode_like_single_payloads(sf001):
    """All payloads, and copies damaged here on purpose: cut, extended, or with one byte changed."""
    table = pq.read_table(f"{sf001}/avro_payloads.parquet").to_pandas()
    for schema, fields in RECORDS.items():
        whole = [bytes(p) for p in table.payload[table.schema_name == schema] if p is not None]
        damaged = [p[:k % (len(p) + 1)] + bytes([k * 37 % 256]) + p[k % (len(p) + 1) + k % 2:] for k, p in enumerate(whole)]
        damaged += [b"", b"\xff" * 9 + b"\x01", b"\xff" * 9 + b"\x02", b"\xff" * 12, b"\x00" * 3, "\ud800".encode("utf-8", "surrogatepass")]
        payloads = whole + damaged
        intact, values = decode_records(pa.array([b"sliced off", *payloads], pa.binary())[1:], fields)
        rows = zip(*(column.to_pylist() for column in values.values()))
        for payload, good, row in zip(payloads, intact, rows, strict=True):
            assert (("ok", dict(zip(values, row))) if good else ("corrupt", {})) == decode_one(payload, fields), payload


def test_payload_counts_of_hand_made_messages(spark):
    day = "timestamp'2024-03-01 23:59:59'"
    rows = spark.sql(f"""SELECT * FROM VALUES ('demo.records.StringPair', X'02610262', {day}), ('demo.records.StringPair', X'026102', {day}),
        ('demo.records.StringPair', X'0000', {day} + INTERVAL 1 SECOND), ('demo.records.User', NULL, {day}), ('other', X'00', {day}),
        (NULL, X'00', {day}), ('demo.records.StringPair', X'0000', {day}) AS t(schema_name, payload, produced_at)""")
    got = sorted((str(r.day), str(r.schema_name), r.status, r.payloads) for r in R.payload_counts(rows).collect())
    assert got == [("2024-03-01", "None", "unknown_schema", 1), ("2024-03-01", "demo.records.StringPair", "corrupt", 1),
                   ("2024-03-01", "demo.records.StringPair", "ok", 2), ("2024-03-01", "demo.records.User", "tombstone", 1),
                   ("2024-03-01", "other", "unknown_schema", 1), ("2024-03-02", "demo.records.StringPair", "ok", 1)]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_old_payloads_resolve_to_the_newer_records(spark, data_root, tables):
    d = os.path.join(data_root, tables)
    want = []
    for r in R.decode_avro_payloads_query(spark, d).where("status = 'ok'").collect():
        if r.schema_name == "demo.records.User":
            want.append((r.payload_id, r.schema_name, r.name, r.favorite_number, "none", None, None, None))
        elif r.schema_name == "demo.records.WeatherRecord":
            want.append((r.payload_id, r.schema_name, None, None, None, r.station_id, r.year, float(r.temperature)))
    got = R.resolve_old_payloads_query(spark, d)
    assert [f"{n} {t}" for n, t in got.dtypes] == [
        "payload_id bigint", "schema_name string", "full_name string", "favorite_number bigint", "favorite_animal string",
        "station_id string", "year int", "temperature double"]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want)) and want


@pytest.mark.parametrize("field", [
    {"name": "colour", "type": "string"},                              # never written, no default
    {"name": "favorite_number", "type": "long"},                       # may be null as written
    {"name": "name", "type": "int"},                                   # text is no number
    {"name": "favorite_number", "type": ["null", "string"]}])
def test_schemas_that_do_not_resolve_are_refused(spark, field):
    with pytest.raises(ValueError):
        resolve_fields(USER_FIELDS, [field], {n: F.lit(None) for n, _ in USER_FIELDS})


def test_defaults_and_promotions(spark):
    wanted = [{"name": "name", "type": "bytes"}, {"name": "age", "type": ["null", "long"], "default": None},
              {"name": "number", "type": ["double", "null"], "aliases": ["n", "favorite_number"]}]
    row = spark.range(1).select(*(c.alias(n) for n, c in resolve_fields(
        USER_FIELDS, wanted, {"name": F.lit("é"), "favorite_number": F.lit(7), "favorite_color": F.lit("red")}).items()))
    assert row.dtypes == [("name", "binary"), ("age", "bigint"), ("number", "double")]
    assert tuple(row.first()) == (bytearray("é".encode()), None, 7.0)

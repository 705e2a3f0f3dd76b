"""Generated inputs compared with plain-Python statements of the same rules."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from quire.functions.avro import STRING_PAIR_FIELDS, WEATHER_RECORD_FIELDS, encode_record
from quire.functions.text import code_point_at
from quire.functions.weather import observation_time
from quire.plans import text as T
from tests.avro_reader import decode_one

# Characters that exercise the token rule: the five separators, vertical tab, no-break space,
# accents, CJK and a supplementary character, plus plain letters.
ALPHABET = st.sampled_from(list(" \t\n\r\x0c\x0b\xa0ab.,'\"éß東\U00010400z1"))
TEXT = st.text(alphabet=ALPHABET, max_size=40)
SETTINGS = settings(max_examples=15, deadline=None)


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=30))
def test_tokens_match_python_rule(spark, values):
    df = spark.createDataFrame([("/d/f", i, v) for i, v in enumerate(values)], "path string, offset bigint, value string")
    got = [(r.offset, r.position, r.word) for r in T.tokenize_lines(df).collect()]
    want = [(i, j, w) for i, v in enumerate(values) for j, w in enumerate(re.findall(r"[^ \t\n\r\f]+", v))]
    assert sorted(got) == sorted(want)


@SETTINGS
@given(st.lists(st.tuples(st.text(max_size=30), st.text(max_size=30)), min_size=1, max_size=30))
def test_string_pair_datums_round_trip(spark, pairs):
    df = spark.createDataFrame(pairs, "left string, right string")
    for (left, right), r in zip(pairs, df.select(encode_record(STRING_PAIR_FIELDS).alias("d")).collect()):
        assert decode_one(bytes(r.d), STRING_PAIR_FIELDS) == ("ok", {"left": left, "right": right})


INT32 = st.integers(min_value=-(2 ** 31), max_value=2 ** 31 - 1)


@SETTINGS
@given(st.lists(st.tuples(INT32, INT32, st.text(max_size=12)), min_size=1, max_size=30))
def test_weather_record_datums_round_trip(spark, rows):
    df = spark.createDataFrame(rows, "year int, temperature int, stationID string")
    for (y, t, s), r in zip(rows, df.select(encode_record(WEATHER_RECORD_FIELDS).alias("d")).collect()):
        assert decode_one(bytes(r.d), WEATHER_RECORD_FIELDS) == ("ok", {"year": y, "temperature": t, "stationID": s})


def python_code_point(value: str, k: int):
    raw = value.encode("utf-8")
    if k >= len(raw) or 0x80 <= raw[k] <= 0xBF:
        return None
    return ord(raw[k:].decode("utf-8")[0])


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=20), st.integers(min_value=0, max_value=12))
def test_code_point_matches_python(spark, values, k):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = [r.c for r in df.select(code_point_at("value", k).alias("c")).collect()]
    assert got == [python_code_point(v, k) for v in values]


def python_time(text: str):
    if len(text) < 12 or not text[:12].isdigit():
        return None
    try:
        return dt.datetime(int(text[0:4]), int(text[4:6]), int(text[6:8]), int(text[8:10]), int(text[10:12]))
    except ValueError:
        return None


STAMP = st.builds(lambda y, mo, d, h, mi: f"{y:04d}{mo:02d}{d:02d}{h:02d}{mi:02d}",
                  st.integers(1000, 9999), st.integers(0, 14), st.integers(0, 33), st.integers(0, 25), st.integers(0, 61))


@SETTINGS
@given(st.lists(STAMP, min_size=1, max_size=30))
def test_observation_time_matches_calendar(spark, stamps):
    lines = ["0" * 15 + s + "0" * 66 for s in stamps]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = [r.t for r in df.select(observation_time("value").alias("t")).collect()]
    assert got == [python_time(s) for s in stamps]

import gzip
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from quire.operators.weather import parse_lenient, parse_strict
from quire.plans import records as R
from quire.plans import weather as W
from tests.avro_reader import read_container_schema
from tests.compare import assert_matches_sql, duck

SQL_QUERIES = ["parse_weather_lenient", "parse_weather_strict", "valid_readings", "flag_readings",
               "observation_time", "weather_quality_report", "quarantine_weather_lines", "duplicate_weather_lines",
               "late_weather_lines", "max_temperature", "max_temperature_compressed", "hottest_reading",
               "max_temperature_per_station_year", "monthly_max_temperature", "hottest_reading_per_station",
               "station_year_coverage", "top_hottest_stations_per_year", "temperature_trend_per_station",
               "temperature_anomalies", "yearly_temperature_summary", "station_inventory",
               "yearly_max_dew_point", "yearly_pressure_extremes", "yearly_maximum_departure", "station_record_highs",
               "station_reporting_gaps"]


@pytest.mark.parametrize("name", SQL_QUERIES)
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, tables, name):
    d = os.path.join(data_root, tables)
    assert_matches_sql(getattr(W, f"{name}_query")(spark, d), d, getattr(W, f"{name.upper()}_SQL"), rel=1e-9)


def line(station: str, time: str, temp: str, quality: str, tail: str = "") -> str:
    """A fixed-width line: 4 filler characters, the 11-digit station, the time, 60 fillers, reading."""
    usaf, wban = station.split("-")
    return "0000" + usaf + wban + time + "0" * 60 + temp + quality + tail


FIXTURE = [
    ("000002-99999", "195005151200", "+0022", "1"),
    ("000001-99999", "195005151800", "+0022", "5"),
    ("000001-99999", "195006010000", "+9999", "9"),
    ("000001-99999", "195007010000", "+0400", "2"),
    ("000003-99999", "195008010000", "00300", "1"),
    ("000001-99999", "195101010000", "-0011", "0"),
    ("000002-99999", "195101020000", "-9999", "4"),
    ("000001-99999", "195201010000", "+9999", "1"),
]
LENIENT = ["valid", "valid", "missing", "bad_quality", "valid", "valid", "valid", "missing"]
STRICT = ["valid", "valid", "missing", "bad_quality", "malformed", "valid", "valid", "missing"]


@pytest.fixture
def weather(spark):
    rows = [(f"{r[1][:4]}/{r[0]}-{r[1][:4]}.gz", line(*r), None) for r in FIXTURE]
    return spark.createDataFrame(rows, "file string, value string, ingested_at timestamp")


def test_fixture_classification(weather):
    assert [r.status for r in parse_lenient(weather).collect()] == LENIENT
    assert [r.status for r in parse_strict(weather).collect()] == STRICT
    assert all(len(r.line) == 93 for r in parse_strict(weather).collect())


def test_fixture_yearly_maxima(weather):
    assert sorted(tuple(r) for r in W.max_temperature(weather).collect()) == [("1950", 300), ("1951", -11)]


def test_fixture_hottest_reading_tie_goes_to_smallest_station(weather):
    got = sorted(tuple(r) for r in W.hottest_reading(weather).collect())
    assert got == [(1950, 22, "000001-99999"), (1951, -11, "000001-99999")]


@pytest.mark.parametrize("temp,lenient,strict", [
    ("+00A2", "malformed", "malformed"), (" 0022", "malformed", "malformed"), ("00022", "valid", "malformed"),
    ("-9999", "valid", "valid"), ("09999", "missing", "malformed")])
def test_temperature_field_rules(spark, temp, lenient, strict):
    df = spark.createDataFrame([(line("000001-99999", "195005151200", temp, "1"),)], "value string")
    assert parse_lenient(df).first().status == lenient
    assert parse_strict(df).first().status == strict


def test_short_empty_and_bad_year_lines(spark):
    # Damaged lines made up for the test: cut short, empty, and a letter in the year.
    full = line("000001-99999", "195005151200", "+0022", "1")
    rows = [(full[:92],), ("",), (full[:15] + "19X0" + full[19:],)]
    df = spark.createDataFrame(rows, "value string")
    strict = parse_strict(df).collect()
    assert [r.status for r in strict] == ["malformed"] * 3
    assert strict[0].station_id is None and strict[0].temperature is None
    flags = W.flag_readings(df).collect()
    assert all(r.is_malformed and not r.is_missing and not r.is_valid for r in flags)
    reasons = [r.reason for r in W.quarantine(df.select(F.lit("f").alias("file"), "value",
                                                         F.lit(None).cast("timestamp").alias("ingested_at"))).collect()]
    assert reasons == ["short", "short", "bad_year"]


@pytest.mark.parametrize("time,ok", [("195013151200", False), ("195005321200", False), ("195002301200", False),
                                     ("195005152400", False), ("195005151260", False), ("195202291259", True),
                                     ("19500515120x", False)])
def test_observation_time_is_strict_calendar(spark, time, ok):
    df = spark.createDataFrame([(line("000001-99999", time, "+0022", "1"),)], "value string")
    observed = W.observation_times(df).first().observed
    assert (observed is not None) == ok
    status = parse_strict(df).first().status
    assert status == "valid"


def test_run_max_temperature_gzip_output(spark, weather, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    (src / "lines.txt").write_text("\n".join(r.value for r in weather.collect()) + "\n")
    out = str(tmp_path / "out")
    W.run_max_temperature(spark, [str(src)], out, codec="gzip")
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    assert parts and all(p.endswith(".gz") for p in parts)
    text = b""
    for p in parts:
        raw = open(os.path.join(out, p), "rb").read()
        assert raw[:2] == b"\x1f\x8b"
        text += gzip.decompress(raw)
    assert text.decode().splitlines() == ["1950\t300", "1951\t-11"]
    with pytest.raises(Exception):
        W.run_max_temperature(spark, [str(src)], out)


def test_run_hottest_reading_writes_weather_records(spark, weather, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    (src / "lines.txt").write_text("\n".join(r.value for r in weather.collect()) + "\n")
    out = str(tmp_path / "avro")
    R.run_hottest_reading(spark, [str(src)], out)
    files = sorted(p for p in os.listdir(out) if p.endswith(".avro"))
    schema = read_container_schema(os.path.join(out, files[0]))
    assert schema["name"] == "WeatherRecord"
    assert [(f["name"], f["type"]) for f in schema["fields"]] == [("year", "int"), ("temperature", "int"),
                                                                 ("stationID", "string")]
    got = sorted(tuple(r) for r in spark.read.format("org.apache.spark.sql.avro.AvroFileFormat").load(out).collect())
    assert got == [(1950, 22, "000001-99999"), (1951, -11, "000001-99999")]


def test_hottest_equals_lenient_max_on_signed_lines(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/weather_lines.parquet")
    signed = lines.where(F.substring("value", 88, 1).isin("+", "-"))
    a = {(r.year, r.temperature) for r in W.hottest_reading(signed).collect()}
    b = {(int(r.year), r.temperature) for r in W.max_temperature(signed).collect() if r.year.isdigit()}
    assert a == b


def test_quantiles_within_rank_tolerance(spark, sf001):
    got = {r.year: r for r in W.approx_temperature_quantiles_query(spark, sf001).collect()}
    con = duck(sf001)
    exact = {}
    for year, temps in con.execute("SELECT year, list(temperature ORDER BY temperature) FROM ("
                                   + W.VALID_READINGS_SQL + ") GROUP BY year").fetchall():
        exact[year] = temps
    assert set(got) == set(exact)
    for year, temps in exact.items():
        n = len(temps)
        assert got[year].readings == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[year][col]
            positions = [i + 1 for i, t in enumerate(temps) if t == v]
            assert positions and min(abs(p - q * n) for p in positions) <= 0.01 * n + 1


def test_distinct_stations_within_bound(spark, sf001):
    got = {r.year: r.stations_estimate for r in W.approx_distinct_stations_per_year_query(spark, sf001).collect()}
    exact = {r.year: r.stations for r in W.station_year_coverage_query(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[y] - exact[y]) <= 0.05 * exact[y] for y in exact)


def test_trend_matches_least_squares(spark):
    rows = []
    rng = np.random.default_rng(3)
    for year in range(1990, 2002):
        t = int(100 + 3 * (year - 1990) + rng.integers(-5, 5))
        rows.append((line("000009-99999", f"{year}06010000", f"{t:+05d}", "1"),))
    rows.append((line("000008-99999", "199006010000", "+0100", "1"),))
    df = W.temperature_trend_per_station(spark.createDataFrame(rows, "value string"))
    got = df.collect()
    assert [r.station_id for r in got] == ["000009-99999"]
    xs = np.arange(1990, 2002, dtype=float)
    ys = np.array([int(r[0][87:92]) for r in rows[:-1]], dtype=float)
    slope, intercept = np.polyfit(xs, ys, 1)
    assert got[0].years == 12
    assert got[0].slope == pytest.approx(slope, rel=1e-9)
    assert got[0].intercept_2000 == pytest.approx(intercept + slope * 2000, rel=1e-9)


def test_station_clustering_separates_climates(spark):
    rows = []
    for s, base in (("000001-99999", -200), ("000002-99999", -190), ("000003-99999", 250), ("000004-99999", 260)):
        for m in range(1, 13):
            rows.append((line(s, f"1990{m:02d}150000", f"{base + m:+05d}", "1"),))
    got = {r.station_id: r.cluster for r in W.station_clustering(spark.createDataFrame(rows, "value string"), k=2).collect()}
    assert got["000001-99999"] == got["000002-99999"] == 0
    assert got["000003-99999"] == got["000004-99999"] == 1


def test_repartitioning_changes_nothing(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/weather_lines.parquet")
    a = sorted(tuple(r) for r in W.hottest_reading(lines).collect())
    b = sorted(tuple(r) for r in W.hottest_reading(lines.repartition(13)).collect())
    assert a == b


def test_fail_mode_stops_on_malformed_lines(spark, weather, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    good = "\n".join(r.value for r in weather.collect() if r.value[87] in "+-")
    (src / "good.txt").write_text(good + "\n")
    W.run_max_temperature(spark, [str(src)], str(tmp_path / "ok"), on_error="fail")
    (src / "bad.txt").write_text("too short\n")
    with pytest.raises(Exception, match="malformed weather line"):
        W.run_max_temperature(spark, [str(src)], str(tmp_path / "bad"), on_error="fail")


def test_station_histories_by_hand(spark):
    readings = [("1950", "+0010"), ("1950", "+0010"), ("1952", "+0030"), ("1953", "+0020"), ("1953", "+0031"), ("1957", "-0005")]
    rows = [(line("000001-99999", f"{year}0101{k:02d}00", temp, "1"),) for k, (year, temp) in enumerate(readings)]
    lines = spark.createDataFrame(rows * 2 + [("",), (None,)], "value string")
    records = W.station_record_highs(lines).orderBy("observed").collect()
    assert [(r.observed.year, r.temperature, r.previous) for r in records] == [(1950, 10, None), (1952, 30, 10), (1953, 31, 30)]
    gaps = W.station_reporting_gaps(lines).orderBy("first_year").collect()
    assert [tuple(g)[1:] for g in gaps] == [(1951, 1951, 1), (1954, 1956, 3)]


def test_departures_measure_a_station_against_itself(spark):
    warm = [(line("000001-99999", f"{year}01010000", "+0300", "1"),) for year in range(1961, 1971)]
    cold = [(line("000002-99999", f"{year}01010000", f"-{100 - (year == 1990):04d}", "1"),) for year in range(1981, 1991)]
    few = [(line("000003-99999", f"{year}01010000", "+0500", "1"),) for year in range(1961, 1970)]
    rows = {r.year: (r.stations, round(r.departure, 9)) for r in W.yearly_maximum_departure(spark.createDataFrame(warm + cold + few, "value string")).collect()}
    assert rows[1961] == (1, 0) and rows[1985] == (1, -0.1) and rows[1990] == (1, 0.9) and len(rows) == 20


def test_dew_point_and_pressure_by_hand(spark):
    tails = ["+00121101301", "-99991999991", "0001401012A1", "+99991099001", "+00132123452", "+0011"]
    rows = [(line("000001-99999", "195001010000", "+9999", "2", tail),) for tail in tails]
    lines = spark.createDataFrame(rows, "value string")
    assert [tuple(r) for r in W.yearly_max_dew_point(lines).collect()] == [("1950", 14)]
    assert [tuple(r) for r in W.yearly_pressure_extremes(lines).collect()] == [("1950", 9900, 10130)]

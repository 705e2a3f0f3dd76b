"""Gaps, breaks and station counts, against SQL and plain versions."""

import os
import random
from fractions import Fraction

import pytest

from quire.plans import stations
from quire.plans.weather import _SQL_PARSED
from tests.compare import assert_matches_sql, duck


def lines_of(spark, readings):
    """Fixed-width lines of (station, yyyyMMddHHmm, signed temperature, quality), made up for the test."""
    rows = [("0000" + s.replace("-", "") + time + "0" * 60 + t + q,) for s, time, t, q in readings]
    return spark.createDataFrame(rows + [(None,), ("",), ("short",)], "value string")


@pytest.mark.parametrize("name", ["fill_missing_readings", "station_breaks"])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, tables, name):
    d = os.path.join(data_root, tables)
    assert_matches_sql(getattr(stations, f"{name}_query")(spark, d), d, getattr(stations, f"{name.upper()}_SQL"))


def test_gaps_take_the_nearest_valid_reading(spark):
    a, b = "000001-00001", "000002-00002"
    got = stations.fill_missing_readings(lines_of(spark, [
        (a, "194912312300", "+0010", "1"), (a, "194912312300", "+0030", "1"), (a, "194912312300", "+0500", "2"),
        (a, "195001010000", "+9999", "9"), (a, "195001010000", "+9999", "9"),
        (a, "195001010100", "-9999", "1"),                                   # never fills a gap
        (a, "195006010000", "+9999", "1"), (a, "195006010000", "+0001", "1"),  # a valid reading at the same time
        (a, "195006010200", "+9999", "1"), (a, "195006010400", "-0007", "5"),  # equally near: the earlier one
        (a, "195006010301", "+9999", "1"), (a, "196001010000", "+9999", "2"), (a, "196213010000", "+9999", "1"),
        (b, "195001010000", "+9999", "1"), (b, "195001010100", "+0100", "3")]))
    assert {(r.station_id, f"{r.observed:%Y%m%d%H%M}", r.source_observed and f"{r.source_observed:%Y%m%d%H%M}", r.temperature)
            for r in got.collect()} == {
        (a, "195001010000", "194912312300", 30), (a, "195006010200", "195006010000", 1),
        (a, "195006010301", "195006010400", -7), (a, "196001010000", "195006010400", -7), (b, "195001010000", None, None)}


def least_squares_break(series):
    """The break by its definition, in exact fractions."""
    def spread(part):
        mean = Fraction(sum(part), len(part))
        return sum((x - mean) ** 2 for x in part)
    values = [t for _, t in series]
    left, k = min((spread(values[:k]) + spread(values[k:]), k) for k in range(1, len(values)))
    return series[k][0], sum(values[:k]) / k, sum(values[k:]) / (len(values) - k), float(1 - left / spread(values))


def test_breaks_match_exact_fractions_with_ties(spark):
    chance = random.Random(5)
    series = {f"{k:06d}-00000": [(1900 + 2 * y, chance.choice((10, 20, 30)) + (k % 3) * 200 * (y > 6)) for y in range(12)] for k in range(60)}
    series["000100-00000"] = [(1900 + y, (y % 2) * 10) for y in range(10)]  # the first and the last break are equally good
    flat, few = "000200-00000", "000300-00000"
    readings = [(s, f"{y}01010000", f"{t:+05d}", "1") for s, ts in series.items() for y, t in ts]
    readings += [(flat, f"{1900 + y}01010000", "+0100", "1") for y in range(20)] + [(few, f"{1900 + y}01010000", f"+{y:04d}", "1") for y in range(9)]
    readings += [(few, "195001010000", "-9999", "1")]
    got = {r.station_id: tuple(r)[1:] for r in stations.station_breaks(lines_of(spark, readings)).collect()}
    assert got.keys() == series.keys()
    for station, ts in series.items():
        assert got[station] == pytest.approx(least_squares_break(ts), rel=1e-12)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_every_period_is_within_five_percent(spark, data_root, tables):
    d = os.path.join(data_root, tables)
    exact = {(a, b): n for a, b, n in duck(d).execute(_SQL_PARSED + """, y AS (SELECT DISTINCT year_i AS year, station_id FROM v)
        SELECT a.year, b.year, (SELECT count(DISTINCT station_id) FROM y WHERE y.year BETWEEN a.year AND b.year)
        FROM (SELECT DISTINCT year FROM y) a JOIN (SELECT DISTINCT year FROM y) b ON a.year <= b.year""").fetchall()}
    got = {(r.first_year, r.last_year): r.stations_estimate for r in stations.station_counts_any_period_query(spark, d).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[period] - n) <= 0.05 * n for period, n in exact.items())


def test_summaries_of_several_deliveries_are_merged(spark):
    readings = [(f"{k:06d}-00000", f"{1950 + k % 4}01010000", "+0001", "1") for k in range(400)]
    both = stations.station_summaries(lines_of(spark, readings[:250])).union(stations.station_summaries(lines_of(spark, readings[150:])))
    got = {(r.first_year, r.last_year): r.stations_estimate for r in stations.stations_in_periods(both).collect()}
    assert len(got) == 10 and all(v == pytest.approx(100 * (b - a + 1), rel=0.05) for (a, b), v in got.items())
    assert stations.stations_in_periods(both.limit(0)).count() == 0

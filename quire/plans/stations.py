"""Jobs on the series of single weather stations: gaps, breaks, heat waves, and stations reporting in any period.

Each job takes raw lines in ``value``; ``*_query(spark, tables_dir)`` runs it over the
``weather_lines`` table. A station may hold a large part of all lines, so its readings are first
combined to one row per minute, year or summary, and windows cover one year of a station or one
row per year. ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.functions import weather as wf
from quire.operators.weather import valid_readings
from quire.plans.weather import _SQL_PARSED, MAX_TEMPERATURE_PER_STATION_YEAR_SQL, max_temperature_per_station_year
from quire.session import materialize
from quire.sources.tables import read_table

#: A reading of this value is well-formed but stands for no temperature in these jobs.
SENSELESS_TEMPERATURE = -9999


# --- missing readings ---------------------------------------------------------------------------

def fill_missing_readings(lines: DataFrame) -> DataFrame:
    """(station_id, observed, source_observed, temperature): each missing reading with the nearest valid one.

    A time is missing if the station has a reading marked as missing there and no valid one. It gets
    the station's valid reading nearest in time, the earlier of two equally near ones, and of
    several at one time the greatest. Both columns are NULL for a station without valid readings.

    The nearest reading is looked for within the year of the gap, and beyond it among the first and
    last valid readings of the station's other years.
    """
    temperature = wf.temperature("value", strict=True)
    sensible = ~temperature.isin(wf.MISSING_TEMPERATURE, SENSELESS_TEMPERATURE) & wf.quality_accepted(wf.quality("value"))
    readings = lines.where(wf.long_enough("value") & temperature.isNotNull()).select(
        wf.station_id("value").alias("station_id"), wf.observation_time("value").alias("observed"),
        F.when(sensible, temperature).alias("temperature"),
        (temperature == wf.MISSING_TEMPERATURE).alias("missing"),
    ).where("observed IS NOT NULL AND (missing OR temperature IS NOT NULL)")
    times = readings.groupBy("station_id", "observed").agg(
        F.max("temperature").alias("temperature"), F.max("missing").alias("missing")
    ).withColumn("year", F.year("observed"))
    valid = F.when(F.col("temperature").isNotNull(), F.struct("observed", "temperature"))

    in_year = Window.partitionBy("station_id", "year").orderBy("observed")
    gaps = (times.withColumn("before", F.last(valid, ignorenulls=True).over(in_year))
            .withColumn("after", F.first(valid, ignorenulls=True).over(in_year.rowsBetween(0, Window.unboundedFollowing)))
            .where("missing AND temperature IS NULL").drop("temperature", "missing"))

    highest_first = F.struct("observed", (-F.col("temperature")).alias("negative"))
    years = readings.withColumn("year", F.year("observed")).groupBy("station_id", "year").agg(
        F.min(F.when(F.col("temperature").isNotNull(), highest_first)).alias("first"), F.max(valid).alias("last"))
    first = F.when(F.col("first").isNotNull(), F.struct(
        F.col("first.observed").alias("observed"), (-F.col("first.negative")).alias("temperature")))
    by_year = Window.partitionBy("station_id").orderBy("year")
    other_years = years.select(
        "station_id", "year",
        F.last("last", ignorenulls=True).over(by_year.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
        F.first(first, ignorenulls=True).over(by_year.rowsBetween(1, Window.unboundedFollowing)).alias("later"))

    near = gaps.join(other_years, ["station_id", "year"]).select(
        "station_id", "observed", F.coalesce("before", "earlier").alias("before"), F.coalesce("after", "later").alias("after"))
    take_after = F.col("before").isNull() | (F.col("after.observed") - F.col("observed") < F.col("observed") - F.col("before.observed"))
    source = F.when(take_after, F.col("after")).otherwise(F.col("before"))
    return near.select("station_id", "observed", source["observed"].alias("source_observed"), source["temperature"].alias("temperature"))


def fill_missing_readings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fill_missing_readings(read_table(spark, tables_dir, "weather_lines"))


FILL_MISSING_READINGS_SQL = """
WITH r AS (
  SELECT substring(value, 5, 6) || '-' || substring(value, 11, 5) AS station_id,
    try_strptime(substring(value, 16, 12), '%Y%m%d%H%M') AS observed,
    substring(value, 88, 5)::INT AS t, substring(value, 93, 1) AS quality
  FROM weather_lines
  WHERE length(value) >= 93 AND regexp_full_match(substring(value, 16, 12), '[0-9]{12}')
    AND regexp_full_match(substring(value, 88, 5), '[+-][0-9]{4}')),
valid AS (
  SELECT station_id, observed, max(t) AS t FROM r
  WHERE observed IS NOT NULL AND t NOT IN (9999, -9999) AND quality IN ('0', '1', '4', '5', '9') GROUP BY ALL),
gaps AS (
  SELECT DISTINCT station_id, observed FROM r WHERE t = 9999 AND observed IS NOT NULL
  EXCEPT SELECT station_id, observed FROM valid),
near AS (
  SELECT g.*, b.observed AS b, b.t AS bt, a.observed AS a, a.t AS later
  FROM gaps g ASOF LEFT JOIN valid b ON g.station_id = b.station_id AND g.observed >= b.observed
    ASOF LEFT JOIN valid a ON g.station_id = a.station_id AND g.observed <= a.observed)
SELECT station_id, observed, CASE WHEN b IS NULL OR a - observed < observed - b THEN a ELSE b END AS source_observed,
  CASE WHEN b IS NULL OR a - observed < observed - b THEN later ELSE bt END AS temperature
FROM near"""


# --- breaks in a series -------------------------------------------------------------------------

def station_breaks(lines: DataFrame, least_years: int = 10) -> DataFrame:
    """(station_id, year, before, after, share): where a station's yearly maxima shift most.

    The break cuts the series in two such that the squared differences from the parts' means are
    least; ``year`` is the first one after it, the earliest on exact ties, and ``share`` the part of
    the series' spread that the break explains. Series of fewer than ``least_years`` maxima, or of
    equal ones, have no break.

    With n maxima of sum S, of which the first k sum up to s, a break explains (s n - S k)^2 / (n k (n - k))
    of the squared differences. The quotient is compared exactly: as its whole part and 18 further
    digits, which tell any two of them apart, since a series has at most 10,000 years.
    """
    maxima = max_temperature_per_station_year(lines).where(F.col("temperature") != SENSELESS_TEMPERATURE).select(
        "station_id", "year", F.col("temperature").cast("bigint").alias("t"))
    series = Window.partitionBy("station_id")
    earlier = series.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    cuts = maxima.select(
        "station_id", "year", F.count("*").over(series).alias("n"), F.sum("t").over(series).alias("total"),
        F.sum(F.col("t") * F.col("t")).over(series).alias("squares"),
        F.count("*").over(earlier).alias("k"), F.sum("t").over(earlier).alias("part"),
    ).where((F.col("n") >= least_years) & (F.col("k") > 0)).withColumn("spread", F.expr("n * squares - total * total")).where("spread > 0")
    gained = (cuts.withColumn("shift", F.expr("CAST(part * n - total * k AS DECIMAL(18, 0))"))
              .withColumn("gain", F.expr("shift * shift")).withColumn("parts", F.expr("CAST(k * (n - k) AS DECIMAL(10, 0))"))
              .withColumn("whole", F.expr("gain div parts"))
              .withColumn("digits", F.expr("CAST(gain % parts AS DECIMAL(10, 0)) * 1000000000000000000BD div parts")))
    best = gained.groupBy("station_id").agg(F.max(F.struct(
        "whole", "digits", (-F.col("year")).alias("negative_year"), "k", "n", "part", "total", "gain", "parts", "spread")).alias("b"))
    return best.select(
        "station_id", (-F.col("b.negative_year")).alias("year"), (F.col("b.part") / F.col("b.k")).alias("before"),
        ((F.col("b.total") - F.col("b.part")) / (F.col("b.n") - F.col("b.k"))).alias("after"),
        (F.col("b.gain").cast("double") / F.col("b.parts").cast("double") / F.col("b.spread")).alias("share"))


def station_breaks_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_breaks(read_table(spark, tables_dir, "weather_lines"))


STATION_BREAKS_SQL = f"""
WITH m AS (SELECT station_id, year, temperature::HUGEINT AS t FROM ({MAX_TEMPERATURE_PER_STATION_YEAR_SQL}) WHERE temperature <> -9999),
c AS (
  SELECT station_id, year, t, count(*) OVER s AS n, sum(t) OVER s AS total, sum(t * t) OVER s AS squares,
    count(*) OVER e AS k, sum(t) OVER e AS part
  FROM m WINDOW s AS (PARTITION BY station_id),
    e AS (PARTITION BY station_id ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
g AS (
  SELECT *, (part * n - total * k) * (part * n - total * k) AS gain, (k * (n - k))::HUGEINT AS parts, n * squares - total * total AS spread
  FROM c WHERE n >= 10 AND k > 0 AND n * squares > total * total)
SELECT station_id, year, (part / k)::DOUBLE AS before, ((total - part) / (n - k))::DOUBLE AS after,
  gain::DOUBLE / parts::DOUBLE / spread::DOUBLE AS share
FROM g QUALIFY row_number() OVER (
  PARTITION BY station_id ORDER BY gain // parts DESC, (gain % parts) * 1000000000000000000 // parts DESC, year) = 1"""


# --- heat waves ---------------------------------------------------------------------------------

#: A day is hot from this temperature on, in tenths of a degree Celsius.
HOT_TEMPERATURE = 250


def hot_days(lines: DataFrame, least: int = HOT_TEMPERATURE) -> DataFrame:
    """(station_id, day, temperature): the days on which a station had a valid reading of ``least`` or more.

    Takes lines from a table or from a stream.
    """
    hot = valid_readings(lines).where(F.col("observed").isNotNull() & (F.col("temperature") >= least))
    return hot.groupBy("station_id", F.col("observed").cast("date").alias("day")).agg(F.max("temperature").alias("temperature"))


def heat_waves(days: DataFrame) -> DataFrame:
    """(station_id, first_day, last_day, days, temperature) for each unbroken run of a station's hot days."""
    number = F.row_number().over(Window.partitionBy("station_id").orderBy("day"))
    # Within a run, day and number grow alike.
    runs = days.withColumn("run", F.date_sub("day", number)).groupBy("station_id", "run")
    return runs.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").cast("int").alias("days"),
                    F.max("temperature").alias("temperature")).drop("run")


HEAT_WAVES_SQL = _SQL_PARSED + """,
d AS (SELECT station_id, observed::DATE AS day, max(t_strict) AS t FROM v WHERE observed IS NOT NULL AND t_strict >= 250 GROUP BY ALL),
b AS (SELECT *, lag(day) OVER w IS DISTINCT FROM day - 1 AS begins FROM d WINDOW w AS (PARTITION BY station_id ORDER BY day)),
r AS (SELECT *, sum(begins::INT) OVER (PARTITION BY station_id ORDER BY day) AS run FROM b)
SELECT station_id, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days, max(t) AS temperature
FROM r GROUP BY station_id, run"""


# --- stations in any period ---------------------------------------------------------------------

#: Base-2 logarithm of a summary's size: 8 KB a year at most, with a standard error below 1 %.
SUMMARY_SIZE = 13


def station_summaries(lines: DataFrame) -> DataFrame:
    """(year, stations): per year a sketch of the stations with a valid reading.

    Summaries of several deliveries may be put into one table; those of a year are merged when read.
    """
    return valid_readings(lines).groupBy("year").agg(F.hll_sketch_agg("station_id", SUMMARY_SIZE).alias("stations"))


def stations_in_periods(summaries: DataFrame) -> DataFrame:
    """(first_year, last_year, stations_estimate) for every period between two years with readings.

    Reads the summaries alone. From each first year on, the following years' sketches are merged one
    by one, so every period costs one merge.
    """
    years = summaries.groupBy("year").agg(F.hll_union_agg("stations").alias("stations"))
    earliest = years.agg(F.min("year").alias("y")).first().y
    if earliest is None:
        earliest = 0
    begun = years.select(F.explode(F.sequence(F.lit(earliest), "year")).alias("first_year"), F.col("year").alias("last_year"), "stations")
    periods = begun.join(years.select(F.col("year").alias("first_year")), "first_year", "left_semi")
    so_far = Window.partitionBy("first_year").orderBy("last_year").rowsBetween(Window.unboundedPreceding, 0)
    merged = F.hll_union_agg("stations").over(so_far)
    return periods.select("first_year", "last_year", F.hll_sketch_estimate(merged).cast("double").alias("stations_estimate"))


def station_counts_any_period_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the yearly summaries once, then answer all periods from them."""
    return stations_in_periods(materialize(station_summaries(read_table(spark, tables_dir, "weather_lines")), "station-summaries"))

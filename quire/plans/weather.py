"""Weather-record jobs over fixed-width observation lines.

Each job takes a DataFrame with the raw line in ``value`` (plus ``file`` and ``ingested_at``
where a job reports them) and returns a DataFrame. ``*_query(spark, tables_dir)`` runs a job over
the ``weather_lines`` table; ``run_*`` functions run the file-to-file form.

Readings come in two flavours: the lenient rule of the yearly-maximum jobs (a digit may stand in
the sign position) and the strict rule of the record jobs (explicit sign, four-digit year).
``*_SQL`` constants state the same results in DuckDB SQL over a view named ``weather_lines``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.functions import weather as wf
from quire.operators.keyed import max_by_key, top_k_per_group, top_record_by_key
from quire.operators.weather import (flag_readings, lenient_readings, parse_lenient, parse_strict,
                                     require_well_formed, valid_readings)
from quire.session import materialize, scratch_dir
from quire.sources.tables import read_table
from quire.sources.text import check_output, read_lines, write_kv_text

# DuckDB spelling of the parsing rules, shared by the reference SQL below.
_SQL_PARSED = r"""
WITH p AS (
  SELECT file, value, ingested_at,
    coalesce(length(value) >= 93, false) AS long,
    substring(value, 5, 6) || '-' || substring(value, 11, 5) AS station_id,
    substring(value, 16, 4) AS year_text,
    CASE WHEN regexp_full_match(substring(value, 16, 4), '[0-9]{4}') THEN substring(value, 16, 4)::INT END AS year_i,
    substring(value, 16, 12) AS obs_text,
    CASE WHEN regexp_full_match(substring(value, 16, 12), '[0-9]{12}')
         THEN try_strptime(substring(value, 16, 12), '%Y%m%d%H%M') END AS observed,
    substring(value, 88, 5) AS temperature_text,
    CASE WHEN regexp_full_match(substring(value, 88, 5), '[+-][0-9]{4}') THEN substring(value, 88, 5)::INT END AS t_strict,
    CASE WHEN regexp_full_match(substring(value, 88, 5), '[-+0-9][0-9]{4}') THEN substring(value, 88, 5)::INT END AS t_lenient,
    substring(value, 93, 1) AS quality
  FROM weather_lines),
s AS (
  SELECT *,
    CASE WHEN NOT long OR year_i IS NULL OR t_strict IS NULL THEN 'malformed'
         WHEN t_strict = 9999 THEN 'missing'
         WHEN quality NOT IN ('0', '1', '4', '5', '9') THEN 'bad_quality'
         ELSE 'valid' END AS strict_status,
    long AND t_lenient IS NOT NULL AND t_lenient <> 9999 AND quality IN ('0', '1', '4', '5', '9') AS lenient_counts
  FROM p),
v AS (SELECT * FROM s WHERE strict_status = 'valid')
"""


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_lines")


# --- parsing ------------------------------------------------------------------------------------

def parse_weather_lenient_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_lenient(_lines(spark, tables_dir))


PARSE_WEATHER_LENIENT_SQL = _SQL_PARSED + """
SELECT value AS line,
  CASE WHEN long THEN station_id END AS station_id, CASE WHEN long THEN year_text END AS year,
  CASE WHEN long THEN temperature_text END AS temperature_text,
  CASE WHEN long THEN t_lenient END AS temperature, CASE WHEN long THEN quality END AS quality,
  CASE WHEN NOT long OR t_lenient IS NULL THEN 'malformed' WHEN t_lenient = 9999 THEN 'missing'
       WHEN quality NOT IN ('0', '1', '4', '5', '9') THEN 'bad_quality' ELSE 'valid' END AS status
FROM s"""


def parse_weather_strict_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_strict(_lines(spark, tables_dir))


PARSE_WEATHER_STRICT_SQL = _SQL_PARSED + """
SELECT value AS line, CASE WHEN long THEN station_id END AS station_id, CASE WHEN long THEN year_i END AS year,
  CASE WHEN long THEN observed END AS observed, CASE WHEN long THEN t_strict END AS temperature,
  CASE WHEN long THEN quality END AS quality, strict_status AS status
FROM s"""


def valid_readings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_readings(_lines(spark, tables_dir))


VALID_READINGS_SQL = _SQL_PARSED + """
SELECT station_id, year_i AS year, observed, t_strict AS temperature, quality FROM v"""


def flag_readings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flag_readings(_lines(spark, tables_dir))


FLAG_READINGS_SQL = _SQL_PARSED + """
SELECT value AS line, strict_status = 'malformed' AS is_malformed, strict_status = 'missing' AS is_missing,
  strict_status = 'valid' AS is_valid FROM s"""


def observation_times(lines: DataFrame) -> DataFrame:
    """(line, observed): the observation date-time of every line, NULL when not a real time."""
    return lines.select(F.col("value").alias("line"), wf.observation_time("value").alias("observed"))


def observation_time_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return observation_times(_lines(spark, tables_dir))


OBSERVATION_TIME_SQL = _SQL_PARSED + "SELECT value AS line, observed FROM s"


# --- feed health ----------------------------------------------------------------------------------

def weather_quality_report(lines: DataFrame) -> DataFrame:
    """Per observation year: lines and the count in each strict quality class.

    Lines whose year field is not four digits are reported under a NULL year.
    """
    status = wf.strict_status("value")
    classes = ("malformed", "missing", "bad_quality", "valid")
    return lines.select(wf.year_int("value").alias("year"), status.alias("_status")) \
        .groupBy("year").agg(F.count(F.lit(1)).alias("lines"),
                             *[F.count(F.when(F.col("_status") == c, 1)).alias(c) for c in classes])


def weather_quality_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather_quality_report(_lines(spark, tables_dir))


WEATHER_QUALITY_REPORT_SQL = _SQL_PARSED + """
SELECT year_i AS year, count(*)::BIGINT AS lines,
  count(*) FILTER (WHERE strict_status = 'malformed')::BIGINT AS malformed,
  count(*) FILTER (WHERE strict_status = 'missing')::BIGINT AS missing,
  count(*) FILTER (WHERE strict_status = 'bad_quality')::BIGINT AS bad_quality,
  count(*) FILTER (WHERE strict_status = 'valid')::BIGINT AS valid
FROM s GROUP BY year_i"""


def quarantine(lines: DataFrame) -> DataFrame:
    """(file, line, ingested_at, reason) for every line the strict rule cannot parse."""
    reason = wf.strict_malformed_reason("value")
    return lines.select("file", F.col("value").alias("line"), "ingested_at", reason.alias("reason")) \
        .where(F.col("reason").isNotNull())


def quarantine_weather_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantine(_lines(spark, tables_dir))


def write_quarantine(lines: DataFrame, output: str, overwrite: bool = False) -> None:
    """Write the unparseable lines, with reason, file and arrival, as Parquet."""
    quarantine(lines).write.mode("overwrite" if overwrite else "errorifexists").parquet(output)


QUARANTINE_WEATHER_LINES_SQL = _SQL_PARSED + """
SELECT file, value AS line, ingested_at,
  CASE WHEN NOT long THEN 'short' WHEN year_i IS NULL THEN 'bad_year' ELSE 'bad_temperature' END AS reason
FROM s WHERE strict_status = 'malformed'"""


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """(line, copies, first_ingested, last_ingested) for values delivered more than once.

    One partial aggregate on the line: a line repeated a billion times still leaves each task
    as one row.
    """
    return lines.groupBy(F.col("value").alias("line")).agg(
        F.count(F.lit(1)).alias("copies"), F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested")).where(F.col("copies") >= 2)


def duplicate_weather_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_lines(_lines(spark, tables_dir))


DUPLICATE_WEATHER_LINES_SQL = """
SELECT value AS line, count(*)::BIGINT AS copies, min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
FROM weather_lines GROUP BY value HAVING count(*) >= 2"""


def late_lines(lines: DataFrame) -> DataFrame:
    """Lines filed under a year other than their observation year."""
    file_year = F.expr("try_cast(substring_index(file, '/', 1) AS INT)")
    obs_year = wf.year_int("value")
    return lines.select("file", F.col("value").alias("line"), "ingested_at",
                        obs_year.alias("obs_year"), file_year.alias("file_year")) \
        .where(F.col("obs_year") != F.col("file_year"))


def late_weather_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_lines(_lines(spark, tables_dir))


LATE_WEATHER_LINES_SQL = _SQL_PARSED + """
SELECT file, value AS line, ingested_at, year_i AS obs_year, TRY_CAST(split_part(file, '/', 1) AS INT) AS file_year
FROM s WHERE year_i <> TRY_CAST(split_part(file, '/', 1) AS INT)"""


# --- yearly maxima ------------------------------------------------------------------------------

def max_temperature(lines: DataFrame) -> DataFrame:
    """(year text, temperature): yearly maximum under the lenient rule.

    Filter and parse run in one code-generated stage; a partial max per task precedes the one
    shuffle on year.
    """
    return max_by_key(lenient_readings(lines), "year", "temperature")


def max_temperature_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return max_temperature(_lines(spark, tables_dir))


MAX_TEMPERATURE_SQL = _SQL_PARSED + """
SELECT year_text AS year, max(t_lenient) AS temperature FROM s WHERE lenient_counts GROUP BY year_text"""


def run_max_temperature(spark: SparkSession, inputs: Sequence[str], output: str, codec: str | None = None,
                        on_error: str = "skip") -> DataFrame:
    """Read weather text files and write ``year<TAB>max`` lines sorted by year.

    An existing output fails the job, as does an output overlapping an input. With ``codec``
    (for example ``gzip``) the part files are compressed. Malformed lines are skipped, or fail
    the job with ``on_error="fail"``.
    """
    check_output(spark, output, inputs)
    lines = read_lines(spark, inputs)
    if on_error == "fail":
        lines = require_well_formed(lines, strict=False)
    elif on_error != "skip":
        raise ValueError("on_error must be 'skip' or 'fail'")
    result = max_temperature(lines)
    write_kv_text(result, output, "year", "temperature", sort_by=["year"], codec=codec)
    return result


def read_kv_text(spark: SparkSession, path: str, value_type: str = "int") -> DataFrame:
    """Read ``key<TAB>value`` lines back as (key, value)."""
    parts = F.split(F.col("value"), "\t", 2)
    return spark.read.text(path).select(parts[0].alias("key"), parts[1].cast(value_type).alias("value"))


def max_temperature_compressed_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly maxima written as gzip text part files, returned as read back from them."""
    out = scratch_dir(spark, "max-temperature-gz")
    write_kv_text(max_temperature(_lines(spark, tables_dir)), out, "year", "temperature",
                  sort_by=["year"], codec="gzip")
    return read_kv_text(spark, out).select(F.col("key").alias("year"), F.col("value").alias("temperature"))


MAX_TEMPERATURE_COMPRESSED_SQL = MAX_TEMPERATURE_SQL


def hottest_reading(lines: DataFrame) -> DataFrame:
    """(year, temperature, stationID): the hottest strictly valid reading per year.

    Ties go to the smallest station id, so the result does not depend on arrival order.
    """
    readings = valid_readings(lines).select("year", "temperature", F.col("station_id").alias("stationID"))
    return top_record_by_key(readings, "year", "temperature", ["stationID"])


def hottest_reading_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hottest_reading(_lines(spark, tables_dir))


HOTTEST_READING_SQL = _SQL_PARSED + """
SELECT year_i AS year, t_strict AS temperature, min(station_id) AS stationID
FROM v WHERE (year_i, t_strict) IN (SELECT (year_i, max(t_strict)) FROM v GROUP BY year_i)
GROUP BY year_i, t_strict"""


def max_temperature_per_station_year(lines: DataFrame) -> DataFrame:
    """(station_id, year, temperature, readings) over strictly valid readings."""
    return valid_readings(lines).groupBy("station_id", "year").agg(
        F.max("temperature").alias("temperature"), F.count(F.lit(1)).alias("readings"))


def max_temperature_per_station_year_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return max_temperature_per_station_year(_lines(spark, tables_dir))


MAX_TEMPERATURE_PER_STATION_YEAR_SQL = _SQL_PARSED + """
SELECT station_id, year_i AS year, max(t_strict) AS temperature, count(*)::BIGINT AS readings
FROM v GROUP BY station_id, year_i"""


def monthly_max_temperature(lines: DataFrame) -> DataFrame:
    """(year, month, temperature, station_id) for every month with a dated valid reading."""
    readings = valid_readings(lines).where(F.col("observed").isNotNull()) \
        .select("year", F.month("observed").alias("month"), "temperature", "station_id")
    return top_record_by_key(readings, ["year", "month"], "temperature", ["station_id"])


def monthly_max_temperature_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_max_temperature(_lines(spark, tables_dir))


MONTHLY_MAX_TEMPERATURE_SQL = _SQL_PARSED + """
, m AS (SELECT year_i AS year, month(observed)::INT AS month, t_strict AS temperature, station_id FROM v WHERE observed IS NOT NULL)
SELECT year, month, max(temperature) AS temperature, arg_min(station_id, (-temperature, station_id)) AS station_id
FROM m GROUP BY year, month"""


def hottest_reading_per_station(lines: DataFrame) -> DataFrame:
    """(station_id, temperature, obs_time, year): each station's hottest valid reading."""
    readings = valid_readings(lines, keep=("value",)).select(
        "station_id", "temperature", wf.obs_time_text("value").alias("obs_time"))
    best = top_record_by_key(readings, "station_id", "temperature", ["obs_time"])
    return best.withColumn("year", F.substring("obs_time", 1, 4).cast("int"))


def hottest_reading_per_station_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hottest_reading_per_station(_lines(spark, tables_dir))


HOTTEST_READING_PER_STATION_SQL = _SQL_PARSED + """
SELECT station_id, max(t_strict) AS temperature, arg_min(obs_text, (-t_strict, obs_text)) AS obs_time,
  substring(arg_min(obs_text, (-t_strict, obs_text)), 1, 4)::INT AS year
FROM v GROUP BY station_id"""


def station_year_coverage(lines: DataFrame) -> DataFrame:
    """(year, stations, readings, distinct_lines) over strictly valid readings."""
    # A line's station and year follow from it, so its copies are counted before it's parsed.
    copies = lines.groupBy("value").agg(F.count(F.lit(1)).alias("copies"))
    stations = valid_readings(copies, keep=("copies",)).groupBy("year", "station_id").agg(
        F.sum("copies").alias("readings"), F.count(F.lit(1)).alias("lines"))
    return stations.groupBy("year").agg(F.count(F.lit(1)).alias("stations"), F.sum("readings").alias("readings"),
                                        F.sum("lines").alias("distinct_lines"))


def station_year_coverage_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_year_coverage(_lines(spark, tables_dir))


STATION_YEAR_COVERAGE_SQL = _SQL_PARSED + """
SELECT year_i AS year, count(DISTINCT station_id)::BIGINT AS stations, count(*)::BIGINT AS readings,
  count(DISTINCT value)::BIGINT AS distinct_lines FROM v GROUP BY year_i"""


def top_hottest_stations_per_year(lines: DataFrame, k: int = 5) -> DataFrame:
    """(year, rank, station_id, temperature): the k stations with the highest yearly maximum."""
    maxima = max_temperature_per_station_year(lines)
    return top_k_per_group(maxima, "year", [F.col("temperature").desc(), F.col("station_id").asc()], k) \
        .select("year", "rank", "station_id", "temperature")


def top_hottest_stations_per_year_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_hottest_stations_per_year(_lines(spark, tables_dir))


TOP_HOTTEST_STATIONS_PER_YEAR_SQL = _SQL_PARSED + """
, m AS (SELECT station_id, year_i AS year, max(t_strict) AS temperature FROM v GROUP BY station_id, year_i)
SELECT year, row_number() OVER (PARTITION BY year ORDER BY temperature DESC, station_id)::INT AS rank, station_id, temperature
FROM m QUALIFY rank <= 5"""


# --- statistics -----------------------------------------------------------------------------------

def approx_temperature_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """(year, readings, p50, p90, p99) with percentile sketches merged across tasks.

    The sketch's rank error is at most readings / accuracy; every returned value occurs in the data.
    """
    q = F.percentile_approx("temperature", [0.5, 0.9, 0.99], accuracy)
    out = valid_readings(lines).groupBy("year").agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
    return out.select("year", "readings", *[F.col("_q")[i].cast("int").alias(n)
                                            for i, n in enumerate(("p50", "p90", "p99"))])


def approx_temperature_quantiles_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_temperature_quantiles(_lines(spark, tables_dir))


def approx_distinct_stations_per_year(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(year, stations_estimate): HyperLogLog++ estimate of distinct stations per year."""
    return valid_readings(lines).groupBy("year").agg(
        F.approx_count_distinct("station_id", rsd).cast("double").alias("stations_estimate"))


def approx_distinct_stations_per_year_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_stations_per_year(_lines(spark, tables_dir))


def temperature_trend_per_station(lines: DataFrame, min_years: int = 10) -> DataFrame:
    """(station_id, years, slope, intercept_2000): least-squares trend of yearly maxima.

    Years and temperatures are integers, so the sums the fit needs are kept exact in 64 bits and
    the slope is one division at the end: no rounding builds up over the points, and the result
    does not depend on how the rows were split across tasks.
    """
    maxima = max_temperature_per_station_year(lines)
    x = F.col("year").cast("bigint")
    y = F.col("temperature").cast("bigint")
    sums = maxima.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("years"), F.sum(x).alias("_sx"), F.sum(y).alias("_sy"),
        F.sum(x * x).alias("_sxx"), F.sum(x * y).alias("_sxy"))
    n = F.col("years")
    slope = ((n * F.col("_sxy") - F.col("_sx") * F.col("_sy")).cast("double")
             / (n * F.col("_sxx") - F.col("_sx") * F.col("_sx")).cast("double"))
    mean_x = F.col("_sx").cast("double") / n.cast("double")
    mean_y = F.col("_sy").cast("double") / n.cast("double")
    fitted = sums.where(n >= min_years).select("station_id", "years", "_sx", "_sy", slope.alias("slope"),
                                               mean_x.alias("_mx"), mean_y.alias("_my"))
    return fitted.select("station_id", "years", "slope",
                         (F.col("_my") + F.col("slope") * (F.lit(2000.0) - F.col("_mx"))).alias("intercept_2000"))


def temperature_trend_per_station_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temperature_trend_per_station(_lines(spark, tables_dir))


TEMPERATURE_TREND_PER_STATION_SQL = _SQL_PARSED + """
, m AS (SELECT station_id, year_i::BIGINT AS x, max(t_strict)::BIGINT AS y FROM v GROUP BY station_id, year_i)
, a AS (SELECT station_id, count(*)::BIGINT AS n, sum(x)::BIGINT AS sx, sum(y)::BIGINT AS sy,
          sum(x * x)::BIGINT AS sxx, sum(x * y)::BIGINT AS sxy FROM m GROUP BY station_id HAVING count(*) >= 10)
, f AS (SELECT station_id, n, (n * sxy - sx * sy)::DOUBLE / (n * sxx - sx * sx)::DOUBLE AS slope,
          sx::DOUBLE / n::DOUBLE AS mx, sy::DOUBLE / n::DOUBLE AS my FROM a)
SELECT station_id, n AS years, slope, my + slope * (2000.0 - mx) AS intercept_2000 FROM f"""


def temperature_anomalies(lines: DataFrame, min_readings: int = 30, threshold: float = 3.0) -> DataFrame:
    """Readings more than ``threshold`` population standard deviations from their station-month mean.

    The statistics come from exact integer sums (count, sum and sum of squares, the products in
    38-digit decimals) with one division at the end, so they neither drift with the number of
    readings nor depend on task order. They are a partial aggregate per (station, month) joined
    back to the readings; that side has one row per station and month, so adaptive execution
    broadcasts it when small and splits a hot station's readings otherwise.
    """
    readings = valid_readings(lines).where(F.col("observed").isNotNull()) \
        .select("station_id", "observed", "temperature", F.month("observed").alias("_month"))
    t = F.col("temperature").cast("bigint")
    sums = readings.groupBy("station_id", "_month").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(t).alias("_s"), F.sum(t * t).alias("_ss")) \
        .where(F.col("_n") >= min_readings)
    big = "decimal(38,0)"
    n, s1, s2 = F.col("_n"), F.col("_s"), F.col("_ss")
    spread = (n.cast(big) * s2.cast(big) - s1.cast(big) * s1.cast(big)).cast("double")
    stats = sums.select("station_id", "_month", (s1.cast("double") / n.cast("double")).alias("mean"),
                        F.sqrt(spread / (n.cast(big) * n.cast(big)).cast("double")).alias("stddev"))
    joined = readings.join(stats, ["station_id", "_month"])
    dev = F.col("temperature").cast("double") - F.col("mean")
    return joined.where(F.abs(dev) > threshold * F.col("stddev")).select(
        "station_id", "observed", "temperature", "mean", "stddev", (dev / F.col("stddev")).alias("z"))


def temperature_anomalies_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temperature_anomalies(_lines(spark, tables_dir))


TEMPERATURE_ANOMALIES_SQL = _SQL_PARSED + """
, r AS (SELECT station_id, observed, t_strict AS temperature, month(observed) AS month FROM v WHERE observed IS NOT NULL)
, a AS (SELECT station_id, month, count(*)::HUGEINT AS n, sum(temperature::BIGINT)::HUGEINT AS s,
          sum(temperature::BIGINT * temperature::BIGINT)::HUGEINT AS ss
        FROM r GROUP BY station_id, month HAVING count(*) >= 30)
, st AS (SELECT station_id, month, s::DOUBLE / n::DOUBLE AS mean,
           sqrt((n * ss - s * s)::DOUBLE / (n * n)::DOUBLE) AS stddev FROM a)
SELECT r.station_id, r.observed, r.temperature, st.mean, st.stddev, (r.temperature::DOUBLE - st.mean) / st.stddev AS z
FROM r JOIN st ON r.station_id = st.station_id AND r.month = st.month
WHERE abs(r.temperature::DOUBLE - st.mean) > 3 * st.stddev"""


# --- climate clusters -----------------------------------------------------------------------------

MONTHS = list(range(1, 13))


def monthly_profiles(lines: DataFrame, min_months: int = 6) -> DataFrame:
    """(station_id, m1..m12, months, readings, annual_mean): mean valid temperature per calendar month.

    The pivot names its twelve values, so no job runs to discover them. Stations with readings
    in fewer than ``min_months`` months are left out; missing months take the station's mean.
    """
    readings = valid_readings(lines).where(F.col("observed").isNotNull()) \
        .select("station_id", F.month("observed").alias("month"), F.col("temperature").cast("double").alias("t"))
    per_month = readings.groupBy("station_id", "month").agg(F.avg("t").alias("mean"), F.count(F.lit(1)).alias("n"))
    wide = per_month.groupBy("station_id").pivot("month", MONTHS).agg(F.first("mean"))
    totals = per_month.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("months"), F.sum("n").alias("readings"),
        (F.sum(F.col("mean") * F.col("n")) / F.sum("n")).alias("annual_mean"))
    joined = wide.join(totals, "station_id").where(F.col("months") >= min_months)
    return joined.select("station_id", *[F.coalesce(F.col(str(m)), F.col("annual_mean")).alias(f"m{m}") for m in MONTHS],
                         F.col("months").cast("int"), "readings", "annual_mean")


def station_clustering(lines: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """(station_id, cluster, months, readings, annual_mean): k-means over monthly mean profiles.

    Profiles are one row per station, written once to the checkpoint folder so the k-means
    iterations re-read that small table rather than re-parse every line; MLlib's k-means
    (parallel initialisation, distributed iterations) groups them. Clusters are numbered 0..k-1 by ascending centre mean, so the
    coldest climate is cluster 0.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    profiles = materialize(monthly_profiles(lines), "station-profiles")
    features = VectorAssembler(inputCols=[f"m{m}" for m in MONTHS], outputCol="features").transform(profiles)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="_c").fit(features)
    centre_means = [(i, float(sum(c)) / len(c)) for i, c in enumerate(model.clusterCenters())]
    order = {i: rank for rank, (i, _) in enumerate(sorted(centre_means, key=lambda x: (x[1], x[0])))}
    relabel = F.create_map(*[x for i, r in order.items() for x in (F.lit(i), F.lit(r))])
    return model.transform(features).select(
        "station_id", relabel[F.col("_c")].cast("int").alias("cluster"), "months", "readings", "annual_mean")


def station_clustering_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_clustering(_lines(spark, tables_dir))


# --- summaries ----------------------------------------------------------------------------------------

def yearly_temperature_summary(lines: DataFrame) -> DataFrame:
    """(year text, readings, min_temperature, max_temperature, mean_temperature), lenient rule.

    The companion of the yearly maximum: one partial aggregate per year over the same readings.
    """
    return lenient_readings(lines).groupBy("year").agg(
        F.count(F.lit(1)).alias("readings"), F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg(F.col("temperature").cast("double")).alias("mean_temperature"))


def yearly_temperature_summary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yearly_temperature_summary(_lines(spark, tables_dir))


YEARLY_TEMPERATURE_SUMMARY_SQL = _SQL_PARSED + """
SELECT year_text AS year, count(*)::BIGINT AS readings, min(t_lenient) AS min_temperature,
  max(t_lenient) AS max_temperature, avg(t_lenient::DOUBLE) AS mean_temperature
FROM s WHERE lenient_counts GROUP BY year_text"""


def station_inventory(lines: DataFrame) -> DataFrame:
    """Per station: first and last observation year, lines, valid readings and their share.

    Lines too short to name a station are left out; years come from four-digit year fields.
    """
    line = F.col("value")
    status = wf.strict_status(line)
    per_line = lines.where(wf.long_enough(line)).select(
        wf.station_id(line).alias("station_id"), wf.year_int(line).alias("year"), status.alias("_s"))
    out = per_line.groupBy("station_id").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("lines"), F.count(F.when(F.col("_s") == "valid", 1)).alias("valid"))
    return out.withColumn("valid_share", F.col("valid").cast("double") / F.col("lines").cast("double"))


def station_inventory_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_inventory(_lines(spark, tables_dir))


STATION_INVENTORY_SQL = _SQL_PARSED + """
SELECT station_id, min(year_i) AS first_year, max(year_i) AS last_year, count(*)::BIGINT AS lines,
  count(*) FILTER (WHERE strict_status = 'valid')::BIGINT AS valid,
  (count(*) FILTER (WHERE strict_status = 'valid'))::DOUBLE / count(*)::DOUBLE AS valid_share
FROM s WHERE long GROUP BY station_id"""


# --- dew point and pressure -----------------------------------------------------------------------

def yearly_max_dew_point(lines: DataFrame) -> DataFrame:
    """(year text, dew_point): the greatest dew point of each year, whatever the air temperature's quality."""
    readings = lines.select(wf.year_text("value").alias("year"), wf.dew_point("value").alias("dew_point"))
    return max_by_key(readings.where("dew_point IS NOT NULL"), "year", "dew_point")


def yearly_max_dew_point_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yearly_max_dew_point(_lines(spark, tables_dir))


YEARLY_MAX_DEW_POINT_SQL = """
SELECT substring(value, 16, 4) AS year, max(substring(value, 94, 5)::INT) AS dew_point FROM weather_lines
WHERE regexp_full_match(substring(value, 94, 6), '[-+0-9][0-9]{4}[01459]') AND NOT regexp_full_match(substring(value, 94, 5), '[+0]9999')
GROUP BY 1"""


def yearly_pressure_extremes(lines: DataFrame) -> DataFrame:
    """(year text, min_pressure, max_pressure): the range of sea-level pressures of each year."""
    readings = lines.select(wf.year_text("value").alias("year"), wf.pressure("value").alias("_p")).where("_p IS NOT NULL")
    return readings.groupBy("year").agg(F.min("_p").alias("min_pressure"), F.max("_p").alias("max_pressure"))


def yearly_pressure_extremes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yearly_pressure_extremes(_lines(spark, tables_dir))


YEARLY_PRESSURE_EXTREMES_SQL = """
SELECT substring(value, 16, 4) AS year, min(substring(value, 100, 5)::INT) AS min_pressure, max(substring(value, 100, 5)::INT) AS max_pressure
FROM weather_lines
WHERE regexp_full_match(substring(value, 100, 6), '[0-9]{5}[01459]') AND substring(value, 100, 5) <> '99999'
GROUP BY 1"""


# --- station histories ----------------------------------------------------------------------------

def yearly_maximum_departure(lines: DataFrame, first_year: int = 1961, last_year: int = 1990, min_years: int = 10) -> DataFrame:
    """(year, stations, departure): mean of the stations' yearly maxima less their own normals.

    A station's normal is the mean of its yearly maxima in the given years; stations with fewer
    than ``min_years`` of those are left out, as are maxima of -9999, which are no temperatures.
    Stations that come and go don't shift the result, as each is measured against itself.
    """
    maxima = max_temperature_per_station_year(lines).where("temperature <> -9999").select("station_id", "year", "temperature")
    normals = (maxima.where(F.col("year").between(first_year, last_year)).groupBy("station_id")
               .agg(F.avg("temperature").alias("normal"), F.count(F.lit(1)).alias("_years")).where(F.col("_years") >= min_years))
    return maxima.join(normals, "station_id").groupBy("year").agg(
        F.count(F.lit(1)).alias("stations"), F.avg(F.col("temperature") - F.col("normal")).alias("departure"))


def yearly_maximum_departure_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yearly_maximum_departure(_lines(spark, tables_dir))


YEARLY_MAXIMUM_DEPARTURE_SQL = _SQL_PARSED + """
, m AS (SELECT station_id, year_i AS year, max(t_strict) AS t FROM v GROUP BY ALL HAVING max(t_strict) <> -9999)
, n AS (SELECT station_id, avg(t) AS normal FROM m WHERE year BETWEEN 1961 AND 1990 GROUP BY station_id HAVING count(*) >= 10)
SELECT year, count(*)::BIGINT AS stations, avg(t - normal) AS departure FROM m JOIN n USING (station_id) GROUP BY year"""


def station_record_highs(lines: DataFrame) -> DataFrame:
    """(station_id, observed, temperature, previous): every reading above all earlier ones of its station.

    Readings are compared within their year, and with the greatest of the station's earlier
    years, so that no task has to order the whole history of a station that sends most lines.
    """
    readings = (valid_readings(lines).where("observed IS NOT NULL").groupBy("station_id", "year", "observed")
                .agg(F.max("temperature").alias("temperature")))
    earlier = lambda keys, order: Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    years = readings.groupBy("station_id", "year").agg(F.max("temperature").alias("_best"))
    years = years.select("station_id", "year", F.max("_best").over(earlier(["station_id"], "year")).alias("_before"))
    within = readings.withColumn("_within", F.max("temperature").over(earlier(["station_id", "year"], "observed")))
    # A year's own records come first: few rows are left to meet the earlier years.
    own = within.where("_within IS NULL OR temperature > _within").join(years, ["station_id", "year"])
    return own.select("station_id", "observed", "temperature", F.greatest("_within", "_before").alias("previous")) \
        .where("previous IS NULL OR temperature > previous")


def station_record_highs_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_record_highs(_lines(spark, tables_dir))


STATION_RECORD_HIGHS_SQL = _SQL_PARSED + """
, h AS (SELECT station_id, observed, max(t_strict) AS temperature FROM v WHERE observed IS NOT NULL GROUP BY ALL)
, w AS (SELECT *, max(temperature) OVER (PARTITION BY station_id ORDER BY observed ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous
        FROM h)
SELECT station_id, observed, temperature, previous FROM w WHERE previous IS NULL OR temperature > previous"""


def station_reporting_gaps(lines: DataFrame) -> DataFrame:
    """(station_id, first_year, last_year, years): runs of years without a reading between years with one."""
    reported = valid_readings(lines).select("station_id", "year").distinct()
    last = F.lag("year").over(Window.partitionBy("station_id").orderBy("year"))
    return reported.withColumn("_last", last).where("year - _last > 1").select(
        "station_id", (F.col("_last") + 1).alias("first_year"), (F.col("year") - 1).alias("last_year"),
        (F.col("year") - F.col("_last") - 1).alias("years"))


def station_reporting_gaps_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_reporting_gaps(_lines(spark, tables_dir))


STATION_REPORTING_GAPS_SQL = _SQL_PARSED + """
, y AS (SELECT DISTINCT station_id, year_i AS year FROM v)
, g AS (SELECT *, lead(year) OVER (PARTITION BY station_id ORDER BY year) AS next FROM y)
SELECT station_id, year + 1 AS first_year, next - 1 AS last_year, next - year - 1 AS years FROM g WHERE next > year + 1"""

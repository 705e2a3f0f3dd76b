"""Weather-line operators: parsing, quality flags and the valid-reading filter.

Every operator is one projection (plus a filter) of built-in expressions, so it runs inside
whole-stage code generation and only the referenced columns are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as W

from quire.functions import weather as wf


def parse_lenient(lines: DataFrame, value: str = "value") -> DataFrame:
    """(line, station_id, year, temperature_text, temperature, quality, status), lenient rule.

    Lines under 93 characters are malformed with every parsed column NULL.
    """
    line = W.col(value)
    ok = wf.long_enough(line)
    temp = W.when(ok, wf.temperature(line, strict=False))
    qual = W.when(ok, wf.quality(line))
    return lines.select(
        line.alias("line"),
        W.when(ok, wf.station_id(line)).alias("station_id"),
        W.when(ok, wf.year_text(line)).alias("year"),
        W.when(ok, wf.temperature_field(line)).alias("temperature_text"),
        temp.alias("temperature"),
        qual.alias("quality"),
        wf.classify(temp.isNull(), temp, qual).alias("status"),
    )


def parse_strict(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """(line, station_id, year, observed, temperature, quality, status), strict sign rule.

    Lines under 93 characters are malformed with every parsed column NULL; a bad date alone
    leaves ``observed`` NULL without changing the status.
    """
    line = W.col(value)
    ok = wf.long_enough(line)
    year = W.when(ok, wf.year_int(line))
    temp = W.when(ok, wf.temperature(line, strict=True))
    qual = W.when(ok, wf.quality(line))
    return lines.select(
        *[W.col(c) for c in keep],
        line.alias("line"),
        W.when(ok, wf.station_id(line)).alias("station_id"),
        year.alias("year"),
        W.when(ok, wf.observation_time(line)).alias("observed"),
        temp.alias("temperature"),
        qual.alias("quality"),
        wf.classify(year.isNull() | temp.isNull(), temp, qual).alias("status"),
    )


def flag_readings(lines: DataFrame, value: str = "value") -> DataFrame:
    """(line, is_malformed, is_missing, is_valid): null-safe strict quality flags."""
    line = W.col(value)
    status = wf.strict_status(line)
    return lines.select(
        line.alias("line"),
        W.coalesce(status == "malformed", W.lit(True)).alias("is_malformed"),
        W.coalesce(status == "missing", W.lit(False)).alias("is_missing"),
        W.coalesce(status == "valid", W.lit(False)).alias("is_valid"),
    )


def valid_readings(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Strictly valid readings as (station_id, year, observed, temperature, quality).

    The filter is evaluated on the raw line before anything else is projected.
    """
    line = W.col(value)
    return lines.where(wf.strict_valid(line)).select(
        *[W.col(c) for c in keep],
        wf.station_id(line).alias("station_id"),
        wf.year_int(line).alias("year"),
        wf.observation_time(line).alias("observed"),
        wf.temperature(line, strict=True).alias("temperature"),
        wf.quality(line).alias("quality"),
    )


def lenient_readings(lines: DataFrame, value: str = "value") -> DataFrame:
    """Readings that count under the lenient rule, as (year text, temperature)."""
    line = W.col(value)
    return lines.where(wf.lenient_counts(line)).select(
        wf.year_text(line).alias("year"),
        wf.temperature(line, strict=False).alias("temperature"),
    )


def require_well_formed(lines: DataFrame, value: str = "value", strict: bool = True) -> DataFrame:
    """Fail the job on the first malformed line instead of keeping it as a NULL reading.

    The check is a filter that raises on a malformed line, so it cannot be pruned away and
    runs as part of the same stage as the parse.
    """
    line = W.col(value)
    if strict:
        bad = wf.strict_malformed_reason(line).isNotNull()
    else:
        bad = ~wf.long_enough(line) | wf.temperature(line, strict=False).isNull()
    check = W.when(bad, W.raise_error(W.concat(W.lit("malformed weather line: "), W.coalesce(line, W.lit("NULL")))))
    return lines.where(check.isNull())

"""Column builders for fixed-width surface weather lines.

Positions are 1-based characters of the line:

====================  =========  ==============================================
field                 chars      meaning
====================  =========  ==============================================
station (USAF, WBAN)  5-10,11-15 joined with '-', leading zeros kept
observation time      16-27      yyyyMMddHHmm, no time zone
year                  16-19
air temperature       88-92      signed tenths of a degree Celsius, 9999 missing
quality code          93
dew point             94-98      signed tenths of a degree Celsius, 9999 missing; quality code at 99
sea-level pressure    100-104    tenths of a hectopascal, 99999 missing; quality code at 105
====================  =========  ==============================================

Two temperature rules exist. The strict rule wants an explicit sign ('+' or '-') and four
digits. The lenient rule also takes a leading digit as the sign position ('00300' is 300).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_LINE_CHARS = 93          # shortest line holding the quality code
MISSING_TEMPERATURE = 9999   # value that marks a missing reading
MISSING_PRESSURE = 99999     # value that marks a missing pressure
ACCEPTED_QUALITY = ("0", "1", "4", "5", "9")  # quality codes of readings that count
STRICT_TEMPERATURE = r"^[+-][0-9]{4}$"
LENIENT_TEMPERATURE = r"^[-+0-9][0-9]{4}$"
FOUR_DIGITS = r"^[0-9]{4}$"
FIVE_DIGITS = r"^[0-9]{5}$"
TWELVE_DIGITS = r"^[0-9]{12}$"



def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def long_enough(line) -> Column:
    """True when the line reaches the quality code; never NULL."""
    return F.coalesce(F.char_length(_col(line)) >= MIN_LINE_CHARS, F.lit(False))


def station_id(line) -> Column:
    line = _col(line)
    return F.concat(F.substring(line, 5, 6), F.lit("-"), F.substring(line, 11, 5))


def year_text(line) -> Column:
    return F.substring(_col(line), 16, 4)


def year_int(line) -> Column:
    """Characters 16-19 as an int when they are four digits, else NULL."""
    text = year_text(line)
    return F.when(text.rlike(FOUR_DIGITS), text.cast("int")).otherwise(F.lit(None).cast("int"))


def obs_time_text(line) -> Column:
    return F.substring(_col(line), 16, 12)


def observation_time(line) -> Column:
    """Characters 16-27 as a zone-free timestamp; NULL unless they form a real date-time.

    Nothing rolls over: month 13, day 32, February 30, hour 24 and minute 60 all give NULL.
    """
    text = obs_time_text(line)

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    made = F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2), F.lit(0))
    return F.when(text.rlike(TWELVE_DIGITS), made)


def temperature_field(line) -> Column:
    return F.substring(_col(line), 88, 5)


def temperature(line, strict: bool) -> Column:
    """The signed temperature, or NULL when the field does not follow the chosen rule."""
    field = temperature_field(line)
    pattern = STRICT_TEMPERATURE if strict else LENIENT_TEMPERATURE
    return F.when(field.rlike(pattern), field.cast("int")).otherwise(F.lit(None).cast("int"))


def quality(line) -> Column:
    return F.substring(_col(line), 93, 1)


def quality_accepted(quality_col) -> Column:
    return F.coalesce(_col(quality_col).isin(*ACCEPTED_QUALITY), F.lit(False))


def classify(malformed: Column, temp: Column, qual: Column) -> Column:
    """Status of a reading, first match wins: malformed, missing, bad_quality, valid."""
    return (F.when(malformed, F.lit("malformed"))
            .when(temp == MISSING_TEMPERATURE, F.lit("missing"))
            .when(~quality_accepted(qual), F.lit("bad_quality"))
            .otherwise(F.lit("valid")))


def strict_malformed_reason(line) -> Column:
    """Why a line is malformed under the strict rule, or NULL when it is not."""
    return (F.when(~long_enough(line), F.lit("short"))
            .when(year_int(line).isNull(), F.lit("bad_year"))
            .when(temperature(line, strict=True).isNull(), F.lit("bad_temperature")))


def strict_status(line) -> Column:
    """Strict classification of a raw line (length, year and signed temperature checked)."""
    return classify(strict_malformed_reason(line).isNotNull(), temperature(line, True), quality(line))


def lenient_counts(line) -> Column:
    """Lenient rule: the reading counts toward a maximum."""
    temp = temperature(line, strict=False)
    return (long_enough(line) & temp.isNotNull() & (temp != MISSING_TEMPERATURE)
            & quality_accepted(quality(line)))


def strict_valid(line) -> Column:
    """Strict rule: a well-formed, non-missing reading of accepted quality; never NULL."""
    return F.coalesce(strict_status(line) == "valid", F.lit(False))


def dew_point(line) -> Column:
    """The dew point under the lenient sign rule, or NULL where it is absent, missing or of rejected quality."""
    field = F.substring(_col(line), 94, 5)
    value = F.when(field.rlike(LENIENT_TEMPERATURE) & quality_accepted(F.substring(_col(line), 99, 1)), field.cast("int"))
    return F.nullif(value, F.lit(MISSING_TEMPERATURE))


def pressure(line) -> Column:
    """The sea-level pressure, or NULL where it is absent, missing or of rejected quality."""
    field = F.substring(_col(line), 100, 5)
    value = F.when(field.rlike(FIVE_DIGITS) & quality_accepted(F.substring(_col(line), 105, 1)), field.cast("int"))
    return F.nullif(value, F.lit(MISSING_PRESSURE))

"""Field extraction for fixed-width surface weather records.

Offsets below are 0-based half-open ranges of characters; Spark's ``substring``
is 1-based, so each call adds one to the start.

* usaf [4,10), wban [10,15), date [15,23) as yyyyMMdd (year [15,19), month
  [19,21)), time [23,27) as HHmm
* air temperature [87,92) in tenths of a degree Celsius, with sign
* its quality code [92]

A record is well formed when it has at least 93 characters and its temperature
field is ``+`` and four digits, or an optional ``-`` and digits filling the field.
``+9999`` marks a missing value; ``-9999`` is a real value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_RECORD_LENGTH = 93
MISSING_TEMPERATURE = 9999
# Quality codes of readings that passed all checks.
GOOD_QUALITY_CODES = ("0", "1", "4", "5", "9")
TEMPERATURE_FIELD_RE = r"\A(?:\+[0-9]{4}|-[0-9]{4}|[0-9]{5})\z"
DATETIME_FIELD_RE = r"\A[0-9]{12}\z"


def _line(line: Column | str) -> Column:
    return F.col(line) if isinstance(line, str) else line


def usaf(line="line") -> Column:
    return F.substring(_line(line), 5, 6)


def wban(line="line") -> Column:
    return F.substring(_line(line), 11, 5)


def year(line="line") -> Column:
    return F.substring(_line(line), 16, 4)


def month(line="line") -> Column:
    return F.substring(_line(line), 20, 2)


def date(line="line") -> Column:
    return F.substring(_line(line), 16, 8)


def time_of_day(line="line") -> Column:
    return F.substring(_line(line), 24, 4)


def temperature_field(line="line") -> Column:
    return F.substring(_line(line), 88, 5)


def quality(line="line") -> Column:
    return F.substring(_line(line), 93, 1)


def is_well_formed(line="line") -> Column:
    """True for a record long enough and with a parseable temperature."""
    line = _line(line)
    return (F.length(line) >= MIN_RECORD_LENGTH) & temperature_field(line).rlike(
        TEMPERATURE_FIELD_RE
    )


def temperature(line="line") -> Column:
    """The temperature in tenths of °C, or null for a malformed record."""
    return F.when(is_well_formed(line), temperature_field(line).try_cast("int"))


def is_valid(temp: Column, qual: Column) -> Column:
    """A reading counts when it is not the missing marker and has a good quality code."""
    return (temp != MISSING_TEMPERATURE) & qual.isin(*GOOD_QUALITY_CODES)


def observation_time(line="line") -> Column:
    """UTC timestamp of date and time, or null when they are not a real instant."""
    line = _line(line)
    digits = F.substring(line, 16, 12)
    return F.when(
        digits.rlike(DATETIME_FIELD_RE),
        F.try_to_timestamp(F.concat(digits, F.lit("Z")), F.lit("yyyyMMddHHmmX")),
    )


def malformed_reason(line="line") -> Column:
    """Why a record cannot be read: ``short`` or ``bad_temperature``; null if it can."""
    line = _line(line)
    return (
        F.when(line.isNull() | (F.length(line) < MIN_RECORD_LENGTH), F.lit("short"))
        .when(~temperature_field(line).rlike(TEMPERATURE_FIELD_RE), F.lit("bad_temperature"))
    )


def readings(lines: DataFrame, *keep: str) -> DataFrame:
    """Well-formed records with the fields the yearly and station queries need.

    Columns: the ``keep`` columns, usaf, wban, year, month, date, time,
    temperature, quality and valid. Malformed records are left out.
    """
    parsed = lines.where(is_well_formed("line")).select(
        *keep,
        usaf().alias("usaf"),
        wban().alias("wban"),
        year().alias("year"),
        month().alias("month"),
        date().alias("date"),
        time_of_day().alias("time"),
        temperature_field().try_cast("int").alias("temperature"),
        quality().alias("quality"),
    )
    return parsed.withColumn("valid", is_valid(F.col("temperature"), F.col("quality")))


def valid_readings(lines: DataFrame, *keep: str) -> DataFrame:
    """Well-formed records whose temperature counts."""
    return readings(lines, *keep).where("valid")

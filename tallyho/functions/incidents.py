"""Field extraction for tab-separated incident export lines.

A line is split at every tab with empty fields kept and no quoting. Fields by
position: 0 x and 1 y in planar feet, 2 report time, 3 address or note,
4 offense, 5 zone, 6 case number, 7 latitude and 8 longitude as text. A header
has field 0 equal to ``x`` or field 1 equal to ``y`` in any case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD_FIELDS = 9
OFFENSE_FIELDS = 5
# A decimal number with optional sign, fraction, exponent and surrounding spaces.
DECIMAL_RE = r"\A *[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
# Feet to metres, by definition of the international foot.
METRES_PER_FOOT = 0.3048
# Default centre point (planar feet) and radius (metres) of the nearby-assault queries.
DEFAULT_CENTRE = (1354326.897, 411447.7828)
DEFAULT_RADIUS_M = 350.0
DEFAULT_OFFENSE = "aggravated assault"
# Report time layouts found in the exports.
REPORT_TIME_FORMATS = ("yyyy-MM-dd'T'HH:mm:ss", "MM/dd/yyyy HH:mm")


def _line(line: Column | str) -> Column:
    return F.col(line) if isinstance(line, str) else line


def fields(line="line") -> Column:
    """All tab-separated fields, trailing empty ones included."""
    return F.split(_line(line), "\t", -1)


def field(fields_col: Column, i: int) -> Column:
    """Field ``i`` (0-based) or null when the line is shorter."""
    return F.get(fields_col, i)


def is_header(fields_col: Column) -> Column:
    return F.coalesce(F.lower(field(fields_col, 0)) == "x", F.lit(False)) | F.coalesce(
        F.lower(field(fields_col, 1)) == "y", F.lit(False)
    )


def is_decimal(value: Column) -> Column:
    return F.coalesce(value.rlike(DECIMAL_RE), F.lit(False))


def to_double(value: Column) -> Column:
    return F.when(is_decimal(value), F.trim(value).try_cast("double"))


def is_record(fields_col: Column) -> Column:
    """At least nine fields, not a header, and numeric x and y."""
    return (
        (F.size(fields_col) >= RECORD_FIELDS)
        & ~is_header(fields_col)
        & is_decimal(field(fields_col, 0))
        & is_decimal(field(fields_col, 1))
    )


def line_class(line="line") -> Column:
    """First class that fits: blank, header, short, bad_xy or record."""
    line = _line(line)
    f = fields(line)
    return (
        F.when(line == "", F.lit("blank"))
        .when(is_header(f), F.lit("header"))
        .when(F.size(f) < RECORD_FIELDS, F.lit("short"))
        .when(~(is_decimal(field(f, 0)) & is_decimal(field(f, 1))), F.lit("bad_xy"))
        .otherwise(F.lit("record"))
    )


def normalized_offense(value: Column) -> Column:
    """Offense key: lower case, trimmed of spaces, inner space runs made one."""
    return F.regexp_replace(F.trim(F.lower(value)), " +", " ")


def report_time(value: Column) -> Column:
    """Field 2 read in either export layout as UTC, else null."""
    return F.coalesce(*[F.try_to_timestamp(F.concat(value, F.lit("Z")), F.lit(p + "X")) for p in REPORT_TIME_FORMATS])


def utc_month(time: Column) -> Column:
    """Month ``yyyy-MM`` of a timestamp in UTC, whatever the session's time zone."""
    return F.date_format(F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int")), "yyyy-MM")


def distance_m(x: Column, y: Column, cx: Column | float, cy: Column | float) -> Column:
    """Planar distance in metres between points given in feet, in double precision."""
    dx = F.lit(METRES_PER_FOOT) * (x - cx)
    dy = F.lit(METRES_PER_FOOT) * (y - cy)
    return F.sqrt(dx * dx + dy * dy)


def records(lines: DataFrame, *keep: str) -> DataFrame:
    """Record lines with their fields parsed.

    Columns: the ``keep`` columns, x, y, reported_at, address, offense, zone,
    case_no, lat, lon. Headers and lines that are not records are left out.
    """
    f = fields("line")
    return (
        lines.select(*keep, f.alias("_f"))
        .where(is_record(F.col("_f")))
        .select(
            *keep,
            F.trim(field(F.col("_f"), 0)).try_cast("double").alias("x"),
            F.trim(field(F.col("_f"), 1)).try_cast("double").alias("y"),
            report_time(field(F.col("_f"), 2)).alias("reported_at"),
            field(F.col("_f"), 3).alias("address"),
            field(F.col("_f"), 4).alias("offense"),
            field(F.col("_f"), 5).alias("zone"),
            field(F.col("_f"), 6).alias("case_no"),
            field(F.col("_f"), 7).alias("lat"),
            field(F.col("_f"), 8).alias("lon"),
        )
    )


def offense_lines(lines: DataFrame, *keep: str) -> DataFrame:
    """Lines with at least five fields that are not headers, with field 4 as offense."""
    f = fields("line")
    return (
        lines.select(*keep, f.alias("_f"))
        .where((F.size("_f") >= OFFENSE_FIELDS) & ~is_header(F.col("_f")))
        .select(*keep, field(F.col("_f"), 4).alias("offense"))
    )

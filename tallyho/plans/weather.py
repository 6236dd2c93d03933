"""Queries over fixed-width weather records: yearly, station and country
temperature extremes, record parsing, de-duplication and data-quality reports.

Input: ``weather_lines`` (file, line, ingested_at) and the station catalogue
``stations`` (usaf, wban, ctry, begin_date, end_date, ...). The field layout is
in :mod:`tallyho.functions.weather`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.functions import weather as W
from tallyho.operators.dedup import first_arrival
from tallyho.session import stage
from tallyho.sources.tables import read_table

# The same well-formedness and validity rules in DuckDB SQL, for the SQL statements the tests compare with.
WELL_FORMED_SQL = "length(line) >= 93 AND regexp_full_match(substr(line, 88, 5), '\\+[0-9]{4}|-[0-9]{4}|[0-9]{5}')"
READINGS_SQL = f"""
readings AS (
  SELECT file, line, ingested_at,
         substr(line, 5, 6) AS usaf, substr(line, 11, 5) AS wban, substr(line, 16, 4) AS year,
         substr(line, 20, 2) AS month, substr(line, 16, 8) AS date, substr(line, 24, 4) AS time,
         CAST(substr(line, 88, 5) AS INTEGER) AS temperature, substr(line, 93, 1) AS quality
  FROM weather_lines WHERE {WELL_FORMED_SQL}),
valid AS (
  SELECT * FROM readings WHERE temperature <> 9999 AND quality IN ('0', '1', '4', '5', '9'))
"""


def _extremes(df: DataFrame, *keys: str, count: bool = True) -> DataFrame:
    aggs = [F.max("temperature").alias("max_temperature"), F.min("temperature").alias("min_temperature")]
    if count:
        aggs.append(F.count(F.lit(1)).alias("n_valid"))
    return df.groupBy(*keys).agg(*aggs)


def max_temperature(lines: DataFrame) -> DataFrame:
    """Highest valid temperature per record year (year, max_temperature)."""
    return W.valid_readings(lines).groupBy("year").agg(F.max("temperature").alias("max_temperature"))


MAX_TEMPERATURE_SQL = f"WITH {READINGS_SQL} SELECT year, max(temperature) AS max_temperature FROM valid GROUP BY year"


def min_temperature(lines: DataFrame) -> DataFrame:
    """Lowest valid temperature per record year (year, min_temperature)."""
    return W.valid_readings(lines).groupBy("year").agg(F.min("temperature").alias("min_temperature"))


MIN_TEMPERATURE_SQL = f"WITH {READINGS_SQL} SELECT year, min(temperature) AS min_temperature FROM valid GROUP BY year"


def yearly_temperature_range(lines: DataFrame) -> DataFrame:
    """Extremes and number of valid readings per year."""
    return _extremes(W.valid_readings(lines), "year")


YEARLY_TEMPERATURE_RANGE_SQL = f"""WITH {READINGS_SQL}
SELECT year, max(temperature) AS max_temperature, min(temperature) AS min_temperature, count(*) AS n_valid
FROM valid GROUP BY year"""


def station_yearly_extremes(lines: DataFrame) -> DataFrame:
    """Extremes and valid readings per station (usaf, wban) and year."""
    return _extremes(W.valid_readings(lines), "usaf", "wban", "year")


STATION_YEARLY_EXTREMES_SQL = f"""WITH {READINGS_SQL}
SELECT usaf, wban, year, max(temperature) AS max_temperature, min(temperature) AS min_temperature,
       count(*) AS n_valid
FROM valid GROUP BY usaf, wban, year"""


def station_monthly_extremes(lines: DataFrame) -> DataFrame:
    """Extremes and valid readings per station, year and month."""
    return _extremes(W.valid_readings(lines), "usaf", "wban", "year", "month")


STATION_MONTHLY_EXTREMES_SQL = f"""WITH {READINGS_SQL}
SELECT usaf, wban, year, month, max(temperature) AS max_temperature,
       min(temperature) AS min_temperature, count(*) AS n_valid
FROM valid GROUP BY usaf, wban, year, month"""


def station_daily_mean(lines: DataFrame) -> DataFrame:
    """Mean valid temperature in °C per station and day, each distinct record once."""
    records = lines.select("line").distinct()
    return (
        W.valid_readings(records)
        .groupBy("usaf", "wban", "date")
        .agg((F.avg("temperature") / 10.0).alias("mean_c"), F.count(F.lit(1)).alias("n_valid"))
    )


STATION_DAILY_MEAN_SQL = f"""WITH {READINGS_SQL.replace("FROM weather_lines", "FROM (SELECT DISTINCT NULL AS file, line, NULL AS ingested_at FROM weather_lines)")}
SELECT usaf, wban, date, avg(temperature) / 10.0 AS mean_c, count(*) AS n_valid
FROM valid GROUP BY usaf, wban, date"""


def reading_quality_summary(lines: DataFrame) -> DataFrame:
    """Rows per year and quality code with missing values, plus one row of malformed lines."""
    well_formed = W.is_well_formed("line")
    tagged = lines.select(
        F.when(well_formed, W.year()).alias("year"),
        F.when(well_formed, W.quality()).alias("quality"),
        F.when(well_formed, W.temperature_field().try_cast("int") == W.MISSING_TEMPERATURE)
        .otherwise(F.lit(False)).alias("missing"),
        F.coalesce(well_formed, F.lit(False)).alias("well_formed"),
    )
    grouped = tagged.groupBy("year", "quality").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("missing").cast("long").alias("n_missing")
    )
    # The malformed lines form the group with a null year, reported even when
    # empty: a zero row for it is added to the per-group counts (a handful of
    # rows after the first aggregation) and summed in, so the lines are read once.
    empty = lines.sparkSession.range(1).select(
        F.lit(None).cast("string").alias("year"), F.lit(None).cast("string").alias("quality"),
        F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("n_missing"),
    )
    return grouped.unionByName(empty).groupBy("year", "quality").agg(
        F.sum("n").cast("long").alias("n"), F.sum("n_missing").cast("long").alias("n_missing")
    )


READING_QUALITY_SUMMARY_SQL = f"""WITH {READINGS_SQL}
SELECT year, quality, count(*) AS n, count(*) FILTER (WHERE temperature = 9999) AS n_missing
FROM readings GROUP BY year, quality
UNION ALL
SELECT NULL, NULL, count(*), 0 FROM weather_lines WHERE NOT coalesce({WELL_FORMED_SQL}, false)"""


def dedup_weather_readings(lines: DataFrame) -> DataFrame:
    """Each distinct well-formed record once, with its first arrival and copy count."""
    return first_arrival(lines.where(W.is_well_formed("line")), "line", "ingested_at", "file")


DEDUP_WEATHER_READINGS_SQL = f"""
SELECT line, min(file) FILTER (WHERE rk = 1) AS file, min(ingested_at) AS ingested_at, count(*) AS n_copies
FROM (SELECT line, file, ingested_at, rank() OVER (PARTITION BY line ORDER BY ingested_at) AS rk
      FROM weather_lines WHERE {WELL_FORMED_SQL})
GROUP BY line"""


def extremes_by_country(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Extremes per station country and year; unknown countries form a null group.

    Readings are first reduced per station and year, so the catalogue join sees
    one row per (station, year) instead of one per reading.
    """
    per_station = _extremes(W.valid_readings(lines), "usaf", "wban", "year")
    catalogue = stations.select("usaf", "wban", "ctry").dropDuplicates(["usaf", "wban"])
    joined = per_station.join(catalogue, ["usaf", "wban"], "left")
    return joined.groupBy("ctry", "year").agg(
        F.max("max_temperature").alias("max_temperature"),
        F.min("min_temperature").alias("min_temperature"),
        F.sum("n_valid").alias("n_valid"),
    )


EXTREMES_BY_COUNTRY_SQL = f"""WITH {READINGS_SQL},
cat AS (SELECT DISTINCT usaf, wban, ctry FROM stations)
SELECT cat.ctry, year, max(temperature) AS max_temperature, min(temperature) AS min_temperature,
       count(*) AS n_valid
FROM valid LEFT JOIN cat ON valid.usaf = cat.usaf AND valid.wban = cat.wban
GROUP BY cat.ctry, year"""


def late_record_summary(lines: DataFrame) -> DataFrame:
    """Well-formed rows whose file year differs from their record year."""
    file_year = F.regexp_extract("file", r"weather/raw/(.{4})", 1)
    rows = W.readings(lines, "file").select(file_year.alias("file_year"), F.col("year").alias("record_year"))
    return (
        rows.where(F.col("file_year") != F.col("record_year"))
        .groupBy("file_year", "record_year")
        .agg(F.count(F.lit(1)).alias("n"))
    )


LATE_RECORD_SUMMARY_SQL = f"""WITH {READINGS_SQL}
SELECT substr(file, strpos(file, 'weather/raw/') + 12, 4) AS file_year, year AS record_year, count(*) AS n
FROM readings WHERE strpos(file, 'weather/raw/') > 0
  AND substr(file, strpos(file, 'weather/raw/') + 12, 4) <> year
GROUP BY 1, 2"""


def unknown_station_records(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Stations found in well-formed records but missing from the catalogue, with row counts.

    Rows are counted per station before the anti-join, so the join input is one
    row per station.
    """
    per_station = W.readings(lines).groupBy("usaf", "wban").agg(F.count(F.lit(1)).alias("n"))
    catalogue = stations.select("usaf", "wban").distinct()
    return per_station.join(catalogue, ["usaf", "wban"], "left_anti")


UNKNOWN_STATION_RECORDS_SQL = f"""WITH {READINGS_SQL}
SELECT usaf, wban, count(*) AS n FROM readings r
WHERE NOT EXISTS (SELECT 1 FROM stations s WHERE s.usaf = r.usaf AND s.wban = r.wban)
GROUP BY usaf, wban"""


def station_yearly_coverage(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Distinct records, days and valid records per station and year, and whether
    the catalogue's period of record covers that year."""
    records = W.readings(lines.select("line").distinct(), "line")
    coverage = records.groupBy("usaf", "wban", "year").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("date").alias("n_days"),
        F.count_if("valid").cast("long").alias("n_valid"),
    )
    periods = (
        stations.dropDuplicates(["usaf", "wban"]).select(
            "usaf", "wban",
            F.substring("begin_date", 1, 4).try_cast("int").alias("begin_year"),
            F.substring("end_date", 1, 4).try_cast("int").alias("end_year"),
        )
    )
    year_num = F.col("year").try_cast("int")
    covered = (F.col("begin_year") <= year_num) & (year_num <= F.col("end_year"))
    return coverage.join(periods, ["usaf", "wban"], "left").select(
        "usaf", "wban", "year", "n_records", "n_days", "n_valid",
        F.coalesce(covered, F.lit(False)).alias("in_catalogue"),
    )


STATION_YEARLY_COVERAGE_SQL = f"""WITH {READINGS_SQL.replace("FROM weather_lines", "FROM (SELECT DISTINCT NULL AS file, line, NULL AS ingested_at FROM weather_lines)")},
cov AS (SELECT usaf, wban, year, count(*) AS n_records, count(DISTINCT date) AS n_days,
               count(*) FILTER (WHERE temperature <> 9999 AND quality IN ('0', '1', '4', '5', '9')) AS n_valid
        FROM readings GROUP BY usaf, wban, year)
SELECT usaf, wban, year, n_records, n_days, n_valid,
       EXISTS (SELECT 1 FROM stations s WHERE s.usaf = cov.usaf AND s.wban = cov.wban
               AND TRY_CAST(substr(s.begin_date, 1, 4) AS INTEGER) <= TRY_CAST(cov.year AS INTEGER)
               AND TRY_CAST(cov.year AS INTEGER) <= TRY_CAST(substr(s.end_date, 1, 4) AS INTEGER)) AS in_catalogue
FROM cov"""


def yearly_record_holders(lines: DataFrame) -> DataFrame:
    """The year's highest valid temperature with the station, date and time holding it.

    Ties go to the smallest (usaf, wban, date, time). This is one aggregation of
    a struct ordered by (-temperature, usaf, wban, date, time), so it combines
    map-side like a plain maximum.
    """
    best = F.min(F.struct(
        (-F.col("temperature")).alias("neg"), "usaf", "wban", "date", "time"
    ))
    return W.valid_readings(lines).groupBy("year").agg(best.alias("b")).select(
        "year",
        (-F.col("b.neg")).alias("max_temperature"),
        F.col("b.usaf").alias("usaf"),
        F.col("b.wban").alias("wban"),
        F.col("b.date").alias("date"),
        F.col("b.time").alias("time"),
    )


YEARLY_RECORD_HOLDERS_SQL = f"""WITH {READINGS_SQL}
SELECT year, temperature AS max_temperature, usaf, wban, date, time FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY temperature DESC, usaf, wban, date, time) AS rn
  FROM valid) WHERE rn = 1"""


def temperature_anomaly_flags(lines: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Distinct valid records more than ``threshold`` population standard deviations
    from their station's mean for that calendar month (all years together).

    The distinct valid records are staged once, then feed both the statistics
    and the join that scores each record against them.
    """
    records = stage(W.valid_readings(lines.select("line").distinct(), "line")
                    .select("line", "usaf", "wban", "month", "temperature"), "temperature_anomaly_flags")
    stats = records.groupBy("usaf", "wban", "month").agg(
        F.avg("temperature").alias("mean"), F.stddev_pop("temperature").alias("sd")
    )
    scored = records.join(stats, ["usaf", "wban", "month"]).where(F.col("sd") > 0)
    scored = scored.withColumn("z", (F.col("temperature") - F.col("mean")) / F.col("sd"))
    return scored.where(F.abs("z") > threshold).select("line", "usaf", "wban", "temperature", "z")


TEMPERATURE_ANOMALY_FLAGS_SQL = f"""WITH {READINGS_SQL.replace("FROM weather_lines", "FROM (SELECT DISTINCT NULL AS file, line, NULL AS ingested_at FROM weather_lines)")},
stats AS (SELECT usaf, wban, month, avg(temperature) AS mean, stddev_pop(temperature) AS sd
          FROM valid GROUP BY usaf, wban, month)
SELECT line, v.usaf, v.wban, temperature, (temperature - mean) / sd AS z
FROM valid v JOIN stats s ON v.usaf = s.usaf AND v.wban = s.wban AND v.month = s.month
WHERE sd > 0 AND abs((temperature - mean) / sd) > 4"""


def approx_yearly_temperature_quantiles(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of valid temperatures per year.

    ``percentile_approx`` keeps a mergeable quantile summary per year and
    returns values that occur in the data; its rank error is at most
    1/``accuracy`` of the year's readings.
    """
    q = F.percentile_approx("temperature", [0.1, 0.5, 0.9], accuracy)
    return W.valid_readings(lines).groupBy("year").agg(q.alias("q")).select(
        "year",
        F.col("q")[0].alias("p10"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p90"),
    )


def parse_weather_readings(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed readings and the quarantined malformed lines (file, line, reason)."""
    obs_time = W.observation_time("line")
    reason = (
        F.when(W.malformed_reason("line").isNotNull(), W.malformed_reason("line"))
        .when(obs_time.isNull(), F.lit("bad_datetime"))
    )
    tagged = lines.withColumn("_reason", reason)
    readings = tagged.where(F.col("_reason").isNull()).select(
        "file",
        W.usaf().alias("usaf"),
        W.wban().alias("wban"),
        W.year().alias("year"),
        obs_time.alias("obs_time"),
        W.temperature_field().try_cast("int").alias("temperature"),
        W.quality().alias("quality"),
        W.is_valid(W.temperature_field().try_cast("int"), W.quality()).alias("valid"),
        "ingested_at",
    )
    quarantine = tagged.where(F.col("_reason").isNotNull()).select("file", "line", F.col("_reason").alias("reason"))
    return readings, quarantine


PARSE_WEATHER_READINGS_SQL = f"""
SELECT file, substr(line, 5, 6) AS usaf, substr(line, 11, 5) AS wban, substr(line, 16, 4) AS year,
       strptime(substr(line, 16, 12), '%Y%m%d%H%M') AS obs_time,
       CAST(substr(line, 88, 5) AS INTEGER) AS temperature, substr(line, 93, 1) AS quality,
       CAST(substr(line, 88, 5) AS INTEGER) <> 9999 AND substr(line, 93, 1) IN ('0', '1', '4', '5', '9') AS valid,
       ingested_at
FROM weather_lines
WHERE {WELL_FORMED_SQL} AND regexp_full_match(substr(line, 16, 12), '[0-9]{{12}}')
  AND try_strptime(substr(line, 16, 12), '%Y%m%d%H%M') IS NOT NULL"""


# --- queries over a folder of tables ---------------------------------------------

def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_lines")


def _stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stations")


def max_temperature_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return max_temperature(_lines(spark, tables_dir))


def min_temperature_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return min_temperature(_lines(spark, tables_dir))


def parse_weather_readings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_weather_readings(_lines(spark, tables_dir))[0]


def yearly_temperature_range_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yearly_temperature_range(_lines(spark, tables_dir))


def station_yearly_extremes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_yearly_extremes(_lines(spark, tables_dir))


def station_monthly_extremes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_monthly_extremes(_lines(spark, tables_dir))


def station_daily_mean_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_daily_mean(_lines(spark, tables_dir))


def reading_quality_summary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reading_quality_summary(_lines(spark, tables_dir))


def dedup_weather_readings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup_weather_readings(_lines(spark, tables_dir))


def extremes_by_country_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extremes_by_country(_lines(spark, tables_dir), _stations(spark, tables_dir))


def late_record_summary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_record_summary(_lines(spark, tables_dir))


def unknown_station_records_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unknown_station_records(_lines(spark, tables_dir), _stations(spark, tables_dir))


def station_yearly_coverage_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_yearly_coverage(_lines(spark, tables_dir), _stations(spark, tables_dir))


def yearly_record_holders_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yearly_record_holders(_lines(spark, tables_dir))


def temperature_anomaly_flags_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temperature_anomaly_flags(_lines(spark, tables_dir))


def approx_yearly_temperature_quantiles_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_yearly_temperature_quantiles(_lines(spark, tables_dir))


YEARLY_EXTREMES_SQL = f"""WITH {READINGS_SQL}
SELECT year, max(temperature) AS max_temperature, min(temperature) AS min_temperature
FROM valid GROUP BY year"""

STATION_DAILY_EXTREMES_SQL = f"""WITH {READINGS_SQL}
SELECT usaf, wban, date, max(temperature) AS max_temperature, min(temperature) AS min_temperature
FROM valid GROUP BY usaf, wban, date"""

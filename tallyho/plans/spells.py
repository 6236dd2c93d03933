"""Heat waves and cold spells of each weather station.

Input: ``weather_lines`` (file, line, ingested_at).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyho.functions import weather as W
from tallyho.sources.tables import read_table

DEFAULT_DAYS = 2


def daily_extremes(lines: DataFrame) -> DataFrame:
    """Highest and lowest valid temperature of each station and real date (usaf, wban, date, high, low)."""
    real = F.when(F.col("date").rlike(r"\A[0-9]{8}\z"), F.to_date(F.try_to_timestamp("date", F.lit("yyyyMMdd"))))
    days = W.valid_readings(lines).withColumn("date", real).where("date is not null")
    return days.groupBy("usaf", "wban", "date").agg(F.max("temperature").alias("high"), F.min("temperature").alias("low"))


def _ranked(values: str, tenths: int) -> Column:
    """The value of ascending rank ceil(tenths / 10 * n). A calendar month has 31 values a year at most."""
    rank = F.floor((F.count(values) * tenths + 9) / 10).cast("int")
    return F.get(F.array_sort(F.collect_list(values)), rank - 1)


def temperature_spells(lines: DataFrame, days: int = DEFAULT_DAYS) -> DataFrame:
    """Runs of at least ``days`` successive hot or cold dates of each station (usaf, wban, kind, first_date, last_date, peak).

    A date is hot if its highest temperature is above the 90th percentile of the
    station's highs in that calendar month of all years, and cold if its lowest
    is below the 10th percentile of the lows. A date without a valid reading
    ends a spell. ``peak`` is the highest or lowest temperature, in tenths of °C.
    """
    daily = daily_extremes(lines).withColumn("month", F.month("date"))
    usual = daily.groupBy("usaf", "wban", "month").agg(_ranked("high", 9).alias("hot_above"), _ranked("low", 1).alias("cold_below"))
    kinds = F.array_compact(F.array(
        F.when(F.col("high") > F.col("hot_above"), F.struct(F.lit("hot").alias("kind"), F.col("high").alias("t"))),
        F.when(F.col("low") < F.col("cold_below"), F.struct(F.lit("cold").alias("kind"), F.col("low").alias("t"))),
    ))
    unusual = daily.join(usual, ["usaf", "wban", "month"]).select("usaf", "wban", "date", F.inline(kinds))
    # Dates of one run are equally far ahead of their place in the order.
    place = F.row_number().over(Window.partitionBy("usaf", "wban", "kind").orderBy("date"))
    runs = unusual.withColumn("run", F.unix_date("date") - place).groupBy("usaf", "wban", "kind", "run").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count("*").alias("n"),
        F.when(F.col("kind") == "hot", F.max("t")).otherwise(F.min("t")).alias("peak"),
    )
    return runs.where(F.col("n") >= days).select("usaf", "wban", "kind", "first_date", "last_date", "peak")


TEMPERATURE_SPELLS_SQL = r"""
WITH d AS (SELECT line[5:10] AS usaf, line[11:15] AS wban, CAST(try_strptime(line[16:23], '%Y%m%d') AS DATE) AS day,
                  max(CAST(line[88:92] AS INT)) AS high, min(CAST(line[88:92] AS INT)) AS low
           FROM weather_lines
           WHERE regexp_full_match(line[88:92], '[+-]\d{4}|\d{5}') AND CAST(line[88:92] AS INT) <> 9999 AND line[93:93] IN ('0', '1', '4', '5', '9')
             AND regexp_full_match(line[16:23], '\d{8}') AND try_strptime(line[16:23], '%Y%m%d') IS NOT NULL GROUP BY ALL),
q AS (SELECT *, quantile_disc(high, 0.9) OVER m AS h, quantile_disc(low, 0.1) OVER m AS l FROM d WINDOW m AS (PARTITION BY usaf, wban, month(day))),
u AS (SELECT usaf, wban, 'hot' AS kind, day, high AS t FROM q WHERE high > h UNION ALL SELECT usaf, wban, 'cold', day, low FROM q WHERE low < l),
r AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY usaf, wban, kind ORDER BY day) AS INT) AS run FROM u)
SELECT usaf, wban, kind, min(day) AS first_date, max(day) AS last_date, CASE kind WHEN 'hot' THEN max(t) ELSE min(t) END AS peak
FROM r GROUP BY usaf, wban, kind, run HAVING count(*) >= 2
"""


def temperature_spells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temperature_spells(read_table(spark, tables_dir, "weather_lines"))

"""What neighbouring weather stations tell of a station: breaks in its record, and its missing hours.

Input: ``weather_lines`` or ``hourly_weather_lines`` (file, line, ingested_at) and
``stations``. Stations without a position take no part.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyho.functions import weather as W
from tallyho.operators.sphere import nearest_on_sphere
from tallyho.session import stage
from tallyho.sources.tables import read_table

STATION = ["usaf", "wban"]
BREAK_NEIGHBOURS = 5
FILL_NEIGHBOURS = 3
HOUR = 3600


def _means(lines: DataFrame, stations: DataFrame, period: Column, name: str) -> DataFrame:
    """Mean temperature in °C of each located station and period, over its distinct valid records."""
    valid = lines.where(W.is_valid(W.temperature(), W.quality())).select(
        W.usaf().alias("usaf"), W.wban().alias("wban"), period.alias(name), W.temperature().alias("t"), F.xxhash64("line").alias("copy")
    )
    means = valid.where(F.col(name).isNotNull()).distinct().groupBy(*STATION, name).agg((F.avg("t") / 10).alias("c"))
    placed = stations.where("lat is not null and lon is not null").select(*STATION, "lat", "lon").distinct()
    return means.join(placed, STATION)


def station_record_breaks(lines: DataFrame, stations: DataFrame, k: int = BREAK_NEIGHBOURS) -> DataFrame:
    """Where each station's yearly means jump most against its ``k`` nearest neighbours (usaf, wban, last_year, t_max, shift_c).

    What station and neighbours have in common, such as a warm year, cancels
    out in the difference of their means. The differences are cut in two after
    every year; the cut with the highest statistic of the standard normal
    homogeneity test is the likeliest break. ``last_year`` is the last one before
    it and ``shift_c`` the change in °C. A statistic below about 8 is no sign of a
    break in a record of some decades. Stations whose differences never change
    have no row.
    """
    real_date = F.when(F.substring("line", 16, 8).rlike(r"\A[0-9]{8}\z"), F.try_to_timestamp(F.substring("line", 16, 8), F.lit("yyyyMMdd")))
    yearly = stage(_means(lines, stations, F.when(real_date.isNotNull(), W.year()), "year"), "yearly-means")
    beside = nearest_on_sphere(yearly, yearly, STATION, k, on=("year",), apart=("usaf", "wban"))
    differences = beside.groupBy(*STATION, "year").agg((F.first("c") - F.avg("place.c")).alias("d"))
    so_far = Window.partitionBy(*STATION).orderBy("year").rowsBetween(-sys.maxsize, 0)
    later = Window.partitionBy(*STATION).orderBy("year").rowsBetween(1, sys.maxsize)
    whole = Window.partitionBy(*STATION)
    cuts = differences.select(
        *STATION, "year", F.count("d").over(so_far).alias("k"), F.count("d").over(later).alias("l"), F.avg("d").over(so_far).alias("a"),
        F.avg("d").over(later).alias("b"), F.avg("d").over(whole).alias("m"), F.var_pop("d").over(whole).alias("v"),
    ).where("l > 0 and v > 1e-18")
    scored = cuts.withColumn("t_max", F.expr("(k * pow(a - m, 2) + l * pow(b - m, 2)) / v"))
    # Rounded, so that equal statistics stay equal whatever the order of summing.
    best = F.row_number().over(Window.partitionBy(*STATION).orderBy(F.round("t_max", 9).desc(), "year"))
    return scored.withColumn("_best", best).where("_best = 1").select(*STATION, F.col("year").alias("last_year"), "t_max", (F.col("b") - F.col("a")).alias("shift_c"))


def neighbour_station_fill(lines: DataFrame, stations: DataFrame, k: int = FILL_NEIGHBOURS) -> DataFrame:
    """Estimates of each station's missing hours between its first and its last reading (usaf, wban, hour, temperature_c, n_stations).

    The estimate is the mean of the ``k`` nearest stations that have a temperature
    in the same hour, weighted by the inverse square of their distance. Stations
    at the very same place replace all others. Hours that no other station
    measured have no row.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(W.observation_time()) / HOUR) * HOUR)
    hourly = stage(_means(lines, stations, hour, "hour"), "hourly-means")
    span = hourly.groupBy(*STATION, "lat", "lon").agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    every = span.select(*STATION, "lat", "lon", F.explode(F.sequence("first", "last", F.expr("interval 1 hour"))).alias("hour"))
    missing = every.join(hourly.hint("merge"), [*STATION, "hour"], "left_anti")
    near = nearest_on_sphere(missing, hourly, STATION, k, on=("hour",))
    same_place = F.col("distance") == 0
    weight = F.when(~same_place, 1 / (F.col("distance") * F.col("distance")))
    found = near.groupBy(*STATION, "hour").agg(
        F.count_if(same_place).alias("here"), F.avg(F.when(same_place, F.col("place.c"))).alias("c_here"), F.count("*").alias("n"),
        F.sum(weight * F.col("place.c")).alias("weighted"), F.sum(weight).alias("weights"),
    )
    return found.select(
        *STATION, "hour", F.when(F.col("here") > 0, F.col("c_here")).otherwise(F.col("weighted") / F.col("weights")).alias("temperature_c"),
        F.when(F.col("here") > 0, F.col("here")).otherwise(F.col("n")).cast("int").alias("n_stations"),
    )


def _valid_sql(table: str, digits: int, form: str, period: str) -> str:
    """Means c of located stations s per period p, and half the squared chord between two positions."""
    time = f"line[16:{15 + digits}]"
    return rf"""
WITH m AS (SELECT line[5:10] AS usaf, line[11:15] AS wban, {period} AS p, avg(CAST(line[88:92] AS INT)) / 10 AS c
      FROM (SELECT DISTINCT line FROM {table})
      WHERE regexp_full_match(line[88:92], '[+-]\d{{4}}|\d{{5}}') AND CAST(line[88:92] AS INT) <> 9999 AND line[93:93] IN ('0', '1', '4', '5', '9')
        AND regexp_full_match({time}, '\d{{{digits}}}') AND try_strptime({time}, '{form}') IS NOT NULL GROUP BY ALL),
s AS (SELECT * FROM m JOIN (SELECT DISTINCT usaf, wban, radians(lat) AS a, radians(lon) AS b FROM stations WHERE lat IS NOT NULL AND lon IS NOT NULL) USING (usaf, wban))"""


_GAP_SQL = "pow(sin((y.a - x.a) / 2), 2) + cos(x.a) * cos(y.a) * pow(sin((y.b - x.b) / 2), 2)"

STATION_RECORD_BREAKS_SQL = _valid_sql("weather_lines", 8, "%Y%m%d", "line[16:19]") + f""",
n AS (SELECT x.usaf, x.wban, x.p, x.c, y.c AS other FROM s x JOIN s y ON x.p = y.p AND (x.usaf, x.wban) <> (y.usaf, y.wban)
      QUALIFY row_number() OVER (PARTITION BY x.usaf, x.wban, x.p ORDER BY {_GAP_SQL}, y.usaf, y.wban) <= 5),
d AS (SELECT usaf, wban, p, any_value(c) - avg(other) AS d FROM n GROUP BY ALL),
k AS (SELECT *, count(*) OVER f AS k, avg(d) OVER f AS a, count(*) OVER l AS l, avg(d) OVER l AS b, avg(d) OVER w AS m, var_pop(d) OVER w AS v FROM d
      WINDOW f AS (PARTITION BY usaf, wban ORDER BY p ROWS UNBOUNDED PRECEDING), w AS (PARTITION BY usaf, wban),
             l AS (PARTITION BY usaf, wban ORDER BY p ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))
SELECT usaf, wban, p AS last_year, (k * pow(a - m, 2) + l * pow(b - m, 2)) / v AS t_max, b - a AS shift_c FROM k WHERE l > 0 AND v > 1e-18
QUALIFY row_number() OVER (PARTITION BY usaf, wban ORDER BY round(t_max, 9) DESC, p) = 1
"""

NEIGHBOUR_STATION_FILL_SQL = _valid_sql("hourly_weather_lines", 12, "%Y%m%d%H%M", "date_trunc('hour', try_strptime(line[16:27], '%Y%m%d%H%M'))") + f""",
e AS (SELECT usaf, wban, a, b, unnest(generate_series(min(p), max(p), INTERVAL 1 HOUR)) AS p FROM s GROUP BY usaf, wban, a, b),
g AS (SELECT * FROM e ANTI JOIN s USING (usaf, wban, p)),
n AS (SELECT x.usaf, x.wban, x.p, y.c, 2 * asin(sqrt({_GAP_SQL})) AS d FROM g x JOIN s y ON x.p = y.p
      QUALIFY row_number() OVER (PARTITION BY x.usaf, x.wban, x.p ORDER BY d, y.usaf, y.wban) <= 3),
z AS (SELECT *, min(d) OVER (PARTITION BY usaf, wban, p) AS least FROM n)
SELECT usaf, wban, p AS hour, sum(c / CASE least WHEN 0 THEN 1 ELSE d * d END) / sum(1 / CASE least WHEN 0 THEN 1 ELSE d * d END) AS temperature_c,
       CAST(count(*) AS INT) AS n_stations FROM z WHERE least > 0 OR d = 0 GROUP BY ALL
"""


def station_record_breaks_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_record_breaks(read_table(spark, tables_dir, "weather_lines"), read_table(spark, tables_dir, "stations"))


def neighbour_station_fill_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return neighbour_station_fill(read_table(spark, tables_dir, "hourly_weather_lines"), read_table(spark, tables_dir, "stations"))

"""The air temperature at the time and place of each incident.

Input: ``incident_lines`` (file, line, received_at), ``weather_lines`` (file, line,
ingested_at) and ``stations``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.functions import incidents as I
from tallyho.functions import weather as W
from tallyho.operators.asof import latest_reading
from tallyho.operators.sphere import nearest_on_sphere
from tallyho.session import stage
from tallyho.sources.tables import read_table


def station_temperatures(lines: DataFrame) -> DataFrame:
    """The mean of the distinct valid records of a station at one time, in °C (usaf, wban, time, temperature_c)."""
    temperature = F.when(W.is_valid(W.temperature(), W.quality()), W.temperature())
    # A hash stands for the line, so that its hundreds of characters need not be moved to tell copies apart.
    read = lines.select(
        W.usaf().alias("usaf"), W.wban().alias("wban"), W.observation_time().alias("time"), temperature.alias("temperature"), F.xxhash64("line").alias("copy")
    )
    distinct = read.where("temperature is not null and time is not null").distinct()
    return distinct.groupBy("usaf", "wban", "time").agg((F.avg("temperature") / 10).alias("temperature_c"))


def incident_weather(incidents: DataFrame, weather: DataFrame, stations: DataFrame) -> DataFrame:
    """Each located incident with a report time, its nearest station and the last temperature measured there until
    then (line, usaf, wban, obs_time, temperature_c).

    Equal lines are one incident. The station is the nearest of those with a
    position and a valid record, ties by usaf and wban. Without an earlier record
    obs_time and temperature_c are null; without any such station there are no rows.
    """
    f = F.split("line", "\t", -1)
    found = incidents.select("line").distinct().select(
        "line", I.report_time(F.get(f, 2)).alias("time"), I.to_double(F.get(f, 7)).alias("lat"), I.to_double(F.get(f, 8)).alias("lon")
    ).where("time is not null and lat between -90 and 90 and lon between -180 and 180")
    found = stage(found, "located-incidents")
    readings = stage(station_temperatures(weather), "station-temperatures")
    active = stations.select("usaf", "wban", "lat", "lon").distinct().join(readings.select("usaf", "wban").distinct(), ["usaf", "wban"])
    nearest = nearest_on_sphere(found.select("lat", "lon").distinct(), active, ["usaf", "wban"])
    placed = found.join(nearest.select("lat", "lon", "place.usaf", "place.wban"), ["lat", "lon"])
    return latest_reading(placed.select("line", "usaf", "wban", "time"), readings, ["usaf", "wban"]).select(
        "line", "usaf", "wban", F.col("reading.time").alias("obs_time"), "reading.temperature_c"
    )


# The distance is measured along the great circle, as the angle between two positions.
INCIDENT_WEATHER_SQL = r"""
WITH i AS (SELECT line, string_split(line, chr(9)) AS f FROM (SELECT DISTINCT line FROM incident_lines)),
p AS (SELECT line, coalesce(CASE WHEN regexp_full_match(f[3], '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d') THEN try_strptime(f[3], '%Y-%m-%dT%H:%M:%S') END,
                            CASE WHEN regexp_full_match(f[3], '\d\d/\d\d/\d{4} \d\d:\d\d') THEN try_strptime(f[3], '%m/%d/%Y %H:%M') END) AS t,
             try_cast(trim(f[8]) AS DOUBLE) AS lat, try_cast(trim(f[9]) AS DOUBLE) AS lon FROM i),
q AS (SELECT * FROM p WHERE t IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
w AS (SELECT line[5:10] AS usaf, line[11:15] AS wban, try_strptime(line[16:27], '%Y%m%d%H%M') AS t, avg(CAST(line[88:92] AS INT)) / 10 AS c
      FROM (SELECT DISTINCT line FROM weather_lines)
      WHERE regexp_full_match(line[88:92], '[+-]\d{4}|\d{5}') AND CAST(line[88:92] AS INT) <> 9999 AND line[93:93] IN ('0', '1', '4', '5', '9')
        AND regexp_full_match(line[16:27], '\d{12}') AND try_strptime(line[16:27], '%Y%m%d%H%M') IS NOT NULL GROUP BY ALL),
s AS (SELECT DISTINCT usaf, wban, lat AS a, lon AS b FROM stations SEMI JOIN w USING (usaf, wban) WHERE lat IS NOT NULL AND lon IS NOT NULL),
n AS (SELECT q.*, usaf, wban FROM q, s QUALIFY row_number() OVER (PARTITION BY line ORDER BY
      pow(sin(radians(a - lat) / 2), 2) + cos(radians(a)) * cos(radians(lat)) * pow(sin(radians(b - lon) / 2), 2), usaf, wban) = 1)
SELECT n.line, n.usaf, n.wban, w.t AS obs_time, w.c AS temperature_c
FROM n ASOF LEFT JOIN w ON n.usaf = w.usaf AND n.wban = w.wban AND n.t >= w.t
"""


def incident_weather_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incident_weather(*(read_table(spark, tables_dir, t) for t in ("incident_lines", "weather_lines", "stations")))

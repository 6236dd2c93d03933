"""Gap-filled hourly temperature series per station.

Every distinct well-formed weather record with a real observation time keeps
its temperature when it is valid. A record whose temperature is missing or
of a rejected quality gets a value predicted from the same station's other
readings, by the first rule that applies:

1. ``interpolated``: linear in time between the station's nearest valid
   readings at or before and at or after the record, both at most
   ``span_hours`` away (valid readings at one instant are averaged first);
2. ``station_month_hour_mean``: the station's mean valid temperature for that
   calendar month and hour of day, over all years;
3. ``station_month_mean``: the station's mean for that calendar month;
4. otherwise no value (``none``).

Finding the neighbours is an equi-join, not a window over a station's whole
series: time is cut into buckets of ``span_hours``, and a record meets only
the valid readings of its station in its own bucket and the two beside it.
That is exact for the span, keeps each station's work spread over its
buckets (a station holding a third of all records is no hot key), and the
number of candidates per record is set by the station's reading rate within
three spans, not by the size of the data. The station catalogue adds the
station's name and country.

The raw lines are scanned and de-duplicated once: the parsed records, a few
narrow columns with a record id, are written as a table under the shared
checkpoint folder, and every branch of the plan reads that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.functions import weather as W
from tallyho.session import stage
from tallyho.sources.tables import read_table

DEFAULT_SPAN_HOURS = 6

STATION = ["usaf", "wban"]


def station_records(lines: DataFrame) -> DataFrame:
    """Distinct well-formed records with a real observation time: line, usaf,
    wban, obs_time, t (epoch seconds), month, hour, temperature, quality, valid."""
    records = W.readings(lines.select("line").distinct(), "line")
    return records.select(
        "line", "usaf", "wban", W.observation_time("line").alias("obs_time"), "month",
        "temperature", "quality", "valid",
    ).where(F.col("obs_time").isNotNull()).select(
        "*", F.unix_seconds("obs_time").alias("t"), F.pmod(F.floor(F.unix_seconds("obs_time") / 3600), F.lit(24)).cast("int").alias("hour")
    )


def saved_records(lines: DataFrame) -> DataFrame:
    """:func:`station_records` without the line, with a record id ``rid``,
    written once under the checkpoint folder and read back."""
    records = station_records(lines).drop("line").withColumn("rid", F.monotonically_increasing_id())
    return stage(records, "temperature_gap_fill")


def fill_gaps(lines: DataFrame, stations: DataFrame, span_hours: float = DEFAULT_SPAN_HOURS) -> DataFrame:
    """The filled series: usaf, wban, station_name, ctry, obs_time, quality,
    observed_c (valid temperature in °C, else null), filled_c and method."""
    span = int(span_hours * 3600)
    recs = saved_records(lines)
    valid = recs.where("valid")
    instants = valid.groupBy(*STATION, "t").agg(F.avg("temperature").alias("temp_v")).select(
        *STATION, F.col("t").alias("t_v"), "temp_v", F.floor(F.col("t") / span).alias("b")
    )
    gaps = recs.where(~F.col("valid"))
    probes = gaps.select(
        "rid", *STATION, "t", F.explode(F.sequence(F.floor(F.col("t") / span) - 1,
                                                      F.floor(F.col("t") / span) + 1)).alias("b")
    )
    near = probes.join(instants, [*STATION, "b"]).where(F.abs(F.col("t_v") - F.col("t")) <= span)
    sides = near.groupBy("rid").agg(
        F.max(F.when(F.col("t_v") <= F.col("t"), F.struct("t_v", "temp_v"))).alias("before"),
        F.min(F.when(F.col("t_v") >= F.col("t"), F.struct("t_v", "temp_v"))).alias("after"),
    )
    b, a = F.col("before"), F.col("after")
    interpolated = F.when(
        b.isNotNull() & a.isNotNull(),
        F.when(a["t_v"] == b["t_v"], b["temp_v"]).otherwise(
            b["temp_v"] + (a["temp_v"] - b["temp_v"]) * (F.col("t") - b["t_v"]) / (a["t_v"] - b["t_v"])
        ),
    )
    month_hour = valid.groupBy(*STATION, "month", "hour").agg(F.avg("temperature").alias("mh_mean"))
    month = valid.groupBy(*STATION, "month").agg(F.avg("temperature").alias("m_mean"))
    filled_gaps = (
        gaps.join(sides, "rid", "left")
        .join(month_hour, [*STATION, "month", "hour"], "left")
        .join(month, [*STATION, "month"], "left")
        .select(
            *STATION, "obs_time", "quality", F.lit(None).cast("double").alias("observed_c"),
            (F.coalesce(interpolated, "mh_mean", "m_mean") / 10.0).alias("filled_c"),
            F.when(interpolated.isNotNull(), F.lit("interpolated"))
            .when(F.col("mh_mean").isNotNull(), F.lit("station_month_hour_mean"))
            .when(F.col("m_mean").isNotNull(), F.lit("station_month_mean"))
            .otherwise(F.lit("none")).alias("method"),
        )
    )
    observed = valid.select(
        *STATION, "obs_time", "quality", (F.col("temperature") / 10.0).alias("observed_c"),
        (F.col("temperature") / 10.0).alias("filled_c"), F.lit("observed").alias("method"),
    )
    names = stations.select(*STATION, "station_name", "ctry").dropDuplicates(STATION)
    return observed.unionByName(filled_gaps).join(names, STATION, "left").select(
        *STATION, "station_name", "ctry", "obs_time", "quality", "observed_c", "filled_c", "method"
    )


TEMPERATURE_GAP_FILL_SQL = """
WITH recs AS (SELECT DISTINCT line FROM weather_lines),
r AS (
  SELECT substr(line, 5, 6) AS usaf, substr(line, 11, 5) AS wban, substr(line, 20, 2) AS month,
         try_strptime(substr(line, 16, 12), '%Y%m%d%H%M') AS obs_time,
         TRY_CAST(substr(line, 88, 5) AS INTEGER) AS temperature, substr(line, 93, 1) AS quality
  FROM recs
  WHERE length(line) >= 93 AND regexp_full_match(substr(line, 88, 5), '\\+[0-9]{4}|-[0-9]{4}|[0-9]{5}')
    AND regexp_full_match(substr(line, 16, 12), '[0-9]{12}')),
rr AS (SELECT *, CAST(epoch(obs_time) AS BIGINT) AS t, hour(obs_time) AS hour,
              temperature <> 9999 AND quality IN ('0', '1', '4', '5', '9') AS valid
       FROM r WHERE obs_time IS NOT NULL),
inst AS (SELECT usaf, wban, t, avg(temperature) AS temp FROM rr WHERE valid GROUP BY usaf, wban, t),
gaps AS (SELECT row_number() OVER () AS gid, * FROM rr WHERE NOT valid),
bef AS (SELECT g.gid, arg_max(i.temp, i.t) AS temp, max(i.t) AS t FROM gaps g JOIN inst i
        ON i.usaf = g.usaf AND i.wban = g.wban AND i.t <= g.t AND i.t >= g.t - 21600 GROUP BY g.gid),
aft AS (SELECT g.gid, arg_min(i.temp, i.t) AS temp, min(i.t) AS t FROM gaps g JOIN inst i
        ON i.usaf = g.usaf AND i.wban = g.wban AND i.t >= g.t AND i.t <= g.t + 21600 GROUP BY g.gid),
mh AS (SELECT usaf, wban, month, hour, avg(temperature) AS m FROM rr WHERE valid GROUP BY ALL),
mo AS (SELECT usaf, wban, month, avg(temperature) AS m FROM rr WHERE valid GROUP BY ALL),
filled AS (
  SELECT g.usaf, g.wban, g.obs_time, g.quality, CAST(NULL AS DOUBLE) AS observed_c,
         CASE WHEN b.t IS NOT NULL AND a.t IS NOT NULL THEN
              CASE WHEN a.t = b.t THEN b.temp ELSE b.temp + (a.temp - b.temp) * (g.t - b.t) / (a.t - b.t) END
         END AS interp, mh.m AS mh, mo.m AS mo
  FROM gaps g LEFT JOIN bef b ON b.gid = g.gid LEFT JOIN aft a ON a.gid = g.gid
  LEFT JOIN mh ON mh.usaf = g.usaf AND mh.wban = g.wban AND mh.month = g.month AND mh.hour = g.hour
  LEFT JOIN mo ON mo.usaf = g.usaf AND mo.wban = g.wban AND mo.month = g.month),
series AS (
  SELECT usaf, wban, obs_time, quality, temperature / 10.0 AS observed_c, temperature / 10.0 AS filled_c,
         'observed' AS method FROM rr WHERE valid
  UNION ALL
  SELECT usaf, wban, obs_time, quality, observed_c, coalesce(interp, mh, mo) / 10.0,
         CASE WHEN interp IS NOT NULL THEN 'interpolated' WHEN mh IS NOT NULL THEN 'station_month_hour_mean'
              WHEN mo IS NOT NULL THEN 'station_month_mean' ELSE 'none' END FROM filled),
names AS (SELECT usaf, wban, any_value(station_name) AS station_name, any_value(ctry) AS ctry
          FROM stations GROUP BY usaf, wban)
SELECT s.usaf, s.wban, n.station_name, n.ctry, s.obs_time, s.quality, s.observed_c, s.filled_c, s.method
FROM series s LEFT JOIN names n ON n.usaf = s.usaf AND n.wban = s.wban
"""


def temperature_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fill_gaps(read_table(spark, tables_dir, "weather_lines"),
                     read_table(spark, tables_dir, "stations"))

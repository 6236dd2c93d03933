"""Long-term temperature trends of weather stations.

Input: ``weather_lines`` (file, line, ingested_at).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.functions import weather as W
from tallyho.plans.weather import READINGS_SQL
from tallyho.sources.tables import read_table


def station_temperature_trend(lines: DataFrame) -> DataFrame:
    """Warming or cooling of each station in °C per decade, without the seasons
    (usaf, wban, n_means, c_per_decade).

    The means of a station's months are fitted by least squares with one level
    for each calendar month and one common slope over the years. That slope is
    the sum over the calendar months of the covariation of year and
    temperature, divided by the sum of the variation of the year, so two small
    aggregations follow the one over all readings. Stations without a calendar
    month seen in two years have no slope and no row.
    """
    real_day = F.try_to_timestamp(F.concat("date", F.lit("Z")), F.lit("yyyyMMddX")).isNotNull()
    means = (
        W.valid_readings(lines.select("line").distinct())
        .where(F.col("date").rlike(r"\A[0-9]{8}\z") & real_day)
        .groupBy("usaf", "wban", F.col("year").cast("int").alias("year"), "month")
        .agg((F.avg("temperature") / 10).alias("c"))
    )
    months = means.groupBy("usaf", "wban", "month").agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop("year", "c").alias("covariance"), F.var_pop("year").alias("variance")
    )
    return months.groupBy("usaf", "wban").agg(
        F.sum("n").alias("n_means"),
        F.sum(F.col("n") * F.col("covariance")).alias("_xy"), F.sum(F.col("n") * F.col("variance")).alias("_xx"),
    ).where("_xx > 0").select("usaf", "wban", "n_means", (10 * F.col("_xy") / F.col("_xx")).alias("c_per_decade"))


STATION_TEMPERATURE_TREND_SQL = f"""WITH {READINGS_SQL.replace("FROM weather_lines", "FROM (SELECT DISTINCT NULL AS file, line, NULL AS ingested_at FROM weather_lines)")},
m AS (SELECT usaf, wban, month, CAST(year AS INT) AS x, avg(temperature) / 10 AS y FROM valid
      WHERE try_strptime(date, '%Y%m%d') IS NOT NULL GROUP BY ALL),
d AS (SELECT usaf, wban, x - avg(x) OVER w AS dx, y - avg(y) OVER w AS dy FROM m WINDOW w AS (PARTITION BY usaf, wban, month))
SELECT usaf, wban, count(*) AS n_means, 10 * sum(dx * dy) / sum(dx * dx) AS c_per_decade
FROM d GROUP BY usaf, wban HAVING sum(dx * dx) > 0"""


def station_temperature_trend_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_temperature_trend(read_table(spark, tables_dir, "weather_lines"))

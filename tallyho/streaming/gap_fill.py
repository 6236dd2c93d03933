"""Each station's gap-filled hourly temperature series, kept current as records arrive.

A clock hour with valid readings is measured; its temperature is their mean.
Hours between measured ones at most ``span_hours`` apart are interpolated.
A micro-batch changes some measured hours. Those are stored, set beside the
measured hours around them, and only the gaps they border are filled again.
No reading is ever too late.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyho.functions import weather as W
from tallyho.plans.weather import READINGS_SQL
from tallyho.session import new_state_dir
from tallyho.sources.tables import table_path
from tallyho.streaming.core import StreamPaths, read_changelog, read_stream, run, start

DEFAULT_SPAN_HOURS = 6
# A station's hours are dealt out in stretches of this length.
STRETCH_HOURS = 30 * 24
_NO_HOURS = "array<struct<h:bigint,c:double,filled:boolean>>"


def _between(left: Column, right: Column) -> Column:
    """The interpolated hours between two measured ones, none if either is missing."""
    hours = F.filter(F.sequence(left["h"], right["h"]), lambda h: (h > left["h"]) & (h < right["h"]))
    slope = (right["c"] - left["c"]) / (right["h"] - left["h"])
    filled = F.transform(hours, lambda h: F.struct(h.alias("h"), (left["c"] + slope * (h - left["h"])).alias("c"), F.lit(True).alias("filled")))
    return F.coalesce(filled, F.array().cast(_NO_HOURS))


def refill(measured: DataFrame, epoch_id: int, span_hours: int) -> DataFrame:
    """The hours that an epoch measured and the filled ones next to them (usaf, wban, h, c, filled), each once.

    ``measured`` has usaf, wban, h (hours since 1970), c and epoch, with all
    hours within ``span_hours`` of a changed one. The latest epoch of an hour counts.
    """
    station, h = ["usaf", "wban"], F.col("h")
    # An hour also goes to the stretch before if it can end a gap that begins there.
    stretches = F.sequence(F.floor((h - span_hours) / STRETCH_HOURS), F.floor(h / STRETCH_HOURS))
    # Dealt out once, for both the grouping by hour and the window.
    dealt = measured.withColumn("stretch", F.explode(stretches)).repartition(*station, "stretch")
    hours = dealt.groupBy(*station, "stretch", "h").agg(F.max_by("c", "epoch").alias("c"), (F.max("epoch") == epoch_id).alias("changed"))
    following = F.lead(F.struct("h", "c", "changed")).over(Window.partitionBy(*station, "stretch").orderBy("h"))
    sides = hours.withColumn("next", following).where(F.floor(h / STRETCH_HOURS) == F.col("stretch"))
    to_fill = (F.col("changed") | F.col("next.changed")) & (F.col("next.h") - h <= span_hours)
    own = F.when(F.col("changed"), F.array(F.struct("h", "c", F.lit(False).alias("filled")))).otherwise(F.array().cast(_NO_HOURS))
    return sides.select(*station, F.inline(F.concat(own, _between(F.struct("h", "c"), F.when(to_fill, F.col("next"))))))


def _series_writer(paths: StreamPaths, span_hours: int) -> Callable[[DataFrame, int], None]:
    """Stores each batch's measured hours, then the part of the series they change.

    Both go to a folder of the epoch, which a repeated epoch overwrites.
    """
    log = paths.output("measured")

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark, epoch = batch.sparkSession, f"epoch={epoch_id:012d}"
        batch.write.mode("overwrite").parquet(f"{log}/{epoch}")
        changed = spark.read.schema("usaf string, wban string, h long, c double").parquet(f"{log}/{epoch}")
        first, last = changed.agg(F.min("h"), F.max("h")).first()
        if first is None:
            return
        measured = spark.read.parquet(log).where(F.col("h").between(first - span_hours, last + span_hours))
        refill(measured, epoch_id, span_hours).write.mode("overwrite").parquet(f"{paths.output()}/{epoch}")

    return write


def start_gap_fill(spark: SparkSession, source: str, root: str, once: bool = True,
                   span_hours: int = DEFAULT_SPAN_HOURS) -> list[StreamingQuery]:
    """Equal lines are one reading; the state remembers their digests."""
    paths = StreamPaths(root)
    readings = W.valid_readings(read_stream(spark, source), "line").select(
        "usaf", "wban", "temperature", F.floor(F.unix_seconds(W.observation_time("line")) / 3600).alias("h"),
        F.unhex(F.sha2("line", 256)).alias("digest"),
    )
    hours = (
        readings.where(F.col("h").isNotNull()).dropDuplicates(["digest"])
        .groupBy("usaf", "wban", "h").agg((F.avg("temperature") / 10).alias("c"))
    )
    return [start(hours, paths.checkpoint(), once=once, output_mode="update", for_each_batch=_series_writer(paths, span_hours))]


def gap_fill_result(spark: SparkSession, root: str) -> DataFrame:
    """The current series (usaf, wban, hour, temperature_c, filled)."""
    series = read_changelog(spark, StreamPaths(root).output(), ["usaf", "wban", "h"], ["c", "filled"],
                            "usaf string, wban string, h long, c double, filled boolean")
    return series.select("usaf", "wban", F.timestamp_seconds(F.col("h") * 3600).alias("hour"), F.col("c").alias("temperature_c"), "filled")


GAP_FILL_SQL = f"""WITH {READINGS_SQL.replace("FROM weather_lines", "FROM (SELECT DISTINCT NULL AS file, line, NULL AS ingested_at FROM hourly_weather_lines)")},
h AS (SELECT usaf, wban, date_trunc('hour', try_strptime(date || time, '%Y%m%d%H%M')) AS hour, avg(temperature) / 10 AS c
      FROM valid WHERE try_strptime(date || time, '%Y%m%d%H%M') IS NOT NULL GROUP BY ALL),
n AS (SELECT *, lead(hour) OVER w AS next, lead(c) OVER w AS next_c FROM h WINDOW w AS (PARTITION BY usaf, wban ORDER BY hour)),
g AS (SELECT *, CASE WHEN next <= hour + INTERVAL 6 HOUR THEN date_diff('hour', hour, next) ELSE 1 END AS gap FROM n)
SELECT usaf, wban, hour + to_hours(i) AS hour, CASE WHEN i = 0 THEN c ELSE c + (next_c - c) * i / gap END AS temperature_c, i > 0 AS filled
FROM (SELECT *, CAST(unnest(range(gap)) AS INT) AS i FROM g)"""


def streaming_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The series of all records present."""
    root = new_state_dir(spark, "streaming_gap_fill")
    for query in start_gap_fill(spark, table_path(tables_dir, "hourly_weather_lines"), root):
        run(query)
    return gap_fill_result(spark, root)

"""As-of join: each event with the latest reading not after it.

Events and readings meet within stretches of time, so a busy key is spread over
many tasks. Where a stretch has no reading before an event, the last reading of
an earlier stretch is taken, of which there is one for each stretch.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STRETCH_SECONDS = 30 * 86400


def latest_reading(events: DataFrame, readings: DataFrame, keys: list[str], stretch_seconds: int = STRETCH_SECONDS) -> DataFrame:
    """``events`` with ``reading``, a struct of ``time`` and the other columns of the latest reading.

    Both sides have ``keys`` and ``time``. ``reading`` is null if there is none.
    Readings at one time are decided by their other columns, the greatest
    first. Every event is kept, also repeated ones and those without a time.
    """
    value = F.struct("time", *(c for c in readings.columns if c not in (*keys, "time")))
    both = readings.select(*keys, "time", value.alias("_reading")).unionByName(
        events.select(*keys, "time", F.struct(*events.columns).alias("_event")), allowMissingColumns=True
    ).withColumn("_stretch", F.floor(F.unix_seconds("time") / stretch_seconds))
    so_far = Window.partitionBy(*keys, "_stretch").orderBy("time", F.col("_event").isNotNull(), "_reading").rowsBetween(-sys.maxsize, 0)
    earlier = Window.partitionBy(*keys).orderBy("_stretch").rowsBetween(-sys.maxsize, -1)
    before = both.where("time is not null").groupBy(*keys, "_stretch").agg(F.max("_reading").alias("_last")).select(
        *keys, "_stretch", F.last("_last", ignorenulls=True).over(earlier).alias("_before")
    )
    within = both.withColumn("_within", F.last("_reading", ignorenulls=True).over(so_far)).where("_event is not null")
    found = within.join(before, [*keys, "_stretch"], "left")
    reading = F.when(F.col("time").isNotNull(), F.coalesce("_within", "_before"))
    return found.select("_event.*", reading.alias("reading"))

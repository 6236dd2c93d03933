"""A stored table kept current by merging runs, safe to re-run.

Layout under ``root``:

* ``v=<n>/``: the whole table as of version ``n`` (Parquet)
* ``_log/``: one row per committed version: version, window_start, window_end

A run that merges a window writes version ``n + 1`` in full and then appends its
log row; the log append is the commit. Only what lies after the last merged
window is merged, so windows may be cut anew for every run: one that was merged
before does nothing, and one that reaches back is clipped. A run that stopped before its log row was written is redone
from version ``n``, overwriting its partial output. Only Spark reads and writes
the folder, so it can live on any storage Spark can reach.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

LOG_SCHEMA = "version long, window_start timestamp, window_end timestamp"


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/_log")
        except AnalysisException:
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def _state(self) -> tuple[int, dt.datetime | None]:
        """The last version and the end of what it has merged."""
        last = self.log().agg(F.max("version"), F.max("window_end")).first()
        return last[0] or 0, last[1]

    def current(self) -> DataFrame:
        version, _ = self._state()
        if version == 0:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/v={version}")

    def merge_window(self, start: dt.datetime, end: dt.datetime,
                     merge: Callable[[DataFrame, dt.datetime], DataFrame]) -> bool:
        """Write ``merge(current, start)`` as the next version for window [start, end).

        ``start`` is moved to the end of what is merged already. Returns False,
        changing nothing, when that leaves nothing of the window.
        """
        version, merged = self._state()
        if merged is not None:
            start = max(start, merged)
        if start >= end:
            return False
        current = (
            self.spark.createDataFrame([], self.schema)
            if version == 0
            else self.spark.read.schema(self.schema).parquet(f"{self.root}/v={version}")
        )
        merge(current, start).write.mode("overwrite").parquet(f"{self.root}/v={version + 1}")
        entry = self.spark.createDataFrame([(version + 1, start, end)], LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/_log")
        return True


def time_windows(df: DataFrame, column: str, n: int) -> list[tuple[dt.datetime, dt.datetime]]:
    """``n`` consecutive half-open windows covering every value of ``column``."""
    lo, hi = df.agg(F.min(column), F.max(column)).first()
    if lo is None:
        return []
    hi = hi + dt.timedelta(microseconds=1)
    step = (hi - lo) / n
    edges = [lo + step * i for i in range(n)] + [hi]
    return [(edges[i], edges[i + 1]) for i in range(n) if edges[i] < edges[i + 1]]

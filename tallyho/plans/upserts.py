"""Stored tables kept current by merging newly arrived data in windows.

* word counts: files are taken by their catalogue ``loaded_at``; their lines'
  whitespace token counts are added to the stored counts.
* yearly extremes: weather records are taken by ``ingested_at``; their valid
  readings widen the stored extremes of their own (record) year, so late
  records update old years.

Windows are half-open [start, end) and merged in order of time. The end of the
last one is logged, so a repeated run, a restart after a stop or a run with other
windows adds nothing twice (see
:mod:`tallyho.sinks.versioned`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.functions import weather as W
from tallyho.plans.text import word_count
from tallyho.session import new_state_dir
from tallyho.sinks.versioned import VersionedTable, time_windows
from tallyho.sources.tables import read_table

WORD_COUNTS_SCHEMA = "word string, n long"
EXTREMES_SCHEMA = "year string, max_temperature int, min_temperature int"
DEFAULT_WINDOWS = 4


def in_window(col: str, start: dt.datetime, end: dt.datetime):
    return (F.col(col) >= F.lit(start)) & (F.col(col) < F.lit(end))


def lines_near(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines whose file id lies in the range of the given files' ids, so that the
    scan skips row groups that hold only older files."""
    low, high = files.agg(F.min("doc_id"), F.max("doc_id")).first()
    return lines.where(F.col("doc_id").between(low, high)) if low is not None else lines.limit(0)


def merge_word_counts(store: VersionedTable, lines: DataFrame, docs: DataFrame,
                      start: dt.datetime, end: dt.datetime) -> bool:
    """Add the token counts of files loaded in [start, end) to the stored counts."""
    def merge(current: DataFrame, start: dt.datetime) -> DataFrame:
        loaded = docs.where(in_window("loaded_at", start, end)).select("doc_id")
        delta = word_count(lines_near(lines, loaded).join(loaded, "doc_id", "left_semi"))
        both = current.withColumnRenamed("n", "old").join(delta, "word", "full_outer")
        return both.select("word", (F.coalesce("old", F.lit(0)) + F.coalesce("n", F.lit(0))).alias("n"))

    return store.merge_window(start, end, merge)


def merge_yearly_extremes(store: VersionedTable, lines: DataFrame,
                          start: dt.datetime, end: dt.datetime) -> bool:
    """Widen the stored yearly extremes with the valid readings ingested in [start, end)."""
    def merge(current: DataFrame, start: dt.datetime) -> DataFrame:
        delta = (
            W.valid_readings(lines.where(in_window("ingested_at", start, end)))
            .groupBy("year")
            .agg(F.max("temperature").alias("hi"), F.min("temperature").alias("lo"))
        )
        both = current.join(delta, "year", "full_outer")
        return both.select(
            "year",
            F.greatest("max_temperature", "hi").alias("max_temperature"),
            F.least("min_temperature", "lo").alias("min_temperature"),
        )

    return store.merge_window(start, end, merge)


def incremental_word_count_upsert(spark: SparkSession, tables_dir: str,
                                  windows: int = DEFAULT_WINDOWS, store_root: str | None = None) -> DataFrame:
    """Merge the catalogue's loads window by window and return the stored counts."""
    lines = read_table(spark, tables_dir, "text_lines")
    docs = read_table(spark, tables_dir, "text_docs")
    store = VersionedTable(spark, store_root or new_state_dir(spark, "word_counts"), WORD_COUNTS_SCHEMA)
    for start, end in time_windows(docs, "loaded_at", windows):
        merge_word_counts(store, lines, docs, start, end)
    return store.current()


def yearly_extremes_upsert(spark: SparkSession, tables_dir: str,
                           windows: int = DEFAULT_WINDOWS, store_root: str | None = None) -> DataFrame:
    """Merge weather records window by window of arrival and return the stored extremes."""
    lines = read_table(spark, tables_dir, "weather_lines")
    store = VersionedTable(spark, store_root or new_state_dir(spark, "yearly_extremes"), EXTREMES_SCHEMA)
    for start, end in time_windows(lines, "ingested_at", windows):
        merge_yearly_extremes(store, lines, start, end)
    return store.current()


INCREMENTAL_WORD_COUNT_UPSERT_SQL = r"""
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
      FROM text_lines WHERE line IS NOT NULL AND doc_id IN (SELECT doc_id FROM text_docs))
GROUP BY word
"""

"""Distinct words and temperature percentiles of any period, from daily summaries.

A summary is one row per day with a sketch of a few kilobytes, however much text
or how many records the day had. Sketches of days merge into the sketch of any
period, so a question reads summaries only. Newly loaded files and newly arrived
records are merged into their days window by window (see
:mod:`tallyho.sinks.versioned`); older input isn't read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.functions import weather as W
from tallyho.functions.text import whitespace_tokens
from tallyho.plans.upserts import DEFAULT_WINDOWS, in_window, lines_near
from tallyho.session import new_state_dir
from tallyho.sinks.versioned import VersionedTable, time_windows
from tallyho.sources.tables import read_table

SUMMARY_SCHEMA = "day date, sketch binary"
# 2^14 registers: a standard error of 0.8 % in the number of distinct words.
WORD_SKETCH_LG_K = 14
# Ranks are within 0.4 % of the number of readings with 99 % confidence.
TEMPERATURE_SKETCH_K = 800
PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def _utc_day(time: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def _merge_words(sketch: str) -> Column:
    return F.hll_union_agg(sketch)


def _merge_temperatures(sketch: str) -> Column:
    return F.kll_merge_agg_bigint(sketch, TEMPERATURE_SKETCH_K)


def add_word_summaries(store: VersionedTable, lines: DataFrame, docs: DataFrame,
                       start: dt.datetime, end: dt.datetime) -> bool:
    """Merge the whitespace tokens of files loaded in [start, end) into the summaries of their days.

    A day is a UTC date. Each day with a file gets a row, also if its files have no lines.
    """
    def merge(current: DataFrame, start: dt.datetime) -> DataFrame:
        loaded = docs.where(in_window("loaded_at", start, end)).select("doc_id", _utc_day(F.col("loaded_at")).alias("day"))
        words = lines_near(lines, loaded).join(loaded, "doc_id").select("day", F.explode(whitespace_tokens("line")).alias("word"))
        rows = loaded.select("day", F.lit(None).cast("string").alias("word")).unionByName(words)
        new = rows.groupBy("day").agg(F.hll_sketch_agg("word", WORD_SKETCH_LG_K).alias("sketch"))
        return current.unionByName(new).groupBy("day").agg(_merge_words("sketch").alias("sketch"))

    return store.merge_window(start, end, merge)


def add_temperature_summaries(store: VersionedTable, lines: DataFrame, start: dt.datetime, end: dt.datetime) -> bool:
    """Merge the valid temperatures that arrived in [start, end) into the summaries of the days they were read."""
    def merge(current: DataFrame, start: dt.datetime) -> DataFrame:
        day = _utc_day(F.try_to_timestamp(F.concat("date", F.lit("Z")), F.lit("yyyyMMddX")))
        new = (
            W.valid_readings(lines.where(in_window("ingested_at", start, end)))
            .select(day.alias("day"), F.col("temperature").cast("long").alias("temperature"))
            .where(F.col("day").isNotNull())
            .groupBy("day").agg(F.kll_sketch_agg_bigint("temperature", TEMPERATURE_SKETCH_K).alias("sketch"))
        )
        return current.unionByName(new).groupBy("day").agg(_merge_temperatures("sketch").alias("sketch"))

    return store.merge_window(start, end, merge)


def yearly_periods(summaries: DataFrame) -> DataFrame:
    """Every period from the start of a year to the end of the same or a later one,
    where both years have a summary (from_day, to_day)."""
    years = F.array_sort(F.collect_set(F.year("day")))
    first = summaries.agg(years.alias("years")).select("years", F.explode("years").alias("a"))
    pairs = first.select("a", F.explode(F.filter("years", lambda y: y >= F.col("a"))).alias("b"))
    return pairs.select(F.make_date("a", F.lit(1), F.lit(1)).alias("from_day"), F.make_date("b", F.lit(12), F.lit(31)).alias("to_day"))


def _merged(summaries: DataFrame, periods: DataFrame, merge) -> DataFrame:
    """The merged sketch of each period of whole days (from_day, to_day, sketch), null without any summary.

    Days are merged into years once. A period then takes the years that lie
    wholly inside it and the single days at its ends, so a long one costs little more than a short one.
    """
    years = summaries.groupBy(F.trunc("day", "year").alias("day")).agg(merge("sketch").alias("sketch"))
    parts = summaries.select("day", "sketch", F.lit(False).alias("whole_year")).unionByName(
        years.select("day", "sketch", F.lit(True).alias("whole_year"))
    )

    def in_whole_year(day: Column) -> Column:
        new_year = F.trunc(day, "year")
        return (new_year >= F.col("from_day")) & (F.add_months(new_year, 12) <= F.date_add("to_day", 1))

    periods = periods.distinct()
    # Of a whole year, its first day stands for all.
    days = F.filter(F.sequence("from_day", "to_day"), lambda d: ~in_whole_year(d) | (d == F.trunc(d, "year")))
    wanted = periods.select("from_day", "to_day", F.explode(days).alias("day")).withColumn("whole_year", in_whole_year(F.col("day")))
    found = wanted.join(parts, ["day", "whole_year"]).groupBy("from_day", "to_day").agg(merge("sketch").alias("sketch"))
    return periods.join(found, ["from_day", "to_day"], "left")


def period_distinct_words(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Estimated distinct words of each period (from_day, to_day, n_distinct_est), 0 if it has none."""
    estimate = F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("double")
    return _merged(summaries, periods, _merge_words).select("from_day", "to_day", estimate.alias("n_distinct_est"))


def period_temperature_quantiles(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Number of valid readings and their approximate percentiles in each period, in tenths of °C
    (from_day, to_day, n, p10, p50, p90). Without readings, n is 0 and the percentiles are null."""
    return _merged(summaries, periods, _merge_temperatures).select(
        "from_day", "to_day", F.coalesce(F.kll_sketch_get_n_bigint("sketch"), F.lit(0)).alias("n"),
        *[F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).cast("int").alias(p) for p, q in PERCENTILES.items()],
    )


def _by_year(answers: DataFrame) -> DataFrame:
    values = [c for c in answers.columns if c not in ("from_day", "to_day")]
    return answers.select(F.year("from_day").alias("from_year"), F.year("to_day").alias("to_year"), *values)


def period_distinct_words_query(spark: SparkSession, tables_dir: str, windows: int = DEFAULT_WINDOWS) -> DataFrame:
    """Summarises all files load by load, then answers every period of whole years."""
    docs = read_table(spark, tables_dir, "text_docs")
    store = VersionedTable(spark, new_state_dir(spark, "word_summaries"), SUMMARY_SCHEMA)
    for start, end in time_windows(docs, "loaded_at", windows):
        add_word_summaries(store, read_table(spark, tables_dir, "text_lines"), docs, start, end)
    return _by_year(period_distinct_words(store.current(), yearly_periods(store.current())))


def period_temperature_quantiles_query(spark: SparkSession, tables_dir: str, windows: int = DEFAULT_WINDOWS) -> DataFrame:
    """Summarises all weather records arrival by arrival, then answers every period of whole years."""
    lines = read_table(spark, tables_dir, "weather_lines")
    store = VersionedTable(spark, new_state_dir(spark, "temperature_summaries"), SUMMARY_SCHEMA)
    for start, end in time_windows(lines, "ingested_at", windows):
        add_temperature_summaries(store, lines, start, end)
    return _by_year(period_temperature_quantiles(store.current(), yearly_periods(store.current())))

"""The streaming jobs.

Each job has a ``start_*`` function that starts the query(s) on a source table
path and a state folder, and a ``*_result`` function that reads the current
result from the state folder. The ``streaming_*`` functions run a job over a
folder of tables until everything present is processed and return the result.

Aggregating jobs keep their running aggregates in Spark's state store and
write, per micro-batch, only the keys that changed (output mode ``update``) to a
change log; the current table is the latest row per key. Jobs that emit rows
(search matches, alerts, quarantined lines) append to Parquet
folders through Spark's exactly-once file sink or epoch-keyed writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyho.functions import incidents as I
from tallyho.functions import weather as W
from tallyho.functions.text import bmp_letters, lower_letter, whitespace_tokens
from tallyho.operators.substring_index import match_needles
from tallyho.session import new_state_dir
from tallyho.sources.tables import table_path
from tallyho.streaming.core import (
    StreamPaths,
    changelog_writer,
    read_changelog,
    read_result,
    read_stream,
    run,
    start,
)

WORD_COUNT_SCHEMA = "word string, n long"
LETTER_SCHEMA = "letter string, n long"
MATCH_SCHEMA = "term_id long, doc_id long, line_no long"
EXTREMES_SCHEMA = "year string, max_temperature int, min_temperature int"
DAILY_SCHEMA = "usaf string, wban string, date string, max_temperature int, min_temperature int"
OFFENSE_SCHEMA = "offense string, n long"
ALERT_SCHEMA = "line string, received_at timestamp"
HOURLY_SCHEMA = (
    "hour_start timestamp, hour_end timestamp, n long, n_late long, last_received timestamp, closes_at timestamp"
)
DEDUP_SCHEMA = "line string, file string, received_at timestamp, n_copies long"
QUARANTINE_SCHEMA = "file string, line string, reason string"


def _aggregate(df: DataFrame, paths: StreamPaths, once: bool) -> StreamingQuery:
    return start(df, paths.checkpoint(), once=once, output_mode="update",
                 for_each_batch=changelog_writer(paths.output()))


def _finish(queries: list[StreamingQuery]) -> None:
    for q in queries:
        run(q)


# --- text ------------------------------------------------------------------------

def start_word_count(spark: SparkSession, source: str, root: str, once: bool = True) -> list[StreamingQuery]:
    lines = read_stream(spark, source)
    counts = (
        lines.where(F.col("line").isNotNull())
        .select(F.explode(whitespace_tokens("line")).alias("word"))
        .groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    )
    return [_aggregate(counts, StreamPaths(root), once)]


def word_count_result(spark: SparkSession, root: str) -> DataFrame:
    return read_changelog(spark, StreamPaths(root).output(), ["word"], ["n"], WORD_COUNT_SCHEMA)


def start_letter_frequency(spark: SparkSession, source: str, root: str, once: bool = True) -> list[StreamingQuery]:
    lines = read_stream(spark, source)
    counts = (
        lines.where(F.col("line").isNotNull())
        .select(F.explode(bmp_letters("line")).alias("raw"))
        .groupBy(lower_letter("raw").alias("letter")).agg(F.count(F.lit(1)).alias("n"))
    )
    return [_aggregate(counts, StreamPaths(root), once)]


def letter_frequency_result(spark: SparkSession, root: str) -> DataFrame:
    return read_changelog(spark, StreamPaths(root).output(), ["letter"], ["n"], LETTER_SCHEMA)


def start_line_search(spark: SparkSession, source: str, terms: DataFrame, root: str,
                      once: bool = True) -> list[StreamingQuery]:
    """Match each arriving line against the fixed search terms; matches are appended."""
    lines = read_stream(spark, source)
    matched = match_needles(lines, "line", terms.select("term_id", "needle"))
    out = matched.select("term_id", "doc_id", "line_no")
    paths = StreamPaths(root)
    return [start(out, paths.checkpoint(), once=once, path=paths.output())]


def line_search_result(spark: SparkSession, root: str) -> DataFrame:
    return read_result(spark, StreamPaths(root).output(), MATCH_SCHEMA)


# --- weather ---------------------------------------------------------------------

def _weather_quarantine(lines: DataFrame, paths: StreamPaths, once: bool) -> StreamingQuery:
    bad = lines.select("file", "line", W.malformed_reason("line").alias("reason")).where(F.col("reason").isNotNull())
    return start(bad, paths.checkpoint("quarantine"), once=once, path=paths.output("quarantine"))


def start_yearly_extremes(spark: SparkSession, source: str, root: str, once: bool = True) -> list[StreamingQuery]:
    """Yearly extremes over all records, late ones included (no watermark: a year
    stays open for as long as records for it may arrive)."""
    lines = read_stream(spark, source)
    paths = StreamPaths(root)
    extremes = W.valid_readings(lines).groupBy("year").agg(
        F.max("temperature").alias("max_temperature"), F.min("temperature").alias("min_temperature")
    )
    return [_aggregate(extremes, paths, once), _weather_quarantine(lines, paths, once)]


def yearly_extremes_result(spark: SparkSession, root: str) -> DataFrame:
    return read_changelog(spark, StreamPaths(root).output(), ["year"],
                          ["max_temperature", "min_temperature"], EXTREMES_SCHEMA)


def start_station_daily_extremes(spark: SparkSession, source: str, root: str,
                                 once: bool = True) -> list[StreamingQuery]:
    lines = read_stream(spark, source)
    extremes = W.valid_readings(lines).groupBy("usaf", "wban", "date").agg(
        F.max("temperature").alias("max_temperature"), F.min("temperature").alias("min_temperature")
    )
    return [_aggregate(extremes, StreamPaths(root), once)]


def station_daily_extremes_result(spark: SparkSession, root: str) -> DataFrame:
    return read_changelog(spark, StreamPaths(root).output(), ["usaf", "wban", "date"],
                          ["max_temperature", "min_temperature"], DAILY_SCHEMA)


# --- incidents -------------------------------------------------------------------

def start_offense_counts(spark: SparkSession, source: str, root: str, once: bool = True) -> list[StreamingQuery]:
    lines = read_stream(spark, source)
    counts = I.offense_lines(lines).groupBy(I.normalized_offense(F.col("offense")).alias("offense")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return [_aggregate(counts, StreamPaths(root), once)]


def offense_counts_result(spark: SparkSession, root: str) -> DataFrame:
    return read_changelog(spark, StreamPaths(root).output(), ["offense"], ["n"], OFFENSE_SCHEMA)


def _alert_writer(spark: SparkSession, path: str, offense: str, centre, radius_m: float):
    """Per micro-batch: alerting lines not alerted in an earlier epoch, earliest copy first.

    The batch's own epoch folder is overwritten on a retry and excluded from the
    look-up, so a retried epoch emits the same alerts again and no others.
    """
    cx, cy = centre

    def write(batch: DataFrame, epoch_id: int) -> None:
        recs = I.records(batch, "line", "received_at")
        d = I.distance_m(F.col("x"), F.col("y"), F.lit(cx), F.lit(cy))
        alerts = (
            recs.where((I.normalized_offense(F.col("offense")) == offense) & (d <= radius_m))
            .groupBy("line").agg(F.min("received_at").alias("received_at"))
        )
        earlier = read_result(spark, path, ALERT_SCHEMA + ", epoch long")
        earlier = earlier.where(F.col("epoch") < epoch_id).select("line")
        fresh = alerts.join(earlier, "line", "left_anti")
        fresh.write.mode("overwrite").parquet(f"{path}/epoch={epoch_id:012d}")

    return write


def start_nearby_assault_alerts(spark: SparkSession, source: str, root: str, once: bool = True,
                                offense: str = I.DEFAULT_OFFENSE, centre=I.DEFAULT_CENTRE,
                                radius_m: float = I.DEFAULT_RADIUS_M) -> list[StreamingQuery]:
    lines = read_stream(spark, source)
    paths = StreamPaths(root)
    writer = _alert_writer(spark, paths.output(), offense, centre, radius_m)
    return [start(lines, paths.checkpoint(), once=once, for_each_batch=writer)]


def nearby_assault_alerts_result(spark: SparkSession, root: str) -> DataFrame:
    return read_result(spark, StreamPaths(root).output(), ALERT_SCHEMA).select("line", "received_at")


def start_incident_hourly_counts(spark: SparkSession, source: str, root: str, once: bool = True,
                                 lateness: str = "30 days") -> list[StreamingQuery]:
    """Record counts per report hour, in UTC.

    ``n`` counts records received before the hour closed, which is ``lateness``
    after its end, and ``n_late`` those received later. Whether a record is late
    depends on its own times alone, so results don't depend on how files arrive,
    and no record is lost. The state has one row for each hour of the calendar."""
    recs = I.records(read_stream(spark, source), "received_at").where(F.col("reported_at").isNotNull())
    allowance = F.expr(f"interval {lateness}")
    hourly = (
        recs.select("received_at", F.window("reported_at", "1 hour").alias("hour"))
        .withColumn("late", F.col("received_at") >= F.col("hour.end") + allowance)
        .groupBy(F.col("hour.start").alias("hour_start"), F.col("hour.end").alias("hour_end"))
        .agg(F.count_if(~F.col("late")).alias("n"), F.count_if("late").alias("n_late"), F.max("received_at").alias("last_received"))
        .withColumn("closes_at", F.col("hour_end") + allowance)
    )
    return [_aggregate(hourly, StreamPaths(root), once)]


def incident_hourly_counts_result(spark: SparkSession, root: str) -> DataFrame:
    """Every hour with records so far; ``closed`` if a record received now would be late for it."""
    hours = read_changelog(spark, StreamPaths(root).output(), ["hour_start", "hour_end"],
                           ["n", "n_late", "last_received", "closes_at"], HOURLY_SCHEMA)
    latest = hours.agg(F.max("last_received").alias("latest"))
    return hours.join(latest).select("hour_start", "hour_end", "n", "n_late", (F.col("closes_at") <= F.col("latest")).alias("closed"))


def start_incident_dedup_load(spark: SparkSession, source: str, root: str, once: bool = True) -> list[StreamingQuery]:
    """Upsert record lines by their text: the first arrival is kept and copies counted.
    Non-header lines that are not records go to the quarantine folder."""
    lines = read_stream(spark, source)
    paths = StreamPaths(root)
    f = I.fields("line")
    recs = lines.where(I.is_record(f))
    first = F.min(F.struct(F.col("received_at").alias("t"), F.col("file").alias("s")))
    merged = recs.groupBy("line").agg(first.alias("_first"), F.count(F.lit(1)).alias("n_copies")).select(
        "line", F.col("_first.s").alias("file"), F.col("_first.t").alias("received_at"), "n_copies"
    )
    bad = lines.select("file", "line", I.line_class("line").alias("reason")).where(
        ~F.col("reason").isin("record", "header")
    )
    return [
        _aggregate(merged, paths, once),
        start(bad, paths.checkpoint("quarantine"), once=once, path=paths.output("quarantine")),
    ]


def incident_dedup_load_result(spark: SparkSession, root: str) -> DataFrame:
    return read_changelog(spark, StreamPaths(root).output(), ["line"],
                          ["file", "received_at", "n_copies"], DEDUP_SCHEMA)


# --- runs over a folder of tables ---------------------------------------------------

def _run_once(spark: SparkSession, name: str, starter, result, source: str, *args) -> DataFrame:
    root = new_state_dir(spark, name)
    _finish(starter(spark, source, *args, root, True) if args else starter(spark, source, root, True))
    return result(spark, root)


def streaming_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_once(spark, "streaming_word_count", start_word_count, word_count_result,
                     table_path(tables_dir, "text_lines"))


def streaming_letter_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_once(spark, "streaming_letter_frequency", start_letter_frequency, letter_frequency_result,
                     table_path(tables_dir, "text_lines"))


def streaming_line_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    terms = spark.read.parquet(table_path(tables_dir, "search_terms"))
    return _run_once(spark, "streaming_line_search", start_line_search, line_search_result,
                     table_path(tables_dir, "text_lines"), terms)


def streaming_yearly_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_once(spark, "streaming_yearly_extremes", start_yearly_extremes, yearly_extremes_result,
                     table_path(tables_dir, "weather_lines"))


def streaming_station_daily_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_once(spark, "streaming_station_daily_extremes", start_station_daily_extremes,
                     station_daily_extremes_result, table_path(tables_dir, "weather_lines"))


def streaming_offense_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_once(spark, "streaming_offense_counts", start_offense_counts, offense_counts_result,
                     table_path(tables_dir, "incident_lines"))


def streaming_nearby_assault_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_once(spark, "streaming_nearby_assault_alerts", start_nearby_assault_alerts,
                     nearby_assault_alerts_result, table_path(tables_dir, "incident_lines"))


def streaming_incident_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_once(spark, "streaming_incident_hourly_counts", start_incident_hourly_counts,
                     incident_hourly_counts_result, table_path(tables_dir, "incident_lines"))


def streaming_incident_dedup_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_once(spark, "streaming_incident_dedup_load", start_incident_dedup_load,
                     incident_dedup_load_result, table_path(tables_dir, "incident_lines"))

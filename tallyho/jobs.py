"""Job entry points: read an input table or text files, run a query and write
its result to an output folder, the way a scheduled batch job would.

Output folders must not exist yet unless ``mode`` says otherwise. Jobs that
validate records take ``strict``: strict runs stop on the first malformed
line, lenient runs (the default) skip it. Run from the command line with
``python -m tallyho <job> ...``; see :mod:`tallyho.__main__`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.functions import incidents as I
from tallyho.functions import weather as W
from tallyho.plans import incident_reports, incidents, text, text_index, token_counts, weather
from tallyho.sinks.kml import write_kml
from tallyho.sinks.text import write_key_values, write_lines, write_tuples
from tallyho.sources.tables import read_lines


def _fail_unless(ok, message: str, value) -> Column:
    """A filter condition that is true for good rows and raises on the first bad one."""
    return F.coalesce(ok, F.lit(False)) | F.raise_error(F.concat(F.lit(message + ": "), F.coalesce(value, F.lit(""))))


def checked_weather_lines(lines: DataFrame, strict: bool) -> DataFrame:
    """In strict mode, stop on the first malformed weather record."""
    if not strict:
        return lines
    return lines.where(_fail_unless(W.is_well_formed("line"), "malformed weather record", F.col("line")))


def checked_offense_lines(lines: DataFrame, strict: bool, numeric_xy: bool = False) -> DataFrame:
    """In strict mode, stop on a line with fewer than five fields or, if
    ``numeric_xy``, a non-header line whose x or y is not a number."""
    if not strict:
        return lines
    f = I.fields("line")
    ok = F.size(f) >= I.OFFENSE_FIELDS
    if numeric_xy:
        ok = ok & (I.is_header(f) | (I.is_decimal(I.field(f, 0)) & I.is_decimal(I.field(f, 1))))
    return lines.where(_fail_unless(ok, "malformed incident line", F.col("line")))


def word_count_job(spark: SparkSession, input_path: str, output_path: str, *,
                   fmt: str = "parquet", single_file: bool = False) -> None:
    """``word<TAB>n`` part files of the whitespace word count."""
    counts = text.word_count(read_lines(spark, input_path, fmt))
    write_key_values(counts, output_path, ["word", "n"], single_file=single_file)


def letter_frequency_job(spark: SparkSession, input_path: str, output_path: str, *, fmt: str = "parquet") -> None:
    """One globally ordered file of ``letter<TAB>n``: n descending, then letter."""
    counts = text.letter_frequency(read_lines(spark, input_path, fmt))
    write_key_values(counts, output_path, ["letter", "n"], single_file=True,
                     order_by=[F.desc("n"), F.asc("letter")])


def find_tokens_job(spark: SparkSession, input_path: str, output_path: str, needle: str = "fun", *,
                    fmt: str = "parquet") -> None:
    """Each matching token followed by a tab, one per line."""
    words = text.find_tokens(read_lines(spark, input_path, fmt), needle)
    write_lines(words, output_path, F.concat(F.col("word"), F.lit("\t")))


def _temperature_job(query, column: str, spark: SparkSession, input_path: str, output_path: str,
                     strict: bool, fmt: str) -> None:
    lines = checked_weather_lines(read_lines(spark, input_path, fmt), strict)
    write_key_values(query(lines), output_path, ["year", column])


def max_temperature_job(spark: SparkSession, input_path: str, output_path: str, *,
                        strict: bool = False, fmt: str = "parquet") -> None:
    """``year<TAB>max_temperature`` part files."""
    _temperature_job(weather.max_temperature, "max_temperature", spark, input_path, output_path, strict, fmt)


def min_temperature_job(spark: SparkSession, input_path: str, output_path: str, *,
                        strict: bool = False, fmt: str = "parquet") -> None:
    """``year<TAB>min_temperature`` part files."""
    _temperature_job(weather.min_temperature, "min_temperature", spark, input_path, output_path, strict, fmt)


def offense_counts_job(spark: SparkSession, input_path: str, output_path: str, *,
                       offenses=incidents.DEFAULT_OFFENSES, strict: bool = False, fmt: str = "parquet") -> None:
    """``offense<TAB>n`` part files for the chosen offenses."""
    lines = checked_offense_lines(read_lines(spark, input_path, fmt), strict)
    write_key_values(incidents.offense_counts(lines, offenses), output_path, ["offense", "n"])


def assault_count_near_job(spark: SparkSession, input_path: str, output_path: str, *,
                           label: str = incidents.DEFAULT_LABEL, strict: bool = False, fmt: str = "parquet") -> None:
    """``label<TAB>n`` for aggravated assaults near the default centre."""
    lines = checked_offense_lines(read_lines(spark, input_path, fmt), strict, numeric_xy=True)
    write_key_values(incidents.offense_count_near(lines, label), output_path, ["label", "n"])


def _stop_at(lines: DataFrame, bad: Column, strict: bool) -> DataFrame:
    return lines.where(_fail_unless(~bad, "malformed incident line", F.col("line"))) if strict else lines


def nearby_assault_kml_job(spark: SparkSession, input_path: str, output_path: str, *,
                           strict: bool = False, fmt: str = "parquet") -> None:
    """One KML file named ``Crime Data``, placemarks in ascending text order."""
    marks = incidents.placemarks_near(_stop_at(read_lines(spark, input_path, fmt), incident_reports.stops_nearby_export(), strict))
    write_kml(marks, output_path, name="Crime Data", ordered=True)


def incident_placemarks_kml_job(spark: SparkSession, input_path: str, output_path: str, *,
                                shards: int = 1, strict: bool = False, fmt: str = "parquet") -> None:
    """KML with an XML declaration, one placemark per record line, optionally sharded."""
    marks = incidents.placemarks_all(_stop_at(read_lines(spark, input_path, fmt), incident_reports.stops_full_export(), strict))
    write_kml(marks, output_path, xml_declaration=True, shards=shards)


def placemarks_by_offense_kml_job(spark: SparkSession, input_path: str, output_path: str, *,
                                  fmt: str = "parquet") -> None:
    """One KML document per offense key under ``offense=<key>/``."""
    marks = incidents.placemarks_by_offense(read_lines(spark, input_path, fmt))
    write_kml(marks, output_path, group="offense", ordered=True)


def space_token_count_job(spark: SparkSession, input_path: str, output_path: str, *, fmt: str = "parquet") -> None:
    """``(word,n)`` part files of the single-space token count."""
    counts = text.space_token_count(read_lines(spark, input_path, fmt))
    write_tuples(counts, output_path, "word", "n")


def vocabulary_export_job(spark: SparkSession, input_path: str, output_path: str, *, fmt: str = "parquet") -> None:
    """One text file of the distinct tokens in ascending code-point order."""
    words = text.vocabulary(read_lines(spark, input_path, fmt))
    write_lines(words, output_path, F.col("word"), order_by=[F.col("word")], single_file=True)


def merge_token_counts_job(spark: SparkSession, input_path: str, output_path: str) -> int:
    """``(token,n)`` part files of the merged counts; returns the malformed line count."""
    tuples = spark.read.parquet(input_path)
    write_tuples(token_counts.merge_token_counts(tuples), output_path, "token", "n")
    return token_counts.read_token_counts(tuples)[1].count()


def malformed_token_lines_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """The malformed lines of saved counts, with their file, as a Parquet table."""
    token_counts.read_token_counts(spark.read.parquet(input_path))[1].write.parquet(output_path)


def word_index_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """An index from words to files and lines, sorted by word."""
    text_index.write_index(text_index.inverted_index(spark.read.parquet(input_path)), output_path)


def parse_weather_readings_job(spark: SparkSession, input_path: str, output_path: str, quarantine_path: str) -> None:
    """Typed readings as a Parquet table; malformed lines with file and reason aside."""
    readings, quarantine = weather.parse_weather_readings(spark.read.parquet(input_path))
    readings.write.parquet(output_path)
    quarantine.write.parquet(quarantine_path)


def parse_incidents_job(spark: SparkSession, input_path: str, output_path: str, quarantine_path: str) -> None:
    """Typed incident records as a Parquet table; non-record lines aside."""
    records, quarantine = incidents.parse_incidents(spark.read.parquet(input_path))
    records.write.parquet(output_path)
    quarantine.write.parquet(quarantine_path)


def dedup_weather_readings_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    weather.dedup_weather_readings(spark.read.parquet(input_path)).write.parquet(output_path)


def dedup_incident_load_job(spark: SparkSession, input_path: str, output_path: str, quarantine_path: str) -> None:
    lines = spark.read.parquet(input_path)
    incidents.dedup_incident_load(lines).write.parquet(output_path)
    incidents.parse_incidents(lines)[1].write.parquet(quarantine_path)


def line_search_job(spark: SparkSession, input_path: str, needle: str, *, fmt: str = "parquet") -> DataFrame:
    """The rows of the input whose line contains ``needle``."""
    lines = read_lines(spark, input_path, fmt)
    if "doc_id" not in lines.columns:
        lines = lines.select(F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("long").alias("line_no"), "line")
    return text.line_search(lines, needle)

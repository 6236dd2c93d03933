"""Searches of the text lines for every submitted search string.

Input: ``text_lines`` and ``search_terms`` (term_id, needle, submitted_at).
Terms with a null needle match nothing; terms with equal needles are answered
separately. Matching uses :mod:`tallyho.operators.substring_index`, an
equi-join on short substrings, so the cost does not multiply lines by terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.functions.text import letter_words, whitespace_tokens
from tallyho.operators.edit_distance import within_two_edits
from tallyho.operators.substring_index import match_needles
from tallyho.sources.tables import read_table


def multi_token_search(lines: DataFrame, terms: DataFrame) -> DataFrame:
    """Per term, the distinct whitespace tokens containing its needle in any case (term_id, word).

    Tokens are reduced to the distinct vocabulary before matching, so the
    substring cut runs once per distinct token rather than per occurrence.
    """
    vocabulary = (
        lines.where(F.col("line").isNotNull())
        .select(F.explode(whitespace_tokens("line")).alias("word"))
        .distinct()
        .withColumn("_lower", F.lower("word"))
    )
    lowered = terms.select("term_id", F.lower("needle").alias("needle"))
    return match_needles(vocabulary, "_lower", lowered).select("term_id", "word")


MULTI_TOKEN_SEARCH_SQL = r"""
SELECT DISTINCT t.term_id, w.word
FROM (SELECT DISTINCT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
      FROM text_lines WHERE line IS NOT NULL) w
JOIN search_terms t ON t.needle IS NOT NULL AND contains(lower(w.word), lower(t.needle))
"""


def fuzzy_word_search(lines: DataFrame, terms: DataFrame) -> DataFrame:
    """Per term, the words at most two typing errors away from its needle (term_id, word, edits).

    Words are runs of letters in lower case. A needle is lower-cased too, but
    neither trimmed nor cut, so a space in it counts as an error. An empty needle
    finds the words of one or two letters. Each distinct word meets each distinct
    needle once, however often either occurs.
    """
    words = lines.select(F.explode(letter_words("line")).alias("word")).distinct()
    asked = terms.select("term_id", F.lower("needle").alias("needle"))
    found = within_two_edits(words, "word", asked.select("needle").distinct(), "needle")
    return asked.join(found, "needle").select("term_id", "word", "edits")


def multi_line_search(lines: DataFrame, terms: DataFrame) -> DataFrame:
    """Per term, every text_lines row containing its needle case-sensitively
    (term_id, doc_id, line_no); repeated rows are kept.

    Each row is matched where it is read, so no line is shuffled.
    """
    matched = match_needles(lines.select("doc_id", "line_no", "line"), "line", terms.select("term_id", "needle"))
    return matched.select("term_id", "doc_id", "line_no")


MULTI_LINE_SEARCH_SQL = r"""
SELECT t.term_id, l.doc_id, l.line_no
FROM text_lines l JOIN search_terms t
  ON l.line IS NOT NULL AND t.needle IS NOT NULL AND contains(l.line, t.needle)
"""


def search_match_counts(lines: DataFrame, terms: DataFrame) -> DataFrame:
    """Per term, the number of non-null lines containing its needle, zero included
    (term_id, needle, n_lines)."""
    matched = match_needles(lines.select("line"), "line", terms.select("term_id", "needle"))
    counts = matched.groupBy("term_id").agg(F.count(F.lit(1)).alias("n_lines"))
    return terms.select("term_id", "needle").join(counts, "term_id", "left").select(
        "term_id", "needle", F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines")
    )


SEARCH_MATCH_COUNTS_SQL = r"""
SELECT t.term_id, t.needle,
       (SELECT count(*) FROM text_lines l
        WHERE l.line IS NOT NULL AND t.needle IS NOT NULL AND contains(l.line, t.needle)) AS n_lines
FROM search_terms t
"""


def multi_token_search_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return multi_token_search(read_table(spark, tables_dir, "text_lines"), read_table(spark, tables_dir, "search_terms"))


def multi_line_search_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return multi_line_search(read_table(spark, tables_dir, "text_lines"), read_table(spark, tables_dir, "search_terms"))


def search_match_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_match_counts(read_table(spark, tables_dir, "text_lines"), read_table(spark, tables_dir, "search_terms"))


def fuzzy_word_search_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fuzzy_word_search(read_table(spark, tables_dir, "text_lines"), read_table(spark, tables_dir, "search_terms"))

"""Queries over raw text lines: word, letter and symbol counts, token search,
corpus profiles and per-file statistics.

Input: ``text_lines`` (doc_id, line_no, line) and, for the language split,
``text_docs`` (doc_id, lang, ...). Null lines are always skipped. The per-file
queries treat rows equal in (doc_id, line_no) as copies of one line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyho.functions.text import (
    ASCII_LETTER_RE,
    ascii_words,
    bmp_letters,
    contains_ignore_case,
    lower_letter,
    space_pieces,
    symbols,
    whitespace_tokens,
)
from tallyho.sources.tables import read_table

DEFAULT_FIND_NEEDLE = "fun"
DEFAULT_SEARCH_NEEDLE = "the"
DEFAULT_TOP_K = 10


def non_null_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("line").isNotNull())


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (doc_id, line_no): rows equal in both are copies of one line."""
    return non_null_lines(lines).dropDuplicates(["doc_id", "line_no"])


def _explode(lines: DataFrame, tokens: Column, name: str, *keep: str) -> DataFrame:
    return non_null_lines(lines).select(*keep, F.explode(tokens).alias(name))


def _count(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


# --- whole-corpus counts -------------------------------------------------------

def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of each whitespace token (word, n)."""
    return _count(_explode(lines, whitespace_tokens("line"), "word"), "word")


WORD_COUNT_SQL = r"""
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
      FROM text_lines WHERE line IS NOT NULL)
GROUP BY word
"""


def count_letters(lines: DataFrame, *keys: str) -> DataFrame:
    """Occurrences of each BMP letter lower-cased alone, per ``keys`` (keys..., letter, n).

    Letters are counted as written first, which the map-side partial aggregate
    collapses to the few distinct characters; only those are lower-cased and
    counted again.
    """
    raw = _count(_explode(lines, bmp_letters("line"), "raw", *keys), *keys, "raw")
    return raw.groupBy(*keys, lower_letter("raw").alias("letter")).agg(F.sum("n").alias("n"))


def letter_frequency(lines: DataFrame) -> DataFrame:
    """Occurrences of each BMP letter lower-cased alone, most frequent first (letter, n)."""
    return count_letters(lines).orderBy(F.desc("n"), F.asc("letter"))


LETTER_FREQUENCY_SQL = r"""
SELECT letter, count(*) AS n
FROM (SELECT substr(lower(c), 1, 1) AS letter
      FROM (SELECT unnest(regexp_extract_all(line, '\p{L}')) AS c
            FROM text_lines WHERE line IS NOT NULL)
      WHERE unicode(c) <= 65535)
GROUP BY letter
"""


def find_tokens(lines: DataFrame, needle: str = DEFAULT_FIND_NEEDLE) -> DataFrame:
    """Distinct whitespace tokens containing ``needle`` in any case, spelled as they occur."""
    tokens = _explode(lines, whitespace_tokens("line"), "word")
    return tokens.where(contains_ignore_case(F.col("word"), needle)).distinct()


FIND_TOKENS_SQL = r"""
SELECT DISTINCT word
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
      FROM text_lines WHERE line IS NOT NULL)
WHERE contains(lower(word), 'fun')
"""


def space_token_count(lines: DataFrame) -> DataFrame:
    """Occurrences of the pieces between single spaces, empty pieces included (word, n)."""
    return _count(_explode(lines, space_pieces("line"), "word"), "word")


SPACE_TOKEN_COUNT_SQL = r"""
SELECT word, count(*) AS n
FROM (SELECT unnest(CASE WHEN line = '' THEN ['']
                         WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(line, ' '), ' ') END) AS word
      FROM text_lines WHERE line IS NOT NULL)
GROUP BY word
"""


def symbol_frequency(lines: DataFrame) -> DataFrame:
    """Occurrences of each code point; an empty line adds one empty symbol (symbol, n)."""
    return _count(_explode(lines, symbols("line"), "symbol"), "symbol")


SYMBOL_FREQUENCY_SQL = r"""
SELECT symbol, count(*) AS n
FROM (SELECT unnest(CASE WHEN line = '' THEN [''] ELSE regexp_extract_all(line, '(?s).') END) AS symbol
      FROM text_lines WHERE line IS NOT NULL)
GROUP BY symbol
"""


def alpha_word_frequency(lines: DataFrame) -> DataFrame:
    """Occurrences of each run of ASCII letters, case-sensitive (word, n)."""
    return _count(_explode(lines, ascii_words("line"), "word"), "word")


ALPHA_WORD_FREQUENCY_SQL = r"""
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(line, '[a-zA-Z]+')) AS word
      FROM text_lines WHERE line IS NOT NULL)
GROUP BY word
"""


def vocabulary(lines: DataFrame) -> DataFrame:
    """The distinct whitespace tokens (word)."""
    return _explode(lines, whitespace_tokens("line"), "word").distinct()


VOCABULARY_SQL = r"""
SELECT DISTINCT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
FROM text_lines WHERE line IS NOT NULL
"""


def case_insensitive_word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of whitespace tokens after full Unicode lower-casing (word, n)."""
    tokens = _explode(lines, whitespace_tokens("line"), "token")
    return _count(tokens.select(F.lower("token").alias("word")), "word")


def line_search(lines: DataFrame, needle: str = DEFAULT_SEARCH_NEEDLE) -> DataFrame:
    """Rows whose line contains ``needle``, case-sensitively; repeats kept."""
    if needle is None:
        raise ValueError("needle must not be null")
    return non_null_lines(lines).where(F.col("line").contains(F.lit(needle))).select(
        "doc_id", "line_no", "line"
    )


LINE_SEARCH_SQL = r"""
SELECT doc_id, line_no, line FROM text_lines
WHERE line IS NOT NULL AND contains(line, 'the')
"""


# --- corpus profile ------------------------------------------------------------

_LINE, _WORD, _WORD_TOTAL, _SYMBOL, _SYMBOL_TOTAL = 0, 1, 2, 3, 4


def _profile(lines: DataFrame, *group: str) -> DataFrame:
    """Profile figures in one scan and one shuffle.

    Each line yields tagged items: itself, its word total, its symbol total,
    its distinct words and its distinct symbols. Counting by (group, kind,
    value) collapses repeats map-side; a second, small aggregation turns the
    counts into the six figures. Items are built with ``inline`` and
    ``explode`` only, so the whole scan stays in generated code.
    """
    line = F.col("line")
    words = ascii_words(line)
    one = F.array(F.lit(""))

    def item(kind: int, values: Column, weight: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), values.alias("vals"), weight.cast("long").alias("w"))

    items = F.array(
        item(_LINE, one, F.lit(1)),
        item(_WORD_TOTAL, one, F.size(words)),
        item(_SYMBOL_TOTAL, one, F.greatest(F.length(line), F.lit(1))),
        item(_WORD, F.array_distinct(words), F.lit(1)),
        item(_SYMBOL, F.array_distinct(symbols(line)), F.lit(1)),
    )
    per_value = (
        lines.select(*group, F.inline(items))
        .select(*group, "kind", F.explode("vals").alias("value"), "w")
        .groupBy(*group, "kind", "value")
        .agg(F.sum("w").alias("w"))
    )
    kind = F.col("kind")

    def total(k: int) -> Column:
        return F.coalesce(F.sum(F.when(kind == k, F.col("w"))), F.lit(0)).cast("long")

    def distinct(cond: Column) -> Column:
        return F.count_if(cond).cast("long")

    return per_value.groupBy(*group).agg(
        total(_LINE).alias("n_lines"),
        total(_WORD_TOTAL).alias("n_words"),
        distinct(kind == _WORD).alias("n_distinct_words"),
        total(_SYMBOL_TOTAL).alias("n_symbols"),
        distinct(kind == _SYMBOL).alias("n_distinct_symbols"),
        distinct((kind == _SYMBOL) & F.col("value").rlike(ASCII_LETTER_RE)).alias("n_distinct_letters"),
    )


def corpus_profile(lines: DataFrame) -> DataFrame:
    """One row: lines, ASCII words, distinct words, symbols, distinct symbols and letters."""
    return _profile(non_null_lines(lines))


CORPUS_PROFILE_SQL = r"""
WITH l AS (SELECT line FROM text_lines WHERE line IS NOT NULL)
SELECT (SELECT count(*) FROM l) AS n_lines,
       (SELECT count(*) FROM (SELECT unnest(regexp_extract_all(line, '[a-zA-Z]+')) FROM l)) AS n_words,
       (SELECT count(DISTINCT w) FROM (SELECT unnest(regexp_extract_all(line, '[a-zA-Z]+')) AS w FROM l)) AS n_distinct_words,
       (SELECT coalesce(sum(greatest(length(line), 1)), 0)::BIGINT FROM l) AS n_symbols,
       (SELECT count(DISTINCT s) FROM (SELECT unnest(CASE WHEN line = '' THEN [''] ELSE regexp_extract_all(line, '(?s).') END) AS s FROM l)) AS n_distinct_symbols,
       (SELECT count(DISTINCT s) FROM (SELECT unnest(regexp_extract_all(line, '[a-zA-Z]')) AS s FROM l)) AS n_distinct_letters
"""


def corpus_profile_by_doc(lines: DataFrame) -> DataFrame:
    """The profile figures per file over its distinct lines."""
    return _profile(distinct_lines(lines), "doc_id")


CORPUS_PROFILE_BY_DOC_SQL = r"""
WITH l AS (SELECT DISTINCT doc_id, line_no, line FROM text_lines WHERE line IS NOT NULL),
w AS (SELECT doc_id, unnest(regexp_extract_all(line, '[a-zA-Z]+')) AS w FROM l),
s AS (SELECT doc_id, unnest(CASE WHEN line = '' THEN [''] ELSE regexp_extract_all(line, '(?s).') END) AS s FROM l),
base AS (SELECT doc_id, count(*) AS n_lines, sum(greatest(length(line), 1))::BIGINT AS n_symbols
         FROM l GROUP BY doc_id),
wa AS (SELECT doc_id, count(*) AS n_words, count(DISTINCT w) AS n_distinct_words FROM w GROUP BY doc_id),
sa AS (SELECT doc_id, count(DISTINCT s) AS n_distinct_symbols,
              count(DISTINCT s) FILTER (WHERE regexp_full_match(s, '[a-zA-Z]')) AS n_distinct_letters
       FROM s GROUP BY doc_id)
SELECT base.doc_id, n_lines, coalesce(n_words, 0) AS n_words,
       coalesce(n_distinct_words, 0) AS n_distinct_words, n_symbols,
       n_distinct_symbols, coalesce(n_distinct_letters, 0) AS n_distinct_letters
FROM base LEFT JOIN wa ON base.doc_id = wa.doc_id LEFT JOIN sa ON base.doc_id = sa.doc_id
"""


# --- per-file statistics ---------------------------------------------------------

def word_count_by_doc(lines: DataFrame) -> DataFrame:
    """Occurrences of each whitespace token per file (doc_id, word, n)."""
    tokens = distinct_lines(lines).select("doc_id", F.explode(whitespace_tokens("line")).alias("word"))
    return _count(tokens, "doc_id", "word")


WORD_COUNT_BY_DOC_SQL = r"""
SELECT doc_id, word, count(*) AS n
FROM (SELECT doc_id, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
      FROM (SELECT DISTINCT doc_id, line_no, line FROM text_lines WHERE line IS NOT NULL))
GROUP BY doc_id, word
"""


def top_words_by_doc(lines: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` most frequent tokens of each file, ties by word (doc_id, rank, word, n).

    The rank filter lets Spark keep only the top ``k`` of each file before the
    window's shuffle, so a very large file does not land whole in one task.
    """
    counts = word_count_by_doc(lines)
    order = Window.partitionBy("doc_id").orderBy(F.desc("n"), F.asc("word"))
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("doc_id", "rank", "word", "n")


TOP_WORDS_BY_DOC_SQL = r"""
SELECT doc_id, rank::INTEGER AS rank, word, n FROM (
  SELECT doc_id, word, n, row_number() OVER (PARTITION BY doc_id ORDER BY n DESC, word ASC) AS rank
  FROM (SELECT doc_id, word, count(*) AS n
        FROM (SELECT doc_id, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
              FROM (SELECT DISTINCT doc_id, line_no, line FROM text_lines WHERE line IS NOT NULL))
        GROUP BY doc_id, word))
WHERE rank <= 10
"""


def word_doc_frequency(lines: DataFrame) -> DataFrame:
    """Number of files each whitespace token occurs in (word, n_docs)."""
    pairs = _explode(lines, whitespace_tokens("line"), "word", "doc_id").distinct()
    return pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n_docs"))


WORD_DOC_FREQUENCY_SQL = r"""
SELECT word, count(DISTINCT doc_id) AS n_docs
FROM (SELECT doc_id, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
      FROM text_lines WHERE line IS NOT NULL)
GROUP BY word
"""


def letter_frequency_by_lang(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Letter occurrences per catalogue language; unknown languages form a null group.

    Letters are first counted per file, so the join with the catalogue sees one
    row per (file, letter) rather than one per occurrence.
    """
    per_doc = count_letters(distinct_lines(lines), "doc_id")
    catalogue = docs.select("doc_id", "lang")
    joined = per_doc.join(catalogue, "doc_id", "left")
    return joined.groupBy("lang", "letter").agg(F.sum("n").alias("n"))


LETTER_FREQUENCY_BY_LANG_SQL = r"""
SELECT d.lang, letter, count(*) AS n
FROM (SELECT doc_id, substr(lower(c), 1, 1) AS letter
      FROM (SELECT doc_id, unnest(regexp_extract_all(line, '\p{L}')) AS c
            FROM (SELECT DISTINCT doc_id, line_no, line FROM text_lines WHERE line IS NOT NULL))
      WHERE unicode(c) <= 65535) t
LEFT JOIN text_docs d ON t.doc_id = d.doc_id
GROUP BY d.lang, letter
"""


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Line texts found at two or more positions (line, n, n_docs)."""
    positions = distinct_lines(lines)
    stats = positions.groupBy("line").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("doc_id").alias("n_docs")
    )
    return stats.where(F.col("n") >= 2)


REPEATED_LINES_SQL = r"""
SELECT line, count(*) AS n, count(DISTINCT doc_id) AS n_docs
FROM (SELECT DISTINCT doc_id, line_no, line FROM text_lines WHERE line IS NOT NULL)
GROUP BY line HAVING count(*) >= 2
"""


def text_line_quality_report(lines: DataFrame) -> DataFrame:
    """Raw-line defect counts per file over all rows, repeats included."""
    line = F.col("line")

    def n(cond: Column) -> Column:
        return F.count_if(F.coalesce(cond, F.lit(False))).cast("long")

    return lines.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        n(line.isNull()).alias("n_null"),
        n(line == "").alias("n_empty"),
        n(line.rlike(r"\A +\z")).alias("n_spaces_only"),
        n(line.contains("\t")).alias("n_tab"),
        n(line.endswith("\r")).alias("n_cr"),
        n(line.rlike(r"[\x{10000}-\x{10FFFF}]")).alias("n_non_bmp"),
        (F.count(F.lit(1)) - F.count_distinct("line_no")).alias("n_repeated"),
    )


TEXT_LINE_QUALITY_REPORT_SQL = r"""
SELECT doc_id, count(*) AS n_rows,
       count(*) FILTER (WHERE line IS NULL) AS n_null,
       count(*) FILTER (WHERE line = '') AS n_empty,
       count(*) FILTER (WHERE regexp_full_match(line, ' +')) AS n_spaces_only,
       count(*) FILTER (WHERE contains(line, chr(9))) AS n_tab,
       count(*) FILTER (WHERE ends_with(line, chr(13))) AS n_cr,
       count(*) FILTER (WHERE regexp_matches(line, '[\x{10000}-\x{10FFFF}]')) AS n_non_bmp,
       count(*) - count(DISTINCT line_no) AS n_repeated
FROM text_lines GROUP BY doc_id
"""


# --- estimates ------------------------------------------------------------------

def approx_distinct_words(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct whitespace tokens (n_distinct_est).

    HyperLogLog++ with relative standard deviation ``rsd``: each task keeps a
    fixed-size register array and the arrays merge, so memory does not grow
    with the vocabulary.
    """
    tokens = _explode(lines, whitespace_tokens("line"), "word")
    return tokens.agg(F.approx_count_distinct("word", rsd).cast("double").alias("n_distinct_est"))


def approx_top_words(lines: DataFrame, k: int = 100, max_items_tracked: int = 100_000) -> DataFrame:
    """Estimated ``k`` most frequent whitespace tokens (word, n_est) in one pass.

    Each task keeps a frequent-items sketch of at most ``max_items_tracked``
    counters. The sketches of 256 tasks at a time are merged side by side
    before the last task merges those, so it never receives them all. The
    error of each estimate is a small multiple of N / ``max_items_tracked``
    (N the number of tokens), far below 0.1 % of N at the default size.
    """
    tokens = _explode(lines, whitespace_tokens("line"), "word")
    merged = tokens.groupBy(F.floor(F.spark_partition_id() / 256).alias("tasks")).agg(
        F.expr(f"approx_top_k_accumulate(word, {int(max_items_tracked)})").alias("sketch")
    )
    top = merged.agg(F.expr(f"approx_top_k_estimate(approx_top_k_combine(sketch, {int(max_items_tracked)}), {int(k)})").alias("top"))
    return top.select(F.inline("top")).select(
        F.col("item").alias("word"), F.col("count").cast("double").alias("n_est")
    )


# --- queries over a folder of tables ---------------------------------------------

def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_count(_lines(spark, tables_dir))


def letter_frequency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return letter_frequency(_lines(spark, tables_dir))


def find_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return find_tokens(_lines(spark, tables_dir))


def corpus_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_profile(_lines(spark, tables_dir))


def line_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_search(_lines(spark, tables_dir))


def space_token_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return space_token_count(_lines(spark, tables_dir))


def symbol_frequency_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return symbol_frequency(_lines(spark, tables_dir))


def alpha_word_frequency_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alpha_word_frequency(_lines(spark, tables_dir))


def vocabulary_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vocabulary(_lines(spark, tables_dir))


def word_count_by_doc_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_count_by_doc(_lines(spark, tables_dir))


def corpus_profile_by_doc_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_profile_by_doc(_lines(spark, tables_dir))


def top_words_by_doc_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_words_by_doc(_lines(spark, tables_dir))


def word_doc_frequency_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_doc_frequency(_lines(spark, tables_dir))


def letter_frequency_by_lang_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return letter_frequency_by_lang(_lines(spark, tables_dir), read_table(spark, tables_dir, "text_docs"))


def case_insensitive_word_count_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return case_insensitive_word_count(_lines(spark, tables_dir))


def repeated_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeated_lines(_lines(spark, tables_dir))


def text_line_quality_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_line_quality_report(_lines(spark, tables_dir))


def approx_distinct_words_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_words(_lines(spark, tables_dir))


def approx_top_words_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_words(_lines(spark, tables_dir))

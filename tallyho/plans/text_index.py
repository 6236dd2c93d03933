"""An index from words to the lines that hold them, and the keywords of each file.

Input: ``text_lines`` (doc_id, line_no, line). Rows equal in doc_id and line_no
are copies of one line; null lines are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyho.functions.text import whitespace_tokens
from tallyho.plans.text import distinct_lines, non_null_lines
from tallyho.session import new_state_dir, stage
from tallyho.sources.tables import read_table

DEFAULT_KEYWORDS = 10


def inverted_index(lines: DataFrame) -> DataFrame:
    """The numbers of the lines that hold each whitespace token of each file, ascending (word, doc_id, line_nos)."""
    words = non_null_lines(lines).select("doc_id", "line_no", F.explode(F.array_distinct(whitespace_tokens("line"))).alias("word"))
    return words.groupBy("word", "doc_id").agg(F.array_sort(F.collect_set("line_no")).alias("line_nos"))


def write_index(index: DataFrame, path: str) -> None:
    """Write an index in the order of its words, so that each file and row group
    holds a narrow range of them and a look-up skips all others."""
    index.repartitionByRange("word", "doc_id").sortWithinPartitions("word", "doc_id").write.parquet(path)


def look_up(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The rows of one word in a written index; the filter reaches the Parquet scan."""
    return spark.read.parquet(path).where(F.col("word") == word)


INVERTED_INDEX_SQL = r"""
SELECT word, doc_id, list_sort(list(DISTINCT line_no)) AS line_nos
FROM (SELECT doc_id, line_no, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
      FROM text_lines WHERE line IS NOT NULL)
GROUP BY word, doc_id
"""


def document_keywords(lines: DataFrame, k: int = DEFAULT_KEYWORDS) -> DataFrame:
    """Up to ``k`` words of each file that are frequent in it and rare in the others
    (doc_id, rank, word, score).

    Words are runs of letters in lower case. With n occurrences in the file and
    d of N files holding the word, its score is (1 + ln n) * ln(N / d). Ties go
    by the word's code points; a word of every file scores nothing and is left out.
    """
    words = distinct_lines(lines).select("doc_id", F.explode(F.regexp_extract_all("line", F.lit(r"\p{L}+"), 0)).alias("word"))
    counts = stage(words.groupBy("doc_id", F.lower("word").alias("word")).agg(F.count(F.lit(1)).alias("n")), "document_keywords")
    n_files = counts.select("doc_id").distinct().count()
    rarity = counts.groupBy("word").agg(F.log(F.lit(n_files) / F.count(F.lit(1))).alias("rarity"))
    scored = counts.join(rarity, "word").select("doc_id", "word", F.round((1 + F.log("n")) * F.col("rarity"), 6).alias("score"))
    order = Window.partitionBy("doc_id").orderBy(F.desc("score"), "word")
    return scored.where("score > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("doc_id", "rank", "word", "score")


def inverted_index_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the index to a new folder under the checkpoint root and returns the written table."""
    path = new_state_dir(spark, "inverted_index")
    write_index(inverted_index(read_table(spark, tables_dir, "text_lines")), path)
    return spark.read.parquet(path)


def document_keywords_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return document_keywords(read_table(spark, tables_dir, "text_lines"))

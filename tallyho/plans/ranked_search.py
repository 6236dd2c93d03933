"""Ranked full-text search: the files most relevant to each search string.

The corpus is indexed once: for each word the files that hold it, with what one
occurrence adds there. Answering new search strings reads only the rows of their
words. Relevance is BM25 with k1 = 1.2 and b = 0.75.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyho.functions.text import letter_words
from tallyho.plans.text import distinct_lines
from tallyho.plans.text_index import write_index
from tallyho.session import new_state_dir, stage
from tallyho.sources.tables import read_table

DEFAULT_K = 10
K1, B = 1.2, 0.75


def relevance_index(lines: DataFrame) -> DataFrame:
    """What each word adds to the score of each file that holds it (word, doc_id, score).

    Words are runs of letters in lower case; rows equal in doc_id and line_no are one line.
    """
    words = distinct_lines(lines).select("doc_id", F.explode(letter_words("line")).alias("word"))
    counts = stage(words.groupBy("word", "doc_id").agg(F.count(F.lit(1)).alias("f")), "word_counts_by_file")
    lengths = counts.groupBy("doc_id").agg(F.sum("f").alias("length"))
    n_files, mean = lengths.agg(F.count(F.lit(1)), F.avg("length")).first()
    held = counts.groupBy("word").agg(F.count(F.lit(1)).alias("d"))
    rarity = F.log(1 + (n_files - F.col("d") + 0.5) / (F.col("d") + 0.5))
    f = F.col("f")
    weight = (K1 + 1) * f / (f + K1 * (1 - B + B * F.col("length") / F.lit(mean or 1.0)))
    return counts.join(lengths, "doc_id").join(held, "word").select("word", "doc_id", (rarity * weight).alias("score"))


def search_index(index: DataFrame, terms: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` best files of each search string (term_id, rank, doc_id, score), ties by doc_id.

    A file needs one of the string's words. Strings without words find nothing.
    Strings that ask for the same words are answered once.
    """
    asked = terms.select("term_id", F.array_sort(F.array_distinct(letter_words("needle"))).alias("words")).where(F.size("words") > 0)
    wanted = asked.select("words").distinct()
    scores = (
        wanted.select("words", F.explode("words").alias("word")).join(index, "word")
        .groupBy("words", "doc_id").agg(F.round(F.sum("score"), 6).alias("score"))
    )
    best = Window.partitionBy("words").orderBy(F.desc("score"), "doc_id")
    ranked = scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return asked.join(ranked, "words").select("term_id", "rank", "doc_id", "score")


def ranked_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the index to a new folder under the checkpoint root and answers all search terms from it."""
    path = new_state_dir(spark, "relevance_index")
    write_index(relevance_index(read_table(spark, tables_dir, "text_lines")), path)
    return search_index(spark.read.parquet(path), read_table(spark, tables_dir, "search_terms"))

"""Word pairs that stand side by side more often than chance would have it.

Input: ``text_lines`` (doc_id, line_no, line). Rows equal in doc_id and line_no
are copies of one line; null lines are skipped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.functions.text import letter_words
from tallyho.plans.text import distinct_lines
from tallyho.session import stage
from tallyho.sources.tables import read_table


def log_likelihood(n: Column, a: Column, b: Column, total: Column) -> Column:
    """Dunning's score of a pair seen ``n`` times, its first word beginning ``a``
    and its second ending ``b`` of ``total`` pairs."""
    def cell(count: Column, row: Column, column: Column) -> Column:
        return F.when(count > 0, count * F.log(count * total / (row * column))).otherwise(0.0)

    cells = [(n, a, b), (a - n, a, total - b), (b - n, total - a, b), (total - a - b + n, total - a, total - b)]
    return 2 * reduce(Column.__add__, [cell(*c) for c in cells])


def word_collocations(lines: DataFrame) -> DataFrame:
    """Pairs of successive words of a line that occur more often than their words'
    frequencies explain (first, second, n, score), in lower case.

    Pairs are counted once, map-side first; the words' own counts come from those
    counts, so a very frequent word costs its distinct partners, not its occurrences.
    """
    words = distinct_lines(lines).select(letter_words("line").alias("words")).where(F.size("words") > 1)
    size = F.size("words") - 1
    pairs = words.select(F.explode(F.arrays_zip(
        F.slice("words", F.lit(1), size).alias("first"), F.slice("words", F.lit(2), size).alias("second")
    )).alias("pair"))
    counts = stage(
        pairs.groupBy(F.col("pair")["first"].alias("first"), F.col("pair")["second"].alias("second"))
        .agg(F.count(F.lit(1)).alias("n")),
        "word_pairs",
    )
    total = F.lit(float(counts.agg(F.sum("n")).first()[0] or 0))
    a, b = (counts.groupBy(side).agg(F.sum("n").cast("double").alias(name)) for side, name in (("first", "a"), ("second", "b")))
    return (
        counts.join(a, "first").join(b, "second")
        .where(F.col("n") * total > F.col("a") * F.col("b"))
        .select("first", "second", "n", log_likelihood(F.col("n"), F.col("a"), F.col("b"), total).alias("score"))
    )


def word_collocations_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_collocations(read_table(spark, tables_dir, "text_lines"))

"""Saved word-count outputs: ``(token,count)`` lines written without escaping.

A line is well formed when the whole line is ``(``, a token, ``,``, one to
eighteen ASCII digits and ``)``. The token is everything between the first
``(`` and the last comma, so it may be empty or hold commas, tabs or
parentheses.

Input: ``token_tuples`` (file, line).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.session import stage
from tallyho.sources.tables import read_table

# Greedy token up to the last comma, then the count digits; (?s) lets the token hold any character.
TUPLE_RE = r"(?s)\A\((.*),([0-9]{1,18})\)\z"


def read_token_counts(tuples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parsed rows (file, token, count) and the malformed lines (file, line)."""
    ok = F.coalesce(F.col("line").rlike(TUPLE_RE), F.lit(False))
    parsed = tuples.where(ok).select(
        "file",
        F.regexp_extract("line", TUPLE_RE, 1).alias("token"),
        F.regexp_extract("line", TUPLE_RE, 2).cast("long").alias("count"),
    )
    malformed = tuples.where(~ok).select("file", "line")
    return parsed, malformed


READ_TOKEN_COUNTS_SQL = r"""
SELECT file, regexp_extract(line, '^\((.*),([0-9]{1,18})\)$', 1) AS token,
       CAST(regexp_extract(line, '^\((.*),([0-9]{1,18})\)$', 2) AS BIGINT) AS count
FROM token_tuples WHERE regexp_full_match(line, '\((?s:.*),[0-9]{1,18}\)')
"""


MALFORMED_TOKEN_LINES_SQL = r"""
SELECT file, line FROM token_tuples
WHERE NOT coalesce(regexp_full_match(line, '\((?s:.*),[0-9]{1,18}\)'), false)
"""


def merge_token_counts(tuples: DataFrame) -> DataFrame:
    """Total count per token over all well-formed lines of all runs (token, n)."""
    parsed, _ = read_token_counts(tuples)
    return parsed.groupBy("token").agg(F.sum("count").alias("n"))


MERGE_TOKEN_COUNTS_SQL = r"""
SELECT regexp_extract(line, '^\((.*),([0-9]{1,18})\)$', 1) AS token,
       sum(CAST(regexp_extract(line, '^\((.*),([0-9]{1,18})\)$', 2) AS BIGINT))::BIGINT AS n
FROM token_tuples WHERE regexp_full_match(line, '\((?s:.*),[0-9]{1,18}\)')
GROUP BY 1
"""


def read_token_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_token_counts(read_table(spark, tables_dir, "token_tuples"))[0]


def merge_token_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_token_counts(read_table(spark, tables_dir, "token_tuples"))


def malformed_token_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the malformed lines with their file as a table under the checkpoint root and returns it."""
    return stage(read_token_counts(read_table(spark, tables_dir, "token_tuples"))[1], "malformed_token_lines")

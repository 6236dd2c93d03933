"""Small made-up documents for the tests, odd rows included."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, words: int, vocabulary: int = 3000) -> str:
    return " ".join(f"w{int(rng.paretovariate(0.4)) % vocabulary}x" for _ in range(words))


def documents(spark: SparkSession, texts: list[str | None], first: int = 0) -> DataFrame:
    rows = [(first + i, t, None, None if i % 3 else "s", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)

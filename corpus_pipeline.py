"""Prepares a document corpus for training a language model.

Five stages run one after the other, each on all that the one before kept:
quality rules, near-duplicates, repeated passages, benchmark passages, and
encoding as SentencePiece ids. All but the last return the columns of
``documents``. Every result is written as Parquet below the shared folder named
by ``spark.checkpoint.dir`` and read again, so a lost executor costs at most
work of the stage in progress.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyho.llm import decontamination, pieces, quality, simhash, substrings
from tallyho.llm.texts import read_documents
from tallyho.session import stage
from tallyho.sources.tables import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that a quality rule rejects."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group whose fingerprints are 4 bits apart or less, over 4-word shingles."""
    return simhash.drop_near_duplicates(docs, shingle=4, radius=4)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of 35 words or more that occur more than once."""
    return substrings.remove_repeats(docs, length=35)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more is text of ``benchmark``."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of every document, with merge-dropout."""
    return pieces.encode_pieces(docs, [c for c in docs.columns if c != "text"], pieces.default_model())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_benchmark_texts),
    ("piece ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_documents(spark, sf_dir)
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

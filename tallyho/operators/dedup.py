"""First-arrival de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_arrival(df: DataFrame, key: str, arrived: str, source: str) -> DataFrame:
    """One row per ``key``: the earliest ``arrived``, the smallest ``source`` among
    the copies with that time, and ``n_copies``.

    This is a plain aggregation (min over a struct), so copies collapse in the
    map-side partial aggregate; a key held by a third of all rows costs no more
    than any other.
    """
    first = F.min(F.struct(F.col(arrived).alias("t"), F.col(source).alias("s")))
    return df.groupBy(key).agg(first.alias("_first"), F.count(F.lit(1)).alias("n_copies")).select(
        key,
        F.col("_first.s").alias(source),
        F.col("_first.t").alias(arrived),
        "n_copies",
    )

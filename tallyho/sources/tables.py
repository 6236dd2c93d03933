"""Scans of the raw tables.

Inputs are stored as received, one row per line. The tables come as Parquet
(``<folder>/<name>.parquet``); plain text files or folders can be read too, in
which case each line becomes a row of a single ``line`` column.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder, e.g. ``text_lines`` or ``weather_lines``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Lines from a Parquet table with a ``line`` column, or from text files.

    ``fmt="text"`` scans a text file, folder or glob; line ends are removed and
    every line, blank ones included, becomes a row.
    """
    if fmt == "text":
        return spark.read.text(path).withColumnRenamed("value", "line")
    if fmt == "parquet":
        return spark.read.parquet(path)
    raise ValueError(f"unknown input format {fmt!r}")

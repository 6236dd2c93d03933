"""Shards of near-equal size by k-d tree partitioning.

The documents are points in the space of their metadata: language, source and
length. The tree splits a cell along its widest dimension at the weighted
median, or at the weighted quantile that leaves whole shards on both sides,
until every leaf has the size of one shard. Documents of one shard are thus
alike in language, source or length.

A median is found without sorting: a histogram of the sizes over 1,024 parts of
the cell locates it, and the part that holds it is divided again. Where many
documents share one value, such as a source that a third of all rows have, the
text and then the document id order them, so that a cut may fall anywhere and
equal texts still mostly stay together. The tree is a plain column expression;
only histograms reach the driver, at most 1,024 rows for each shard.
"""

from __future__ import annotations

import os
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyho.llm.texts import read_documents
from tallyho.session import stage

DIMENSIONS = ("lang", "source", "n_chars")
ROW_BYTES = 16
PARTS = 1024
# A cut may miss its place by this share of a shard, besides the size of one document.
TOLERANCE = 0.001
COORDINATE_BITS, TEXT_BITS, ID_BITS = 20, 21, 21


class Split(NamedTuple):
    """An inner node: keys of ``dimension`` below ``cut`` go to the left."""

    dimension: int
    cut: int


def text_size() -> Column:
    """UTF-8 bytes of the text and the fixed cost of a row."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES


def dimension_keys(docs: DataFrame, dimensions: tuple[str, ...]) -> list[Column]:
    """One key for each dimension: the value's place between least and greatest, then text and id.

    Strings are placed by the six bytes after what all of them begin with. Null
    comes first. The keys of two rows are equal only if text and id are.
    """
    ranges = docs.select([f(c).alias(f"{name}{i}") for i, c in enumerate(dimensions) for name, f in (("least", F.min), ("most", F.max))]).first()
    keys = []
    for i, c in enumerate(dimensions):
        least, most = ranges[f"least{i}"], ranges[f"most{i}"]
        if least is None or least == most:
            place = F.lit(0.0)
        elif isinstance(docs.schema[c].dataType, StringType):
            shared = len(os.path.commonprefix([least, most]).encode())
            digits = F.conv(F.rpad(F.hex(F.substring(F.col(c).cast("binary"), shared + 1, 6)), 12, "0"), 16, 10).cast("double")
            low, high = (int((x.encode()[shared:] + bytes(6))[:6].hex(), 16) for x in (least, most))
            place = (digits - low) / max(high - low, 1)
        else:
            place = (F.col(c).cast("double") - float(least)) / (float(most) - float(least))
        whole = F.coalesce(1 + F.floor(F.least(place, F.lit(1.0)) * ((1 << COORDINATE_BITS) - 2)), F.lit(0)).cast("long")
        text = F.shiftrightunsigned(F.xxhash64("text"), 64 - TEXT_BITS)
        row = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - ID_BITS)
        keys.append(F.shiftleft(whole, TEXT_BITS + ID_BITS) + F.shiftleft(text, ID_BITS) + row)
    return keys


def shard_column(tree: dict[tuple[int, int], Split], keys: list[Column], first: int, count: int) -> Column:
    """The first shard of the cell that a row lies in; for a finished tree, its shard."""
    if (first, count) not in tree:
        return F.lit(first)
    split, left = tree[first, count], count // 2
    return F.when(
        keys[split.dimension] < split.cut, shard_column(tree, keys, first, left)
    ).otherwise(shard_column(tree, keys, first + left, count - left))


def _chosen(cells: dict[int, Column]) -> Column:
    """The column that belongs to the row's cell."""
    out = F.lit(None)
    for cell, column in cells.items():
        out = F.when(F.col("cell") == cell, column).otherwise(out)
    return out


def _cuts(rows: DataFrame, keys: list[Column], cells: dict[int, dict]) -> None:
    """Finds the cut of every cell: the key that leaves ``goal`` bytes on its left."""
    open_cells = dict(cells)
    while open_cells:
        inside = {c: (keys[x["dimension"]] >= x["low"]) & (keys[x["dimension"]] < x["high"]) for c, x in open_cells.items()}
        part = {c: F.floor((keys[x["dimension"]] - x["low"]) / F.lit(x["step"])) for c, x in open_cells.items()}
        found = (
            rows.where(F.coalesce(_chosen(inside), F.lit(False))).groupBy("cell", _chosen(part).cast("long").alias("part"))
            .agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
        )
        for c, x in list(open_cells.items()):
            for r in sorted((r for r in found if r.cell == c), key=lambda r: r.part):
                if x["before"] + r.size >= x["goal"]:
                    break
                x["before"] += r.size
            low = x["low"] + r.part * x["step"]
            if r.n == 1 or x["step"] == 1 or r.size <= x["tolerance"]:
                nearer_end = x["before"] + r.size - x["goal"] < x["goal"] - x["before"]
                x["cut"] = low + x["step"] if nearer_end else low
                del open_cells[c]
            else:
                x |= {"low": low, "high": low + x["step"], "step": -(-x["step"] // PARTS)}


def grow_tree(rows: DataFrame, dimensions: int, shards: int) -> dict[tuple[int, int], Split]:
    """The splits by (first shard, number of shards) of their cell.

    ``rows`` has ``size`` and the keys as ``key0``, ``key1`` and so on.
    """
    keys = [F.col(f"key{i}") for i in range(dimensions)]
    tree: dict[tuple[int, int], Split] = {}
    level = {0: shards}
    while level := {c: n for c, n in level.items() if n > 1}:
        placed = rows.withColumn("cell", shard_column(tree, keys, 0, shards))
        ends = [f(k).alias(f"{name}{i}") for i, k in enumerate(keys) for name, f in (("low", F.min), ("high", F.max))]
        cells = {}
        for r in placed.where(F.col("cell").isin(list(level))).groupBy("cell").agg(F.sum("size").alias("size"), *ends).collect():
            width = [(r[f"high{i}"] >> TEXT_BITS + ID_BITS) - (r[f"low{i}"] >> TEXT_BITS + ID_BITS) for i in range(dimensions)]
            i = max(range(dimensions), key=width.__getitem__)
            low, high, n = r[f"low{i}"], r[f"high{i}"] + 1, level[r.cell]
            cells[r.cell] = {
                "dimension": i, "low": low, "high": high, "step": -(-(high - low) // PARTS), "before": 0,
                "goal": r.size * (n // 2) / n, "tolerance": TOLERANCE * r.size / n,
            }
        _cuts(placed, keys, cells)
        tree |= {(c, level[c]): Split(x["dimension"], x["cut"]) for c, x in cells.items()}
        level = {f: n for c in cells for f, n in ((c, level[c] // 2), (c + level[c] // 2, level[c] - level[c] // 2))}
    return tree


def number_within(rows: DataFrame, group: str) -> DataFrame:
    """``rows`` with ``slot``, a gapless number from 0 within each group.

    The rows are numbered within the piece of the table they came from, then
    moved by what earlier pieces hold, so that no task sees a whole group.
    """
    earlier = Window.partitionBy(group).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(group, "piece").agg(F.count("*").alias("n"))
    moved = counts.select(group, "piece", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("moved"))
    numbered = rows.withColumn("slot", F.row_number().over(Window.partitionBy(group, "piece").orderBy("row")) - 1)
    return numbered.join(moved, [group, "piece"]).withColumn("slot", F.col("slot") + F.col("moved")).drop("moved")


def assign_shards(docs: DataFrame, shards: int = 40, dimensions: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every document.

    Shards are near-equal in bytes: they differ by a few documents' sizes. Only
    rows that agree in text and id are never parted. A null text has no bytes,
    and a null in a dimension comes before all values. Repeated rows are placed
    like others. With fewer documents than shards, some shards stay empty; an
    empty table gives no rows.
    """
    columns = [k.alias(f"key{i}") for i, k in enumerate(dimension_keys(docs, dimensions))]
    rows = stage(docs.select(
        "doc_id", text_size().alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), *columns,
        F.spark_partition_id().alias("piece"), F.monotonically_increasing_id().alias("row"),
    ), "shard-rows")
    tree = grow_tree(rows, len(dimensions), shards)
    shard = shard_column(tree, [F.col(f"key{i}") for i in range(len(dimensions))], 0, shards)
    placed = rows.select("doc_id", "size", "text_crc32", "piece", "row", shard.alias("shard"))
    return number_within(placed, "shard").select("doc_id", "size", "text_crc32", "shard", "slot")


def write_shards(docs: DataFrame, path: str, shards: int = 40, dimensions: tuple[str, ...] = DIMENSIONS) -> None:
    """Writes the documents as Parquet, one folder ``shard=N`` for each shard."""
    keys = dimension_keys(docs, dimensions)
    rows = stage(docs.select(text_size().alias("size"), *[k.alias(f"key{i}") for i, k in enumerate(keys)]), "shard-rows")
    tree = grow_tree(rows, len(dimensions), shards)
    docs.withColumn("shard", shard_column(tree, keys, 0, shards)).write.partitionBy("shard").parquet(path)


def sharding_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes."""
    return assign_shards(read_documents(spark, tables_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"),
    )

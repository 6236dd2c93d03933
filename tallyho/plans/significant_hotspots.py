"""Map cells where incidents gather more than chance explains.

Each cell is judged with its eight neighbours by the Getis-Ord statistic: how many
standard deviations its neighbourhood lies above what cells drawn at random would
hold. As many cells are tested at once, the Benjamini-Hochberg rule sets the level
so that at most a given share of the cells reported are expected to be false finds.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.functions import incidents as I
from tallyho.operators.spatial import grid_cell
from tallyho.session import stage
from tallyho.sources.tables import read_table

DEFAULT_CELL_FT = 1000.0
DEFAULT_FALSE_SHARE = 0.05
# The continued fraction below is exact to double precision from this z on.
LEAST_Z = 1.6
FRACTION_TERMS = 300


def normal_tail(z: Column) -> Column:
    """The chance that a standard normal value exceeds ``z``, for z of at least 1.6; 1 below and for null.

    Laplace's continued fraction: density(z) / (z + 1/(z + 2/(z + 3/(z + ...)))).
    """
    fraction = F.aggregate(F.sequence(F.lit(FRACTION_TERMS), F.lit(1)), F.lit(0.0), lambda tail, k: k / (z + tail))
    density = F.exp(-z * z / 2) / math.sqrt(2 * math.pi)
    return F.when(z >= LEAST_Z, density / (z + fraction)).otherwise(1.0)


def neighbourhood_scores(cells: DataFrame) -> DataFrame:
    """``z`` of each cell (cell_x, cell_y, n) with its neighbours; null where it is not defined."""
    m, mean, deviation = cells.agg(F.count(F.lit(1)), F.avg("n"), F.stddev_pop("n")).first()
    around = F.array(*[
        F.struct((F.col("cell_x") + dx).alias("cell_x"), (F.col("cell_y") + dy).alias("cell_y"))
        for dx in (-1, 0, 1) for dy in (-1, 0, 1)
    ])
    sums = cells.select("n", F.inline(around)).groupBy("cell_x", "cell_y").agg(F.count(F.lit(1)).alias("w"), F.sum("n").alias("t"))
    w = F.col("w")
    spread = F.lit(deviation or 0.0) * F.sqrt((m * w - w * w) / F.lit(max(m - 1, 1)))
    z = F.when(spread > 0, (F.col("t") - w * F.lit(mean)) / spread)
    return cells.join(sums, ["cell_x", "cell_y"]).select("cell_x", "cell_y", "n", z.alias("z"))


def significant_hotspots(lines: DataFrame, cell_ft: float = DEFAULT_CELL_FT,
                         false_share: float = DEFAULT_FALSE_SHARE) -> DataFrame:
    """The significant cells, with their own number of incidents and their score (cell_x, cell_y, n, z).

    Equal lines are one incident. The Benjamini-Hochberg level is the greatest p
    with p <= false_share * rank / cells. It is found without ranking all cells in
    one place: starting from false_share, the level is lowered to what the number
    of cells within it allows, until that number stays the same.
    """
    cells = stage(
        I.records(lines.select("line").distinct())
        .groupBy(grid_cell(F.col("x"), cell_ft).alias("cell_x"), grid_cell(F.col("y"), cell_ft).alias("cell_y"))
        .agg(F.count(F.lit(1)).alias("n")),
        "hotspot_cells",
    )
    m = cells.count()
    # Without a single cell there is no mean to compare with.
    if m == 0:
        return cells.withColumn("z", F.lit(0.0))
    scored = stage(neighbourhood_scores(cells).withColumn("p", normal_tail(F.col("z"))), "hotspot_scores")
    within, level = m, false_share
    while (fewer := scored.where(F.col("p") <= level).count()) < within:
        within, level = fewer, false_share * fewer / m
    return scored.where(F.col("p") <= level).drop("p")


def significant_hotspots_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return significant_hotspots(read_table(spark, tables_dir, "incident_lines"))

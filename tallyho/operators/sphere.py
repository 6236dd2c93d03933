"""The nearest places on the sphere, found in grid cells that grow until enough are near.

Points and places are put on a grid in space. A point meets only the places of
its own and the adjacent cells, so all places nearer than a cell is wide are
seen. For that, points are copied to the cells around them. Where they far
outnumber the places, the places are copied instead, and only to cells with
points. Points that have too few places go on to wider cells. The first width
follows from how many places there are.

All joins are merge joins: staged tables are small as files and many times
larger as rows, so Spark would often choose to gather one of them on the driver.
"""

from __future__ import annotations

from functools import reduce
from itertools import product
from math import ceil, pi, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyho.session import stage

WIDEN = 4
# About as many cells around a position are crossed by the sphere.
AROUND = 18
# The points of a crowded cell are dealt out in slices of this many points at most, so that no task holds them all.
SLICE_POINTS = 100_000
# Distances equal in these decimals (some thousandths of a millimetre on Earth) are ties, whatever the rounding of sines.
DIGITS = 12
_DIAMETER = 2.0


def _position() -> Column:
    lat, lon = F.radians("lat"), F.radians("lon")
    return F.array(F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))


def _around(position: Column, width: float) -> Column:
    """The cells around a position that the sphere passes through."""
    cells = F.array(*(_cell(position, width, s) for s in product((-1, 0, 1), repeat=3)))
    # A cell's corners are half its diagonal from its centre; the rest is for rounding.
    reach = width * sqrt(3) / 2 + 1e-9

    def crossed(cell: Column) -> Column:
        centre = F.sqrt(reduce(lambda a, b: a + b, (F.pow((cell[f"c{i}"] + 0.5) * width, F.lit(2)) for i in range(3))))
        return F.abs(centre - 1) <= reach

    return F.explode(F.filter(cells, crossed))


def _cell(position: Column, width: float, shift: tuple[int, int, int] = (0, 0, 0)) -> Column:
    return F.struct(*((F.floor(position[i] / width) + shift[i]).alias(f"c{i}") for i in range(3)))


def _meet(points: DataFrame, places: DataFrame, width: float, on: tuple[str, ...], n_points: int, n_places: int) -> DataFrame:
    """Each point with the places of its own and the adjacent cells."""
    at, place_at = F.col("_at"), F.col("_place_at")
    if n_points <= AROUND * n_places:
        there = places.withColumn("_cell", _cell(place_at, width))
        return points.withColumn("_cell", _around(at, width)).join(there.hint("merge"), ["_cell", *on])
    dealt = points.withColumns({"_cell": _cell(at, width), "_slice": F.col("_point") % ceil(n_points / SLICE_POINTS)})
    taken = dealt.select("_cell", "_slice", *on).distinct()
    there = places.withColumn("_cell", _around(place_at, width)).join(taken.hint("merge"), ["_cell", *on])
    return dealt.join(there.hint("merge"), ["_cell", "_slice", *on])


def nearest_on_sphere(
    points: DataFrame, places: DataFrame, order: list[str], k: int = 1, on: tuple[str, ...] = (), apart: tuple[str, ...] = ()
) -> DataFrame:
    """Each row of ``points`` with its ``k`` nearest places, or all if there are fewer.

    Both sides have lat and lon in degrees. Only places equal in the ``on``
    columns count, and none that equals the point in all ``apart`` columns. Ties
    in distance go by the ``order`` columns of places. Added columns: ``place``, a
    struct of the place's columns; ``distance``, the angle between them in
    radians; and ``rank`` from 1. Rows without lat or lon take no part.
    """
    located = "lat is not null and lon is not null"
    left = stage(points.where(located).withColumns({"_point": F.monotonically_increasing_id(), "_at": _position()}), "points")
    known = places.where(located)
    known = stage(known.select(F.struct(*known.columns).alias("place"), _position().alias("_place_at"), *on), "places")
    n, n_known = known.select("place.lat", "place.lon").distinct().count(), known.count()
    width, found = sqrt(4 * pi * k / max(n, 1)), []
    by_distance = Window.partitionBy("_point").orderBy("_chord", *(f"place.{c}" for c in order))
    gap = reduce(lambda a, b: a + b, ((F.col("_at")[i] - F.col("_place_at")[i]) ** 2 for i in range(3)))
    own = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"place.{c}")) for c in apart), F.lit(bool(apart)))
    while True:
        met = _meet(left, known, width, on, left.count(), n_known).where(~own)
        near = met.select("_point", *points.columns, "place", F.round(F.sqrt(gap), DIGITS).alias("_chord"))
        if width <= _DIAMETER:
            near = near.where(F.col("_chord") <= width)
        near = near.withColumn("rank", F.row_number().over(by_distance)).where(F.col("rank") <= k)
        if width > _DIAMETER:
            found.append(near)
            break
        enough = F.max("rank").over(Window.partitionBy("_point")) == k
        near = stage(near.withColumn("_enough", enough).where("_enough").drop("_enough"), "nearest")
        found.append(near)
        left = stage(left.join(near.where("rank = 1").select("_point").hint("merge"), "_point", "left_anti"), "points")
        width *= WIDEN
    angle = 2 * F.asin(F.least(F.col("_chord") / 2, F.lit(1.0)))
    return reduce(DataFrame.unionByName, found).select(*points.columns, "place", angle.alias("distance"), "rank")

"""Spatial operators on planar coordinates in feet, built from equi-joins on grid
cells so that no step pairs every point with every centre."""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.functions.incidents import METRES_PER_FOOT, distance_m

# Relative slack on cell ranges, so rounding never loses a point on a boundary.
_SLACK = 1e-9


def grid_cell(v: Column, cell_ft: float) -> Column:
    return F.floor(v / F.lit(cell_ft)).cast("long")


def radius_pairs(points: DataFrame, centres: DataFrame, cell_ft: float = 1000.0) -> DataFrame:
    """Pairs of a point and a centre at most the centre's radius apart.

    ``points`` needs x and y; ``centres`` needs centre_id, cx, cy and radius_m.
    Each centre is copied to the grid cells its radius' bounding box touches and
    each point looks only in its own cell, so a pair is produced once and the
    work grows with the number of true neighbours.
    Result: the point's columns, centre_id and distance_m.
    """
    reach = F.col("radius_m") / METRES_PER_FOOT * (1 + _SLACK)
    expanded = (
        centres.select(
            "centre_id", "cx", "cy", "radius_m",
            F.explode(F.sequence(grid_cell(F.col("cx") - reach, cell_ft),
                                 grid_cell(F.col("cx") + reach, cell_ft))).alias("gx"),
            reach.alias("_reach"),
        )
        .select(
            "centre_id", "cx", "cy", "radius_m", "gx",
            F.explode(F.sequence(grid_cell(F.col("cy") - F.col("_reach"), cell_ft),
                                 grid_cell(F.col("cy") + F.col("_reach"), cell_ft))).alias("gy"),
        )
    )
    located = points.withColumn("gx", grid_cell(F.col("x"), cell_ft)).withColumn("gy", grid_cell(F.col("y"), cell_ft))
    pairs = located.join(expanded, ["gx", "gy"])
    d = distance_m(F.col("x"), F.col("y"), F.col("cx"), F.col("cy"))
    return pairs.withColumn("distance_m", d).where(F.col("distance_m") <= F.col("radius_m")).drop(
        "gx", "gy", "cx", "cy", "radius_m"
    )


def nearest_centre(points: DataFrame, centres: DataFrame) -> DataFrame:
    """``points`` with the nearest centre as centre_id and distance_m; ties go to
    the smallest centre_id. Without centres there are no rows.

    ``centres`` is a catalogue of places, which is read whole and becomes a
    constant of the plan. Every point is compared with each centre inside one
    projection, so nothing is joined or shuffled, and neither a far point nor
    a crowd at one place changes the work for a point.
    """
    found = centres.select("centre_id", "cx", "cy").collect()
    if not found:
        return points.select("*", F.lit(None).cast("long").alias("centre_id"), F.lit(None).cast("double").alias("distance_m")).limit(0)
    places = F.array(*[F.struct(F.lit(c.cx).alias("cx"), F.lit(c.cy).alias("cy"), F.lit(c.centre_id).cast("long").alias("c")) for c in found])
    options = F.transform(places, lambda p: F.struct(distance_m(F.col("x"), F.col("y"), p["cx"], p["cy"]).alias("d"), p["c"].alias("c")))
    return points.withColumn("_best", F.array_min(options)).select(
        "*", F.col("_best.c").alias("centre_id"), F.col("_best.d").alias("distance_m")
    ).drop("_best")


# Points are put on a grid whose cells are a little over half the link distance
# wide: all points of a cell are then linked, and a linked pair is at most two
# cells apart in each direction.
_CELL_WIDEN = 1e-4
# Up to this cell number the rounding of x / cell stays far below the widening
# above, and a cell holds only points linked to each other. Farther out each
# point is a node of its own.
_MAX_CELL = 2.0 ** 30
# Neighbour offsets looked at from each cell, half the 5 x 5 block, so each
# pair of cells is tested once.
_FORWARD = [(dx, dy) for dx in range(0, 3) for dy in range(-2, 3) if dx > 0 or dy > 0]
# Far out a rounded cell number may be one more off.
_AROUND = [(dx, dy) for dx in range(-3, 4) for dy in range(-3, 4)]


def _length(dx: Column, dy: Column) -> Column:
    return F.sqrt(dx * dx + dy * dy)


def _box_gap(a: tuple[Column, Column, Column, Column], b: tuple[Column, Column, Column, Column]) -> Column:
    """Distance between two boxes (x0, x1, y0, y1); no two of their points are nearer, also as computed."""
    zero = F.lit(0.0)
    return _length(F.greatest(a[0] - b[1], b[0] - a[1], zero), F.greatest(a[2] - b[3], b[2] - a[3], zero))


def _box(name: str) -> tuple[Column, Column, Column, Column]:
    return tuple(F.col(f"{name}.{side}") for side in ("x0", "x1", "y0", "y1"))


def neighbour_cells(points: DataFrame, link_ft: float) -> DataFrame:
    """Pairs of neighbouring cells that are linked, or may be (ax, ay, bx, by, a, b, linked).

    ``points`` has x, y and its cell gx, gy. Of each cell, the point farthest
    toward the other cell is tried. If these two are not linked, the cells may
    still be, unless the boxes around their points (``a`` and ``b``) are too far apart.
    """
    from tallyho.session import stage

    def farthest(sign: int) -> Column:
        return F.array(*[
            F.max_by(F.struct("x", "y"), F.col("x") * (sign * dx // gcd(dx, dy)) + F.col("y") * (sign * dy // gcd(dx, dy))) for dx, dy in _FORWARD
        ])

    cells = stage(
        points.groupBy("gx", "gy").agg(
            F.struct(F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1")).alias("box"),
            farthest(1).alias("ahead"), farthest(-1).alias("behind"),
        ),
        "cells",
    )
    ahead = F.array(*[
        F.struct((F.col("gx") + dx).alias("bx"), (F.col("gy") + dy).alias("by"), F.col("ahead")[i].alias("p"), F.lit(i).alias("i"))
        for i, (dx, dy) in enumerate(_FORWARD)
    ])
    first = cells.select(F.col("gx").alias("ax"), F.col("gy").alias("ay"), F.col("box").alias("a"), F.inline(ahead))
    second = cells.select(F.col("gx").alias("bx"), F.col("gy").alias("by"), F.col("box").alias("b"), "behind")
    q = F.col("behind")[F.col("i")]
    return first.join(second.hint("merge"), ["bx", "by"]).select(
        "ax", "ay", "bx", "by", "a", "b", (_length(F.col("p.x") - q["x"], F.col("p.y") - q["y"]) <= F.lit(float(link_ft))).alias("linked")
    ).where(F.col("linked") | (_box_gap(_box("a"), _box("b")) <= F.lit(float(link_ft))))


def _linked_cells(points: DataFrame, link_ft: float) -> DataFrame:
    """All linked pairs of neighbouring cells (ax, ay, bx, by).

    Points are compared only for the pairs that :func:`neighbour_cells` leaves
    open, and of these only the points near enough to the other cell's box.
    """
    from tallyho.session import stage

    pairs, key = stage(neighbour_cells(points, link_ft), "neighbour-cells"), ["ax", "ay", "bx", "by"]
    open_pairs = pairs.where("not linked")

    def facing(own: str, other: str) -> DataFrame:
        x, y = F.col("x"), F.col("y")
        located = points.select(F.col("gx").alias(f"{own}x"), F.col("gy").alias(f"{own}y"), "x", "y")
        return open_pairs.join(located.hint("merge"), [f"{own}x", f"{own}y"]).where(
            _box_gap((x, x, y, y), _box(other)) <= F.lit(float(link_ft))
        ).select(*key, x.alias(f"{own}_x"), y.alias(f"{own}_y"))

    gap = _length(F.col("a_x") - F.col("b_x"), F.col("a_y") - F.col("b_y"))
    compared = facing("a", "b").join(facing("b", "a").hint("merge"), key).where(gap <= F.lit(float(link_ft)))
    return pairs.where("linked").select(*key).unionByName(compared.select(*key).distinct())


def proximity_clusters(points: DataFrame, link_ft: float) -> DataFrame:
    """Single-linkage clusters: connected components of the points at most
    ``link_ft`` apart.

    ``points`` has x and y in feet; repeated points count once. A grid cell of
    side ``link_ft / 2`` (slightly widened) holds only points linked to each
    other, so a cell is one node of the graph and no pairs within a cell are
    ever formed. Each cell meets the 12 cells ahead of it in the 5 x 5 block
    around it. Nearly all crowded neighbours are linked by their outermost
    points, so the work follows the number of cells and not the crowd in them;
    points are compared only where that leaves it open. The cells' components come from :func:`tallyho.operators.components.connected_components`.
    Points over 2^30 cells from the origin are nodes themselves and look all
    around; points whose coordinates are not finite are linked to none. The distinct
    points with their cells are staged once, as every later step reads them.

    Result: x, y, cluster_x and cluster_y (the smallest point of the cluster by
    x, then y) and n_points, the cluster's number of points.
    """
    from tallyho.operators.components import connected_components
    from tallyho.session import stage

    pts = points.select("x", "y").where(F.col("x").isNotNull() & F.col("y").isNotNull()).distinct()
    if link_ft <= 0:
        return pts.select("x", "y", F.col("x").alias("cluster_x"), F.col("y").alias("cluster_y"),
                          F.lit(1).cast("long").alias("n_points"))
    cell = link_ft / 2 * (1 + _CELL_WIDEN)
    # Cell numbers are whole doubles: exact on the grid, and without overflow beyond it.
    gx, gy = (F.col(c) / F.lit(cell) for c in ("x", "y"))
    far = ~((F.abs(gx) < _MAX_CELL) & (F.abs(gy) < _MAX_CELL))
    gridded = stage(
        pts.select("x", "y", far.alias("far"), *[
            F.when(F.abs(g) < _MAX_CELL, F.floor(g).cast("double")).otherwise(F.rint(g)).alias(name) for g, name in ((gx, "gx"), (gy, "gy"))
        ]).withColumn("node", F.when(F.col("far"), F.struct("x", "y", "far")).otherwise(
            F.struct(F.col("gx").alias("x"), F.col("gy").alias("y"), "far")
        )),
        "proximity_clusters",
    )

    around = F.array(*[F.struct((F.col("gx") + dx).alias("gx"), (F.col("gy") + dy).alias("gy")) for dx, dy in _AROUND])
    probes = gridded.where("far").select(F.col("x").alias("px"), F.col("y").alias("py"), F.col("node").alias("src"), F.inline(around))
    far_links = (
        probes.join(gridded, ["gx", "gy"])
        .where(_length(F.col("px") - F.col("x"), F.col("py") - F.col("y")) <= F.lit(float(link_ft)))
        .select("src", F.col("node").alias("dst"))
    )

    def cell_node(name: str) -> Column:
        return F.struct(F.col(f"{name}x").alias("x"), F.col(f"{name}y").alias("y"), F.lit(False).alias("far"))

    near_links = _linked_cells(gridded.where("not far"), link_ft).select(cell_node("a").alias("src"), cell_node("b").alias("dst"))
    links = near_links.unionByName(far_links)
    labels = connected_components(links)
    labelled = gridded.join(labels.hint("merge"), "node", "left").select(
        "x", "y", F.coalesce("component", "node").alias("component")
    )
    clusters = labelled.groupBy("component").agg(
        F.min(F.struct("x", "y")).alias("_low"), F.count(F.lit(1)).alias("n_points")
    )
    return labelled.join(clusters, "component").select(
        "x", "y", F.col("_low.x").alias("cluster_x"), F.col("_low.y").alias("cluster_y"), "n_points"
    )

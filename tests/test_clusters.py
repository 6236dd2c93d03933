"""Proximity clusters and connected components against brute force."""

import math
import random

from tallyho.operators.components import connected_components
from tallyho.operators.spatial import neighbour_cells, proximity_clusters
from tallyho.plans import incidents
from tests.conftest import data_dir


def union_find_clusters(points, link):
    pts = sorted(set(points))
    parent = list(range(len(pts)))

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for i in range(len(pts)):
        for j in range(i + 1, len(pts)):
            dx, dy = pts[i][0] - pts[j][0], pts[i][1] - pts[j][1]
            if math.sqrt(dx * dx + dy * dy) <= link:
                parent[find(i)] = find(j)
    groups = {}
    for i in range(len(pts)):
        groups.setdefault(find(i), []).append(pts[i])
    out = {}
    for members in groups.values():
        low = min(members)
        for p in members:
            out[p] = (low[0], low[1], len(members))
    return out


def run(spark, points, link):
    df = spark.createDataFrame(points, "x double, y double")
    return {(r.x, r.y): (r.cluster_x, r.cluster_y, r.n_points) for r in proximity_clusters(df, link).collect()}


def test_hand_built_points(spark):
    points = [
        (0.0, 0.0), (100.0, 0.0), (200.0, 0.0), (300.0, 0.0),  # a chain of links exactly 100 apart
        (300.0, 0.0), (300.0, 0.0),  # repeats count once
        (0.0, 400.0), (0.0, 500.0000001),  # just too far apart
        (-50.0, -50.0), (-120.0, -120.0),  # negative coordinates, 98.99 apart
        (1000.0, 1000.0),  # alone
        (1e300, 5.0), (1e300, 6.0),  # beyond the grid, yet only 1 apart
        (1e12, 5.0), (1e12, 6.0), (1e12 + 90, 6.0), (1e12 + 300, 6.0),
        (5e17, 0.0), (5e17 + 64, 0.0), (5e17 + 256, 0.0), (-3e20, 7.0), (-3e20 + 65536, 7.0),
        (float("inf"), 1.0),
    ]
    edge = 2.0**30 * 50 * 1.0001  # where points become nodes of their own
    points += [(edge - 40, 0.0), (edge + 40, 0.0), (edge + 130, 0.0), (edge - 130, 0.0), (0.5, edge - 1), (0.5, edge + 98)]
    got = run(spark, points, 100.0)
    expected = union_find_clusters([p for p in points if math.isfinite(p[0])], 100.0)
    expected[float("inf"), 1.0] = (float("inf"), 1.0, 1)
    assert got == expected
    assert got[(300.0, 0.0)] == (-120.0, -120.0, 6)


def test_random_points_match_union_find(spark):
    rng = random.Random(7)
    points = [(rng.uniform(0, 3000), rng.uniform(-2000, 0)) for _ in range(600)]
    points += [(round(x, 0), round(y, 0)) for x, y in points[:100]]
    assert run(spark, points, 90.0) == union_find_clusters(points, 90.0)


def test_crowded_cells_are_linked_without_comparing_their_points(spark):
    """Twenty thousand points in 36 cells would be over a hundred million pairs."""
    rng = random.Random(5)
    points = [(rng.uniform(0, 300), rng.uniform(0, 300)) for _ in range(20_000)]
    cells = [(x, y, float(x // 50), float(y // 50)) for x, y in points]
    pairs = neighbour_cells(spark.createDataFrame(cells, "x double, y double, gx double, gy double"), 100.0).collect()
    assert len(pairs) == sum(abs(a - c) <= 2 and abs(b - d) <= 2 for a in range(6) for b in range(6) for c in range(6) for d in range(6) if (a, b) < (c, d))
    assert all(p.linked for p in pairs)


def test_crowds_that_just_miss_or_meet(spark):
    """Outermost points too far apart, while others of the same cells are linked or not."""
    crowd = [(i / 10, j * 2.0) for i in range(5) for j in range(10)]
    apart = [(x + 101, y) for x, y in crowd]
    meets = [(0.0, 1000.0), (3.0, 1049.0), (10.0, 1020.0), (110.0, 1020.0), (113.0, 1001.0), (112.0, 1048.0)]
    points = crowd + apart + meets
    assert run(spark, points, 100.0) == union_find_clusters(points, 100.0)


def test_components_of_a_random_graph(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(300)]
    edges += [(i, i + 1) for i in range(1000, 1300)]  # a long path
    parent = {}

    def find(a):
        parent.setdefault(a, a)
        while parent[a] != a:
            a = parent[a]
        return a

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for a, b in edges if a != b for n in (a, b)}
    expected = {frozenset(m for m in nodes if find(m) == find(n)) for n in nodes}
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {}
    for r in connected_components(df).collect():
        got.setdefault(r.component, set()).add(r.node)
    assert {frozenset(v) for v in got.values()} == expected
    assert all(label in members for label, members in got.items())


def test_incident_clusters_match_union_find(spark):
    d = data_dir("odd")
    rows = incidents.incident_proximity_clusters_query(spark, d).collect()
    got = {(r.x, r.y): (r.cluster_x, r.cluster_y, r.n_points) for r in rows}
    assert len(got) == len(rows)
    assert got == union_find_clusters(list(got), incidents.DEFAULT_LINK_FT)

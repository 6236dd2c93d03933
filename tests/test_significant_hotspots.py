"""Significant cells against a plain reading of the rule, with the exact normal tail."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyho.functions import incidents as I
from tallyho.plans.significant_hotspots import normal_tail, significant_hotspots, significant_hotspots_query
from tallyho.sources.tables import read_table
from tests.conftest import data_dir


def expected_cells(points, cell=1000.0, share=0.05):
    n = Counter((math.floor(x / cell), math.floor(y / cell)) for x, y in points)
    m, mean = len(n), len(points) / len(n)
    deviation = math.sqrt(sum((v - mean) ** 2 for v in n.values()) / m)
    found = []
    for (x, y), own in n.items():
        near = [n[x + i, y + j] for i in (-1, 0, 1) for j in (-1, 0, 1) if (x + i, y + j) in n]
        w = len(near)
        spread = deviation * math.sqrt((m * w - w * w) / (m - 1)) if m > 1 else 0
        z = (sum(near) - w * mean) / spread if spread else None
        found.append((1.0 if z is None else math.erfc(z / math.sqrt(2)) / 2, x, y, own, z))
    found.sort(key=lambda c: c[:3])
    last = max((i for i, c in enumerate(found, 1) if c[0] <= share * i / m), default=0)
    return {c[1:4]: c[4] for c in found if last and c[0] <= found[last - 1][0]}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_matches_a_plain_reading(spark, folder):
    tables = data_dir(folder)
    points = [(r.x, r.y) for r in I.records(read_table(spark, tables, "incident_lines").select("line").distinct()).collect()]
    expected = expected_cells(points)
    got = {(r.cell_x, r.cell_y, r.n): r.z for r in significant_hotspots_query(spark, tables).collect()}
    assert expected
    assert got == {k: pytest.approx(z) for k, z in expected.items()}


def test_normal_tail(spark):
    zs = [1.6, 1.7, 2.0, 3.5, 8.0, 30.0]
    got = spark.createDataFrame([(z,) for z in zs], "z double").select(normal_tail(F.col("z"))).collect()
    assert [r[0] for r in got] == [pytest.approx(math.erfc(z / math.sqrt(2)) / 2, rel=1e-12) for z in zs]


def test_even_places_and_none(spark):
    # Made-up export lines, one incident in each of 30 cells: nothing stands out.
    rows = [("\t".join([str(1000 * i), "5", "", "", "THEFT", "", str(i), "", ""]),) for i in range(30)]
    lines = spark.createDataFrame(rows, "line string")
    assert significant_hotspots(lines).collect() == []
    assert significant_hotspots(lines.limit(1)).collect() == []
    assert significant_hotspots(lines.limit(0)).collect() == []

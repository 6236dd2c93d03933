"""k-means hot spots: a converged result is a fixed point of Lloyd's step."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyho.plans import hotspots
from tests.conftest import data_dir


def brute_force_step(locations, centres):
    xy = np.array([(x, y) for x, y, _ in locations])
    w = np.array([w for _, _, w in locations])
    c = np.array(centres)
    d = ((xy[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    nearest = d.argmin(axis=1)
    means = [np.average(xy[nearest == i], axis=0, weights=w[nearest == i]) for i in range(len(c))]
    counts = [int(w[nearest == i].sum()) for i in range(len(c))]
    return np.array(means), counts


def test_centres_are_weighted_means_of_their_nearest_locations(spark):
    lines = spark.read.parquet(f"{data_dir('sf0.01')}/incident_lines.parquet")
    rows = hotspots.hotspot_kmeans(lines, k=5, tol_ft=1e-6).collect()
    locations = [(r.x, r.y, r.weight) for r in hotspots.weighted_locations(lines).collect()]
    centres = [(r.centre_x, r.centre_y) for r in rows]
    means, counts = brute_force_step(locations, centres)
    assert np.allclose(means, np.array(centres), atol=1e-3)
    assert counts == [r.n_incidents for r in rows]
    assert sum(counts) == sum(w for _, _, w in locations)
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    assert all(a.n_incidents >= b.n_incidents for a, b in zip(rows, rows[1:]))


def test_hand_built_blobs(spark):
    # Made-up export lines: three groups of points, a header, a bad coordinate and a short line.
    def line(x, y):
        return "\t".join([str(x), str(y), "2020-01-01T00:00:00", "addr", "THEFT", "z", "c", "37", "-122"])

    pts = [(0, 0), (2, 0), (0, 2), (2, 2), (2, 2),
           (1000, 1000), (1002, 1000), (5000, 0)]
    rows = [(line(x, y),) for x, y in pts]
    rows += [("x\ty\ta\tb\tc\td\te\tf\tg",), ("abc\t1\ta\tb\tc\td\te\tf\tg",), ("1\t2\t3",)]
    lines = spark.createDataFrame(rows, "line string").withColumn("file", F.lit("f"))
    got = hotspots.hotspot_kmeans(lines, k=3).collect()
    by_rank = [(r.centre_x, r.centre_y, r.n_incidents, r.n_locations) for r in got]
    assert by_rank[0] == pytest.approx((1.2, 1.2, 5, 4))
    rest = sorted(by_rank[1:])
    assert rest[0] == pytest.approx((1001.0, 1000.0, 2, 2))
    assert rest[1] == pytest.approx((5000.0, 0.0, 1, 1))


def test_no_records_give_no_centres(spark):
    lines = spark.createDataFrame([("x\ty\ta\tb\tc\td\te\tf\tg",)], "line string")
    got = hotspots.hotspot_kmeans(lines, k=3)
    assert got.collect() == []
    assert got.columns == ["rank", "centre_x", "centre_y", "n_incidents", "n_locations", "mean_distance_ft"]


def test_fewer_locations_than_centres(spark):
    # Made-up export lines at two places, one of them twice.
    def line(x, y):
        return "\t".join([str(x), str(y), "2020-01-01T00:00:00", "addr", "THEFT", "z", "c", "37", "-122"])

    lines = spark.createDataFrame([(line(0, 0),), (line(0, 0),), (line(10, 0),)], "line string")
    got = [(r.rank, r.centre_x, r.centre_y, r.n_incidents) for r in hotspots.hotspot_kmeans(lines, k=5).collect()]
    assert got == [(1, 0.0, 0.0, 2), (2, 10.0, 0.0, 1)]

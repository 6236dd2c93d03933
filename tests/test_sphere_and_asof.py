"""The nearest places and the latest readings against looking at all of them."""

import datetime as dt
import random
from math import asin, cos, radians, sin, sqrt

import pytest

from tallyho.operators import sphere
from tallyho.operators.asof import latest_reading
from tallyho.operators.sphere import nearest_on_sphere


def angle(p, q):
    (a, b), (c, d) = map(radians, p), map(radians, q)
    return 2 * asin(min(1.0, sqrt(sin((c - a) / 2) ** 2 + cos(a) * cos(c) * sin((d - b) / 2) ** 2)))


@pytest.mark.parametrize("k", [1, 4])
def test_nearest_places_everywhere_on_the_sphere(spark, k):
    """With a crowd of places, poles, the date line, places at one spot, own places and a group of too few."""
    rng = random.Random(k)
    spots = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    spots += [(48 + rng.random() / 50, 11 + rng.random() / 50) for _ in range(150)] + [(90.0, 0.0), (-90.0, 50.0), (0.0, 180.0), (0.0, -180.0), spots[0]]
    places = [(i, *p, "b" if i % 50 == 0 else "a") for i, p in enumerate(spots)]
    points = [(1000 + i, *p, "ab"[i % 2]) for i, p in enumerate(spots[::5] + [(0.0, 179.9), (89.9, 170.0), (47.0, 11.0)])] + places[:40]
    schema = "id long, lat double, lon double, kind string"
    odd = spark.createDataFrame([(1, None, 1.0, "a"), (2, 1.0, None, "b")], schema)
    got = nearest_on_sphere(
        spark.createDataFrame(points, schema).union(odd), spark.createDataFrame(places, schema).union(odd), ["id"], k, on=("kind",), apart=("id",)
    ).select("id", "rank", "place.id", "distance").collect()
    found = {(r[0], r[1]): (r[2], r[3]) for r in got}
    assert len(found) == len(got)
    expected = {}
    for i, lat, lon, kind in points:
        near = sorted((round(angle((lat, lon), q[1:3]), 12), q[0]) for q in places if q[3] == kind and q[0] != i)[:k]
        expected |= {(i, rank): (place, pytest.approx(d, abs=1e-7)) for rank, (d, place) in enumerate(near, 1)}
    assert found == expected


def test_nearest_places_are_never_gathered_on_the_driver(spark, capsys):
    """Points are copied to many cells, so even few of them as a file can fill the driver."""
    points = spark.range(300).selectExpr("id", "id % 90 * 1.0 lat", "id * 1.0 - 150 lon")
    nearest_on_sphere(points, points, ["id"], 2, apart=("id",)).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan
    assert "Broadcast" not in plan


@pytest.mark.parametrize("k", [1, 3])
def test_crowded_points_are_not_copied_to_cells(spark, monkeypatch, k):
    """Many points in one town, repeated ones and some far away, with few places."""
    rng = random.Random(k)
    places = [(i, rng.uniform(-80, 80), rng.uniform(-180, 180), "ab"[i % 2]) for i in range(12)] + [(20 + i, 40.4 + i / 100, -80.0, "a") for i in range(4)]
    points = [(100 + i, 40.4 + rng.random() / 10, -80 + rng.random() / 10, "ab"[i % 2]) for i in range(400)]
    points += [*points[:5], (7, -75.0, 10.0, "a"), (8, 90.0, 0.0, "b"), (9, 0.0, 180.0, "c"), (10, None, 1.0, "a")]
    plans, stage = [], sphere.stage

    def watched(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stage(df, name)

    monkeypatch.setattr(sphere, "stage", watched)
    monkeypatch.setattr(sphere, "SLICE_POINTS", 50, raising=False)
    schema = "id long, lat double, lon double, kind string"
    got = nearest_on_sphere(spark.createDataFrame(points, schema), spark.createDataFrame(places, schema), ["id"], k, on=("kind",)).select("id", "rank", "place.id").collect()
    expected = []
    for i, lat, lon, kind in points[:-1]:
        near = sorted((round(angle((lat, lon), q[1:3]), 12), q[0]) for q in places if q[3] == kind)[:k]
        expected += [(i, rank, place) for rank, (_, place) in enumerate(near, 1)]
    assert sorted(map(tuple, got)) == sorted(expected)
    first = next(p for p in plans if "Generate" in p)
    assert not any("Generate" in row and "_point#" in row for row in first.splitlines())


def test_latest_readings_across_stretches_of_time(spark):
    rng = random.Random(9)
    start = dt.datetime(2020, 1, 1)
    readings = [(rng.choice("aab"), start + dt.timedelta(hours=rng.randrange(0, 20_000, 7)), i) for i in range(300)]
    events = [(rng.choice("abc"), None if i == 3 else start + dt.timedelta(hours=rng.randrange(-500, 22_000)), i // 2) for i in range(300)]
    events += [(k, t, 999) for k, t, _ in readings[:20]]
    got = latest_reading(
        spark.createDataFrame(events, "key string, time timestamp_ntz, n int").selectExpr("key", "cast(time as timestamp) time", "n"),
        spark.createDataFrame(readings, "key string, time timestamp_ntz, v int").selectExpr("key", "cast(time as timestamp) time", "v"), ["key"],
    ).selectExpr("key", "cast(time as timestamp_ntz)", "n", "reading.v").collect()
    expected = []
    for key, time, n in events:
        before = [(t, v) for k, t, v in readings if k == key and time and t <= time]
        expected.append((key, time, n, max(before)[1] if before else None))
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)

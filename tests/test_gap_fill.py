"""Gap-filled temperature series: each prediction rule on hand-made records."""

import datetime as dt

import pytest

from tallyho.plans import gap_fill


def record(usaf, stamp, temp, quality="1", wban="99999"):
    # Made-up fixed-width record: 4 filler digits, station, date and time, filler, temperature, quality.
    return "0000" + usaf + wban + stamp + "0" * 60 + temp + quality


def test_each_rule(spark):
    lines = [
        record("000001", "200001010000", "+0100"),
        record("000001", "200001010200", "+0200"),
        record("000001", "200001010100", "+9999"),           # between two valid readings: 15.0
        record("000001", "200001010100", "+9999"),           # a repeated copy counts once
        record("000001", "200001010030", "+0300", "2"),      # rejected quality: 12.5
        record("000001", "200001012300", "+0050", "3"),      # a valid reading at the same instant: 7.0
        record("000001", "200001012300", "+0070"),
        record("000001", "200001020000", "+0090"),
        record("000001", "200001051700", "+9999"),           # no reading in that hour: month mean
        record("000001", "200002011200", "+9999"),           # no reading that month: nothing
        record("000002", "200001010000", "+9999"),           # a station with no valid reading
        record("000001", "200001010000", "+0100")[:80],      # short line: left out
    ]
    df = spark.createDataFrame([("f", line) for line in lines], "file string, line string")
    stations = spark.createDataFrame(
        [("000001", "99999", "ONE", "XX"), ("000001", "99999", "ONE", "XX")],
        "usaf string, wban string, station_name string, ctry string")
    rows = gap_fill.fill_gaps(df, stations).collect()
    got = sorted((r.usaf, r.obs_time.replace(tzinfo=None), r.quality, r.observed_c, r.filled_c, r.method,
                  r.station_name) for r in rows)
    t = dt.datetime
    month_mean = (10.0 + 20.0 + 7.0 + 9.0) / 4
    expected = sorted([
        ("000001", t(2000, 1, 1, 0, 0), "1", 10.0, 10.0, "observed", "ONE"),
        ("000001", t(2000, 1, 1, 2, 0), "1", 20.0, 20.0, "observed", "ONE"),
        ("000001", t(2000, 1, 1, 1, 0), "1", None, 15.0, "interpolated", "ONE"),
        ("000001", t(2000, 1, 1, 0, 30), "2", None, 12.5, "interpolated", "ONE"),
        ("000001", t(2000, 1, 1, 23, 0), "3", None, 7.0, "interpolated", "ONE"),
        ("000001", t(2000, 1, 1, 23, 0), "1", 7.0, 7.0, "observed", "ONE"),
        ("000001", t(2000, 1, 2, 0, 0), "1", 9.0, 9.0, "observed", "ONE"),
        ("000001", t(2000, 1, 5, 17, 0), "1", None, month_mean, "station_month_mean", "ONE"),
        ("000001", t(2000, 2, 1, 12, 0), "1", None, None, "none", "ONE"),
        ("000002", t(2000, 1, 1, 0, 0), "1", None, None, "none", None),
    ])
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g[:4] == e[:4] and g[5:] == e[5:]
        assert g[4] == pytest.approx(e[4]) if e[4] is not None else g[4] is None


def test_far_neighbours_fall_back_to_the_month_hour_mean(spark):
    lines = [
        record("000003", "200003011200", "+0100"),
        record("000003", "200003101200", "+0300"),
        record("000003", "200003051200", "+9999"),
    ]
    df = spark.createDataFrame([("f", line) for line in lines], "file string, line string")
    stations = spark.createDataFrame([], "usaf string, wban string, station_name string, ctry string")
    gap = [r for r in gap_fill.fill_gaps(df, stations).collect() if r.observed_c is None]
    assert [(r.filled_c, r.method) for r in gap] == [(20.0, "station_month_hour_mean")]

"""Hand-made weather and incident records: sentinels, quality codes, radius
boundaries, headers and malformed lines."""

import pytest
from pyspark.sql import functions as F

from tallyho import jobs
from tallyho.plans import incidents, weather

# Made-up fixed-width records: 15 zeros, year, 68 zeros, temperature, quality.
READINGS = [("1901", "+0022", "1"), ("1901", "-0011", "5"), ("1901", "+9999", "1"), ("1901", "+0500", "2"),
            ("1902", "-0078", "0"), ("1902", "-0005", "9"), ("1903", "+9999", "9"), ("1904", "-9999", "4"),
            ("1904", "00007", "1")]


def weather_df(spark, extra=()):
    lines = ["0" * 15 + y + "0" * 68 + t + q for y, t, q in READINGS] + list(extra)
    return spark.createDataFrame([("f", line) for line in lines], "file string, line string")


def test_yearly_extremes(spark):
    df = weather_df(spark)
    hi = {r.year: r.max_temperature for r in weather.max_temperature(df).collect()}
    lo = {r.year: r.min_temperature for r in weather.min_temperature(df).collect()}
    assert hi == {"1901": 22, "1902": -5, "1904": 7}
    assert lo == {"1901": -11, "1902": -78, "1904": -9999}


def test_malformed_weather_lines_are_skipped_or_fatal(spark, scratch):
    short = "0" * 15 + "1905" + "0" * 68 + "+001"
    bad = ["0" * 15 + "1905" + "0" * 68 + "  022" + "1", "0" * 15 + "1905" + "0" * 68 + "abcde" + "1", short]
    df = weather_df(spark, bad)
    assert "1905" not in {r.year for r in weather.max_temperature(df).collect()}
    path = scratch + "/in.parquet"
    df.write.parquet(path)
    with pytest.raises(Exception, match="malformed weather record"):
        jobs.max_temperature_job(spark, path, scratch + "/out", strict=True)
    jobs.max_temperature_job(spark, path, scratch + "/out2")
    written = sorted(r.value for r in spark.read.text(scratch + "/out2").collect())
    assert written == ["1901\t22", "1902\t-5", "1904\t7"]


# Made-up incident rows; field 3 says what each row tests.
INCIDENTS = [
    ["X", "Y", "-", "header", "Offense", "-", "-", "Lat", "Lon"],
    ["1354326.897", "411447.7828", "-", "centre", "AGGRAVATED ASSAULT", "-", "-", "40.4410", "-79.9560"],
    ["1354326.897", "411447.7828", "-", "same point", "Aggravated Assault", "-", "-", "40.4410", "-79.9560"],
    ["1355475.18", "411447.7828", "-", "inside both", "AGGRAVATED ASSAULT", "-", "-", "40.4410", "-79.9520"],
    ["1355475.19", "411447.7828", "-", "inside the metre rule only", "AGGRAVATED ASSAULT", "-", "-", "40.4410", "-79.9519"],
    ["1355475.20", "411447.7828", "-", "outside both", "AGGRAVATED ASSAULT", "-", "-", "40.4410", "-79.9518"],
    ["x", "y", "-", "header mid-file", "Offense", "-", "-", "Lat", "Lon"],
    ["1354400", "411500", "-", "after aggravated assault", "ROBBERY", "-", "-", "40.4411", "-79.9557"],
    ["1354400", "411500", "-", '"unbalanced quote', "BURGLARY", "-", "-", "40.4411", "-79.9557"],
]


def incident_df(spark, rows=INCIDENTS, extra=()):
    lines = ["\t".join(r) for r in rows] + list(extra)
    return spark.createDataFrame([("f", line, None) for line in lines], "file string, line string, received_at timestamp")


def test_offense_counts(spark):
    got = {r.offense: r.n for r in incidents.offense_counts(incident_df(spark)).collect()}
    assert got == {"AGGRAVATED ASSAULT": 4, "Aggravated Assault": 1, "ROBBERY": 1}


def test_count_near_and_radius_rules(spark):
    got = incidents.offense_count_near(incident_df(spark), label="near").collect()
    assert [(r.label, r.n) for r in got] == [("near", 4)]
    assert incidents.offense_count_near(incident_df(spark, INCIDENTS[:1])).count() == 0
    kml = [(r.lon, r.lat) for r in incidents.placemarks_near(incident_df(spark)).orderBy("placemark").collect()]
    assert kml == [("-79.9520", "40.4410"), ("-79.9557", "40.4411"), ("-79.9560", "40.4410")]


def test_placemarks_all(spark):
    marks = incidents.placemarks_all(incident_df(spark)).collect()
    assert len(marks) == 7
    assert sum("<coordinates>1354400.0,411500.0,0</coordinates>" in r.placemark for r in marks) == 2


def test_strict_offense_jobs_stop_on_short_lines(spark, scratch):
    path = scratch + "/in.parquet"
    incident_df(spark, extra=["", "a\tb\tc\td"]).write.parquet(path)
    with pytest.raises(Exception, match="malformed incident line"):
        jobs.offense_counts_job(spark, path, scratch + "/o1", strict=True)
    jobs.offense_counts_job(spark, path, scratch + "/o2")
    assert spark.read.text(scratch + "/o2").count() == 3


def test_non_numeric_x_only_fails_jobs_that_parse_it(spark, scratch):
    path = scratch + "/in.parquet"
    incident_df(spark, extra=["NA\t411500\t-\t-\tBURGLARY\t-\t-\t40.4\t-79.9"]).write.parquet(path)
    jobs.offense_counts_job(spark, path, scratch + "/o1", strict=True)
    with pytest.raises(Exception, match="malformed incident line"):
        jobs.assault_count_near_job(spark, path, scratch + "/o2", strict=True)


def test_site_counts_and_nearest_site_against_brute_force(spark):
    import math

    from tests.conftest import data_dir

    tables = data_dir("sf0.01")
    lines = spark.read.parquet(tables + "/incident_lines.parquet")
    sites = spark.read.parquet(tables + "/sites.parquet").collect()
    recs = incidents.I.records(lines, "line").select("line", "x", "y").collect()

    def dist(r, s):
        return math.sqrt((0.3048 * (r.x - s.x)) ** 2 + (0.3048 * (r.y - s.y)) ** 2)

    expected = sorted((r.line, min(sites, key=lambda s: (dist(r, s), s.site_id)).site_id) for r in recs)
    got = sorted((r.line, r.site_id) for r in incidents.nearest_site(lines, spark.createDataFrame(sites)).collect())
    assert got == expected


def test_grid_counts_sum_to_records(spark):
    df = incident_df(spark)
    total = incidents.incident_grid_counts(df).agg(F.sum("n")).collect()[0][0]
    assert total == 7

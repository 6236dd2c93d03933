"""Jobs from the command line: strict runs, quarantined lines and the written word index."""

import pytest

from tallyho import jobs
from tallyho.__main__ import main
from tallyho.plans import text_index
from tests.conftest import data_dir

# Made up for the test.
GOOD = "1354326.0\t411447.0\t2020-01-01T10:00:00\t1 MAIN ST\tAggravated Assault\t2\tC1\t40.4\t-79.9"
BAD_NUMBER = GOOD.replace("1354326.0", "UNKNOWN")
SHORT_NEARBY = "1354326.0\t411447.0\t2020-01-01T10:00:00\taggravated assault"


def written(spark, scratch, name, lines):
    path = f"{scratch}/{name}"
    spark.createDataFrame([("f", line) for line in lines], "file string, line string").write.parquet(path)
    return path


def test_strict_map_exports_stop_on_lines_without_a_place(spark, scratch):
    good = written(spark, scratch, "good", ["X\tY", GOOD])
    jobs.incident_placemarks_kml_job(spark, good, f"{scratch}/all", strict=True)
    for name, line, stopped in [("number", BAD_NUMBER, "both"), ("short", SHORT_NEARBY, "near"), ("blank", "", "all")]:
        lines = written(spark, scratch, name, [GOOD, line])
        for export, job in (("all", jobs.incident_placemarks_kml_job), ("near", jobs.nearby_assault_kml_job)):
            job(spark, lines, f"{scratch}/{name}-{export}-lenient")
            if stopped in (export, "both"):
                with pytest.raises(Exception, match="malformed incident line"):
                    job(spark, lines, f"{scratch}/{name}-{export}", strict=True)
            else:
                job(spark, lines, f"{scratch}/{name}-{export}", strict=True)


@pytest.mark.parametrize("job, table", [
    ("parse-weather-readings", "weather_lines"), ("parse-incidents", "incident_lines"), ("dedup-incident-load", "incident_lines"),
])
def test_loads_set_aside_what_they_cannot_read(spark, scratch, monkeypatch, job, table):
    monkeypatch.setattr("tallyho.__main__.build_session", lambda name: spark)
    source = f"{data_dir('odd')}/{table}.parquet"
    assert main([job, source, f"{scratch}/out", "--quarantine", f"{scratch}/aside"]) == 0
    lines = spark.read.parquet(source)
    out, aside = spark.read.parquet(f"{scratch}/out"), spark.read.parquet(f"{scratch}/aside")
    assert {r.reason for r in aside.select("reason").distinct().collect()} <= {"short", "bad_temperature", "blank", "bad_xy"}
    headers = lines.where("line rlike '(?i)^(x\\t|[^\\t]*\\ty(\\t|$))'").count() if table == "incident_lines" else 0
    loaded = out.selectExpr("sum(n_copies)").first()[0] if job.startswith("dedup") else out.count()
    assert aside.count() and loaded + aside.count() + headers == lines.count()


def test_index_lookup_equals_a_scan_and_filters_in_the_file(spark, scratch):
    source = f"{data_dir('sf0.001')}/text_lines.parquet"
    jobs.word_index_job(spark, source, f"{scratch}/index")
    found = text_index.look_up(spark, f"{scratch}/index", "the")
    assert "EqualTo(word,the)" in found._jdf.queryExecution().executedPlan().toString()
    rows = {(r.doc_id, n) for r in found.collect() for n in r.line_nos}
    scan = spark.read.parquet(source).where(r"line rlike '(?<![^ \\t\\n\\r\\f])the(?![^ \\t\\n\\r\\f])'").collect()
    assert rows and rows == {(r.doc_id, r.line_no) for r in scan}

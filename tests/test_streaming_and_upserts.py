"""Streaming jobs over several arriving files, restarts, and re-run upserts."""

from pyspark.sql import functions as F

from tallyho.functions.incidents import records as incident_records
from tallyho.plans import text, upserts, weather
from tallyho.sinks.versioned import VersionedTable, time_windows
from tallyho.streaming import gap_fill, jobs
from tests.conftest import data_dir
from tests.helpers import duck, norm_rows, rows
from tests.test_gap_fill import record


def arrivals(spark, table, out_dir, column, n):
    """Write ``table`` as ``n`` files ordered by ``column`` into ``out_dir``, pausing after each."""
    df = spark.read.parquet(table)
    edges = time_windows(df, column, n)
    for i, (lo, hi) in enumerate(edges):
        part = df.where((F.col(column) >= F.lit(lo)) & (F.col(column) < F.lit(hi)))
        part.coalesce(1).write.parquet(f"{out_dir}/batch-{i:03d}")
        yield i


def test_word_count_stream_survives_restart(spark, scratch):
    tables = data_dir("sf0.001")
    lines = spark.read.parquet(tables + "/text_lines.parquet")
    src = scratch + "/src"
    keyed = lines.withColumn("k", F.pmod(F.col("line_no"), F.lit(3)))
    keyed.where("k = 0").drop("k").write.parquet(src + "/a")
    root = scratch + "/state"
    for q in jobs.start_word_count(spark, src, root):
        q.awaitTermination()
    keyed.where("k > 0").drop("k").write.parquet(src + "/b")
    for q in jobs.start_word_count(spark, src, root):
        q.awaitTermination()
    for q in jobs.start_word_count(spark, src, root):
        q.awaitTermination()
    assert norm_rows(rows(jobs.word_count_result(spark, root))) == norm_rows(rows(text.word_count(lines)))


def test_yearly_extremes_stream_in_arrival_order(spark, scratch):
    tables = data_dir("sf0.01")
    root = scratch + "/state"
    for _ in arrivals(spark, tables + "/weather_lines.parquet", scratch + "/src", "ingested_at", 5):
        for q in jobs.start_yearly_extremes(spark, scratch + "/src", root):
            q.awaitTermination()
    expected = weather.yearly_temperature_range(spark.read.parquet(tables + "/weather_lines.parquet"))
    expected = expected.select("year", "max_temperature", "min_temperature")
    assert norm_rows(rows(jobs.yearly_extremes_result(spark, root))) == norm_rows(rows(expected))


def test_alerts_are_emitted_once_across_batches(spark, scratch):
    tables = data_dir("sf0.01")
    root = scratch + "/state"
    for _ in arrivals(spark, tables + "/incident_lines.parquet", scratch + "/src", "received_at", 4):
        for q in jobs.start_nearby_assault_alerts(spark, scratch + "/src", root):
            q.awaitTermination()
    got = jobs.nearby_assault_alerts_result(spark, root)
    assert got.count() == got.select("line").distinct().count()
    batch = jobs.streaming_nearby_assault_alerts(spark, tables)
    assert norm_rows(rows(got)) == norm_rows(rows(batch))


def test_upsert_rerun_adds_nothing(spark, scratch):
    tables = data_dir("sf0.001")
    lines = spark.read.parquet(tables + "/text_lines.parquet")
    docs = spark.read.parquet(tables + "/text_docs.parquet")
    store = VersionedTable(spark, scratch + "/store", upserts.WORD_COUNTS_SCHEMA)
    windows = time_windows(docs, "loaded_at", 3)
    assert upserts.merge_word_counts(store, lines, docs, *windows[0])
    assert not upserts.merge_word_counts(store, lines, docs, *windows[0])
    for w in windows[1:]:
        upserts.merge_word_counts(store, lines, docs, *w)
    catalogued = lines.join(docs.select("doc_id"), "doc_id", "left_semi")
    assert norm_rows(rows(store.current())) == norm_rows(rows(text.word_count(catalogued)))


def test_upsert_redo_after_stop_before_commit(spark, scratch):
    tables = data_dir("sf0.001")
    lines = spark.read.parquet(tables + "/weather_lines.parquet")
    root = scratch + "/store"
    store = VersionedTable(spark, root, upserts.EXTREMES_SCHEMA)
    windows = time_windows(lines, "ingested_at", 2)
    upserts.merge_yearly_extremes(store, lines, *windows[0])
    # A stopped run leaves version 2 written but not logged; the next run redoes it.
    spark.createDataFrame([("1000", 1, 1)], upserts.EXTREMES_SCHEMA).write.parquet(root + "/v=2")
    upserts.merge_yearly_extremes(store, lines, *windows[1])
    expected = weather.yearly_temperature_range(lines).select("year", "max_temperature", "min_temperature")
    assert norm_rows(rows(store.current())) == norm_rows(rows(expected))


def test_upsert_takes_any_windows_and_later_files(spark, scratch):
    tables = data_dir("sf0.001")
    docs = spark.read.parquet(tables + "/text_docs.parquet")
    lines = spark.read.parquet(tables + "/text_lines.parquet")
    times = sorted(r.loaded_at for r in docs.collect())
    middle = times[len(times) // 2]
    early, store = docs.where(F.col("loaded_at") <= F.lit(middle)), scratch + "/store"
    lines.write.parquet(scratch + "/a/text_lines.parquet")
    lines.write.parquet(scratch + "/b/text_lines.parquet")
    early.write.parquet(scratch + "/a/text_docs.parquet")
    docs.write.parquet(scratch + "/b/text_docs.parquet")
    for folder, files, windows in (("a", early, 2), ("a", early, 3), ("b", docs, 2), ("b", docs, 5)):
        got = upserts.incremental_word_count_upsert(spark, f"{scratch}/{folder}", windows, store)
        expected = text.word_count(lines.join(files, "doc_id", "left_semi"))
        assert norm_rows(rows(got)) == norm_rows(rows(expected))


def test_hourly_counts_hold_every_record_however_it_arrives(spark, scratch):
    tables = data_dir("sf0.01")
    root = scratch + "/state"
    for _ in arrivals(spark, tables + "/incident_lines.parquet", scratch + "/src", "received_at", 4):
        for q in jobs.start_incident_hourly_counts(spark, scratch + "/src", root):
            q.awaitTermination()
    got = jobs.incident_hourly_counts_result(spark, root)
    assert norm_rows(rows(got)) == norm_rows(rows(jobs.streaming_incident_hourly_counts(spark, tables)))
    total = got.agg(F.sum(F.col("n") + F.col("n_late")), F.sum("n_late"), F.count_if("closed"), F.count("*")).first()
    records = incident_records(spark.read.parquet(tables + "/incident_lines.parquet")).where("reported_at is not null")
    assert total[0] == records.count() and total[1] > 0 and 0 < total[2] <= total[3]


def test_gap_filled_series_follows_late_readings(spark, scratch):
    table = data_dir("sf0.001") + "/hourly_weather_lines.parquet"
    lines = spark.read.parquet(table)
    root = scratch + "/state"
    for i in range(3):
        lines.where(F.pmod(F.xxhash64("line"), F.lit(3)) == i).unionByName(lines.limit(50)).write.parquet(f"{scratch}/src/{i}")
        for q in gap_fill.start_gap_fill(spark, scratch + "/src", root):
            q.awaitTermination()
    expected = duck(data_dir("sf0.001")).execute(gap_fill.GAP_FILL_SQL).fetchall()
    assert norm_rows(rows(gap_fill.gap_fill_result(spark, root))) == norm_rows(expected)


def test_gaps_are_filled_once_for_each_batch(spark, scratch):
    """Two made-up stations, with a gap over the end of a stretch, one too long, and a late reading in the middle."""
    batches = [
        [("000001", "201904132100", "+0000"), ("000001", "201904140300", "+0060"), ("000001", "201904141000", "+0010"), ("000002", "201904132300", "+0500")],
        [("000001", "201904140030", "+0090"), ("000001", "201904132100", "+0000"), ("000002", "201904140100", "+0300")],
    ]
    root, written = scratch + "/state", []
    for i, batch in enumerate(batches):
        spark.createDataFrame([(record(*r),) for r in batch], "line string").coalesce(1).write.parquet(f"{scratch}/src/{i}")
        for q in gap_fill.start_gap_fill(spark, scratch + "/src", root):
            q.awaitTermination()
        written.append(spark.read.parquet(f"{root}/result/epoch={i:012d}").selectExpr("usaf", "h - 432000 h", "round(c, 6) c", "filled"))
    first = [("000001", h, h + 3.0, h not in (-3, 3)) for h in range(-3, 4)]
    assert sorted(rows(written[0])) == [*first, ("000001", 10, 1.0, False), ("000002", -1, 50.0, False)]
    late = [("000001", h, c, h != 0) for h, c in ((-2, 3.0), (-1, 6.0), (0, 9.0), (1, 8.0), (2, 7.0))]
    assert sorted(rows(written[1])) == [*late, ("000002", 0, 40.0, True), ("000002", 1, 30.0, False)]
    assert gap_fill.gap_fill_result(spark, root).count() == 11

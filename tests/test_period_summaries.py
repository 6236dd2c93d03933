"""Answers from daily summaries are held to exact counts over the raw rows."""

import datetime as dt
import math
import re

import pytest
from pyspark.sql import functions as F

from tallyho.plans import period_summaries as P
from tallyho.sinks.versioned import VersionedTable
from tallyho.sources.tables import read_table
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_distinct_words_are_within_five_percent(spark, folder):
    tables = data_dir(folder)
    year = {r.doc_id: r.y for r in read_table(spark, tables, "text_docs").select("doc_id", F.year("loaded_at").alias("y")).collect()}
    words = {}
    for r in read_table(spark, tables, "text_lines").where("line IS NOT NULL").collect():
        if r.doc_id in year:
            words.setdefault(year[r.doc_id], set()).update(re.findall(r"[^ \t\n\r\f]+", r.line))
    got = {(r.from_year, r.to_year): r.n_distinct_est for r in P.period_distinct_words_query(spark, tables).collect()}
    years = sorted(set(year.values()))
    assert set(got) == {(a, b) for a in years for b in years if a <= b}
    for (a, b), estimate in got.items():
        exact = len(set().union(*(w for y, w in words.items() if a <= y <= b)))
        assert abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_percentiles_are_within_one_percent_of_their_rank(spark, folder):
    tables = data_dir(folder)
    by_year = {}
    for r in read_table(spark, tables, "weather_lines").collect():
        t = r.line[87:92]
        if re.fullmatch(r"[+-][0-9]{4}|[0-9]{5}", t) and int(t) != 9999 and r.line[92:93] in set("01459"):
            by_year.setdefault(int(r.line[15:19]), []).append(int(t))
    got = P.period_temperature_quantiles_query(spark, tables).collect()
    assert len(got) == len(by_year) * (len(by_year) + 1) // 2
    for r in got:
        values = [t for y, ts in by_year.items() if r.from_year <= y <= r.to_year for t in ts]
        assert r.n == len(values)
        assert r.p10 <= r.p50 <= r.p90
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            rank, below, up_to = math.ceil(q * r.n), sum(t < v for t in values), sum(t <= v for t in values)
            assert below < up_to and below + 1 - 0.01 * r.n <= rank <= up_to + 0.01 * r.n


def test_any_days_and_loads_merged_later(spark, scratch):
    # Made-up files; the second load reaches a day that has a summary already.
    day = dt.datetime(2024, 12, 30, 12)
    docs = spark.createDataFrame(
        [(1, day), (2, day + dt.timedelta(hours=6)), (3, day + dt.timedelta(days=400)), (4, day + dt.timedelta(days=2))],
        "doc_id long, loaded_at timestamp",
    )
    lines = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "b c"), (3, "d"), (9, "lost"), (4, None)], "doc_id long, line string")
    store = VersionedTable(spark, f"{scratch}/store", P.SUMMARY_SCHEMA)
    edge = day + dt.timedelta(hours=1)
    assert P.add_word_summaries(store, lines, docs, day, edge)
    first = spark.createDataFrame([(dt.date(2024, 12, 30), dt.date(2024, 12, 30))], "from_day date, to_day date")
    assert P.period_distinct_words(store.current(), first).first().n_distinct_est == 2
    assert P.add_word_summaries(store, lines, docs, edge, day + dt.timedelta(days=500))
    assert not P.add_word_summaries(store, lines, docs, day, edge)
    assert store.current().count() == 3
    periods = [
        (dt.date(2024, 12, 30), dt.date(2024, 12, 30), 3), (dt.date(2024, 12, 31), dt.date(2026, 12, 31), 1),
        (dt.date(2024, 1, 1), dt.date(2026, 2, 3), 4), (dt.date(2025, 1, 1), dt.date(2025, 12, 31), 0), (dt.date(2020, 1, 1), dt.date(2021, 1, 1), 0),
    ]
    asked = spark.createDataFrame([p[:2] for p in periods], "from_day date, to_day date")
    got = {(r.from_day, r.to_day, int(r.n_distinct_est)) for r in P.period_distinct_words(store.current(), asked).collect()}
    assert got == set(periods)


def test_no_rows(spark, scratch):
    store = VersionedTable(spark, f"{scratch}/store", P.SUMMARY_SCHEMA)
    assert P.yearly_periods(store.current()).collect() == []
    day = spark.createDataFrame([(dt.date(2020, 1, 1), dt.date(2020, 1, 1))], "from_day date, to_day date")
    assert tuple(P.period_temperature_quantiles(store.current(), day).first())[2:] == (0, None, None, None)

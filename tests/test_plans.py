"""Plan shape: no Python evaluation, partial aggregation before shuffles,
filters and column pruning reaching the scan."""

import math
import random

from tallyho.operators.spatial import nearest_centre
from tallyho.plans import incidents, search, text, weather
from tests.conftest import data_dir

QUERIES = [
    text.word_count_job, text.letter_frequency_job, text.corpus_profile_job, text.top_words_by_doc_query,
    text.word_doc_frequency_query, weather.max_temperature_job, weather.yearly_record_holders_query,
    weather.extremes_by_country_query, incidents.offense_counts_job, incidents.site_offense_counts_query,
    incidents.dedup_incident_load_query, search.search_match_counts_query,
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_plans(spark):
    for q in QUERIES:
        plan = plan_text(q(spark, data_dir("sf0.001")))
        assert "Python" not in plan and "ArrowEval" not in plan, q.__name__


def test_partial_aggregation_before_shuffle(spark):
    df = text.word_count_job(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan


def test_scan_prunes_columns_and_pushes_filters(spark):
    df = text.line_search_job(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(line)" in plan
    df = weather.max_temperature_job(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line:string>" in plan or "struct<line:string>" in plan


def test_top_k_is_limited_before_the_window_shuffle(spark):
    df = text.top_words_by_doc_query(spark, data_dir("sf0.001"))
    assert "WindowGroupLimit" in plan_text(df)


def test_no_query_deals_its_input_out_anew(spark):
    for q in [*QUERIES, incidents.nearest_site_query, weather.parse_weather_readings_query]:
        assert "RoundRobin" not in plan_text(q(spark, data_dir("sf0.001"))), q.__name__


def test_nearest_of_many_centres_with_a_far_point(spark):
    rng = random.Random(4)
    centres = [(i, rng.uniform(0, 9000), rng.uniform(0, 9000)) for i in range(200)]
    points = [(rng.uniform(0, 9000), rng.uniform(0, 9000)) for _ in range(300)] + [(1e12, 5.0)]
    got = nearest_centre(
        spark.createDataFrame(points, "x double, y double"), spark.createDataFrame(centres, "centre_id long, cx double, cy double")
    ).collect()
    assert len(got) == len(points)
    for r in got:
        far = {c: math.sqrt((0.3048 * (r.x - x)) ** 2 + (0.3048 * (r.y - y)) ** 2) for c, x, y in centres}
        assert r.distance_m == min(far.values()) and far[r.centre_id] == r.distance_m


def test_searches_shuffle_no_line(spark):
    for q in (search.multi_line_search_query, search.search_match_counts_query):
        plan = q(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
        shuffled = [row for row in plan.splitlines() if "hashpartitioning" in row]
        assert not any("line#" in row or "_anchor" in row for row in shuffled), q.__name__

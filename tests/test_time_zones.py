"""Times in the raw lines are UTC, whatever the session's time zone."""

import pytest
from pyspark.sql import functions as F

from tallyho.plans import gap_fill, incidents, weather
from tallyho.streaming import jobs
from tests.conftest import data_dir


def instants(df):
    """The rows with timestamps as seconds since 1970."""
    columns = [F.unix_micros(c).alias(c) if kind == "timestamp" else F.col(c) for c, kind in df.dtypes]
    return sorted(df.select(columns).collect(), key=repr)


@pytest.mark.parametrize("query", [
    weather.parse_weather_readings_query, incidents.parse_incidents_query, incidents.offense_monthly_counts_query,
    gap_fill.temperature_gap_fill, jobs.streaming_incident_hourly_counts,
])
def test_results_do_not_depend_on_the_session_time_zone(spark, query):
    expected = instants(query(spark, data_dir("sf0.001")))
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert instants(query(spark, data_dir("sf0.001"))) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")

"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["text_docs", "text_lines", "token_tuples", "stations", "weather_lines", "hourly_weather_lines",
          "incident_lines", "sites", "search_terms"]


def norm_value(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if type(v).__name__ == "Decimal":
        return int(v)
    return v


def norm_rows(rows):
    return sorted((tuple(norm_value(v) for v in r) for r in rows), key=repr)


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def rows(df):
    return [tuple(r) for r in df.collect()]

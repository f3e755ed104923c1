"""Spark results against the reference SQL on the smallest landed tables."""

import datetime as dt
import math

import duckdb
import pytest

from transitlens.plans import queries as q
from transitlens.plans.reference_sql import reference_sql

TABLES = ["gtfs_routes", "gtfs_stops", "gtfs_trips", "gtfs_stop_times", "gtfs_frequencies",
          "gtfs_calendar", "weather_files", "census_payloads"]

CASES = {
    "stage_calendar": q.stage_calendar,
    "stage_frequencies": q.stage_frequencies,
    "stage_population": q.stage_population,
    "busiest_stops": q.busiest_stops,
    "stop_centre": q.stop_centre,
    "weather_file_metadata": q.weather_file_metadata,
    "resolve_weather_columns": q.resolve_weather_columns,
    "parse_weather": q.parse_weather,
}


def _norm(row):
    out = []
    for v in row:
        if isinstance(v, float):
            v = None if math.isnan(v) else round(v, 6)
        if isinstance(v, dt.datetime):
            v = v.replace(tzinfo=None)
        out.append(v)
    return tuple(out)


@pytest.fixture(scope="module")
def con(small_dir):
    c = duckdb.connect()
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM '{small_dir}/{t}.parquet'")
    return c


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, small_dir, con, name):
    df = CASES[name](spark, small_dir)
    cur = con.execute(reference_sql(name))
    assert df.columns == [c[0] for c in cur.description]
    got = sorted((_norm(r) for r in df.collect()), key=repr)
    want = sorted((_norm(r) for r in cur.fetchall()), key=repr)
    assert got == want

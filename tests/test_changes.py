"""Compressed fact and weekly changes against the expanded route-day fact."""

import datetime as dt

from tests.test_supply import WINDOW, _summer_fact
from transitlens.operators import changes, supply
from transitlens.plans import queries as q


def _expected(fact, start, end):
    values = {(r["route_id"], r["date"]): r["departures"] for r in fact.select("route_id", "date", "departures").collect()}
    week, found = dt.timedelta(days=7), {}
    for route in {r for r, _ in values}:
        date = start + week
        while date <= end:
            now, before = values.get((route, date), 0.0), values.get((route, date - week), 0.0)
            if now != before:
                found[route, date] = (now, before, now - before)
            date += dt.timedelta(days=1)
    return found


def _found(frame):
    rows = frame.collect()
    found = {(r["route_id"], r["date"]): (r["departures"], r["departures_week_before"], r["change"]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_changes_of_the_summer_timetable(spark):
    ts, sd, fact = _summer_fact(spark)
    dates, members = supply.day_patterns(sd)
    compressed = supply.route_pattern_fact(supply.route_pattern_supply(ts, members))
    got = _found(changes.supply_changes(compressed, dates, *WINDOW))
    assert got == _expected(fact, *WINDOW)
    # The first Saturday of August has lost the day pattern; a week after the last Friday nothing runs.
    assert got["L7", dt.date(2025, 8, 2)] == (12.0, 32.0, -20.0)
    assert got["N2", dt.date(2025, 8, 22)] == (0.0, 16.0, -16.0)


def test_landed_timetable(spark, small_dir):
    fact = q.route_day_fact(spark, small_dir)
    assert _found(q.supply_changes(spark, small_dir)) == _expected(fact, *WINDOW)
    compressed = q.route_pattern_fact(spark, small_dir)
    assert compressed.selectExpr("sum(n_dates)", "sum(n_dates * departures)", "sum(n_weekdays + n_weekend_days)").first() == fact.selectExpr(
        "count(*)", "sum(departures)", "count(*)"
    ).first()
    assert compressed.select("route_id", "pattern_date").distinct().count() == compressed.count()

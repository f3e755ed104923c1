import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import d
from tests.helpers import CALENDAR, FREQS, ROUTES, STOP_TIMES, TRIPS, frame, hms
from transitlens.operators import dimensions, marts, staging, supply

WINDOW = (d("2025-06-01"), d("2026-05-31"))


def _trip_supply(spark, trips, freqs, stop_times):
    return supply.trip_supply(
        staging.stage_trips(frame(spark, trips, TRIPS)),
        staging.stage_frequencies(frame(spark, freqs, FREQS)),
        staging.stage_stop_times(frame(spark, stop_times, STOP_TIMES)),
    )


def test_golden_trip_gives_nine_departures_and_900_seconds(spark):
    trips = [("R1", "S", "T1", None, "0"), ("R1", "S", "T2", None, "1")]
    freqs = [
        ("T1", hms(0), hms(3600), "600"),
        ("T1", hms(3600), hms(7200), "1200"),
        ("T1", hms(7200), hms(10800), "0"),
    ]
    calls = [("T1", "0:00:00", "0:00:00", "A", "1"), ("T1", "0:05:00", "0:05:00", "B", "2"),
             ("T2", "0:00:00", "0:00:00", "A", "1")]
    got = {r["trip_id"]: r for r in _trip_supply(spark, trips, freqs, calls).collect()}
    assert got["T1"]["departures"] == 9.0 and got["T1"]["headway_secs"] == 900.0
    assert got["T1"]["n_stops"] == 2
    assert got["T2"]["departures"] == 0.0 and got["T2"]["headway_secs"] is None
    assert got["T2"]["n_stops"] == 1


def test_reversed_windows_subtract_and_bad_rows_are_ignored(spark):
    trips = [("R", "S", "T", None, None)]
    freqs = [
        ("T", "5:00:00", "6:00:00", "600"),   # +6
        ("T", "7:00:00", "6:30:00", "900"),   # reversed: -2
        ("T", "8:00:00", "25:xx:00", "600"),  # unparsable end: ignored
        ("T", "9:00:00", "10:00:00", "600.0"),  # not a whole number: ignored
        ("T", "9:00:00", "10:00:00", "-300"),  # negative headway: ignored
        ("T", "25:00:00", "26:00:00", "1200"),  # past midnight: +3
    ]
    row = _trip_supply(spark, trips, freqs, []).first()
    assert row["departures"] == 7.0
    assert row["n_stops"] == 0


def test_trip_with_two_services_gives_two_rows(spark):
    trips = [("R", "A", "T", None, None), ("R", "B", "T", None, None), ("R", "A", "T", None, None)]
    freqs = [("T", "6:00:00", "7:00:00", "600")]
    rows = _trip_supply(spark, trips, freqs, []).orderBy("service_id").collect()
    assert [(r["service_id"], r["departures"]) for r in rows] == [("A", 6.0), ("B", 6.0)]


def test_service_dates_clip_reject_and_deduplicate(spark):
    cal = frame(
        spark,
        [
            ("ALL", "1", "1", "1", "1", "1", "1", "1", "20250101", "20261231"),
            ("ALL", "1", "1", "1", "1", "1", "1", "1", "20250101", "20261231"),  # exact repeat
            ("INV", "1", "1", "1", "1", "1", "1", "1", "20260401", "20250901"),  # reversed
            ("OPEN", "1", "1", "1", "1", "1", "0", "", "20250601", None),  # no end
            ("FMT", "0", "0", "0", "0", "0", "1", "1", "2025-06-01", "20261231"),  # bad format
            ("SP", " 1", "0", "0", "0", "0", "0", "0", "20250601", "20250630"),  # padded flag
        ],
        CALENDAR,
    )
    sd = supply.service_dates(staging.stage_calendar(cal), *WINDOW)
    counts = {r["service_id"]: r["count"] for r in sd.groupBy("service_id").count().collect()}
    assert counts == {"ALL": 365, "SP": 5}
    mondays = sd.where(F.col("service_id") == "SP").select("iso_dow").distinct().collect()
    assert [r[0] for r in mondays] == [1]


def _summer_fact(spark):
    """A made-up summer timetable of two lines, one with a day and a night pattern.

    DAY runs on Tuesdays, Thursdays and Saturdays of July 2025 (14 dates), NIGHT on
    Fridays and Saturdays until 15 August (13 dates); they share four Saturdays.
    """
    trips = [("L7", "DAY", "l7.x", None, "0"), ("L7", "NIGHT", "l7.y", None, "1"), ("N2", "NIGHT", "n2", "Harbour", None)]
    freqs = [
        ("l7.x", "7:00:00", "8:30:00", "540"),  # 10 departures
        ("l7.x", "8:30:00", "12:30:00", "1440"),  # 10 departures
        ("l7.y", "22:00:00", "26:00:00", "1200"),  # 12 departures
        ("n2", "23:00:00", "25:00:00", "450"),  # 16 departures
    ]
    cal = frame(
        spark,
        [
            ("DAY", "0", "1", "0", "1", "0", "1", "0", "20250701", "20250731"),
            ("NIGHT", "0", "0", "0", "0", "1", "1", "0", "20250701", "20250815"),
        ],
        CALENDAR,
    )
    ts = _trip_supply(spark, trips, freqs, [("n2", "23:00:00", "23:00:00", "pier", "1")])
    sd = supply.service_dates(staging.stage_calendar(cal), *WINDOW)
    return ts, sd, supply.route_day_fact(supply.route_day_supply(ts, sd))


def test_summer_timetable_from_trips_to_summary(spark):
    ts, sd, fact = _summer_fact(spark)
    by_trip = {r["trip_id"]: r for r in ts.collect()}
    assert [by_trip[t]["departures"] for t in ("l7.x", "l7.y", "n2")] == [20.0, 12.0, 16.0]
    assert abs(by_trip["l7.x"]["headway_secs"] - (5400 * 540 + 14400 * 1440) / 19800) < 1e-6
    assert sd.count() == 27 and fact.count() == 23 + 13
    summary = {r["route_id"]: r for r in marts.route_summary(fact).collect()}
    columns = ["days_operated", "total_departures", "mean_departures", "mean_departures_weekday", "mean_departures_weekend", "headway_min"]
    # L7: ten dates with 20 departures, nine with 12 and four with both.
    assert [summary["L7"][c] for c in columns] == [23, 436.0, 19.0, 16.7, 25.3, 20.0]
    assert [summary["N2"][c] for c in columns] == [13, 208.0, 16.0, 16.0, 16.0, 7.5]


def test_network_totals_of_single_dates(spark):
    _, _, fact = _summer_fact(spark)
    dates = dimensions.dim_date(spark, *WINDOW)
    weather = spark.createDataFrame([(d("2025-07-01"), 3.5, 14.0, True)], "date date, precip_total_mm double, temp_mean_c double, rained boolean")
    daily = {r["date"]: r for r in marts.network_daily(fact, dates, weather).collect()}
    got = [(daily[d(x)]["total_departures"], daily[d(x)]["n_active_routes"], daily[d(x)]["headway_min"], daily[d(x)]["rained"]) for x in ("2025-07-01", "2025-07-05", "2025-08-15")]
    assert got == [(20.0, 1, 19.91, True), (48.0, 2, 13.72, None), (28.0, 2, 13.75, None)]
    assert len(daily) == 14 + 13 - 4


def test_multi_service_trip_counts_once_per_date(spark):
    trips = [("R", "ALL", "T", None, None), ("R", "WKD", "T", None, None), ("R", "ALL", "U", None, None)]
    freqs = [("T", "6:00:00", "7:00:00", "600"), ("U", "6:00:00", "7:00:00", "1200")]
    cal = frame(
        spark,
        [
            ("ALL", "1", "1", "1", "1", "1", "1", "1", "20250101", "20261231"),
            ("WKD", "1", "1", "1", "1", "1", "0", "0", "20250101", "20261231"),
        ],
        CALENDAR,
    )
    ts = _trip_supply(spark, trips, freqs, [])
    sd = supply.service_dates(staging.stage_calendar(cal), *WINDOW)
    rows = {r["date"]: r for r in supply.route_day_supply(ts, sd).collect()}
    monday, sunday = rows[dt.date(2025, 6, 2)], rows[dt.date(2025, 6, 1)]
    assert (monday["n_patterns"], monday["departures"]) == (2, 15.0)
    assert (sunday["n_patterns"], sunday["departures"]) == (2, 9.0)
    assert abs(monday["headway_secs"] - (600 * 12 + 1200 * 3) / 15) < 1e-9


def test_zero_departure_routes_still_make_fact_rows(spark):
    trips = [("R", "ALL", "T", None, None)]
    cal = frame(spark, [("ALL", "1", "1", "1", "1", "1", "1", "1", "20250601", "20250607")], CALENDAR)
    ts = _trip_supply(spark, trips, [], [])
    sd = supply.service_dates(staging.stage_calendar(cal), *WINDOW)
    fact = supply.route_day_fact(supply.route_day_supply(ts, sd))
    rows = fact.collect()
    assert len(rows) == 7
    assert all(r["departures"] == 0.0 and r["headway_min"] is None and r["n_patterns"] == 1 for r in rows)


def test_dim_route_mode_labels(spark):
    routes = frame(
        spark,
        [("A", "a", None, "3"), ("B", "b", None, "0"), ("C", "c", None, " 1"), ("D", "d", None, "2"),
         ("E", "e", None, "700"), ("F", "f", None, "bus"), ("G", "g", None, None)],
        ROUTES,
    )
    got = {r["route_id"]: r["mode"] for r in dimensions.dim_route(staging.stage_routes(routes)).collect()}
    assert got == {"A": "Ônibus", "B": "Bonde/Tram", "C": "Metrô", "D": "Trem", "E": "700", "F": None, "G": None}


def test_compressed_marts_equal_the_fact_based_ones(spark):
    ts, sd, fact = _summer_fact(spark)
    dates_, members = supply.day_patterns(sd)
    rp = supply.route_pattern_fact(supply.route_pattern_supply(ts, members))
    days = marts.pattern_days(dates_)
    a = sorted(tuple(r) for r in marts.route_summary(fact).collect())
    b = sorted(tuple(r) for r in marts.route_summary_from_patterns(rp, days).collect())
    assert a == b
    dims = dimensions.dim_date(spark, *WINDOW)
    wx = spark.createDataFrame([], "date date, precip_total_mm double, temp_mean_c double, rained boolean")
    a = sorted(tuple(r) for r in marts.network_daily(fact, dims, wx).collect())
    b = sorted(tuple(r) for r in marts.network_daily_from_patterns(rp, dates_, dims, wx).collect())
    assert a == b
    means = {r["route_id"]: r for r in marts.route_means_from_patterns(rp, days).collect()}
    assert round(means["L7"]["mean_departures"], 4) == 18.9565

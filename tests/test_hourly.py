from tests.helpers import FREQS, STOP_TIMES, TRIPS, frame
from transitlens.operators import hourly, staging


def test_windows_split_at_hour_boundaries(spark):
    trips = frame(spark, [("R", "S", "T", None, None), ("R", "S", "T", None, None)], TRIPS)
    freqs = frame(
        spark,
        [("T", "5:30:00", "7:00:00", "600"), ("T", "6:00:00", "6:30:00", "900"),
         ("T", "25:00:00", "26:00:00", "1200"), ("T", "8:00:00", "7:00:00", "600"), ("T", "9:00:00", "10:00:00", "0")],
        FREQS,
    )
    got = {
        r["hour"]: r
        for r in hourly.route_supply_by_hour(staging.stage_trips(trips), staging.stage_frequencies(freqs)).collect()
    }
    assert sorted(got) == [5, 6, 25]
    assert got[5]["departures"] == 3.0 and got[5]["headway_secs"] == 600.0
    assert got[6]["departures"] == 8.0
    assert got[6]["headway_secs"] == (3600 * 600 + 1800 * 900) / 5400
    assert got[25]["departures"] == 3.0


def test_calls_by_service_hour_keep_hours_past_midnight(spark):
    calls = frame(
        spark,
        [("T", "25:10:00", "25:10:00", "A", "1"), ("T", "25:50:00", "25:50:00", "A", "2"),
         ("T", None, None, "A", "3"), ("U", "6:05:00", "6:05:00", "A", "1")],
        STOP_TIMES,
    )
    got = {(r["stop_id"], r["hour"]): r["n_calls"] for r in hourly.stop_calls_by_hour(staging.stage_stop_times(calls)).collect()}
    assert got == {("A", 25): 2, ("A", 6): 1}


def test_peak_hour_ties_go_to_the_earliest_hour(spark):
    by_hour = spark.createDataFrame(
        [("R", "S", 7, 6.0, 600.0), ("R", "S", 17, 6.0, 600.0), ("R", "S", 12, 2.0, 1800.0),
         ("Q", "S", 8, 1 / 3 + 1 / 6, 900.0), ("Q", "S", 9, 0.5, 900.0)],
        "route_id string, service_id string, hour int, departures double, headway_secs double",
    )
    got = {r["route_id"]: r for r in hourly.route_peak_hour(by_hour).collect()}
    assert (got["R"]["peak_hour"], got["R"]["peak_departures"], got["R"]["day_departures"]) == (7, 6.0, 14.0)
    assert got["R"]["hours_served"] == 3 and abs(got["R"]["peak_share"] - 6 / 14) < 1e-12
    assert got["Q"]["peak_hour"] == 8

import pytest
from pyspark.sql import functions as F

from tests.conftest import d
from transitlens.operators import dimensions, stops

FACT = "route_id string, date date, iso_dow int, departures double, headway_min double"


@pytest.fixture()
def tiny(spark):
    # Two Wednesdays and a Sunday in two months; line q runs on the first date only.
    fact = spark.createDataFrame(
        [("p", d("2025-10-29"), 3, 31.0, 7.5), ("q", d("2025-10-29"), 3, 9.0, None), ("p", d("2025-11-05"), 3, 24.0, 8.0),
         ("p", d("2025-11-09"), 7, 13.0, 15.0)],
        FACT,
    )
    return fact, dimensions.dim_date(spark, d("2025-10-01"), d("2025-11-30"))


def test_stop_activity_intensity_and_centre(spark):
    stops_ = spark.createDataFrame(
        [("70001", "A", -21.0, -47.0), ("70002", "B", -21.2, -47.2), ("70003", "C", -21.1, -47.1),
         ("70003", "C", -21.1, -47.1), ("70004", "D", None, -47.0), ("070001", "Z", -21.3, -47.3)],
        "stop_id string, stop_name string, stop_lat double, stop_lon double",
    )
    calls = spark.createDataFrame(
        [("t1", "70003"), ("t2", "70003"), ("t1", "70001"), ("t2", "70002")], "trip_id string, stop_id string"
    )
    act = stops.stop_activity(stops_, calls)
    got = {r["stop_id"]: r["n_calls"] for r in act.collect()}
    assert got == {"70001": 1, "70002": 1, "70003": 2, "070001": 0}
    top = stops.busiest_stops(act, 2).collect()
    assert [(r["rank"], r["stop_id"], r["intensity"]) for r in top] == [(1, "70003", 1.0), (2, "70001", 0.5)]
    centre = stops.stop_centre(stops.busiest_stops(act, 3)).first()
    assert centre["centre_lat"] == -21.1
    empty = stops.stop_intensity(act.where(F.lit(False)))
    assert "intensity" in empty.columns and empty.count() == 0


def test_approximate_centre_is_within_the_rank_tolerance(spark):
    import random

    rng = random.Random(5)
    rows = [(f"s{i}", "n", rng.uniform(-22, -21), rng.uniform(-48, -47), 1) for i in range(2001)]
    rows += [("dup", "n", -21.5, -47.5, 1)] * 3  # repeated rows count as they occur
    act = spark.createDataFrame(rows, "stop_id string, stop_name string, stop_lat double, stop_lon double, n_calls long")
    got = stops.stop_centre_approx(act).first()
    lats = sorted(r[2] for r in rows)
    n = len(lats)
    rank = sum(1 for v in lats if v <= got["centre_lat"])
    assert abs(rank - n / 2) <= 0.01 * n
    empty = stops.stop_centre_approx(act.where(F.lit(False))).first()
    assert empty["centre_lat"] is None and empty["centre_lon"] is None

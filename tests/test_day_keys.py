"""Keys of route-days are counted where their route is."""

from transitlens.operators import quality
from transitlens.plans import queries as q
from transitlens.plans.warehouse import Warehouse


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_keys_are_counted_without_moving_them(spark, small_dir):
    plan = _plan(q.check_unique(spark, small_dir))
    assert not [line for line in plan.splitlines() if "Exchange" in line and "route_day_key" in line]


def test_repeated_keys_are_found_by_their_start(spark):
    rows = [("a", "a|1"), ("a", "a|1"), ("a", "a|2"), ("b", "b|1"), ("b", "b|1"), ("b", "b|1"), ("c", None), ("c", None)]
    table = spark.createDataFrame(rows, "route_id string, route_day_key string")
    declared = [("route_day_supply", "route_day_key")]
    found = [quality.check_unique({"route_day_supply": table}, declared, by_start).first()["n_failures"] for by_start in (frozenset(), Warehouse.SPLIT_BY_ROUTE)]
    assert found == [2, 2]

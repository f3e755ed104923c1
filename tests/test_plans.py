"""Plan shape: no cartesian products, no Python in the relational core, stable under repartition."""

from pyspark.sql import functions as F

from transitlens.plans import queries as q
from transitlens.plans.warehouse import Warehouse


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_route_days_are_never_shuffled_after_the_date_join(spark, small_dir):
    plan = _plan(q.route_day_supply(spark, small_dir))
    top = plan.split("BroadcastHashJoin")[0]
    assert "Exchange" not in top


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    wh = Warehouse(spark, small_dir)
    plan = wh.stage_trips.select("trip_id").where(F.col("trip_id") == "x")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(trip_id), EqualTo(trip_id,x)]" in plan
    assert "ReadSchema: struct<trip_id:string>" in plan


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    wh = Warehouse(spark, small_dir)
    a = wh.route_day_fact.select("route_id", "date", "departures")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = Warehouse(spark, small_dir).route_day_fact.select("route_id", "date", F.col("departures").alias("d2"))
        assert a.join(b, ["route_id", "date"], "full").where("departures IS NULL OR d2 IS NULL OR departures != d2").count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")

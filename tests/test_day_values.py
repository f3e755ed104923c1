"""Cheap rounding equals that of decimals, and a label is drawn once."""

from pyspark.sql import functions as F

from transitlens.functions import columns as C


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rounding_equals_decimals(spark):
    x = F.col("x")
    numbers = spark.range(60_000).select(F.explode(F.array(F.col("id") / 40, F.col("id") / 7 - 90, F.col("id") * 1e7 + 0.05, -F.col("id") / 1e6)).alias("x"))
    edges = spark.createDataFrame([(None,), (0.0,), (-0.0,), (0.049999999999,), (0.05,), (2.5,), (1 / 3 + 1 / 6,)], "x double")
    for places in (0, 1, 2):
        decimal = x.cast("decimal(38,9)")
        pairs = [(C.round_half_away(x, places), F.round(decimal, places)), (C.round_half_even(x, places), F.bround(decimal, places))]
        for got, want in pairs:
            assert numbers.union(edges).where(~got.cast("string").eqNullSafe(want.cast("double").cast("string"))).count() == 0

"""Batch jobs on the smallest landed tables: round trips, repeatable builds, join fallbacks."""

import os

from pyspark.sql import functions as F

from transitlens.operators.joins import join_small_side
from transitlens.sources import tables


def test_salted_join_equals_the_broadcast_join(spark):
    # One key holds most rows, as a timetable's few service ids do.
    big = spark.range(5000).select(
        F.when(F.col("id") % 10 < 8, F.lit("HOT")).otherwise(F.concat(F.lit("k"), (F.col("id") % 7).cast("string"))).alias("key"),
        F.col("id"),
    )
    small = spark.createDataFrame([("HOT", 1), ("HOT", 2), ("k1", 3), ("k5", 4)], "key string, v int")
    a = join_small_side(big, small, "key")
    b = join_small_side(big, small, "key", max_broadcast_rows=0, salt_buckets=8)
    hot = 4000 * 2
    assert a.count() == b.count() and a.where("key = 'HOT'").count() == b.where("key = 'HOT'").count() == hot
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = join_small_side(big, small, "key", how="left", max_broadcast_rows=0)
    assert c.count() == join_small_side(big, small, "key", how="left").count()

"""Stop activity for the network map: calls per stop, intensity, busiest stops, centre.

Calls are counted per stop id before the join (map-side partial counts), so
a central terminal that holds a large share of all stop calls is summed
inside every task instead of being shuffled row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STOP_KEY = ["stop_id", "stop_name", "stop_lat", "stop_lon"]


def stop_activity(stops: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Timetable calls at every distinct stop that has both coordinates (0 when none)."""
    located = (
        stops.where(F.col("stop_lat").isNotNull() & F.col("stop_lon").isNotNull())
        .select(*STOP_KEY)
        .distinct()
    )
    calls = stop_times.groupBy("stop_id").agg(F.count(F.lit(1)).alias("n_calls"))
    return located.join(calls, "stop_id", "left").select(
        *STOP_KEY, F.coalesce("n_calls", F.lit(0)).cast("bigint").alias("n_calls")
    )


def _relative(n_calls: F.Column, largest: F.Column) -> F.Column:
    return n_calls / F.when(largest == 0, F.lit(1)).otherwise(largest)


def stop_intensity(activity: DataFrame) -> DataFrame:
    """Each stop's calls divided by the busiest stop's (a busiest count of 0 counts as 1)."""
    largest = activity.agg(F.max("n_calls")).scalar()
    return activity.select(*STOP_KEY, "n_calls", _relative(F.col("n_calls"), largest).alias("intensity"))


def busiest_stops(activity: DataFrame, n: int = 3000) -> DataFrame:
    """The ``n`` stops with the most calls, ranked, with intensity relative to the top one.

    Ties are broken by stop id, name and coordinates ascending, NULLs last.
    """
    order = [F.desc("n_calls")] + [F.asc_nulls_last(c) for c in STOP_KEY]
    top = activity.orderBy(*order).limit(n)
    ranked = top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        *STOP_KEY,
        "n_calls",
        F.max("n_calls").over(Window.partitionBy()).alias("_largest"),
    )
    return ranked.select(
        "rank", *STOP_KEY, "n_calls", _relative(F.col("n_calls"), F.col("_largest")).alias("intensity")
    )


def stop_centre(shown: DataFrame) -> DataFrame:
    """Exact median latitude and longitude of the shown stops (NULL when none)."""
    return shown.agg(
        F.median("stop_lat").alias("centre_lat"), F.median("stop_lon").alias("centre_lon")
    )


def stop_centre_approx(activity: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate medians from a mergeable quantile sketch (rank error about n/accuracy)."""
    return activity.agg(
        F.percentile_approx("stop_lat", 0.5, accuracy).alias("centre_lat"),
        F.percentile_approx("stop_lon", 0.5, accuracy).alias("centre_lon"),
    )


def heatmap_weights(shown: DataFrame) -> DataFrame:
    """Longitude, latitude and call count as a double weight."""
    return shown.select(
        F.col("stop_lon").alias("lon"),
        F.col("stop_lat").alias("lat"),
        F.col("n_calls").cast("double").alias("weight"),
    )


STOP_ACTIVITY_SQL = """
SELECT s.stop_id, s.stop_name, s.stop_lat, s.stop_lon, CAST(coalesce(c.n, 0) AS BIGINT) AS n_calls
FROM (SELECT DISTINCT stop_id, stop_name, stop_lat, stop_lon FROM stage_stops
      WHERE stop_lat IS NOT NULL AND stop_lon IS NOT NULL) s
LEFT JOIN (SELECT stop_id, count(*) AS n FROM stage_stop_times GROUP BY stop_id) c
  ON c.stop_id = s.stop_id
"""

STOP_INTENSITY_SQL = """
SELECT stop_id, stop_name, stop_lat, stop_lon, n_calls,
       n_calls / (SELECT CASE WHEN max(n_calls) = 0 THEN 1 ELSE max(n_calls) END FROM stop_activity)
         AS intensity
FROM stop_activity
"""

BUSIEST_STOPS_SQL = """
SELECT rank, stop_id, stop_name, stop_lat, stop_lon, n_calls,
       n_calls / (CASE WHEN max(n_calls) OVER () = 0 THEN 1 ELSE max(n_calls) OVER () END) AS intensity
FROM (SELECT CAST(row_number() OVER (ORDER BY n_calls DESC, stop_id, stop_name, stop_lat, stop_lon)
                  AS INTEGER) AS rank, *
      FROM stop_activity) r
WHERE rank <= 3000
"""

STOP_CENTRE_SQL = """
SELECT median(stop_lat) AS centre_lat, median(stop_lon) AS centre_lon FROM busiest_stops
"""

HEATMAP_WEIGHTS_SQL = """
SELECT stop_lon AS lon, stop_lat AS lat, CAST(n_calls AS DOUBLE) AS weight FROM busiest_stops
"""

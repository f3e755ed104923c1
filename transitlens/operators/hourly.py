"""Supply by hour of the service day.

Service hours run past 24 for trips after midnight and stay on their
service day.  Windows are split at hour boundaries with a generator over
the hours they cover, so every step is a projection or a grouped sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.functions import sqltext as Q
from transitlens.functions.columns import service_time_secs


def stop_calls_by_hour(stop_times: DataFrame) -> DataFrame:
    """Timetable calls per stop and service hour of the departure time (NULL times left out)."""
    secs = service_time_secs("departure_time")
    return (
        stop_times.select("stop_id", F.floor(secs / 3600).cast("int").alias("hour"))
        .where(F.col("hour").isNotNull())
        .groupBy("stop_id", "hour")
        .agg(F.count(F.lit(1)).alias("n_calls"))
    )


def route_supply_by_hour(trips: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Departures and duration-weighted headway per route, service and service hour.

    Each usable window (positive headway, both bounds, end after start) adds,
    to every hour it overlaps, overlap / headway departures.  A trip listed
    once per (route, service) counts once; reversed windows are left out,
    as they cover no hour.
    """
    windows = frequencies.where(
        (F.col("headway_secs") > 0)
        & F.col("start_secs").isNotNull()
        & F.col("end_secs").isNotNull()
        & (F.col("end_secs") > F.col("start_secs"))
    ).select("trip_id", "start_secs", "end_secs", "headway_secs")
    hours = windows.select(
        "*",
        F.explode(
            F.sequence(
                F.floor(F.col("start_secs") / 3600).cast("bigint"),
                F.floor((F.col("end_secs") - 1) / 3600).cast("bigint"),
            )
        ).alias("hour"),
    )
    overlap = F.least(F.col("end_secs"), (F.col("hour") + 1) * 3600) - F.greatest(
        F.col("start_secs"), F.col("hour") * 3600
    )
    per_trip_hour = hours.select(
        "trip_id",
        F.col("hour").cast("int").alias("hour"),
        (overlap / F.col("headway_secs")).alias("departures"),
        overlap.alias("_dur"),
        (overlap * F.col("headway_secs")).alias("_dur_x_hw"),
    )
    patterns = trips.select("trip_id", "route_id", "service_id").dropDuplicates()
    return (
        per_trip_hour.join(patterns, "trip_id")
        .groupBy("route_id", "service_id", "hour")
        .agg(
            F.sum("departures").alias("departures"),
            (F.sum("_dur_x_hw") / F.sum("_dur")).alias("headway_secs"),
        )
    )


STOP_CALLS_BY_HOUR_SQL = f"""
SELECT stop_id, CAST(floor(secs / 3600) AS INTEGER) AS hour, count(*) AS n_calls
FROM (SELECT stop_id, {Q.service_time_secs('departure_time')} AS secs FROM stage_stop_times) s
WHERE secs IS NOT NULL GROUP BY stop_id, floor(secs / 3600)
"""

ROUTE_SUPPLY_BY_HOUR_SQL = """
SELECT t.route_id, t.service_id, CAST(h.hour AS INTEGER) AS hour,
       sum(CAST(least(f.end_secs, (h.hour + 1) * 3600) - greatest(f.start_secs, h.hour * 3600) AS DOUBLE)
           / f.headway_secs) AS departures,
       sum(CAST(least(f.end_secs, (h.hour + 1) * 3600) - greatest(f.start_secs, h.hour * 3600) AS DOUBLE)
           * f.headway_secs)
         / sum(least(f.end_secs, (h.hour + 1) * 3600) - greatest(f.start_secs, h.hour * 3600)) AS headway_secs
FROM stage_frequencies f
JOIN (SELECT unnest(range(0, 200)) AS hour) h
  ON h.hour * 3600 < f.end_secs AND (h.hour + 1) * 3600 > f.start_secs
JOIN (SELECT DISTINCT trip_id, route_id, service_id FROM stage_trips) t ON t.trip_id = f.trip_id
WHERE f.headway_secs > 0 AND f.start_secs IS NOT NULL AND f.end_secs IS NOT NULL AND f.end_secs > f.start_secs
GROUP BY t.route_id, t.service_id, h.hour
"""


def route_peak_hour(by_hour: DataFrame) -> DataFrame:
    """Per route and service: the hour with the most departures and its share of the day.

    Departures are compared as 9-decimal fixed-point values, so sums that are
    equal but for floating-point noise tie, and ties go to the earliest hour.
    """
    settled = F.col("departures").cast("decimal(38,9)")
    return by_hour.groupBy("route_id", "service_id").agg(
        F.max_by("hour", F.struct(settled, -F.col("hour"))).alias("peak_hour"),
        F.max_by("departures", F.struct(settled, -F.col("hour"))).alias("peak_departures"),
        F.sum("departures").alias("day_departures"),
        F.count(F.lit(1)).cast("bigint").alias("hours_served"),
    ).withColumn(
        "peak_share", F.try_divide(F.col("peak_departures"), F.col("day_departures"))
    )


ROUTE_PEAK_HOUR_SQL = """
SELECT route_id, service_id, hour AS peak_hour, departures AS peak_departures, day_departures,
       hours_served, CASE WHEN day_departures <> 0 THEN departures / day_departures END AS peak_share
FROM (SELECT *, row_number() OVER (PARTITION BY route_id, service_id
                                   ORDER BY CAST(departures AS DECIMAL(38,9)) DESC, hour) AS rn,
             sum(departures) OVER (PARTITION BY route_id, service_id) AS day_departures,
             count(*) OVER (PARTITION BY route_id, service_id) AS hours_served
      FROM route_supply_by_hour) r
WHERE rn = 1
"""

"""Planned supply: service dates, per-trip supply and the route-day fact.

The central metric is planned departures a day and the mean headway (the gap
between departures) of every route.  A frequency-based timetable gives, per
trip pattern, headway windows ``(start, end, headway)``; each window offers
``(end - start) / headway`` departures.  A trip runs on the dates its service
runs, so route-day supply is trip supply joined to service dates.

Plan shape at scale:

* ``trip_supply`` pre-aggregates frequencies and stop calls by ``trip_id``
  before joining (map-side combine, so a trip or stop with a huge share of the
  rows never lands whole in one task) and joins one row per trip on each side.
* ``route_day_supply`` never multiplies trips by dates.  Dates are grouped
  into day patterns (the set of services running), trips are summed to
  (route, service) and then (route, pattern) on route-partitioned data, and
  a broadcast join of the size-checked pattern-date table writes each
  route-day row exactly once: the largest table is produced by a map-side
  join and is never shuffled or aggregated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlens.functions import columns as C
from transitlens.operators.joins import join_small_side
from transitlens.operators.staging import WEEKDAYS


def iso_dow(c: F.Column | str) -> F.Column:
    """ISO weekday number, Monday 1 to Sunday 7."""
    return (F.weekday(c) + 1).cast("int")


def service_dates(calendar: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Dates in ``[start, end]`` on which each service runs.

    A service runs on a date when one of its calendar rows has a non-NULL
    validity range covering the date and the flag of that weekday equal to 1.
    Ranges are clipped to the window before expansion, reversed or NULL ranges
    give nothing, and repeated calendar rows never repeat an output row.
    """
    lo = F.greatest(F.col("start_date"), F.lit(start))
    hi = F.least(F.col("end_date"), F.lit(end))
    flags = F.array(*[F.col(d) for d in WEEKDAYS])
    return (
        calendar.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
        .select("service_id", flags.alias("flags"), lo.alias("lo"), hi.alias("hi"))
        .where(F.col("lo") <= F.col("hi"))
        .select(
            "service_id",
            "flags",
            F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date"),
        )
        .where(F.element_at("flags", iso_dow("date")) == 1)
        .select("service_id", "date")
        .dropDuplicates(["service_id", "date"])
        .select(
            F.concat("service_id", F.lit("|"), C.date_key("date")).alias("service_date_key"),
            "service_id",
            "date",
            iso_dow("date").alias("iso_dow"),
        )
    )


def trip_supply(trips: DataFrame, frequencies: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Departures a day, duration-weighted headway and stop count per trip pattern.

    One row per distinct (trip_id, route_id, service_id).  Windows with a NULL
    or non-positive headway or a NULL bound are ignored; reversed windows
    subtract and overlapping ones add.  A trip without windows has 0
    departures and a NULL headway; a trip without stop calls has 0 stops.
    """
    d = F.col("end_secs") - F.col("start_secs")
    windows = (
        frequencies.where(
            (F.col("headway_secs") > 0)
            & F.col("start_secs").isNotNull()
            & F.col("end_secs").isNotNull()
        )
        .groupBy("trip_id")
        .agg(
            F.sum(d / F.col("headway_secs")).alias("departures"),
            F.sum(d).alias("_dur"),
            F.sum(d * F.col("headway_secs")).alias("_dur_x_headway"),
        )
    )
    calls = stop_times.groupBy("trip_id").agg(F.count(F.lit(1)).alias("n_stops"))
    patterns = (
        trips.select("trip_id", "route_id", "service_id")
        .repartition("trip_id")
        .dropDuplicates(["trip_id", "route_id", "service_id"])
    )
    return patterns.join(windows, "trip_id", "left").join(calls, "trip_id", "left").select(
        "trip_id",
        "route_id",
        "service_id",
        F.coalesce("n_stops", F.lit(0)).cast("bigint").alias("n_stops"),
        F.coalesce("departures", F.lit(0.0)).alias("departures"),
        F.when(F.col("_dur") > 0, F.col("_dur_x_headway") / F.col("_dur")).alias("headway_secs"),
    )


def day_patterns(service_dates_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Group dates by the exact set of services running on them.

    Returns ``(dates, members)``: one row per date with its ``pattern`` key,
    and the (pattern, service_id) membership.  A timetable has a few dozen
    such patterns (weekday, Saturday, Sunday, each season...) however long the
    window, and every route behaves the same on all dates of one pattern.
    """
    dates = service_dates_df.groupBy("date").agg(
        F.sha2(F.array_join(F.array_sort(F.collect_set("service_id")), "\u001f"), 256).alias(
            "pattern"
        )
    )
    members = (
        service_dates_df.select("date", "service_id")
        .join(dates, "date")
        .select("pattern", "service_id")
        .distinct()
    )
    return dates, members


def route_pattern_supply(
    trip_supply_df: DataFrame,
    pattern_members: DataFrame,
    members_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Unrounded supply of every route on each day pattern it runs on.

    Every date of one pattern has the same active services, so this one row
    stands for all of the route's dates in that pattern.  Columns: route_id,
    pattern, departures, _hw_x_dep, _stops_x_dep, n_patterns (distinct trips).
    ``members_bound`` is a proven upper bound on the membership rows (calendar
    rows times window days); without one they are counted before broadcasting.
    The result is hash-partitioned by route into ``num_partitions`` parts
    (default ``spark.sql.shuffle.partitions``), a fixed count so that the
    adaptive planner does not merge them by their small size: expanding them
    to route-days multiplies them a hundredfold.
    """
    spark = trip_supply_df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A trip listed under several services of one route must count once per
    # date, so such trips keep their id; all others collapse per (route, service).
    n_services = F.count(F.lit(1)).over(Window.partitionBy("trip_id", "route_id"))
    per_service = (
        trip_supply_df.withColumn("_multi", n_services > 1)
        .groupBy(
            "route_id",
            "service_id",
            F.when(F.col("_multi"), F.col("trip_id")).alias("_trip"),
        )
        .agg(
            F.sum("departures").alias("departures"),
            F.sum(F.col("headway_secs") * F.col("departures")).alias("_hw_x_dep"),
            F.sum(F.col("n_stops") * F.col("departures")).alias("_stops_x_dep"),
            F.count_if(~F.col("_multi")).alias("_single_trips"),
        )
        .repartition(parts, "route_id")
    )
    return join_small_side(
        per_service, pattern_members, "service_id", known_max_rows=members_bound
    ).groupBy(
        "route_id", "pattern"
    ).agg(
        F.sum("departures").alias("departures"),
        F.sum("_hw_x_dep").alias("_hw_x_dep"),
        F.sum("_stops_x_dep").alias("_stops_x_dep"),
        (F.sum("_single_trips") + F.count_distinct("_trip")).cast("bigint").alias("n_patterns"),
    )


def _weighted_means(df: DataFrame) -> DataFrame:
    nonzero = F.col("departures") != 0
    return df.withColumn(
        "headway_secs", F.when(nonzero, F.col("_hw_x_dep") / F.col("departures"))
    ).withColumn(
        "stops_per_trip", F.when(nonzero, F.col("_stops_x_dep") / F.col("departures"))
    )


def route_pattern_fact(route_pattern: DataFrame) -> DataFrame:
    """The route-day fact in compressed form: one row per (route, day pattern).

    Same values as :func:`route_day_fact` for every date of the pattern:
    departures rounded once to whole trips, headway in minutes.
    """
    return _weighted_means(route_pattern).select(
        "route_id",
        "pattern",
        C.round_half_away("departures", 0).alias("departures"),
        (F.col("headway_secs") / 60).alias("headway_min"),
        "stops_per_trip",
        "n_patterns",
    )


def route_day_supply(trip_supply_df: DataFrame, service_dates_df: DataFrame) -> DataFrame:
    """Unrounded supply of every route on every date one of its trips runs.

    departures sums trip departures; headway_secs and stops_per_trip are
    weighted by departures (NULL when they sum to 0); n_patterns counts the
    distinct trips.  Both directions add into the route.

    Trips are summed to (route, service) and then to (route, day pattern), so
    the only work proportional to route-days is the final broadcast join that
    writes each output row once; nothing of that size is shuffled or
    aggregated.
    """
    pattern_dates, members = day_patterns(service_dates_df)
    per_pattern = route_pattern_supply(trip_supply_df, members)
    return expand_patterns(per_pattern, pattern_dates)


def expand_patterns(
    per_pattern: DataFrame, pattern_dates: DataFrame, window_days: int | None = None
) -> DataFrame:
    """Route-day rows from (route, pattern) rows: one per date of the pattern.

    ``pattern_dates`` has one row per window date, so ``window_days`` bounds it.
    """
    return _on_dates(_weighted_means(per_pattern), pattern_dates, window_days, "headway_secs")


def fact_on_dates(
    pattern_fact: DataFrame, pattern_dates: DataFrame, window_days: int | None = None
) -> DataFrame:
    """The route-day fact from :func:`route_pattern_fact`, whose values are rounded once for all dates of a pattern."""
    return _on_dates(pattern_fact, pattern_dates, window_days, "headway_min")


def _on_dates(values: DataFrame, pattern_dates: DataFrame, window_days: int | None, headway: str) -> DataFrame:
    # All that depends on the route's pattern or on the date alone is ready before the join, which only copies it.
    dates = pattern_dates.select(
        "pattern", "date", iso_dow("date").alias("iso_dow"), F.concat(F.lit("|"), C.date_key("date")).alias("_day_key")
    )
    return join_small_side(values, dates, "pattern", known_max_rows=window_days).select(
        F.concat("route_id", "_day_key").alias("route_day_key"),
        "route_id",
        "date",
        "iso_dow",
        "departures",
        headway,
        "stops_per_trip",
        F.col("n_patterns").cast("bigint").alias("n_patterns"),
    )


def route_day_fact(route_day_supply_df: DataFrame) -> DataFrame:
    """The route-day fact: departures rounded once to whole trips, headway in minutes."""
    return route_day_supply_df.select(
        "route_day_key",
        "route_id",
        "date",
        "iso_dow",
        C.round_half_away("departures", 0).alias("departures"),
        (F.col("headway_secs") / 60).alias("headway_min"),
        "stops_per_trip",
        "n_patterns",
    )

"""Marts over the route-day fact: per-route summary and the network-day table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.functions.columns import round_half_away


def route_summary(fact: DataFrame) -> DataFrame:
    """Per route: days operated, mean departures (overall, weekdays, weekends), headway, total."""
    weekday = F.col("iso_dow") <= 5
    # The fact holds one row per (route, date), so counting rows counts dates
    # without the extra aggregation phases of a distinct count.
    return fact.groupBy("route_id").agg(
        F.count("date").alias("days_operated"),
        round_half_away(F.avg("departures"), 1).alias("mean_departures"),
        round_half_away(F.avg(F.when(weekday, F.col("departures"))), 1).alias(
            "mean_departures_weekday"
        ),
        round_half_away(F.avg(F.when(~weekday, F.col("departures"))), 1).alias(
            "mean_departures_weekend"
        ),
        round_half_away(F.avg("headway_min"), 1).alias("headway_min"),
        F.sum("departures").alias("total_departures"),
    )


def network_daily(fact: DataFrame, dates: DataFrame, weather: DataFrame) -> DataFrame:
    """Per date: total departures, active routes, mean headway, calendar and weather.

    The fact is aggregated to one row per date before meeting the two
    date-grain dimensions, which are bounded by the window length and are
    broadcast.  The fact holds one row per (route, date), so active routes are
    counted as rows.  Dates without fact rows are absent; dates without weather keep
    NULL weather.
    """
    per_day = fact.groupBy("date").agg(
        F.sum("departures").alias("total_departures"),
        F.count("route_id").alias("n_active_routes"),
        round_half_away(F.avg("headway_min"), 2).alias("headway_min"),
    )
    return _with_calendar_and_weather(per_day, dates, weather)


def _with_calendar_and_weather(per_day: DataFrame, dates: DataFrame, weather: DataFrame) -> DataFrame:
    cal = dates.select("date", "year", "month", "iso_dow", "day_name", "is_weekend")
    wx = weather.select("date", "precip_total_mm", "temp_mean_c", "rained")
    return (
        per_day.join(F.broadcast(cal), "date", "inner")
        .join(F.broadcast(wx), "date", "left")
        .select(
            "date",
            "year",
            "month",
            "iso_dow",
            "day_name",
            "is_weekend",
            "total_departures",
            F.col("n_active_routes").cast("bigint").alias("n_active_routes"),
            "headway_min",
            "precip_total_mm",
            "temp_mean_c",
            "rained",
        )
    )


# Aggregates from the compressed fact ------------------------------------------------------
# ``route_pattern`` has one row per (route, day pattern) with the values every
# date of the pattern shares; ``pattern_days`` gives, per pattern, how many of
# its dates fall on weekdays and weekends.  Sums of whole departures weighted
# by date counts are exact, so these equal the aggregates over the route-day
# fact while reading 10-20 times fewer rows.


def pattern_days(pattern_dates: DataFrame) -> DataFrame:
    """Per day pattern: number of dates, of weekdays (ISO 1-5) and of weekend days."""
    dow = F.weekday("date") + 1
    return pattern_dates.groupBy("pattern").agg(
        F.count(F.lit(1)).alias("n_dates"),
        F.count_if(dow <= 5).alias("n_weekdays"),
        F.count_if(dow >= 6).alias("n_weekend"),
    )


def _weighted(route_pattern: DataFrame, days: DataFrame) -> DataFrame:
    return route_pattern.join(F.broadcast(days), "pattern")


def route_means_from_patterns(route_pattern: DataFrame, days: DataFrame) -> DataFrame:
    """Per route: unrounded mean departures and mean non-NULL headway over its dates."""
    w = _weighted(route_pattern, days)
    n = F.col("n_dates")
    known = F.col("headway_min").isNotNull()
    return w.groupBy("route_id").agg(
        (F.sum(n * F.col("departures")) / F.sum(n)).alias("mean_departures"),
        F.try_divide(F.sum(F.when(known, n * F.col("headway_min"))), F.sum(F.when(known, n))).alias(
            "headway_min"
        ),
    )


def route_summary_from_patterns(route_pattern: DataFrame, days: DataFrame) -> DataFrame:
    """:func:`route_summary` computed from the compressed fact."""
    w = _weighted(route_pattern, days)
    dep = F.col("departures")
    known = F.col("headway_min").isNotNull()

    def mean(weight: str) -> F.Column:
        return F.try_divide(F.sum(F.col(weight) * dep), F.sum(F.col(weight)).cast("double"))

    def null_if_no_days(weight: str, value: F.Column) -> F.Column:
        return F.when(F.sum(F.col(weight)) > 0, value)

    return w.groupBy("route_id").agg(
        F.sum("n_dates").cast("bigint").alias("days_operated"),
        round_half_away(mean("n_dates"), 1).alias("mean_departures"),
        null_if_no_days("n_weekdays", round_half_away(mean("n_weekdays"), 1)).alias("mean_departures_weekday"),
        null_if_no_days("n_weekend", round_half_away(mean("n_weekend"), 1)).alias("mean_departures_weekend"),
        round_half_away(
            F.try_divide(
                F.sum(F.when(known, F.col("n_dates") * F.col("headway_min"))),
                F.sum(F.when(known, F.col("n_dates"))).cast("double"),
            ),
            1,
        ).alias("headway_min"),
        F.sum(F.col("n_dates") * dep).alias("total_departures"),
    )


def daily_totals_from_patterns(route_pattern: DataFrame, pattern_dates: DataFrame) -> DataFrame:
    """Per date: total departures, active routes and unrounded mean headway."""
    per_pattern = route_pattern.groupBy("pattern").agg(
        F.sum("departures").alias("total_departures"),
        F.count(F.lit(1)).alias("n_active_routes"),
        F.avg("headway_min").alias("_headway"),
    )
    return pattern_dates.join(F.broadcast(per_pattern), "pattern").select(
        "date", "total_departures", "n_active_routes", "_headway"
    )


def network_daily_from_patterns(
    route_pattern: DataFrame, pattern_dates: DataFrame, dates: DataFrame, weather: DataFrame
) -> DataFrame:
    """:func:`network_daily` computed from the compressed fact."""
    per_day = daily_totals_from_patterns(route_pattern, pattern_dates).select(
        "date", "total_departures", "n_active_routes", round_half_away("_headway", 2).alias("headway_min")
    )
    return _with_calendar_and_weather(per_day, dates, weather)

"""Cuts and additions of service, found on the compressed route-day fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEEK = 7


def named_patterns(pattern_dates: DataFrame) -> DataFrame:
    """Each date with the earliest date of its day pattern, which names the pattern."""
    first = pattern_dates.groupBy("pattern").agg(F.min("date").alias("pattern_date"))
    return pattern_dates.join(F.broadcast(first), "pattern").select("date", "pattern", "pattern_date")


def supply_changes(route_pattern: DataFrame, pattern_dates: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Every route and date whose departures differ from those a week before.

    Starts a week after ``start``. A date without service counts as 0
    departures. Dates are compared as pairs of day patterns, of which there are
    at most as many as dates, so only real changes are expanded to dates.
    """
    now = pattern_dates.select("date", F.col("pattern").alias("now"))
    before = pattern_dates.select(F.date_add("date", WEEK).alias("date"), F.col("pattern").alias("before"))
    weeks = (
        now.join(before, "date", "full")
        .where(F.col("date").between(F.lit(start + dt.timedelta(days=WEEK)), F.lit(end)))
        .where(~F.col("now").eqNullSafe(F.col("before")))
        .select("date", "now", "before", F.xxhash64(F.coalesce("now", F.lit("")), F.lit("|"), F.coalesce("before", F.lit(""))).alias("pair"))
    )
    pairs = weeks.select("pair", "now", "before").distinct()

    def side(name: str, sign: int) -> DataFrame:
        own = pairs.select("pair", F.col(name).alias("pattern")).where("pattern IS NOT NULL")
        value, none = F.col("departures"), F.lit(0.0)
        return route_pattern.join(F.broadcast(own), "pattern").select(
            "route_id", "pair", (value if sign > 0 else none).alias("departures"), (none if sign > 0 else value).alias("departures_week_before")
        )

    changed = (
        side("now", 1)
        .union(side("before", -1))
        .groupBy("route_id", "pair")
        .agg(F.sum("departures").alias("departures"), F.sum("departures_week_before").alias("departures_week_before"))
        .where("departures != departures_week_before")
    )
    return changed.join(F.broadcast(weeks.select("date", "pair")), "pair").select(
        "route_id",
        "date",
        "departures",
        "departures_week_before",
        (F.col("departures") - F.col("departures_week_before")).alias("change"),
    )

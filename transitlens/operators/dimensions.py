"""Dimensions of the star schema: routes, dates and daily weather."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.operators.supply import iso_dow

# Transport mode label of each GTFS route_type code (Portuguese, NFC form).
MODE_LABELS = {3: "Ônibus", 0: "Bonde/Tram", 1: "Metrô", 2: "Trem"}


def dim_route(routes: DataFrame) -> DataFrame:
    """Staged routes plus ``mode``; other codes give their decimal text, NULL stays NULL."""
    mode = F.coalesce(
        F.create_map(*[x for k, v in MODE_LABELS.items() for x in (F.lit(k), F.lit(v))])[
            F.col("route_type")
        ],
        F.col("route_type").cast("string"),
    )
    return routes.select(
        "route_id", "route_short_name", "route_long_name", "route_type", mode.alias("mode")
    )


def dim_date(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day of ``[start, end]`` with calendar parts and English names."""
    n_days = (end - start).days + 1
    days = spark.range(max(n_days, 0), numPartitions=1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date")
    )
    dow = iso_dow("date")
    return days.select(
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        dow.alias("iso_dow"),
        F.date_format("date", "EEEE").alias("day_name"),
        F.date_format("date", "MMMM").alias("month_name"),
        (dow >= 6).alias("is_weekend"),
    )


def daily_weather(hourly: DataFrame, station: str, start: dt.date, end: dt.date) -> DataFrame:
    """Daily weather of one station inside ``[start, end]``.

    Rain is summed and temperature averaged over non-NULL readings;
    ``hours_observed`` counts every row, NULL readings and repeated rows
    (a file landed twice) included.  The filters reach the Parquet scan.
    """
    return (
        hourly.where(
            (F.col("station") == F.lit(station)) & F.col("date").between(F.lit(start), F.lit(end))
        )
        .groupBy("date")
        .agg(
            F.sum("precip_mm").alias("precip_total_mm"),
            F.avg("temp_c").alias("temp_mean_c"),
            F.min("temp_c").alias("temp_min_c"),
            F.max("temp_c").alias("temp_max_c"),
            F.count(F.lit(1)).alias("hours_observed"),
        )
        .select(
            "date",
            F.lit(station).alias("station"),
            "precip_total_mm",
            "temp_mean_c",
            "temp_min_c",
            "temp_max_c",
            "hours_observed",
        )
    )


def dim_weather(daily: DataFrame) -> DataFrame:
    """Daily weather with ``rained``: true above 0 mm, false at 0, NULL when unknown."""
    return daily.select(
        "date",
        "station",
        "precip_total_mm",
        "temp_mean_c",
        "temp_min_c",
        "temp_max_c",
        (F.col("precip_total_mm") > 0).alias("rained"),
    )


STAGE_HOURLY_WEATHER_SQL = """
SELECT station || '|' || strftime(date, '%Y-%m-%d') || '|' || hour_utc AS weather_key,
       date, hour_utc, station, state, precip_mm, temp_c
FROM hourly_weather
"""

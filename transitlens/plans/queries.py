"""Runnable questions: each takes ``(spark, data_dir)`` and returns a DataFrame.

These are the entry points a scheduler or notebook calls.  Each one builds the
warehouse of ``data_dir`` with the default :class:`Settings` (window
2025-06-01 to 2026-05-31, station S0100, cutoff 2026-03-01) and the
parameters stated in its docstring, and returns a lazy DataFrame except where
the question is itself a write (the fact table, the ingest and build jobs).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.operators import changes, hourly, quality, stops
from transitlens.plans import storage
from transitlens.plans.warehouse import Warehouse
from transitlens.sources import tables, weather

SHOWCASE_ROUTE = "100-10"
NETWORK_SERIES_PERIOD = (dt.date(2025, 9, 1), dt.date(2025, 11, 30))
FILTER_PERIOD = (dt.date(2025, 12, 1), dt.date(2025, 12, 31))
TOP_ROUTES = 10
MAP_STOPS = 3000
MAP_ORIGIN = "700000"
MAP_DATE = dt.date(2025, 10, 15)
MAP_START_SECS = 8 * 3600
# Trips whose single runs one task should sweep, at most.
TRIPS_PER_PARTITION = 10_000
# Stop calls whose stops one task should expand to dates, about.
CALLS_PER_PARTITION = 150_000


def _wh(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse(spark, data_dir)


def _marts(spark: SparkSession, data_dir: str) -> Warehouse:
    """The warehouse with its marts read from the last build, if that is current."""
    return _wh(spark, data_dir).with_stored_marts()


# staging -------------------------------------------------------------------------------
def stage_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed stops (also the stop dimension)."""
    return _wh(spark, data_dir).stage_stops


def stage_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed routes with a lenient integer route type."""
    return _wh(spark, data_dir).stage_routes


def stage_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trips with a lenient integer direction."""
    return _wh(spark, data_dir).stage_trips


def stage_stop_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed stop calls with their text key."""
    return _wh(spark, data_dir).stage_stop_times


def stage_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed service calendar."""
    return _wh(spark, data_dir).stage_calendar


def stage_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed headway windows with bounds in seconds."""
    return _wh(spark, data_dir).stage_frequencies


def stage_hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly weather inside the window with its text key."""
    return _wh(spark, data_dir).stage_hourly_weather


def stage_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population per region (context table)."""
    return _wh(spark, data_dir).stage_population


# supply and dimensions ---------------------------------------------------------------------
def service_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window dates on which each service runs."""
    return _wh(spark, data_dir).service_dates


def trip_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures, headway and stop count per trip pattern."""
    return _wh(spark, data_dir).trip_supply


def route_day_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded supply of every route on every date it runs."""
    return _wh(spark, data_dir).route_day_supply


def route_day_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The route-day fact, written as a new version of the fact table and read back."""
    wh = _wh(spark, data_dir)
    return storage.publish(wh.route_day_fact, storage.workspace(spark, data_dir, "marts", "route_day_fact"))


def route_pattern_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact compressed to one row per route and day pattern, written with the pattern of every date."""
    wh = _wh(spark, data_dir)
    dates = storage.publish(
        changes.named_patterns(wh.pattern_dates).coalesce(1), storage.workspace(spark, data_dir, "marts", "pattern_dates")
    )
    days = wh.pattern_days.join(dates.select("pattern", "pattern_date").distinct(), "pattern")
    fact = wh.route_pattern_fact.join(F.broadcast(days), "pattern").select(
        "route_id", "pattern_date", "n_dates", "n_weekdays", F.col("n_weekend").alias("n_weekend_days"),
        "departures", "headway_min", "stops_per_trip", "n_patterns",
    )
    return storage.publish(fact, storage.workspace(spark, data_dir, "marts", "route_pattern_fact"))


def supply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates on which a route's departures differ from a week before."""
    wh = _wh(spark, data_dir)
    s = wh.settings
    return changes.supply_changes(wh.route_pattern_fact, wh.pattern_dates, s.window_start, s.window_end)


def dim_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route dimension with the transport mode label."""
    return _marts(spark, data_dir).dim_route


def daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weather of station S0100 inside the window."""
    return _wh(spark, data_dir).daily_weather


def dim_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather dimension with the rain flag."""
    return _marts(spark, data_dir).dim_weather


def network_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network supply per day with calendar and weather attributes."""
    return _marts(spark, data_dir).network_daily


def route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-route summary of the fact."""
    return _marts(spark, data_dir).route_summary


# stops ------------------------------------------------------------------------------------
def stop_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timetable calls at every stop with coordinates."""
    return _wh(spark, data_dir).stop_activity


def stop_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stop's calls relative to the busiest stop."""
    return stops.stop_intensity(_wh(spark, data_dir).stop_activity)


def busiest_stops(spark: SparkSession, data_dir: str, n: int = MAP_STOPS) -> DataFrame:
    """The ``n`` busiest stops with intensity."""
    return stops.busiest_stops(_wh(spark, data_dir).stop_activity, n)


def stop_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median position of the 3000 busiest stops."""
    return stops.stop_centre(stops.busiest_stops(_wh(spark, data_dir).stop_activity, MAP_STOPS))


def stop_centre_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median position of every stop with coordinates."""
    return stops.stop_centre_approx(_wh(spark, data_dir).stop_activity)


def heatmap_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted points of the 3000 busiest stops."""
    return stops.heatmap_weights(stops.busiest_stops(_wh(spark, data_dir).stop_activity, MAP_STOPS))


# weather files ------------------------------------------------------------------------------
def weather_file_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed weather file: encoding, header line and station metadata."""
    return weather.weather_file_metadata(_wh(spark, data_dir).weather_files)


def resolve_weather_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed weather file: positions of the needed header fields."""
    return weather.resolve_weather_columns(_wh(spark, data_dir).weather_files)


def parse_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data row of every weather file, typed, with its path."""
    return weather.parse_weather(_wh(spark, data_dir).weather_files)


def hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly readings inside the window (not written)."""
    return _wh(spark, data_dir).hourly_weather


# data checks --------------------------------------------------------------------------------
def _checked(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    # Route-days are many times the rows they come from, so each check makes them anew.
    wh = _wh(spark, data_dir).checkpoint("trip_supply", "route_pattern", "pattern_dates", "hourly_weather")
    return wh.checked_tables()


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of every declared not-null column."""
    return quality.check_not_null(_checked(spark, data_dir)).drop("parent")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated-key counts of every declared grain key."""
    return quality.check_unique(_checked(spark, data_dir), by_start=Warehouse.SPLIT_BY_ROUTE).drop("parent")


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan counts of every declared foreign key."""
    return quality.check_relationships(_checked(spark, data_dir))


def run_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every declared check with its failure count."""
    return quality.run_quality_checks(_checked(spark, data_dir), Warehouse.SPLIT_BY_ROUTE)


# Expected schemas of the typed weather and population outputs.
WEATHER_SCHEMA = [
    ("date", "date"), ("hour_utc", "string"), ("station", "string"), ("state", "string"),
    ("precip_mm", "double"), ("temp_c", "double"),
]
POPULATION_SCHEMA = [
    ("payload_id", "bigint"), ("level", "string"), ("region_code", "string"),
    ("region_name", "string"), ("value", "bigint"), ("unit", "string"),
]


def require_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the typed weather and population outputs that differ from the expected schema."""
    wh = _wh(spark, data_dir)
    return quality.require_schema(
        spark,
        [(wh.hourly_weather, WEATHER_SCHEMA, "weather"), (wh.population, POPULATION_SCHEMA, "population")],
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date dimension of the analysis window."""
    return _marts(spark, data_dir).dim_date


# supply by service hour -----------------------------------------------------------------
def stop_calls_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timetable calls per stop and service hour."""
    return hourly.stop_calls_by_hour(_wh(spark, data_dir).stage_stop_times)


def route_supply_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures and headway per route, service and service hour."""
    wh = _wh(spark, data_dir)
    return hourly.route_supply_by_hour(wh.stage_trips, wh.stage_frequencies)


def route_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak service hour of every route and service, with its share of the day's departures."""
    wh = _wh(spark, data_dir)
    return hourly.route_peak_hour(hourly.route_supply_by_hour(wh.stage_trips, wh.stage_frequencies))

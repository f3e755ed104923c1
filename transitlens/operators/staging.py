"""Staging: typed, lenient views of the raw timetable, weather and population tables.

Bad values become NULL rather than failing the load; keys are checked after the
build by :mod:`transitlens.operators.quality`, never enforced here.  Every
function is a narrow projection, so Catalyst prunes the Parquet scan to the
columns it reads and the whole stage runs in generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.functions import columns as C
from transitlens.functions import sqltext as Q


def _optional(df: DataFrame, name: str) -> F.Column:
    """The column if the feed has it, else a NULL string."""
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def stage_stops(raw_stops: DataFrame) -> DataFrame:
    """Stops with ids and names as raw text and coordinates as doubles.

    Stops without usable coordinates are kept (their coordinates are NULL); the
    stop dimension is this table unchanged.
    """
    return raw_stops.select(
        "stop_id",
        "stop_name",
        C.lenient_decimal("stop_lat").alias("stop_lat"),
        C.lenient_decimal("stop_lon").alias("stop_lon"),
    )


def stage_routes(raw_routes: DataFrame) -> DataFrame:
    """Routes: id, names as raw text, and a lenient integer ``route_type``."""
    return raw_routes.select(
        "route_id",
        "route_short_name",
        _optional(raw_routes, "route_long_name").alias("route_long_name"),
        C.lenient_int("route_type").alias("route_type"),
    )


def stage_trips(raw_trips: DataFrame) -> DataFrame:
    """Trips: ids and headsign as text, a lenient integer ``direction_id``."""
    return raw_trips.select(
        "trip_id",
        "route_id",
        "service_id",
        _optional(raw_trips, "trip_headsign").alias("trip_headsign"),
        C.lenient_int(_optional(raw_trips, "direction_id")).alias("direction_id"),
    )


def stage_stop_times(raw_stop_times: DataFrame) -> DataFrame:
    """Stop calls with the key ``trip_id-stop_sequence`` built from the raw text.

    Service times stay text: hours past 23 are valid GTFS and are never parsed.
    """
    return raw_stop_times.select(
        F.concat("trip_id", F.lit("-"), "stop_sequence").alias("stop_time_id"),
        "trip_id",
        "stop_id",
        C.lenient_int("stop_sequence").alias("stop_sequence"),
        "arrival_time",
        "departure_time",
    )


WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")


def stage_calendar(raw_calendar: DataFrame) -> DataFrame:
    """Services with seven integer weekday flags and two ``YYYYMMDD`` validity dates."""
    return raw_calendar.select(
        "service_id",
        *[C.lenient_int(d).alias(d) for d in WEEKDAYS],
        C.yyyymmdd_date("start_date").alias("start_date"),
        C.yyyymmdd_date("end_date").alias("end_date"),
    )


def stage_frequencies(raw_frequencies: DataFrame) -> DataFrame:
    """Headway windows with the key ``trip_id-start_time`` and bounds in seconds."""
    return raw_frequencies.select(
        F.concat("trip_id", F.lit("-"), "start_time").alias("frequency_id"),
        "trip_id",
        "start_time",
        "end_time",
        C.lenient_int("headway_secs").alias("headway_secs"),
        C.service_time_secs("start_time").alias("start_secs"),
        C.service_time_secs("end_time").alias("end_secs"),
    )


def stage_hourly_weather(hourly_weather: DataFrame) -> DataFrame:
    """Hourly readings with the key ``station|date|hour``."""
    return hourly_weather.select(
        F.concat("station", F.lit("|"), C.date_key("date"), F.lit("|"), "hour_utc").alias(
            "weather_key"
        ),
        "date",
        "hour_utc",
        "station",
        "state",
        "precip_mm",
        "temp_c",
    )


def stage_population(population: DataFrame) -> DataFrame:
    """Population per region: a context table, joined to nothing."""
    return population.select(
        "region_code", "region_name", F.col("value").alias("population")
    )


# Reference SQL over the landed tables (DuckDB dialect), one SELECT per staged model.
STAGE_STOPS_SQL = f"""
SELECT stop_id, stop_name, {Q.lenient_decimal('stop_lat')} AS stop_lat,
       {Q.lenient_decimal('stop_lon')} AS stop_lon
FROM gtfs_stops
"""

STAGE_ROUTES_SQL = f"""
SELECT route_id, route_short_name, route_long_name, {Q.lenient_int('route_type')} AS route_type
FROM gtfs_routes
"""

STAGE_TRIPS_SQL = f"""
SELECT trip_id, route_id, service_id, trip_headsign, {Q.lenient_int('direction_id')} AS direction_id
FROM gtfs_trips
"""

STAGE_STOP_TIMES_SQL = f"""
SELECT trip_id || '-' || stop_sequence AS stop_time_id, trip_id, stop_id,
       {Q.lenient_int('stop_sequence')} AS stop_sequence, arrival_time, departure_time
FROM gtfs_stop_times
"""

STAGE_CALENDAR_SQL = (
    "SELECT service_id, "
    + ", ".join(f"{Q.lenient_int(d)} AS {d}" for d in WEEKDAYS)
    + f", {Q.yyyymmdd_date('start_date')} AS start_date, {Q.yyyymmdd_date('end_date')} AS end_date"
    + "\nFROM gtfs_calendar"
)

STAGE_FREQUENCIES_SQL = f"""
SELECT trip_id || '-' || start_time AS frequency_id, trip_id, start_time, end_time,
       {Q.lenient_int('headway_secs')} AS headway_secs,
       {Q.service_time_secs('start_time')} AS start_secs,
       {Q.service_time_secs('end_time')} AS end_secs
FROM gtfs_frequencies
"""

STAGE_POPULATION_SQL = """
SELECT region_code, region_name, value AS population FROM population
"""

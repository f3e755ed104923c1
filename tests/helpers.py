"""Small raw-shaped tables built by the tests (all timetable columns are text)."""

from __future__ import annotations

TRIPS = "route_id string, service_id string, trip_id string, trip_headsign string, direction_id string"
FREQS = "trip_id string, start_time string, end_time string, headway_secs string"
STOP_TIMES = (
    "trip_id string, arrival_time string, departure_time string, stop_id string, stop_sequence string"
)
CALENDAR = (
    "service_id string, monday string, tuesday string, wednesday string, thursday string, "
    "friday string, saturday string, sunday string, start_date string, end_date string"
)
ROUTES = "route_id string, route_short_name string, route_long_name string, route_type string"
STOPS = "stop_id string, stop_name string, stop_lat string, stop_lon string"


def hms(secs: int) -> str:
    return f"{secs // 3600}:{secs % 3600 // 60:02d}:{secs % 60:02d}"


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)

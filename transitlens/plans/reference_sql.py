"""Reference SQL of the SQL-expressible models and queries, over the landed tables.

Each entry states in plain SQL (DuckDB dialect) what one model or query
returns, reading the landed tables under their own names (``gtfs_routes``,
``gtfs_trips`` ...).  The statements are independent of the Spark plans
(trips are joined to every service date directly, for one) and the test suite
checks the Spark operators against them.  :func:`reference_sql` assembles a
complete statement with every model it depends on as a CTE.
"""

from __future__ import annotations

from transitlens.functions.sqltext import with_ctes
from transitlens.operators import dimensions, hourly, staging, stops
from transitlens.plans.settings import Settings
from transitlens.sources import census, weather

_FEED = ("stops", "routes", "trips", "stop_times", "calendar", "frequencies")

# Row counts of the landed timetable tables and of the raw layer.
FEED_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS \"table\", count(*) AS rows FROM gtfs_{t}" for t in _FEED
)
RAW_COUNTS_SQL = " UNION ALL ".join(
    [f"SELECT 'raw_{t}' AS name, count(*) AS rows FROM gtfs_{t}" for t in _FEED]
    + ["SELECT 'raw_weather' AS name, count(*) AS rows FROM hourly_weather",
       "SELECT 'raw_population' AS name, count(*) AS rows FROM population"]
)


# name -> (SELECT, names of the models it reads)
MODELS: dict[str, tuple[str, tuple[str, ...]]] = {
    "stage_stops": (staging.STAGE_STOPS_SQL, ()),
    "stage_routes": (staging.STAGE_ROUTES_SQL, ()),
    "stage_trips": (staging.STAGE_TRIPS_SQL, ()),
    "stage_stop_times": (staging.STAGE_STOP_TIMES_SQL, ()),
    "stage_calendar": (staging.STAGE_CALENDAR_SQL, ()),
    "stage_frequencies": (staging.STAGE_FREQUENCIES_SQL, ()),
    "stop_activity": (stops.STOP_ACTIVITY_SQL, ("stage_stops", "stage_stop_times")),
    "stop_intensity": (stops.STOP_INTENSITY_SQL, ("stop_activity",)),
    "busiest_stops": (stops.BUSIEST_STOPS_SQL, ("stop_activity",)),
    "stop_centre": (stops.STOP_CENTRE_SQL, ("busiest_stops",)),
    "heatmap_weights": (stops.HEATMAP_WEIGHTS_SQL, ("busiest_stops",)),
    "weather_lines": (weather.WEATHER_LINES_SQL, ()),
    "weather_file_metadata": (weather.WEATHER_FILE_METADATA_SQL, ("weather_lines",)),
    "resolve_weather_columns": (
        weather.RESOLVE_WEATHER_COLUMNS_SQL,
        ("weather_lines", "weather_file_metadata"),
    ),
    "parse_weather": (
        weather.PARSE_WEATHER_SQL,
        ("weather_lines", "weather_file_metadata", "resolve_weather_columns"),
    ),
    "hourly_weather": (weather.HOURLY_WEATHER_SQL, ("parse_weather",)),
    "stage_hourly_weather": (dimensions.STAGE_HOURLY_WEATHER_SQL, ("hourly_weather",)),
    "population": (census.POPULATION_SQL, ()),
    "stage_population": (staging.STAGE_POPULATION_SQL, ("population",)),
    "feed_counts": (FEED_COUNTS_SQL, ()),
    "raw_counts": (RAW_COUNTS_SQL, ("hourly_weather", "population")),
    "stop_calls_by_hour": (hourly.STOP_CALLS_BY_HOUR_SQL, ("stage_stop_times",)),
    "route_supply_by_hour": (hourly.ROUTE_SUPPLY_BY_HOUR_SQL, ("stage_frequencies", "stage_trips")),
    "route_peak_hour": (hourly.ROUTE_PEAK_HOUR_SQL, ("route_supply_by_hour",)),
}


def _order(name: str, seen: list[str]) -> None:
    if name in seen:
        return
    for dep in MODELS[name][1]:
        _order(dep, seen)
    seen.append(name)


def _bind(sql: str, s: Settings) -> str:
    """Fill the ``{start}``, ``{end}``, ``{station}`` and ``{cutoff}`` placeholders."""
    for key, value in (
        ("start", s.window_start),
        ("end", s.window_end),
        ("station", s.station),
        ("cutoff", s.cutoff),
    ):
        sql = sql.replace("{" + key + "}", str(value))
    return sql


def reference_sql(name: str, settings: Settings | None = None) -> str:
    """A complete DuckDB statement for model or query ``name``."""
    s = settings or Settings()
    chain: list[str] = []
    _order(name, chain)
    ctes = [(n, _bind(MODELS[n][0], s)) for n in chain]
    return with_ctes(ctes[:-1], ctes[-1][1]) if len(ctes) > 1 else ctes[-1][1]


def names() -> list[str]:
    return list(MODELS)

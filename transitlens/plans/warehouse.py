"""The star schema of one data folder, built lazily from the landed tables.

:class:`Warehouse` wires the staging, supply, weather and mart operators
together for a data folder and a set of :class:`Settings`.  Each model is a
lazy DataFrame created on first use and shared by everything built from it,
so a query that needs the fact twice plans it once (Spark then reuses the
common exchanges).  Nothing is computed until an action runs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from transitlens.operators import dimensions, marts, staging, stops, supply
from transitlens.plans.settings import Settings
from transitlens.sources import census, tables, weather


# Route-day rows each task of the fact expansion should write, at most; there are as many tasks as cores at least.
ROUTE_DAYS_PER_PARTITION = 2_000_000


class Warehouse:
    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.settings = settings or Settings.of(spark)

    def checkpoint(self, *names: str) -> "Warehouse":
        """Materialise models that many consumers read, cutting their lineage.

        Uses reliable checkpoints in the session's checkpoint folder (a shared
        folder on a cluster), so a lost executor never forces a recompute of
        the upstream plan.  Call before building anything derived from them.
        """
        from transitlens.plans import storage

        storage.checkpoint_root(self.spark)
        for name in names:
            self.__dict__[name] = getattr(self, name).checkpoint(eager=True)
        if "route_pattern" in names:
            # A stored table has lost its split by route, which spares what is made from it larger shuffles.
            self.route_pattern = self.route_pattern.repartition(self.route_parts, "route_id")
        return self

    def with_stored_marts(self) -> "Warehouse":
        """Read the marts from the stored build if it is current; without one all is built from the landed tables."""
        from transitlens.plans import mart_store

        self.__dict__.update(mart_store.current_marts(self.spark, self.data_dir, self.settings))
        return self

    # landed tables -----------------------------------------------------------------
    def raw(self, table: str) -> DataFrame:
        return tables.read_gtfs(self.spark, self.data_dir, table)

    @cached_property
    def weather_files(self) -> DataFrame:
        return tables.read_weather_files(self.spark, self.data_dir)

    @cached_property
    def census_payloads(self) -> DataFrame:
        return tables.read_census_payloads(self.spark, self.data_dir)

    # staging -----------------------------------------------------------------------
    @cached_property
    def stage_stops(self) -> DataFrame:
        return staging.stage_stops(self.raw("stops"))

    @cached_property
    def stage_routes(self) -> DataFrame:
        return staging.stage_routes(self.raw("routes"))

    @cached_property
    def stage_trips(self) -> DataFrame:
        return staging.stage_trips(self.raw("trips"))

    @cached_property
    def stage_stop_times(self) -> DataFrame:
        return staging.stage_stop_times(self.raw("stop_times"))

    @cached_property
    def stage_calendar(self) -> DataFrame:
        return staging.stage_calendar(self.raw("calendar"))

    @cached_property
    def stage_frequencies(self) -> DataFrame:
        return staging.stage_frequencies(self.raw("frequencies"))

    @cached_property
    def hourly_weather(self) -> DataFrame:
        s = self.settings
        return weather.hourly_weather(self.weather_files, s.window_start, s.window_end)

    @cached_property
    def stage_hourly_weather(self) -> DataFrame:
        return staging.stage_hourly_weather(self.hourly_weather)

    @cached_property
    def population(self) -> DataFrame:
        return census.parse_population(self.census_payloads)

    @cached_property
    def stage_population(self) -> DataFrame:
        return staging.stage_population(self.population)

    # supply ------------------------------------------------------------------------
    @cached_property
    def service_dates(self) -> DataFrame:
        s = self.settings
        return supply.service_dates(self.stage_calendar, s.window_start, s.window_end)

    @cached_property
    def trip_supply(self) -> DataFrame:
        return supply.trip_supply(self.stage_trips, self.stage_frequencies, self.stage_stop_times)

    @cached_property
    def _day_patterns(self) -> tuple[DataFrame, DataFrame]:
        return supply.day_patterns(self.service_dates)

    @cached_property
    def pattern_dates(self) -> DataFrame:
        """(date, pattern): the day pattern of every date on which some service runs."""
        return self._day_patterns[0]

    @cached_property
    def pattern_members(self) -> DataFrame:
        return self._day_patterns[1]

    @cached_property
    def members_bound(self) -> int:
        """Rows that ``pattern_members`` has at most; the calendar is counted from its Parquet metadata."""
        return self.raw("calendar").count() * self.settings.window_days

    def spread(self, rows: int, table: str = "trips") -> int:
        """Parts to spread routes or stops over so that each has about ``rows`` rows of ``table`` at most, one for each core at least."""
        # Rows are counted from Parquet metadata.
        return max(self.spark.sparkContext.defaultParallelism, -(-self.raw(table).count() // rows))

    @cached_property
    def route_parts(self) -> int:
        """Parts to split routes into; route-days are at most trips times window days."""
        return self.spread(max(1, ROUTE_DAYS_PER_PARTITION // self.settings.window_days))

    @cached_property
    def route_pattern(self) -> DataFrame:
        """Unrounded supply per (route, day pattern), the compressed route-day supply."""
        return supply.route_pattern_supply(self.trip_supply, self.pattern_members, self.members_bound, self.route_parts)

    @cached_property
    def route_day_supply(self) -> DataFrame:
        return supply.expand_patterns(
            self.route_pattern, self.pattern_dates, self.settings.window_days
        )

    @cached_property
    def route_day_fact(self) -> DataFrame:
        return supply.fact_on_dates(self.route_pattern_fact, self.pattern_dates, self.settings.window_days)

    @cached_property
    def route_pattern_fact(self) -> DataFrame:
        """The route-day fact compressed to one row per (route, day pattern)."""
        return supply.route_pattern_fact(self.route_pattern)

    @cached_property
    def pattern_days(self) -> DataFrame:
        return marts.pattern_days(self.pattern_dates)

    @cached_property
    def route_means(self) -> DataFrame:
        """Per route: unrounded mean departures and headway over its fact dates."""
        return marts.route_means_from_patterns(self.route_pattern_fact, self.pattern_days)

    @cached_property
    def daily_totals(self) -> DataFrame:
        """Per fact date: total departures."""
        return marts.daily_totals_from_patterns(self.route_pattern_fact, self.pattern_dates).select(
            "date", "total_departures"
        )

    # dimensions and marts ------------------------------------------------------------
    @cached_property
    def dim_route(self) -> DataFrame:
        return dimensions.dim_route(self.stage_routes)

    @cached_property
    def dim_stop(self) -> DataFrame:
        return self.stage_stops

    @cached_property
    def dim_date(self) -> DataFrame:
        s = self.settings
        return dimensions.dim_date(self.spark, s.window_start, s.window_end)

    @cached_property
    def daily_weather(self) -> DataFrame:
        s = self.settings
        return dimensions.daily_weather(
            self.stage_hourly_weather, s.station, s.window_start, s.window_end
        )

    @cached_property
    def dim_weather(self) -> DataFrame:
        return dimensions.dim_weather(self.daily_weather)

    @cached_property
    def route_summary(self) -> DataFrame:
        return marts.route_summary_from_patterns(self.route_pattern_fact, self.pattern_days)

    @cached_property
    def network_daily(self) -> DataFrame:
        return marts.network_daily_from_patterns(
            self.route_pattern_fact, self.pattern_dates, self.dim_date, self.dim_weather
        )

    @cached_property
    def stop_activity(self) -> DataFrame:
        return stops.stop_activity(self.stage_stops, self.stage_stop_times)

    # data checks ---------------------------------------------------------------------
    CHECKED_TABLES = (
        "stage_stops", "stage_routes", "stage_trips", "stage_stop_times", "stage_calendar",
        "stage_frequencies", "stage_hourly_weather", "stage_population", "population",
        "trip_supply", "service_dates", "route_day_supply", "route_day_fact", "daily_weather",
        "dim_weather", "dim_route", "dim_date", "route_summary", "network_daily",
    )

    # Those that are split by route when they are made from the day patterns.
    SPLIT_BY_ROUTE = frozenset({"route_day_supply", "route_day_fact"})

    def checked_tables(self) -> dict[str, DataFrame]:
        """The tables the declared checks read, by the names the checks use."""
        out = {name: getattr(self, name) for name in self.CHECKED_TABLES}
        out["ingest_population"] = out.pop("population")
        return out

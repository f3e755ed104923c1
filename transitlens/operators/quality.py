"""Declared data checks: not-null, unique keys and relationships (foreign keys).

Each check is one aggregate (counting rows, or keys that repeat, or child
keys without a parent via a left anti join) and all checks of a run are a
single union, so they are planned together and shared inputs are read once.
A check reports how many rows or keys fail; it never stops the query.  The
caller decides which failing checks are fatal (:func:`raise_on_failures`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Declared not-null columns, as (table, column).
NOT_NULL = [
    ("stage_stops", "stop_id"),
    ("stage_routes", "route_id"),
    ("stage_trips", "trip_id"),
    ("stage_trips", "route_id"),
    ("stage_stop_times", "stop_time_id"),
    ("stage_stop_times", "trip_id"),
    ("stage_stop_times", "stop_id"),
    ("stage_stop_times", "stop_sequence"),
    ("stage_calendar", "service_id"),
    ("stage_frequencies", "frequency_id"),
    ("stage_frequencies", "trip_id"),
    ("stage_frequencies", "headway_secs"),
    ("stage_hourly_weather", "weather_key"),
    ("stage_hourly_weather", "date"),
    ("stage_population", "region_code"),
    ("trip_supply", "trip_id"),
    ("trip_supply", "route_id"),
    ("trip_supply", "service_id"),
    ("service_dates", "service_date_key"),
    ("service_dates", "service_id"),
    ("service_dates", "date"),
    ("route_day_supply", "route_day_key"),
    ("route_day_supply", "route_id"),
    ("route_day_supply", "date"),
    ("route_day_fact", "route_day_key"),
    ("route_day_fact", "route_id"),
    ("route_day_fact", "date"),
    ("route_day_fact", "departures"),
    ("daily_weather", "date"),
    ("dim_weather", "date"),
    ("dim_route", "route_id"),
    ("dim_date", "date"),
    ("route_summary", "route_id"),
    ("network_daily", "date"),
]

# Declared grain keys, as (table, column).
UNIQUE = [
    ("stage_stops", "stop_id"),
    ("stage_routes", "route_id"),
    ("stage_trips", "trip_id"),
    ("stage_stop_times", "stop_time_id"),
    ("stage_calendar", "service_id"),
    ("stage_frequencies", "frequency_id"),
    ("stage_hourly_weather", "weather_key"),
    ("stage_population", "region_code"),
    ("trip_supply", "trip_id"),
    ("service_dates", "service_date_key"),
    ("route_day_supply", "route_day_key"),
    ("route_day_fact", "route_day_key"),
    ("daily_weather", "date"),
    ("dim_weather", "date"),
    ("dim_route", "route_id"),
    ("dim_date", "date"),
    ("route_summary", "route_id"),
    ("network_daily", "date"),
]

# Declared relationships, as (child table, child column, parent table, parent column).
RELATIONSHIPS = [
    ("trip_supply", "trip_id", "stage_trips", "trip_id"),
    ("trip_supply", "route_id", "stage_routes", "route_id"),
    ("trip_supply", "service_id", "stage_calendar", "service_id"),
    ("service_dates", "service_id", "stage_calendar", "service_id"),
    ("daily_weather", "date", "stage_hourly_weather", "date"),
    ("stage_population", "region_code", "ingest_population", "region_code"),
    ("route_day_supply", "route_id", "stage_routes", "route_id"),
    ("route_day_fact", "route_id", "dim_route", "route_id"),
    ("route_day_fact", "date", "dim_date", "date"),
    ("route_day_fact", "date", "dim_weather", "date"),
    ("route_summary", "route_id", "dim_route", "route_id"),
    ("network_daily", "date", "dim_date", "date"),
]

CHECK_COLUMNS = ["table", "column", "parent", "check", "n_failures"]


def _row(table: str, column: str, parent: str | None, check: str, n: F.Column) -> list[F.Column]:
    return [
        F.lit(table).alias("table"),
        F.lit(column).alias("column"),
        F.lit(parent).cast("string").alias("parent"),
        F.lit(check).alias("check"),
        n.cast("bigint").alias("n_failures"),
    ]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_not_null(tables: dict[str, DataFrame], declared=NOT_NULL) -> DataFrame:
    """One row per declared column with the number of NULL rows.

    All declared columns of one table are counted in a single pass over it.
    """
    frames = []
    by_table: dict[str, list[str]] = {}
    for table, column in declared:
        by_table.setdefault(table, []).append(column)
    for table, columns in by_table.items():
        counts = tables[table].agg(
            *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)]
        )
        rows = F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column"), F.col(f"_n{i}").alias("n"))
                    for i, c in enumerate(columns)
                ]
            )
        )
        frames.append(
            counts.select(rows.alias("r")).select(
                F.lit(table).alias("table"),
                F.col("r.column").alias("column"),
                F.lit(None).cast("string").alias("parent"),
                F.lit("not_null").alias("check"),
                F.col("r.n").cast("bigint").alias("n_failures"),
            )
        )
    return _union(frames)


# Columns that their table's key begins with: rows that share the key share them too.
KEY_STARTS_WITH = {"route_day_key": "route_id"}


def check_unique(tables: dict[str, DataFrame], declared=UNIQUE, by_start: frozenset[str] = frozenset()) -> DataFrame:
    """One row per declared key: distinct non-NULL key values found on more than one row.

    ``by_start`` names tables that are already split by the column their key begins
    with (:data:`KEY_STARTS_WITH`); their rows are then counted where they are.
    """
    frames = []
    for table, column in declared:
        repeated = (
            tables[table]
            .where(F.col(column).isNotNull())
            .groupBy(*([KEY_STARTS_WITH[column]] if table in by_start else []), column)
            .agg(F.count(F.lit(1)).alias("_rows"))
            .where(F.col("_rows") > 1)
        )
        frames.append(
            repeated.agg(F.count(F.lit(1)).alias("_n")).select(
                *_row(table, column, None, "unique", F.col("_n"))
            )
        )
    return _union(frames)


def check_relationships(tables: dict[str, DataFrame], declared=RELATIONSHIPS) -> DataFrame:
    """One row per declared foreign key: child rows whose non-NULL key has no parent.

    Child rows are counted per key before the join, so a service or date that
    carries most rows is not shuffled row by row.
    """
    frames = []
    for child, column, parent, parent_column in declared:
        keys = tables[parent].select(F.col(parent_column).alias(column)).distinct()
        orphans = (
            tables[child]
            .where(F.col(column).isNotNull())
            .groupBy(column)
            .agg(F.count(F.lit(1)).alias("_rows"))
            .join(keys, column, "left_anti")
        )
        frames.append(
            orphans.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("_n")).select(
                *_row(child, column, f"{parent}.{parent_column}", "relationships", F.col("_n"))
            )
        )
    return _union(frames)


def run_quality_checks(tables: dict[str, DataFrame], by_start: frozenset[str] = frozenset()) -> DataFrame:
    """Every declared check of the given tables, failing or not, as rows of :data:`CHECK_COLUMNS`.

    Relationships are checked where both of their tables are given. ``by_start`` is that of :func:`check_unique`.
    """
    return _union(
        [
            check_not_null(tables, [c for c in NOT_NULL if c[0] in tables]).select(*CHECK_COLUMNS),
            check_unique(tables, [c for c in UNIQUE if c[0] in tables], by_start).select(*CHECK_COLUMNS),
            check_relationships(tables, [c for c in RELATIONSHIPS if c[0] in tables and c[2] in tables]).select(*CHECK_COLUMNS),
        ]
    )


def raise_on_failures(results: list, fatal: set[tuple[str, str, str]]) -> None:
    """Raise if any failing check is named fatal as (table, column, check)."""
    bad = [
        r for r in results if r["n_failures"] and (r["table"], r["column"], r["check"]) in fatal
    ]
    if bad:
        listed = ", ".join(f"{r['table']}.{r['column']} {r['check']}={r['n_failures']}" for r in bad)
        raise ValueError(f"fatal data checks failed: {listed}")


def schema_mismatches(df: DataFrame, expected: list[tuple[str, str]], table: str) -> list[tuple]:
    """Every column whose name or type differs from ``expected`` (nullability ignored).

    Returns (table, column, expected_type, actual_type) tuples; the actual type
    is None for an absent column.  Every mismatch is reported, not just the first.
    """
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return [
        (table, name, want, actual.get(name))
        for name, want in expected
        if actual.get(name) != want
    ]


def require_schema(spark, checks: list[tuple[DataFrame, list[tuple[str, str]], str]]) -> DataFrame:
    """Schema mismatches of several tables as one DataFrame (empty when all match)."""
    rows = [row for df, expected, table in checks for row in schema_mismatches(df, expected, table)]
    return spark.createDataFrame(
        rows, "table string, column string, expected_type string, actual_type string"
    )

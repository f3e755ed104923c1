"""Access to the landed tables of a data folder.

A data folder holds one Parquet dataset per landed table:

* ``gtfs_stops``, ``gtfs_routes``, ``gtfs_trips``, ``gtfs_stop_times``,
  ``gtfs_calendar``, ``gtfs_frequencies``: timetable tables, all text, as read
  from the feed's CSV files;
* ``weather_files``: one row per landed station file (``path``,
  ``modification_time``, ``length``, ``content`` bytes);
* ``census_payloads``: one row per fetched population payload (``body`` JSON).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

GTFS_TABLES = ("stops", "routes", "trips", "stop_times", "calendar", "frequencies")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def landed_paths(data_dir: str) -> list[str]:
    """Addresses of all landed tables."""
    names = [*(f"gtfs_{t}" for t in GTFS_TABLES), "weather_files", "census_payloads"]
    return [table_path(data_dir, name) for name in names]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table of ``data_dir`` by name."""
    return spark.read.parquet(table_path(data_dir, name))


def read_gtfs(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a landed timetable table (``stops``, ``routes`` ...) as text columns."""
    if table not in GTFS_TABLES:
        raise ValueError(f"unknown timetable table {table!r}")
    return read_table(spark, data_dir, f"gtfs_{table}")


def read_weather_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_files")


def read_census_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "census_payloads")

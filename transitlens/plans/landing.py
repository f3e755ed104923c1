"""Land source files as tables of a data folder, where all other jobs start.

Each job writes tables that the folder doesn't hold yet and fails if one
exists, so landed data is never replaced: a new feed goes to a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitlens.sources import archives, gtfs, tables


def land_feed(spark: SparkSession, source: str, data_dir: str) -> DataFrame:
    """Write the six timetable tables of a feed, held in a folder or a zip archive; report row counts.

    All tables are checked for their required columns before any is written.
    """
    feed = {t: gtfs.require_columns(gtfs.read_feed(spark, source, t), t, source) for t in tables.GTFS_TABLES}
    for table, rows in feed.items():
        rows.write.parquet(tables.table_path(data_dir, f"gtfs_{table}"))
    counts = [(t, tables.read_gtfs(spark, data_dir, t).count()) for t in feed]
    return spark.createDataFrame(counts, "table string, rows bigint")


def land_weather_archives(spark: SparkSession, source: str, stations: list[str], data_dir: str) -> DataFrame:
    """Write ``weather_files`` from the yearly archives in a folder: one file for each year and station."""
    codes = spark.createDataFrame([(s,) for s in stations], "station string")
    archives.read_station_files(spark, source, codes).write.parquet(tables.table_path(data_dir, "weather_files"))
    return tables.read_weather_files(spark, data_dir)

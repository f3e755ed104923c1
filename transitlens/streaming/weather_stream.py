"""Keep the hourly weather table current as station files land.

A file stream (``binaryFile`` source) picks up new files in modification-time
order.  Each micro-batch is parsed exactly like the batch ingest and
appended as sub-table ``batch=<id>`` of the hourly table, written through the
versioned publisher: a batch replayed after a crash commits a newer version
of the same sub-table instead of adding rows twice, and the stream's
checkpoint records which files each batch took, so no file is lost or
repeated across restarts.  A file that cannot be parsed fails the batch and
stops the stream with its path in the error.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.plans import storage
from transitlens.sources import weather

# A file may land long after its time stamp; by default the source passes over old ones.
ANY_AGE = "36500d"
# Columns of Spark's binary file source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def start_weather_stream(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    start: dt.date,
    end: dt.date,
    max_files_per_trigger: int = 8,
    available_now: bool = True,
):
    """Start the stream; returns the ``StreamingQuery``."""
    files = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", ANY_AGE)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(landing_dir)
        .select("path", F.col("modificationTime").alias("modification_time"), "length", "content")
    )

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        rows = weather.hourly_weather(batch, start, end)
        storage.publish(rows, f"{table_dir.rstrip('/')}/batch={batch_id:012d}")

    writer = files.writeStream.foreachBatch(append_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_hourly_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The hourly table appended by the stream (every batch at its newest version)."""
    paths = storage.batch_dirs(spark, table_dir)
    if not paths:
        return spark.createDataFrame(
            [], "date date, hour_utc string, station string, state string, precip_mm double, temp_c double"
        )
    return spark.read.parquet(*paths)


def run_weather_stream(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    start: dt.date,
    end: dt.date,
    max_files_per_trigger: int = 8,
) -> DataFrame:
    """Process every file landed so far, then return the hourly table."""
    query = start_weather_stream(
        spark, landing_dir, table_dir, checkpoint_dir, start, end, max_files_per_trigger
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return read_hourly_table(spark, table_dir)

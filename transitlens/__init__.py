"""transitlens: planned-transit analytics on Spark.

Reads a frequency-based GTFS timetable, landed hourly weather station files and
census population payloads, builds a star schema of planned service (departures
and headway per route and day) and answers the analytical, data-quality and
demand-model questions asked of it.  Every operator takes and returns Spark
DataFrames; parameters such as the analysis window are plain arguments.
"""

from transitlens.plans.settings import Settings

__all__ = ["Settings"]

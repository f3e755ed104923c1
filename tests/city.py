"""A small made-up city: a data folder whose results can be worked out by hand.

Two weeks from Monday 2 June 2025. Line r1 runs on weekdays, six times between six
and seven; r2 runs daily, six times between six and eight. Both lines show the name 10.
"""

from __future__ import annotations

import datetime as dt

from tests.helpers import CALENDAR, FREQS, ROUTES, STOP_TIMES, STOPS, TRIPS
from transitlens.sources.tables import table_path

WEATHER = """UF:;XA
ESTACAO:;Alto
CODIGO (WMO):;S0100
DATA;HORA UTC;PRECIPITACAO TOTAL;TEMPERATURA DO AR - BULBO SECO
2025/06/02;0000 UTC;1,5;10,0
2025/06/02;0100 UTC;;14,0
2025/06/03;0000 UTC;0;-9999
"""
CENSUS = '[{"NN": "level", "D1C": "code", "D1N": "name", "MN": "unit", "V": "value"}, {"NN": "City", "D1C": "07", "D1N": "Alto", "MN": "People", "V": "1200"}, {"NN": "City", "D1C": "08", "D1N": "Baixo", "MN": "People", "V": "..."}]'

FEED = {
    "gtfs_stops": (STOPS, [("a", "Alto", "1.0", "10"), ("b", "Baixo", " 3.0", "20"), ("c", "Campo", "2,0", "30")]),
    "gtfs_routes": (ROUTES, [("r2", "10", None, "1"), ("r1", "10", "Alto - Baixo", "3"), ("r3", "9", "", "700")]),
    "gtfs_trips": (TRIPS, [("r1", "WEEK", "t1", None, "0"), ("r2", "ALL", "t2", "Alto", "x")]),
    "gtfs_stop_times": (STOP_TIMES, [
        ("t1", "6:00:00", "6:00:00", "a", "1"), ("t1", "6:25:00", "6:26:00", "b", "2"),
        ("t2", "6:00:00", "6:00:00", "b", "1"), ("t2", "6:10:00", "6:10:00", "c", "2"), ("t2", "6:40:00", None, "a", "3"), ("t2", None, None, "a", "4"),
    ]),
    "gtfs_frequencies": (FREQS, [("t1", "6:00:00", "7:00:00", "600"), ("t2", "6:00:00", "8:00:00", "1200")]),
    "gtfs_calendar": (CALENDAR, [
        ("WEEK", "1", "1", "1", "1", "1", "0", "0", "20250602", "20250615"), ("ALL", "1", "1", "1", "1", "1", "1", "1", "20250602", "20250615"),
    ]),
}


def write_city(spark, folder: str) -> str:
    for name, (schema, rows) in FEED.items():
        spark.createDataFrame(rows, schema).write.parquet(table_path(folder, name))
    stamp = dt.datetime(2025, 7, 1)
    content = bytearray(WEATHER.encode())
    spark.createDataFrame(
        [("2025/alto.csv", stamp, len(content), content)], "path string, modification_time timestamp, length bigint, content binary"
    ).write.parquet(table_path(folder, "weather_files"))
    spark.createDataFrame([(1, "XA", stamp, CENSUS)], "payload_id bigint, state string, fetched_at timestamp, body string").write.parquet(
        table_path(folder, "census_payloads")
    )
    return folder

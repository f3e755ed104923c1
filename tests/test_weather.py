import pytest

from tests.conftest import d
from transitlens.operators import dimensions, staging
from transitlens.sources import weather

# Made-up station files for the test, in the layouts stations publish.
STATION = (
    "UF:;XB\nESTAÇÃO:;PORTO ÁGATA\nCODIGO (WMO):;Q077\nALTITUDE:;12\n"
    "Data;Hora UTC;TEMPERATURA DO AR - BULBO SECO, HORARIA (°C);PRECIPITAÇÃO TOTAL, HORÁRIO (mm);VENTO;\n"
    "2025/05/30;2200 UTC;11,3;0,2;3;\n"
    "2025/08/14;0900 UTC;8,5;4,6;2;\n2025/08/14;1000 UTC;9,5;;2;\n2025/08/14;1100 UTC;-9999;0,9;1;\n"
    "2025/08/15;0000 UTC;13,25;0;1;\n"
    "2026/06/02;0300 UTC;7,0;7,7;1;\n2026/06/02;04"
)
DASHED = (
    "UF:;YC\r\nESTACAO:;MORRO SECO\r\nCODIGO:;K9\r\n"
    "Data;HORA (UTC);UMIDADE;PRECIPITACAO TOTAL (mm);TEMPERATURA DO AR (°C)\r\n"
    "2025-11-20;06:00;80;1,5; 24,75 \r\n2025-11-20;07:00;81;null;\r\n"
)
NO_HOUR = "CODIGO (WMO):;W3\nDATA;TEMPERATURA DO AR - BULBO SECO;PRECIPITAÇÃO TOTAL, HORÁRIO (mm)\n2025/12/24;30,5;0,0\n"
BROKEN = "UF:;SP\nCODIGO (WMO):;X9\nnothing here\n"

WINDOW = (d("2025-06-01"), d("2026-05-31"))


def _files(spark, items):
    rows = [(p, None, len(b), bytearray(b)) for p, b in items]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")


def test_metadata_encoding_and_positions(spark):
    contents = {"a": STATION.encode("latin-1"), "b": DASHED.encode(), "c": NO_HOUR.encode(), "z": BROKEN.encode()}
    files = _files(spark, contents.items())
    columns = ["encoding", "header_line", "station", "station_name", "state"]
    meta = {r["path"]: [r[c] for c in columns] for r in weather.weather_file_metadata(files).collect()}
    assert meta["a"] == ["ISO-8859-1", 5, "Q077", "PORTO ÁGATA", "XB"]
    assert meta["b"] == ["UTF-8", 4, "K9", "MORRO SECO", "YC"]
    assert meta["c"][:3] == ["UTF-8", 2, "W3"] and meta["z"][1] is None
    columns = ["date_pos", "hour_pos", "precip_pos", "temp_pos"]
    positions = {r["path"]: [r[c] for c in columns] for r in weather.resolve_weather_columns(files).collect()}
    assert positions["a"] == [1, 2, 4, 3] and positions["b"] == [1, 2, 4, 5]
    assert positions["c"] == [1, None, 3, 2]  # HORARIO is not the word HORA


def test_rows_readings_and_window(spark):
    files = _files(spark, [("a", STATION.encode("latin-1")), ("b", DASHED.encode())])
    assert weather.parse_weather(files).count() == 7 + 2
    rows = weather.hourly_weather(files, *WINDOW).collect()
    got = {(r["station"], str(r["date"]), r["hour_utc"]): (r["precip_mm"], r["temp_c"]) for r in rows}
    assert got == {
        ("Q077", "2025-08-14", "0900 UTC"): (4.6, 8.5), ("Q077", "2025-08-14", "1000 UTC"): (None, 9.5),
        ("Q077", "2025-08-14", "1100 UTC"): (0.9, None), ("Q077", "2025-08-15", "0000 UTC"): (0.0, 13.25),
        ("K9", "2025-11-20", "06:00"): (1.5, 24.75), ("K9", "2025-11-20", "07:00"): (None, None),
    }


def test_daily_weather_of_one_station(spark):
    files = _files(spark, [("a", STATION.encode("latin-1")), ("copy/a", STATION.encode("latin-1")), ("b", DASHED.encode())])
    hourly = staging.stage_hourly_weather(weather.hourly_weather(files, *WINDOW))
    daily = dimensions.daily_weather(hourly, "Q077", *WINDOW)
    first = daily.orderBy("date").first()
    assert first["precip_total_mm"] == pytest.approx(11.0)  # the copy counts twice
    assert first["temp_mean_c"] == pytest.approx(9.0) and first["hours_observed"] == 6
    rained = {str(r["date"]): r["rained"] for r in dimensions.dim_weather(daily).collect()}
    assert rained == {"2025-08-14": True, "2025-08-15": False}


def test_a_file_without_header_fails_with_its_path(spark):
    files = _files(spark, [("a", STATION.encode("latin-1")), ("broken.csv", BROKEN.encode())])
    for read in (lambda: weather.hourly_weather(files, *WINDOW), lambda: weather.parse_weather(files)):
        with pytest.raises(Exception, match="broken.csv"):
            read().collect()

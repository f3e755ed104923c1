import datetime as dt
import zipfile

import pytest
from transitlens import __main__ as command_line
from transitlens.functions.columns import fold_text
from transitlens.operators import quality
from transitlens.plans import landing
from transitlens.plans.settings import Settings


def test_station_files_keep_their_bytes(spark, tmp_path):
    (tmp_path / "archives").mkdir()
    for year in (2024, 2025):
        with zipfile.ZipFile(tmp_path / f"archives/{year}.zip", "w") as archive:
            archive.writestr("north/X_S0300_.CSV", f"{year}\xe7".encode("latin-1"))
            archive.writestr("X_S0301_.CSV", "other station")
    landed = landing.land_weather_archives(spark, str(tmp_path / "archives"), ["S0300"], str(tmp_path / "data")).collect()
    assert sorted(bytes(r["content"]) for r in landed) == [b"2024\xe7", b"2025\xe7"]
    assert all(r["length"] == 5 and r["path"].endswith(".zip/north/X_S0300_.CSV") for r in landed)


def test_settings_follow_the_session(spark):
    spark.conf.set("spark.transitlens.window_start", "2025-07-01")
    spark.conf.set("spark.transitlens.seed", "9")
    try:
        found = Settings.of(spark)
    finally:
        spark.conf.unset("spark.transitlens.window_start")
        spark.conf.unset("spark.transitlens.seed")
    assert found == Settings(window_start=dt.date(2025, 7, 1), seed=9) and Settings.of(spark) == Settings()


def test_questions_refuse_parameters_they_do_not_take(capsys):
    for arguments in (["show", "x", "stage_stops", "--n", "3"], ["show", "x", "dt"], ["land-feed", "x"]):
        with pytest.raises(SystemExit):
            command_line.main(arguments)
    assert "stage_stops takes no n" in capsys.readouterr().err


def test_accents_of_any_letter_fold(spark):
    words = spark.createDataFrame([("São Tomé",), ("ŘEKA ő",), ("Várzea ",), ("Ångström ǵ",), (None,)], "word string")
    assert [r[0] for r in words.select(fold_text("word")).collect()] == ["SAO TOME", "REKA O", "VARZEA", "ANGSTROM G", None]


def test_orphans_count_every_child_row(spark):
    child = spark.createDataFrame([("k",), ("k",), ("m",), (None,)], "parent_id string")
    parent = spark.createDataFrame([("m",), ("m",)], "id string")
    declared = [("child", "parent_id", "parent", "id"), ("parent", "id", "parent", "id")]
    found = quality.check_relationships({"child": child, "parent": parent}, declared)
    assert [r["n_failures"] for r in found.collect()] == [2, 0]

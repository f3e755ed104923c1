import unicodedata

from transitlens.functions import columns as C


def _one(spark, expr, values, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_lenient_int_trims_and_rejects_fractions(spark):
    got = _one(spark, C.lenient_int("s"), [" 3", "07", "600.0", "", "bus", "-300", None, "\t5\r"])
    assert got == [3, 7, None, None, None, -300, None, 5]


def test_lenient_decimal_needs_a_point_not_a_comma(spark):
    got = _one(
        spark, C.lenient_decimal("s"),
        ["-21.25", " -47.5 ", "-21,37", "", "NaN", "1e3", "1d", ".5", None],
    )
    assert got == [-21.25, -47.5, None, None, None, None, None, 0.5, None]


def test_service_time_keeps_hours_past_midnight(spark):
    got = _one(spark, C.service_time_secs("s"), ["25:30:00", "5:00:00", "25:xx:00", "10:00", None])
    assert got == [91800, 18000, None, None, None]


def test_yyyymmdd_dates_are_strict(spark):
    got = _one(spark, C.yyyymmdd_date("s"), ["20250601", "2025-06-01", "20250230", None])
    assert [str(x) if x else None for x in got] == ["2025-06-01", None, None, None]


def test_rounding_halves_away_from_zero_and_settles_float_noise(spark):
    got = _one(spark, C.round_half_away("x", 0), [2.5, -2.5, 1 / 3 + 1 / 6, 0.49999999999999994], "x double")
    assert got == [3.0, -3.0, 1.0, 1.0]
    assert _one(spark, C.round_half_away("x", 2), [1.005], "x double") == [1.01]
    assert _one(spark, C.round_half_even("x", 1), [0.25, 0.35], "x double") == [0.2, 0.4]


def test_fold_text_strips_precomposed_and_combining_accents(spark):
    decomposed = "Esta" + "ç" + "ão"  # made-up NFD text for the test
    got = _one(spark, C.fold_text("s"), ["  Precipitação ", decomposed, "CÓDIGO (WMO)"])
    assert got == ["PRECIPITACAO", "ESTACAO", "CODIGO (WMO)"]

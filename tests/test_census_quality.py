import json

import pytest

from transitlens.operators import quality
from transitlens.sources import census


def _payloads(spark, bodies):
    return spark.createDataFrame(
        [(i + 1, "XA", None, b) for i, b in enumerate(bodies)],
        "payload_id long, state string, fetched_at timestamp, body string",
    )


LABELS = {"NN": "Nível", "D1C": "Código", "D1N": "Município", "MN": "Unidade", "V": "Valor"}


def test_population_elements_sentinels_and_rejects(spark):
    # Made-up census payloads for the test.
    good = json.dumps([LABELS, {"NN": "Município", "D1C": "90210", "D1N": "Água Fria do Norte", "MN": "Pessoas", "V": "4821"},
                       {"NN": "Município", "D1C": "90107", "D1N": "Pedra Lisa", "MN": "Pessoas", "V": " 66 "}],
                      ensure_ascii=True)
    extra = json.dumps([LABELS, {"NN": "Município", "D1C": "1", "D1N": "Zé", "MN": "Pessoas", "V": "...", "D2C": "2022"},
                        {"NN": "Município", "D1C": "2", "D1N": "Ana", "V": "X"}], ensure_ascii=False)
    labels_only = json.dumps([LABELS])
    payloads = _payloads(spark, [good, extra, labels_only, "[]"])
    rows = census.parse_population(payloads).orderBy("payload_id", "region_code").collect()
    assert [(r["payload_id"], r["region_code"], r["value"]) for r in rows] == [
        (1, "90107", 66), (1, "90210", 4821), (2, "1", None), (2, "2", None),
    ]
    assert rows[1]["region_name"] == "Água Fria do Norte" and rows[3]["unit"] is None
    rejected = {r["payload_id"] for r in census.rejected_payloads(payloads).collect()}
    assert rejected == {3, 4}


def test_planted_faults_are_counted_exactly(spark):
    child = spark.createDataFrame([("a", 1), ("a", 2), ("b", None), (None, 3), ("c", 4), ("c", 5), ("c", 6)], "k string, v int")
    parent = spark.createDataFrame([("a",), ("z",)], "k string")
    tables = {"child": child, "parent": parent}
    nn = {r["column"]: r["n_failures"] for r in quality.check_not_null(tables, [("child", "k"), ("child", "v")]).collect()}
    assert nn == {"k": 1, "v": 1}
    uq = quality.check_unique(tables, [("child", "k")]).first()
    assert uq["n_failures"] == 2  # 'a' and 'c' repeat; NULL keys are ignored
    rel = quality.check_relationships(tables, [("child", "k", "parent", "k")]).first()
    assert (rel["parent"], rel["n_failures"]) == ("parent.k", 4)  # b, c, c, c


def test_fatal_checks_raise_only_when_named(spark):
    results = [{"table": "t", "column": "c", "check": "unique", "n_failures": 3}]
    quality.raise_on_failures(results, set())
    with pytest.raises(ValueError, match="t.c unique=3"):
        quality.raise_on_failures(results, {("t", "c", "unique")})


def test_schema_mismatches_report_every_difference(spark):
    df = spark.createDataFrame([], "date string, station string, extra int")
    got = quality.schema_mismatches(df, [("date", "date"), ("station", "string"), ("temp_c", "double")], "weather")
    assert got == [("weather", "date", "date", "string"), ("weather", "temp_c", "double", None)]

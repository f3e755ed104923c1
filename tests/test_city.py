"""Questions and jobs on a small made-up city, with values worked out by hand."""

import pytest

from tests.city import write_city
from tests.conftest import d
from transitlens.plans import demand_jobs, mart_store
from transitlens.plans.settings import Settings


@pytest.fixture(scope="module")
def city(spark, tmp_path_factory):
    return write_city(spark, str(tmp_path_factory.mktemp("city")))


MONDAY, TUESDAY, SATURDAY = d("2025-06-02"), d("2025-06-03"), d("2025-06-07")


def _scans_timetable(df):
    return any("gtfs_" in file for file in df.inputFiles())


def test_tables_are_compared_with_tolerance_and_repeats(spark):
    def table(*rows):
        return spark.createDataFrame(rows, "k string, x double, y double")

    base = table(("a", 1.0, None), ("a", 1.0, None), (None, 3.0, 1e9))
    assert mart_store.same_rows(base, table((None, 3.0, 1e9 + 0.5), ("a", 1.0 + 1e-12, None), ("a", 1.0, None)))
    for other in (table(("a", 1.0, None), (None, 3.0, 1e9)), table(("a", 1.0, None), ("a", 1.0, 0.0), (None, 3.0, 1e9)),
                  table(("a", 1.0, None), ("a", 1.0 + 1e-7, None), (None, 3.0, 1e9)), base.drop("y")):
        assert not mart_store.same_rows(base, other)


def test_stored_models_are_kept_apart_by_every_setting(spark, city):
    default = Settings.of(spark)
    places = {demand_jobs._model_store(spark, city, "fitted")}
    for name, value in (("station", "S0101"), ("seed", "7"), ("window_start", "2025-06-02"), ("cutoff", "2025-06-09")):
        spark.conf.set(f"spark.transitlens.{name}", value)
        places.add(demand_jobs._model_store(spark, city, "fitted"))
        spark.conf.unset(f"spark.transitlens.{name}")
    assert len(places) == 5 and Settings.of(spark) == default

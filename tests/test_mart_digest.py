"""Digests of stored marts."""

from transitlens.plans import mart_store


def test_digest_settles_numbers_without_decimals(spark):
    made, again, other = (spark.createDataFrame([("r", x)], "route_id string, mean double") for x in (0.1 + 0.2, 0.3, 0.31))
    digests = [mart_store._measure(df, "route_summary")[None] for df in (made, again, other)]
    assert digests[0] == digests[1] != digests[2]
    assert "decimal" not in str(mart_store._settled(made)).lower() and "cast" not in str(mart_store._settled(made)).lower()

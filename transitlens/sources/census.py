"""Census population payloads: JSON arrays of string-valued objects.

Element 0 of each array holds the column labels; every later element is one
region.  Bodies are parsed with ``from_json`` into maps, so extra keys are
ignored and absent keys give NULL, all on executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.functions.columns import strip_space

# Values that stand for a missing population figure, compared after trimming.
MISSING_VALUES = ["", "...", "..", "-", "X"]

POPULATION_COLUMNS = ["payload_id", "level", "region_code", "region_name", "value", "unit"]


def _elements(payloads: DataFrame) -> DataFrame:
    parsed = F.from_json("body", "array<map<string,string>>")
    return payloads.select("payload_id", parsed.alias("elements"))


def rejected_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads that are not a JSON array of at least two elements (labels plus data)."""
    return (
        _elements(payloads)
        .where(F.col("elements").isNull() | (F.size("elements") < 2))
        .select(
            "payload_id",
            F.when(F.col("elements").isNull(), F.lit("not a JSON array of objects"))
            .otherwise(F.lit("fewer than two elements"))
            .alias("reason"),
        )
    )


def parse_population(payloads: DataFrame) -> DataFrame:
    """One row per data element of every accepted payload; the label element is skipped."""
    rows = (
        _elements(payloads)
        .where(F.size("elements") >= 2)
        .select("payload_id", F.posexplode("elements").alias("pos", "e"))
        .where(F.col("pos") > 0)
    )
    v = strip_space(F.col("e")["V"])
    value = F.when(~v.isin(MISSING_VALUES) & v.rlike(r"^[+-]?[0-9]+$"), v.try_cast("bigint"))
    return rows.select(
        F.col("payload_id").cast("bigint").alias("payload_id"),
        F.col("e")["NN"].alias("level"),
        F.col("e")["D1C"].alias("region_code"),
        F.col("e")["D1N"].alias("region_name"),
        value.alias("value"),
        F.col("e")["MN"].alias("unit"),
    )


# Reference SQL (DuckDB dialect) of the parsed payloads.
POPULATION_SQL = """
SELECT payload_id, e.NN AS level, e.D1C AS region_code, e.D1N AS region_name,
       CASE WHEN regexp_replace(e.V, '^\\s+|\\s+$', '', 'g') NOT IN ('', '...', '..', '-', 'X')
             AND regexp_matches(regexp_replace(e.V, '^\\s+|\\s+$', '', 'g'), '^[+-]?[0-9]+$')
            THEN TRY_CAST(regexp_replace(e.V, '^\\s+|\\s+$', '', 'g') AS BIGINT) END AS value,
       e.MN AS unit
FROM (SELECT payload_id, unnest(arr) AS e, generate_subscripts(arr, 1) AS i
      FROM (SELECT payload_id,
                   from_json(body, '[{"NN":"VARCHAR","D1C":"VARCHAR","D1N":"VARCHAR","MN":"VARCHAR","V":"VARCHAR"}]') AS arr
            FROM census_payloads)
      WHERE len(arr) >= 2) p
WHERE i > 1
"""

"""Stored marts: which build is current, and how a build is brought up to date part by part.

A mart is stored in parts: one for each calendar month where it has a date, else
one. A build is a new folder whose manifest names the place, size and digest of
every part, wherever an earlier build has put it, and the state of the input that
the build was made from. The manifest is written last and commits all marts at
once; a job stopped before that changes nothing. Readers take the newest manifest.
"""

from __future__ import annotations

import hashlib
from dataclasses import astuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from transitlens.plans import storage
from transitlens.plans.settings import Settings
from transitlens.sources import tables

MONTHLY = ("dim_date", "dim_weather", "route_day_fact", "network_daily")
# Raise it when the meaning of a stored table changes: older builds are then no longer current.
LAYOUT = 1
# Relative difference up to which two numbers count as equal.
TOLERANCE = 1e-9

_MANIFEST = "mart string, month date, path string, rows bigint, digest string, input string"


def mart_dir(spark: SparkSession, data_dir: str) -> str:
    return storage.workspace(spark, data_dir, "marts", "star")


def input_state(spark: SparkSession, data_dir: str, settings: Settings) -> str:
    """Names the landed files as they are now, and the settings."""
    stamp = storage.input_stamp(spark, tables.landed_paths(data_dir))
    return hashlib.sha1(repr((LAYOUT, stamp, *map(str, astuple(settings)))).encode()).hexdigest()


def manifest(spark: SparkSession, set_dir: str) -> list[Row]:
    """Parts of the newest committed build; none before the first."""
    runs = storage.committed_versions(spark, set_dir, "manifest/_SUCCESS")
    return spark.read.parquet(f"{set_dir}/{runs[-1]}/manifest").collect() if runs else []


def read_mart(spark: SparkSession, parts: list[Row], mart: str) -> DataFrame:
    """A mart of the build that ``parts`` lists."""
    paths = [p["path"] for p in parts if p["mart"] == mart and p["path"]]
    if not paths:
        raise FileNotFoundError(f"no stored build has mart {mart}")
    return spark.read.parquet(*paths)


def _month(mart: str) -> Column:
    return F.trunc("date", "month") if mart in MONTHLY else F.lit(None).cast("date")


def _doubles(df: DataFrame) -> list[str]:
    return [name for name, kind in df.dtypes if kind == "double"]


def _settled(df: DataFrame) -> list[Column]:
    """The values of a row, numbers to nine places: that hides the last bits, which depend on the order in which sums were added."""
    doubles = _doubles(df)
    return [F.rint(F.col(c) * 1e9) if c in doubles else F.col(c) for c in df.columns]


def _measure(df: DataFrame, mart: str) -> dict:
    """Row count and digest of every part; the order of rows doesn't matter."""
    parts = df.groupBy(_month(mart).alias("month")).agg(
        F.count("*").alias("rows"), F.sum(F.xxhash64(*_settled(df)).cast("decimal(38,0)")).cast("string").alias("digest")
    )
    found = {r["month"]: (r["rows"], r["digest"]) for r in parts.collect()}
    return found if mart in MONTHLY else found or {None: (0, None)}


def _close(a: Column, b: Column) -> Column:
    near = F.abs(a - b) <= TOLERANCE * F.greatest(F.abs(a), F.abs(b))
    return a.eqNullSafe(b) | F.coalesce(near, F.lit(False))


def same_rows(old: DataFrame, new: DataFrame) -> bool:
    """Whether two tables hold the same rows equally often, with numbers within ``TOLERANCE``."""
    if sorted(old.dtypes) != sorted(new.dtypes):
        return False
    doubles = _doubles(new)
    numbers = F.struct(*doubles, F.lit(0).alias("_"))
    sides = old.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))
    # Rows alike in all else are matched in the order of their numbers.
    matched = sides.groupBy(*(c for c in new.columns if c not in doubles)).agg(
        *(F.sort_array(F.collect_list(F.when(F.col("_new") == side, numbers))).alias(name) for name, side in (("was", False), ("now", True)))
    )
    pairs = F.arrays_zip("was", "now")
    equal = F.lit(True)
    if doubles:
        def all_close(p: Column) -> Column:
            out = F.lit(True)
            for c in doubles:
                out = out & _close(p["was"][c], p["now"][c])
            return out

        equal = F.forall(pairs, all_close)
    return matched.where((F.size("was") != F.size("now")) | ~equal).isEmpty()


def store_marts(spark: SparkSession, run_dir: str, marts: dict[str, DataFrame], before: list[Row]) -> tuple[list[tuple], list[tuple]]:
    """Write the parts of ``marts`` that differ from those in ``before`` under ``run_dir``.

    Returns the manifest rows of all parts, without the input, and ``(mart, month,
    rows, changed)`` of every part that there is now or was before. ``marts`` are
    read twice, so they should start from stored tables.
    """
    parts, report = [], []
    for mart, df in marts.items():
        now = _measure(df, mart)
        was = {p["month"]: p for p in before if p["mart"] == mart}
        kept = {}
        for month in now.keys() & was.keys():
            old = was[month]
            if (old["rows"], old["digest"]) == now[month]:
                kept[month] = old
            elif old["rows"] == now[month][0] and old["path"]:
                part = df if month is None else df.where(_month(mart) == F.lit(month))
                if same_rows(spark.read.parquet(old["path"]), part):
                    kept[month] = old
        changed = sorted(now.keys() - kept.keys(), key=str)
        path = f"{run_dir}/{mart}"
        if mart not in MONTHLY and changed:
            df.write.parquet(path)
        elif changed:
            rows = df if not kept else df.where(_month(mart).isin(changed))
            rows.withColumn("_month", _month(mart)).write.partitionBy("_month").parquet(path)
        for month, (rows, digest) in now.items():
            place = kept[month]["path"] if month in kept else path if month is None else f"{path}/_month={month}"
            parts.append((mart, month, place, rows, digest))
            report.append((mart, month, rows, month not in kept))
        report += [(mart, month, 0, True) for month in was.keys() - now.keys()]
    return parts, report


def commit(spark: SparkSession, run_dir: str, parts: list[tuple], state: str) -> None:
    """Make a build the current one."""
    rows = spark.createDataFrame([(*p, state) for p in parts], _MANIFEST)
    rows.coalesce(1).write.parquet(f"{run_dir}/manifest")


def current_marts(spark: SparkSession, data_dir: str, settings: Settings) -> dict[str, DataFrame]:
    """The stored marts, if they were built from the landed files as they are now with these settings."""
    parts = manifest(spark, mart_dir(spark, data_dir))
    if not parts or parts[0]["input"] != input_state(spark, data_dir, settings):
        return {}
    return {mart: read_mart(spark, parts, mart) for mart in dict.fromkeys(p["mart"] for p in parts)}

"""Join helpers that keep a small side's broadcast behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a derived dimension may have and still be broadcast.
DEFAULT_BROADCAST_ROWS = 2_000_000


def join_small_side(
    big: DataFrame,
    small: DataFrame,
    on: str,
    how: str = "inner",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    salt_buckets: int = 64,
    known_max_rows: int | None = None,
) -> DataFrame:
    """Join ``big`` to a side that is expected to be small, on one key column.

    The small side's size is checked first: ``known_max_rows`` is an upper
    bound the caller can prove (a table with one row per window date, say);
    without one the side is counted.  Within ``max_broadcast_rows`` it is
    broadcast, so ``big`` keeps its partitioning and is never shuffled.  Beyond
    that bound it is replicated over ``salt_buckets`` salts and ``big`` is
    spread over them by a hash of its whole row, so a key that carries most of
    ``big`` (a timetable has only a handful of service ids) still splits across
    many tasks instead of landing in one.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    size = known_max_rows if known_max_rows is not None else small.count()
    if size <= max_broadcast_rows:
        return big.join(F.broadcast(small), on, how)
    salted_big = big.withColumn(
        "_salt", F.pmod(F.xxhash64(*big.columns), F.lit(salt_buckets)).cast("int")
    )
    salted_small = small.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
    )
    return salted_big.join(salted_small, [on, "_salt"], how).drop("_salt")

"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.llm.lineage import checkpointed


def _hook(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Point the neighbours of every node (all, or those not above it) to the least of them."""
    if not smaller_only:
        edges = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select(
        F.col("a").alias("node"), F.least("a", "least").alias("least")
    )
    joined = edges.join(least, edges["a"] == least["node"])
    if smaller_only:
        hooked = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    else:
        hooked = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return hooked.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (columns ``a`` and ``b``, long).

    ``component`` is the smallest node that can be reached. Rounds alternate
    between hooking larger neighbours and hooking smaller ones until nothing
    changes; their number grows with the logarithm of the longest path, and no
    round gathers a node's neighbours in one place. Links with a NULL end and
    links of a node with itself are ignored.
    """
    edges = checkpointed(
        edges.select(F.greatest("a", "b").alias("x"), F.least("a", "b").alias("y"), "a", "b")
        .where("a IS NOT NULL AND b IS NOT NULL AND a != b")
        .select(F.col("x").alias("a"), F.col("y").alias("b"))
        .distinct()
    )
    state = None
    while True:
        edges = checkpointed(_hook(_hook(edges, smaller_only=False), smaller_only=True))
        digest = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if digest == state:
            break
        state = digest
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)

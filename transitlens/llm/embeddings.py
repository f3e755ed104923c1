"""Near-duplicate vectors by cross-polytope hashing.

Fast Hadamard rotations spread each vector over all coordinates; the one with
the largest magnitude, with its sign, is the hash. Two hashes name a bucket,
and the runners-up name the buckets probed besides. Every pair that meets is
checked by its cosine. Buckets of any size are compared in blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.llm.components import connected_components
from transitlens.llm.lineage import checkpointed

TABLES = 10
PROBES = 3
BLOCK_VECTORS = 1_000
BATCH_ROWS = 20_000
_TABLE = np.repeat(np.arange(TABLES), PROBES)


def _rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Three rounds of random signs and a fast Hadamard transform (width a power of two)."""
    rng = np.random.default_rng(seed)
    n, width = vectors.shape
    for _ in range(3):
        vectors = vectors * rng.choice([-1.0, 1.0], width)
        half = 1
        while half < width:
            pairs = vectors.reshape(n, -1, 2, half)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
            half *= 2
        vectors /= np.sqrt(width)
    return vectors


def _two_best(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest and second nearest corner of the cross-polytope."""
    size = np.abs(rotated)
    row = np.arange(len(rotated))
    out = []
    for _ in range(2):
        best = size.argmax(axis=1)
        out.append(2 * best + (rotated[row, best] < 0))
        size[row, best] = -1
    return out[0], out[1]


def bucket_codes(vectors: np.ndarray) -> np.ndarray:
    """``TABLES * PROBES`` bucket codes of each vector; the first of each table is its own."""
    width = max(2, 1 << (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), width))
    padded[:, : vectors.shape[1]] = vectors
    codes = []
    for table in range(TABLES):
        (a, a_next), (b, b_next) = (_two_best(_rotate(padded, 2 * table + k)) for k in range(2))
        codes += [a * 2 * width + b, a_next * 2 * width + b, a * 2 * width + b_next]
    return np.array(codes, np.int64).T


def _hash_vectors(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """``(key, vector, codes)`` of usable vectors, NULL for others."""
    for column in columns:
        rows = [np.array(v.as_py() if v.is_valid else [], np.float64) for v in column]
        usable = [i for i, v in enumerate(rows) if len(v) and np.isfinite(v).all() and v.any()]
        out: list[dict | None] = [None] * len(rows)
        for width in {len(rows[i]) for i in usable}:
            own = [i for i in usable if len(rows[i]) == width]
            vectors = np.array([rows[i] for i in own])
            scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
            for i, code in zip(own, bucket_codes(scaled), strict=True):
                data = rows[i].tobytes()
                out[i] = {"key": hashlib.blake2b(data, digest_size=16).digest(), "vector": data, "codes": code.tobytes(), "met": np.unique(code * TABLES + _TABLE)}
        fields = [("key", pa.binary()), ("vector", pa.binary()), ("codes", pa.binary()), ("met", pa.list_(pa.int64()))]
        yield pa.array(out, pa.struct(fields))


def _first_meeting(codes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Table and bucket, as one number, where each pair first meets."""
    tables = codes.reshape(len(codes), TABLES, PROBES)
    found = np.full(len(a), -1)
    for t in range(TABLES - 1, -1, -1):
        own_a, own_b = tables[a, t, 0], tables[b, t, 0]
        a_there = (tables[b, t] == own_a[:, None]).any(axis=1)
        b_there = (tables[a, t] == own_b[:, None]).any(axis=1)
        far = np.iinfo(np.int64).max
        least = np.minimum(np.where(a_there, own_a, far), np.where(b_there, own_b, far))
        found = np.where(a_there | b_there, least * TABLES + t, found)
    return found


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _links(cosine: float):
    """Links within each cell of a batch: their number by vector, and the least id it reaches in the cell."""

    def run(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values(["cell", "id"])
        ids, copies, part = (batch[c].to_numpy() for c in ("id", "copies", "part"))
        cell, meeting, crossed = (batch[c].to_numpy() for c in ("cell", "meeting", "crossed"))
        vectors = _unit(np.frombuffer(b"".join(batch["vector"])).reshape(len(batch), -1))
        codes = np.frombuffer(b"".join(batch["codes"]), np.int64).reshape(len(batch), -1)
        pairs = []
        edge = np.concatenate([[0], np.flatnonzero(np.diff(cell)) + 1, [len(cell)]])
        for start, stop in zip(edge[:-1], edge[1:], strict=True):
            linked = vectors[start:stop] @ vectors[start:stop].T >= cosine
            np.fill_diagonal(linked, False)
            if crossed[start]:
                linked &= part[start:stop, None] != part[None, start:stop]
            if linked.any():
                pairs.append(np.array(np.nonzero(linked)) + start)
        a, b = np.concatenate([np.zeros((2, 0), np.int64), *pairs], axis=1)
        first = np.zeros(len(a), bool)
        for at in range(0, len(a), 100_000):
            some = slice(at, at + 100_000)
            first[some] = _first_meeting(codes, a[some], b[some]) == meeting[a[some]]
        count = np.bincount(a[first], copies[b[first]], len(ids)).astype(np.int64)
        label = ids.copy()
        while True:
            least = label.copy()
            np.minimum.at(least, a, label[b])
            if (least == label).all():
                break
            label = least
        keep = np.bincount(a, minlength=len(ids)) > 0
        return pd.DataFrame({"a": ids[keep], "b": label[keep], "links": count[keep]})

    return run


def near_duplicate_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    cosine: float = 0.98,
) -> DataFrame:
    """Vectors of equal label whose cosine is at least ``cosine``.

    Returns one row for each row of ``vectors``: the id, ``n_links`` (other rows
    linked directly), ``component_id`` (smallest id reachable by links, itself
    included) and ``kept`` (it is that row). Vectors that are NULL, empty, zero or
    hold NULL, NaN or infinite parts, and rows with a NULL label or id, are linked
    with nothing; so are vectors of different lengths. Equal vectors are compared
    once for all their copies. Other columns are ignored.
    """
    hashed = F.arrow_udf(_hash_vectors, "struct<key: binary, vector: binary, codes: binary, met: array<bigint>>")
    rows = checkpointed(
        vectors.select(
            F.col(id_col).cast("long").alias("id"),
            F.col(label_col).alias("label"),
            hashed(F.col(vector_col).cast("array<double>")).alias("hashed"),
        ).select("id", "label", "hashed.*")
    )
    classes = checkpointed(
        rows.where("id IS NOT NULL AND label IS NOT NULL AND key IS NOT NULL")
        .groupBy("label", "key")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"), *(F.first(c).alias(c) for c in ("vector", "codes", "met")))
    )
    met = classes.select("id", "label", F.length("vector").alias("width"), F.explode("met").alias("meeting"))
    bucket = ["label", "width", "meeting"]
    sizes = met.groupBy(*bucket).count().where("count > 1")
    sizes = checkpointed(sizes.withColumn("parts", F.ceil(F.col("count") / BLOCK_VECTORS).cast("int")))
    batches = (sizes.agg(F.sum(F.col("count") * F.col("parts"))).first()[0] or 0) // BATCH_ROWS + 1
    cells = (
        met.join(sizes, bucket)
        .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("cell", F.xxhash64(*bucket, F.least("part", "other"), F.greatest("part", "other")))
        .select("width", "meeting", "cell", "id", "part", (F.col("part") != F.col("other")).alias("crossed"))
    )
    found = checkpointed(
        cells.join(classes.select("id", "copies", "vector", "codes"), "id")
        .groupBy("width", F.pmod("cell", F.lit(batches)).alias("batch"))
        .applyInPandas(_links(cosine), "a long, b long, links long")
    )
    links = found.groupBy("a").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("a", "b"))
    per_class = (
        classes.join(links, F.col("id") == F.col("a"), "left")
        .join(components, F.col("id") == F.col("node"), "left")
        .select(
            "label",
            "key",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    return (
        rows.select(F.when(F.col("id").isNotNull(), F.col("key")).alias("key"), "id", "label")
        .join(per_class, ["label", "key"], "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
    )

"""Near-duplicate documents by min-max hashing of word shingles.

Every permutation of the shingle hashes yields two signature values, its
minimum and its maximum, so half the hash evaluations of plain MinHash fill a
signature. Bands of values deal documents into buckets. Links are confirmed on
the full shingle sets, first between each bucket's members and its first
document, then, only where a bucket still spans several components, between
all members in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.llm.components import connected_components
from transitlens.llm.lineage import checkpointed
from transitlens.llm.texthash import hash_shingles, hash_words, mix, multipliers, text_blocks

PERMUTATIONS = 64
BAND_ROWS = 4
BLOCK_SHINGLES = 1 << 18


def _sorted_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct shingle hashes in order, and the rows' bounds."""
    shingles, first = hash_shingles(hash_words(data, offsets), size)
    for a, b in zip(first[:-1], first[1:], strict=True):
        shingles[a:b].sort()
    new = np.ones(len(shingles), bool)
    new[1:] = shingles[1:] != shingles[:-1]
    new[first[:-1][first[:-1] < len(shingles)]] = True
    return shingles[new], np.concatenate([[0], np.cumsum(new)])[first]


def _bands(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Bucket numbers of rows that all have shingles: one row each, one column per band."""
    low, high = [], []
    for m in multipliers(PERMUTATIONS, 2):
        permuted = shingles * m
        low.append(np.minimum.reduceat(permuted, first))
        high.append(np.maximum.reduceat(permuted, first))
    values = np.array(low + high).reshape(-1, BAND_ROWS, len(first))
    bands = (values * multipliers(BAND_ROWS, 3)[None, :, None]).sum(axis=1, dtype=np.uint64)
    return mix(bands + np.arange(len(bands), dtype=np.uint64)[:, None]).T


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                shingles, first = _sorted_sets(data, offsets, size)
                count = np.diff(first)
                full = count > 0
                keys = np.zeros((2, len(count)), np.uint64)
                bands = np.zeros((len(count), 2 * PERMUTATIONS // BAND_ROWS), np.uint64)
                if full.any():
                    start = first[:-1][full]
                    keys[0, full] = np.add.reduceat(shingles, start)
                    keys[1, full] = np.add.reduceat(mix(shingles), start)
                    bands[full] = _bands(shingles, start)
                width = np.where(full, bands.shape[1], 0)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(count)),
                        pa.array(count, pa.int64()),
                        pa.array(keys[0].view(np.int64)),
                        pa.array(keys[1].view(np.int64)),
                        pa.ListArray.from_arrays(
                            pa.array(np.concatenate([[0], np.cumsum(width)]), pa.int32()),
                            pa.array(bands[full].ravel().view(np.int64)),
                        ),
                    ],
                    ["id", "n_shingles", "key_1", "key_2", "bands"],
                )

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                shingles, first = _sorted_sets(data, offsets, size)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(first) - 1),
                        pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(shingles.view(np.int64))),
                    ],
                    ["id", "shingles"],
                )

    return run


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections of a few sets."""
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = times > 1
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), 2048):
        a, b = np.searchsorted(column, [start, start + 2048])
        part = np.zeros((len(sets), 2048), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        total += part @ part.T
    return total


def _links_in_block(percent: int):
    """Links of a block that join different components, reduced to a spanning forest."""

    def run(block: pd.DataFrame) -> pd.DataFrame:
        block = block.drop_duplicates("id")
        ids, label = block["id"].to_numpy(), block["label"].to_numpy()
        sizes = np.array([len(s) for s in block["shingles"]])
        both = _overlaps(list(block["shingles"]))
        linked = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
        out = []
        for i in range(len(ids)):
            for other in np.unique(label[linked[i] & (label != label[i])]):
                j = np.flatnonzero(linked[i] & (label == other))[0]
                out.append((ids[i], ids[j]))
                label = np.where(label == other, label[i], label)
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    return run


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Components of documents whose shingle sets have ``percent`` or more in common.

    Returns one row for each row of ``docs``: the id, ``n_shingles`` (size of
    its set), ``component_id`` (smallest id it is linked to, directly or through
    others) and ``kept`` (it is that document). A text with fewer words than a
    shingle counts as one shingle; NULL texts and texts without words have none
    and are linked with nothing. Rows that repeat an id share its component. A
    NULL id is never linked: its component is NULL and it is kept. Other columns
    of ``docs`` are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    signatures = checkpointed(
        texts.mapInArrow(
            _signatures(shingle_words), "id long, n_shingles long, key_1 long, key_2 long, bands array<long>"
        )
    )
    same = ["n_shingles", "key_1", "key_2"]
    classes = checkpointed(
        signatures.where("n_shingles > 0 AND id IS NOT NULL")
        .groupBy(*same)
        .agg(F.min("id").alias("first_id"), F.min_by("bands", "id").alias("bands"))
    )
    members = classes.select(
        F.col("first_id").alias("id"), F.col("n_shingles").alias("n"), F.explode("bands").alias("bucket")
    )
    leaders = (
        members.groupBy("bucket")
        .agg(F.min(F.struct("id", "n")).alias("leader"), F.count("*").alias("size"))
        .where("size > 1")
        .select("bucket", "leader")
    )
    members = checkpointed(members.join(leaders, "bucket"))
    similar_size = f"100 * least(n, leader.n) >= {percent} * greatest(n, leader.n)"
    pairs = members.where(f"id != leader.id AND {similar_size}").select(F.col("leader.id").alias("a"), F.col("id").alias("b"))
    wanted = members.select("id").distinct()
    sets = checkpointed(
        texts.join(wanted, "id", "left_semi")
        .mapInArrow(_sets(shingle_words), "id long, shingles array<long>")
    )
    links = checkpointed(_confirmed(pairs.distinct(), sets, percent))

    label = connected_components(links)
    labelled = members.join(label, members["id"] == label["node"], "left").select(
        "bucket", "id", "n", F.coalesce("component", "id").alias("label")
    )
    mixed = (
        labelled.groupBy("bucket")
        .agg(F.min("label").alias("low"), F.max("label").alias("high"), F.sum("n").alias("total"))
        .where("low != high")
        .select("bucket", F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int").alias("parts"))
    )
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    cells = (
        labelled.join(mixed, "bucket")
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(
            "bucket", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "id", "label"
        )
    )
    more = (
        cells.join(sets, "id").groupBy("bucket", "i", "j").applyInPandas(_links_in_block(percent), "a long, b long")
    )
    final = connected_components(links.union(more))
    return (
        signatures.join(classes.select(*same, "first_id"), same, "left")
        .join(final, F.col("first_id") == F.col("node"), "left")
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            F.coalesce("component", "first_id", "id").alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets have ``percent`` of their union in common."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - both
    return pairs.join(left, "a").join(right, "b").where(100 * both >= percent * union).select("a", "b")

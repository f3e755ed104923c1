"""Find benchmark items inside long documents by MinHash containment search.

Items are partitioned by the size of their shingle set, because a short item
is lost in the signature of a long document. For each size class documents are
cut into overlapping windows of matching length, so that an item always lies
whole in one of them. Windows that share a minimum with an item give the
candidates; the share of the item's shingles found in the document decides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.llm.texthash import hash_shingles, hash_words, multipliers, text_blocks

PERMUTATIONS = 64
ITEMS_PER_PASS = 5_000
LEAST_CLASS = 8
_SLOTS = np.uint64(0xFFFF)


class ItemIndex:
    """Minima of benchmark items under every permutation, by size class."""

    def __init__(self, ids: list[int], texts: list[str], shingle_words: int):
        self.ids, self.shingle_words = ids, shingle_words
        self.sets: list[np.ndarray] = []
        for _, data, offsets in text_blocks(pa.array(texts, pa.large_string())):
            shingles, first = hash_shingles(hash_words(data, offsets), shingle_words)
            self.sets += [np.unique(shingles[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
        classes = defaultdict(list)
        for i, own in enumerate(self.sets):
            if len(own):
                classes[max(LEAST_CLASS, 1 << (len(own) - 1).bit_length())].append(i)
        self.permutations = multipliers(PERMUTATIONS, 4)
        self.classes = {}
        for size, items in sorted(classes.items()):
            self.classes[size] = []
            for m in self.permutations:
                least = np.array([(self.sets[i] * m).min() for i in items])
                order = np.argsort(least)
                slots = np.zeros(int(_SLOTS) + 1, bool)
                slots[least & _SLOTS] = True
                self.classes[size].append((least[order], np.array(items)[order], slots))

    def candidates(self, shingles: np.ndarray, first: np.ndarray) -> set[tuple[int, int]]:
        """``(row, item)`` pairs of which some window and the item share a minimum."""
        found: set[tuple[int, int]] = set()
        count = np.diff(first)
        blocks = -(-count // LEAST_CLASS)
        edge = np.concatenate([[0], np.cumsum(blocks)])
        row = np.repeat(np.arange(len(count)), blocks)
        start = first[row] + LEAST_CLASS * (np.arange(len(row)) - edge[row])
        if not len(start) or not self.classes:
            return found
        for k, m in enumerate(self.permutations):
            least, owner, size = np.minimum.reduceat(shingles * m, start), row, LEAST_CLASS
            while True:
                window = least.copy()
                np.minimum(window[:-1], least[1:], out=window[:-1], where=owner[1:] == owner[:-1])
                if size in self.classes:
                    values, items, slots = self.classes[size][k]
                    hit = np.flatnonzero(slots[window & _SLOTS])
                    low, high = (np.searchsorted(values, window[hit], side) for side in ("left", "right"))
                    for w, a, b in zip(hit[low < high], low[low < high], high[low < high], strict=True):
                        found.update((int(owner[w]), int(i)) for i in items[a:b])
                if size >= max(self.classes):
                    break
                change = np.ones(len(owner), bool)
                change[1:] = owner[1:] != owner[:-1]
                place = np.arange(len(owner)) - np.maximum.accumulate(np.where(change, np.arange(len(owner)), 0))
                even = np.flatnonzero(place % 2 == 0)
                least, owner, size = window[even], owner[even], 2 * size
        return found

    def search(self, column: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        """``(row, item id, shared shingles, item's shingles)`` of all verified candidates."""
        for at, data, offsets in text_blocks(column):
            shingles, first = hash_shingles(hash_words(data, offsets), self.shingle_words)
            rows = defaultdict(list)
            for row, item in self.candidates(shingles, first):
                rows[row].append(item)
            for row, items in rows.items():
                own = np.unique(shingles[first[row] : first[row + 1]])
                for item in items:
                    wanted = self.sets[item]
                    place = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
                    yield at + row, self.ids[item], int((own[place] == wanted).sum()), len(wanted)


def _passes(benchmark: DataFrame) -> Iterator[pd.DataFrame]:
    """The items in bounded groups."""
    rows = []
    for row in benchmark.toLocalIterator():
        rows.append(tuple(row))
        if len(rows) == ITEMS_PER_PASS:
            yield pd.DataFrame(rows, columns=["item_id", "text"])
            rows = []
    if rows:
        yield pd.DataFrame(rows, columns=["item_id", "text"])


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Documents that hold at least ``percent`` of a benchmark item's distinct shingles.

    Returns one row per (document row, item) found: the document's id, ``item_id``,
    ``n_shared`` and ``n_item`` (shingles of the item found, and in all). Items
    without words, with a NULL id or NULL text are never found; an item with
    fewer words than a shingle is found only where it is the whole document.
    NULL and empty documents hold nothing. Repeated items and documents give
    repeated rows. Items are searched in groups of ``ITEMS_PER_PASS``, one pass
    over the documents each, so what is sent to executors stays bounded.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).dropna()
    context = docs.sparkSession.sparkContext
    schema = f"`{id_col}` long, item_id long, n_shared long, n_item long"

    def one_pass(group: pd.DataFrame) -> DataFrame:
        sent = context.broadcast((group["item_id"].tolist(), group["text"].tolist()))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(*sent.value, shingle_words)
            for batch in batches:
                found = [x for x in index.search(batch.column(1)) if 100 * x[2] >= percent * x[3]]
                row, item, shared, size = (pa.array(x, pa.int64()) for x in (zip(*found) if found else [[]] * 4))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(row), item, shared, size], [id_col, "item_id", "n_shared", "n_item"]
                )

        return texts.mapInArrow(run, schema)

    found = [one_pass(group) for group in _passes(items)]
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], schema)

"""Rank documents for short query texts by the terms they share.

Each task indexes its documents in blocks. For a query, bitmap operations give
every document of a block the mask of query terms that it holds, and documents
are grouped by mask. A mask bounds the score of its whole group, so groups are
scored from the highest bound down until no other can reach the best found.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Documents and postings after which a task ranks what it has indexed.
BLOCK_DOCUMENTS = 1 << 15
BLOCK_POSTINGS = 1 << 22
#: Bytes of distinct query terms sent to the tasks at once; more queries take more passes.
QUERY_BYTES = 1 << 24

_TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
_DOCUMENTS, _TERMS = -1, -2


def terms(text: str | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII; only A-Z are lower-cased."""
    return _TERM.findall((text or "").encode().lower())


@dataclass
class Queries:
    """Queries over one vocabulary: numbers and repeats of each one's distinct terms."""

    ids: list[int]
    vocabulary: dict[bytes, int]
    numbers: list[np.ndarray]
    repeats: list[np.ndarray]

    @classmethod
    def of(cls, rows: list[tuple[int, Counter]]) -> Queries:
        vocabulary: dict[bytes, int] = {}
        numbers = [np.array([vocabulary.setdefault(t, len(vocabulary)) for t in c], np.int64) for _, c in rows]
        return cls([i for i, _ in rows], vocabulary, numbers, [np.array(list(c.values()), np.int64) for _, c in rows])


def _query_blocks(items: DataFrame) -> Iterator[Queries]:
    """All queries with a term, in blocks of bounded size."""
    rows, size = [], 0
    for item, text in items.toLocalIterator():
        counts = Counter(terms(text))
        if rows and size + sum(map(len, counts)) > QUERY_BYTES:
            yield Queries.of(rows)
            rows, size = [], 0
        if counts:
            rows.append((item, counts))
            size += sum(map(len, counts))
    if rows:
        yield Queries.of(rows)


def _count_documents(vocabulary: dict[bytes, int]):
    """How many documents hold each query term, how many hold any term, and how many terms they have."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders: Counter = Counter()
        for batch in batches:
            for text in batch.column(1):
                found = terms(text.as_py())
                holders.update(vocabulary[t] for t in vocabulary.keys() & set(found))
                holders[_DOCUMENTS] += bool(found)
                holders[_TERMS] += len(found)
        columns = [pa.array(list(holders.keys()), pa.int64()), pa.array(list(holders.values()), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["term", "number"])

    return run


@dataclass
class Block:
    """Postings of a block of documents, sorted by term; ``length`` is each document's ``m``."""

    ids: np.ndarray
    length: np.ndarray
    document: np.ndarray
    frequency: np.ndarray
    first: np.ndarray

    def of_term(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.first[number], self.first[number + 1])
        return self.document[part], self.frequency[part]


def _saturated(frequency: np.ndarray, length: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * frequency // (1000 * frequency + 8 * length)


def best_of_block(block: Block, numbers: np.ndarray, weights: np.ndarray, top: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores above 0 and documents that may be among the ``top`` of one query, none of them below ``floor``.

    ``weights`` holds each term's weight times its repeats in the query.
    """
    postings = [block.of_term(t) for t in numbers]
    masks = np.zeros((-(-len(numbers) // 64), len(block.ids)), np.uint64)
    for k, (document, _) in enumerate(postings):
        masks[k // 64, document] |= np.uint64(1 << k % 64)
    held = np.flatnonzero(masks.any(axis=0))
    held = held[np.lexsort(masks[:, held])]
    if not len(held):
        return np.zeros(0, np.int64), held
    begins = np.flatnonzero(np.append(True, (masks[:, held[1:]] != masks[:, held[:-1]]).any(axis=0)))
    shortest = block.length.min()
    highest = np.array([_saturated(f.max(), shortest) if len(f) else 0 for _, f in postings]) * weights
    bound = np.zeros(len(begins), np.int64)
    for k, most in enumerate(highest):
        bound += most * (masks[k // 64, held[begins]] >> np.uint64(k % 64) & np.uint64(1)).astype(np.int64)

    order = np.argsort(-bound, kind="stable")
    size = np.diff(np.append(begins, len(held)))
    scores, found, at, step = np.zeros(0, np.int64), np.zeros(0, np.int64), 0, 4 * top
    while at < len(order) and bound[order[at]] >= max(floor, 1):
        stop = at + int(np.searchsorted(np.cumsum(size[order[at:]]), step)) + 1
        groups = order[at:stop]
        chosen = np.concatenate([held[begins[g] : begins[g] + size[g]] for g in groups])
        total = np.full(len(block.ids), -1, np.int64)
        total[chosen] = 0
        for (document, frequency), weight in zip(postings, weights, strict=True):
            wanted = total[document] >= 0
            document = document[wanted]
            total[document] += weight * _saturated(frequency[wanted], block.length[document])
        scores, found = np.append(scores, total[chosen]), np.append(found, chosen)
        if len(scores) >= top:
            floor = max(floor, int(np.partition(scores, -top)[-top]))
        at, step = stop, 4 * step
    keep = scores >= max(floor, 1)
    return scores[keep], found[keep]


def _rank(queries: Queries, weights: np.ndarray, documents: int, all_terms: int, top: int):
    """The ``top`` documents of each query among those of a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.ids]
        ids, lengths, found = [], [], []

        def rank_block() -> None:
            sizes = np.array([len(f) for f in found], np.int64)
            number = np.fromiter((t for f in found for t in f), np.int64, sizes.sum())
            order = np.argsort(number, kind="stable")
            block = Block(
                np.array(ids, np.int64),
                25 + 75 * np.array(lengths, np.int64) * documents // all_terms,
                np.repeat(np.arange(len(found)), sizes)[order],
                np.fromiter((n for f in found for n in f.values()), np.int64, sizes.sum())[order],
                np.searchsorted(number[order], np.arange(len(queries.vocabulary) + 1)),
            )
            for q, (scores, names) in enumerate(best):
                numbers = queries.numbers[q]
                floor = int(scores[-1]) if len(scores) == top else 0
                more, at = best_of_block(block, numbers, weights[numbers] * queries.repeats[q], top, floor)
                scores, names = np.append(scores, more), np.append(names, block.ids[at])
                first = np.lexsort((names, -scores))[:top]
                best[q] = scores[first], names[first]
            for part in (ids, lengths, found):
                part.clear()

        postings = 0
        for batch in batches:
            for name, text in zip(batch.column(0), batch.column(1), strict=True):
                words = terms(text.as_py())
                counts = Counter(map(queries.vocabulary.get, words))
                counts.pop(None, None)
                if counts and name.is_valid:
                    ids.append(name.as_py())
                    lengths.append(len(words))
                    found.append(counts)
                    postings += len(counts)
                    if len(ids) >= BLOCK_DOCUMENTS or postings >= BLOCK_POSTINGS:
                        rank_block()
                        postings = 0
        if ids:
            rank_block()
        number = np.repeat(np.arange(len(best)), [len(s) for s, _ in best])
        columns = [number, *(np.concatenate(c) for c in zip(*best, strict=True))]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "score", "doc_id"])

    return run


def search(docs: DataFrame, items: DataFrame, top: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``top`` documents of every item: ``item_id, rank, doc_id, score``.

    A document scores by the item's terms that it holds: rare terms weigh more,
    repeats within a document count less and less, and long documents less than
    short ones. All documents count for these statistics. Equal scores are ranked
    by ascending id, and scores of 0 are left out.

    ``items`` has ``item_id`` and ``text``; each of its rows is ranked by itself,
    also where ids repeat. NULL and empty texts have no terms: such items get no
    rows. Documents with a NULL id count for the statistics but can't be named.
    Documents are read twice for each ``QUERY_BYTES`` of distinct query terms.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    ranked = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for queries in _query_blocks(items.select(F.col("item_id").cast("long"), "text")):
        counted = texts.mapInArrow(_count_documents(queries.vocabulary), "term long, number long").groupBy("term").agg(F.sum("number"))
        number = dict(map(tuple, counted.collect()))
        n = number.get(_DOCUMENTS, 0)
        if not n:
            continue
        weights = np.array(
            [math.floor(1000 * math.log((2 * n + 2) / (2 * number.get(t, 0) + 1))) for t in queries.vocabulary.values()], np.int64
        )
        found = texts.mapInArrow(_rank(queries, weights, n, number[_TERMS], top), "query long, score long, doc_id long")
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
        names = spark.createDataFrame(list(enumerate(queries.ids)), "query long, item_id long")
        ranked = ranked.union(
            found.withColumn("rank", place).where(F.col("rank") <= top).join(F.broadcast(names), "query")
            .select("item_id", "rank", "doc_id", "score")
        )
    return ranked

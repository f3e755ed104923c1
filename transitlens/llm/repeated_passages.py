"""Remove passages that repeat across documents, by hashing sliding runs of sentences."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.llm.lineage import checkpointed
from transitlens.llm.texthash import Words, hash_ranges, hash_words, mix, text_blocks

RUN_SENTENCES = 3
LONG_RUN = 2.5


@dataclass(frozen=True)
class Passages:
    """How sentences are cut, so that every passage of ``min_words`` holds a whole run of them.

    A sentence ends at a word with ``.``, ``!`` or ``?`` at its end. Where
    ``gap`` words have none, the one of lowest hash ends a sentence too. Whether
    a word does depends on the ``gap - 1`` words on either side alone, so equal
    passages are cut alike but for that margin.
    """

    min_words: int

    @property
    def gap(self) -> int:
        return (self.min_words + 2) // (RUN_SENTENCES + 6)

    @property
    def long_words(self) -> int:
        return int(self.min_words * LONG_RUN)

    def sentence_ends(self, words: Words) -> np.ndarray:
        """Which words end a sentence."""
        n, gap = len(words.hashes), self.gap
        key = words.hashes | np.uint64(1)
        key[np.isin(words.data[words.stop - 1], [0x21, 0x2E, 0x3F])] = 0
        highest = np.zeros(n, np.uint64)
        if n >= gap:
            lowest = key[: n - gap + 1].copy()
            for k in range(1, gap):
                np.minimum(lowest, key[k : n - gap + 1 + k], out=lowest)
            lowest[_left(words)[: len(lowest)] < gap] = 0
            for k in range(gap):
                part = highest[k : k + len(lowest)]
                np.maximum(part, lowest, out=part)
        return (key == 0) | (key == highest)

    def window_runs(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Start of every window of ``min_words`` words, and the lowest hash (even) of the runs of sentences inside.

        Equal windows have equal runs but for the margin, which is left out.
        """
        window = np.flatnonzero(_left(words) >= self.min_words)
        if not len(window):
            return window, np.zeros(0, np.uint64)
        is_end = self.sentence_ends(words)
        ends = np.flatnonzero(is_end)
        before = np.concatenate([[0], np.cumsum(is_end)])
        low = before[window + self.gap - 1]
        count = before[window + self.min_words - self.gap + 1] - RUN_SENTENCES - low
        lowest = [hash_ranges(words, ends[:-RUN_SENTENCES] + 1, ends[RUN_SENTENCES:] + 1) & ~np.uint64(1)]
        while 2 ** len(lowest) <= count.max():
            half, last = 2 ** (len(lowest) - 1), lowest[-1]
            lowest.append(np.minimum(last, np.concatenate([last[half:], last[-half:]])))
        level = np.frexp(count)[1] - 1
        lowest = np.stack(lowest)
        return window, np.minimum(lowest[level, low], lowest[level, low + count - (1 << level)])

    def long_runs(self, words: Words, window: np.ndarray, run: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash (odd) of ``long_words`` words from every other place where the lowest run changes."""
        change = np.flatnonzero((run[1:] != run[:-1]) & (np.diff(window) == 1)) + 1
        start = window[change[(run[change] & np.uint64(2)) == 0]]
        start = start[_left(words)[start] >= self.long_words]
        return start, hash_ranges(words, start, start + self.long_words) | np.uint64(1)


def _left(words: Words) -> np.ndarray:
    """How many words the row has from each word on."""
    return np.repeat(words.first[1:], np.diff(words.first)) - np.arange(len(words.hashes))


def _row(words: Words, at: np.ndarray) -> np.ndarray:
    """Row of each word number."""
    return np.searchsorted(words.first, at, "right") - 1


def _of_row(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Hashes that are equal only for equal hashes in the same row."""
    return mix(hashes + mix(row.astype(np.uint64)))


def _distinct(hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of each of the rows' distinct hashes."""
    key = _of_row(hashes, row)
    first = np.unique(key, return_index=True)[1]
    return first, len(key) - 1 - np.unique(key[::-1], return_index=True)[1]


def _hash_runs(passages: Passages):
    """The lowest runs of each document's windows and its long runs.

    ``places`` is 2 where windows that don't overlap have the same lowest run, else 1.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_blocks(batch.column(1)):
                words = hash_words(data, offsets)
                window, lowest = passages.window_runs(words)
                start, long = passages.long_runs(words, window, lowest)
                run, start = np.concatenate([lowest, long]), np.concatenate([window, start])
                row = _row(words, start)
                first, last = _distinct(run, row)
                places = 1 + (start[last] - start[first] >= passages.min_words)
                ids = batch.column(0).take(pa.array(at + row[first]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(run[first].view(np.int64)), ids, pa.array(places, pa.int32())], ["run", "id", "places"]
                )

    return run


def _covered(n: int, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of ``n`` places lie within ``length`` places from one of ``starts`` on."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(starts + length, minlength=n + 1)
    return np.cumsum(change)[:n] > 0


def _listed(column: pa.Array, at: int, rows: int) -> np.ndarray:
    """Hashes of the lists in ``column``, each made its row's own."""
    part = column.slice(at, rows)
    row = pa.compute.list_parent_indices(part).to_numpy()
    return _of_row(part.flatten().to_numpy(zero_copy_only=False).view(np.uint64), row)


def _windows(passages: Passages, words: Words, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """At which words a window of ``min_words`` begins that surely repeats, and the start and hash of those that may.

    ``known`` holds each row's runs that are found elsewhere too, and the long
    runs that an earlier document has. A window inside such a long run repeats.
    One whose lowest run is found nowhere else does not.
    """
    window, lowest = passages.window_runs(words)
    start, long = passages.long_runs(words, window, lowest)
    start = start[np.isin(_of_row(long, _row(words, start)), known)]
    repeats = _covered(len(words.hashes), start, passages.long_words - passages.min_words + 1)
    window, lowest = window[~repeats[window]], lowest[~repeats[window]]
    may = window[np.isin(_of_row(lowest, _row(words, window)), known)]
    return repeats, may, hash_ranges(words, may, may + passages.min_words)


def _hash_windows(passages: Passages):
    """Each document's distinct windows that may repeat."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_blocks(batch.column(1)):
                words = hash_words(data, offsets)
                _, may, window = _windows(passages, words, _listed(batch.column(2), at, len(offsets) - 1))
                row = _row(words, may)
                first, _ = _distinct(window, row)
                ids = batch.column(0).take(pa.array(at + row[first]))
                yield pa.RecordBatch.from_arrays([pa.array(window[first].view(np.int64)), ids], ["window", "id"])

    return run


def _remove(passages: Passages):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_blocks(batch.column(1)):
                words = hash_words(data, offsets)
                known, earlier = (_listed(batch.column(c), at, len(offsets) - 1) for c in (2, 3))
                repeats, may, window = _windows(passages, words, known)
                window = _of_row(window, _row(words, may))
                _, first, same = np.unique(window, return_index=True, return_inverse=True)
                repeats[may[(may - may[first][same] >= passages.min_words) | np.isin(window, earlier)]] = True
                removed = _covered(len(words.hashes), np.flatnonzero(repeats), passages.min_words)
                rows = np.unique(_row(words, np.flatnonzero(removed)))
                text, spans = zip(*(_without(words, removed, row) for row in rows), strict=True) if len(rows) else ((), ())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(at + rows)),
                        pa.array(text, pa.string()),
                        pa.array(spans, pa.list_(pa.list_(pa.int64()))),
                    ],
                    ["id", "text", "removed"],
                )

    return run


def _without(words: Words, removed: np.ndarray, row: int) -> tuple[str, list[list[int]]]:
    """The row's text without the words that are ``removed``, and the spans that go, in code points."""
    first, begin = words.first[row], words.offsets[row]
    change = np.diff(removed[first : words.first[row + 1]].astype(np.int8), prepend=0, append=0)
    data = words.data[begin : words.offsets[row + 1]]
    code_points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    kept, spans, at = [], [], 0
    for a, b in zip(np.flatnonzero(change == 1), np.flatnonzero(change == -1), strict=True):
        start, stop = words.start[first + a] - begin, words.stop[first + b - 1] - begin
        spans.append([int(code_points[start]), int(code_points[stop])])
        kept.append(data[at:start].tobytes())
        at = stop
    return b"".join([*kept, data[at:].tobytes()]).decode(), spans


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 51
) -> DataFrame:
    """Documents that lose text because an earlier place has the same passage.

    A passage is any ``min_words`` words in a row (8 or more), wherever they
    begin and end. The first place (smallest id, then position) keeps it;
    elsewhere all its words go. Within one document, places that overlap the
    first one don't count.

    Runs of sentences are looked up among all documents, which finds the texts
    and regions where passages can repeat. Only there, each window of
    ``min_words`` words is looked up too, unless it lies in a long run that an earlier
    document has, which settles it.

    Returns one row for each document that changes: its id, ``text`` as it is
    left, and ``removed`` (start and end of each stretch in code points of the
    original). Letter case A-Z and spacing don't matter. Rows with a NULL id are
    not compared. Rows that repeat an id count as one document and give a row each.
    """
    if min_words < 8:
        raise ValueError("min_words must be 8 or more")
    passages = Passages(min_words)
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")
    ).where("id IS NOT NULL")
    first = F.min("id").alias("first_id")
    runs = texts.mapInArrow(_hash_runs(passages), "run long, id long, places int")
    # Stored before the join, so that Spark can split the partition of a run that most documents have.
    shared = checkpointed(
        runs.groupBy("run").agg(first, F.sum("places").alias("places")).where("places > 1").drop("places")
    )
    known = (
        runs.select("run", "id")
        .join(shared, "run")
        .where("run & 1 = 0 OR id != first_id")
        .groupBy("id")
        .agg(F.collect_set("run").alias("known"))
    )
    suspects = checkpointed(texts.join(known, "id"))
    windows = suspects.mapInArrow(_hash_windows(passages), "window long, id long")
    repeated = checkpointed(
        windows.groupBy("window").agg(first, F.count("*").alias("places")).where("places > 1").drop("places")
    )
    earlier = (
        windows.join(repeated, "window").where("id != first_id").groupBy("id").agg(F.collect_set("window").alias("earlier"))
    )
    return (
        suspects.join(earlier, "id", "left")
        .mapInArrow(_remove(passages), "id long, text string, removed array<array<long>>")
        .withColumnRenamed("id", id_col)
    )

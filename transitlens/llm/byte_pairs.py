"""Byte-level BPE by prefix dynamic programming.

Of all tokens that end a given prefix, exactly one can be the last token of
the prefix's encoding: the one that stands unmerged next to the last token of
what precedes it. Storing it for every prefix gives the encoding by walking
back from the end; text appended later only adds entries, and an edit only
renews those behind it.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Splits text before encoding, as the rank files' vocabularies were built.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PIECES = 200_000
CACHED_PAIRS = 400_000
ENCODED_AT_ONCE = 256


class BytePairs:
    """A vocabulary of tokens with their merge ranks as ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {i: t for t, i in ranks.items()}
        self.longest = max(map(len, ranks))
        self.pairs: dict[int, bool] = {}
        self.halves: dict[int, tuple[int, int] | None] = {}

    @cached_property
    def matches(self) -> ahocorasick.Automaton:
        """Finds every token in a piece; only encoding needs it."""
        found = ahocorasick.Automaton()
        for token, i in self.ranks.items():
            found.add_word(token.decode("latin-1"), (len(token), i))
        found.make_automaton()
        return found

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token`` (None: a single byte, or never made)."""
        if token not in self.halves:
            whole = self.bytes_of[token]
            parts = [bytes([b]) for b in whole]
            while len(parts) > 2:
                rank, i = min((self.ranks.get(parts[i] + parts[i + 1], token), i) for i in range(len(parts) - 1))
                if rank >= token:
                    break
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self.halves[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return self.halves[token]

    def _reachable(self, token: int) -> bool:
        return len(self.bytes_of[token]) == 1 or self._halves(token) is not None

    def stands(self, left: int, right: int) -> bool:
        """Whether two adjacent tokens stay as they are, because no merge across their border comes first.

        Merges are undone from the latest back: at each state the tokens at the
        border must not merge before the younger of them is complete.
        """
        if not self._reachable(right):
            return False
        deadline, a, b = len(self.ranks) + 1, left, right
        while True:
            merged = self.ranks.get(self.bytes_of[a] + self.bytes_of[b])
            if merged is not None and merged < deadline and self._halves(merged) == (a, b):
                return False
            a_parts, b_parts = self._halves(a), self._halves(b)
            if a_parts is None and b_parts is None:
                return True
            if b_parts is None or (a_parts is not None and a > b):
                deadline, a = a, a_parts[1]
            else:
                deadline, b = b + 1, b_parts[0]

    def extend(self, piece: bytes, last: list[int]) -> list[int]:
        """Complete ``last``, the last token of each prefix of ``piece`` from length 1 on."""
        pairs = self.pairs
        known = len(last)
        for at, (size, token) in self.matches.iter(piece.decode("latin-1"), max(0, known + 1 - self.longest)):
            if at < known:
                continue
            if at >= size:
                pair = last[at - size] << 32 | token
                fits = pairs.get(pair)
                if fits is None:
                    if len(pairs) >= CACHED_PAIRS:
                        pairs.clear()
                    fits = pairs[pair] = self.stands(last[at - size], token)
            else:
                fits = self._reachable(token)
            if fits:
                last.append(token)
                known += 1
        return last

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one match of the split pattern; a piece that is a token is that token."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        last, ids, end = self.extend(piece, []), [], len(piece)
        while end:
            ids.append(last[end - 1])
            end -= len(self.bytes_of[ids[-1]])
        return ids[::-1]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


class PieceCache(dict):
    """Encodings of the pieces met lately.

    When it holds ``CACHED_PIECES`` it starts anew, but keeps the former ones
    aside until the next time, so that frequent pieces stay.
    """

    def __init__(self, vocabulary: BytePairs):
        self.vocabulary, self.former = vocabulary, {}

    def __missing__(self, piece: str) -> tuple[int, ...]:
        if len(self) >= CACHED_PIECES:
            self.former = dict(self)
            self.clear()
        found = self.former.get(piece) or tuple(self.vocabulary.encode_piece(piece.encode()))
        self[piece] = found
        return found


@lru_cache(maxsize=2)
def load_ranks(path: str) -> tuple[BytePairs, PieceCache]:
    """Read a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        vocabulary = BytePairs({base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)})
    return vocabulary, PieceCache(vocabulary)


def ship_ranks(spark: SparkSession, path: str) -> str:
    """Send a rank file to all executors; returns the name to encode and decode with."""
    spark.sparkContext.addFile(path)
    return path.rstrip("/").rsplit("/", 1)[-1]


def _encoded(ranks: str, texts: Iterator[pa.Array]) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """A few texts at a time with the ids of each."""
    _, cache = load_ranks(SparkFiles.get(ranks))
    split = regex.compile(SPLIT_PATTERN).findall
    for column in texts:
        for at in range(0, len(column), ENCODED_AT_ONCE):
            part = column.slice(at, ENCODED_AT_ONCE)
            yield (
                part,
                [
                    np.fromiter(chain.from_iterable(map(cache.__getitem__, split(t.as_py() or ""))), np.int32)
                    for t in part
                ],
            )


def _id_lists(ids: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, ids)]), pa.int32()), pa.array(np.concatenate(ids)))


def encode(ranks: str, text: Column) -> Column:
    """Token ids (``array<int>``) of whole texts; NULL and empty texts have none."""

    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for _, ids in _encoded(ranks, texts):
            yield _id_lists(ids)

    return F.arrow_udf(run, "array<int>")(text)


def encode_verified(ranks: str, text: Column) -> Column:
    """``struct<ids array<int>, round_trip boolean>``: the ids, and whether they decode to the text.

    Both happen in one Python worker, so that no second one holds the vocabulary.
    """

    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary, _ = load_ranks(SparkFiles.get(ranks))
        for part, ids in _encoded(ranks, texts):
            same = [vocabulary.decode(i.tolist()) == (t.as_py() or "").encode() for t, i in zip(part, ids, strict=True)]
            yield pa.StructArray.from_arrays([_id_lists(ids), pa.array(same, pa.bool_())], ["ids", "round_trip"])

    return F.arrow_udf(run, "struct<ids: array<int>, round_trip: boolean>")(text)


def decode(ranks: str, ids: Column) -> Column:
    """The bytes that token ids stand for; NULL gives no bytes."""

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary, _ = load_ranks(SparkFiles.get(ranks))
        for column in columns:
            for at in range(0, len(column), ENCODED_AT_ONCE):
                rows = column.slice(at, ENCODED_AT_ONCE)
                yield pa.array([vocabulary.decode(r.values.to_numpy().tolist() if r.is_valid else []) for r in rows], pa.binary())

    return F.arrow_udf(run, "binary")(ids)

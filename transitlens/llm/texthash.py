"""Word and shingle hashes of whole texts, computed on Arrow string buffers.

A word is a run of bytes other than space and ``\\t``..``\\r``; ``A-Z`` count
as lower case. Hashes depend on the words alone, so equal passages hash
equally wherever they stand. All arithmetic is modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (splitmix64's finisher)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def multipliers(n: int, seed: int) -> np.ndarray:
    """``n`` odd multipliers; each one permutes the 64-bit values."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) | np.uint64(1)


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_PLACE = multipliers(64, 1)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse; those for blocks of usual length are kept."""
    powers = _powers
    if len(powers[0]) < n:
        powers = []
        for base in (_BASE, _INVERSE):
            steps = np.full(n, base)
            steps[0] = 1
            powers.append(np.multiply.accumulate(steps))
        if n <= 2 * BLOCK_BYTES:
            _powers[:] = powers
    return powers[0][:n], powers[1][:n]


@dataclass
class Words:
    """Words of consecutive rows: row ``i`` owns ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a string column into ``(first row, bytes, row offsets)`` of about ``block_bytes``.

    Rows stay whole, so a longer text is a block of its own. NULL counts as empty.
    """
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def hash_words(data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray | None = None) -> Words:
    """Find and hash the words of the rows that ``offsets`` delimits in ``data``; they are also cut before the bytes at ``cuts``."""
    n = len(data)
    letter = ~_SPACE[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    if cuts is not None:
        edge[cuts] = True
    before = np.zeros(n + 1, bool)
    before[1:] = letter
    after = np.zeros(n + 1, bool)
    after[:n] = letter
    start = np.flatnonzero(after & (~before | edge))
    stop = np.flatnonzero(before & (~after | edge))
    power, inverse = _powers_to(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE[_LOWER[data]] * power[:n], out=total[1:])
    return Words(mix((total[stop] - total[start]) * inverse[start]), np.searchsorted(start, offsets), start, stop, data, offsets)


def hash_shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's ``size``-word shingles, repeats included, and each row's bounds.

    A row with fewer words has its whole word sequence as one shingle; one without words has none.
    """
    h, first = words.hashes, words.first
    count = np.diff(first)
    total = h * _PLACE[0]
    for k in range(1, size):
        total[:-k] += h[k:] * _PLACE[k]
    keep = np.ones(len(h), bool)
    for k in range(1, size):
        last = first[1:][count >= k] - k
        keep[last] = False
    for i in np.flatnonzero((count > 0) & (count < size)):
        part = h[first[i] : first[i + 1]]
        total[first[i]] = (part * _PLACE[: len(part)]).sum(dtype=np.uint64) + np.uint64(len(part))
        keep[first[i]] = True
    number = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    return mix(total[keep]), np.concatenate([[0], np.cumsum(number)])


def hash_ranges(words: Words, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hash of the words ``start[i]:stop[i]`` for every ``i``, in time that doesn't depend on their number."""
    n = len(words.hashes)
    power, inverse = _powers_to(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(words.hashes * power[:n], out=total[1:])
    return mix((total[stop] - total[start]) * inverse[start])

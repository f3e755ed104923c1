"""Columns of spans found in texts, and digests of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

Span = tuple[str, int, int]

SPAN_TYPE = "array<struct<kind: string, start: int, end: int>>"
_ARROW_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def find_spans(finder: Callable[[str], list[Span]], text: Column) -> Column:
    """Spans that ``finder`` gives for each whole text, in code points, end exclusive; none for NULL."""

    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            yield pa.array(
                [[{"kind": k, "start": a, "end": b} for k, a, b in finder(t.as_py() or "")] for t in column], _ARROW_TYPE
            )

    return F.arrow_udf(run, SPAN_TYPE)(text)


def of_kinds(spans: Column, kinds: tuple[str, ...]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _mask(text: str, spans: list[Span]) -> str:
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def masked(finder: Callable[[str], list[Span]], text: Column) -> Column:
    """The text with every span of ``finder`` replaced by its kind in angle brackets.

    Overlapping spans count once; NULL stays NULL. Finding and masking share one
    Python worker, and a batch is held as Python strings one text at a time.
    """

    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            own = (t.as_py() for t in column)
            yield pa.array((t and _mask(t, finder(t)) for t in own), pa.string(), size=len(column))

    return F.arrow_udf(run, "string")(text)

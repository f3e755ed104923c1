"""Format conversations for chat training with a declarative template.

A finite-state machine whose states are roles walks the turns of a conversation
in order. It checks which role may follow which, and writes each turn as text
segments that carry a flag: whether the training loss counts them. Strings that
the template uses as markers are escaped inside texts, so that the written text
can be read back without loss.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

SEGMENT_TYPE = "array<struct<text: string, loss: boolean>>"
_ARROW_TYPE = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))
START = "start"


def _turn_order() -> Mapping[str, tuple[str, ...]]:
    return {START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}


@dataclass(frozen=True)
class ChatTemplate:
    """How a turn is written, which roles may follow each role, and whose texts are learned.

    ``opening`` and ``closing`` have two or more characters other than white
    space, ``role_end`` has two or more; none holds a backslash, and ``closing``
    does not begin as it ends.
    """

    opening: str = "### "
    role_end: str = ": "
    closing: str = "</turn>\n"
    follows: Mapping[str, tuple[str, ...]] = field(default_factory=_turn_order)
    learned: tuple[str, ...] = ("assistant",)

    def escape(self, text: str, *more: str) -> str:
        """``text`` with a backslash inside every marker and its own backslashes doubled."""
        markers = (self.opening.strip(), self.closing.strip(), *more)
        inside = "|".join(f"{re.escape(m[0])}(?={re.escape(m[1:])})" for m in markers)
        return re.sub(inside, r"\g<0>" + r"\\", text.replace("\\", "\\\\"))

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(\\?)", r"\1", text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """One turn as ``(text, counts for the loss)``."""
        header = f"{self.opening}{self.escape(role, self.role_end)}{self.role_end}"
        return [(header, False), (self.escape(text), role in self.learned), (self.closing, False)]

    def read(self, formatted: str) -> list[tuple[str, str]]:
        """Role and text of every turn in a formatted string."""
        marks = "(.*?)".join(map(re.escape, (self.opening, self.role_end, self.closing)))
        return [(self.unescape(role), self.unescape(text)) for role, text in re.findall(marks, formatted, re.DOTALL)]


def format_turns(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Every turn as segments of text with their loss flags, in order within each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    left out. Returns a row for each turn: ``conv_id``, ``turn``, ``segments`` and
    ``in_order``, which is false from the first role on that may not stand where it
    does. Such turns are written all the same. NULL roles and texts count as
    empty. Rows with equal ``turn`` follow each other by role and text, repeats
    included, and rows with a NULL ``conv_id`` make up one conversation.

    A conversation's rows lie together and sorted in one partition of the result.
    They are streamed, so a conversation may be longer than memory.
    """
    template = template or ChatTemplate()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, in_order = object(), START, True
        for batch in batches:
            segments, flags = [], []
            for conversation, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if conversation != current:
                    current, state, in_order = conversation, START, True
                role = role or ""
                in_order = in_order and role in template.follows.get(state, ())
                state = role
                segments.append([{"text": t, "loss": loss} for t, loss in template.segments(role, text or "")])
                flags.append(in_order)
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"), pa.array(segments, _ARROW_TYPE), pa.array(flags, pa.bool_())],
                ["conv_id", "turn", "segments", "in_order"],
            )

    kind = {name: turns.schema[name].dataType.simpleString() for name in ("conv_id", "turn")}
    return (
        turns.select("conv_id", "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(run, f"conv_id {kind['conv_id']}, turn {kind['turn']}, segments {SEGMENT_TYPE}, in_order boolean")
    )

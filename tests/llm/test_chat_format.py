"""Conversations here are made up for the tests."""

from itertools import product

from transitlens.llm.chat_format import ChatTemplate, format_turns
from transitlens.llm.queries import chat_digests

SCHEMA = "conv_id long, turn long, role string, text string"


def test_escaped_text_holds_no_marker_and_reads_back():
    template = ChatTemplate()
    pieces = ["\\", "#", "###", "### ", "</turn>", "</turn", "<", ": ", "\n", "é", ""]
    for parts in product(pieces, repeat=4):
        text = "".join(parts)
        written = "".join(t for t, _ in template.segments(text, text))
        assert template.read(written * 2) == [(text, text)] * 2
        assert "###" not in template.escape(text) and "</turn>" not in template.escape(text)


def test_turns_are_written_in_order_with_loss_on_answers_only(spark):
    rows = [(1, 2, "assistant", "a ### b"), (1, 1, "user", "hi"), (2, 0, "assistant", "first"), (2, 1, None, None), (2, 2, "user", "late")]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS segments", "1 AS in_order")
    found = {(r["conv_id"], r["turn"]): r for r in format_turns(turns).collect()}
    assert [tuple(s) for s in found[1, 2]["segments"]] == [("### assistant: ", False), ("a #\\## b", True), ("</turn>\n", False)]
    assert {k: r["in_order"] for k, r in found.items()} == {(1, 1): True, (1, 2): True, (2, 0): False, (2, 1): False, (2, 2): False}
    assert found[2, 1]["segments"][1] == ("", False)


def test_digests_cover_repeated_turns_and_empty_tables(spark):
    rows = [(5, 0, "user", "q"), (5, 1, "assistant", "née"), (5, 1, "assistant", "née"), (None, None, None, None)]
    found = {r["conv_id"]: r for r in chat_digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (found[5]["n_turns"], found[5]["loss_chars"], found[5]["in_order"]) == (3, 6, False)
    assert found[None]["n_turns"] == 1
    assert chat_digests(spark.createDataFrame([], SCHEMA)).collect() == []

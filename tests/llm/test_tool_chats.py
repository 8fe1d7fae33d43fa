"""Linking and canonical JSON on a few chats made up for the test."""

from __future__ import annotations

import json

from tillstar.llm.tool_chats import format_tool_chats

MESSAGES = "conv_id long, turn long, role string, text string, call_id string, tool string, arguments string, extra int"
TOOLS = "tool string, name string, type string, required boolean"
SCHEMAS = [("find", "q", "string", True), ("find", "n", "integer", False), ("add", "x", "number", True), ("add", "o", "object", None)]


def call(conv, turn, call_id, tool, arguments):
    return conv, turn, "assistant", None, call_id, tool, arguments, 1


def result(conv, turn, call_id, text="ok"):
    return conv, turn, "tool", text, call_id, None, None, 1


def test_links_order_validity_and_json(spark):
    rows = [
        (1, 0, "user", 'say "é"\n', None, None, None, 1), call(1, 1, "a", "find", '{"q": "x", "n": 3}'), result(1, 2, "a"),
        result(1, 3, "b"), call(1, 4, "b", "add", '{"x": 1.5, "o": {"z": 1, "a": [2, null]}}'),
        call(1, 5, "c", "find", '{"n": 3}'), result(1, 6, "nobody"), result(1, 7, "a"), result(1, 7, "a"),
        call(2, 1, "a", "find", '{"q": 5}'), call(2, 2, "d", "find", "[1"), call(2, 3, "e", "none", "{}"), call(2, 4, "f", "add", '{"x": 1, "y": 2}'),
        (None, None, None, None, None, None, None, None), result(None, 1, "a"), call(3, 1, None, "add", '{"x": 2}'),
    ]
    got = format_tool_chats(spark.createDataFrame(rows, MESSAGES), spark.createDataFrame(SCHEMAS, TOOLS)).collect()
    assert len(got) == len(rows)
    calls = {(r.conv_id, r.call_id): (r.status, r.valid) for r in got if r.valid is not None}
    assert calls == {(1, "a"): ("linked", True), (1, "b"): ("linked", True), (1, "c"): ("unanswered", False), (2, "a"): ("unanswered", False),
                     (2, "d"): ("unanswered", False), (2, "e"): ("unanswered", False), (2, "f"): ("unanswered", False), (3, None): ("unanswered", True)}
    chat = sorted((r for r in got if r.conv_id == 1), key=lambda r: (r.at_turn, r.after_call, r.turn))
    assert [(r.turn, r.status) for r in chat] == [(0, None), (1, "linked"), (2, "linked"), (4, "linked"), (3, "linked"), (5, "unanswered"),
                                                  (6, "orphan"), (7, "linked"), (7, "linked")]
    for r in got:
        assert r.json == json.dumps(json.loads(r.json), sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    assert json.loads(chat[3].json)["arguments"] == {"x": 1.5, "o": {"z": 1, "a": [2, None]}}


def test_empty(spark):
    assert format_tool_chats(spark.createDataFrame([], MESSAGES), spark.createDataFrame([], TOOLS)).count() == 0

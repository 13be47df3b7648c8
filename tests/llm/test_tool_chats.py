"""Tool-call formatting on a few chats made up for the test."""

from __future__ import annotations

import json

from metricboard.llm.tool_chats import canonical, fits, format_tool_chats

SCHEMAS = {"add": {"type": "object", "required": ["a"], "properties": {"a": {"type": "integer"}, "b": {"type": ["number", "null"]}}}}


def test_links_order_and_checks(spark):
    messages = spark.createDataFrame([(1, 0, "user", "Sum é?", 5), (1, 2, "assistant", None, 5), (None, 0, "user", "x", 5)],
                                     "conv_id long, turn int, role string, text string, level int")
    call = lambda i, args, needs=(), name="add": (1, 1, i, name, args, list(needs))
    calls = spark.createDataFrame(
        [call("a", '{"b": 1.5, "a": 1}', ["b"]), call("b", '{"a": 2}', ["missing"]), call("b", '{"a": 2}', ["missing"]),
         call("c", '{"a": "2"}', ["a", "b"]), call("d", "{", name="add"), call("e", "{}", name="other"), call("f", '{"a": 1}', ["g"]),
         call("g", '{"a": 1}', ["f"]), call(None, "{}"), call("h", '{"a": true}'), call("i", '{"a": 3}')],
        "conv_id long, turn int, call_id string, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, k, "r" + k) for k in "abcdefgh"] + [(1, "a", "z"), (1, "lost", "x"), (2, "a", "x")],
                                    "conv_id long, call_id string, text string")
    rows = format_tool_chats(messages, calls, results, SCHEMAS).orderBy("turn", "level", "call_id", "role").collect()
    status = {r.call_id: (r.status, r.level) for r in rows if r.role == "assistant" and r.call_id}
    assert status == {"a": ("ok", 1), "b": ("ok", 0), "c": ("bad_arguments", 2), "d": ("bad_arguments", 0), "e": ("unknown_tool", 0),
                      "f": ("circular", None), "g": ("circular", None), "h": ("bad_arguments", 0), "i": ("unanswered", 0)}
    order = [(r.call_id, r.role) for r in rows if r.call_id in ("a", "b")]
    assert order == [("b", "assistant"), ("b", "tool"), ("a", "assistant"), ("a", "tool")]
    lines = {(r.call_id, r.role, r.turn): r.line for r in rows}
    assert lines["a", "assistant", 1] == (
        '{"role":"assistant","tool_calls":[{"function":{"arguments":{"a":1,"b":1.5},"name":"add"},"id":"a"}]}')
    assert lines[None, "user", 0] == '{"content":"Sum é?","role":"user"}'
    assert json.loads(lines["a", "tool", 1]) == {"role": "tool", "content": "ra", "tool_call_id": "a"}
    assert format_tool_chats(messages.limit(0), calls.limit(0), results.limit(0), SCHEMAS).count() == 0


def test_schemas():
    assert fits([1, 2], {"type": "array", "items": {"type": "integer"}}) and not fits([1, "2"], {"items": {"type": "integer"}})
    assert not fits({"x": 1}, {"additionalProperties": False}) and fits("a", {"enum": ["a"]}) and not fits(True, {"type": "integer"})
    assert canonical({"b": 1, "a": [None]}) == '{"a":[null],"b":1}'

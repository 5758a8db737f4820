"""Linking of tool calls on made-up chats."""

import json

import pandas as pd
import pytest

from slatally.llm.tool_calls import canonical, link_tool_calls, ordered, parsed, problem

SCHEMA = {"type": "object", "required": ["q"], "additionalProperties": False,
          "properties": {"q": {"type": "string"}, "n": {"type": "integer", "minimum": 1, "maximum": 9}, "tags": {"type": "array", "items": {"enum": ["a", "b"]}}}}


@pytest.mark.parametrize(("text", "wrong"), [
    ('{"q": "x"}', None), ('{"q": "x", "n": 3.0, "tags": ["a", "b"]}', None), ("{}", "arguments.q: missing"), ('{"q": 1}', "arguments.q: not of type string"),
    ('{"q": "x", "n": 10}', "arguments.n: out of range"), ('{"q": "x", "n": true}', "arguments.n: not of type integer"),
    ('{"q": "x", "z": 1}', "arguments.z: unknown"), ('{"q": "x", "tags": ["a", "c"]}', "arguments.tags[1]: not among the allowed values"),
    ("[]", "arguments: not of type object")])
def test_schema(text, wrong):
    assert problem(parsed(text), SCHEMA) == wrong


def test_canonical_json_round_trips():
    value = {"b": [1, 2.5, None, True], "a": {"é": "x\n", "A": ""}}
    assert canonical(value) == '{"a":{"A":"","é":"x\\n"},"b":[1,2.5,null,true]}'
    assert parsed(canonical(value)) == value
    with pytest.raises(ValueError):
        parsed("[NaN]")


def test_order():
    group = pd.DataFrame({"key": [1, 2, 3, 4, 5, 6], "turn": [9, 1, 5, 5, 2, 3], "after": [[], [1], [2], [1], [6], [5, 99]]})
    places = dict(ordered(group).itertuples(index=False))
    assert places == {1: 0, 2: 1, 3: 2, 4: 3, 5: -1, 6: -1}


def call(call_id, q="x", after=(), name="find"):
    return json.dumps({"tool_calls": [{"id": call_id, "name": name, "arguments": {"q": q}, "after": list(after)}]})


def result(call_id, content="ok"):
    return json.dumps({"tool_call_id": call_id, "content": content})


def test_chats(spark):
    rows = [(1, 1, "assistant", call("a", after=["b"])), (1, 2, "tool", result("a")), (1, 3, "assistant", call("b")), (1, 4, "tool", result("b", "é")),
            (1, 5, "assistant", call("b", "again")), (2, 1, "assistant", call("a", 7)), (2, 0, "tool", result("z")), (2, 2, "tool", result("a")),
            (3, 1, "assistant", call("s", after=["s"])), (3, 2, "tool", result("s")), (4, 1, "assistant", "plain text"), (4, 2, "assistant", None),
            (4, 3, "tool", ""), (5, 1, "assistant", call("u", name="other")), (6, 1, "assistant", call("w")), (None, 1, "assistant", call("a")), (None, 2, "tool", result("a"))]
    rows += [(7, 2 * i, "assistant", call(f"c{i}")) for i in range(500)] + [(7, 2 * i + 1, "tool", result(f"c{i}")) for i in range(500)]
    messages = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, record string")
    found = link_tool_calls(messages.union(messages.limit(3)), {"find": SCHEMA}).collect()
    got = {(r.conv_id, r.call_id): r for r in found if r.nth == 1}
    assert len(got) == 9 + 500 - 1 and len(found) == len(got) + 1
    assert got[1, "a"].place == 1 and got[1, "b"].place == 0
    assert [(r.turn, r.problem, json.loads(r.record)["arguments"]) for r in found if r.nth == 2] == [(5, "no result", {"q": "again"})]
    assert got[1, "b"].record == '{"arguments":{"q":"x"},"id":"b","name":"find","result":"é"}'
    problems = {k: r.problem for k, r in got.items() if r.problem}
    assert problems == {(2, "a"): "arguments.q: not of type string", (2, "z"): "result without a call", (3, "s"): "in a cycle",
                        (5, "u"): "unknown tool", (6, "w"): "no result"}
    assert link_tool_calls(messages.limit(0), {}).count() == 0


def test_identifiers_used_again_in_each_turn(spark):
    """Three calls of one name: each has its own arguments and result, and uses the latest call before it."""
    rows = [(1, 1, "assistant", call("call-1", "one")), (1, 2, "tool", result("call-1", "first")), (1, 3, "assistant", call("call-1", "two")),
            (1, 4, "assistant", call("call-2", "uses", after=["call-1"])), (1, 5, "tool", result("call-1", "second")), (1, 6, "tool", result("call-1", "late")),
            (1, 7, "assistant", call("call-1", "three", after=["call-2"]))]
    found = link_tool_calls(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), {"find": SCHEMA}).collect()
    records = {(r.call_id, r.nth): (json.loads(r.record)["arguments"]["q"], json.loads(r.record)["result"], r.problem, r.place) for r in found}
    assert records == {("call-1", 1): ("one", "first", None, 0), ("call-1", 2): ("two", "second", None, 0),
                       ("call-2", 1): ("uses", None, "no result", 1), ("call-1", 3): ("three", None, "no result", 2)}

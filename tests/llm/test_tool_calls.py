"""The chats and tools here are made up for the tests."""

import json

from rentscope.llm.tool_calls import format_chats

TOOLS = [("weather", "city", "string", True), ("weather", "days", "integer", False), ("add", "terms", "array", True)]


def call(id, name, arguments, after=None):
    return {"id": id, "name": name, "arguments": arguments, "after": after}


def chats(spark, turns):
    rows = [(c, t, role, text if text is None or isinstance(text, str) else json.dumps(text), "x") for c, t, role, text in turns]
    return format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, level string"),
                        spark.createDataFrame(TOOLS, "name string, parameter string, type string, required boolean"))


def test_calls_are_linked_ordered_and_checked(spark):
    calls = [call("c", "add", {"terms": [1]}, "b"), call("b", "weather", {"days": 2, "city": "Ü"}, "a"), call("a", "weather", {"city": "x"})]
    turns = [(1, 0, "user", "Hi {"), (1, 1, "assistant", {"tool_calls": calls}),
             (1, 2, "tool", {"tool_call_id": "b", "content": {"z": 1, "a": [True, None]}}), (1, 2, "tool", {"tool_call_id": "a", "content": "ok"}),
             (1, 3, "tool", {"tool_call_id": "a", "content": "later"}), (1, 4, "tool", {"tool_call_id": "q", "content": 1}),
             (2, 0, "assistant", {"tool_calls": [call("a", "weather", {"days": "two", "more": 1}), call("b", "fly", {}), call("d", "add", [1])]}),
             (3, 0, "assistant", {"tool_calls": [call("x", "add", {"terms": []}, "y"), call("y", "add", {"terms": []}, "x"), call("z", "add", {"terms": []}, "z")]}),
             (3, 1, "tool", "not json"), (3, 2, None, None)]
    rows = chats(spark, turns + turns[:2]).collect()
    found = {(r.conv_id, r.call_id): r for r in rows if r.call_id and r.status != "repeated"}
    assert sorted((r.turn, r.call_id) for r in rows if r.status == "repeated") == [(1, "a"), (1, "b"), (1, "c"), (3, "a")]
    assert [r.call_id for r in sorted((r for r in found.values() if r.conv_id == 1 and r.turn == 1), key=lambda r: (r.turn, r.level))] == ["a", "b", "c"]
    assert found[1, "b"].message == '{"arguments":{"city":"Ü","days":2},"id":"b","name":"weather","result":{"a":[true,null],"z":1}}'
    assert '"result":"ok"' in found[1, "a"].message
    assert {k: r.status for k, r in found.items()} == {
        (1, "a"): "answered", (1, "b"): "answered", (1, "c"): "unanswered", (1, "q"): "orphaned", (2, "a"): "invalid", (2, "b"): "invalid",
        (2, "d"): "invalid", (3, "x"): "circular", (3, "y"): "circular", (3, "z"): "circular"}
    assert found[2, "a"].problems == ["missing city", "mistyped days", "unknown more"]
    assert found[2, "b"].problems == ["unknown tool"]
    texts = [r for r in rows if r.status == "text"]
    assert len(texts) == 4 and '{"content":"Hi {","role":"user"}' in {r.message for r in texts}


def test_every_call_and_result_is_returned(spark):
    ask = lambda *ids: {"tool_calls": [call(i, "weather", {"city": f"c{n}"}) for n, i in enumerate(ids)]}
    answer = lambda i, content: {"tool_call_id": i, "content": content}
    turns = [(1, 0, "assistant", ask("a")), (1, 1, "tool", answer("a", "first")), (1, 2, "assistant", ask("a", None, None)), (1, 3, "tool", answer("a", "second")),
             (1, 4, "assistant", ask("b", "b")), (None, 0, "assistant", ask("a")), (None, 0, "assistant", ask("a")), (None, 1, "tool", answer("a", "x")),
             (2, 0, "tool", answer("a", "early")), (2, 1, "assistant", ask("a"))]
    rows = [(r.conv_id or 0, r.turn, r.call_id or "", r.status, r.problems, json.loads(r.message).get("result")) for r in chats(spark, turns).collect()]
    assert sorted(rows, key=str) == sorted([
        (1, 0, "a", "answered", [], "first"), (1, 2, "a", "answered", [], "second"), (1, 2, "", "invalid", ["no id"], None), (1, 2, "", "invalid", ["no id"], None),
        (1, 4, "b", "repeated", [], None), (1, 4, "b", "unanswered", [], None), (0, 0, "a", "unanswered", [], None),
        (0, 0, "a", "unanswered", [], None), (0, 1, "a", "orphaned", [], "x"), (2, 0, "a", "orphaned", [], "early"), (2, 1, "a", "unanswered", [], None)], key=str)


def test_long_chain(spark):
    calls = [call(f"c{i}", "add", {"terms": []}, f"c{i - 1}" if i else None) for i in range(70)]
    assert {r.call_id: r.level for r in chats(spark, [(1, 0, "assistant", {"tool_calls": calls})]).collect()} == {f"c{i}": i for i in range(70)}


def test_empty_table(spark):
    assert chats(spark, []).count() == 0

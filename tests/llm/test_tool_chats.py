"""Chats with tool calls. All turns, calls and results are made up for these tests."""

import json

from mergeyard.llm.tool_chats import chat_messages

MESSAGES = "chat bigint, turn bigint, role string, text string"
CALLS = "chat bigint, turn bigint, id string, tool string, arguments string, after string"
RESULTS = "chat bigint, id string, content string"
TOOLS = "tool string, schema string"
SEARCH = {"type": "object", "properties": {"q": {"type": "string"}, "n": {"type": "integer"}, "sort": {"type": "string", "enum": ["new", "old"]}},
          "required": ["q"], "additionalProperties": False}


def run(spark, messages=(), calls=(), results=()):
    make = lambda rows, schema: spark.createDataFrame(list(rows), schema).selectExpr("*", "1 AS part", "2 AS depth")
    tools = spark.createDataFrame([("search", json.dumps(SEARCH)), ("free", None)], TOOLS)
    rows = chat_messages(make(messages, MESSAGES), make(calls, CALLS), make(results, RESULTS), tools).collect()
    return sorted(rows, key=lambda r: (r.chat or 0, 99 if r["at"] is None else r["at"], r.depth, r.call_id or "", r.part))


def test_results_follow_their_calls_and_calls_what_they_build_on(spark):
    calls = [(1, 1, "c", "free", "{}", "b"), (1, 1, "b", "free", "{}", "a"), (1, 2, "a", "free", "{}", None), (2, 1, "a", "free", "{}", None)]
    rows = run(spark, [(1, 0, "user", "hé"), (1, 3, None, None)], calls, [(1, i, f"r{i}") for i in "abc"])
    assert [(r.call_id, r.part) for r in rows if r.chat == 1] == [
        (None, 0), ("a", 1), ("a", 2), ("b", 1), ("b", 2), ("c", 1), ("c", 2), (None, 0)]
    assert rows[0].json == '{"content":"hé","role":"user"}'
    assert rows[2].json == '{"content":"ra","role":"tool","tool_call_id":"a"}'
    assert [r.problems for r in rows if r.chat == 2] == [["no result"]]


def test_long_chains_and_loops(spark):
    chain = [(1, 0, f"{n:03}", "free", "{}", f"{n - 1:03}" if n else None) for n in range(70)]
    loop = [(2, 5, "x", "free", "{}", "y"), (2, 5, "y", "free", "{}", "x"), (2, 5, "z", "free", "{}", "gone"), (2, 5, "w", "free", "{}", "z")]
    rows = run(spark, calls=chain + loop, results=[(2, i, "") for i in "wxyz"])
    assert [r.depth for r in rows if r.chat == 1] == list(range(70))
    found = {r.call_id: (r.depth, r.problems) for r in rows if r.chat == 2 and r.part == 1}
    assert found == {"x": (0, ["builds on itself"]), "y": (0, ["builds on itself"]), "z": (0, []), "w": (1, [])}


def test_arguments_are_checked_and_written_in_one_form(spark):
    given = {"a": ('{"sort":"new", "q":"x\\u00e9", "n":2}', []), "b": ('{"n":"2","z":1}', ["missing: q", "not a parameter: z", "wrong type: n"]),
             "c": ('{"q":"x","sort":"best"}', ["not allowed: sort"]), "d": ("not json", ["arguments are not a JSON object"]),
             "e": (None, ["arguments are not a JSON object"]), "f": ("[1]", ["arguments are not a JSON object"])}
    rows = run(spark, calls=[(1, 0, i, "search", text, None) for i, (text, _) in given.items()], results=[(1, i, "r") for i in given])
    calls = {r.call_id: r for r in rows if r.part == 1}
    assert {i: r.problems for i, r in calls.items()} == {i: p for i, (_, p) in given.items()}
    assert calls["a"].json == '{"call":{"arguments":{"n":2,"q":"xé","sort":"new"},"id":"a","name":"search"},"role":"assistant"}'
    assert json.loads(calls["d"].json)["call"]["arguments"] == "not json"


def test_repeated_missing_and_empty(spark):
    calls = [(1, 2, "a", "free", "{}", None), (1, 1, "a", "free", "{}", None), (1, 1, None, "other", "{}", None)]
    rows = run(spark, calls=calls, results=[(1, "a", "r"), (1, "a", "r"), (1, None, None), (1, "q", "s")])
    assert [(r["at"], r.call_id, r.part, r.problems) for r in rows] == [
        (1, None, 1, ["unknown tool", "no result"]), (1, "a", 1, ["identifier used again"]), (1, "a", 2, []),
        (2, "a", 1, ["no result", "identifier used again"]), (None, None, 2, ["no call"]), (None, "q", 2, ["no call"])]
    assert run(spark) == []


def test_identifiers_used_again_in_later_turns(spark):
    calls = [(1, n, "call_0", "free", f'{{"n":{n}}}', "call_0" if n == 5 else None) for n in (1, 3, 3, 5)]
    rows = run(spark, calls=calls, results=[(1, "call_0", "x"), (1, "call_0", "y")])
    assert [(r["at"], r.part) for r in rows] == [(1, 1), (1, 2), (1, 2), (3, 1), (5, 1)]
    assert [r.problems for r in rows if r.part == 1] == [["several results", "identifier used again"]] + [["no result", "identifier used again"]] * 2
    given = spark.createDataFrame([(1, "call_0", f"r{n}", n) for n in (5, 1, 4)], RESULTS + ", turn bigint")
    tools = spark.createDataFrame([("free", None)], TOOLS)
    found = chat_messages(spark.createDataFrame([], MESSAGES), spark.createDataFrame(calls, CALLS), given, tools).orderBy("at", "depth", "part").collect()
    assert [json.loads(r.json).get("content") for r in found] == [None, "r1", None, "r4", None, "r5"]
    assert [r.depth for r in found] == [0, 0, 0, 0, 1, 1] and not any(r.problems for r in found)


def test_nested_arguments_are_checked(spark):
    place = {"type": "object", "properties": {"city": {"type": "string", "minLength": 2}, "at": {"type": "array", "items": {"type": "number", "maximum": 90}}},
             "required": ["city"], "additionalProperties": False}
    schema = {"type": "object", "properties": {"to": place, "n": {"type": ["integer", "null"], "enum": [1, 2, None]}, "code": {"pattern": "^a"}}}
    given = {"a": ('{"to":{"city":"Ulm","at":[1,2.5]},"n":null}', []), "b": ('{"n":3}', ["not allowed: n"]),
             "c": ('{"to":{"at":[1,"x",91],"z":1},"n":"1"}',
                   ["breaks maximum: to.at[2]", "missing: to.city", "not a parameter: to.z", "not allowed: n", "wrong type: n", "wrong type: to.at[1]"]),
             "d": ('{"to":{"city":"U"},"code":"b"}', ["breaks minLength: to.city", "not checked: pattern of code"]),
             "e": ("[1]", ["arguments are not a JSON object"])}
    frame = lambda rows, columns: spark.createDataFrame(rows, columns)
    rows = chat_messages(frame([], MESSAGES), frame([(1, 0, i, "go", text, None) for i, (text, _) in given.items()], CALLS),
                         frame([(1, i, "r") for i in given], RESULTS), frame([("go", json.dumps(schema))], TOOLS)).where("part = 1").collect()
    assert {r.call_id: r.problems for r in rows} == {i: p for i, (_, p) in given.items()}


def test_whole_numbers_are_the_same_in_flat_and_deep_schemas(spark):
    numbers = {"1e1": True, "2.0": True, "12345678901234567890": True, "-3": True, "2.5": False, "1e-1": False}
    schemas = {"flat": {"properties": {"n": {"type": "integer"}}}, "deep": {"properties": {"n": {"type": "integer", "minimum": -9}}}}
    tools = spark.createDataFrame([(name, json.dumps(s)) for name, s in schemas.items()], "tool string, schema string")
    rows = [(1, 1, f"{tool} {n}", tool, f'{{"n": {n}}}', None) for tool in schemas for n in numbers]
    calls = spark.createDataFrame(rows, "chat bigint, turn bigint, id string, tool string, arguments string, after string")
    results = spark.createDataFrame([(1, r[2], "ok") for r in rows], "chat bigint, id string, content string")
    messages = spark.createDataFrame([], "chat bigint, turn bigint, role string, text string")
    found = {r["call_id"]: r["problems"] for r in chat_messages(messages, calls, results, tools).where("part = 1").collect()}
    for tool in schemas:
        assert {n: not found[f"{tool} {n}"] for n in numbers} == numbers

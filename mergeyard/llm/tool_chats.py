"""Chats with tool calls as ordered, canonical JSON messages, in DataFrame operations only.

Calls are linked to their results by identifier, put in an order in which every call follows the results
it builds on, checked against the tools' parameter schemas, and written as JSON with sorted keys and
without blanks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .argument_schemas import argument_faults

# Flat schemas, which most tools have, are checked in place. A schema that says more than this is checked level by level.
SCHEMA = ("type string, description string, properties map<string, struct<type: string, description: string, enum: array<string>>>, "
          "required array<string>, additionalProperties boolean")
FLAT = f"to_json(try_parse_json(to_json(from_json(schema, '{SCHEMA}')))) = to_json(try_parse_json(schema)) AND coalesce(from_json(schema, '{SCHEMA}').type, 'object') = 'object'"


# The calls under one identifier, in order of turn, each with the results given from its turn until the next one's.
# Results without a turn go to the first call. Results without a call make one row that is not ``made``.
USES = """inline(transform(coalesce(uses, array(null)), (c, n) -> named_struct(
    'number', n, 'made', c IS NOT NULL, 'turn', c.turn, 'tool', c.tool, 'arguments', c.arguments, 'after', c.after, 'shared', size(uses) > 1,
    'unclear', size(uses) > 1 AND exists(answers, r -> r.turn IS NULL),
    'replies', filter(answers, r -> CASE WHEN r.turn IS NULL THEN n = 0 ELSE (n = 0 OR coalesce(c.turn <= r.turn, true))
        AND (n + 1 >= coalesce(size(uses), 1) OR NOT coalesce(get(uses, n + 1).turn <= r.turn, true)) END))))"""


def _problems() -> Column:
    """What is wrong with the arguments ``args`` (variant) under the parameter schema ``s``, as a list."""
    return F.expr("""
        CASE WHEN tool_known IS NULL THEN array('unknown tool')
             WHEN args IS NULL OR given IS NULL THEN array('arguments are not a JSON object')
             WHEN deep THEN coalesce(faults, array())
             WHEN s IS NULL THEN array()
             ELSE array_sort(concat(
                transform(filter(array_distinct(coalesce(s.required, array())), k -> NOT map_contains_key(given, k)), k -> concat('missing: ', k)),
                transform(filter(map_keys(given), k -> s.additionalProperties = false
                    AND NOT coalesce(map_contains_key(s.properties, k), false)), k -> concat('not a parameter: ', k)),
                transform(filter(map_entries(coalesce(s.properties, map())), p -> map_contains_key(given, p.key) AND NOT coalesce(
                    CASE p.value.type
                        WHEN 'string' THEN schema_of_variant(given[p.key]) = 'STRING'
                        WHEN 'boolean' THEN schema_of_variant(given[p.key]) = 'BOOLEAN'
                        WHEN 'null' THEN schema_of_variant(given[p.key]) = 'VOID'
                        WHEN 'array' THEN schema_of_variant(given[p.key]) LIKE 'ARRAY%'
                        WHEN 'object' THEN schema_of_variant(given[p.key]) LIKE 'OBJECT%'
                        WHEN 'integer' THEN schema_of_variant(given[p.key]) RLIKE '^(BIGINT|DECIMAL|DOUBLE|FLOAT)'
                            AND try_variant_get(given[p.key], '$', 'double') = rint(try_variant_get(given[p.key], '$', 'double'))
                        WHEN 'number' THEN schema_of_variant(given[p.key]) RLIKE '^(BIGINT|DECIMAL|DOUBLE|FLOAT)'
                        ELSE true END, true)), p -> concat('wrong type: ', p.key)),
                transform(filter(map_entries(coalesce(s.properties, map())), p -> map_contains_key(given, p.key) AND p.value.enum IS NOT NULL
                    AND NOT array_contains(p.value.enum, coalesce(try_variant_get(given[p.key], '$', 'string'), ''))), p -> concat('not allowed: ', p.key))
             )) END""")


def call_depths(calls: DataFrame) -> DataFrame:
    """Place every call after the calls it builds on: ``(chat, id, at, depth, loop)``.

    ``calls`` has ``chat, id, at`` (its turn) and ``after``, the id of the call whose result it uses, or null. ``depth``
    counts the calls before it in its chain, and ``at`` becomes the latest turn of the chain, so the
    order by ``at, depth`` is topological. Every step doubles the length of chain that is followed.
    Calls that lead into a loop keep their turn and are marked.
    """
    state = materialize(calls.select("chat", "id", "at", F.col("after").alias("up"), F.when(F.col("after").isNull(), 0).otherwise(1).alias("depth")), "chains")
    count, followed = state.count(), 1
    while followed <= count and not state.where("up IS NOT NULL").isEmpty():
        above = state.select("chat", F.col("id").alias("up"), F.col("up").alias("up2"), F.col("at").alias("at2"), F.col("depth").alias("depth2"))
        chained = state.where("up IS NOT NULL").join(above, ["chat", "up"], "left").select(
            "chat", "id", F.greatest("at", "at2").alias("at"), F.col("up2").alias("up"),
            # A call that builds on one that nobody made stands first in its chain.
            F.when(F.col("depth2").isNull(), F.col("depth") - 1).otherwise(F.col("depth") + F.col("depth2")).alias("depth"))
        state = materialize(state.where("up IS NULL").unionByName(chained), "chains")
        followed *= 2
    loop = F.col("up").isNotNull()
    own = calls.select("chat", "id", F.col("at").alias("own"))
    return state.join(own, ["chat", "id"]).select(
        "chat", "id", F.when(loop, F.col("own")).otherwise(F.col("at")).alias("at"), F.when(loop, 0).otherwise(F.col("depth")).alias("depth"), loop.alias("loop"))


def _with_keys(made: DataFrame) -> DataFrame:
    """Add ``key``, which no two calls of a chat share, and ``up``, the key of the call that ``after`` names: of several
    under that identifier the latest one so far."""
    key = lambda number, name: F.concat(number.cast("string"), F.lit(":"), F.col(name))
    shared = made.where("shared")
    if shared.isEmpty():
        return made.withColumns({"key": key(F.col("number"), "id"), "up": key(F.lit(0), "after")})
    turns = shared.groupBy("chat", F.col("id").alias("after")).agg(F.collect_list(F.struct("turn", "number")).alias("turns"))
    latest = F.expr("""coalesce(array_max(transform(filter(turns, u -> coalesce(u.turn <= turn, true)
        AND (NOT after <=> id OR u.number < number)), u -> u.number)), 0)""")
    return made.join(turns, ["chat", "after"], "left").withColumns({"key": key(F.col("number"), "id"), "up": key(latest, "after")}).drop("turns")


def chat_messages(messages: DataFrame, calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per message, tool call and tool result: ``chat, at, depth, call_id, part, json, problems``.

    Inputs: ``messages`` (chat, turn, role, text), ``calls`` (chat, turn, id, tool, arguments, after), ``results``
    (chat, id, content, and turn if known) and ``tools`` (tool, schema: the JSON schema of its arguments). Sorted by ``chat, at, depth, call_id, part``
    a chat reads in order: within a turn first the message (part 0), then calls (1), each followed by its result (2).

    Calls and results that are equal in all fields count once. Different calls may share an identifier: a result belongs to the
    latest of them up to its turn. Results without a turn then follow the first call, and ``problems`` says so. Calls without a result or
    with several, results without a call, calls in a loop and arguments that break the schema stay, with ``problems`` naming the fault; arguments that are not
    JSON are written as a string. Null texts are written as empty, null roles as ``user``. Calls and results
    without an identifier link with nothing.
    """
    text = lambda name: F.coalesce(F.col(name), F.lit("")).alias("content")
    none = F.array().cast("array<string>")
    said = messages.select("chat", F.col("turn").alias("at"), F.lit(0).alias("depth"), F.lit(None).cast("string").alias("call_id"), F.lit(0).alias("part"),
                           F.to_json(F.struct(text("text"), F.coalesce("role", F.lit("user")).alias("role"))).alias("json"), none.alias("problems"))

    fields = F.struct("turn", "tool", "arguments", "after")
    turn = F.col("turn") if "turn" in results.columns else F.lit(None)
    reply = F.struct(turn.cast("bigint").alias("turn"), text("content"))
    each = lambda rows, value, name: rows.where("id IS NOT NULL").groupBy("chat", "id").agg(F.array_sort(F.array_distinct(F.collect_set(value))).alias(name))
    linked = each(calls, fields, "uses").join(each(results, reply, "answers"), ["chat", "id"], "full")
    nameless = calls.where("id IS NULL").select("chat", "id", F.array(fields).alias("uses"), F.lit(None).alias("answers")).unionByName(
        results.where("id IS NULL").select("chat", "id", F.lit(None).alias("uses"), F.array(reply).alias("answers")))
    found = materialize(linked.unionByName(nameless).selectExpr("chat", "id", USES), "calls")
    made = _with_keys(found.where("made"))
    known = tools.groupBy("tool").agg(F.min("schema").alias("schema")).withColumns(
        {"tool_known": F.lit(True), "deep": F.expr(f"try_parse_json(schema) IS NOT NULL AND NOT coalesce({FLAT}, false)")})
    deep = known.where("deep").select("tool", "schema")
    if deep.isEmpty():
        made = made.withColumn("faults", none)
    else:
        objects = made.join(deep, "tool").where("try_variant_get(try_parse_json(arguments), '$', 'map<string, variant>') IS NOT NULL")
        made = made.join(argument_faults(objects.select("tool", "arguments", "schema")), ["tool", "arguments"], "left")
    placed = call_depths(made.where("id IS NOT NULL").select("chat", F.col("key").alias("id"), F.col("turn").alias("at"), F.col("up").alias("after")))
    checked = (made.join(placed.withColumnRenamed("id", "key"), ["chat", "key"], "left").join(known, "tool", "left")
               .withColumn("args", F.try_parse_json("arguments")).withColumn("given", F.expr("try_variant_get(args, '$', 'map<string, variant>')"))
               .withColumn("s", F.from_json("schema", SCHEMA)))
    faults = F.concat(_problems(), F.when(F.coalesce(F.size("replies"), F.lit(0)) < 1, F.array(F.lit("no result")))
                      .when(F.size("replies") > 1, F.array(F.lit("several results"))).otherwise(none),
                      F.when(F.col("unclear"), F.array(F.lit("identifier used again"))).otherwise(none),
                      F.when(F.col("loop"), F.array(F.lit("builds on itself"))).otherwise(none))
    as_text = F.expr("variant_get(parse_json(to_json(named_struct('text', arguments))), '$.text', 'variant')")
    arguments = F.coalesce("args", as_text)
    call_json = F.to_json(F.struct(F.struct(arguments.alias("arguments"), "id", F.col("tool").alias("name")).alias("call"), F.lit("assistant").alias("role")))
    place = [F.coalesce("at", "turn").alias("at"), F.coalesce("depth", F.lit(0)).alias("depth"), F.col("id").alias("call_id")]
    replies = lambda problems: F.transform(F.coalesce("replies", F.array()), lambda r: F.struct(
        F.lit(2).alias("part"), F.to_json(F.struct(r["content"].alias("content"), F.lit("tool").alias("role"), F.col("id").alias("tool_call_id"))).alias("json"),
        problems.alias("problems")))
    call = F.array(F.struct(F.lit(1).alias("part"), call_json.alias("json"), faults.alias("problems")))
    answered = checked.select("chat", *place, F.explode(F.concat(call, replies(none))).alias("m")).select("chat", "at", "depth", "call_id", "m.*")
    lost = found.where("NOT made").select("chat", F.lit(None).cast("bigint").alias("at"), F.lit(0).alias("depth"), F.col("id").alias("call_id"),
                                          F.inline(replies(F.array(F.lit("no call")))))
    return said.unionByName(answered).unionByName(lost)

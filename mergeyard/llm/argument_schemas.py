"""Checking JSON arguments against JSON schemas of any depth, in DataFrame operations only.

Values are taken apart level by level, each with the part of the schema that holds for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize

# Keywords that ask nothing of a value, and those that are checked.
NOTES = "$schema $id $comment $defs definitions title description default examples deprecated readOnly writeOnly".split()
CHECKED = "type enum const properties required additionalProperties items".split()
# What breaks each bound.
BOUNDS = {"minimum": "number <", "maximum": "number >", "exclusiveMinimum": "number <=", "exclusiveMaximum": "number >=",
          "minLength": "length(text) <", "maxLength": "length(text) >", "minItems": "size(items) <", "maxItems": "size(items) >",
          "minProperties": "size(fields) <", "maxProperties": "size(fields) >"}
NUMBERS = "('BIGINT', 'DECIMAL', 'DOUBLE', 'FLOAT')"


def _kind(value: str) -> str:
    return f"regexp_extract(schema_of_variant({value}), '^[A-Z]+', 0)"


def _part(kind: str, as_type: str) -> Column:
    return F.expr(f"CASE WHEN kind IN {kind} THEN try_variant_get(value, '$', '{as_type}') END")


def _faults() -> Column:
    """What is wrong with one value itself, and which keywords of its schema are not checked."""
    names = lambda words: "(" + ", ".join(f"'{w}'" for w in words) + ")"
    inner = "concat(if(path = '', '', concat(path, '.')), k)"
    one = lambda test, label: f"if(coalesce({test}, false), array(concat('{label}: ', place)), array())"
    bound = lambda word: f"if({_kind(f'rules[{word!r}]')} IN {NUMBERS}, try_variant_get(rules['{word}'], '$', 'double'), NULL)"
    return F.expr(f"""array_sort(concat(
        {one("to_json(schema) = 'false'", "not allowed")},
        {one("NOT arrays_overlap(kinds, coalesce(try_variant_get(rules['type'], '$', 'array<string>'), array(try_variant_get(rules['type'], '$', 'string'))))",
             "wrong type")},
        {one("NOT exists(try_variant_get(rules['enum'], '$', 'array<variant>'), e -> to_json(e) = to_json(value)) OR to_json(rules['const']) != to_json(value)",
             "not allowed")},
        {", ".join(one(f"{test} {bound(word)}", f"breaks {word}") for word, test in BOUNDS.items())},
        if(fields IS NULL, array(), transform(filter(array_distinct(coalesce(try_variant_get(rules['required'], '$', 'array<string>'), array())),
            k -> NOT map_contains_key(fields, k)), k -> concat('missing: ', {inner}))),
        if(coalesce(to_json(rules['additionalProperties']) = 'false' AND rules['patternProperties'] IS NULL, false),
            transform(filter(coalesce(map_keys(fields), array()), k -> NOT coalesce(map_contains_key(properties, k), false)),
                k -> concat('not a parameter: ', {inner})), array()),
        transform(filter(coalesce(map_keys(rules), array()), k -> k NOT IN {names(NOTES + CHECKED)}
            AND NOT (k IN {names(BOUNDS)} AND {_kind("rules[k]")} IN {NUMBERS}) OR k = 'items' AND {_kind("rules[k]")} = 'ARRAY'),
            k -> concat('not checked: ', k, ' of ', place))))""")


def argument_faults(arguments: DataFrame) -> DataFrame:
    """``(tool, arguments, faults)`` for the rows of ``arguments`` (tool, arguments, schema; all JSON text) with a fault.

    Checked are types, allowed values, bounds, required and additional properties, and the items of lists, at every
    depth. Each other keyword that a value meets is named as not checked.
    """
    level = arguments.distinct().select("tool", "arguments", F.lit("").alias("path"), F.try_parse_json("arguments").alias("value"),
                                        F.try_parse_json("schema").alias("schema"))
    found = None
    while True:
        level = materialize(level, "arguments")
        if found is not None and level.isEmpty():
            break
        facts = (level.withColumn("kind", F.expr(_kind("value"))).withColumn("rules", F.expr("try_variant_get(schema, '$', 'map<string, variant>')"))
                 .withColumns({"number": _part(NUMBERS, "double"), "text": _part("('STRING')", "string"), "items": _part("('ARRAY')", "array<variant>"),
                               "fields": _part("('OBJECT')", "map<string, variant>"), "place": F.expr("if(path = '', 'arguments', path)"),
                               "properties": F.expr("try_variant_get(rules['properties'], '$', 'map<string, variant>')")})
                 .withColumn("kinds", F.expr("""CASE kind WHEN 'STRING' THEN array('string') WHEN 'BOOLEAN' THEN array('boolean') WHEN 'VOID' THEN array('null')
                     WHEN 'ARRAY' THEN array('array') WHEN 'OBJECT' THEN array('object')
                     ELSE if(number = rint(number), array('integer', 'number'), array('number')) END""")))
        faults = facts.select("tool", "arguments", F.explode(_faults()).alias("fault"))
        found = faults if found is None else found.unionByName(faults)
        level = facts.selectExpr("tool", "arguments", """inline(concat(
            transform(coalesce(map_entries(fields), array()), f -> named_struct('path', concat(if(path = '', '', concat(path, '.')), f.key), 'value', f.value,
                'schema', if(coalesce(map_contains_key(properties, f.key), false), properties[f.key],
                    if(to_json(rules['additionalProperties']) = 'false', NULL, rules['additionalProperties'])))),
            transform(coalesce(items, array()), (v, n) -> named_struct('path', concat(path, '[', n, ']'), 'value', v, 'schema', rules['items']))))"""
        ).where("schema IS NOT NULL")
    return found.groupBy("tool", "arguments").agg(F.array_sort(F.collect_list("fault")).alias("faults"))

"""License notices in texts: an exact set-similarity join of text blocks with notice templates.

A text is cut into blocks of ``STEP`` words that each reach far enough into the next one to hold a whole
template. A block contains a template if it has at least ``containment`` of the template's distinct words.
Words are ordered by how often they occur in all texts, rare ones first. A template then needs a match among
its own rarest words and the block's (prefix filter), the block needs enough template words (length filter),
and enough words must follow the first match on both sides (position filter). Whole overlaps are counted for
the pairs that are left, so no block is missed and none is wrongly found.

Phrases are templates that a block must contain whole; their exact places are then looked up in those blocks.
"""

from __future__ import annotations

import math
import re
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize

STEP = 64
# Words are runs of digits, letters and all characters beyond ASCII.
APART = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Opening words of notices that authors put into their files, as the licenses recommend them.
NOTICES = {
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met": "bsd",
    "CC BY-NC": "cc-by-nc",
    "CC BY-ND": "cc-by-nd",
    "CC BY-SA": "cc-by-sa",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License": "gpl",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2.0",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": "mit",
    "This is free and unencumbered software released into the public domain": "unlicense",
}


def scan_licenses(df: DataFrame, phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None,
                  containment: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``df``: ``key``, n_words, n_places (of all phrases), first_word and last_word (where the first
    and the last of them start, from 0), phrase_labels and labels (sorted lists; the latter also has the labels of
    notices found in part) and score, the largest share of a template's words that a block has.

    A-Z are read as lower case. Texts that are null or without words have no places, no labels and score 0. Rows
    that repeat, null keys included, each give a row. Other columns are left aside.
    """
    phrases, notices = PHRASES if phrases is None else phrases, NOTICES if notices is None else notices
    templates = [(n, label, _words(name), exact) for n, (name, label, exact) in enumerate(
        [*((p, label, True) for p, label in phrases.items()), *((t, label, False) for t, label in notices.items())])]
    rows = df.select(F.col(f"`{key}`").alias("key"), F.translate(F.col(f"`{text}`"), string.ascii_uppercase, string.ascii_lowercase).alias("text"))
    order = _rare_first(rows, {w for _, _, words, _ in templates for w in words})
    index = []
    for n, label, words, exact in templates:
        ranked = [w for w in order if w in words]
        need = len(ranked) if exact else math.ceil(containment * len(ranked) - 1e-9)
        index += [(w, n, label, words, exact, ranked, need, place) for place, w in enumerate(ranked[:len(ranked) - need + 1])]
    rare = _texts(sorted({row[0] for row in index}))
    index = df.sparkSession.createDataFrame(
        index, "word string, template int, label string, phrase array<string>, exact boolean, ranked array<string>, need int, place int")

    blocks = _blocks(rows, max(len(words) for _, _, words, _ in templates), rare)
    found = _contained(blocks.where("words IS NOT NULL"), index, order)
    per_row = found.groupBy("row").agg(
        F.sum(F.size("places")).alias("n_places"), F.min(F.array_min("places")).alias("first_word"), F.max(F.array_max("places")).alias("last_word"),
        F.collect_set(F.when(F.size("places") > 0, F.col("label"))).alias("phrase_labels"),
        F.collect_set("label").alias("labels"), F.max("share").alias("score"))
    lengths = blocks.groupBy("row", "key").agg(F.sum("own").alias("n_words"))
    none = F.array().cast("array<string>")
    return lengths.join(per_row, "row", "left").select(
        F.col("key").alias(key), "n_words", F.coalesce("n_places", F.lit(0)).cast("bigint").alias("n_places"), "first_word", "last_word",
        F.array_sort(F.coalesce("phrase_labels", none)).alias("phrase_labels"), F.array_sort(F.coalesce("labels", none)).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def _rare_first(rows: DataFrame, vocabulary: set[str]) -> list[str]:
    """The templates' words, by how often all texts use them."""
    words = rows.select(F.explode(F.split("text", APART + "+")).alias("word")).where(F.col("word").isin(sorted(vocabulary)))
    counts = dict(words.groupBy("word").count().collect())
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


def _blocks(rows: DataFrame, longest: int, rare: Column) -> DataFrame:
    """Blocks of all texts, stored: row, key, block (from 0), own (words up to the next block) and words, the latter only
    where the block has one of the ``rare`` words. Texts without words have one empty block."""
    some = lambda most: f"(?:{WORD}++{APART}*+){{1,{most}}}+"
    cut = rows.withColumn("row", F.monotonically_increasing_id()).select("row", "key", F.posexplode_outer(
        F.regexp_extract_all("text", F.lit(f"(?=({some(STEP + longest - 1)})){some(STEP)}"), F.lit(1))).alias("block", "piece"))
    cut = cut.withColumn("words", F.array_remove(F.split("piece", APART + "+"), ""))
    return materialize(cut.select("row", "key", "block", F.least(F.coalesce(F.size("words"), F.lit(0)), F.lit(STEP)).alias("own"),
                                  F.when(F.arrays_overlap("words", rare), F.col("words")).alias("words")), "blocks")


def _contained(blocks: DataFrame, index: DataFrame, order: list[str]) -> DataFrame:
    """Blocks with the templates they contain: row, label, share of the template's words, and the places of a phrase."""
    known = blocks.withColumn("known", F.array_intersect(_texts(order), "words")).withColumn("count", F.size("known"))
    at = known.select("row", "block", "words", "known", "count", F.posexplode("known").alias("at", "word"))
    enough = (F.col("count") - F.col("at") >= F.col("need")) & (F.size("ranked") - F.col("place") >= F.col("need"))
    pairs = at.join(index, "word").where(enough).dropDuplicates(["row", "block", "template"])
    overlap = F.size(F.array_intersect("ranked", "known"))
    starts = F.filter(F.sequence(F.lit(0), F.least(F.size("words"), F.lit(STEP)) - 1),
                      lambda n: F.slice("words", n + 1, F.size("phrase")) == F.col("phrase"))
    places = F.when(F.col("exact"), F.transform(starts, lambda n: (n + F.col("block") * STEP).cast("bigint"))).otherwise(F.array().cast("array<bigint>"))
    found = pairs.where(overlap >= F.col("need")).select("row", "label", "exact", (overlap / F.size("ranked")).alias("share"), places.alias("places"))
    return found.where("NOT exact OR size(places) > 0")


def _words(text: str) -> list[str]:
    return re.findall(WORD + "+", "".join(c.lower() if c in string.ascii_uppercase else c for c in text))


def _texts(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])

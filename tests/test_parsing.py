"""Delimited-text parsing, encoding and glob routing against independent Python versions."""

from __future__ import annotations

import fnmatch

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mergeyard.functions.delimited import NULL_TOKENS, encode_record, field_count, null_tokens_to_null, pad, split_record
from mergeyard.functions.glob import glob_to_regex

from .model import encode, split

DIALECTS = [(",", '"'), ("|", "'"), ("\t", '"'), (";", '"')]

TRICKY = [
    "", ",", "a", "a,b", "a,", ",a", '"x,y",z', '"ab""c",,"q\nr"', '"ab"c,d', '"unterminated,x',
    '"a""', 'say "hi",2', '""', '"",""', ' "a" ,b', "a,,,", '"multi\r\nline",x', "ü,ß,€",
]


def _parse(spark, rows, d, q):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "i int, t string")
    col = split_record(F.col("t"), F.lit(d), F.lit(q), DIALECTS)
    cnt = field_count(F.col("t"), F.lit(d), F.lit(q), DIALECTS)
    out = df.select("i", col.alias("f"), cnt.alias("n")).collect()
    return {r["i"]: (list(r["f"]), r["n"]) for r in out}


def test_split_matches_model_on_tricky_records(spark):
    for d, q in DIALECTS:
        rows = [t.replace(",", d).replace('"', q) for t in TRICKY]
        got = _parse(spark, rows, d, q)
        for i, t in enumerate(rows):
            assert got[i][0] == split(t, d, q), (d, q, t)
            assert got[i][1] == len(split(t, d, q))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=',"|\'ab \n\r', max_size=12), min_size=1, max_size=20))
def test_split_matches_model_on_random_records(spark, rows):
    got = _parse(spark, rows, ",", '"')
    for i, t in enumerate(rows):
        assert got[i][0] == split(t, ",", '"'), t


def test_null_tokens_and_padding(spark):
    df = spark.createDataFrame([(["1", "NA", "n/a", "", "x", "NaN"],)], "v array<string>")
    r = df.select(pad(null_tokens_to_null(F.col("v")), F.lit(8)).alias("p")).first()["p"]
    assert r == ["1", None, None, None, "x", None, None, None]
    assert "N/A" in NULL_TOKENS and "na" not in NULL_TOKENS


def test_encode_round_trips(spark):
    values = ["plain", "with,comma", 'with "quote"', "line\nbreak", None, "", " blank ", "cr\r"]
    df = spark.createDataFrame([(values,)], "v array<string>")
    text = df.select(encode_record(F.col("v"), F.lit(","), F.lit('"')).alias("t")).first()["t"]
    assert text == ",".join(encode(v, ",", '"') for v in values)
    back = split(text, ",", '"')
    assert back == [v if v is not None else "" for v in values]


GLOBS = ["user/contactList*.csv", "user/ledger/*.txt", "user/roster_??.tsv", "user/region[0-9]*.csv",
         "user/region[!0-9]*.csv", "user/acct*", "user/[a-c]x?.*", "user/odd[.csv", "user/a+b(c).csv"]
KEYS = ["user/contactList.csv", "user/contactList_01.csv", "user/contactList/x.csv", "user/contactlist.csv",
        "user/ledger/2026-03/batch.txt", "user/roster_ab.tsv", "user/roster_abc.tsv", "user/region3_x.csv",
        "user/regionX.csv", "user/region_.csv", "user/acctExtract.csv", "user/acct", "user/bxz.q",
        "user/odd[.csv", "user/a+b(c).csv", "User/contactList.csv", "", "user/superuser/x.csv"]


def test_globs_match_fnmatch(spark):
    df = spark.createDataFrame([(k,) for k in KEYS], "k string")
    for g in GLOBS:
        got = {r["k"]: r["m"] for r in df.select("k", F.col("k").rlike(glob_to_regex(g)).alias("m")).collect()}
        for k in KEYS:
            assert got[k] == fnmatch.fnmatchcase(k, g), (g, k)

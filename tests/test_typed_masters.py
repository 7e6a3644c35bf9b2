"""Typed masters, against types found in plain Python."""

from __future__ import annotations

import re
import tempfile

import pytest
from pyspark.sql import functions as F

from mergeyard.plans import merges, typed_masters

from .model import Model
from .store_builder import StoreBuilder


@pytest.fixture(scope="module")
def mixed_store():
    """Files that disagree about their columns' types, made up for these tests."""
    b = StoreBuilder().feed(0, "Files", "user/f*.csv", "mstr/f.csv", "Id")
    b.obj("b", "mstr/f.csv", ["Id,whole,number,flag,mix,none,late,day,bucket", "007,+5,1,True,1,,,2024-01-02,x", "8,,2,,2,NA,,,y"])
    b.obj("b", "user/f1.csv", ["Id,whole,number,flag,mix,none,late,Whole,a b.c", "7,9223372036854775807,.5,false,true,null,1,q,", "9,3,1e3,FALSE,False,,2,,-1"])
    b.obj("b", "user/f2.csv", ["Id,flag", "10,"])
    b.obj("b", "user/f3.csv", ["Id,whole", "11,not merged", "1,2,3"])
    b.obj("b", "user/own.csv", ["Id,n", "99999999999999999999,1", "A,"])
    for seq, name in enumerate(["f1", "f2", "f3", "own"], start=1):
        b.notice(seq, "b", f"user/{name}.csv", seq)
    return b.write()


def value_type(values):
    """The type of one file's column; None without values."""
    whole = lambda v: re.fullmatch(r"[+-]?[0-9]+", v) and -2**63 <= int(v) < 2**63
    decimal = lambda v: re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v)
    boolean = lambda v: v in ("True", "False", "TRUE", "FALSE", "true", "false")
    held = [v for v in values if v is not None]
    return next((name for name, test in (("longs", whole), ("doubles", decimal), ("booleans", boolean)) if all(map(test, held))), "texts") if held else None


@pytest.mark.parametrize("name", ["mixed", "sf0.001", "odd"])
def test_columns_have_one_type_across_files(spark, mixed_store, data_dir, name):
    path = mixed_store if name == "mixed" else f"{data_dir}/{name}"
    m = Model(path)
    outcomes, _, _ = m.run()
    seen = {}
    for master, upload in {((v[1], v[4]), v[1:3]) for v in outcomes.values() if v[0] == "Success"}:
        for key in (master, upload):
            if key in m.by_key:
                parsed = m.parse(m.by_key[key])
                for c in parsed.header:
                    seen.setdefault((*master, c), set()).add(value_type([row[c] for _, row in parsed.rows]))
    def kind(found):
        found = found - {None}
        return found.pop() if len(found) == 1 else "doubles" if found == {"longs", "doubles"} else "texts"
    read = {"longs": int, "doubles": float, "booleans": lambda v: v.lower() == "true", "texts": str}
    expected = {}
    for r in merges.merge_with_inferred_types(spark, path).collect():
        row = expected[(r["bucket"], r["master_key"], r["key_value"])] = {k: {} for k in read}
        for c, v in r["fields"].items():
            k = kind(seen[(r["bucket"], r["master_key"], c)])
            row[k][c] = None if v is None else read[k](v)
    out = tempfile.mkdtemp(prefix="typed-")
    got = typed_masters.publish_typed_masters(spark, path, out=out).collect()
    assert len(got) == len(expected)
    assert {(r["bucket"], r["master_key"], r["key_value"]): {k: r[k] for k in read} for r in got} == expected
    assert spark.read.parquet(out).count() == len(got)


def test_each_master_is_a_typed_table(spark, mixed_store):
    out = tempfile.mkdtemp(prefix="typed-")
    typed_masters.publish_typed_masters(spark, mixed_store, out=out)
    table = spark.read.parquet(f"{out}/bucket=b/master_key=mstr%2Ff.csv")
    assert table.dtypes == [("Id", "bigint"), ("whole", "bigint"), ("number", "double"), ("flag", "boolean"), ("mix", "string"), ("none", "string"),
                            ("late", "bigint"), ("day", "string"), ("bucket_9", "string"), ("Whole_10", "string"), ("a b.c", "bigint")]
    assert [tuple(r) for r in table.orderBy("Id").select("Id", "whole", "number", "flag", F.col("`a b.c`")).collect()] == [
        (7, 9223372036854775807, 0.5, False, None), (8, None, 2.0, None, None), (9, 3, 1000.0, False, -1), (10, None, None, None, None)]


def test_nothing_merged_gives_no_tables(spark):
    b = StoreBuilder()
    b.obj("b", "mstr/f.csv", ["Id", "1"])
    assert typed_masters.publish_typed_masters(spark, b.notice(1, "b", "user/lost.csv", 1).write()).collect() == []


def test_no_rows_are_sampled_for_the_driver(spark, mixed_store, monkeypatch):
    def sampled(*_):
        raise AssertionError("ranges are cut by a sample that the driver gathers")

    monkeypatch.setattr(type(spark.range(0)), "repartitionByRange", sampled)
    assert typed_masters.publish_typed_masters(spark, mixed_store).count() > 0

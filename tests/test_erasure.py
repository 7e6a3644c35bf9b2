"""Erasing contacts, against a plain search of every field. All addresses are made up for these tests."""

from __future__ import annotations

import dataclasses
import glob
import tempfile
from urllib.parse import unquote

import pytest

from mergeyard.operators.routing import Registry
from mergeyard.plans import erasure
from mergeyard.sources.store import load_store

from .model import Model, split
from .store_builder import StoreBuilder


@pytest.fixture(scope="module")
def contacts():
    b = StoreBuilder().feed(0, "Contacts", "user/contact*.csv", "mstr/contactList.csv", "Email").feed(1, "Orders", "user/orders*", "mstr/orders.txt", "No", "|", "'")
    b.obj("b", "mstr/contactList.csv", ["Email,OptIn", " Ann@x.example ,FALSE", "ann@x.example,true", "BÄR@x.example,False", "no address,false", ",false", "eve@x.example,"])
    b.obj("c", "mstr/contactList.csv", ["Email,OptIn", "eve@x.example,false", "too@x.example,long,false"])  # does not parse: no requests
    b.obj("d", "mstr/contactList.csv", ["Email", "ann@x.example"])
    b.obj("b", "user/orders1", ["No|To|Cc", "1|'ANN@x.example'|bär@X.example", "2|ask ann@x.example|", "3|eve@x.example|", "4|'a|b@x'|ann@x.example "])
    b.obj("b", "user/broken.csv", ["Id,Id", 'ann@x.example,1,2,"ann@x.example"', "1,2", "ann@x.example"])
    b.obj("b", "other/list", ["ann@x.example", "ann@x.example", "ann@x.example"])
    b.obj("b", "user/empty.csv", [])
    return b.write()


def addresses_of(m, o, asked):
    """The requested addresses in each record of an object."""
    feed, key = m.route(o["object_key"]), o["object_key"]
    d, q = m.master_dialect(key)[:2] if key.startswith("mstr/") else (feed["delimiter"], feed["qualifier"]) if feed else (",", '"')
    for no, text in m.records.get(o["object_id"], [])[1:]:
        if held := {f.strip().lower() for f in split(text, d, q)} & asked.get(o["bucket"], set()):
            yield no, sorted(held)


def requested(m):
    asked = {}
    for o in m.objects:
        if o["object_key"] == "mstr/contactList.csv" and (parsed := m.parse(o)).ok:
            found = {row["Email"].strip().lower() for _, row in parsed.rows if row["Email"] and "@" in row["Email"] and (row.get("OptIn") or "").lower() == "false"}
            asked.setdefault(o["bucket"], set()).update(found)
    return asked


@pytest.mark.parametrize("name", ["made up", "sf0.001", "odd"])
def test_requested_records_are_erased_everywhere(spark, contacts, data_dir, name):
    path = contacts if name == "made up" else f"{data_dir}/{name}"
    m = Model(path)
    asked = requested(m)
    expected = {(o["object_id"], no): (o["bucket"], o["object_key"], held) for o in m.objects for no, held in addresses_of(m, o, asked)}
    assert expected
    out = tempfile.mkdtemp(prefix="erased-")
    got = erasure.erase_contacts(spark, path, out=out).collect()
    assert len(got) == len(expected)
    assert {(r["object_id"], r["record_no"]): (r["bucket"], r["object_key"], r["addresses"]) for r in got} == expected
    written = {}
    for part in sorted(glob.glob(f"{out}/v=*/*/*/part-*")):
        bucket, key = (unquote(folder.split("=", 1)[1]) for folder in part.split("/")[-3:-1])
        with open(part, encoding="utf-8", newline="") as f:
            written[bucket, key] = written.get((bucket, key), "") + f.read()
    touched = {(o["bucket"], o["object_key"]): o["object_id"] for o in m.objects if o["object_id"] in {i for i, _ in expected}}
    assert written == {key: "".join(f"{text}\n" for no, text in m.records[i] if (i, no) not in expected) for key, i in touched.items()}


def test_a_second_run_finds_nothing(spark, contacts):
    store = load_store(spark, contacts)
    registry = Registry.from_table(store.feeds)
    requests = erasure.opted_out(store, registry)
    erased = erasure.records_of(store, registry, requests)
    assert erased.count() == 9
    rewritten = dataclasses.replace(store, records=erasure.records_without(store, erased))
    assert erasure.records_of(rewritten, registry, requests).isEmpty()


def test_requests_count_for_their_bucket(spark, contacts):
    requests = spark.createDataFrame([("d", "Ann@X.example"), ("c", "nobody@x.example"), ("c", None), (None, "eve@x.example")], "bucket string, address string")
    got = erasure.erase_contacts(spark, contacts, requests=requests).collect()
    assert [(r["bucket"], r["object_key"], r["record_no"], r["addresses"]) for r in got] == [("d", "mstr/contactList.csv", 1, ["ann@x.example"])]

"""Notice parsing and feed routing. Feeds, keys and bodies are made up for these tests."""

from __future__ import annotations

import fnmatch
import json

import pytest
from pyspark.sql import functions as F

from mergeyard.operators.notices import parse_notices
from mergeyard.operators.routing import Feed, Registry, route_frame
from mergeyard.plans import store_jobs

from .model import Model
from .store_builder import StoreBuilder

FEEDS = [
    Feed(10, "Orders of a year", "user/orders-20[0-9][0-9].txt", "mstr/orders.txt", "OrderNo", "|", "'"),
    Feed(20, "Orders", "user/orders*", "mstr/all-orders.txt", "OrderNo", ";", '"'),
    Feed(30, "One letter, not a digit", "user/team-[!0-9]/?.csv", "mstr/teams.csv", "Team", ",", '"'),
    Feed(40, "Reversed range", "user/shop-[z-a].csv", "mstr/none.csv", "Shop", ",", '"'),
    Feed(50, "Anywhere", "drop/*.csv", "mstr/drop.csv", "Key", ",", '"'),
]
ROUTES = {
    "user/orders-2024.txt": "Orders of a year",  # two patterns match; the lower priority wins
    "user/orders-20x4.txt": "Orders",
    "user/orders/2024/may": "Orders",  # '*' crosses '/'
    "user/team-b/x.csv": "One letter, not a digit",
    "user/team-4/x.csv": "team-4/x.csv",  # no pattern matches: a feed of its own
    "user/shop-m.csv": "shop-m.csv",  # a range in the wrong order holds no character
    "drop/a/b.csv": "Anywhere",
    "drop/a.CSV": None,
    "User/orders-2024.txt": None,
    "": None,
    None: None,
}


def test_routes(spark):
    df = spark.createDataFrame([(k,) for k in ROUTES], "object_key string")
    rows = {r["object_key"]: r for r in route_frame(df, Registry(FEEDS[::-1])).collect()}
    assert {k: r["feed_name"] for k, r in rows.items()} == ROUTES
    assert [k for k, r in rows.items() if r["is_default"]] == ["user/team-4/x.csv", "user/shop-m.csv"]
    own = rows["user/team-4/x.csv"]
    assert (own["master_key"], own["primary_key"], own["delimiter"], own["qualifier"]) == ("mstr/team-4/x.csv", "Id", ",", '"')
    year = rows["user/orders-2024.txt"]
    assert (year["master_key"], year["primary_key"], year["delimiter"], year["qualifier"]) == ("mstr/orders.txt", "OrderNo", "|", "'")


@pytest.fixture(scope="module")
def large_store():
    """Ten thousand feeds, some of which overlap, made up for this test."""
    b = StoreBuilder()
    for n in range(10_000):
        pattern = [f"user/{n}-*", f"user/{n // 10}*.csv", f"user/[0-9]{n}/?", f"user/{n}"][n % 4]
        b.feed(10_000 - n, f"feed {n}", pattern, f"mstr/{n // 2}", "Id" if n % 3 else "No", "|;"[n % 2])
    for n in range(0, 12_000, 97):
        for key in (f"user/{n}-x", f"user/{n}.csv", f"user/{n}/y", f"user/{n}", f"mstr/{n}"):
            b.obj("b", key, ["Id|No;Id", "1|2;3"])
    b.obj("b", "elsewhere", ["Id"])
    return b.write()


def test_a_large_registry_works_in_every_job(spark, large_store):
    m = Model(large_store)
    keys = [o["object_key"] for o in m.objects]
    routed = {r["object_key"]: r["feed_name"] for r in store_jobs.route_uploads(spark, large_store).collect()}
    assert routed == {key: (m.route(key) or {}).get("feed_name") for key in keys}
    matches = {key: [f["feed_name"] for f in m.feeds if fnmatch.fnmatchcase(key, f["file_pattern"])] for key in keys}
    overlaps = {r["object_key"]: r["matching_feeds"] for r in store_jobs.pattern_overlaps(spark, large_store).collect()}
    assert overlaps and overlaps == {key: names for key, names in matches.items() if len(names) > 1}
    headers = {r["object_key"]: r["columns"] for r in store_jobs.header_catalog(spark, large_store).collect()}
    assert headers == {o["object_key"]: m.parse(o).header for o in m.objects if o["object_key"] != "elsewhere"}


def event(bucket="b", key="k", time="2025-11-05T07:08:09Z"):
    return {"eventTime": time, "s3": {"bucket": {"name": bucket}, "object": {"key": key, "size": 5, "eTag": "e"}}}


def body(*events):
    return json.dumps({"Records": list(events)})


# Bodies, and what is read from them: bucket, key, decoded key and number of records; None for unusable ones.
BODIES = [
    (body(event()), ("b", "k", "k", 1)),
    (body(event(key="caf%C3%A9+%2B1"), event()), ("b", "caf%C3%A9+%2B1", "café +1", 2)),
    (body(event(key=90210)), ("b", "90210", "90210", 1)),
    (body(event(), "not an event"), ("b", "k", "k", 2)),
    (body(event(key="%FF")), ("b", "%FF", None, 1)),
    (body(event(key="%EF%BF%BD")), ("b", "%EF%BF%BD", "�", 1)),
    (body(event(bucket=12)), None),
    (body(event(key=True)), None),
    (body(event(key={"a": 1})), None),
    (body("not an event", event()), None),
    (body(event()) + " and more", None),
    (body(event()) + "," + body(event()), None),
    (body(event()).replace('"', "'"), None),
    (body(), None),
    ('{"Records": "soon"}', None),
    ('{"Records": {"s3": {}}}', None),
    ("[1, 2]", None),
    ("{}", None),
    ("hello", None),
    ("", None),
    (None, None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [(n, f"m{n}", 1, text) for n, (text, _) in enumerate(BODIES)]
    df = spark.createDataFrame(rows + rows[:3], "delivery_seq bigint, msg_id string, receive_count int, body string")
    found = parse_notices(df.withColumn("received_at", F.timestamp_seconds(F.lit(0)))).collect()
    assert len(found) == len(BODIES)  # stored copies count once
    return {r["delivery_seq"]: r for r in found}


@pytest.mark.parametrize("n", range(len(BODIES)))
def test_bodies(parsed, n):
    row, expected = parsed[n], BODIES[n][1]
    assert row["is_valid"] is (expected is not None)
    assert (row["bucket"], row["object_key"], row["decoded_key"], row["record_count"]) == (expected or (None,) * 4)


def test_event_times(spark):
    times = {"2025-11-05T07:08:09Z": "07:08:09", "2025-11-05T07:08:09": "07:08:09", "2025-11-05T07:08:09+02:00": "05:08:09", "soon": None}
    rows = [(n, body(event(time=t))) for n, t in enumerate(times)]
    df = spark.createDataFrame(rows, "delivery_seq bigint, body string").selectExpr("*", "'m' AS msg_id", "current_timestamp() AS received_at", "1 AS receive_count")
    found = parse_notices(df).orderBy("delivery_seq").select(F.date_format("event_time", "HH:mm:ss")).collect()
    assert [r[0] for r in found] == list(times.values())

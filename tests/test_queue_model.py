"""Queue jobs without SQL against brute-force Python over the same notices."""

from __future__ import annotations

import datetime as dt

from mergeyard.plans import queue

from .model import Model


def _event_time(record):
    try:
        t = dt.datetime.fromisoformat(record.get("eventTime"))
    except (TypeError, ValueError):
        return None
    return t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)


def test_late_notices_match_brute_force(spark, store_path):
    m = Model(store_path)
    latest = {}
    expected = {}
    for n in m.notices:
        p = m.parse_body(n["body"])
        if p is None:
            continue
        r = m.route(p["object_key"])
        t = _event_time(p["first"])
        if r is None or t is None:
            continue
        key = (p["bucket"], r["master_key"])
        prior = latest.get(key)
        if prior is not None and prior > t:
            expected[n["delivery_seq"]] = (prior, (prior - t).total_seconds())
        latest[key] = t if prior is None else max(prior, t)
    got = {r["delivery_seq"]: (r["prior_event_time"].replace(tzinfo=dt.timezone.utc), r["lag_seconds"])
           for r in queue.late_notices(spark, store_path).collect()}
    assert got.keys() == expected.keys()
    for seq, (prior, lag) in expected.items():
        assert got[seq][0] == prior and abs(got[seq][1] - lag) < 1e-6

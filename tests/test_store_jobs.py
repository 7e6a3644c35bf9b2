"""Jobs over the listing, the files' text and the queue equal a brute-force reading of the same tables."""

from __future__ import annotations

import fnmatch
import json
import re
from collections import Counter, defaultdict

import pytest

from mergeyard.plans import merges, queue, store_jobs

from .model import Model

INTEGER = re.compile(r"[+-]?[0-9]+")
DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _short(name, prefix):
    return name[len(prefix):] if name.startswith(prefix) else name


def _files(m):
    """Every object that jobs read: the object, whether it is an upload, its master, its key column, its text."""
    for o in m.objects:
        key, feed = o["object_key"], m.route(o["object_key"])
        if key.startswith("mstr/"):
            yield o, False, key, m.master_dialect(key)[2], m.parse(o)
        elif feed:
            yield o, True, feed["master_key"], feed["primary_key"], m.parse(o)


def _keyed(m, uploads):
    """Parseable files with their key column, and the key of each record."""
    for o, is_upload, master, pk, p in _files(m):
        if p.ok and pk in p.header and is_upload in uploads:
            yield o, master, [row[pk] for _, row in p.rows], p


def _usable(m):
    for n in m.notices:
        if p := m.parse_body(n["body"]):
            yield n["delivery_seq"], p["bucket"], p["object_key"], m.route(p["object_key"])


def _size(m, bucket, key):
    found = m.by_key.get((bucket, key))
    return found and found["size_bytes"]


def route_uploads(m):
    for key in {o["object_key"] for o in m.objects}:
        f = m.route(key) or {"is_default": False}
        yield key, *map(f.get, ("feed_name", "master_key", "primary_key", "delimiter", "qualifier", "is_default"))


def derive_default_feeds(m):
    for key in {o["object_key"] for o in m.objects}:
        if (m.route(key) or {}).get("is_default"):
            yield key, key[5:], key, "mstr/" + key[5:], "Id", ",", '"'


def pattern_overlaps(m):
    for key in {o["object_key"] for o in m.objects}:
        names = [f["feed_name"] for f in m.feeds if fnmatch.fnmatchcase(key, f["file_pattern"])]
        if len(names) > 1:
            yield key, names, names[0]


def display_names(m):
    for o in m.objects:
        if f := m.route(o["object_key"]):
            yield o["object_id"], _short(o["object_key"], "user/"), _short(f["master_key"], "mstr/")


def masters_without_uploads(m):
    fed = {(o["bucket"], f["master_key"]) for o in m.objects if (f := m.route(o["object_key"]))}
    fed |= {(b, f["master_key"]) for _, b, _, f in _usable(m) if f}
    for o in m.objects:
        if o["object_key"].startswith("mstr/") and (o["bucket"], o["object_key"]) not in fed:
            yield o["object_id"], o["bucket"], o["object_key"], o["size_bytes"]


def read_feed_files(m):
    for o, _, _, _, p in _files(m):
        for no, row in p.rows if p.ok else ():
            yield o["object_id"], o["bucket"], o["object_key"], no, row


def read_master_or_empty(m):
    for bucket, master, pk in {(o["bucket"], f["master_key"], f["primary_key"]) for o in m.objects if (f := m.route(o["object_key"]))}:
        listed = m.by_key.get((bucket, master))
        p = m.parse(listed) if listed else None
        columns, rows = ([pk], 0) if p is None else (p.header, len(p.rows)) if p.ok else (None, None)
        yield bucket, master, pk, listed is not None, columns, rows, None if columns is None else pk in columns


def header_catalog(m):
    for o, _, _, pk, p in _files(m):
        if h := p.header:
            yield (o["object_id"], o["bucket"], o["object_key"], h, len(h), len(set(h)) < len(h), "" in h, h.index(pk) + 1 if pk in h else None)


def header_variants_per_feed(m):
    groups = defaultdict(list)
    for o, is_upload, _, pk, p in _files(m):
        if is_upload and p.header:
            groups[m.route(o["object_key"])["feed_name"], tuple(p.header), pk in p.header].append(o["size_bytes"])
    for (feed, header, has_key), sizes in groups.items():
        yield feed, header, len(sizes), sum(sizes), has_key


def table_shapes(m):
    for o, _, _, _, p in _files(m):
        if p.ok:
            yield o["object_id"], o["bucket"], o["object_key"], len(p.rows), len(p.header)


def quarantine_malformed_records(m):
    for o, _, _, _, p in _files(m):
        for no, count in p.nfields:
            if count != len(p.header):
                yield o["object_id"], o["bucket"], o["object_key"], no, count, len(p.header), "long" if count > len(p.header) else "short"


def require_key_column(m):
    for o, is_upload, master, pk, p in _files(m):
        if is_upload:
            listed = m.by_key.get((o["bucket"], master))
            header = m.parse(listed).header if listed else [pk]
            here, there = (None if h is None else pk in h for h in (p.header, header))
            yield o["object_id"], o["bucket"], o["object_key"], master, pk, here, there, "Key error" if False in (here, there) else None


def infer_column_types(m):
    for o, _, _, _, p in _files(m):
        for n, name in enumerate(p.header if p.ok else (), start=1):
            values = [row[name] for _, row in p.rows if row[name] is not None]
            tests = {
                "BIGINT": lambda v: INTEGER.fullmatch(v) and -(2**63) <= int(v) < 2**63,
                "DOUBLE": DECIMAL.fullmatch,
                "BOOLEAN": {"True", "False", "TRUE", "FALSE", "true", "false"}.__contains__,
            }
            yield o["object_id"], name, n, next((t for t, test in tests.items() if values and all(map(test, values))), "STRING")


def count_duplicate_keys(m):
    for o, _, keys, _ in _keyed(m, {True}):
        yield o["object_id"], o["bucket"], o["object_key"], len(keys), len(set(keys)), len(keys) - len(set(keys)), keys.count(None)


def master_key_integrity(m):
    for o, _, keys, _ in _keyed(m, {False}):
        yield (o["object_id"], o["bucket"], o["object_key"], len(keys), len(set(keys)), len(keys) - len(set(keys)), keys.count(None),
               max(Counter(keys).values(), default=0))


def dedupe_keep_last(m):
    for o, _, keys, p in _keyed(m, {True}):
        for key, (no, row) in dict(zip(keys, p.rows)).items():
            yield o["object_id"], key, no, row


def hot_keys_per_feed(m):
    records, uploads = defaultdict(Counter), defaultdict(Counter)
    for o, _, keys, _ in _keyed(m, {True}):
        feed = m.route(o["object_key"])["feed_name"]
        records[feed].update(keys)
        uploads[feed].update(set(keys))
    for feed, counts in records.items():
        ranked = sorted(counts, key=lambda k: (-counts[k], k is None, k or ""))
        for rank, key in enumerate(ranked[:10], start=1):
            yield feed, rank, key, counts[key], uploads[feed][key]


def padded_key_collisions(m):
    texts = defaultdict(set)
    for o, master, keys, _ in _keyed(m, {True, False}):
        for key in keys:
            if key and re.fullmatch("[0-9]+", key) and int(key) < 2**63:
                texts[o["bucket"], master, int(key)].add(key)
    for place, variants in texts.items():
        if len(variants) > 1:
            yield *place, sorted(variants)


def check_uploads(m):
    for seq, bucket, key, feed in _usable(m):
        if feed:
            yield seq, bucket, key, "User file not found" if (bucket, key) not in m.by_key else "Admitted" if key.startswith("user/") else "User object error"


def file_sizes(m):
    for bucket, key in {(b, k) for _, b, k, f in _usable(m) if f}:
        master = m.route(key)["master_key"]
        yield bucket, key, master, _size(m, bucket, key), _size(m, bucket, master) or 0


def object_paths(m):
    for bucket, key in {(b, k) for _, b, k, _ in _usable(m)}:
        feed = m.route(key)
        yield bucket, key, f"s3://{bucket}/{key}", feed and f"s3://{bucket}/{feed['master_key']}"


def route_coverage_by_feed(m):
    groups = defaultdict(list)
    for _, bucket, key, feed in _usable(m):
        groups[bucket, feed and ("default" if feed["is_default"] else feed["feed_name"])].append(key)
    for (bucket, feed), keys in groups.items():
        sizes = [s for k in set(keys) if (s := _size(m, bucket, k)) is not None]
        yield bucket, feed, len(keys), len(set(keys)), len(sizes), sum(sizes)


def outcome_summary(m):
    messages, groups = {n["delivery_seq"]: n["msg_id"] for n in m.notices}, defaultdict(list)
    for seq, (status, bucket, key, *_) in m.run()[0].items():
        groups[bucket, status].append((messages[seq], key))
    for (bucket, status), found in groups.items():
        yield bucket, status, len(found), len({i for i, _ in found}), len({k for _, k in found} - {None})


def union_by_name(m):
    stacks = defaultdict(list)
    for s in m.run()[1]:
        place = s["bucket"], s["master_key"]
        if place not in stacks and place in m.by_key:
            stacks[place].append((0, m.parse(m.by_key[place])))
        stacks[place].append((s["delivery_seq"], m.parse(m.by_key[s["bucket"], s["object_key"]])))
    for place, files in stacks.items():
        columns = {c for _, p in files for c in p.header}
        for seq, p in files:
            for no, row in p.rows:
                yield *place, seq, no, {c: row.get(c) for c in columns}


def backfill_masters_from_listing(m):
    uploads = sorted((o for o in m.objects if m.route(o["object_key"])), key=lambda o: (o["modified_at"], o["object_id"]))
    # A made-up notice for each upload, in the order of the last writes.
    body = lambda o: json.dumps({"Records": [{"s3": {"bucket": {"name": o["bucket"]}, "object": {"key": o["object_key"]}}}]})
    m.notices = [{"delivery_seq": n, "received_at": o["modified_at"], "body": body(o)} for n, o in enumerate(uploads)]
    for place, fields in m.final_masters(m.run()[2]).items():
        yield *place, fields


JOBS = {
    **{f: getattr(store_jobs, f.__name__) for f in (
        route_uploads, derive_default_feeds, pattern_overlaps, display_names, masters_without_uploads, read_feed_files, read_master_or_empty,
        header_catalog, header_variants_per_feed, table_shapes, quarantine_malformed_records, require_key_column, infer_column_types,
        count_duplicate_keys, master_key_integrity, dedupe_keep_last, hot_keys_per_feed, padded_key_collisions)},
    **{f: getattr(queue, f.__name__) for f in (check_uploads, file_sizes, object_paths, route_coverage_by_feed, outcome_summary)},
    **{f: getattr(merges, f.__name__) for f in (union_by_name, backfill_masters_from_listing)},
}


def _plain(value):
    """Rows and lists as tuples and maps as sets, for counting."""
    if isinstance(value, dict):
        return frozenset(value.items())
    return tuple(map(_plain, value)) if isinstance(value, (list, tuple)) else value


@pytest.mark.parametrize("expected", JOBS, ids=lambda f: f.__name__)
def test_job_equals_brute_force(spark, store_path, expected):
    want = Counter(map(_plain, expected(Model(store_path))))
    got = Counter(map(_plain, JOBS[expected](spark, store_path).collect()))
    assert got == want


def test_heavy_keys_are_found(spark, store_path):
    counts = defaultdict(Counter)
    m = Model(store_path)
    for o, _, keys, _ in _keyed(m, {True}):
        counts[m.route(o["object_key"])["feed_name"]].update(keys)
    share = {(feed, key): n / c.total() for feed, c in counts.items() for key, n in c.items()}
    got = {(r["feed_name"], r["key_value"]): r["share"] for r in store_jobs.approx_heavy_keys(spark, store_path).collect()}
    assert {k for k, s in share.items() if s >= 0.01} <= set(got)
    assert all(share[k] >= 0.005 and abs(s / share[k] - 1) <= 0.1 for k, s in got.items())

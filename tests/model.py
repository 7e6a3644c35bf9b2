"""A brute-force, single-process model of the merge, used as the expected result in tests.

It follows the rules literally and one delivery at a time: a character-level parser, ``fnmatch``
for globs, Python dicts for masters, and sizes measured by encoding the text. It shares no code
with the Spark implementation.
"""

from __future__ import annotations

import fnmatch
import json
from dataclasses import dataclass, field

import pyarrow.parquet as pq

NULLS = {"", "NA", "N/A", "n/a", "NULL", "null", "nan", "NaN", "None", "<NA>", "#N/A"}


def split(text: str, d: str, q: str) -> list[str]:
    out, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == q:
            j, buf, ok = i + 1, [], False
            while j < n:
                c = text[j]
                if c == q:
                    if j + 1 < n and text[j + 1] == q:
                        buf.append(q)
                        j += 2
                        continue
                    if j + 1 == n or text[j + 1] == d:
                        ok = True
                        j += 1
                    break
                buf.append(c)
                j += 1
            if ok:
                out.append("".join(buf))
                if j == n:
                    return out
                i = j + 1
                continue
        k = text.find(d, i)
        if k < 0:
            out.append(text[i:])
            return out
        out.append(text[i:k])
        i = k + 1


def encode(v, d, q):
    if v is None:
        return ""
    if d in v or q in v or "\n" in v or "\r" in v:
        return q + v.replace(q, q + q) + q
    return v


def read(path, name):
    return pq.read_table(f"{path}/{name}.parquet").to_pylist()


@dataclass
class Parsed:
    ok: bool
    header: list | None
    rows: list = field(default_factory=list)  # (record_no, dict)
    nfields: list = field(default_factory=list)  # (record_no, count)


class Model:
    def __init__(self, path: str):
        self.feeds = sorted(read(path, "feeds"), key=lambda f: f["priority"])
        self.objects = read(path, "objects")
        recs = {}
        for r in read(path, "object_records"):
            recs.setdefault(r["object_id"], []).append((r["record_no"], r["record_text"]))
        self.records = {k: sorted(v) for k, v in recs.items()}
        self.by_key = {(o["bucket"], o["object_key"]): o for o in self.objects}
        seen, self.notices = set(), []
        for n in read(path, "notices"):
            if n["delivery_seq"] not in seen:
                seen.add(n["delivery_seq"])
                self.notices.append(n)
        self.notices.sort(key=lambda n: (n["received_at"], n["delivery_seq"]))

    # -- routing ---------------------------------------------------------------------------
    def route(self, key):
        if not isinstance(key, str):
            return None
        for f in self.feeds:
            if fnmatch.fnmatchcase(key, f["file_pattern"]):
                return dict(feed_name=f["feed_name"], master_key=f["master_key"], primary_key=f["primary_key"],
                            delimiter=f["delimiter"], qualifier=f["qualifier"], is_default=False)
        if key.startswith("user/"):
            rest = key[5:]
            return dict(feed_name=rest, master_key="mstr/" + rest, primary_key="Id", delimiter=",",
                        qualifier='"', is_default=True)
        return None

    def master_dialect(self, mk):
        for f in self.feeds:
            if f["master_key"] == mk:
                return f["delimiter"], f["qualifier"], f["primary_key"]
        return ",", '"', "Id"

    # -- parsing -----------------------------------------------------------------------------
    def parse(self, obj) -> Parsed:
        key = obj["object_key"]
        if key.startswith("mstr/"):
            d, q, _ = self.master_dialect(key)
        else:
            r = self.route(key)
            d, q = r["delimiter"], r["qualifier"]
        recs = self.records.get(obj["object_id"], [])
        if not recs:
            return Parsed(False, None)
        header = split(recs[0][1], d, q)
        p = Parsed(True, header)
        if len(set(header)) != len(header) or "" in header:
            p.ok = False
        for no, text in recs[1:]:
            vals = split(text, d, q)
            p.nfields.append((no, len(vals)))
            if len(vals) > len(header):
                p.ok = False
            vals = [None if v in NULLS else v for v in vals] + [None] * (len(header) - len(vals))
            p.rows.append((no, dict(zip(header, vals))))
        return p

    # -- notices -------------------------------------------------------------------------------
    @staticmethod
    def parse_body(body):
        try:
            j = json.loads(body)
        except (TypeError, ValueError):
            return None
        if not isinstance(j, dict) or not isinstance(j.get("Records"), list) or not j["Records"]:
            return None
        r0 = j["Records"][0]
        try:
            b = r0["s3"]["bucket"]["name"]
            k = r0["s3"]["object"]["key"]
        except (TypeError, KeyError):
            return None
        if not isinstance(b, str) or isinstance(k, bool) or not isinstance(k, (str, int)):
            return None
        return dict(bucket=b, object_key=str(k), record_count=len(j["Records"]), first=r0, records=j["Records"])

    # -- the sequential merge ------------------------------------------------------------------
    def _record_history(self, seq, b, mk, old_rows, old_cols, upp, pk):
        """Per key of the upload: insert or update, changed values, null overwrites, new columns."""
        before = {}
        for kv, row in old_rows:
            before[kv] = row
        last = {}
        for _, row in upp.rows:
            last[row.get(pk)] = row
        new_cols = old_cols + [c for c in upp.header if c not in old_cols]
        for pos, c in enumerate(new_cols, start=1):
            if c not in old_cols:
                self.history["columns"][(b, mk, c)] = (seq, pos)
        for kv, row in last.items():
            if kv not in before:
                self.history["keys"][(b, mk, kv, seq)] = ("insert", True)
                continue
            old = before[kv]
            diffs = [(c, old.get(c), row.get(c)) for c in new_cols if old.get(c) != row.get(c)]
            self.history["keys"][(b, mk, kv, seq)] = ("update", bool(diffs))
            for c, o, n in diffs:
                self.history["values"][(b, mk, kv, seq, c)] = (o, n)
            for c in new_cols:
                if old.get(c) is not None and row.get(c) is None:
                    cause = "null in upload" if c in upp.header else "column missing from upload"
                    self.history["nulls"][(b, mk, kv, seq, c)] = (old.get(c), cause)

    def run(self, ignore_masters=False, until=None):
        """Apply deliveries in receipt order; returns (outcomes, stats, masters)."""
        self.history = {"keys": {}, "values": {}, "nulls": {}, "columns": {}}
        masters = {}
        outcomes, stats = {}, []
        for n in self.notices:
            if until is not None and n["received_at"] > until:
                continue
            seq = n["delivery_seq"]
            p = self.parse_body(n["body"])
            if p is None:
                outcomes[seq] = ("Invalid message", None, None, None, None)
                continue
            b, k = p["bucket"], p["object_key"]
            r = self.route(k)
            if r is None:
                outcomes[seq] = ("Unrouted", b, k, None, None)
                continue
            mk, pk = r["master_key"], r["primary_key"]
            d, q, _ = self.master_dialect(mk)
            key = (b, mk)
            if key not in masters:
                listed = None if ignore_masters else self.by_key.get(key)
                if listed is None:
                    masters[key] = dict(cols=[pk], rows=[], listed=None, merged=False, ok=True, d=d, q=q)
                else:
                    mp = self.parse(listed)
                    masters[key] = dict(cols=mp.header, rows=[(row.get(pk), row) for _, row in mp.rows],
                                        listed=listed, merged=False, ok=mp.ok, d=d, q=q)
            m = masters[key]
            if m["listed"] is None and not m["merged"]:
                m["cols"] = [pk]
            up = self.by_key.get((b, k))
            if up is None:
                st = "User file not found"
            elif not k.startswith("user/"):
                st = "User object error"
            else:
                upp = self.parse(up)
                if not upp.ok or not m["ok"]:
                    st = "Error"
                elif pk not in upp.header or pk not in m["cols"]:
                    st = "Key error"
                else:
                    st = "Success"
            outcomes[seq] = (st, b, k, r["feed_name"], mk)
            if st != "Success":
                continue
            old_rows, old_cols = [(row.get(pk), row) for _, row in m["rows"]], m["cols"]
            self._record_history(seq, b, mk, old_rows, old_cols, upp, pk)
            prev_size = (self.size(m) if m["merged"] else (m["listed"]["size_bytes"] if m["listed"] else 0))
            s_rows = [(row.get(pk), row) for _, row in upp.rows]
            skeys = {kv for kv, _ in s_rows}
            m_count = {}
            for kv, _ in old_rows:
                m_count[kv] = m_count.get(kv, 0) + 1
            stacked = old_rows + s_rows
            last = {}
            for i, (kv, _) in enumerate(stacked):
                last[kv] = i
            new_rows = [stacked[i] for i in sorted(last.values())]
            new_cols = old_cols + [c for c in upp.header if c not in old_cols]
            m.update(rows=new_rows, cols=new_cols, merged=True)
            stats.append(dict(
                delivery_seq=seq, bucket=b, object_key=k, master_key=mk,
                stg_file_name=k[5:] if k.startswith("user/") else k,
                mstr_file_name=mk[5:] if mk.startswith("mstr/") else mk,
                stg_row_count=len(s_rows), stg_column_count=len(upp.header), stg_file_size=up["size_bytes"],
                stg_duplicates=len(s_rows) - len(skeys), stg_distinct_row_count=len(skeys),
                mstr_prev_row_count=len(old_rows), mstr_prev_column_count=len(old_cols),
                mstr_prev_file_size=prev_size, mstr_new_row_count=len(new_rows),
                mstr_new_column_count=len(new_cols), mstr_new_file_size=self.size(m),
                update_count=sum(m_count.get(kv, 0) for kv in skeys),
                new_record_count=sum(1 for kv in skeys if kv not in m_count),
            ))
        return outcomes, stats, masters

    @staticmethod
    def text(m):
        d, q = m["d"], m["q"]
        lines = [d.join(encode(c, d, q) for c in m["cols"])]
        lines += [d.join(encode(row.get(c), d, q) for c in m["cols"]) for _, row in m["rows"]]
        return lines

    def size(self, m):
        return sum(len(line.encode("utf-8")) + 1 for line in self.text(m))

    def final_masters(self, masters):
        out = {}
        for (b, mk), m in masters.items():
            if not m["merged"]:
                continue
            for kv, row in m["rows"]:
                out[(b, mk, kv)] = {c: row.get(c) for c in m["cols"]}
        return out

    def single(self):
        """Statistics of every listed upload merged alone into its listed master, for uploads
        whose merge succeeds; keyed by object_id."""
        out = {}
        for o in self.objects:
            k = o["object_key"]
            r = self.route(k)
            if r is None or not k.startswith("user/"):
                continue
            pk, mk = r["primary_key"], r["master_key"]
            up = self.parse(o)
            listed = self.by_key.get((o["bucket"], mk))
            mp = self.parse(listed) if listed else None
            if not up.ok or (mp is not None and not mp.ok):
                continue
            if pk not in up.header or (mp is not None and pk not in mp.header):
                continue
            m = dict(cols=mp.header if mp else [pk], rows=[(row.get(pk), row) for _, row in mp.rows] if mp else [],
                     d=r["delimiter"], q=r["qualifier"])
            s_rows = [(row.get(pk), row) for _, row in up.rows]
            skeys = {kv for kv, _ in s_rows}
            m_count = {}
            for kv, _ in m["rows"]:
                m_count[kv] = m_count.get(kv, 0) + 1
            stacked = m["rows"] + s_rows
            last = {}
            for i, (kv, _) in enumerate(stacked):
                last[kv] = i
            new = dict(cols=m["cols"] + [c for c in up.header if c not in m["cols"]],
                       rows=[stacked[i] for i in sorted(last.values())], d=m["d"], q=m["q"])
            out[o["object_id"]] = dict(
                stg_row_count=len(s_rows), stg_column_count=len(up.header), stg_file_size=o["size_bytes"],
                stg_duplicates=len(s_rows) - len(skeys), stg_distinct_row_count=len(skeys),
                mstr_prev_row_count=len(m["rows"]), mstr_prev_column_count=len(m["cols"]),
                mstr_prev_file_size=listed["size_bytes"] if listed else 0, mstr_new_row_count=len(new["rows"]),
                mstr_new_column_count=len(new["cols"]), mstr_new_file_size=self.size(new),
                update_count=sum(m_count.get(kv, 0) for kv in skeys),
                new_record_count=sum(1 for kv in skeys if kv not in m_count))
        return out

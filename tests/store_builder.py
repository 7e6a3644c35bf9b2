"""Build a small store (the four tables) as parquet in a fresh folder, for tests.

Everything here is made up for the tests: buckets, keys, records and notification bodies.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

FEED_SCHEMA = pa.schema([("priority", pa.int32()), ("feed_name", pa.string()), ("file_pattern", pa.string()),
                         ("master_key", pa.string()), ("primary_key", pa.string()), ("delimiter", pa.string()),
                         ("qualifier", pa.string())])
T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


class StoreBuilder:
    def __init__(self):
        self.feeds = []
        self.objects = []
        self.records = []
        self.notices = []
        self._next_id = 1

    def feed(self, priority, name, pattern, master_key, key, delimiter=",", qualifier='"'):
        self.feeds.append(dict(priority=priority, feed_name=name, file_pattern=pattern, master_key=master_key,
                               primary_key=key, delimiter=delimiter, qualifier=qualifier))
        return self

    def obj(self, bucket, key, records, minute=0):
        """Add an object whose text is ``records`` (a list of record texts; [] is a zero-byte file)."""
        oid = self._next_id
        self._next_id += 1
        text = "".join(r + "\n" for r in records)
        self.objects.append(dict(object_id=oid, bucket=bucket, object_key=key, size_bytes=len(text.encode()),
                                 etag=hashlib.md5(text.encode()).hexdigest(), modified_at=T0 + dt.timedelta(minutes=minute)))
        for no, r in enumerate(records):
            self.records.append(dict(object_id=oid, record_no=no, record_text=r))
        return oid

    def notice(self, seq, bucket, key, minute, msg_id=None, body=None):
        if body is None:
            body = json.dumps({"Records": [{"eventTime": (T0 + dt.timedelta(minutes=minute - 1)).isoformat(),
                                            "s3": {"bucket": {"name": bucket},
                                                   "object": {"key": key, "size": 1, "eTag": "x"}}}]})
        self.notices.append(dict(delivery_seq=seq, msg_id=msg_id or f"msg-{seq}",
                                 received_at=T0 + dt.timedelta(minutes=minute), receive_count=1, body=body))
        return self

    def write(self) -> str:
        path = tempfile.mkdtemp(prefix="store-")
        pq.write_table(pa.Table.from_pylist(self.feeds, schema=FEED_SCHEMA), f"{path}/feeds.parquet")
        pq.write_table(pa.Table.from_pylist(self.objects, schema=pa.schema([
            ("object_id", pa.int64()), ("bucket", pa.string()), ("object_key", pa.string()),
            ("size_bytes", pa.int64()), ("etag", pa.string()), ("modified_at", pa.timestamp("us", tz="UTC"))])),
            f"{path}/objects.parquet")
        pq.write_table(pa.Table.from_pylist(self.records, schema=pa.schema([
            ("object_id", pa.int64()), ("record_no", pa.int32()), ("record_text", pa.string())])),
            f"{path}/object_records.parquet")
        pq.write_table(pa.Table.from_pylist(self.notices, schema=pa.schema([
            ("delivery_seq", pa.int64()), ("msg_id", pa.string()), ("received_at", pa.timestamp("us", tz="UTC")),
            ("receive_count", pa.int32()), ("body", pa.string())])), f"{path}/notices.parquet")
        return path

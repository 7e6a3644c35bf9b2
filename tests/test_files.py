"""Files in a folder tree read as the store, and masters published as text and read back."""

from __future__ import annotations

import os
import tempfile
from mergeyard.plans import merges, store_jobs


def _write_tree(spark, store_path):
    """Materialise the store's objects as files: ``<root>/<bucket>/<key>``."""
    root = tempfile.mkdtemp(prefix="tree-")
    objects = {r["object_id"]: (r["bucket"], r["object_key"]) for r in
               spark.read.parquet(f"{store_path}/objects.parquet").collect()}
    texts = {}
    for r in spark.read.parquet(f"{store_path}/object_records.parquet").collect():
        texts.setdefault(r["object_id"], []).append((r["record_no"], r["record_text"]))
    for oid, (bucket, key) in objects.items():
        path = os.path.join(root, bucket, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write("".join(t + "\n" for _, t in sorted(texts.get(oid, []))))
    return root, objects


def test_quarantined_records_are_set_aside(spark, data_dir):
    path = f"{data_dir}/odd"
    out = tempfile.mkdtemp(prefix="quarantine-") + "/aside"
    kept = {(r["object_id"], r["record_no"]): r["problem"] for r in
            store_jobs.quarantine_malformed_records(spark, path).collect()}
    written = {(r["object_id"], r["record_no"]): r["problem"] for r in
               store_jobs.quarantine_malformed_records(spark, path, out=out).collect()}
    assert written == kept
    assert spark.read.parquet(out).where("record_text IS NULL").count() == 0

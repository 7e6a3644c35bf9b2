"""Manifests against a plain build of the same trees, on rows made up for these tests."""

import hashlib
import random

import pytest
from mergeyard.llm.merkle import build_manifest, check_rows, row_digest
from pyspark.sql import functions as F


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_climbs(leaves):
    """The last digest, and for each leaf its siblings by level."""
    level, proofs, at = list(leaves), [[] for _ in leaves], list(range(len(leaves)))
    while len(level) > 1:
        for n, place in enumerate(at):
            run = place // 8 * 8
            proofs[n] += [d for k, d in enumerate(level[run:run + 8], run) if k != place]
            at[n] = place // 8
        level = [digest("".join(level[k:k + 8])) for k in range(0, len(level), 8)]
    return level[0], proofs


def plain_manifest(rows):
    groups = {}
    for key, group, text in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0)):
        groups.setdefault(group, []).append((key, plain_leaf(key, group, text)))
    built = {g: plain_climbs([leaf for _, leaf in members]) for g, members in groups.items()}
    root, above = plain_climbs([subroot for subroot, _ in built.values()])
    return root, {key: (leaf, built[g][0], "".join(built[g][1][n] + above[k]))
                  for k, (g, members) in enumerate(groups.items()) for n, (key, leaf) in enumerate(members)}


def checked(spark, rows, changed=()):
    df = spark.createDataFrame(rows, "id bigint, kind string, text string")
    now = F.when(F.col("id").isin(list(changed)), F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    leaves = df.select(F.col("id").alias("key"), F.col("kind").alias("group"), row_digest("id", "kind", "text").alias("leaf"),
                       row_digest("id", "kind", now).alias("found"), F.lit(1).alias("run"))
    return check_rows(build_manifest(leaves)).collect()


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 8}, {"a": 9, None: 1}, {"a": 70, None: 3, "é": 600, "z": 1, "": 64}, {str(n): 1 + n % 3 for n in range(20)}])
def test_every_proof_matches_a_plain_build(spark, sizes):
    rng = random.Random(2)
    ids = rng.sample(range(10_000), sum(sizes.values()))
    rows = [(ids.pop(), group, rng.choice(["", None, "É" * 50, "x y"])) for group, count in sizes.items() for _ in range(count)]
    rng.shuffle(rows)
    root, expected = plain_manifest(rows)
    changed = [key for key, _, text in rows if text is not None and key % 3 == 0]
    found = checked(spark, rows, changed)
    assert {r.key: (r.leaf, r.subroot, bytes(r.proof).hex()) for r in found} == expected
    assert len(found) == len(rows) and {r.root for r in found} == {root}
    assert all(r.verified == (r.key not in changed) == (r.folded_root == root) for r in found)


def test_repeated_rows_null_keys_and_empty_tables(spark):
    rows = [(None, None, None)] * 3 + [(5, "a", "t")] * 20
    found = checked(spark, rows)
    assert len(found) == 23 and all(r.verified for r in found)
    empty = spark.createDataFrame([], "key bigint, group string, leaf string, found string")
    assert build_manifest(empty) is None

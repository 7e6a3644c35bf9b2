"""SimHash groups against a comparison of all pairs, on texts made up for these tests."""

import random

import pytest
import xxhash
from mergeyard.llm import simhash
from mergeyard.llm.components import connected_components


def plain_fingerprint(text, shingle=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    parts = [" ".join(words[n:n + shingle]) for n in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, seed=42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, distance=3):
    """Smallest index reachable from each index over close values."""
    group = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= distance and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def check(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = simhash.near_duplicate_groups(df).collect()
    found = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in rows}
    prints = [plain_fingerprint(t) for t in texts]
    assert len(rows) == len(texts)
    assert found == dict(enumerate(zip(prints, plain_groups(prints), strict=True)))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdeFGHié", k=rng.randrange(1, 8)))
    base = [[word() for _ in range(300)] for _ in range(6)]
    near = []
    for words in base:
        for _ in range(12):
            copy = list(words)
            copy[rng.randrange(300)] = word()
            near.append(" ".join(copy))
    return [None, "", " \t\n", "one", "ONE", "one two", "É é", "a b c d e", *near, *near[:5], "x " * 5000]


def test_groups_match_all_pairs(spark, texts):
    check(spark, texts)


def test_crowded_buckets_lose_no_link(spark, texts, monkeypatch):
    monkeypatch.setattr(simhash, "FULL_BUCKET", 1)
    monkeypatch.setattr(simhash, "TILE", 3)
    check(spark, texts)


def test_every_distance_is_found(spark):
    rng = random.Random(3)
    values = []
    for _ in range(40):
        v = rng.getrandbits(64)
        for bits in (1, 2, 3, 4):
            values += [v, v ^ sum(1 << b for b in rng.sample(range(64), bits))]
    signed = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    links = simhash.close_fingerprints(spark.createDataFrame([(v,) for v in signed], "fp bigint"))
    found = {frozenset(r) for r in links.collect()}
    assert found == {frozenset((a, b)) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 3}


def test_empty_tables_null_keys_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert simhash.near_duplicate_groups(empty).collect() == []
    df = spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (2, "a b c d"), (None, "z y x w")],
                               "doc_id bigint, text string").selectExpr("*", "1 as fp", "2 as component")
    groups = sorted(((r.doc_id, r.component_id) for r in simhash.near_duplicate_groups(df).collect()), key=str)
    assert groups == [(2, 2), (4, 2), (4, 2), (None, 2), (None, None)]
    kept = simhash.drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [2, None, None]
    again = df.unionByName(df)
    assert sorted((r.doc_id for r in simhash.drop_near_duplicates(again).collect()), key=str) == [2, None, None, None, None]


def test_components_of_chains_and_stars(spark):
    chain = [(n, n + 1) for n in range(100)] + [(500, n) for n in range(501, 560)] + [(7, 7), (-3, 900)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()}
    assert found == {n: 0 for n in range(101)} | {n: 500 for n in range(500, 560)} | {-3: -3, 900: -3}


def test_lookups_are_not_gathered_on_the_driver(spark):
    # Each stored code is looked up under many values, so that the stored size says nothing about the join's.
    codes = spark.range(1000).withColumnRenamed("id", "fp")
    plan = simhash.close_fingerprints(codes)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [half" in plan

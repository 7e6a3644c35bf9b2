"""SimHash fingerprints of texts, and groups of texts whose fingerprints differ in few bits.

Links between fingerprints are found by multi-index hashing: a fingerprint is cut into segments, and
two fingerprints that differ in at most ``distance`` bits differ in at most ``distance // segments``
bits of some segment. Each fingerprint is filed under its segments' values and looked up under every
value in the small Hamming ball around them; whole distances are then verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .components import connected_components
from .small_tables import sent_if_small, unused_name

HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16
# A bucket with more fingerprints than this is compared in tiles instead of row by row.
FULL_BUCKET = 128
TILE = 4096


def fingerprint(text: bytes, shingle: int) -> int:
    """The 64-bit SimHash of a text in UTF-8: a bit is set if it is set in over half of the hashes of
    the text's word shingles, repeats included. No words: zero."""
    words = text.lower().split()  # on bytes: only A-Z and ASCII white space
    if len(words) > shingle:
        parts = map(b" ".join, zip(*[words[n:] for n in range(shingle)], strict=False))
        count = len(words) - shingle + 1
    else:
        parts, count = iter([b" ".join(words)] if words else []), min(1, len(words))
    hashes = map(xxhash.xxh64_intdigest, parts, repeat(HASH_SEED))
    ones, left = np.zeros(64, np.int64), count
    while left:
        block = np.fromiter(hashes, "<u8", min(left, SHINGLES_AT_ONCE))
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        left -= len(block)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<i8")[0])


def with_fingerprints(df: DataFrame, shingle: int = 3, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Replace ``text`` by its fingerprint (bigint, the 64 bits). Null texts have no words."""
    kept = [c for c in df.columns if c.lower() not in (text.lower(), name.lower())]
    rows = df.select(F.col(f"`{text}`").cast("binary").alias("_text"),
                     F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [fingerprint(t.as_py() or b"", shingle) for t in batch.column("_text")]
            yield pa.RecordBatch.from_arrays([batch.column("_row"), pa.array(made, pa.int64())], ["_row", "_fp"])

    out = rows.mapInArrow(run, f"_row {rows.schema['_row'].dataType.simpleString()}, _fp bigint")
    return out.select("_row.*", F.col("_fp").alias(name))


def close_fingerprints(codes: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``(a, b)`` between the distinct values of ``codes.fp`` (bigint, one row each) that differ
    in at most ``distance`` bits (0 to 3). Every such pair is joined by a link or by a chain of links;
    crowded buckets give chains instead of all their pairs."""
    if not 0 <= distance <= 3:
        raise ValueError("two segments serve distances up to 3")
    halves = codes.select("fp", F.explode(F.array(
        F.struct(F.lit(0).alias("half"), F.col("fp").bitwiseAND(0xFFFFFFFF).alias("key")),
        F.struct(F.lit(1).alias("half"), F.shiftrightunsigned("fp", 32).alias("key")))).alias("s")).select("fp", "s.*")
    # Of two values that differ in one bit, the one without it looks up the other.
    ball = F.expr("concat(array(key), transform(filter(sequence(0, 31), i -> getbit(key, i) = 0), i -> key + shiftleft(1L, i)))")
    lookups = halves.select("half", F.col("fp").alias("by"), F.explode(ball).alias("key"))
    crowded = materialize(halves.groupBy("half", "key").count().where(F.col("count") > FULL_BUCKET).select("half", "key"),
                          "crowded-buckets")
    # Both sides are many times the stored codes by whose size Spark would choose to broadcast one of them.
    light = (halves.join(crowded, ["half", "key"], "left_anti").join(lookups.hint("merge"), ["half", "key"])
             .where((F.col("fp") != F.col("by")) & (F.bit_count(F.col("fp").bitwiseXOR(F.col("by"))) <= distance))
             .select(F.col("fp").alias("a"), F.col("by").alias("b")))
    return light.union(_links_in_tiles(lookups.join(crowded, ["half", "key"]), distance))


def _links_in_tiles(members: DataFrame, distance: int) -> DataFrame:
    """Chains of links within crowded buckets. A bucket is cut into blocks by hash, and each pair of
    blocks is one task's work of bounded size."""
    sizes = members.groupBy("half", "key").agg(F.ceil(F.count("*") / TILE).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("by"), F.col("blocks")).cast("int")
    tiles = (members.join(sizes, ["half", "key"]).withColumn("mine", mine)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("half", "key", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"), "by"))

    def chains(tile: pd.DataFrame) -> pd.DataFrame:
        rest, found = np.unique(tile["by"].to_numpy()), []
        reached = []
        while len(rest) or reached:
            if not reached:
                reached, rest = [rest[0]], rest[1:]
            at = reached.pop()
            near = np.bitwise_count((rest ^ at).view(np.uint64)) <= distance
            found += zip(repeat(at), rest[near].tolist(), strict=False)
            reached += rest[near].tolist()
            rest = rest[~near]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return tiles.groupBy("half", "key", "i", "j").applyInPandas(chains, "a bigint, b bigint")


def near_duplicate_groups(df: DataFrame, shingle: int = 3, distance: int = 3, key: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """One row per row of ``df``: ``key``, ``fingerprint`` (bigint) and ``component_id``, the smallest
    key among all rows reachable over fingerprints that differ in at most ``distance`` bits.

    Equal fingerprints always share a group, texts without words (null, empty, blank) included. Rows
    with a null key get a fingerprint and the group of their fingerprint; a group of null keys only
    has a null ``component_id``. An empty table gives an empty result.
    """
    marked = materialize(with_fingerprints(df.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").alias("text")), shingle,
                                           name="fp"), "fingerprints")
    codes = materialize(marked.groupBy("fp").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(close_fingerprints(codes.select("fp"), distance))
    firsts = (codes.join(groups, codes["fp"] == groups["node"], "left")
              .select("fp", "first_id", F.coalesce("component", "fp").alias("component")))
    smallest = firsts.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = firsts.join(smallest, "component").select("fp", "component_id")
    return marked.join(named, "fp").select(F.col("id").alias(key), F.col("fp").alias("fingerprint"), "component_id")


def drop_near_duplicates(df: DataFrame, shingle: int = 3, distance: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the group's smallest ``key``; of rows that
    repeat that key, one stays. Rows with a null key stay, since nothing tells them apart."""
    own = unused_name(df, "_key")
    groups = materialize(near_duplicate_groups(df, shingle, distance, key, text).select(F.col(key).alias(own), "component_id"), "near-duplicates")
    others = materialize(groups.where(F.col(own) != F.col("component_id")).select(own).distinct(), "other-keys")
    left = df.join(sent_if_small(others), df[key] == F.col(own), "left_anti")
    again = materialize(groups.where(F.col(own) == F.col("component_id")).groupBy(own).count().where("count > 1").select(own), "repeated-keys")
    if again.isEmpty():
        return left
    match = F.col(key) == F.col(own)
    return left.join(again, match, "left_anti").unionByName(left.join(again, match, "left_semi").dropDuplicates([key]))

"""Merkle manifests: one digest that stands for every row of a table, and a proof for each row.

Rows are leaves. Within each group (say, a language) they are ordered by key, and every ``WIDTH`` consecutive
digests are hashed into one, level by level, until one is left. The groups' last digests form a tree of the
same kind, whose last digest is the root. All levels are stored as node rows that name their parent. A
recursive query then climbs from every leaf to the root: at each step it appends the leaf's siblings and folds
the digest of the row as it is now into the parent's. A row that has changed ends at another root.

Leaves of one run share every sibling above it, so a run's leaves climb in one row, each folded by itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .ranking import numbered

WIDTH = 8
DIGEST_BYTES = 32
TOP = -1  # number of the tree over the groups' trees

CLIMB = """
WITH RECURSIVE climb MAX RECURSION LEVEL 200 AS (
    SELECT run, up, place, siblings, folded FROM {starts}
    UNION ALL
    SELECT climb.run, node.up, node.place,
           concat(climb.siblings, substring(node.digests, 1, 32 * climb.place), substring(node.digests, 32 * climb.place + 33)),
           transform(climb.folded, mine -> unhex(sha2(lower(hex(concat(
               substring(node.digests, 1, 32 * climb.place), mine, substring(node.digests, 32 * climb.place + 33)))), 256)))
    FROM climb JOIN {nodes} AS node ON node.run = climb.up
)
SELECT run, siblings, folded FROM climb WHERE up IS NULL LIMIT ALL
"""


@dataclass
class Manifest:
    """A table's trees, stored. ``runs`` holds the leaves in runs of ``WIDTH``, ``nodes`` the levels above; both name
    their parent (``up``) and their ``place`` in it."""

    runs: DataFrame
    nodes: DataFrame
    subroots: DataFrame
    root: str


def row_digest(*values: Column | str) -> Column:
    """SHA-256 (hex) of a row's values: each as its length in bytes, a colon and its text; null as ``-``."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def build_manifest(leaves: DataFrame) -> Manifest | None:
    """The manifest of ``leaves``: key, group (null is a group, the first one), leaf (hex digest of the row as
    recorded) and found (hex digest of the row as it is now). Other columns are left aside.

    Rows with equal keys, null ones included, are leaves of their own, next to each other. An empty table has
    no manifest.
    """
    stored = materialize(leaves.select("key", "group", F.unhex("leaf").alias("leaf"), F.unhex("found").alias("found"),
                                       F.monotonically_increasing_id().alias("tie")), "leaves")
    ranked = numbered(stored, ["group"], ["key", "leaf", "tie"])
    groups = materialize(numbered(ranked.groupBy("group").agg(F.count("*").alias("size")), [], ["group"])
                         .select(F.col("group").alias("name"), "size", F.col("at").alias("tree")), "groups")
    trees, largest = groups.agg(F.count("*"), F.max("size")).first()
    if not trees:
        return None
    runs = (ranked.join(groups, F.col("group").eqNullSafe(F.col("name")))
            .groupBy("tree", "size", _of("at").alias("run"))
            .agg(F.array_sort(F.collect_list(F.struct("at", "key", "leaf", "found"))).alias("leaves")))
    runs = materialize(runs.select(*_linked(0, trees), "leaves", _joined(F.col("leaves.leaf")).alias("digests")), "runs")
    nodes, subroots = _levels(runs.drop("leaves"), trees, largest)
    top = subroots.withColumnsRenamed({"tree": "at"}).groupBy(
        F.lit(TOP).cast("bigint").alias("tree"), F.lit(trees).cast("bigint").alias("size"), _of("at").alias("run")).agg(_in_order())
    above, root = _levels(materialize(top.select(*_linked(0, 1), "digests"), "nodes"), 1, trees)
    return Manifest(runs, nodes.where("run.level > 0").unionByName(above), subroots, bytes(root.first()["digest"]).hex())


def check_rows(manifest: Manifest) -> DataFrame:
    """One row per leaf: key, leaf, subroot (its group's), root, proof (the digests of its siblings up to the root,
    joined), folded_root (where the row as it is now leads) and verified (whether that is the root)."""
    own, alone = F.col("digests"), F.col("size") == 1
    folded = F.transform("leaves", lambda leaf, n: F.when(alone, leaf["found"]).otherwise(_hash(_around(own, n, leaf["found"]))))
    starts = manifest.runs.select("run", "up", "place", F.lit(b"").alias("siblings"), folded.alias("folded"))
    ends = manifest.runs.sparkSession.sql(CLIMB, starts=starts, nodes=manifest.nodes)
    each = (manifest.runs.select("run", "leaves", "digests").join(ends, "run")
            .select(F.col("run.tree").alias("tree"), "digests", "siblings", "folded", F.posexplode("leaves").alias("n", "row")))
    return each.join(manifest.subroots, "tree").select(
        "row.key", _hex("row.leaf").alias("leaf"), _hex("digest").alias("subroot"), F.lit(manifest.root).alias("root"),
        F.concat(_around(own, F.col("n")), "siblings").alias("proof"), _hex(F.col("folded")[F.col("n")]).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def _levels(first: DataFrame, trees: int, largest: int) -> tuple[DataFrame, DataFrame]:
    """All levels from the stored level ``first`` up, and each tree's last digest."""
    nodes, last, level = [], [], 0
    while True:
        digest = F.when(F.col("size") == 1, F.col("digests")).otherwise(_hash(F.col("digests"))).alias("digest")
        done = first.select(F.col("run.tree").alias("tree"), F.col("run.run").alias("at"), "size", digest)
        nodes.append(first)
        last.append(done.where(F.col("size") <= WIDTH).select("tree", "digest"))
        if largest <= WIDTH:
            break
        level, largest = level + 1, -(-largest // WIDTH)
        runs = done.where(F.col("size") > WIDTH).groupBy("tree", _of(F.col("size") + WIDTH - 1).alias("size"), _of("at").alias("run"))
        first = materialize(runs.agg(_in_order()).select(*_linked(level, trees), "digests"), "nodes")
    union = lambda frames: frames[0] if len(frames) == 1 else frames[0].unionByName(union(frames[1:]))
    return union(nodes), union(last)


def _linked(level: int, trees: int) -> list[Column]:
    """A run's identity, its parent's, its place there, and how many digests its tree has on this level."""
    name = lambda tree, height, run: F.struct(tree.alias("tree"), F.lit(height).alias("level"), run.alias("run"))
    tree, run, more = F.col("tree"), F.col("run"), F.col("size") > WIDTH
    over = F.when(F.lit(trees > 1), name(F.lit(TOP).cast("bigint"), 0, _of("tree")))
    return [name(tree, level, run).alias("run"), F.when(more, name(tree, level + 1, _of("run"))).otherwise(over).alias("up"),
            (F.when(more, run).otherwise(tree) % WIDTH).cast("int").alias("place"), F.col("size")]


def _of(number: Column | str) -> Column:
    """The run that a place belongs to."""
    return F.floor((F.col(number) if isinstance(number, str) else number) / WIDTH)


def _in_order() -> Column:
    pairs = F.array_sort(F.collect_list(F.struct("at", "digest")))
    return _joined(F.transform(pairs, lambda pair: pair["digest"])).alias("digests")


def _joined(digests: Column) -> Column:
    return F.aggregate(digests, F.lit(b""), lambda all, one: F.concat(all, one))


def _around(digests: Column, place: Column, mine: Column | None = None) -> Column:
    """Joined digests without the one at ``place``, or with ``mine`` there."""
    before, after = F.substring(digests, F.lit(1), DIGEST_BYTES * place), F.substring(digests, DIGEST_BYTES * place + DIGEST_BYTES + 1, F.length(digests))
    return F.concat(before, after) if mine is None else F.concat(before, mine, after)


def _hash(digests: Column) -> Column:
    """The digest of digests; these enter as hex text."""
    return F.unhex(F.sha2(F.lower(F.hex(digests)), 256))


def _hex(digest: Column | str) -> Column:
    return F.lower(F.hex(digest))

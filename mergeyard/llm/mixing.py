"""Mixing sources to target weights by entropy balancing, in DataFrame operations only.

Every document gets a rate, how often the mix takes it on average. Among all rates that give each
source its target number of words, entropy balancing picks those closest to one (least relative
entropy), which are exponentially tilted: ``rate = exp(tilt * size)``, at most ``most_copies``. The
tilts solve a convex dual problem, found by Newton steps, and rates are then rounded into copies.

Documents of one source and size share a rate, so all steps run over a table of sizes that is made in
one pass and is far smaller than the documents.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .small_tables import sent_if_small

NEWTON_STEPS = 60
CLOSE_ENOUGH = 1e-9
# Documents of one source and size are given their copies in groups of about this many.
RANKED_TOGETHER = 10_000


def word_count(text: Column) -> Column:
    """Number of words between white space (null: 0), a bigint."""
    spaced = F.trim(F.translate(text, "\t\n\x0b\x0c\r", "     "))
    return F.when(F.length(spaced) > 0, F.size(F.split(spaced, " +"))).otherwise(0).cast("bigint")


def source_targets(sources: DataFrame, weights: Sequence[float], most_copies: int) -> DataFrame:
    """Add ``target``, the words each source gives, to ``sources`` (source, source_size: one row each).

    Sources in code-point order, null last, weigh ``weights``, repeating, and share the words of all
    by weight. A target stops at ``most_copies`` times its source's size, and the excess is shared
    anew by weight among the others until none is above.
    """
    order = Window.partitionBy().orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = (sources.withColumn("weight", F.get(cycle, F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))))
               .withColumn("limit", F.col("source_size") * F.lit(float(most_copies))))
    # Sources fill up in the order of limit / weight. Those before the first one that its share of
    # what is left does not fill stop at their limit.
    by_need = Window.partitionBy().orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), F.col("source").cast("binary"))
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    shared = weighed.withColumn("share", left / weight_left).withColumn("full", F.col("share") * F.col("weight") >= F.col("limit"))
    level = F.min(F.when(~F.col("full"), F.struct(F.col("limit") / F.col("weight"), F.col("share")))).over(everything)["share"]
    return shared.select("source", "source_size", F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * level).alias("target"))


def balanced_rates(sizes: DataFrame, most_copies: int) -> DataFrame:
    """Add ``rate`` to ``sizes`` (source_id, size, documents, source_size, target) so that the words of each
    source, ``sum(documents * size * rate)``, meet its target.

    Newton steps on every source's tilt at once. The words grow with the tilt, so a step that leaves
    the interval known to hold the solution is replaced by one that shortens that interval.
    """
    top = float(most_copies)
    state = materialize(sizes.groupBy("source_id").agg(F.first("target").alias("target"), F.first("source_size").alias("source_size"))
                        .where("source_size > 0").select(
        # Below the lower end no words are left; at the upper end even one-word documents are taken most_copies times.
        "source_id", "target", F.lit(0.0).alias("tilt"), F.lit(-1e3).alias("low"), F.lit(math.log(top) + 1).alias("high"),
        (F.col("target") >= F.col("source_size") * top).alias("done")), "tilts")
    for _ in range(NEWTON_STEPS):
        tilted = F.exp(F.col("tilt") * F.col("size"))
        words = F.col("documents") * F.col("size")
        sums = sizes.select("source_id", "size", "documents").join(state, "source_id").groupBy("source_id").agg(
            F.first("target").alias("target"), F.first("tilt").alias("tilt"), F.first("low").alias("low"),
            F.first("high").alias("high"), F.first("done").alias("done"),
            F.sum(words * F.least(tilted, F.lit(top))).alias("taken"),
            F.sum(F.when(tilted < top, words * F.col("size") * tilted).otherwise(0.0)).alias("slope"))
        off = F.col("taken") - F.col("target")
        ended = F.col("done") | (F.abs(off) <= F.col("target") * CLOSE_ENOUGH)
        step = F.col("tilt") - off / F.nullif("slope", F.lit(0.0))
        bounded = (sums.withColumn("low", F.when(off < 0, F.col("tilt")).otherwise(F.col("low")))
                   .withColumn("high", F.when(off > 0, F.col("tilt")).otherwise(F.col("high"))))
        inside = step.isNotNull() & (step > F.col("low")) & (step < F.col("high"))
        state = materialize(bounded.select(
            "source_id", "target", F.when(ended, F.col("tilt")).when(inside, step)
            .otherwise(F.greatest(F.sqrt(F.greatest(F.col("low"), F.lit(0.0)) * F.col("high")), F.col("high") / 16)).alias("tilt"),
            "low", "high", ended.alias("done")), "tilts")
        if state.where("NOT done").isEmpty():
            break
    full = F.col("target") >= F.col("source_size") * top
    rate = F.when(full, top).otherwise(F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(top)))
    return sizes.join(state.select("source_id", "tilt"), "source_id", "left").withColumn("rate", F.coalesce(rate, F.lit(0.0))).drop("tilt")


def rounded_copies(sizes: DataFrame, most_copies: int) -> DataFrame:
    """Add ``copies`` to ``sizes`` with rates: copies of all documents of the source and size together.

    Within a source, in order of size, copies follow the running total of the rates, so that what one
    size loses by rounding the next one gets. What is still missing or too much is then taken from
    the documents whose size fits it best.
    """
    source = Window.partitionBy("source_id")
    upto = F.sum(F.col("documents") * F.col("rate")).over(source.orderBy("size"))
    out = sizes.withColumn("upto", F.floor(F.round(upto, 6) + 0.5)).withColumn(
        "copies", F.greatest(F.lit(0), F.least(F.col("documents") * most_copies, F.col("upto") - F.coalesce(F.lag("upto").over(source.orderBy("size")), F.lit(0)))))
    for _ in range(3):
        out = out.withColumn("missing", F.col("target") - F.sum(F.col("copies") * F.col("size")).over(source))
        one = F.signum("missing").cast("bigint")
        able = (F.col("size") > 0) & F.when(F.col("missing") > 0, F.col("copies") < F.col("documents") * most_copies).otherwise(F.col("copies") > 0)
        rest = F.abs(F.abs("missing") - F.col("size"))
        out = out.withColumn("best", F.min(F.when(able & (rest < F.abs("missing")), F.struct(rest.alias("rest"), "size"))).over(source)["size"])
        out = out.withColumn("copies", F.col("copies") + F.when(F.col("size") == F.col("best"), one).otherwise(0))
    return out.drop("upto", "missing", "best")


def mixed_counts(df: DataFrame, weights: Sequence[float] = (5, 2, 1), most_copies: int = 3, key: str = "doc_id",
                 text: str = "text", source: str = "source") -> DataFrame:
    """One row per row of ``df``: ``id``, ``mark`` (a hash of key and text), ``source_id``, ``size`` in words, ``source_size``,
    ``target`` of its source in words, and ``copies``, how often the mix takes it (0 to ``most_copies``).

    Null sources are one source, the last. Documents without words (null or blank text) may get copies,
    which add nothing; a source without words has target 0. Repeated rows get equal copies. Which
    documents of equal size get one copy more is decided by ``mark``, so reruns agree.
    """
    docs = materialize(df.select(
        F.col(f"`{key}`").alias("id"), F.col(f"`{source}`").cast("string").alias("source"), word_count(F.col(f"`{text}`")).alias("size"),
        F.xxhash64(f"`{key}`", f"`{text}`").alias("mark")).withColumn(
            "source_id", F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), "source"))), "sizes")
    counted = docs.groupBy("source_id", "source", "size").agg(F.count("*").alias("documents"))
    sources = counted.groupBy("source_id", "source").agg(F.sum(F.col("documents") * F.col("size")).alias("source_size"))
    targets = source_targets(sources, weights, most_copies)
    named = targets.withColumn("source_id", F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), "source"))).drop("source")
    sizes = materialize(counted.drop("source").join(named, "source_id"), "source-sizes")
    classes = materialize(rounded_copies(balanced_rates(sizes, most_copies), most_copies).withColumn(
        "groups", F.ceil(F.col("documents") / RANKED_TOGETHER)), "copies")

    # Every document of a class gets copies / documents, rounded down; the remainder goes to single
    # documents, spread over groups of bounded size.
    placed = docs.join(classes, ["source_id", "size"]).withColumn("group", F.pmod("mark", "groups"))
    groups = placed.groupBy("source_id", "size", "group").agg(
        F.count("*").alias("members"), F.first("documents").alias("documents"), F.first("copies").alias("copies"))
    upto = F.sum("members").over(Window.partitionBy("source_id", "size").orderBy("group"))
    more = F.pmod("copies", "documents")
    share = F.floor(upto * more / F.col("documents")) - F.floor((upto - F.col("members")) * more / F.col("documents"))
    groups = groups.select("source_id", "size", "group", share.alias("more"))
    rank = F.rank().over(Window.partitionBy("source_id", "size", "group").orderBy("mark"))
    ranked = placed.withColumn("rank", rank).join(groups, ["source_id", "size", "group"])
    copies = F.floor(F.col("copies") / F.col("documents")) + F.when(F.col("rank") <= F.col("more"), 1).otherwise(0)
    return ranked.select("id", "mark", "source_id", "size", "source_size", "target", F.least(copies, F.lit(most_copies)).cast("int").alias("copies"))


def mix_documents(df: DataFrame, weights: Sequence[float] = (5, 2, 1), most_copies: int = 3, key: str = "doc_id",
                  text: str = "text", source: str = "source") -> DataFrame:
    """``df`` as the mix takes it: each row as often as :func:`mixed_counts` says, left out at 0."""
    counts = mixed_counts(df, weights, most_copies, key, text, source).where("copies != 1")
    # Key and source stand beside the hash, so that only rows equal in all three share their copies.
    times = materialize(counts.select(F.struct("mark", "id", "source_id").alias("_mark"), F.col("copies").alias("_copies")).distinct(), "changed-copies")
    named = F.coalesce(F.concat(F.lit("="), F.col(f"`{source}`").cast("string")), F.lit(""))
    marked = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("_row"), F.struct(
        F.xxhash64(f"`{key}`", f"`{text}`").alias("mark"), F.col(f"`{key}`").alias("id"), named.alias("source_id")).alias("_mark"))
    copies = F.coalesce("_copies", F.lit(1))
    counted = marked.join(sent_if_small(times), "_mark", "left").select("_row", copies.alias("_copies")).where("_copies > 0")
    return counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select("_row.*")

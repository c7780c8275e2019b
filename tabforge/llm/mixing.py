"""Mixes sources to target sizes by Pareto order sampling.

The sources share a total in proportion to their weights; none gets more than ``most_copies`` times
its own size, and what is above goes to the others by weight. A source's target is a number of
copies of it: every document is taken that many whole times, and the fraction that is left is
filled by a sample. Longer documents are somewhat likelier to be in it. Documents rank by their random odds over
their inclusion odds, and the first of them that fill the rest of the target are taken.

Random numbers are hashes of id and text, so reruns agree and copies of a row are taken or left
together. Missing texts have size 0; a missing source is a source, the last one. Only sizes and
ranks are shuffled, never texts, and a source's ranks only where its sample ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tabforge.llm.samples import hashed_share
from tabforge.session import stored

#: Parts that a source's ranks fall into before the one where the sample ends is put in order.
RANK_PARTS = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], total_share: float, most_copies: float) -> DataFrame:
    """``key``, ``source_size`` and ``target``; ``sizes`` has ``key``, ``source`` and ``source_size``.

    Sources take the weights in turn, by code point with null last.
    """
    numbered = (sizes.select(F.col("source").isNull().alias("last"), "source", "key", "source_size")
                .sort("last", "source").rdd.zipWithIndex().map(lambda r: (r[0].key, r[0].source_size, r[1])))
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("at") % len(weights) + 1).cast("int"))
    rows = stored(sizes.sparkSession.createDataFrame(numbered, "key string, source_size long, at long")
                  .select("key", "source_size", turn.alias("weight")), "mixing")
    total = (rows.agg(F.sum("source_size")).first()[0] or 0) * total_share
    most = F.col("source_size") * float(most_copies)
    # The level times its weight is what a source gets; each round finds more sources that are full.
    level, before, full = None, -1.0, F.lit(False)
    while level != before:
        before = level
        taken, open_weight = rows.agg(F.sum(F.when(full, most).otherwise(0.0)),
                                      F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        level = max(0.0, total - taken) / open_weight if open_weight else float("inf")
        full = most <= F.col("weight") * level
    return rows.select("key", "source_size", F.least(most, F.col("weight") * level).alias("target"))


def mixed(docs: DataFrame, weights: list[float], total_share: float, most_copies: int = 2) -> DataFrame:
    """``row`` (the given columns), ``size``, ``source_size``, ``target`` and ``copies`` per document."""
    length = F.coalesce(F.length("text"), F.lit(0))
    measures = {
        "key": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")), "size": word_count(F.col("text")),
        "longer": length / (length + 2000.0),
        "draw": (hashed_share(F.xxhash64("doc_id", "text"), 1) * 0.999998 + 0.000001)}
    measured = stored(docs.select("source", *[c.alias(n) for n, c in measures.items()]), "mixing")
    per_source = measured.groupBy("key", "source").agg(
        F.sum("size").alias("source_size"), F.sum(F.col("longer") * F.col("size")).alias("longer_size"))
    size = F.greatest("source_size", F.lit(1))
    plan = stored(
        source_targets(per_source, weights, total_share, most_copies)
        .join(per_source.select("key", (F.col("longer_size") / F.greatest("source_size", F.lit(1))).alias("longer_mean")), "key")
        .withColumns({"whole": F.floor(F.col("target") / size), "part": F.col("target") / size % 1}), "mixing")

    # Inclusion chances average to the part, weighted by size, and stay from 0 to 1.
    chance = F.col("part") + F.least("part", 1 - F.col("part")) * (F.col("longer") - F.col("longer_mean"))
    rank = F.col("draw") / (1 - F.col("draw")) * (1 - chance) / chance
    # Ranks follow odds; this spreads them over 0 to 1.
    spread = F.col("rank") * F.col("part") / (1 - F.col("part") + F.col("rank") * F.col("part"))
    ranked = (measured.drop("source").join(plan.where("part > 0"), "key").withColumn("rank", rank)
              .select("key", "size", "rank", F.floor(spread * RANK_PARTS).alias("rank_part"),
                      (F.col("part") * F.col("source_size")).alias("wanted")))
    by_source = W.partitionBy("key")
    parts = ranked.groupBy("key", "rank_part", "wanted").agg(F.sum("size").alias("part_size")).withColumn(
        "before", F.sum("part_size").over(by_source.orderBy("rank_part")) - F.col("part_size"))
    last = parts.where("before <= wanted").groupBy("key").agg(
        F.max("rank_part").alias("rank_part"), F.max("before").alias("before"))
    ends = (ranked.join(last, ["key", "rank_part"])
            .groupBy("key", "rank", "wanted", "before").agg(F.sum("size").alias("size"))
            .withColumn("taken", F.col("before") + F.sum("size").over(by_source.orderBy("rank")))
            .groupBy("key").agg(
                F.max(F.when(F.col("taken") - F.col("size") / 2 <= F.col("wanted"), F.col("rank"))).alias("inside"),
                F.min("rank").alias("lowest")))
    cuts = stored(plan.join(ends, "key", "left").withColumn(
        "end", F.coalesce("inside", F.col("lowest") * (1 - 1e-12), F.lit(-1.0))).drop("inside", "lowest"), "mixing")

    rows = docs.select(F.struct(*docs.columns).alias("row"), *[c.alias(n) for n, c in measures.items()])
    extra = F.when((F.col("part") > 0) & (rank <= F.col("end")), 1).otherwise(0)
    return rows.join(cuts, "key").select(
        "row", "size", "source_size", "target", (F.col("whole") + extra).cast("int").alias("copies"))

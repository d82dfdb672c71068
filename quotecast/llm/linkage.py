"""Groups of similar items from shared keys, without pairing up whole buckets.

Items that share a key are candidates. In each bucket one item is compared with all others, which
links most of a large group at once; this is repeated with other items. What is then still apart
is compared in full: every item outside a bucket's main group with every item of another group. So
each two items that share a key end in one group or have been compared, and no bucket is capped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotecast.llm.tables import small, stored

PIVOT_ROUNDS = 2


def components(edges: DataFrame) -> DataFrame:
    """Connected components of edges (a, b): one row (node, part) per node, ``part`` its least node.

    Each round takes the least label among the neighbours and then the label of that label.
    """
    both = stored(edges.where("a != b").select("a", "b").union(edges.where("a != b").select(F.col("b"), F.col("a"))).distinct())
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("part")))
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("part").alias("near"))
        lower = labels.join(near, "node").select("node", "part", F.least("part", "near").alias("low"))
        jump = labels.select(F.col("node").alias("low"), F.col("part").alias("next"))
        moved = stored(lower.join(jump, "low", "left").select("node", F.least("low", F.coalesce("next", "low")).alias("low"), "part"))
        labels = moved.select("node", F.col("low").alias("part"))
        if moved.where("low != part").isEmpty():
            return labels


def merged(labels: DataFrame | None, edges: DataFrame) -> DataFrame:
    """Labels (node, part) after new edges (a, b): only the parts that the edges join are worked on."""
    if labels is None:
        return components(edges)
    for side in ("a", "b"):
        own = labels.select(F.col("node").alias(side), F.col("part").alias(f"{side}_part"))
        edges = edges.join(own, side, "left").withColumn(f"{side}_part", F.coalesce(f"{side}_part", side))
    joined = components(edges.select(F.col("a_part").alias("a"), F.col("b_part").alias("b")))
    moved = labels.join(joined.select(F.col("node").alias("part"), F.col("part").alias("low")), "part", "left")
    return stored(moved.select("node", F.coalesce("low", "part").alias("part")).union(joined.join(labels, "node", "left_anti").select("node", "part")))


def crowded(keys: DataFrame) -> DataFrame:
    """Store the rows of keys (node, key, ...) whose key has at least two nodes."""
    ends = keys.groupBy("key").agg(F.min("node").alias("lo"), F.max("node").alias("hi"))
    return stored(keys.join(small(stored(ends.where("lo != hi").select("key"))), "key").distinct())


def group(shared: DataFrame, verify: Callable[[DataFrame], DataFrame], maybe: Callable[[Column, Column], Column] | None = None) -> DataFrame:
    """Group the nodes of crowded keys (node, key); ``verify`` keeps the pairs (a, b) that are similar.

    ``maybe`` tells from the column ``sketch`` of two nodes whether they can be similar. It is asked while
    pairs are joined, so that the others are never shuffled; without it all pairs are verified.
    Returns (node, part) for the nodes that have a partner.
    """
    if maybe is None:
        shared, maybe = shared.withColumn("sketch", F.lit(0)), lambda a, b: F.lit(True)
    labels = None
    for turn in range(PIVOT_ROUNDS + 1):
        now = shared.withColumn("part", F.col("node")) if labels is None else (
            shared.join(labels, "node", "left").withColumn("part", F.coalesce("part", "node")))
        if turn < PIVOT_ROUNDS:
            pivots = (now.groupBy("key").agg(F.min_by(F.struct("node", "part", "sketch"), F.xxhash64("node", F.pmod("key", F.lit(4)), F.lit(turn))).alias("p"), F.min("part").alias("lo"), F.max("part").alias("hi"))
                      .where("lo != hi").select("key", F.col("p.node").alias("b"), F.col("p.part").alias("b_part"), F.col("p.sketch").alias("b_sketch")))
            pairs = now.join(pivots, "key").where("part != b_part").where(maybe(F.col("sketch"), F.col("b_sketch"))).select(F.col("node").alias("a"), "b")
        else:
            sizes = now.groupBy("key", "part").agg(F.count("*").alias("n"))
            main = (sizes.groupBy("key").agg(F.max(F.struct("n", "part")).alias("m"), F.count("*").alias("parts"))
                    .where("parts > 1").select("key", F.col("m.part").alias("main")))
            apart = now.join(main, "key")
            outside = apart.where("part != main").select("key", F.col("node").alias("b"), F.col("part").alias("b_part"), F.col("sketch").alias("b_sketch"))
            pairs = (apart.join(outside, "key").where("part != b_part and (part = main or node < b)")
                     .where(maybe(F.col("sketch"), F.col("b_sketch"))).select(F.col("node").alias("a"), "b"))
        found = stored(verify(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()))
        if found.isEmpty():
            continue
        labels = merged(labels, found)
    return labels if labels is not None else shared.select("node", F.col("node").alias("part")).limit(0)
